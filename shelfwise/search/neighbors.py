"""Similarity joins and nearest neighbor search between tables of ``(category, id, vector)``.

Vectors are compared only within their category. Zero vectors are dropped and the rest are
L2-normalized, so a ``distance`` below 1.0 means a cosine above 0.5. Distances are rounded before
comparison, the threshold is exclusive, and ties are broken by ascending ``target_id``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import numbers, vectors
from shelfwise.operators.ranking import LIST_LENGTH, top_k
from shelfwise.operators.skew import broadcast_if_small, lookup_join, add_row_numbers
from shelfwise.operators.tables import with_constant_category, distinct_keys
from shelfwise.scratch import staged
from shelfwise.search.matching import SIDES, VectorIndex, Matches, match_vectors
from shelfwise.search.methods import CentroidSearch, ExactSearch, SearchMethod

MAX_DISTANCE = 1.0
EXACT_SEARCH = ExactSearch()
DENSE_SEARCH = CentroidSearch()

# The largest top-k limit that Spark still applies before the shuffle.
_LONGEST_SHORTLIST = 1000

_COPIES_PER_SALT = 2000

_QUERY_KEY = ("category", "query_id")
_RANKED_COLUMNS = (*_QUERY_KEY, "target_id", "rank", "distance")


def flatten_pairs(matches: Matches) -> DataFrame:
    """Expand pairs of distinct vectors into ``(category, query_id, target_id, distance)``.

    A unique vector's ``leader`` is its only id, so only pairs with duplicates are joined to ids.
    """
    leader_cols = [
        "category",
        *(F.col(f"{s}_leader").alias(f"{s}_id") for s in SIDES),
        "distance",
    ]
    if max(matches.most_copies.values()) <= 1:
        return matches.pairs.select(*leader_cols)
    has_duplicates = F.greatest("query_copies", "target_copies") > 1
    join_keys = {
        f"{side}_key": F.when(has_duplicates, F.col(f"{side}_key")) for side in SIDES
    }
    pairs = staged(matches.pairs.drop("depth", "place").withColumns(join_keys))
    expanded = _expand_duplicates(replace(matches, pairs=pairs.filter(has_duplicates)))
    return pairs.filter(~has_duplicates).select(*leader_cols).union(expanded)


def _expand_duplicates(matches: Matches) -> DataFrame:
    """Expand pairs to all their ids, using salted joins only for pairs with a skewed key."""
    columns = (*_QUERY_KEY, "target_id", "distance")
    is_skewed = F.greatest("query_copies", "target_copies") > _COPIES_PER_SALT
    pairs = matches.pairs.filter(~is_skewed)
    for side in _order_sides_by_duplicate_count(matches):
        pairs = lookup_join(pairs, matches.ids(side).drop("category"), [f"{side}_key"])
    if max(matches.most_copies.values()) <= _COPIES_PER_SALT:
        return pairs.select(*columns)
    skewed_pairs = _unfold_crowds(
        replace(matches, pairs=matches.pairs.filter(is_skewed))
    )
    return pairs.select(*columns).union(skewed_pairs.select(*columns))


def _order_sides_by_duplicate_count(matches: Matches) -> list[str]:
    """Put the less duplicated side first, since the second join shuffles the first's output."""
    return sorted(SIDES, key=matches.most_copies.get)


def _unfold_crowds(matches: Matches) -> DataFrame:
    """Expand large duplicate groups in salted batches, repartitioning before the explode.

    Two small inputs produce a huge output here, which adaptive query execution cannot predict.
    """
    pairs, partition_keys = matches.pairs, []
    for side in _order_sides_by_duplicate_count(matches):
        ids = matches.ids(side)
        key = f"{side}_key"
        salt = f"{side}_salt"
        groups = staged(distinct_keys(matches.pairs, key, f"{side}_copies"))
        num_salts = F.ceil(F.col(f"{side}_copies") / _COPIES_PER_SALT)
        batches = (
            lookup_join(ids, broadcast_if_small(groups, groups.count()), [key])
            .groupBy(key, F.pmod(F.xxhash64(f"{side}_id"), num_salts).alias(salt))
            .agg(F.collect_list(f"{side}_id").alias(f"{side}_ids"))
        )
        salt_values = F.sequence(F.lit(0), num_salts - 1)
        pairs = lookup_join(
            pairs.withColumn(salt, F.explode(salt_values)), batches, [key, salt]
        )
        partition_keys += [key, salt]
    pairs = pairs.repartition(
        4 * pairs.sparkSession.sparkContext.defaultParallelism, *partition_keys
    )
    for side in SIDES:
        pairs = pairs.withColumn(f"{side}_id", F.explode(f"{side}_ids"))
    return pairs


def similarity_join(
    queries: DataFrame,
    targets: DataFrame,
    max_distance: float = MAX_DISTANCE,
    method: SearchMethod = EXACT_SEARCH,
) -> DataFrame:
    """Return each pair within ``max_distance`` once, with no limit on matches per vector."""
    return flatten_pairs(match_vectors(queries, targets, max_distance, method))


def _expand_target_candidates(matches: Matches) -> DataFrame:
    """Expand each pair to one row per ``target_id`` that could be in its query's top ``depth``.

    A pair already contains its ``target_leader``, so only the remaining duplicate ids are looked
    up. The pairs are shuffled only if those ids are too many to broadcast.
    """
    max_group_size = matches.most_copies["target"]
    numbered_ids = add_row_numbers(
        matches.ids("target"), ["target_key"], ["target_id"], max_group_size
    )
    num_ids = F.least("target_copies", F.col("depth") - F.col("place"))
    candidates = matches.pairs.withColumn(
        "position", F.explode(F.sequence(F.lit(1), num_ids))
    )
    is_leader = F.col("position") == 1
    duplicate_ids = broadcast_if_small(
        numbered_ids.filter(~is_leader).drop("category"), matches.target_followers
    )
    return lookup_join(
        candidates, duplicate_ids, ["target_key", "position"], "left"
    ).withColumn(
        "target_id",
        F.when(is_leader, F.col("target_leader")).otherwise(F.col("target_id")),
    )


def _select_top_candidates(matches: Matches, k: int) -> DataFrame:
    """Return at least the ``depth`` nearest target ids per query id, ranked if ``depth`` is ``k``.

    The limit is applied before the results are expanded to duplicate queries.
    """
    # Skip the limit for the few queries with a very large depth: each would be sorted in one task.
    limit = max(k, _LONGEST_SHORTLIST)
    salt = F.when(F.col("depth") > limit, F.col("target_id"))
    ranked = top_k(
        _expand_target_candidates(matches),
        ["query_key", salt],
        ["distance", "target_id"],
        limit,
    )
    ranked = ranked.filter(F.col("rank") <= F.col("depth")).select(
        "query_key", *_RANKED_COLUMNS[2:]
    )
    return lookup_join(matches.ids("query"), ranked, ["query_key"]).select(
        *_RANKED_COLUMNS
    )


def _rerank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(candidates, _QUERY_KEY, ["distance", "target_id"], k).select(
        *_RANKED_COLUMNS
    )


def nearest(
    queries: DataFrame,
    targets: DataFrame,
    k: int = LIST_LENGTH,
    max_distance: float = MAX_DISTANCE,
    method: SearchMethod = EXACT_SEARCH,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return ``(category, query_id, target_id, rank, distance)`` for each query's ``k`` nearest.

    ``exclude`` lists distinct ``(category, query_id, target_id)`` pairs to filter out before the
    top-k limit is applied.
    """
    return find_nearest_in_index(
        VectorIndex(targets, max_distance, method, is_reused=False), queries, k, exclude
    )


def find_nearest_in_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int = LIST_LENGTH,
    exclude: DataFrame | None = None,
    most_excluded: str | None = None,
) -> DataFrame:
    """Find each query's ``k`` nearest targets in a prebuilt index. See ``nearest``.

    ``most_excluded`` names a column of ``queries`` with an upper bound on each query's number of
    rows in ``exclude``. If omitted, the counts are computed and joined to all queries.
    """
    if exclude is None:
        return _select_top_candidates(
            index.match(queries.withColumn("depth", F.lit(k))), k
        )

    if most_excluded is None:
        exclusion_counts = exclude.groupBy(
            "category", F.col("query_id").alias("id")
        ).count()
        queries = lookup_join(queries, exclusion_counts, ["category", "id"], "left")
    queries = queries.withColumn("depth", k + F.zeroifnull(most_excluded or "count"))
    candidates = _select_top_candidates(index.match(queries), k)
    return _rerank_candidates(
        lookup_join(candidates, exclude, exclude.columns, "left_anti"), k
    )


def find_nearest_excluding_self(
    df: DataFrame,
    k: int = LIST_LENGTH,
    max_distance: float = MAX_DISTANCE,
    method: SearchMethod = EXACT_SEARCH,
    has_unique_ids: bool = False,
) -> DataFrame:
    """Run ``nearest`` as a self-join, excluding self-matches. The input is read twice.

    Set ``has_unique_ids`` if ids are unique within each category. Neighbors are then joined to each
    id as a single array, which avoids re-ranking.
    """
    matches = match_vectors(
        df.withColumn("depth", F.lit(k + 1)), df, max_distance, method
    )
    if not has_unique_ids:
        return _rerank_candidates(
            _select_top_candidates(matches, k).filter("query_id != target_id"), k
        )
    sort_keys = ["distance", "target_id"]
    neighbor_lists = (
        top_k(_expand_target_candidates(matches), ["query_key"], sort_keys, k + 1)
        .groupBy("query_key")
        .agg(F.sort_array(F.collect_list(F.struct(*sort_keys))).alias("nearest"))
    )
    without_self = F.filter(
        "nearest", lambda neighbor: neighbor["target_id"] != F.col("query_id")
    )
    return (
        lookup_join(matches.ids("query"), neighbor_lists, ["query_key"])
        .select(*_QUERY_KEY, F.posexplode(F.slice(without_self, 1, k)))
        .select(
            *_QUERY_KEY,
            "col.target_id",
            (F.col("pos") + 1).alias("rank"),
            "col.distance",
        )
    )


def build_spanning_edges(
    df: DataFrame, max_distance: float, method: SearchMethod = EXACT_SEARCH
) -> DataFrame:
    """Return ``(category, source, target)`` edges spanning each component of the similarity graph.

    A cluster of similar vectors yields about one edge per member rather than one per pair.
    """
    matches = match_vectors(df, df, max_distance, method, only_connecting=True)
    leaders = matches.distinct.select(F.col("key").alias("target_key"), "leader")
    ids_with_leader = lookup_join(matches.ids("target"), leaders, ["target_key"])
    return (
        matches.pairs.select("category", "query_leader", "target_leader")
        .union(ids_with_leader.select("category", "target_id", "leader"))
        .toDF("category", "source", "target")
        .filter("source != target")
    )


def find_dense_neighbors(
    embeddings: DataFrame,
    dimensions: int,
    max_distance: float,
    k: int = LIST_LENGTH,
    method: SearchMethod = DENSE_SEARCH,
) -> DataFrame:
    """Return ``(vec_id, neighbor_id, rank, distance)`` for a table of ``(vec_id, embedding)``.

    Embeddings with the wrong dimension or with null or non-finite values are dropped. The search is
    approximate at any input size; ``CentroidSearch`` tunes its probe count to the requested recall.
    """
    if isinstance(method, CentroidSearch):
        method = replace(method, list_length=k)
    is_valid = F.forall("embedding", numbers.is_finite) & (
        F.size("embedding") == dimensions
    )
    valid_df = with_constant_category(embeddings.filter(is_valid)).select(
        "category",
        F.col("vec_id").alias("id"),
        vectors.from_array("embedding").alias("vector"),
    )
    neighbors = find_nearest_excluding_self(valid_df, k, max_distance, method)
    return neighbors.drop("category").toDF("vec_id", "neighbor_id", "rank", "distance")
