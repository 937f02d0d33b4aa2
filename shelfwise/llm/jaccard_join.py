"""Exact Jaccard similarity self-join of word shingle sets, using a sharded inverted index.

1. Use corpus-wide counts to prune documents whose rare shingles occur nowhere else, and
   deduplicate identical sets (``shingles``).
2. Sort the remaining sets so that similar ones are adjacent, and partition them into shards of
   bounded size. A large group of near duplicates simply spans several shards.
3. Route each set as a query to the shards whose earlier sets contain enough of its rare shingles.
   Shards with too many queries are replicated, with queries split across replicas (``routing``).
4. In each task, build the shard's inverted index and find the sets that meet the required overlap
   (``divide_skip``). Tasks return link counts and a spanning forest, never all pairs in a group.

Shingles are compared by 64-bit hashes. For two documents of a million words each, the probability
of any hash collision between their shingles is below one in ten million.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm import routing
from shelfwise.llm.divide_skip import InvertedIndex
from shelfwise.llm.documents import filter_by_decisions
from shelfwise.llm.shingles import describe_sets, shingle_set
from shelfwise.operators.components import connected_components
from shelfwise.operators.skew import broadcast_if_small, lookup_join
from shelfwise.scratch import staged

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Number of shingles indexed per task, and roughly the number it receives in queries.
SHARD_SHINGLES = 2**19

_MATCH_SCHEMA = pa.schema(
    {"node": pa.int64(), "linked_to": pa.int64(), "links": pa.int64()}
)


def find_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    shard_shingles: int = SHARD_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``shingle_size``-word shingles meet a Jaccard ``threshold``.

    For each row, return its ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component), ``n_links`` (the number of other rows it matches), ``kept`` (whether it is
    the first row of its component) and ``text_hash``. The threshold is inclusive. A text without
    words matches nothing. Rows with a null id match normally, but ``component_id`` is null only if
    no member has an id. Identical rows match each other and get the same values in all columns.
    ``shard_shingles`` controls task size and never affects the result.

    Counting links takes quadratic time in the size of a near-duplicate group. With ``count_links``
    disabled, ``n_links`` is omitted and sets already known to be connected are not compared, so a
    densely connected group takes linear time. The components are the same either way.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError("Shingles need a word, and the threshold must lie in (0, 1].")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    doc_sets = describe_sets(documents, shingle_size, exact_threshold)
    row_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    candidates = doc_sets.where(F.col("set_key").isNotNull())

    sets = candidates.groupBy("set_key", "home", "n_shingles").agg(
        F.count("*").alias("copies"),
        F.min(row_key).alias("first"),
        F.first("prefix").alias("prefix"),
        F.first("text").alias("text"),
    )
    sets = routing.assign_set_shards(sets, shard_shingles)

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, shingle_size, exact_threshold)

    def find_matches(sharded_sets: DataFrame, routes: DataFrame) -> DataFrame:
        tasks = routing.deal(sharded_sets, staged(routes), shard_shingles).groupBy(
            "shard", "replica"
        )
        return staged(
            tasks.applyInArrow(search_shard, from_arrow_schema(_MATCH_SCHEMA))
        )

    skewed_homes = routing.find_skewed_homes(sets, shard_shingles)
    if count_links or not (n_skewed := skewed_homes.count()):
        matches = find_matches(sets, routing.build_all_routes(sets, exact_threshold))
    else:
        hub_matches = find_matches(
            sets,
            routing.build_hub_routes(sets, broadcast_if_small(skewed_homes, n_skewed)),
        )
        sets = routing.colocate_large_components(
            sets, _find_components(hub_matches), shard_shingles
        )
        component_edges = sets.where("crowd IS NOT NULL").select(
            "node", "crowd", F.lit(0)
        )
        matches = find_matches(
            sets, routing.build_cross_component_routes(sets, exact_threshold)
        ).union(component_edges)

    singletons = doc_sets.where(F.isnull("set_key")).withColumns(
        {"first": row_key, "n_links": F.lit(0)}
    )
    return (
        lookup_join(candidates, _summarize_components(sets, matches), ["set_key"])
        .unionByName(singletons)
        .select(
            "doc_id",
            "n_shingles",
            F.col("first.doc_id").alias("component_id"),
            *(["n_links"] if count_links else []),
            (F.col("first") == row_key).alias("kept"),
            "text_hash",
        )
    )


def drop_near_copies(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each component. Identical rows are kept only once."""
    return filter_by_decisions(
        documents,
        find_near_duplicates(documents, shingle_size, threshold, count_links=False),
    )


def _search_shard(shard: pa.Table, shingle_size: int, threshold: Fraction) -> pa.Table:
    """Match each query against the indexed sets that precede it, so each link is found once."""
    # Queries from other shards always come from later shards, so the indexed sets sort first.
    shard = shard.sort_by("node")
    nodes = shard["node"].to_numpy()
    row_counts = shard["copies"].to_numpy()
    sets = [shingle_set(content, shingle_size) for content in shard["text"].to_pylist()]
    index = InvertedIndex(sets[: shard["is_indexed"].combine_chunks().true_count])

    # An overlap of o meets the threshold t when o >= (size + other size) * t / (1 + t).
    numerator, denominator = (threshold / (1 + threshold)).as_integer_ratio()
    roots = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)
    for query in np.flatnonzero(shard["is_query"].to_numpy()):
        required_overlap = -(
            -(index.sizes[:query] + len(sets[query])) * numerator // denominator
        )
        matches = index.search(sets[query], required_overlap)
        if len(matches):
            link_counts[query] += row_counts[matches].sum()
            link_counts[matches] += row_counts[query]
            matched_roots = roots[matches]
            roots[query] = root = matched_roots.min()
            if matched_roots.max() > root:
                roots[np.isin(roots, matched_roots)] = root
    has_links = link_counts > 0
    return pa.table(
        [nodes[has_links], nodes[roots[has_links]], link_counts[has_links]],
        schema=_MATCH_SCHEMA,
    )


def _find_components(matches: DataFrame) -> DataFrame:
    edges = matches.where("node != linked_to").select("node", "linked_to")
    return connected_components(edges.toDF("source", "target"))


def _summarize_components(sets: DataFrame, matches: DataFrame) -> DataFrame:
    """For each ``set_key``, return its component's ``first`` row and its per-row ``n_links``."""
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_sets = staged(
        sets.join(link_counts, "node", "left")
        .join(_find_components(matches), "node", "left")
        .select(
            "set_key",
            "first",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    representatives = labelled_sets.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return lookup_join(
        labelled_sets.drop("first"), representatives, ["component"]
    ).drop("component")
