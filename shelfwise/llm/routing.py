"""Sharding and query routing of shingle sets for the Jaccard join.

The sets are sorted and partitioned into shards. A *route* of ``(node, n_shingles, shard)`` sends a
set as a query to a shard, where it is compared with the sets that precede it.

With full routing, a large near-duplicate cluster would query every shard it spans. When only the
connected components are needed, two passes avoid this. The first sends every member to one *hub*
shard, which connects most of the cluster into a large component, identified by the ``crowd``
column. The second treats that component as a single destination, which its own members skip, so
every edge that could still merge two components is found.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import ColumnOrName
from shelfwise.llm.ordering import running_totals
from shelfwise.llm.shingles import SHINGLES_PER_EXTRA
from shelfwise.operators.skew import broadcast_if_small, lookup_join
from shelfwise.scratch import staged

# Cap on a shingle's per-shard set count in hub selection; higher counts do not make a better hub.
HUB_SETS = 256


def assign_set_shards(
    sets: DataFrame, shard_shingles: int, sort_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Add each set's ``node`` and ``shard``, ordering by ``sort_cols`` and then by similarity."""
    # Sets are never empty, so the cumulative shingle offset is a unique id and also gives the shard.
    return running_totals(sets, [*sort_cols, "home", "set_key"], "n_shingles").select(
        *sets.columns,
        F.col("size_before").alias("node"),
        F.expr(f"size_before div {shard_shingles}").alias("shard"),
    )


def build_all_routes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the routes needed to find every edge of the similarity graph."""
    postings = _build_postings(sets)
    shard_index = postings.groupBy("shingle", "shard").agg(
        F.min("node").alias("earliest")
    )
    return _filter_candidate_routes(
        postings.drop("shard").join(shard_index.hint("merge"), "shingle"), threshold
    )


def find_skewed_homes(sets: DataFrame, shard_shingles: int) -> DataFrame:
    """Return the ``home`` keys whose total shingle count exceeds the shard size."""
    sizes = sets.groupBy("home").agg(F.sum("n_shingles").alias("size"))
    return sizes.filter(F.col("size") > shard_shingles).select("home")


def build_hub_routes(sets: DataFrame, skewed_homes: DataFrame) -> DataFrame:
    """Route each set in ``skewed_homes`` to at most one shard: its prefix's most common hub.

    A shingle's hub is the first shard where the number of sets containing it is near the maximum.
    """
    postings = _build_postings(lookup_join(sets, skewed_homes, ["home"], "left_semi"))
    log2_count = F.floor(F.log2(F.least("count", F.lit(HUB_SETS)))).alias("doublings")
    hubs = (
        postings.groupBy("shingle", "shard")
        .count()
        .groupBy("shingle", log2_count)
        .agg(F.min("shard").alias("shard"))
        .withColumn("most", F.max("doublings").over(Window.partitionBy("shingle")))
        .filter("doublings + 1 >= most")
        .groupBy("shingle")
        .agg(F.min("shard").alias("hub"))
    )
    return (
        lookup_join(postings, hubs, ["shingle"])
        .filter(F.col("hub") <= F.col("shard"))
        .groupBy("node", "n_shingles", "hub")
        .count()
        .groupBy("node", "n_shingles")
        .agg(F.min_by("hub", F.struct(-F.col("count"), "hub")).alias("shard"))
    )


def colocate_large_components(
    sets: DataFrame, components: DataFrame, shard_shingles: int
) -> DataFrame:
    """Reassign shards so that each component larger than a shard is contiguous.

    Its sets get a ``crowd`` id, which is negative to avoid colliding with node or shard ids. All
    other sets sort last, so they cause no members of large components to be routed to their shards.
    """
    members = sets.select("node", "set_key", "home", "n_shingles").join(
        components, "node", "left"
    )
    large_components = (
        members.groupBy("component")
        .agg(F.sum("n_shingles").alias("size"))
        .filter(F.col("size") > shard_shingles)
        .select("component", (-1 - F.col("component")).alias("crowd"))
    )
    members = lookup_join(members, large_components, ["component"], "left").drop(
        "node", "component"
    )
    assignments = assign_set_shards(
        staged(members), shard_shingles, [F.asc_nulls_last("crowd")]
    )
    assignments = broadcast_if_small(
        assignments.drop("home", "n_shingles"), assignments.count(), row_bytes=80
    )
    return sets.drop("node", "shard").join(assignments, "set_key")


def build_cross_component_routes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the routes needed to find every edge except those within one large component."""
    postings = _build_postings(sets, "crowd")
    shard_index = postings.groupBy("shingle", "crowd", "shard").agg(
        F.min("node").alias("earliest")
    )
    component_index = shard_index.groupBy("shingle", "crowd").agg(
        F.min("earliest").alias("first_holder")
    )
    queries = postings.drop("shard").withColumnRenamed("crowd", "own_crowd")
    candidates = lookup_join(queries, component_index, ["shingle"])
    candidates = candidates.filter(
        "first_holder < node AND (crowd = own_crowd) IS NOT TRUE"
    )
    return _filter_candidate_routes(
        lookup_join(candidates, shard_index, ["shingle", "crowd"]), threshold
    )


def deal(sets: DataFrame, routes: DataFrame, shard_shingles: int) -> DataFrame:
    """Assign sets to shard replicas: indexed sets go to every replica and each query to one."""
    replicas = F.ceil(F.sum("n_shingles") / shard_shingles).alias("replicas")
    loads = staged(routes.groupBy("shard").agg(replicas))
    loads = broadcast_if_small(loads, loads.count(), row_bytes=32)
    hashed_replica = F.pmod(F.xxhash64("node"), "replicas")
    all_replicas = F.explode(F.sequence(F.lit(0), F.col("replicas") - 1))
    queries = routes.join(loads, "shard").select(
        "node", "shard", hashed_replica, F.lit(True)
    )
    indexed = sets.join(loads, "shard").select(
        "node", "shard", all_replicas, F.lit(False)
    )
    assignments = staged(
        queries.union(indexed)
        .toDF("node", "shard", "replica", "is_query")
        .groupBy("node", "shard", "replica")
        .agg(F.max("is_query").alias("is_query"))
    )
    return (
        sets.select("node", "copies", "text", F.col("shard").alias("own_shard"))
        .join(
            broadcast_if_small(assignments, assignments.count(), row_bytes=64), "node"
        )
        .withColumn("is_indexed", F.col("shard") == F.col("own_shard"))
    )


def _build_postings(sets: DataFrame, *passthrough_cols: str) -> DataFrame:
    shingle = F.explode("prefix").alias("shingle")
    return sets.select("node", "n_shingles", "shard", *passthrough_cols, shingle)


def _filter_candidate_routes(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Reduce ``candidates`` (one row per set, prefix shingle and shard containing it) to routes.

    A shard must contain as many of the prefix shingles as the smallest possible match would share.
    In a large corpus, this avoids shuffling a text to every shard that shares a phrase with it.
    """
    numerator, denominator = (threshold / SHINGLES_PER_EXTRA).as_integer_ratio()
    return (
        candidates.filter(F.col("earliest") < F.col("node"))
        .groupBy("node", "n_shingles", "shard")
        .count()
        .filter(f"count > n_shingles * {numerator} div {denominator}")
        .drop("count")
    )
