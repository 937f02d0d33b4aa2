"""Compute the k-core of the user-item graph by applying the support filter until convergence."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.operators.interactions import MIN_SUPPORT
from shelfwise.operators.skew import lookup_join
from shelfwise.operators.tables import count_by
from shelfwise.scratch import staged

_EDGE_COLUMNS = ("source", "target")


def k_core(interactions: DataFrame, k: int = MIN_SUPPORT) -> DataFrame:
    """Return the largest subset of interactions where every user and item has at least ``k`` rows.

    Each iteration prunes nodes with support below ``k``. Most cascades end quickly; when an
    iteration finds more than half as many low-support nodes as the previous one, it also prunes
    whole chains of dependent nodes. Iterations use one count-weighted edge per user-item pair, and
    the full rows are joined back at the end.
    """
    # A one-letter prefix prevents collisions between user and item ids.
    node_ids = [F.concat(F.lit("u"), "user_id"), F.concat(F.lit("i"), "item_id")]
    keyed_df = interactions.withColumns(dict(zip(_EDGE_COLUMNS, node_ids, strict=True)))
    links = staged(count_by(keyed_df, *_EDGE_COLUMNS))
    prev_low_support_count = math.inf
    while True:
        node_support = (
            links.select(F.explode(F.array(*_EDGE_COLUMNS)).alias("node"), "row_count")
            .groupBy("node")
            .agg(F.sum("row_count").alias("support"))
        )
        nodes_to_prune = staged(
            node_support.filter(F.col("support") < k).select("node")
        )
        if not (low_support_count := nodes_to_prune.count()):
            return lookup_join(keyed_df, links, _EDGE_COLUMNS, "left_semi").drop(
                *_EDGE_COLUMNS
            )
        if 2 * low_support_count > prev_low_support_count:
            nodes_to_prune = staged(
                nodes_to_prune.union(
                    _dominoes(links, staged(node_support), nodes_to_prune, k)
                )
            )
        for endpoint in _EDGE_COLUMNS:
            links = lookup_join(
                links, nodes_to_prune.toDF(endpoint), [endpoint], "left_anti"
            )
        links = staged(links)
        prev_low_support_count = low_support_count


def _dominoes(
    links: DataFrame, node_support: DataFrame, low_support_nodes: DataFrame, k: int
) -> DataFrame:
    """Find the nodes reachable from a low-support node through critical edges.

    An edge is critical if removing it leaves both endpoints with support below ``k``. Removals
    cascade along such edges in both directions, so their connected components can be pruned whole,
    regardless of their length or how many partitions they span.
    """
    for endpoint in _EDGE_COLUMNS:
        links = lookup_join(links, node_support.toDF(endpoint, "support"), [endpoint])
        links = links.filter(F.col("support") - F.col("row_count") < k).drop("support")
    components = connected_components(links)
    components_to_prune = (
        components.join(low_support_nodes, "node", "left_semi")
        .select("component")
        .distinct()
    )
    return lookup_join(
        components, components_to_prune, ["component"], "left_semi"
    ).select("node")
