"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step merges every node into the node with the smallest hash among itself and its neighbours,
until no edges remain. A step removes a constant fraction of the nodes on average, so long chains
take logarithmically many steps, and high-degree nodes are only ever aggregated or looked up.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.skew import broadcast_if_small, lookup_join
from shelfwise.scratch import staged

_EDGE_COLUMNS = ("source", "target")


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in a ``(source, target)`` edge list.

    A component is identified by the id of one of its nodes.
    """
    links = _reduce_to_star_graphs(links, step=0)
    merge_history = []
    while (edge_count := links.count()) or not merge_history:
        merge_map = staged(_choose_merges(links, step=len(merge_history)))
        merge_history.append((merge_map, 2 * edge_count))
        links = _reduce_to_star_graphs(
            _contract_edges(links, broadcast_if_small(*merge_history[-1])),
            step=len(merge_history),
        )

    labels, max_nodes = merge_history.pop()
    for merge_map, step_max_nodes in reversed(merge_history):
        final_labels = broadcast_if_small(labels.toDF("component", "final"), max_nodes)
        labels = lookup_join(merge_map, final_labels, ["component"], "left")
        max_nodes = step_max_nodes
        labels = labels.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return staged(labels)


def _hash(node: str, step: int) -> Column:
    return F.xxhash64(F.lit(step), node)


def _choose_merges(links: DataFrame, step: int) -> DataFrame:
    symmetric_edges = links.union(links.select("target", "source")).toDF(
        "node", "other"
    )
    node_hash = _hash("node", step)
    neighbor_hash = _hash("other", step)
    representative = F.when(node_hash < neighbor_hash, F.col("node")).otherwise(
        F.col("other")
    )
    return (
        symmetric_edges.groupBy("node")
        .agg(F.min_by("other", neighbor_hash).alias("other"))
        .select("node", representative.alias("component"))
    )


def _contract_edges(links: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in _EDGE_COLUMNS:
        links = lookup_join(links, merge_map.toDF(endpoint, "merged"), [endpoint])
        links = links.withColumn(endpoint, F.col("merged")).drop("merged")
    return links.filter("source != target")


def _reduce_to_star_graphs(links: DataFrame, step: int) -> DataFrame:
    """Combine edges map-side before the shuffle, like a partial aggregation.

    Each Arrow batch is replaced by star graphs centred on the nodes with the smallest hashes. This
    preserves connectivity without duplicate edges, and the next step contracts each star at once.
    """

    def combine_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pa.concat_arrays(batch.columns[:2]).dictionary_encode()
            hashes = np.empty(len(nodes.dictionary), np.int64)
            hashes[nodes.indices] = pa.concat_arrays(batch.columns[2:])
            order = np.argsort(hashes)
            endpoints = np.argsort(order)[nodes.indices].reshape(2, -1)
            roots = np.arange(len(order))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
            node_ids = nodes.dictionary.take(order)
            yield pa.record_batch([node_ids, node_ids.take(roots)], _EDGE_COLUMNS)

    hashed_edges = links.select(
        *_EDGE_COLUMNS, *(_hash(endpoint, step) for endpoint in _EDGE_COLUMNS)
    )
    return staged(
        hashed_edges.mapInArrow(combine_edges, links.select(*_EDGE_COLUMNS).schema)
    )
