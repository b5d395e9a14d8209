"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from flightmart.operators.joins import join_skewed
from flightmart.sources.scratch import materialize, release, supersede
from flightmart.sources.shipping import ship_package

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected edge list ``(a, b)``.

    Node IDs are bigints, and each component is labelled with the ID of one of its nodes.

    Each pass merges every node into the neighbour with the lowest hash. That removes a fixed
    fraction of the nodes on average, so the number of passes is logarithmic in the longest path and
    each is cheaper than the last. No task has to hold all neighbours of a node. Once at most
    ``edges_per_task`` edges remain, a single task merges them.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not mappings or edges.count() > edges_per_task:
        mapping = materialize(_find_min_hash_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = edges
        for endpoint in ("a", "b"):
            contracted = join_skewed(
                contracted, mapping.toDF(endpoint, "_into"), endpoint
            )
            contracted = contracted.withColumn(endpoint, col("_into")).drop("_into")
        edges = supersede(edges, _normalize_edges(contracted))
    ship_package(edges.sparkSession)
    components = supersede(
        edges,
        edges.coalesce(1).mapInArrow(
            _merge_remaining_edges, "node bigint, component bigint"
        ),
    )

    # Propagate labels from the last pass to the first, so only the final join covers every node.
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "_into")
        labelled_nodes = join_skewed(mapping, final_labels, "component", "left").select(
            "node", coalesce("_into", "component").alias("component")
        )
        components = supersede(components, labelled_nodes)
        release(mapping)
    return components


def merge_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges ``(a, b)`` and the lowest node ID in each node's component."""
    nodes, endpoint_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return nodes, nodes[parent]


def _merge_remaining_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        a, b = (column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        yield pa.record_batch(list(merge_edges(a, b)), names=["node", "component"])


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(endpoints).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("offer"),
        least(hash_a, hash_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("offer", "rank").alias("component"))
