"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    every,
    explode,
    first,
    greatest,
    lag,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from featloom.session import materialize, parallelism

EDGES_PER_TASK = 1_000_000


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``0..size - 1`` with the smallest node in its connected component."""
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a minimal set that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[label_components(len(nodes), *np.split(endpoints, 2))]
    return nodes[roots != nodes], roots[roots != nodes]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the ``(node, parent)`` edges with its smallest reachable node as ``component_id``.

    Nodes are hash-partitioned into groups. In each iteration, a task takes the edges incident to its group and
    rewrites each local component as a two-level star: nodes point to the smallest node in their group, and only
    those leaders point to the root. Iterations repeat until convergence, which is roughly logarithmic in the
    longest path. The root of a huge component causes no skew, since it receives only one edge from each group.
    """
    edges = materialize(
        edges.select(greatest("node", "parent"), least("node", "parent")).toDF(
            "node", "parent"
        )
    )
    num_groups = max(
        parallelism(edges.sparkSession), 2 * edges.count() // EDGES_PER_TASK
    )
    group_cols = {
        f"{col}_group": pmod(xxhash64(col), lit(num_groups)).cast("int")
        for col in ("node", "parent")
    }
    while True:
        routed_edges = _reduce_hub_skew(edges.withColumns(group_cols)).withColumns(
            group_cols
        )
        routed_edges = routed_edges.withColumn(
            "group", explode(array_distinct(array(*group_cols)))
        )
        stars = materialize(
            routed_edges.repartitionById(num_groups, "group").mapInArrow(
                _rewire,
                "node BIGINT, parent BIGINT, component_id BIGINT, settled BOOLEAN",
            )
        )
        if stars.agg(every("settled")).first()[0] is not False:
            return stars.filter(F.col("component_id").isNotNull()).select(
                "node", "component_id"
            )
        edges = stars.filter(F.col("parent").isNotNull()).select("node", "parent")


def _reduce_hub_skew(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and, per parent and group, keep the smallest node's edge and point its siblings at it."""
    window = Window.partitionBy("parent", "node_group").orderBy("node")
    ranked = edges.withColumns(
        {"least": first("node").over(window), "previous": lag("node").over(window)}
    )
    parent = when(F.col("previous").isNull(), F.col("parent")).otherwise(F.col("least"))
    return ranked.filter(~F.col("node").eqNullSafe(F.col("previous"))).select(
        "node", parent.alias("parent")
    )


def _rewire(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)

    def concat_endpoints(suffix: str) -> np.ndarray:
        return np.concatenate(
            [edges[f"node{suffix}"].to_numpy(), edges[f"parent{suffix}"].to_numpy()]
        )

    nodes, first_idx, endpoints = np.unique(
        concat_endpoints(""), return_index=True, return_inverse=True
    )
    group = concat_endpoints("_group")[first_idx]
    is_local = group == edges["group"][0].as_py()
    low, high = np.sort(endpoints.reshape(2, -1), axis=0)
    node_idx = np.arange(len(nodes))
    root = label_components(len(nodes), low, high)

    _, leaders, leader_idx = np.unique(
        root * (group.max() + 1) + group, return_index=True, return_inverse=True
    )
    parent = np.where(leaders[leader_idx] == node_idx, root, leaders[leader_idx])
    # Leave an existing edge to a root in another group to that group, which may have found a smaller root.
    is_redundant = parent == node_idx
    is_redundant[high[(low == root[high]) & (low == parent[high]) & ~is_local[low]]] = (
        True
    )
    # Two groups have converged when both use the smaller endpoint of each edge between them as the root.
    cross_group_low = low[group[low] != group[high]]
    yield pa.record_batch(
        {
            "node": nodes,
            "parent": pa.array(nodes[parent], mask=is_redundant),
            "component_id": pa.array(nodes[root], mask=~is_local),
            "settled": np.full(
                len(nodes), np.array_equal(root[cross_group_low], cross_group_low)
            ),
        }
    )
