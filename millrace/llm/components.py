"""Connected components of a graph represented as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from millrace.llm.frames import materialize, summarize

EDGE_SCHEMA = "node long, root long"
MAX_TASK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return ``(node, root)`` for each node with an edge to another node; the root is the smallest in its component.

    ``edges`` must have two non-null integer columns. Each task first contracts its edges into star graphs, at
    most ``max_task_edges`` at a time. If more than that many edges remain, roots are propagated with iterative
    joins. The number of iterations is logarithmic in the length of the longest path.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            if buffer and sum(map(len, buffer)) + len(batch) > max_task_edges:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
            buffer.append(batch)
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    contracted = materialize(
        edges.toDF("node", "root").mapInArrow(contract_partition, EDGE_SCHEMA), "links"
    )
    while contracted.rows > max_task_edges:
        contracted = materialize(_propagate_roots(contracted.table), "links")
        if contracted.table.filter("moved").isEmpty():
            break
    else:
        contracted = materialize(
            contracted.table.select("node", "root")
            .coalesce(1)
            .mapInArrow(contract_partition, EDGE_SCHEMA),
            "links",
        )
    return contracted.table.select("node", "root").union(
        contracted.table.select("root", "root").distinct()
    )


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the component root of each node in ``0 .. size - 1``, given the edges ``(left[i], right[i])``."""
    roots = np.arange(size)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), *np.split(endpoint_indices, 2))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _propagate_roots(edges: DataFrame) -> DataFrame:
    """Run one iteration of connect, shortcut and alter (Liu and Tarjan, 2019) over edges with ``node > root``.

    A node's parent is its smallest neighbour. The edge to the parent is shortcut to the grandparent, and the node's
    other edges are reattached to the parent. Only a minimum is aggregated per node, so high-degree nodes are safe.
    """
    parents = summarize(edges, "node", F.min("root").alias("parent"))
    joined = edges.join(parents, "node").join(
        parents.toDF("root", "beyond"), "root", "left"
    )
    is_parent_edge = col("root") == col("parent")
    src = when(is_parent_edge, col("node")).otherwise(col("parent"))
    dst = coalesce("beyond", "root")
    moved = (~is_parent_edge | col("beyond").isNotNull()).alias("moved")
    altered = joined.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root"), moved
    )
    return (
        altered.filter(col("node") != col("root"))
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
