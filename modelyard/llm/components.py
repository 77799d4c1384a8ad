"""Distributed connected components for graphs whose edges may not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import broadcast_or_salted_join, settle

EDGE_SCHEMA = "node long, parent long"


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Contract edges to a star forest, with one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, roots = (
        endpoints[: len(left)],
        endpoints[len(left) :],
        np.arange(len(nodes)),
    )
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each non-root node to the root of its component, given edges from a ``node`` to a smaller ``parent``.

    In each iteration, every task contracts about ``edges_per_task`` edges into stars, then pointer jumping replaces
    each parent with its own parent. Edges are partitioned by their larger endpoint to avoid skew on the hub of a
    large component.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _batches_to_tables(batches, 2 * edges_per_task):
            yield contract_to_stars(
                table["node"].to_numpy(), table["parent"].to_numpy()
            )

    edges = settle(edges)
    while True:
        partitioned_edges = edges.repartition(
            edges.count() // edges_per_task + 1, "node"
        ).sortWithinPartitions("node")
        edges = settle(partitioned_edges.mapInArrow(contract_partition, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        min_parents = settle(
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        with_grandparents = broadcast_or_salted_join(
            edges, min_parents, "parent", "left"
        )
        edges = with_grandparents.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").count() == 0


def _batches_to_tables(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= target_rows:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)
