"""Distributed connected components for graphs too large for a single task or machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit

from tillscope.llm.tasks import Batches, Columns, map_partitions, rebatch_by_group
from tillscope.operators.joins import join_summary
from tillscope.storage.scratch import Checkpoints, materialize

EDGE_SCHEMA = "node long, root long"

_EDGES_PER_BATCH = 500_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in place; ``roots`` maps nodes to their set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def label_components(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each class with its component's minimum node (``root``) and id (``component_id``).

    Each row of ``classes`` is an equivalence class of rows, with a unique ``node`` and its smallest
    row id in the nullable ``first_id``. ``edges`` connects classes and follows ``EDGE_SCHEMA``.
    """
    with Checkpoints() as checkpoints:
        with_roots = checkpoints.keep(
            classes.join(
                _contract_to_stars(edges, checkpoints), "node", "left"
            ).withColumn("root", coalesce("root", "node"))
        )
        components = checkpoints.keep(
            with_roots.groupBy("root").agg(
                F.min("first_id").alias("component_id"), count("*").alias("classes")
            )
        )
        return materialize(join_summary(with_roots, components, ["root"], "classes"))


def _contract_to_stars(edges: DataFrame, checkpoints: Checkpoints) -> DataFrame:
    """Contract each component to a star, with one edge from every other node to the smallest.

    Each iteration runs union-find within each task, then redirects every edge to its root's parent
    (pointer jumping). Path lengths halve per iteration, and the edge count never grows.
    """
    stale_checkpoints = []
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = checkpoints.keep(map_partitions(by_node, _merge_locally, EDGE_SCHEMA))
        checkpoints.release(*stale_checkpoints)
        endpoints = edges.select(
            col("node").alias("root"), col("root").alias("above")
        ).unionByName(edges.select("root"), allowMissingColumns=True)
        node_stats = checkpoints.keep(
            endpoints.groupBy("root").agg(
                F.min("above").alias("above"),
                count("above").alias("outgoing"),
                count_if(col("above").isNull()).alias("incoming"),
            )
        )
        if (
            node_stats.where(col("outgoing") + least("incoming", lit(1)) > 1).count()
            == 0
        ):
            return edges
        stale_checkpoints = [edges, node_stats]
        edges = join_summary(edges, node_stats, ["root"], "incoming").select(
            "node", coalesce("above", "root").alias("root")
        )


def _merge_locally(batches: Batches) -> Iterator[Columns]:
    for edges in rebatch_by_group(batches, ["node"], _EDGES_PER_BATCH):
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *np.split(node_idx, 2))
        is_child = nodes != nodes[roots]
        yield nodes[is_child], nodes[roots[is_child]]
