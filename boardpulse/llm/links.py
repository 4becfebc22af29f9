"""Helpers for near-duplicate detection: size-bounded blocking and connected components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.graphs.components import connected_components
from boardpulse.operators.skew import lookup
from boardpulse.sources.workspace import Workspace


def split_into_blocks(
    members: DataFrame,
    bucket_cols: Sequence[str],
    block_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Hash-partition each bucket by ``node`` into blocks of up to roughly ``block_size`` rows.

    Adds ``blocks``, the bucket's block count, and ``block``, the row's zero-based block index.
    No rows are dropped, regardless of bucket size.
    """
    block_counts = members.groupBy(*bucket_cols).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    large_buckets = workspace.save(block_counts.filter(F.col("blocks") > 1))
    with_block_counts = lookup(
        members, large_buckets, bucket_cols, spread_by="node"
    ).fillna(1, ["blocks"])
    return with_block_counts.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node in its component, given edges ``(left[i], right[i])``.

    This lets a task emit one edge per node, regardless of how many pairs it found.
    """
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        left, right = labels[left], labels[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return labels


def with_components(
    nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Label each ``node`` with its connected component in ``edges``.

    Adds ``root``, the component's minimum node, and ``component_id``, its minimum ``first_id``.
    """
    components = connected_components(edges, workspace)
    with_roots = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("component", "node")
    )
    with_roots = workspace.save(with_roots.drop("component"))
    component_stats = with_roots.groupBy("root").agg(
        F.min("first_id").alias("lowest"), F.count("*").alias("n")
    )
    non_singletons = workspace.save(component_stats.filter(F.col("n") > 1).drop("n"))
    labeled = lookup(with_roots, non_singletons, ["root"], spread_by="node")
    return labeled.withColumn("component_id", F.coalesce("lowest", "first_id")).drop(
        "lowest"
    )
