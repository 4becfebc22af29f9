"""Community detection on the reply graph using a parallel Louvain method (Blondel et al., 2008).

At each level, nodes move to the neighbouring community with the highest modularity gain, and then
each community is collapsed into one node of the next level. Only half of the nodes, chosen by hash,
may move in an iteration, because neighbours that move simultaneously would oscillate.
"""

from __future__ import annotations

from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.graphs.components import connected_components
from boardpulse.graphs.replies import count_replies
from boardpulse.operators.skew import lookup, union_all
from boardpulse.sources.workspace import Workspace, materialize


def _build_undirected_edges(replies: DataFrame) -> DataFrame:
    """Build edges in both directions between ``user_id`` and ``partner``, weighted by reply count.

    The iterations use the hashed ids, ``node`` and ``other``. Users whose hashes collide move as
    one node and are separated again when communities are split into connected components.
    """
    directions = F.array(
        F.struct(F.col("writer").alias("user_id"), F.col("author").alias("partner")),
        F.struct(F.col("author").alias("user_id"), F.col("writer").alias("partner")),
    )
    return (
        replies.select(F.inline(directions), "replies")
        .groupBy("user_id", "partner")
        .agg(F.sum("replies").alias("weight"))
        .withColumns({"node": F.xxhash64("user_id"), "other": F.xxhash64("partner")})
    )


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    return degrees.withColumn("community", F.col("node"))


def _run_local_moves(
    edges: DataFrame, nodes: DataFrame, total_weight: int, iteration: int
) -> DataFrame:
    """Move half of the nodes to their best community. The rest move in the next iteration."""
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    is_active = F.pmod(F.xxhash64("node", F.lit(iteration // 2)), 2) == iteration % 2
    active_edges = edges.filter(is_active & (F.col("node") != F.col("other")))
    neighbours = nodes.select(F.col("node").alias("other"), "community")
    candidates = (
        union_all(
            [lookup(active_edges, neighbours, ["other"], spread_by="node"), nodes]
        )
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("weight"), F.max("degree").alias("own"))
        .fillna(0)
    )
    candidates = lookup(candidates, volumes, ["community"], spread_by="node")
    candidates = lookup(
        candidates, nodes.drop("community"), ["node"], "community", skewed_like=edges
    )
    expected_weight = F.col("degree") / total_weight * (F.col("volume") - F.col("own"))
    best = F.max(
        F.struct((F.col("weight") - expected_weight).alias("gain"), "own", "community")
    )
    return candidates.groupBy("node", "degree").agg(best.community.alias("community"))


def _with_communities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each edge's endpoints with ``community`` and ``other_community``."""
    labels = nodes.select("node", "community")
    other_labels = labels.toDF("other", "other_community")
    labelled_edges = lookup(edges, labels, ["node"], spread_by="other")
    return lookup(
        labelled_edges, other_labels, ["other"], spread_by="node", skewed_like=edges
    )


def _aggregate_community_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum edge weights per pair of communities. Intra-community edges become a self-loop."""
    weights = (
        _with_communities(edges, nodes)
        .groupBy("community", "other_community")
        .sum("weight")
    )
    return weights.toDF("node", "other", "weight")


def _update_assignments(assignments: DataFrame, nodes: DataFrame) -> DataFrame:
    """Remap each user's community to the one it was merged into at this level."""
    community_mapping = nodes.select("node", "community").toDF("community", "into")
    joined = lookup(assignments, community_mapping, ["community"], spread_by="node")
    return joined.select("node", F.col("into").alias("community"))


def _compute_modularity(coarse_edges: DataFrame, total_weight: int) -> float:
    """Compute modularity from a coarsened graph in which each node is a community."""
    share = F.col("weight") / total_weight
    internal_share = F.sum(F.when(F.col("node") == F.col("other"), share).otherwise(0))
    terms = coarse_edges.groupBy("node").agg(
        (internal_share - F.sum(share) ** 2).alias("part")
    )
    return terms.agg(F.sum("part")).first()[0] or 0.0


def _run_louvain(
    edges: DataFrame,
    total_weight: int,
    iterations_per_level: int,
    min_gain: float,
    workspace: Workspace,
) -> DataFrame:
    """Return each node's ``community`` once a level's modularity gain is at most ``min_gain``."""
    assignments = nodes = workspace.save(_init_singleton_communities(edges))
    modularity, iteration_counter = -1.0, count()
    while True:
        for iteration in islice(iteration_counter, iterations_per_level):
            nodes = workspace.save(
                _run_local_moves(edges, nodes, total_weight, iteration)
            )
        edges = workspace.save(_aggregate_community_edges(edges, nodes))
        gain = _compute_modularity(edges, total_weight) - modularity
        if gain > 0:
            assignments = workspace.save(_update_assignments(assignments, nodes))
        if gain <= min_gain:
            return assignments
        modularity += gain
        nodes = workspace.save(_init_singleton_communities(edges))


def detect_communities(
    messages: DataFrame,
    topics: DataFrame,
    iterations_per_level: int = 4,
    min_gain: float = 0.1,
) -> DataFrame:
    """Return the community and total replies (written and received) of each user in the graph.

    Levels are added while they raise modularity by more than ``min_gain``. Communities left
    disconnected by local moves are split into connected components, each identified by its minimum
    user id.
    """
    with Workspace(messages.sparkSession) as workspace:
        edges, metrics = workspace.save_and_measure(
            _build_undirected_edges(count_replies(messages, topics)),
            weight=F.sum("weight"),
        )
        assignments = _run_louvain(
            edges, metrics["weight"] or 1, iterations_per_level, min_gain, workspace
        )
        internal_edges = _with_communities(edges, assignments).filter(
            "community = other_community"
        )
        components = connected_components(
            internal_edges.select("user_id", "partner"), workspace
        )
        return materialize(
            edges.groupBy("user_id")
            .agg(F.sum("weight").alias("replies"))
            .join(components.toDF("user_id", "community_id"), "user_id", "left")
            .withColumn("community_id", F.coalesce("community_id", "user_id"))
        )
