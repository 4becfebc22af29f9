"""PageRank over the reply graph.

The rank of dangling nodes (users who wrote no replies) is redistributed uniformly, like the base
score. The ranks are therefore proportional to the solution of
``score = 1 + damping * inflow(score)``, in which dangling nodes need no special handling. This
formulation has two further advantages:

- Users who received no replies score exactly 1, so only authors with replies are iterated over.
- It provides an error bound: if another iteration changes no score by more than ``e``, every score
  has a relative error of at most ``e``.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.exceptions import ConvergenceError
from boardpulse.graphs.replies import count_replies
from boardpulse.operators.skew import (
    find_hot_key_hashes,
    lookup,
    salted_join,
    union_all,
)
from boardpulse.sources.workspace import Workspace, materialize

# Scores are checkpointed and tested for convergence after this many iterations.
ITERATIONS_PER_CHECK = 6

REPLY_COUNT_COLUMNS = ("replies_written", "replies_received")


def _count_replies_per_user(replies: DataFrame) -> DataFrame:
    written = replies.select("writer", "replies").toDF("user_id", "replies_written")
    received = replies.select("author", "replies").toDF("user_id", "replies_received")
    return (
        union_all([written, received])
        .groupBy("user_id")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in REPLY_COUNT_COLUMNS])
    )


def _hash_node_id(id_column: str, seed: int) -> Column:
    """Hash a user id to a more compact 64-bit node id for use in the iterations."""
    return F.xxhash64(F.lit(seed), id_column)


def _find_collision_free_seed(users: DataFrame) -> int:
    def is_collision_free(seed: int) -> bool:
        return (
            users.groupBy(_hash_node_id("user_id", seed))
            .count()
            .filter("count > 1")
            .isEmpty()
        )

    return next(filter(is_collision_free, count()))


@dataclass(frozen=True)
class _AuthorGraph:
    """The subgraph of authors who received replies.

    Each edge in ``links`` holds the ``share`` of its ``source``'s score that goes to ``node``.
    ``authors`` holds each node's constant ``inflow`` from users outside the subgraph and a
    ``writes`` flag indicating whether it has outgoing edges.
    """

    authors: DataFrame
    links: DataFrame
    hot_sources: list[int]

    def step(self, scores: DataFrame, damping: float) -> DataFrame:
        """Run one PageRank iteration and return each author's updated ``score``."""
        sources = scores.select(F.col("node").alias("source"), "score")
        joined = salted_join(
            self.links, sources, ["source"], "node", self.hot_sources, how="inner"
        )
        contribution = (F.col("share") * F.col("score")).alias("inflow")
        return (
            union_all([self.authors, joined.select("node", contribution)])
            .groupBy("node")
            .agg(
                F.max("writes").alias("writes"),
                (1 + damping * F.sum("inflow")).alias("score"),
            )
        )


def _build_author_graph(
    replies: DataFrame, users: DataFrame, seed: int, workspace: Workspace
) -> _AuthorGraph:
    has_in_edges = F.col("replies_received") > 0
    writers = users.withColumnRenamed("user_id", "writer")
    edges = workspace.save(
        lookup(replies, writers, ["writer"], spread_by="author").select(
            F.when(has_in_edges, _hash_node_id("writer", seed)).alias("source"),
            _hash_node_id("author", seed).alias("node"),
            (F.col("replies") / F.col("replies_written")).alias("share"),
        )
    )
    author_nodes = users.filter(has_in_edges).select(
        _hash_node_id("user_id", seed).alias("node"),
        (F.col("replies_written") > 0).alias("writes"),
    )
    authors = (
        union_all([author_nodes, edges.filter(F.col("source").isNull())])
        .groupBy("node")
        .agg(
            F.max("writes").alias("writes"),
            F.zeroifnull(F.sum("share")).alias("inflow"),
        )
    )
    edges = edges.dropna(subset="source")
    return _AuthorGraph(
        workspace.save(authors), edges, find_hot_key_hashes(edges, ["source"])
    )


def _run_pagerank(
    graph: _AuthorGraph,
    damping: float,
    tolerance: float,
    max_steps: int,
    workspace: Workspace,
) -> DataFrame:
    """Iterate until no author's score changes by more than ``tolerance``, and return the scores."""
    score = F.col("score")
    delta = score - F.col("before")
    outflow_rate = F.when(F.col("writes"), damping).otherwise(0)
    scores = graph.authors.withColumn("score", 1 + damping * F.col("inflow"))
    for _ in range(0, max_steps, ITERATIONS_PER_CHECK):
        for _ in range(ITERATIONS_PER_CHECK - 1):
            scores = graph.step(scores, damping)
        prev_scores = workspace.save(scores.select("node", "score"))
        scores, metrics = workspace.save_and_measure(
            graph.step(prev_scores, damping).join(
                prev_scores.toDF("node", "before"), "node"
            ),
            moved=F.zeroifnull(F.max(F.abs(delta))),
            kept=F.sum(score * (1 - outflow_rate)),
            still_to_come=F.sum(delta * outflow_rate),
        )
        if metrics["moved"] <= tolerance:
            return scores
        # The total score converges slowest. Rescale so that the score retained by the authors
        # equals their external inflow, as it does at the fixed point.
        scores = scores.withColumn(
            "score", score * (1 + metrics["still_to_come"] / metrics["kept"])
        )
    raise ConvergenceError(f"influence has not settled after {max_steps} steps")


def compute_user_influence(
    messages: DataFrame,
    topics: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    max_steps: int = 600,
) -> DataFrame:
    """Compute PageRank for each user in the reply graph, within relative error ``tolerance``."""
    with Workspace(messages.sparkSession) as workspace:
        replies = workspace.save(count_replies(messages, topics))
        users = workspace.save(_count_replies_per_user(replies))
        seed = _find_collision_free_seed(users)
        graph = _build_author_graph(replies, users, seed, workspace)
        # Tighten the tolerance, since normalizing by the total can double the relative error.
        scores = _run_pagerank(
            graph, damping, tolerance / (2 + tolerance), max_steps, workspace
        )
        user_scores = users.join(
            scores, _hash_node_id("user_id", seed) == F.col("node"), "left"
        )
        user_scores = materialize(
            user_scores.select("user_id", *REPLY_COUNT_COLUMNS, "score").fillna(
                {"score": 1.0}
            )
        )
    influence = F.col("score") / user_scores.agg(F.sum("score")).scalar()
    return user_scores.select(
        "user_id", *REPLY_COUNT_COLUMNS, influence.alias("influence")
    )
