"""Topic recommendations based on the recent views of similar users.

User-user or item-item similarity is quadratic for popular topics and highly active accounts.
Instead, users are assigned to a fixed number of clusters (the ``taste`` column), and topics are
ranked once per cluster. All work is linear in the number of distinct views.

The views are scanned many times, so their ids are encoded as the integers ``user`` and ``topic``.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.ratios import index_of_max, sum_if
from boardpulse.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    timestamp_ntz_literal,
)
from boardpulse.operators.histories import HistorySpec, with_running_aggregates
from boardpulse.operators.layouts import PartitionLayout
from boardpulse.operators.numbering import IdMapping
from boardpulse.operators.skew import lookup, top_k_per_group
from boardpulse.operators.topics import topic_views
from boardpulse.sources.workspace import Workspace, materialize

# Time decay: a view of this age has a quarter of the weight of a new one.
FADE_DAYS = 3
# Weight of a view from another cluster, relative to one from the user's own cluster.
OUTSIDER_WEIGHT = 0.05
# A user's candidates are generated in blocks of this size, which are distributed across tasks.
CANDIDATE_BLOCK = 10_000
# Approximate maximum of distinct views per task, so that its aggregates fit in memory.
READS_PER_TASK = 1_000_000


def _get_user_topic_views(views: DataFrame, before: date) -> DataFrame:
    """Return one row per user and viewed topic, with the ``freshness`` of the latest view."""
    age_days = micros_between(F.max("log_time"), timestamp_ntz_literal(before)) / (
        86_400 * MICROS_PER_SECOND
    )
    return views.groupBy("user", "topic").agg(
        ((1 + age_days / FADE_DAYS) ** -2).alias("freshness")
    )


def _reassign_groups(
    views: DataFrame, topic_layout: PartitionLayout, groups: int, workspace: Workspace
) -> DataFrame:
    """Reassign each user to the cluster most overrepresented among other viewers of their topics.

    Each user has one vote, split across their topics, so highly active accounts cannot dominate.
    ``views`` must be partitioned by ``topic_layout`` and include each user's ``read`` and ``taste``.
    """
    cluster_ids = range(groups)
    cluster = F.col("taste")
    votes = views.withColumn("vote", 1 / F.col("read"))
    topic_votes, metrics = workspace.save_and_measure(
        votes.groupBy("topic").agg(
            F.sum("vote").alias("all_votes"),
            F.array(*[sum_if(cluster == i, "vote") for i in cluster_ids]).alias(
                "votes"
            ),
        ),
        shares=F.array(
            *[F.sum(F.col("votes")[i]) / F.sum("all_votes") for i in cluster_ids]
        ),
    )

    peer_votes = [
        F.col("votes")[i] - (cluster == i).cast("int") * F.col("vote")
        for i in cluster_ids
    ]
    affinities = [
        F.sum(cluster_votes / F.col("all_votes")) for cluster_votes in peer_votes
    ]
    excess_affinity = F.zip_with(
        "pulls",
        F.lit(metrics["shares"]),
        lambda affinity, share: affinity / F.col("read") - share,
    )
    return (
        topic_layout.lookup(votes, topic_votes)
        .groupBy("user", "read")
        .agg(F.array(*affinities).alias("pulls"))
        .select("user", "read", excess_affinity.alias("excess"))
        .select("user", "read", index_of_max(F.col("excess")).alias("taste"))
    )


def _score_topics(
    views: DataFrame, topic_ids: DataFrame, topics: DataFrame, groups: int
) -> DataFrame:
    """Score every viewed, non-deleted topic for each cluster. ``score`` is always positive."""
    cluster_weights = F.array(
        *[sum_if(F.col("taste") == i, "freshness") for i in range(groups)]
    )
    active_topics = topics.filter(~F.col("is_deleted").eqNullSafe(True)).select(
        F.col("id").alias("topic_id")
    )
    score = (1 - OUTSIDER_WEIGHT) * F.col("inside") + OUTSIDER_WEIGHT * F.col("overall")
    return (
        views.groupBy("topic")
        .agg(F.sum("freshness").alias("overall"), cluster_weights.alias("insiders"))
        .join(topic_ids.join(active_topics, "topic_id"), "topic")
        .select(
            "topic",
            "topic_id",
            "overall",
            F.posexplode("insiders").alias("taste", "inside"),
        )
        .select("taste", "topic", "topic_id", score.alias("score"))
    )


def _rank_topics(scores: DataFrame, eligible_users: DataFrame) -> DataFrame:
    """Add each topic's zero-based ``rank`` within its cluster, sorting score ranges in parallel.

    Each ranking is truncated at the maximum ``last`` rank among the cluster's ``eligible_users``.
    """
    ranking_spec = HistorySpec.of(
        scores, ["taste"], [F.desc("score"), "topic_id"], -F.col("score")
    )
    max_ranks = eligible_users.groupBy("taste").agg(F.max("last").alias("last"))
    return (
        with_running_aggregates(scores, ranking_spec, sums={"rank": F.lit(1)})
        .join(F.broadcast(max_ranks), "taste")
        .filter(F.col("rank") <= F.col("last"))
        .drop("last")
    )


def _get_top_unread_ranks(
    eligible_users: DataFrame, views: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` ranks for each eligible user, excluding topics in their ``views``."""
    rank = F.col("rank")
    block_start = F.col("start")
    last_rank = F.col("last")
    viewed_ranks = (
        lookup(views, rankings, ["taste", "topic"], spread_by="user", how="inner")
        .filter(rank <= last_rank)
        .groupBy("user", (rank - rank % CANDIDATE_BLOCK).alias("start"))
        .agg(F.collect_list("rank").alias("taken"))
    )
    block_ranks = F.sequence(
        block_start, F.least(last_rank, block_start + CANDIDATE_BLOCK - 1)
    )
    unread_ranks = F.array_except(block_ranks, F.coalesce("taken", F.array()))
    candidates = (
        eligible_users.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_rank, F.lit(CANDIDATE_BLOCK)))
        )
        .repartition("user", "start")
        .join(viewed_ranks, ["user", "start"], "left")
        .select("user", "taste", F.explode(F.slice(unread_ranks, 1, k)).alias("rank"))
    )
    return top_k_per_group(candidates, ["user"], ["rank"], k)


def recommend_topics(
    logs: DataFrame,
    topics: DataFrame,
    before: date,
    k: int = 10,
    min_topics_read: int = 3,
    groups: int = 16,
    iterations: int = 4,
) -> DataFrame:
    """Recommend the top ``k`` unread, non-deleted topics for each eligible user.

    Users must have read at least ``min_topics_read`` topics. Only views prior to the ``before``
    date are used for training.
    """

    def filter_eligible(df: DataFrame) -> DataFrame:
        """Keep eligible users' rows and add ``last``, an upper bound on their top unread ranks."""
        return df.filter(F.col("read") >= min_topics_read).withColumn(
            "last", F.col("read") + k - 1
        )

    spark = logs.sparkSession
    with Workspace(spark) as workspace:
        views = topic_views(logs).filter(
            F.col("log_time") < timestamp_ntz_literal(before)
        )
        user_ids = IdMapping.of(views, "user_id", "user", workspace)
        topic_ids = IdMapping.of(views, "topic_id", "topic", workspace)
        encoded_views = topic_ids.apply(user_ids.apply(views, "log_time"), "log_time")
        distinct_views, metrics = workspace.save_and_measure(
            _get_user_topic_views(encoded_views, before), rows=F.count("*")
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(metrics["rows"] / READS_PER_TASK),
        )
        user_layout = PartitionLayout.of(
            distinct_views, "user", spread_by="topic", partitions=num_partitions
        )
        topic_layout = PartitionLayout.of(
            distinct_views, "topic", spread_by="user", partitions=num_partitions
        )

        with user_layout.hold(distinct_views) as views_by_user:
            initial_cluster = (
                F.pmod(F.xxhash64("user_id"), groups).cast("int").alias("taste")
            )
            view_counts = views_by_user.groupBy("user").agg(F.count("*").alias("read"))
            users = workspace.save(
                view_counts.join(user_ids.table.select("user", initial_cluster), "user")
            )
            for _ in range(iterations):
                with topic_layout.hold(
                    user_layout.lookup(views_by_user.drop("freshness"), users)
                ) as votes:
                    users = workspace.save(
                        _reassign_groups(votes, topic_layout, groups, workspace)
                    )

            with topic_layout.hold(
                user_layout.lookup(views_by_user, users)
            ) as views_by_topic:
                scores = workspace.save(
                    _score_topics(views_by_topic, topic_ids.table, topics, groups)
                )
                rankings = workspace.save(_rank_topics(scores, filter_eligible(users)))
                unread_ranks = _get_top_unread_ranks(
                    filter_eligible(users), filter_eligible(views_by_topic), rankings, k
                )
                top_ranks = workspace.save(
                    unread_ranks.join(user_ids.table, "user").drop("user")
                )

        recommendations = lookup(
            top_ranks, rankings, ["taste", "rank"], spread_by="user_id", how="inner"
        )
        return materialize(
            recommendations.select("user_id", "place", "topic_id", "score")
        )
