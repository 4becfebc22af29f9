"""Topic growth and engagement metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions.events import is_event, is_topic_view, succeeded
from boardpulse.functions.ratios import percent_change
from boardpulse.functions.times import to_day, micros_between
from boardpulse.operators.calendar import log_calendar
from boardpulse.operators.extracts import get_member_ids
from boardpulse.operators.skew import lookup, top_k_per_group, union_all


def topic_views(logs: DataFrame) -> DataFrame:
    """Return successful topic views, with ``object_id`` renamed to ``topic_id``."""
    return logs.filter(is_topic_view()).withColumnRenamed("object_id", "topic_id")


def _aggregate_views(views: DataFrame, *group_cols: str) -> DataFrame:
    return views.groupBy(*group_cols).agg(
        F.count("*").alias("views"), F.count_distinct("user_id").alias("viewers")
    )


def top_topics_daily(logs: DataFrame, topics: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` topics by distinct viewers, with their titles."""
    view_counts = _aggregate_views(
        topic_views(logs).withColumn("day", to_day()), "day", "topic_id"
    )
    order = [F.desc("viewers"), F.desc("views"), F.asc("topic_id")]
    titles = topics.select(F.col("id").alias("topic_id"), "title")
    return (
        top_k_per_group(view_counts, ["day"], order, k)
        .join(titles, "topic_id", "left")
        .select("day", "place", "topic_id", "title", "viewers", "views")
    )


def topic_activity(
    topics: DataFrame, messages: DataFrame, logs: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each topic's view, message and participant counts, and its time to first reply.

    A reply is a message posted at or after topic creation by someone other than the topic's author.
    """
    topic_metadata = topics.select(
        F.col("id").alias("topic_id"),
        F.col("user_id").alias("author"),
        F.col("created_at").alias("opened_at"),
    )
    posts = lookup(messages, topic_metadata, ["topic_id"], spread_by="id", how="inner")
    members = get_member_ids(users).withColumn("is_member", F.lit(True))
    posts = lookup(posts, members, ["user_id"], spread_by="id", skewed_like=messages)
    elapsed_us = micros_between("opened_at", "created_at")
    is_author = (F.col("user_id") == F.col("author")).eqNullSafe(True)
    message_stats = posts.groupBy("topic_id").agg(
        F.count("*").alias("messages"),
        F.count_distinct("user_id").alias("writers"),
        F.count_if(F.col("is_member").isNull()).alias("anon_messages"),
        F.min(F.when((elapsed_us >= 0) & ~is_author, elapsed_us)).alias(
            "first_reply_us"
        ),
    )
    return (
        topic_metadata.select("topic_id")
        .join(_aggregate_views(topic_views(logs), "topic_id"), "topic_id", "left")
        .join(message_stats, "topic_id", "left")
        .fillna(0, subset=["views", "viewers", "messages", "writers", "anon_messages"])
    )


def live_topic_growth(topics: DataFrame, logs: DataFrame) -> DataFrame:
    """Return started and ended topic counts and live topic growth for each day of the log.

    A topic ends at its first successful deletion in the log, but never before it starts. Topics
    with a null ``created_at`` are treated as having always existed.
    """
    deletions = (
        logs.filter(is_event("delete_topic") & succeeded())
        .groupBy(F.col("object_id").alias("id"))
        .agg(to_day(F.min("log_time")).alias("deleted_on"))
    )
    start_day = to_day("created_at")
    starts = topics.select(start_day.alias("day"), F.lit(1).alias("started"))
    ends = topics.join(deletions, "id").select(
        F.greatest("deleted_on", start_day).alias("day"), F.lit(1).alias("ended")
    )
    daily = (
        union_all(
            [starts, ends, log_calendar(logs).withColumn("reported", F.lit(True))]
        )
        .groupBy("day")
        .agg(*[F.count(name).alias(name) for name in ("started", "ended", "reported")])
    )
    net_change = F.col("started") - F.col("ended")
    live_count = F.col("live_topics")
    # The unpartitioned window has only one row per day; undated topics (null day) sort first.
    return (
        daily.withColumn(
            "live_topics",
            F.sum(net_change).over(Window.orderBy(F.asc_nulls_first("day"))),
        )
        .withColumn("growth_pct", percent_change(live_count - net_change, live_count))
        .filter(F.col("reported") > 0)
        .drop("reported")
    )
