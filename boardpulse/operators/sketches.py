"""Approximate metrics from mergeable sketches. Tasks shuffle fixed-size summaries, not rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions.times import (
    MICROS_PER_SECOND,
    to_day,
    enclosing_periods,
    to_year_month,
    truncate_to_week,
)
from boardpulse.operators.sessions import auth_gaps, ends_session
from boardpulse.operators.skew import shuffle_partitions

# Sketches of 2^14 entries count distinct values with a standard error under 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}
# Tracking this many ids limits each count's error to 0.04% of the total.
TRACKED_IDS = 10_000


def _sketch_merge_bucket(logs: DataFrame) -> Column:
    """Bucket partitions for a two-stage merge, so that no single task merges every sketch."""
    return (F.spark_partition_id() % math.isqrt(shuffle_partitions(logs))).alias(
        "merge_group"
    )


def daily_user_sketches(logs: DataFrame) -> DataFrame:
    """Return each day's row count and a HyperLogLog sketch of its users (a few kilobytes).

    Ids are hashed first because the sketch would skip an empty string.
    """
    return logs.groupBy(to_day().alias("day")).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("user_sketch"),
    )


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users by day, week, month and overall from :func:`daily_user_sketches`."""
    return (
        sketches.select("*", enclosing_periods("day", "day", "week", "month", "all"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("active_users"),
        )
        .drop("period")
    )


def approx_weekly_return(logs: DataFrame) -> DataFrame:
    """Estimate weekly retention: the user counts and user overlap for every pair of weeks.

    Theta sketches support intersection, so one sketch per week is enough for all pairs.
    """
    weekly_sketches = (
        logs.select(
            "user_id", truncate_to_week().alias("week"), _sketch_merge_bucket(logs)
        )
        .groupBy("week", "merge_group")
        .agg(F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("sketch"))
        .groupBy("week")
        .agg(F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )
    last_week = F.max("week").over(Window.partitionBy())
    week_range = F.sequence("week", "last_week", F.expr("INTERVAL 7 DAYS"))
    week_pairs = weekly_sketches.withColumn("last_week", last_week).select(
        F.col("week").alias("first_week"),
        F.col("sketch").alias("first_sketch"),
        F.explode(week_range).alias("later_week"),
    )
    intersection = F.theta_intersection("first_sketch", "later_sketch")
    return (
        week_pairs.filter(F.col("later_week") > F.col("first_week"))
        .join(weekly_sketches.toDF("later_week", "later_sketch"), "later_week")
        .select(
            "first_week",
            "later_week",
            F.theta_sketch_estimate("first_sketch").alias("first_users"),
            F.theta_sketch_estimate("later_sketch").alias("later_users"),
            F.theta_sketch_estimate(intersection).alias("shared_users"),
        )
    )


def approx_session_quantiles(logs: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of session duration in seconds, by logout day."""
    duration_sec = F.col("gap_us") / MICROS_PER_SECOND
    estimates = F.percentile_approx(
        duration_sec, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        auth_gaps(logs)
        .filter(ends_session())
        .groupBy(to_day().alias("day"))
        .agg(
            F.count("*").alias("session_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_heavy_hitters(logs: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return users and topics whose estimated share of a month's rows is at least ``min_share``.

    The default includes every id with at least 0.5% of the rows and none with under 0.4%.
    """
    id_cols = {
        "user": F.col("user_id"),
        "topic": F.when(F.col("object_type") == "topic", F.col("object_id")),
    }
    # Upper bound on the number of ids that can reach min_share, even with maximum overestimation.
    top_k = math.ceil(1.25 / min_share)
    max_tracked = F.lit(TRACKED_IDS)
    summaries = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.count(key).alias("total_rows"),
            F.call_function("approx_top_k_accumulate", key, max_tracked).alias(
                "sketch"
            ),
        )
        for kind, key in id_cols.items()
    ]
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    return (
        logs.select("*", _sketch_merge_bucket(logs))
        .groupBy(to_year_month().alias("log_month"), "merge_group")
        .agg(F.array(*summaries).alias("summaries"))
        .select("log_month", F.inline("summaries"))
        .groupBy("log_month", "kind")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k)).alias(
                "top"
            ),
        )
        .select("*", F.inline("top").alias("key_id", "estimated_rows"))
        .dropna(subset="key_id")
        .filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
        .select("log_month", "kind", "key_id", "total_rows", "estimated_rows")
    )
