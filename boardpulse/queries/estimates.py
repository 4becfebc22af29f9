"""Sketch-based approximate queries. Tests check their error bounds against exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardpulse.operators import sketches
from boardpulse.sources.tables import ForumData
from boardpulse.sources.workspace import new_scratch_path


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and merge them to estimate active users over longer periods."""
    sketch_dir = new_scratch_path(spark, "user-sketches")
    daily_sketches = sketches.daily_user_sketches(ForumData(spark, data_dir).logs)
    daily_sketches.write.parquet(sketch_dir)
    return sketches.active_users_from_sketches(
        spark.read.schema(daily_sketches.schema).parquet(sketch_dir)
    )


def approx_weekly_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each week's active users are retained in each later week."""
    return sketches.approx_weekly_return(ForumData(spark, data_dir).logs)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail quantiles of session duration; the report only has the mean."""
    return sketches.approx_session_quantiles(ForumData(spark, data_dir).logs)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users and topics account for a disproportionate share of monthly traffic."""
    return sketches.approx_heavy_hitters(ForumData(spark, data_dir).logs)
