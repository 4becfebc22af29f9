"""Date filters for the log, date spines and helpers for daily tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.functions.times import to_day, format_year_month, timestamp_ntz_literal
from boardpulse.period import Period


def filter_by_period(logs: DataFrame, period: Period) -> DataFrame:
    """Return the log rows within ``period``.

    Filters use untransformed columns to allow predicate pushdown. Stored logs also have
    ``log_month`` for partition pruning and ``log_date`` for skipping Parquet row groups.
    """
    log_time = F.col("log_time")
    filtered = logs.filter(
        (log_time >= timestamp_ntz_literal(period.start))
        & (log_time < timestamp_ntz_literal(period.end))
    )
    if "log_month" in logs.columns:
        month_range = format_year_month(period.first), format_year_month(period.last)
        filtered = filtered.filter(F.col("log_month").between(*month_range))
    if "log_date" in logs.columns:
        filtered = filtered.filter(F.col("log_date").between(period.first, period.last))
    return filtered


def filter_by_days(logs: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the log rows for the given days, which need not be consecutive."""
    if "log_month" in logs.columns:
        logs = logs.filter(
            F.col("log_month").isin(sorted({format_year_month(day) for day in days}))
        )
    day = F.col("log_date") if "log_date" in logs.columns else to_day()
    return logs.filter(day.isin(sorted(days)))


def collect_distinct_days(df: DataFrame, time_col: str = "log_time") -> set[date]:
    """Collect the distinct days in ``df`` to the driver. The date range bounds the result size."""
    return {
        row.day
        for row in df.select(to_day(time_col).alias("day"))
        .dropna()
        .distinct()
        .collect()
    }


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Expand each day by ``before`` earlier and ``after`` later days, within the valid date range."""
    return {
        day + timedelta(days=offset)
        for day in days
        for offset in range(-before, after + 1)
        if date.min.toordinal() <= day.toordinal() + offset <= date.max.toordinal()
    }


def period_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build a date spine with one ``day`` row for each day of the period."""
    offsets = spark.range(period.day_count, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(period.first), F.col("id").cast("int")).alias("day")
    )


def log_calendar(logs: DataFrame) -> DataFrame:
    """Build a date spine from the log's first ``day`` to its last, including days without events."""
    bounds = logs.agg(F.min("log_time").alias("first"), F.max("log_time").alias("last"))
    return bounds.select(
        F.explode(F.sequence(to_day("first"), to_day("last"))).alias("day")
    )


def with_previous_day(daily: DataFrame, **count_cols: str) -> DataFrame:
    """Add the previous calendar day's counts to a table with one row per ``day``.

    Each keyword maps a new column to its source column. A missing day counts as 0, whereas ``lag``
    would use an earlier day. Unlike a self-join, this computes ``daily`` only once.
    """
    day_offset = F.col("_ahead")
    return (
        daily.withColumn("_ahead", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("day", day_offset))
        .agg(
            F.max(F.when(day_offset == 0, F.struct(*daily.columns))).alias("_own"),
            *[
                F.sum(F.col(source) * day_offset).alias(name)
                for name, source in count_cols.items()
            ],
        )
        .filter(F.col("_own").isNotNull())
        .select("_own.*", *count_cols)
    )
