"""Seasonal forecast of hourly event volume."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions.times import (
    to_day,
    truncate_to_hour,
    interval_literal,
    timestamp_ntz_literal,
)
from boardpulse.operators.skew import top_k_per_group
from boardpulse.period import Period
from boardpulse.sources.workspace import materialize


def forecast_hourly_load(
    logs: DataFrame, period: Period, recent_weeks: int = 3
) -> DataFrame:
    """Return ``predicted`` and ``actual`` event counts per event type and hour of ``period``.

    Only rows before the period are used for training. A prediction is the product of

    - the weekday's volume: the median of its last ``recent_weeks`` days with logs,
    - the event type's share of daily volume, and
    - the hour's share of daily volume.

    Shares are averaged with equal weight per day, so a spam spike gets no extra weight. Days
    without logs are treated as outages and excluded. The log is scanned once, into hourly counts.
    """
    hourly_counts = materialize(
        logs.groupBy("event_type", truncate_to_hour().alias("hour_start")).agg(
            F.count("*").alias("actual")
        )
    )
    calendar_cols = {
        "hour": F.hour("hour_start"),
        "weekday": F.weekday(to_day("hour_start")),
    }
    history = (
        hourly_counts.filter(F.col("hour_start") < timestamp_ntz_literal(period.start))
        .withColumns({"day": to_day("hour_start"), **calendar_cols})
        .withColumn(
            "share", F.col("actual") / F.sum("actual").over(Window.partitionBy("day"))
        )
    )
    daily_volumes = history.groupBy("weekday", "day").agg(
        F.sum("actual").alias("volume")
    )
    day_count, median_volume = daily_volumes.agg(
        F.count("*"), F.median("volume")
    ).first()
    recent_volumes = top_k_per_group(
        daily_volumes, ["weekday"], [F.desc("day")], recent_weeks
    )
    weekday_volumes = recent_volumes.groupBy("weekday").agg(
        F.median("volume").alias("volume")
    )

    def compute_mean_share(group_col: str) -> DataFrame:
        mean = F.try_divide(F.sum("share"), F.lit(day_count))
        return history.groupBy(group_col).agg(mean.alias(f"{group_col}_share"))

    one_hour = interval_literal(timedelta(hours=1))
    hours = F.sequence(
        timestamp_ntz_literal(period.start),
        timestamp_ntz_literal(period.end) - one_hour,
        one_hour,
    )
    volume = F.coalesce("volume", F.lit(median_volume))
    return (
        compute_mean_share("event_type")
        .withColumn("hour_start", F.explode(hours))
        .withColumns(calendar_cols)
        .join(compute_mean_share("hour"), "hour", "left")
        .join(weekday_volumes, "weekday", "left")
        .join(hourly_counts, ["event_type", "hour_start"], "left")
        .fillna(0, subset=["actual", "hour_share"])
        .withColumn(
            "predicted", volume * F.col("event_type_share") * F.col("hour_share")
        )
        .select("event_type", "hour_start", "actual", "predicted")
    )
