"""Server error analysis: affected users, error reasons and incident detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions.events import failed
from boardpulse.functions.json_text import string_member
from boardpulse.functions.ratios import fraction
from boardpulse.functions.times import to_day, truncate_to_hour, interval_literal
from boardpulse.operators.alerts import THRESHOLDS
from boardpulse.operators.calendar import filter_by_period
from boardpulse.operators.skew import lookup
from boardpulse.period import Period
from boardpulse.sources.workspace import materialize


def error_analysis(logs: DataFrame, period: Period) -> DataFrame:
    """Summarize a period's errors per day and user, with the event type that failed most often."""
    errors_by_type = (
        filter_by_period(logs, period)
        .filter(failed())
        .groupBy(to_day().alias("day"), "user_id", "event_type")
        .agg(
            F.count("*").alias("errors"),
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
        )
    )
    sort_key = F.struct((-F.col("errors")).alias("rank"), "event_type")
    return errors_by_type.groupBy("day", "user_id").agg(
        F.sum("errors").alias("errors"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min(sort_key).event_type.alias("top_event"),
    )


def error_reasons(logs: DataFrame) -> DataFrame:
    """Count errors per day, event type and ``reason`` from the response details (null if absent)."""
    reason = string_member(F.col("response_details"), "reason")
    return (
        logs.filter(failed())
        .groupBy(to_day().alias("day"), "event_type", reason.alias("reason"))
        .agg(
            F.count("*").alias("errors"),
            F.count_distinct("user_id").alias("affected_users"),
        )
    )


def error_incidents(
    logs: DataFrame, threshold: float = THRESHOLDS["error_rate"], min_responses: int = 5
) -> DataFrame:
    """Find consecutive hours with an error rate above ``threshold`` and count the affected users."""
    hour = F.col("hour")
    one_hour = interval_literal(timedelta(hours=1))
    # The windows process at most 24 rows per day, regardless of traffic. Gaps and islands: the hour
    # minus its row number is constant across consecutive hours, so it identifies the incident.
    row_number = F.row_number().over(Window.orderBy("hour"))
    incident_window = Window.partitionBy("incident")
    incident_hours = materialize(
        logs.groupBy(truncate_to_hour().alias("hour"))
        .agg(F.count("*").alias("responses"), F.count_if(failed()).alias("errors"))
        .withColumn("rate", fraction("errors", "responses"))
        .filter((F.col("responses") >= min_responses) & (F.col("rate") > threshold))
        .withColumn("incident", hour - row_number * one_hour)
        .select(
            "hour",
            "rate",
            F.min(hour).over(incident_window).alias("start_time"),
            F.max(hour + one_hour).over(incident_window).alias("end_time"),
            F.sum("responses").over(incident_window).alias("responses"),
        )
    )
    errors = logs.filter(failed()).withColumn("hour", truncate_to_hour())
    return (
        lookup(errors, incident_hours, ["hour"], spread_by="log_time", how="inner")
        .groupBy("start_time", "end_time", "responses")
        .agg(
            F.count("*").alias("errors"),
            F.count_distinct("user_id").alias("affected_users"),
            F.max("rate").alias("peak_error_rate"),
        )
    )
