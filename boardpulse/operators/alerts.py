"""Metric checks: anomaly thresholds and range validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions.events import failed, is_event
from boardpulse.functions.ratios import array_median, fraction, sum_if
from boardpulse.functions.times import to_day
from boardpulse.operators.extracts import get_member_ids, with_anonymous_flag
from boardpulse.operators.report import TOLERANCE, unpivot_report

# A ratio triggers an alert when it is strictly above its threshold.
THRESHOLDS = {"anon_message_share": 0.8, "error_rate": 0.5}

# The numerator and denominator of each ratio.
RATIOS = {
    "anon_message_share": ("anon_messages", "messages"),
    "error_rate": ("errors", "responses"),
}

# Inclusive (min, max) bounds for each report metric; None means unbounded.
METRIC_RANGES = {
    "new_accounts": (0, None),
    "anon_messages_pct": (0, 100),
    "total_messages": (0, None),
    "topics_growth_pct": (-100, None),
    "avg_session_duration_sec": (0, None),
    "d1_retention_pct": (0, 100),
}


def _map_column_values(key_col: str, mapping: Mapping[str, float | None]) -> Column:
    """Look up the value of ``key_col`` in ``mapping`` and return the result as a double."""
    values = [F.lit(value).cast("double") for value in mapping.values()]
    return F.map_from_arrays(F.lit(list(mapping)), F.array(*values))[F.col(key_col)]


def traffic_totals(
    logs: DataFrame, member_ids: DataFrame, period_col: str, period_start: Column
) -> DataFrame:
    """Aggregate the four counts used by the ratios per ``period_start``, aliased as ``period_col``.

    Only messages need a user id, so all other rows are combined map-side before the shuffle.
    """
    is_message = is_event("write_message")
    counts = logs.groupBy(
        period_start.alias(period_col),
        F.when(is_message, F.col("user_id")).alias("user_id"),
    ).agg(
        F.count("*").alias("responses"),
        F.count_if(failed()).alias("errors"),
        F.count_if(is_message).alias("messages"),
    )
    return (
        with_anonymous_flag(counts, member_ids)
        .groupBy(period_col)
        .agg(
            *[F.sum(name).alias(name) for name in ("responses", "errors", "messages")],
            sum_if(F.col("anonymous"), "messages").alias("anon_messages"),
        )
    )


def alert_ratios(totals: DataFrame, period_col: str) -> DataFrame:
    """Return a ``(period_col, rule, value, base_count)`` row per ratio with a positive denominator."""
    ratios = [
        F.struct(
            F.lit(rule).alias("rule"),
            fraction(numerator, denominator).alias("value"),
            F.col(denominator).alias("base_count"),
        )
        for rule, (numerator, denominator) in RATIOS.items()
    ]
    return totals.select(period_col, F.inline(F.array(*ratios))).filter(
        F.col("base_count") > 0
    )


def threshold_breaches(
    totals: DataFrame,
    period_col: str = "day",
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> DataFrame:
    """Return the ratios that are strictly above their threshold."""
    return (
        alert_ratios(totals, period_col)
        .withColumn("threshold", _map_column_values("rule", thresholds))
        .filter(F.col("value") > F.col("threshold"))
        .select(period_col, "rule", "value", "threshold", "base_count")
    )


def adaptive_alerts(
    logs: DataFrame,
    users: DataFrame,
    lookback_days: int = 14,
    min_observations: int = 7,
    mad_multiplier: float = 5.0,
) -> DataFrame:
    """Flag daily ratios that are anomalously high compared with a trailing window.

    ``baseline`` is the median of the preceding days and ``spread`` is their median absolute
    deviation (MAD), so an earlier outage does not mask the next one.
    """
    ratios = alert_ratios(
        traffic_totals(logs, get_member_ids(users), "day", to_day()), "day"
    )
    rule_window = Window.partitionBy("rule").orderBy(F.unix_date("day"))
    lookback_window = rule_window.rangeBetween(-lookback_days, -1)
    history = F.col("history")
    baseline = F.col("baseline")
    excess = F.col("value") - (baseline + mad_multiplier * F.col("spread"))
    return (
        ratios.withColumn("history", F.collect_list("value").over(lookback_window))
        .withColumn(
            "baseline",
            F.when(F.size(history) >= min_observations, array_median(history)),
        )
        .withColumn(
            "spread", array_median(F.transform(history, lambda x: F.abs(x - baseline)))
        )
        .withColumn("is_anomaly", (excess > TOLERANCE).eqNullSafe(True))
        .drop("base_count", "history")
    )


def metric_range_checks(report: DataFrame) -> DataFrame:
    """Check each metric in a table with the report schema against its bounds. Nulls pass."""
    lower = _map_column_values(
        "metric", {name: low for name, (low, _) in METRIC_RANGES.items()}
    )
    upper = _map_column_values(
        "metric", {name: high for name, (_, high) in METRIC_RANGES.items()}
    )
    value = F.col("value")
    is_out_of_range = F.isnan(value) | (value < lower) | (value > upper)
    return unpivot_report(report).withColumns(
        {
            "lower_bound": lower,
            "upper_bound": upper,
            "in_range": ~is_out_of_range.eqNullSafe(True),
        }
    )
