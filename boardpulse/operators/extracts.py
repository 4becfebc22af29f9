"""Filter, combine and enrich the input logs for a job."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.exceptions import NoLogsError
from boardpulse.functions.events import is_anonymous, is_auth
from boardpulse.functions.times import to_day
from boardpulse.model import LOGS
from boardpulse.operators.calendar import (
    filter_by_period,
    period_calendar,
    with_previous_day,
)
from boardpulse.operators.skew import lookup, deduplicate_by_key, union_all
from boardpulse.period import Period


def require_logs(logs: DataFrame, period: Period) -> None:
    """Raise ``NoLogsError`` if the period has no logs. The scan stops at the first match."""
    if filter_by_period(logs, period).isEmpty():
        raise NoLogsError(f"there are no logs for {period}")


def data_availability(logs: DataFrame, period: Period) -> DataFrame:
    """Return each day's row count and time range, and whether it and the previous day have logs."""
    scan_period = period.with_lookback(1)
    daily_stats = (
        filter_by_period(logs, scan_period)
        .groupBy(to_day().alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
        )
    )
    all_days = (
        period_calendar(logs.sparkSession, scan_period)
        .join(daily_stats, "day", "left")
        .fillna(0)
    )
    return (
        with_previous_day(all_days, previous_rows="row_count")
        .filter(F.col("day") >= period.first)
        .withColumn("available", F.col("row_count") > 0)
        .withColumn("previous_day_available", F.col("previous_rows") > 0)
        .drop("previous_rows")
    )


def auth_events(logs: DataFrame) -> DataFrame:
    """Return the login and logout events."""
    return logs.filter(is_auth())


def enrich_logs(
    logs: DataFrame, users: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add ``username`` and ``known_user`` to every log row; an unknown user has a null name."""
    usernames = users.select("user_id", "username", F.lit(True).alias("known_user"))
    enriched = lookup(
        logs, usernames, ["user_id"], spread_by="log_time", skewed_like=skewed_like
    )
    return enriched.fillna({"known_user": False})


def known_user_logs(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Inner-join the logs to ``users``, keeping all user columns."""
    return lookup(logs, users, ["user_id"], spread_by="log_time", how="inner")


def extract_logs(logs: DataFrame, users: DataFrame, period: Period) -> DataFrame:
    """Return enriched logs for a period plus a one-day lookback, flagged by ``is_lookback``."""
    period_logs = filter_by_period(logs, period.with_lookback(1)).select(*LOGS.columns)
    return enrich_logs(period_logs, users).withColumn(
        "is_lookback", to_day() < period.first
    )


def union_logs(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union stored and incoming logs, tagging each row's ``origin``. Duplicates are kept."""
    return union_all(
        [
            stored.select(*LOGS.columns, F.lit("stored").alias("origin")),
            incoming.select(
                *LOGS.columns, F.lit("incoming").alias("origin"), "batch_id"
            ),
        ]
    )


def deduplicate_log_records(
    records: DataFrame, keep: Literal["first", "last"]
) -> DataFrame:
    """Deduplicate incoming log records by key, keeping the first or last one received."""
    sort_key = F.col("record_no") if keep == "first" else F.bitwise_not("record_no")
    # Put log_time first so the sort rarely has to compare the identical IDs of a hot user.
    return deduplicate_by_key(records, ["log_time", "user_id"], lowest=sort_key)


def get_member_ids(users: DataFrame, *incoming_users: DataFrame) -> DataFrame:
    """Return each ``user_id`` that has a username in the user table or any incoming record."""
    member_ids = (
        union_all([users, *incoming_users]).filter(~is_anonymous()).select("user_id")
    )
    return member_ids.distinct() if incoming_users else member_ids


def with_anonymous_flag(user_counts: DataFrame, member_ids: DataFrame) -> DataFrame:
    """Add ``anonymous`` to data pre-aggregated to a few rows per user and day or hour.

    This join relies on pre-aggregation to avoid hot keys. Use :func:`enrich_logs` for raw rows.
    """
    member_flags = member_ids.select("user_id", F.lit(False).alias("anonymous"))
    return user_counts.join(member_flags, "user_id", "left").fillna({"anonymous": True})
