"""Common log queries. Each returns full rows with a 1-based row number in ``place``.

Timestamp ties are broken by ascending ``user_id``, regardless of the time sort direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions.events import failed, is_event
from boardpulse.functions.times import epoch_micros
from boardpulse.model import OBJECT_TYPES
from boardpulse.operators.histories import (
    HistorySpec,
    NamedColumns,
    user_timeline,
    with_running_aggregates,
)
from boardpulse.operators.skew import top_k_per_group


def _newest_first() -> list[Column]:
    return [F.desc("log_time"), F.asc("user_id")]


def _with_row_number(
    df: DataFrame, history: HistorySpec, sums: NamedColumns | None = None
) -> DataFrame:
    numbered = with_running_aggregates(
        df, history, sums={"place": F.lit(1), **(sums or {})}
    )
    return numbered.withColumn("place", F.col("place") + 1)


def errors(logs: DataFrame) -> DataFrame:
    """Return the failed events, numbered chronologically per user."""
    failed_events = logs.filter(failed())
    return _with_row_number(failed_events, user_timeline(failed_events))


def object_history(
    logs: DataFrame,
    object_type: str | None = None,
    object_id: str | None = None,
    sums: NamedColumns | None = None,
) -> DataFrame:
    """Return topic and message events, numbered chronologically per object.

    ``object_type`` and ``object_id`` are optional filters. Each entry in ``sums`` adds a running
    total over the object's preceding rows.
    """
    events = logs.filter(
        F.col("object_type").isin(*OBJECT_TYPES) & F.col("object_id").isNotNull()
    )
    if object_type is not None:
        events = events.filter(F.col("object_type") == object_type)
    if object_id is not None:
        events = events.filter(F.col("object_id") == object_id)
    history = HistorySpec.of(
        events,
        ["object_id", "object_type"],
        ["log_time", "user_id"],
        epoch_micros("log_time"),
    )
    return _with_row_number(events, history, sums)


def first_visits(logs: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` latest first visits.

    Each task keeps its local top ``k``, and only the global top ``k`` rows are numbered.
    """
    latest_visits = (
        logs.filter(is_event("first_visit")).orderBy(*_newest_first()).limit(k)
    )
    row_number = F.row_number().over(Window.orderBy(*_newest_first()))
    return latest_visits.withColumn("place", row_number.cast("long"))


def latest_events(logs: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` latest rows for each event type."""
    return top_k_per_group(logs, ["event_type"], _newest_first(), k)
