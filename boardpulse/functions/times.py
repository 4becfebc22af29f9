"""Calendar and duration expressions for ``timestamp_ntz`` columns.

Spark's ``date_trunc`` and ``timestamp_diff`` first convert these timestamps to the session time
zone, which gives incorrect results around DST transitions. The expressions here are independent of
the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def to_day(timestamp: Column | str = "log_time") -> Column:
    return _to_column(timestamp).cast("date")


def truncate_to_day(timestamp: Column | str) -> Column:
    return to_day(timestamp).cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column | str = "log_time") -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def truncate_to_week(timestamp: Column | str = "log_time") -> Column:
    """Return the start date (Monday) of the timestamp's week."""
    return F.trunc(to_day(timestamp), "week")


def to_year_month(timestamp: Column | str = "log_time") -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.date_format(to_day(timestamp), "yyyy-MM")


def format_year_month(day: date) -> str:
    """Format a Python date as ``yyyy-MM``, matching :func:`to_year_month`."""
    return f"{day.year:04d}-{day.month:02d}"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    elapsed = _to_column(end) - _to_column(start)
    return F.call_function("div", elapsed, interval_literal(timedelta(microseconds=1)))


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the number of microseconds since 1970-01-01."""
    return micros_between(timestamp_ntz_literal(EPOCH), timestamp)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket. Indices increase with time."""
    return F.call_function(
        "div",
        _to_column(timestamp) - timestamp_ntz_literal(EPOCH),
        interval_literal(width),
    )


def enclosing_periods(day: Column | str, *grains: str) -> Column:
    """Explode ``day`` into one ``(grain, period)`` row per grain (day, week, month or all).

    ``period`` is the start date of the period containing ``day``, or null for the ``all`` grain.
    """
    starts = {
        "day": _to_column(day),
        "week": truncate_to_week(day),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), starts[grain].alias("period"))
        for grain in grains
    ]
    return F.inline(F.array(*periods))
