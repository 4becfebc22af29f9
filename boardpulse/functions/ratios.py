"""Counts, ratios and means. A ratio with a zero denominator is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardpulse.functions.times import MICROS_PER_SECOND


def fraction(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(numerator, denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def percent_change(previous: Column, current: Column) -> Column:
    return percent(current - previous, previous)


def sum_if(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows matching ``condition``. Other rows contribute 0."""
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))


def decimal_sum(column_name: str) -> Column:
    """Sum a column as an exact decimal, since billions of microsecond durations overflow int64."""
    return F.sum(F.col(column_name).cast("decimal(28,0)"))


def mean_whole_seconds(total_micros: Column, count: Column) -> Column:
    """Return the mean duration rounded down to seconds, avoiding floating-point arithmetic."""
    return F.when(
        count > 0, F.call_function("div", total_micros, count * MICROS_PER_SECOND)
    )


def array_median(values: Column) -> Column:
    """Return the median of a non-empty array, averaging the middle two if its size is even."""
    ordered = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) / 2


def index_of_max(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum (argmax)."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
