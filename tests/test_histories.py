"""Test the history operators against pure Python references across slice widths."""

from __future__ import annotations

from datetime import timedelta
from itertools import groupby

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from boardpulse.model import INTEGER, TEXT, build_schema
from boardpulse.operators.histories import (
    HistorySpec,
    collapse_runs,
    with_previous_row,
    with_running_aggregates,
)
from tests.builders import make_df
from tests.compare import collect_rows

SCHEMA = build_schema(key=TEXT, position=INTEGER, value=INTEGER)

tables = st.dictionaries(
    st.tuples(st.sampled_from(["", "a", "b"]), st.integers(-40, 40)),
    st.integers(0, 3),
    min_size=25,
)
widths = st.sampled_from([1, 3, 8, 1000])
few_examples = settings(
    max_examples=8,
    deadline=timedelta(minutes=1),
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def create_history_df(spark, table):
    records = [
        dict(zip(SCHEMA.names, (*composite_key, value)))
        for composite_key, value in table.items()
    ]
    return make_df(spark, SCHEMA, records)


def make_history(slice_width):
    """Build a HistorySpec that marks two of the three keys as hot, or none at the largest width."""
    key_hashes = SparkSession.active().sql("SELECT xxhash64(''), xxhash64('a')").first()
    boundaries = range(-40, 41, slice_width)
    hot_keys = list(key_hashes) if slice_width < 1000 else []
    return HistorySpec(["key"], ["position"], F.col("position"), boundaries, hot_keys)


def group_by_key(table):
    for key, entries in groupby(sorted(table.items()), lambda entry: entry[0][0]):
        yield key, [(position, value) for (_, position), value in entries]


@few_examples
@given(tables, widths)
def test_with_previous_row_matches_reference(spark, table, slice_width):
    expected = [
        (key, position, entries[index - 1][1] if index else None)
        for key, entries in group_by_key(table)
        for index, (position, _) in enumerate(entries)
    ]
    actual_df = with_previous_row(
        create_history_df(spark, table), make_history(slice_width), ["value"]
    )
    assert collect_rows(actual_df, "key", "position", "previous.value") == expected
    reversed_df = create_history_df(spark, table).withColumn(
        "position", -F.col("position")
    )
    actual_df = with_previous_row(
        reversed_df, make_history(slice_width).backwards(), ["value"]
    )
    assert (
        collect_rows(actual_df.select("key", -F.col("position"), "previous.value"))
        == expected
    )


@few_examples
@given(tables, widths)
def test_running_sum_and_max_match_reference(spark, table, slice_width):
    expected = []
    for key, entries in group_by_key(table):
        for index, (position, _) in enumerate(entries):
            preceding_values = [value for _, value in entries[:index]]
            expected.append(
                (
                    key,
                    position,
                    sum(preceding_values),
                    max(preceding_values, default=None),
                )
            )
    value = F.col("value")
    actual_df = with_running_aggregates(
        create_history_df(spark, table),
        make_history(slice_width),
        {"total": value},
        {"top": value},
    )
    assert collect_rows(actual_df, "key", "position", "total", "top") == expected


@few_examples
@given(tables, widths)
def test_collapse_runs_matches_reference(spark, table, slice_width):
    expected = []
    for key, entries in group_by_key(table):
        run = []
        for (position, value), next_entry in zip(entries, [*entries[1:], None]):
            run.append((position, value))
            if next_entry is None or next_entry[0] - position > 9 or next_entry[1] == 0:
                total = sum(value for _, value in run)
                expected.append(
                    (key, run[0][0], position, next_entry and next_entry[0], total)
                )
                run = []
    actual_df = collapse_runs(
        create_history_df(spark, table),
        make_history(slice_width),
        ["position", "value"],
        breaks=lambda previous, current: (current.position - previous.position > 9)
        | (current.value == 0),
        sums={"total": F.col("value")},
    )
    boundary_cols = [
        F.col(name).position.alias(name) for name in ("first", "last", "following")
    ]
    assert collect_rows(actual_df.select("key", *boundary_cols, "total")) == expected
