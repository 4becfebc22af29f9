"""Skew-resistant window operations over each key's ordered rows (its history).

A window partitioned by user sends all rows of a hot key to a single task. This module instead
range-partitions such a history into slices. A first window processes the slices in parallel. A
second combines their results, reading at most two rows per key and slice.

Slice boundaries are sampled quantiles, so bursts of activity get narrower slices. The boundaries
affect only how work is distributed: the results always match those of an unsliced window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boardpulse.functions.times import epoch_micros
from boardpulse.operators.skew import (
    compute_range_boundaries,
    fits_broadcast,
    find_hot_key_hashes_in_sample,
    is_hot,
    sample,
    shuffle_partitions,
)

# Several slices per shuffle partition keep tasks roughly balanced, whichever slices share a task.
SLICES_PER_PARTITION = 8
MAX_SLICES = 20_000

NamedColumns = Mapping[str, Column]
BreakCondition = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class HistorySpec:
    """Specification for partitioning, ordering and slicing histories.

    Rows are grouped by non-null ``keys`` and sorted by ``order``, which must have no ties.
    ``position`` is a non-null numeric expression that increases in that order, and ``cuts`` lists
    the positions where slices start. ``hot_keys`` holds hashes of keys that would overload a task.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    position: Column
    cuts: Sequence[float]
    hot_keys: Sequence[int]
    descending: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        position: Column,
    ) -> HistorySpec:
        """Build a spec with roughly equal-sized slices from a single sample of ``df``.

        Sampling is skipped if ``df`` is small enough to broadcast, as it cannot overload a task.
        """
        if fits_broadcast(df):
            return cls(keys, order, position, cuts=[], hot_keys=[])
        num_slices = min(SLICES_PER_PARTITION * shuffle_partitions(df), MAX_SLICES)
        sampled = sample(df).select(*keys, position.alias("_position")).persist()
        try:
            hot_keys = find_hot_key_hashes_in_sample(sampled, keys)
            boundaries = (
                compute_range_boundaries(sampled, F.col("_position"), num_slices)
                if hot_keys
                else []
            )
        finally:
            sampled.unpersist()
        return cls(keys, order, position, boundaries, hot_keys)

    def backwards(self) -> HistorySpec:
        """Return a copy with the sort order reversed, which swaps previous and next rows."""
        return replace(self, descending=not self.descending)

    @property
    def is_hot(self) -> Column:
        return is_hot(self.keys, self.hot_keys)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's ``_slice`` index. Keys that are not hot always use slice 0."""
        if not self.hot_keys:
            return df.withColumn("_slice", F.lit(0))
        splits = [-math.inf, *(self.cuts or [0.0]), math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_position", outputCol="_bucket"
        )
        bucketed = bucketizer.transform(df.withColumn("_position", self.position))
        slice_index = F.when(self.is_hot, F.col("_bucket").cast("int")).otherwise(0)
        return bucketed.select(*df.columns, slice_index.alias("_slice"))

    def _directed(self, columns: Sequence[Column | str]) -> Sequence[Column | str]:
        return [F.desc(column) for column in columns] if self.descending else columns

    def window(self, partition_col: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, partition_col).orderBy(
            *self._directed(self.order)
        )

    def across_slices(self) -> WindowSpec:
        """Return a window over each key's slices, for data with one row per key and slice."""
        return Window.partitionBy(*self.keys).orderBy(*self._directed(["_slice"]))


def user_timeline(logs: DataFrame) -> HistorySpec:
    """Build a spec that orders each user's logs by time. The log's unique key prevents ties."""
    return HistorySpec.of(logs, ["user_id"], ["log_time"], epoch_micros("log_time"))


def _boundary_partition_key(previous_col: str, next_col: str) -> Column:
    """Return a partition key that groups a key's boundary rows together and the rest by slice.

    A boundary row lacks a neighbour in its slice, so ``previous_col`` or ``next_col`` is null.
    """
    return F.when(
        F.col(previous_col).isNotNull() & F.col(next_col).isNotNull(), F.col("_slice")
    )


def with_previous_row(
    df: DataFrame, history: HistorySpec, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the previous row, null for a key's first row.

    The rows are shuffled once. The last row of each slice of a hot key is joined to the next slice.
    """
    row = F.struct(*columns)
    slice_keys = [*history.keys, "_slice"]
    sliced = history.sliced(df)
    lagged = sliced.withColumn("previous", F.lag(row).over(history.window("_slice")))
    if not history.hot_keys:
        return lagged.drop("_slice")
    last_row = (F.min_by if history.descending else F.max_by)(
        row, F.struct(*history.order)
    )
    boundary_rows = (
        sliced.filter(history.is_hot)
        .groupBy(*slice_keys)
        .agg(last_row.alias("_last"))
        .select(
            *slice_keys, F.lag("_last").over(history.across_slices()).alias("_carry")
        )
    )
    joined = lagged.join(boundary_rows, slice_keys, "left")
    return joined.select(
        *df.columns, F.coalesce("previous", "_carry").alias("previous")
    )


def with_running_aggregates(
    df: DataFrame,
    history: HistorySpec,
    sums: NamedColumns | None = None,
    maxima: NamedColumns | None = None,
) -> DataFrame:
    """Add running ``sums`` (default 0) and ``maxima`` (default null), excluding the current row.

    The rows are shuffled once. Each slice of a hot key is joined to aggregates of earlier slices.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    exprs = {**sums, **maxima}
    slice_keys = [*history.keys, "_slice"]
    sliced = history.sliced(df)
    frame_bounds = (Window.unboundedPreceding, -1)
    slice_window = history.window("_slice").rowsBetween(*frame_bounds)
    partial_aggs = sliced.withColumns(
        {
            name: agg_func(exprs[name]).over(slice_window)
            for name, agg_func in agg_funcs.items()
        }
    )
    if not history.hot_keys:
        return partial_aggs.withColumns(
            {name: F.zeroifnull(name) for name in sums}
        ).drop("_slice")

    cross_slice_window = history.across_slices().rowsBetween(*frame_bounds)
    prefix_cols = [
        agg_func(name).over(cross_slice_window).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    prefix_aggs = (
        sliced.filter(history.is_hot)
        .groupBy(*slice_keys)
        .agg(
            *[agg_func(exprs[name]).alias(name) for name, agg_func in agg_funcs.items()]
        )
        .select(*slice_keys, F.struct(*prefix_cols).alias("_carry"))
    )
    merged_cols = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carry.{name}") for name in sums
    }
    merged_cols |= {name: F.greatest(name, f"_carry.{name}") for name in maxima}
    joined = partial_aggs.join(prefix_aggs, slice_keys, "left")
    return joined.withColumns(merged_cols).select(*df.columns, *merged_cols)


def _merge_partial_runs(
    partial_runs: DataFrame,
    window: WindowSpec,
    breaks: BreakCondition,
    sums: Collection[str],
) -> DataFrame:
    """Merge adjacent parts of the same run within each partition of ``window``.

    A partial run holds its ``first`` and ``last`` rows and the ``preceding`` and ``following`` rows.
    Only the two ends of each run are kept, and its sums are differences of running totals.
    """
    preceding = F.col("preceding")
    following = F.col("following")
    is_run_start = preceding.isNull() | breaks(preceding, F.col("first"))
    is_run_end = following.isNull() | breaks(F.col("last"), following)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior_totals = [(F.col(f"_{name}") - F.col(name)).alias(name) for name in sums]
    run_start = F.struct("first", "preceding", *prior_totals)
    merged_cols = {name: F.col(f"_start.{name}") for name in ("first", "preceding")}
    merged_cols |= {name: F.col(f"_{name}") - F.col(f"_start.{name}") for name in sums}
    return (
        partial_runs.withColumns(
            {f"_{name}": F.sum(name).over(running_window) for name in sums}
        )
        .filter(is_run_start | is_run_end)
        .withColumn(
            "_start",
            F.when(is_run_start, run_start).otherwise(F.lag(run_start).over(window)),
        )
        .filter(is_run_end)
        .withColumns(merged_cols)
    )


def collapse_runs(
    df: DataFrame,
    history: HistorySpec,
    columns: Sequence[str],
    breaks: BreakCondition,
    sums: NamedColumns | None = None,
) -> DataFrame:
    """Collapse each history into runs of consecutive rows (gaps and islands).

    ``breaks(previous, current)`` receives two adjacent rows as structs of ``columns`` and returns
    whether ``current`` starts a new run. Neither its result nor the integers in ``sums`` may be
    null. The output has one row per run: the keys, structs of its ``first`` and ``last`` rows
    and of the ``following`` row, if any, and the named sums.
    """
    sums, row = sums or {}, F.struct(*columns)
    slice_window = history.window("_slice")
    boundary_window = history.window("_lane")
    neighbours = {
        "preceding": F.lag(row).over(slice_window),
        "following": F.lead(row).over(slice_window),
    }
    single_row_runs = (
        history.sliced(df)
        .withColumns(dict(sums))
        .withColumns(neighbours)
        .withColumns({"first": row, "last": row})
    )
    runs = _merge_partial_runs(single_row_runs, slice_window, breaks, sums)
    if history.hot_keys:
        boundary_cols = {
            "preceding": F.coalesce("preceding", F.lag("last").over(boundary_window)),
            "following": F.coalesce("following", F.lead("first").over(boundary_window)),
        }
        runs = runs.withColumn(
            "_lane", _boundary_partition_key("preceding", "following")
        ).withColumns(boundary_cols)
        runs = _merge_partial_runs(runs, boundary_window, breaks, sums)
    return runs.select(*history.keys, "first", "last", "following", *sums)
