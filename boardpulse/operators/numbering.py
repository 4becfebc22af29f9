"""Numeric surrogate keys for string IDs, for jobs that shuffle the same IDs repeatedly."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.operators.skew import lookup
from boardpulse.sources.workspace import Workspace


def _hash(column: str) -> Column:
    """Return a non-negative hash of ``column``, preserving nulls."""
    return F.when(
        F.col(column).isNotNull(), F.shiftrightunsigned(F.xxhash64(column), 1)
    )


@dataclass(frozen=True)
class IdMapping:
    """A ``table`` mapping each non-null ID in ``column`` to a unique surrogate key in ``number``.

    The key is normally the ID's hash, which can be computed without a join. Only IDs with hash
    collisions need a lookup, and these are assigned negative keys.
    """

    column: str
    number: str
    table: DataFrame
    has_clashes: bool

    @classmethod
    def of(
        cls, rows: DataFrame, id_col: str, surrogate_col: str, workspace: Workspace
    ) -> IdMapping:
        hashed_ids = (
            rows.select(id_col)
            .dropna()
            .distinct()
            .withColumn(surrogate_col, _hash(id_col))
        )
        is_collision = F.count("*").over(Window.partitionBy(surrogate_col)) > 1
        surrogate_key = F.when(
            is_collision, -1 - F.monotonically_increasing_id()
        ).otherwise(F.col(surrogate_col))
        table, metrics = workspace.save_and_measure(
            hashed_ids.withColumn(surrogate_col, surrogate_key),
            clashes=F.count_if(F.col(surrogate_col) < 0),
        )
        return cls(id_col, surrogate_col, table, bool(metrics["clashes"]))

    def apply(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Replace IDs with their surrogate keys. Every non-null ID must be in the mapping."""
        surrogate_key = _hash(self.column)
        if self.has_clashes:
            rows = lookup(
                rows,
                self.table.filter(F.col(self.number) < 0),
                [self.column],
                spread_by,
            )
            surrogate_key = F.coalesce(self.number, surrogate_key)
        return rows.withColumn(self.number, surrogate_key).drop(self.column)
