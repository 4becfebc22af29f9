"""Stream deduplication backed by a table instead of the state store."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boardpulse.model import LOG_LAYOUT_SCHEMA, build_schema
from boardpulse.operators.calendar import collect_distinct_days, filter_by_days
from boardpulse.sources.atomic import MicroBatchId, VersionedTable
from boardpulse.sources.store import with_log_layout


class DeduplicationStore:
    """Stores rows with a non-null ``log_time``, treating rows with the same ``key`` as duplicates.

    Duplicates fall on the same day, so a micro-batch is compared only with the stored rows for its
    own days. Deduplication is exact no matter how late a row or its duplicate arrives.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self._key = list(key)
        self._table = VersionedTable(
            spark,
            path,
            build_schema(schema, LOG_LAYOUT_SCHEMA),
            "log_month",
            ["log_date"],
            with_log_layout,
        )

    def add(self, rows: DataFrame, batch: MicroBatchId) -> set[date]:
        """Append the new rows and return the distinct days of all ``rows``, new or not."""
        rows = rows.dropna(subset="log_time")
        days = collect_distinct_days(rows)
        self._table.append(
            rows.distinct().join(self.on(days), self._key, "left_anti"), batch
        )
        return days

    def on(self, days: Collection[date]) -> DataFrame:
        return filter_by_days(self._table.read(), days)
