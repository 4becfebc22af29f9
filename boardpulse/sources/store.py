"""The forum store: the four tables maintained by the load jobs, plus their quarantine tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.functions.times import to_day, to_year_month
from boardpulse.model import (
    ENTITIES,
    INTEGER,
    LOG_LAYOUT_SCHEMA,
    LOGS,
    MESSAGES,
    TEXT,
    TOPICS,
    USERS,
    Entity,
    build_schema,
)
from boardpulse.sources.atomic import VERSIONS_DIR, VersionedTable
from boardpulse.sources.files import Files
from boardpulse.sources.workspace import new_scratch_path

# The source record and batch of each row, so a rerun can identify the rows it already loaded.
LINEAGE_SCHEMA = build_schema(record_no=INTEGER, batch_id=INTEGER)

STORED_LOGS_SCHEMA = build_schema(LOGS.schema, LINEAGE_SCHEMA, LOG_LAYOUT_SCHEMA)
STORED_MESSAGES_SCHEMA = build_schema(MESSAGES.schema, LINEAGE_SCHEMA)
MERGED_RECORDS_SCHEMA = build_schema(record_no=INTEGER, record_hash=INTEGER)
REJECTED_BATCHES_SCHEMA = build_schema(
    batch_id=INTEGER,
    records=INTEGER,
    invalid_records=INTEGER,
    conflicting_records=INTEGER,
)


def _with_lineage_columns(rows: DataFrame) -> DataFrame:
    missing_fields = [
        field for field in LINEAGE_SCHEMA if field.name not in rows.columns
    ]
    return rows.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def with_log_layout(logs: DataFrame) -> DataFrame:
    return logs.withColumns({"log_date": to_day(), "log_month": to_year_month()})


def _as_stored_logs(logs: DataFrame) -> DataFrame:
    return with_log_layout(_with_lineage_columns(logs))


def open_log_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a log table that is dynamically partitioned by calendar month.

    Each file is sorted by day, so a single-day read can skip the rest of the month. The sort needs
    no shuffle, so neither a large month nor a high-volume account can skew the write.
    """
    return VersionedTable(
        spark,
        path,
        STORED_LOGS_SCHEMA,
        "log_month",
        ["log_date"],
        prepare=_as_stored_logs,
    )


class ForumStore:
    """The forum tables under ``root``, opened lazily on first access."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    @cached_property
    def logs(self) -> VersionedTable:
        return open_log_table(self.spark, f"{self.root}/logs")

    @cached_property
    def users(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/users", USERS.schema)

    @cached_property
    def topics(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/topics", TOPICS.schema)

    @cached_property
    def messages(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.root}/messages",
            STORED_MESSAGES_SCHEMA,
            prepare=_with_lineage_columns,
        )

    @cached_property
    def refused_batches(self) -> VersionedTable:
        """Log batches rejected in full, with their invalid and conflicting record counts."""
        return VersionedTable(
            self.spark, f"{self.root}/quarantine/batches", REJECTED_BATCHES_SCHEMA
        )

    @cached_property
    def merged_user_records(self) -> VersionedTable:
        """The record number and hash of each user record merged by a completed scheduled load."""
        return VersionedTable(
            self.spark, f"{self.root}/merged_user_records", MERGED_RECORDS_SCHEMA
        )

    def exists(self) -> bool:
        """Return whether any of the four tables has been committed under ``root``."""
        fs = Files(self.spark, self.root)
        return any(
            fs.exists(f"{self.root}/{entity.name}/{VERSIONS_DIR}")
            for entity in ENTITIES
        )

    def table(self, entity: Entity) -> VersionedTable:
        return getattr(self, entity.name)

    def fill(self, **table_dfs: DataFrame) -> None:
        """Overwrite each table named by a keyword argument with the given DataFrame."""
        for name, df in table_dfs.items():
            getattr(self, name).replace(df)

    def quarantine(self, entity: Entity) -> VersionedTable:
        """Open the table of an entity's rejected raw records, each with its ``reason``."""
        schema = build_schema(entity.incoming_schema, reason=TEXT)
        return VersionedTable(
            self.spark, f"{self.root}/quarantine/{entity.name}", schema
        )

    def unsent(self, entity: Entity) -> VersionedTable:
        """Open the table of stored rows a database could not accept, each with its ``reason``."""
        schema = build_schema(entity.schema, reason=TEXT)
        return VersionedTable(
            self.spark, f"{self.root}/quarantine/unsent_{entity.name}", schema
        )

    def keep_refused(self, entity: Entity, records: DataFrame) -> None:
        """Quarantine ``records`` with a non-null ``reason``, skipping those already quarantined."""
        table = self.quarantine(entity)
        rejected_df = records.dropna(subset="reason")
        table.append(
            rejected_df.join(table.read(), "record_no", "left_anti").hint("rebalance")
        )


def create_store(spark: SparkSession, **table_dfs: DataFrame) -> ForumStore:
    """Create a store in a new shared scratch directory, seeding each table named by a keyword."""
    store = ForumStore(spark, new_scratch_path(spark, "store"))
    store.fill(**table_dfs)
    return store
