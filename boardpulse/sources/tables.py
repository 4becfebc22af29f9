"""Schema-validated readers for the forum's Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boardpulse.exceptions import ConfigurationError
from boardpulse.model import (
    DELETION_REQUESTS_SCHEMA,
    LOG_LAYOUT_SCHEMA,
    LOGS,
    MESSAGES,
    TOPICS,
    USERS,
    Entity,
    require_columns,
)
from boardpulse.sources.store import ForumStore


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_schema: StructType = StructType(),
) -> DataFrame:
    """Read the ``schema`` columns from Parquet, plus any matching ``optional_schema`` columns.

    Spark would read a missing column as nulls, so the stored schema is validated against the
    expected schema first. Values are never cast.
    """
    df = spark.read.parquet(path)
    require_columns(df.schema, schema, path)
    actual_fields = {(field.name, field.dataType) for field in df.schema}
    optional_columns = [
        field.name
        for field in optional_schema
        if (field.name, field.dataType) in actual_fields
    ]
    return df.select(*schema.fieldNames(), *optional_columns)


class ForumData:
    """Reader for a directory of ``<name>.parquet`` tables or a :class:`ForumStore`.

    ``forum_*`` are the stored tables, ``incoming_*`` hold raw input records, and ``user_deletions``
    holds user deletion requests. A store contains only the stored tables. Tables are opened lazily
    on first access.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._folder = data_dir
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def _store(self) -> ForumStore | None:
        store = ForumStore(self._spark, self._folder)
        return store if store.exists() else None

    def _read(self, name: str, *schemas: StructType) -> DataFrame:
        if self._store:
            raise ConfigurationError(f"{self._folder} is a store, and so has no {name}")
        if name not in self._opened:
            self._opened[name] = read_table(
                self._spark, f"{self._folder}/{name}.parquet", *schemas
            )
        return self._opened[name]

    def _with_layout(self, entity: Entity) -> DataFrame:
        if self._store:
            return self._store.table(entity).read()
        return self._read(entity.stored_name, entity.schema, LOG_LAYOUT_SCHEMA)

    def stored(self, entity: Entity) -> DataFrame:
        return self._with_layout(entity).select(*entity.columns)

    def incoming(self, entity: Entity) -> DataFrame:
        return self._read(entity.incoming_name, entity.incoming_schema)

    def known_ids(self, entity: Entity) -> DataFrame:
        """Return the keys of all stored and incoming rows, including invalid and duplicate rows."""
        stored_df = self.stored(entity)
        incoming_df = self.incoming(entity)
        return stored_df.select(*entity.key).union(incoming_df.select(*entity.key))

    @property
    def logs(self) -> DataFrame:
        return self.stored(LOGS)

    @property
    def dated_logs(self) -> DataFrame:
        """The logs with ``log_month`` and ``log_date``, if present, for pruning by date range."""
        return self._with_layout(LOGS)

    @property
    def users(self) -> DataFrame:
        return self.stored(USERS)

    @property
    def topics(self) -> DataFrame:
        return self.stored(TOPICS)

    @property
    def messages(self) -> DataFrame:
        return self.stored(MESSAGES)

    @property
    def incoming_logs(self) -> DataFrame:
        return self.incoming(LOGS)

    @property
    def incoming_users(self) -> DataFrame:
        return self.incoming(USERS)

    @property
    def incoming_topics(self) -> DataFrame:
        return self.incoming(TOPICS)

    @property
    def incoming_messages(self) -> DataFrame:
        return self.incoming(MESSAGES)

    @property
    def deletion_requests(self) -> DataFrame:
        return self._read("user_deletions", DELETION_REQUESTS_SCHEMA)
