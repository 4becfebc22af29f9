"""Buffer incoming records until the users and topics they reference have arrived."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.functions.times import to_day
from boardpulse.model import (
    DAY,
    ENTITIES,
    LOGS,
    MESSAGES,
    ENTITY_LOAD_ORDER,
    TEXT,
    TIME,
    TOPICS,
    USERS,
    Entity,
    build_schema,
)
from boardpulse.operators.calendar import collect_distinct_days
from boardpulse.operators.deliveries import distinct_records
from boardpulse.operators.skew import lookup, union_all
from boardpulse.sources.atomic import MicroBatchId, VersionedTable
from boardpulse.sources.workspace import Workspace
from boardpulse.streaming.runner import StreamJob

RELEASED, WAITING = "released", "waiting"


def _missing_parent_columns(entity: Entity) -> list[str]:
    return [f"missing_{column}" for column in entity.foreign_keys]


def _open_record_table(
    spark: SparkSession, folder: str, entity: Entity
) -> VersionedTable:
    missing_parent_fields = dict.fromkeys(_missing_parent_columns(entity), TEXT)
    schema = build_schema(
        entity.incoming_schema,
        **missing_parent_fields,
        released_at=TIME,
        received_day=DAY,
        state=TEXT,
    )
    return VersionedTable(
        spark, f"{folder}/{entity.name}", schema, "state", ["received_day"]
    )


class ForeignKeyBuffer(StreamJob):
    """Buffers each incoming record, with no timeout, until its parent user and topic exist.

    The inboxes are logs, users, topics and messages, in that order. ``users`` and ``topics`` hold
    the pre-existing parents. An incoming topic is a valid parent only once it is released.

    Each entity has one table, partitioned into released and waiting records, so records change
    state atomically. Parents are committed first, and the streaming query itself is stateless.
    The set of released records is independent of arrival order. So is ``released_at``, provided
    the inboxes advance together by ``received_at``.
    """

    inputs = tuple(entity.incoming_schema for entity in ENTITIES)

    def __init__(
        self, spark: SparkSession, folder: str, users: DataFrame, topics: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._from_the_start = {USERS: users, TOPICS: topics}
        self._tables = {
            entity: _open_record_table(spark, self.folder, entity)
            for entity in ENTITIES
        }

    def _part(self, entity: Entity, state: str) -> DataFrame:
        return self._tables[entity].read().filter(F.col("state") == state)

    def released(self, entity: Entity) -> DataFrame:
        """Return the deduplicated records that are ready to load, with their ``released_at``."""
        return self._part(entity, RELEASED).select(
            *entity.incoming_schema.names, "released_at"
        )

    def waiting(self, entity: Entity) -> DataFrame:
        """Return the buffered records with their ``missing_user_id`` or ``missing_topic_id``."""
        columns = *entity.incoming_schema.names, *_missing_parent_columns(entity)
        return self._part(entity, WAITING).select(*columns)

    def transform(self, *streams: DataFrame) -> DataFrame:
        return union_all(
            stream.withColumn("table_name", F.lit(entity.incoming_name))
            for entity, stream in zip(ENTITIES, streams, strict=True)
        )

    def store(self, rows: DataFrame, batch: MicroBatchId) -> None:
        with Workspace(self.spark) as workspace:
            incoming = workspace.save(rows)
            days = collect_distinct_days(incoming, "received_at")
            for entity in ENTITY_LOAD_ORDER:
                table = self._tables[entity]
                if not table.has_applied(batch):
                    pending = workspace.save(self._pending(entity, incoming, days))
                    classified = self._judge(entity, pending, workspace)
                    table.discard_unused()
                    table.replace_partitions(classified, [WAITING], batch)

    def _pending(
        self, entity: Entity, incoming: DataFrame, days: Collection[date]
    ) -> DataFrame:
        """Return the deduplicated buffered and new records that have not been released.

        Duplicates share a ``received_day``, so only released records from ``days`` are scanned.
        """
        new_records = incoming.filter(F.col("table_name") == entity.incoming_name)
        records = distinct_records(
            union_all([self.waiting(entity), new_records]), entity
        )
        released = self._part(entity, RELEASED).filter(
            F.col("received_day").isin(sorted(days))
        )
        return records.join(released, "record_no", "left_anti")

    def _presence(self, parent: Entity, referenced_ids: DataFrame) -> DataFrame:
        """Return the referenced parents found, with first release time (null if pre-existing)."""
        (foreign_key,), (parent_key,) = referenced_ids.columns, parent.key
        parents = union_all(
            [self._from_the_start[parent].select(parent_key), self.released(parent)]
        )
        available_since = F.when(
            F.count("released_at") == F.count("*"), F.min("released_at")
        )
        return (
            parents.select(F.col(parent_key).alias(foreign_key), "released_at")
            .join(referenced_ids.distinct(), foreign_key, "left_semi")
            .groupBy(foreign_key)
            .agg(F.struct(available_since.alias("since")).alias("parent"))
        )

    def _judge(
        self, entity: Entity, pending: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Add each record's ``state`` and either its release time or its missing parent ids."""
        records = pending.withColumn("released_at", F.col("received_at"))
        has_all_parents = F.lit(True)
        for (foreign_key, parent), missing_col in zip(
            entity.foreign_keys.items(), _missing_parent_columns(entity)
        ):
            parents = workspace.save(
                self._presence(parent, pending.select(foreign_key))
            )
            records = (
                lookup(
                    records,
                    parents,
                    [foreign_key],
                    spread_by="record_no",
                    skewed_like=pending,
                )
                .withColumn(
                    missing_col, F.when(F.col("parent").isNull(), F.col(foreign_key))
                )
                .withColumn("released_at", F.greatest("released_at", "parent.since"))
                .drop("parent")
            )
            has_all_parents &= F.col(missing_col).isNull()
        return records.withColumns(
            {
                "released_at": F.when(has_all_parents, F.col("released_at")),
                "received_day": to_day("received_at"),
                "state": F.when(has_all_parents, RELEASED).otherwise(WAITING),
            }
        )

    def result(self) -> DataFrame:
        """Return the outcome of each log, topic and message record: direct, delayed or waiting."""
        outcome = (
            F.when(F.col("state") == WAITING, WAITING)
            .when(F.col("released_at") > F.col("received_at"), "delayed")
            .otherwise("direct")
        )
        records = union_all(
            self._tables[entity]
            .read()
            .withColumn("table_name", F.lit(entity.incoming_name))
            for entity in (LOGS, TOPICS, MESSAGES)
        )
        return records.select(
            "table_name",
            "record_no",
            "received_at",
            "released_at",
            outcome.alias("outcome"),
        )
