"""Helpers for building test rows as dictionaries and converting them to DataFrames and Parquet."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardpulse.model import DELETION_REQUESTS_SCHEMA, ENTITIES, LOGS, USERS, Entity

Record = dict[str, object]

TABLE_SCHEMAS = {
    **{entity.stored_name: entity.schema for entity in ENTITIES},
    **{entity.incoming_name: entity.incoming_schema for entity in ENTITIES},
    "user_deletions": DELETION_REQUESTS_SCHEMA,
}


def parse_time(text: str) -> datetime:
    """Parse a string such as ``06-01 08:30`` as a timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def on(text: str) -> date:
    """Parse a string such as ``06-01`` as a date in 2026."""
    return parse_time(text).date()


def make_log_row(
    user_id: str | None, time: str | datetime, event_type: str, **other: object
) -> Record:
    """Build a valid, successful log row. Fields in ``other`` override the defaults."""
    log_time = parse_time(time) if isinstance(time, str) else time
    defaults = {
        "server_response": "success",
        "response_details": "{}",
        "log_time": log_time,
    }
    return {"user_id": user_id, "event_type": event_type, **defaults, **other}


def user(user_id: str | None, username: str | None = None, **other: object) -> Record:
    return {
        "user_id": user_id,
        "username": username,
        "created_at": parse_time("01-01"),
        **other,
    }


def topic(topic_id: str | None, author_id: str | None, **other: object) -> Record:
    return {"id": topic_id, "user_id": author_id, "title": "A title", **other}


def message(
    message_id: str, topic_id: str | None, author_id: str | None, **other: object
) -> Record:
    return {
        "id": message_id,
        "topic_id": topic_id,
        "user_id": author_id,
        "content": "Hi",
        **other,
    }


def as_incoming_records(rows: Iterable[Record], first_no: int = 1) -> list[Record]:
    """Add delivery queue metadata to the rows, numbering them consecutively from ``first_no``."""
    envelope = {"batch_id": 1, "received_at": parse_time("08-01")}
    return [
        {"record_no": record_no, **envelope, **row}
        for record_no, row in enumerate(rows, first_no)
    ]


def _to_arrow_table(schema: StructType, rows: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_logs_df(spark: SparkSession, *rows: Record) -> DataFrame:
    return make_df(spark, LOGS.schema, rows)


def make_users_df(spark: SparkSession, *rows: Record) -> DataFrame:
    return make_df(spark, USERS.schema, rows)


def make_incoming_df(spark: SparkSession, entity: Entity, *rows: Record) -> DataFrame:
    return make_df(spark, entity.incoming_schema, as_incoming_records(rows))


def write_rows(path: Path, schema: StructType, rows: Iterable[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_forum(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write every forum table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, ()))
    return str(data_dir)
