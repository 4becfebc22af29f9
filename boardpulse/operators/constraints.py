"""Database-style constraint checks for incoming records and stored tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.json_text import is_valid_json
from boardpulse.model import Entity
from boardpulse.operators.skew import union_all

# PostgreSQL UUID input format: 32 hex digits, optional hyphens between groups of four, optional braces.
_UUID_DIGITS = r"[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"
UUID_PATTERN = rf"\A(?:{_UUID_DIGITS}|\{{{_UUID_DIGITS}\}})\z"


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its data type, the table's row count and its null count."""
    profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _table_name_column(entity: Entity) -> Column:
    return F.lit(entity.incoming_name).alias("table_name")


def duplicate_keys(records: DataFrame, entity: Entity) -> DataFrame:
    """Return duplicate primary keys in the incoming records, ignoring keys that contain a null."""
    key_id, *key_time = entity.key
    return (
        records.dropna(subset=list(entity.key))
        .groupBy(*entity.key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("record_no").alias("record_count"),
            F.min("record_no").alias("first_record_no"),
        )
        .filter(F.col("row_count") > 1)
        .select(
            _table_name_column(entity),
            F.col(key_id).alias("key_id"),
            F.coalesce(*key_time, F.lit(None).cast("timestamp_ntz")).alias("key_time"),
            "row_count",
            "record_count",
            "first_record_no",
        )
    )


def orphan_references(
    records: DataFrame, entity: Entity, known_ids: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return the entity's foreign key values that are missing from the parent's ``known_ids``.

    Nulls are ignored. Both sides are reduced to one row per join key first, to avoid skew.
    """

    def find_orphans(column: str, parent: Entity) -> DataFrame:
        parent_keys = (
            known_ids[parent].select(*parent.key).toDF("missing_id").distinct()
        )
        return (
            records.dropna(subset=column)
            .groupBy(F.col(column).alias("missing_id"))
            .agg(
                F.count("*").alias("row_count"),
                F.min("record_no").alias("first_record_no"),
            )
            .join(parent_keys, "missing_id", "left_anti")
            .select(_table_name_column(entity), F.lit(column).alias("column_name"), "*")
        )

    return union_all(
        find_orphans(column, parent) for column, parent in entity.foreign_keys.items()
    )


def _column_rules(entity: Entity) -> Iterator[tuple[str, str, Column]]:
    """Yield the column name, rule name and violation condition of each column constraint."""
    for name in entity.required:
        yield name, "not_null", F.col(name).isNull()
    for name, max_length in entity.max_lengths.items():
        yield name, "max_length", F.char_length(name) > max_length
    for name, allowed_values in entity.value_lists.items():
        yield name, "value_list", ~F.col(name).isin(*allowed_values)
    for name in entity.json_columns:
        yield name, "valid_json", ~is_valid_json(F.col(name))


def column_constraints(records: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per incoming record and column constraint that it violates."""
    violations = [
        F.when(
            is_invalid,
            F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for name, rule, is_invalid in _column_rules(entity)
    ]
    exploded = records.select(
        _table_name_column(entity), "record_no", F.inline(F.array(*violations))
    )
    return exploded.dropna(subset="rule").distinct()


def malformed_ids(records: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per incoming record and id column whose non-null ``value`` is not a UUID."""
    ids = [
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))
        for name in entity.id_columns
    ]
    exploded = records.select(
        _table_name_column(entity), "record_no", F.inline(F.array(*ids))
    )
    return exploded.filter(~F.col("value").rlike(UUID_PATTERN)).distinct()


def _count_violations(
    df: DataFrame, count_aggs: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Evaluate ``count_aggs`` and return one violation count per ``(column_name, rule)``."""
    findings = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.zeroifnull(count).alias("violations"),
        )
        for (name, rule), count in count_aggs.items()
    ]
    return df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def _check_table_integrity(
    entity: Entity, tables: Mapping[Entity, DataFrame]
) -> Iterator[DataFrame]:
    df = tables[entity]
    count_aggs = {
        (name, rule): F.count_if(is_invalid)
        for name, rule, is_invalid in _column_rules(entity)
    }
    yield _count_violations(df, count_aggs)

    duplicates = df.groupBy(*entity.key).count().filter(F.col("count") > 1)
    yield _count_violations(
        duplicates, {(",".join(entity.key), "primary_key"): F.sum("count")}
    )

    for name, parent in entity.foreign_keys.items():
        parent_keys = tables[parent].select(*parent.key).toDF(name).distinct()
        orphans = (
            df.dropna(subset=name)
            .groupBy(name)
            .count()
            .join(parent_keys, name, "left_anti")
        )
        yield _count_violations(orphans, {(name, "foreign_key"): F.sum("count")})


def integrity_report(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the rows that violate each constraint of the stored tables, including zero counts."""
    return union_all(
        findings.select(F.lit(entity.stored_name).alias("table_name"), "*")
        for entity in tables
        for findings in _check_table_integrity(entity, tables)
    )
