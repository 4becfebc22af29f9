"""Helpers for collecting query results and comparing them with each other or with DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors do not reorder them."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_sorted_rows(run_sql(sql, data_dir))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def snapshot_parquet_files(data_dir: str | Path) -> dict[Path, bytes]:
    """Return the bytes of each Parquet file, for checking that a job did not modify it."""
    return {path: path.read_bytes() for path in Path(data_dir).rglob("*.parquet")}


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert actual_table.schema.names == expected_table.schema.names, (
        actual_table.schema.names,
        expected_table.schema.names,
    )
    assert actual_table.schema.types == expected_table.schema.types, (
        actual_table.schema.types,
        expected_table.schema.types,
    )
    assert actual_table.num_rows == expected_table.num_rows, (
        actual_table.num_rows,
        expected_table.num_rows,
    )
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual_table), _to_sorted_rows(expected_table)
    ):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir))
