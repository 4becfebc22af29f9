"""End-to-end tests that run the CLI commands in the order an operator would."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from boardpulse.cli import main
from boardpulse.model import ENTITIES
from boardpulse.queries import quality, reports, streams
from boardpulse.queries.catalog import named_queries
from boardpulse.sources.exports import read_report
from boardpulse.sources.store import ForumStore
from tests.compare import assert_matches_sql, assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    assert main([str(arg) for arg in args]) == 0


def test_import_report_and_maintenance_workflow(spark, small_sample, tmp_path, caplog):
    store_args = ("--store", tmp_path / "store")
    data_args = ("--data", small_sample)
    run("import", *data_args, *store_args)
    run("report", *store_args, "--out", tmp_path, "--period", "2026-06-01..2026-07-15")
    report_df = read_report(spark, f"{tmp_path}/*.csv")
    assert_matches_sql(report_df, reports.PERIOD_REPORT_JOB_SQL, small_sample)

    for command in (
        "merge",
        "append-batches",
        "append-logs",
        "correct-logs",
        "delete-users",
    ):
        run(command, *data_args, *store_args)
    unused_dirs = ForumStore(spark, f"{tmp_path}/store").users.unused_folders()
    assert unused_dirs and all(directory in caplog.text for directory in unused_dirs)
    run("expire", *store_args, "--before", "2026-07")
    run("compact", *store_args, "--open-month", "2026-09")
    logs_table = ForumStore(spark, f"{tmp_path}/store").logs
    assert logs_table.writes_by_partition == {"2026-07": 1, "2026-08": 1}
    assert (
        logs_table.read().count()
        == logs_table.read().select("user_id", "log_time").distinct().count()
    )


def test_report_exits_with_error_for_day_without_logs(small_sample, tmp_path, caplog):
    args = ["--data", small_sample, "--out", str(tmp_path), "--period", "2026-06-14"]
    assert main(["report", *args]) == 1
    assert "no logs for 2026-06-14" in caplog.text


def test_validate_and_query_write_expected_rows(spark, small_sample, tmp_path):
    run("validate", "--data", small_sample, "--out", tmp_path)
    accepted_df = spark.read.parquet(f"{tmp_path}/logs/accepted=true").drop(
        "reason", "warning"
    )
    assert_matches_sql(accepted_df, quality.CLEAN_LOGS_SQL, small_sample)
    run("query", "duplicate_keys", "--data", small_sample, "--out", tmp_path / "keys")
    duplicate_keys_df = spark.read.parquet(f"{tmp_path}/keys")
    assert_matches_sql(duplicate_keys_df, quality.DUPLICATE_KEYS_SQL, small_sample)


def test_stream_ingests_files_from_inbox(spark, small_sample, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    shutil.copy(Path(small_sample, "incoming_logs.parquet"), inbox)
    run("stream", "ingest", "--inbox", inbox, "--store", tmp_path / "store")
    stored_df = (
        ForumStore(spark, f"{tmp_path}/store").logs.read().drop("batch_id", "log_date")
    )
    assert_matches_sql(stored_df, streams.STREAM_INGEST_LOGS_SQL, small_sample)


def test_queries_read_current_store_state_after_load_and_correction(
    spark, small_sample, tmp_path
):
    store_args = ("--store", tmp_path / "store")
    data_args = ("--data", small_sample)
    run("load-next", *data_args, *store_args)
    run("correct-logs", *data_args, *store_args)
    store = ForumStore(spark, f"{tmp_path}/store")
    for entity in ENTITIES:
        store.table(entity).read().write.parquet(
            f"{tmp_path}/copy/{entity.stored_name}.parquet"
        )
    for name in ("object_audit", "error_analysis", "store_integrity"):
        run("query", name, *store_args, "--out", tmp_path / name)
        expected_df = named_queries()[name](spark, f"{tmp_path}/copy")
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), expected_df)
    assert main(["query", "duplicate_keys", "--store", store.root]) == 1

    run(
        "lookup",
        "errors",
        *store_args,
        "--period",
        "2026-07-25",
        "--out",
        tmp_path / "errors",
    )
    errors_df = store.logs.read().filter(
        "server_response = 'error' AND log_date = '2026-07-25'"
    )
    assert spark.read.parquet(f"{tmp_path}/errors").count() == errors_df.count() > 0
    assert main(["lookup", "errors", "--store", f"{tmp_path}/nowhere"]) == 1
