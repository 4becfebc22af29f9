"""Tests for the log table's partition layout, atomic writes and maintenance."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from boardpulse.exceptions import ConfigurationError, WriteConflictError
from boardpulse.period import Period
from boardpulse.plans.lookup_job import LOOKUPS, run_lookup
from boardpulse.plans.upkeep import compact_months, expire_months
from boardpulse.queries import log_store
from boardpulse.sources import workspace
from boardpulse.sources.atomic import MicroBatchId
from boardpulse.sources.store import ForumStore, open_log_table
from tests.builders import make_log_row, parse_time, make_logs_df
from tests.compare import (
    assert_matches_sql,
    snapshot_parquet_files,
    collect_rows,
    values,
)
from tests.failures import stopping_at

END_OF_MAY_EVENT = make_log_row("u", "05-31 23:59:59.999999", "login")
START_OF_JUNE_EVENT = make_log_row("u", "06-01 00:00", "logout")


@pytest.fixture
def open_log(spark, tmp_path):
    """Provide a function that reopens the same log table, simulating a separate job run."""
    return lambda: open_log_table(spark, f"{tmp_path}/logs")


def test_fill_partitions_by_month_and_is_idempotent(spark, tmp_path, open_log):
    for _ in range(2):
        ForumStore(spark, str(tmp_path)).fill(
            logs=make_logs_df(spark, END_OF_MAY_EVENT, START_OF_JUNE_EVENT)
        )
    stored_rows = collect_rows(open_log().read(), "log_month", "event_type")
    assert stored_rows == [("2026-05", "login"), ("2026-06", "logout")]
    partition_dirs = sorted(path.name for path in tmp_path.glob("logs/log_month=*"))
    assert partition_dirs == ["log_month=2026-05", "log_month=2026-06"]


def test_each_file_is_sorted_by_day(spark, tmp_path, open_log):
    timestamps = [
        parse_time("06-01") + timedelta(hours=i * 37 % 700) for i in range(700)
    ]
    open_log().append(
        make_logs_df(spark, *[make_log_row("u", ts, "login") for ts in timestamps])
    )
    for path in snapshot_parquet_files(tmp_path):
        days = pq.ParquetFile(path).read(["log_date"])["log_date"].to_pylist()
        assert days == sorted(days)


def test_failed_write_leaves_table_unchanged(spark, open_log):
    open_log().append(make_logs_df(spark, END_OF_MAY_EVENT))
    june_error_expr = F.when(
        F.month("log_time") == 6, F.raise_error("made up for the test")
    )
    replacement_df = make_logs_df(
        spark, END_OF_MAY_EVENT, START_OF_JUNE_EVENT
    ).repartition(2)
    with pytest.raises(PySparkException):
        open_log().replace(
            replacement_df.withColumn("object_id", june_error_expr.cast("string"))
        )
    assert values(open_log().read(), "event_type") == ["login"]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, open_log):
    open_log().append(make_logs_df(spark, END_OF_MAY_EVENT))
    snapshot_df = open_log().read()
    open_log().replace(make_logs_df(spark, START_OF_JUNE_EVENT))
    assert values(snapshot_df, "event_type") == ["login"]
    assert values(open_log().read(), "event_type") == ["logout"]


def test_write_to_stale_version_raises_conflict(spark, open_log):
    first_writer = open_log()
    second_writer = open_log()
    first_writer.append(make_logs_df(spark, END_OF_MAY_EVENT))
    with pytest.raises(WriteConflictError):
        second_writer.append(make_logs_df(spark, START_OF_JUNE_EVENT))
    assert values(open_log().read(), "event_type") == ["login"]


def test_micro_batch_is_applied_exactly_once(spark, open_log):
    for batch_id in [MicroBatchId("a", 0), MicroBatchId("a", 0), MicroBatchId("b", 0)]:
        open_log().append(make_logs_df(spark, END_OF_MAY_EVENT), batch_id)
    assert open_log().read().count() == 2


def test_expiry_deletes_current_run_files_and_preserves_retained_months(
    spark, tmp_path, open_log
):
    log_table = open_log()
    log_table.append(make_logs_df(spark, END_OF_MAY_EVENT, START_OF_JUNE_EVENT))
    june_files = snapshot_parquet_files(tmp_path / "logs/log_month=2026-06")
    assert expire_months(log_table, "2026-06") == ["2026-05"]
    assert snapshot_parquet_files(tmp_path) == june_files
    assert expire_months(open_log(), "2026-06") == []
    assert values(open_log().read(), "log_month") == ["2026-06"]


def test_expiry_logs_previous_run_files_without_deleting_them(spark, open_log, caplog):
    open_log().append(make_logs_df(spark, END_OF_MAY_EVENT, START_OF_JUNE_EVENT))
    log_table = open_log()
    expire_months(log_table, "2026-06")
    (orphan_dir,) = log_table.unused_folders()
    assert "log_month=2026-05" in orphan_dir and orphan_dir in caplog.text
    assert snapshot_parquet_files(orphan_dir)
    assert values(log_table.read(), "log_month") == ["2026-06"]


def test_expiry_rejects_malformed_month(open_log):
    with pytest.raises(ValueError):
        expire_months(open_log(), "2026-6")


def test_compaction_rewrites_fragmented_months_only(spark, open_log):
    for events in (
        [END_OF_MAY_EVENT, START_OF_JUNE_EVENT],
        [make_log_row("u", "06-02", "login")],
    ):
        open_log().append(make_logs_df(spark, *events))
    log_table = open_log()
    rows_before = collect_rows(log_table.read())
    may_dir = log_table.folders[0]
    assert compact_months(log_table, "2026-07") == ["2026-06"]
    assert collect_rows(log_table.read()) == rows_before
    assert (
        log_table.writes_by_partition == {"2026-05": 1, "2026-06": 1}
        and may_dir in log_table.folders
    )


def test_compaction_splits_duplicates_skips_open_month_and_recovers_from_failure(
    spark, open_log
):
    for _ in range(4):
        open_log().append(
            make_logs_df(spark, *[END_OF_MAY_EVENT] * 7, START_OF_JUNE_EVENT)
        )
    rows_before = collect_rows(open_log().read())
    file_counts = open_log().count_files()
    june_files = snapshot_parquet_files(
        june_dir := f"{open_log().path}/log_month=2026-06"
    )
    with stopping_at("logs"):
        compact_months(open_log(), "2026-06", rows_per_file=10)
    assert open_log().count_files() == file_counts

    assert compact_months(open_log(), "2026-06", rows_per_file=10) == ["2026-05"]
    assert compact_months(open_log(), "2026-06", rows_per_file=10) == []
    assert open_log().count_files() == {"2026-05": 3, "2026-06": file_counts["2026-06"]}
    assert (
        collect_rows(open_log().read()) == rows_before
        and snapshot_parquet_files(june_dir) == june_files
    )


def test_compacting_daily_appends_preserves_monthly_contents(spark, awkward):
    summary_df = log_store.compact_months(spark, awkward)
    contents_df = summary_df.drop("files_before", "files_after")
    assert_matches_sql(contents_df, log_store.COMPACTED_MONTH_CONTENTS_SQL, awkward)
    for compacted, files_before, files_after in collect_rows(
        summary_df, "compacted", "files_before", "files_after"
    ):
        assert files_before > 1 and files_after == (1 if compacted else files_before)


def test_lookup_prunes_month_partitions_and_filters_by_object(spark, tmp_path):
    views = [
        make_log_row(
            user_id, "06-02", "view_topic", object_type="topic", object_id=topic_id
        )
        for user_id, topic_id in [("b", "t"), ("a", "t"), ("c", "other")]
    ]
    store = ForumStore(spark, str(tmp_path))
    june = Period.parse("2026-06-01..2026-06-30")
    store.fill(logs=make_logs_df(spark, END_OF_MAY_EVENT, *views))
    for path in snapshot_parquet_files(tmp_path / "logs/log_month=2026-05"):
        path.write_text("damage that is made up for the test")
    assert [run_lookup(store, name, june).count() for name in LOOKUPS] == [0, 3, 0, 3]
    history = run_lookup(store, "object_history", june, only_object=("topic", "t"))
    assert collect_rows(history, "place", "user_id") == [(1, "a"), (2, "b")]


def test_workspace_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with workspace.Workspace(spark) as temp_workspace:
        file_uri, *_ = temp_workspace.save(spark.range(3)).inputFiles()
        assert workspace.get_checkpoint_dir(spark).removeprefix("file:") in file_uri
    assert not Path(file_uri.removeprefix("file://")).exists()


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda _, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(spark)
