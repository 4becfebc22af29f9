"""Tests for streaming jobs with late data, failures and restarts."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from boardpulse.model import ENTITIES, LOGS, MESSAGES
from boardpulse.operators import skew
from boardpulse.operators.extracts import get_member_ids
from boardpulse.queries import streams
from boardpulse.sources.store import ForumStore
from boardpulse.sources.tables import ForumData
from boardpulse.streaming import runner
from boardpulse.streaming.alerts import HourlyAlerts
from boardpulse.streaming.holding import ForeignKeyBuffer
from boardpulse.streaming.ingest import LogIngest
from boardpulse.streaming.matching import (
    MESSAGE_EVENTS_SCHEMA,
    MessageMatcher,
    match_writes,
)
from boardpulse.streaming.monitors import BusyTopicMonitor, LateRowMonitor
from boardpulse.streaming.report import IncrementalReport
from boardpulse.streaming.sessions import LoginState, SessionTracker
from tests.builders import (
    make_log_row,
    parse_time,
    as_incoming_records,
    make_df,
    message,
    on,
    topic,
    user,
    make_users_df,
    write_rows,
)
from tests.compare import assert_same_rows, collect_rows, run_sql, values
from tests.failures import stopping_at


class FileStreamSource:
    def __init__(self, directory, schema):
        self.folder = directory
        self.schema = schema
        self.files = 0

    def add(self, *records):
        self.files += 1
        write_rows(self.folder / f"{self.files}.parquet", self.schema, records)


def process_available_input(job, *sources):
    job.start(*[str(source.folder) for source in sources]).awaitTermination()
    return job.result()


@pytest.fixture
def check_restart(spark, awkward, tmp_path):
    """Feed a job two batches, fail it on the second, and check that a new instance recovers."""

    def assert_recovers(
        job_factory, fail_at, sql, tables=("incoming_logs",), sort_by=None
    ):
        second_batches = {}
        for table_name in tables:
            path = f"{awkward}/{table_name}.parquet"
            table = pq.read_table(path)
            records = (table.sort_by(sort_by) if sort_by else table).to_pylist()
            midpoint = len(records) // 2
            source = FileStreamSource(
                tmp_path / table_name, spark.read.parquet(path).schema
            )
            source.add(*records[:midpoint])
            second_batches[source] = records[midpoint:]
        job_dir = f"{tmp_path}/job"
        process_available_input(job_factory(spark, job_dir), *second_batches)
        for source, records in second_batches.items():
            source.add(*records)
        with stopping_at(fail_at):
            process_available_input(job_factory(spark, job_dir), *second_batches)
        expected_df = run_sql(sql, awkward)
        result_df = process_available_input(
            job_factory(spark, job_dir), *second_batches
        )
        assert_same_rows(result_df.select(expected_df.schema.names), expected_df)

    return assert_recovers


def test_incremental_report_handles_out_of_order_rows(spark, awkward, check_restart):
    users_df = ForumData(spark, awkward).users
    check_restart(
        lambda *job_args: IncrementalReport(*job_args, users_df),
        "job/report",
        streams.INCREMENTAL_REPORT_SQL,
        tables=["forum_logs"],
    )


def test_ingestion_recovers_after_restart(spark, tmp_path, check_restart):
    def create_job(*job_args):
        return LogIngest(*job_args, ForumStore(spark, f"{tmp_path}/store"))

    check_restart(
        create_job, "store/logs", streams.STREAM_INGEST_LOGS_SQL, sort_by="record_no"
    )
    quarantined = values(
        ForumStore(spark, f"{tmp_path}/store").quarantine(LOGS).read(), "record_no"
    )
    assert quarantined and len(quarantined) == len(set(quarantined))


def test_hourly_alerts_recover_from_failure_between_table_writes(
    spark, awkward, check_restart
):
    data = ForumData(spark, awkward)
    member_ids = get_member_ids(data.users, data.incoming_users)
    check_restart(
        lambda *job_args: HourlyAlerts(*job_args, member_ids),
        "job/alerts",
        streams.STREAM_ANOMALY_ALERTS_SQL,
    )


def test_open_sessions_survive_a_restart(check_restart):
    sql = streams.STREAM_SESSIONS_SQL
    check_restart(
        SessionTracker, "job/sessions", sql, tables=["forum_logs"], sort_by="log_time"
    )


def test_message_matching_recovers_after_restart(check_restart):
    tables = ["incoming_logs", "incoming_messages"]
    check_restart(
        MessageMatcher, "job/matches", streams.STREAM_MESSAGE_MATCHING_SQL, tables
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (LoginState, streams.STREAM_LOGIN_STATE_SQL),
        (BusyTopicMonitor, streams.STREAM_TOPIC_WINDOWS_SQL),
        (LateRowMonitor, streams.STREAM_LATE_ROWS_SQL),
    ],
    ids=["login state", "busy topics", "late rows"],
)
def test_streaming_aggregates_recover_after_restart(check_restart, job, sql):
    check_restart(job, "job/table", sql)


def test_report_recomputes_only_affected_days(spark, tmp_path):
    def make_write_event(day):
        return make_log_row("u", day, "write_message")

    source = FileStreamSource(tmp_path / "inbox", LOGS.schema)
    job_dir = f"{tmp_path}/job"
    source.add(
        make_write_event("06-01"), make_write_event("06-03"), make_write_event("06-04")
    )
    process_available_input(
        IncrementalReport(spark, job_dir, make_users_df(spark)), source
    )
    source.add(make_write_event("06-02"))
    # The user now has a username, so the anonymous percentage shows which days were recomputed.
    report_df = process_available_input(
        IncrementalReport(spark, job_dir, make_users_df(spark, user("u", "Ann"))),
        source,
    )
    assert [pct for _, pct in collect_rows(report_df, "day", "anon_messages_pct")] == [
        100,
        0,
        0,
        100,
    ]


def test_alert_is_retracted_when_new_rows_clear_its_condition(spark, tmp_path):
    source = FileStreamSource(tmp_path / "inbox", LOGS.incoming_schema)
    job = HourlyAlerts(spark, f"{tmp_path}/job", get_member_ids(make_users_df(spark)))
    login = make_log_row("u", "07-20 10:00", "login")
    failure, success = as_incoming_records(
        [login | {"server_response": "error"}, login]
    )
    source.add(failure)
    assert values(process_available_input(job, source), "rule") == ["error_rate"]
    source.add(failure, success)
    assert collect_rows(process_available_input(job, source)) == []


def test_deduplicates_records_of_any_age_without_state_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_AFTER", 2)
    source = FileStreamSource(tmp_path / "inbox", LOGS.incoming_schema)
    arrival_times = ["06-02 06:00", "08-01", "06-01 03:00"]
    first, late, old = as_incoming_records(
        make_log_row("u", "06-01", "login", received_at=parse_time(t))
        for t in arrival_times
    )
    for records in ([first], [first, late], [old, first, old, late]):
        source.add(*records)
        job = LateRowMonitor(spark, f"{tmp_path}/job")
        result_df = process_available_input(job, source)
    assert collect_rows(result_df, "day", "on_time", "late") == [(on("06-01"), 2, 1)]
    assert len(job.table.folders) == 1
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_report_is_idempotent_on_file_redelivery(spark, tmp_path):
    source = FileStreamSource(tmp_path / "inbox", LOGS.schema)
    for _ in range(2):
        source.add(make_log_row("u", "06-01", "write_message"))
        report_df = process_available_input(
            IncrementalReport(spark, f"{tmp_path}/job", make_users_df(spark)), source
        )
    assert values(report_df, "total_messages") == [1]


def test_out_of_order_logout_is_routed_to_late_table_with_warning(
    spark, tmp_path, caplog
):
    source = FileStreamSource(tmp_path / "inbox", LOGS.schema)
    logins = [
        make_log_row("u", "06-01 10:00", "login"),
        make_log_row("u", "06-01 12:00", "login"),
    ]
    logouts = [
        make_log_row("u", "06-01 11:00", "logout"),
        make_log_row("u", "06-01 13:00", "logout"),
    ]
    for records in (logins, logouts):
        source.add(*records)
        job = SessionTracker(spark, f"{tmp_path}/job")
        result_df = process_available_input(job, source)
    assert values(result_df, "outcome") == ["logged_out", "replaced"]
    assert values(job.late.read(), "log_time") == [parse_time("06-01 11:00")]
    assert "1 logins and logouts came out of order" in caplog.text


def test_message_is_buffered_until_transitive_foreign_keys_resolve(
    spark, empty, tmp_path
):
    def create_buffer():
        empty_data = ForumData(spark, empty)
        return ForeignKeyBuffer(
            spark, f"{tmp_path}/job", empty_data.users, empty_data.topics
        )

    sources = [
        FileStreamSource(tmp_path / entity.name, entity.incoming_schema)
        for entity in ENTITIES
    ]
    log_source, user_source, topic_source, message_source = sources
    messages = as_incoming_records(
        [message("m1", "t", None), message("m2", None, None)]
    )
    log_source.add(*as_incoming_records([make_log_row("", "08-01", "login")]))
    user_source.add()
    topic_source.add(*as_incoming_records([topic("t", "late")]))
    message_source.add(*messages)
    process_available_input(create_buffer(), *sources)
    buffered_rows = collect_rows(
        create_buffer().waiting(MESSAGES), "id", "missing_topic_id", "missing_user_id"
    )
    assert buffered_rows == [("m1", "t", None)]

    user_source.add(
        *as_incoming_records([user("late", received_at=parse_time("12-01"))])
    )
    message_source.add(*messages)
    with stopping_at("job/topics"):
        process_available_input(create_buffer(), *sources)
    assert values(create_buffer().released(MESSAGES), "id") == ["m2"]
    assert collect_rows(
        process_available_input(create_buffer(), *sources),
        "table_name",
        "outcome",
        "released_at",
    ) == [
        ("incoming_logs", "waiting", None),
        ("incoming_messages", "delayed", parse_time("12-01")),
        ("incoming_messages", "direct", parse_time("08-01")),
        ("incoming_topics", "delayed", parse_time("12-01")),
    ]
    assert collect_rows(create_buffer().released(MESSAGES), "id", "content") == [
        ("m1", "Hi"),
        ("m2", "Hi"),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_skew_join_on_hot_message_id_does_not_drop_or_duplicate_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 8)
    write_minutes = range(60)
    message_minutes = range(20, 40)
    skewed_events = [
        {
            "is_write": is_write,
            "record_no": n,
            "message_id": "m",
            "time": parse_time(f"08-01 10:{n:02d}"),
        }
        for is_write, minutes in [(True, write_minutes), (False, message_minutes)]
        for n in minutes
    ]
    events_df = make_df(spark, MESSAGE_EVENTS_SCHEMA, skewed_events)
    assert skew.find_hot_key_hashes(events_df, ["message_id"])
    expected = [
        (w, m)
        for w in write_minutes
        for m in [m for m in message_minutes if w <= m <= w + 10] or [None]
    ]
    matches_df = match_writes(events_df, timedelta(minutes=10))
    assert collect_rows(matches_df, "log_record_no", "message_record_no") == expected
