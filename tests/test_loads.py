"""Test input validation, failure recovery and idempotency of the load jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boardpulse.exceptions import SchemaMismatchError
from boardpulse.functions.times import timestamp_ntz_literal
from boardpulse.model import LOGS, USERS
from boardpulse.plans.load_job import (
    load_next_delivery,
    load_outcomes,
    load_users_and_logs,
)
from boardpulse.sources.store import ForumStore, create_store
from boardpulse.sources.tables import ForumData
from tests.builders import (
    make_log_row,
    as_incoming_records,
    make_incoming_df,
    make_df,
    message,
    topic,
    user,
)
from tests.compare import assert_same_rows, snapshot_parquet_files, collect_rows, values
from tests.failures import stopping_at


@pytest.fixture
def store(spark, tmp_path):
    """Return a factory that reopens the same store to simulate separate job runs."""
    return lambda: ForumStore(spark, f"{tmp_path}/store")


def get_quarantined_rows(store, entity):
    return collect_rows(store().quarantine(entity).read(), "record_no", "reason")


def test_load_recovers_from_failure_between_user_and_log_writes(spark, store):
    users_df = make_incoming_df(
        spark, USERS, user("a"), user("a", "Ann"), user("b", "n" * 51), user("c")
    )
    logs_df = make_incoming_df(
        spark,
        LOGS,
        make_log_row("a", "07-31 10:00", "logout"),
        make_log_row("a", "07-31 10:00", "login"),
        make_log_row("a", "07-31 11:00", "logout"),
        make_log_row("a", "08-01 10:00", "create_topic"),
        make_log_row("b", "08-01 10:00", "login"),
        make_log_row("c", "08-01 10:00", "create_topic"),
        make_log_row("c", "08-01 11:00", "view_topic", response_details="{"),
    )
    with stopping_at("store/logs"):
        load_users_and_logs(store(), users_df, logs_df)
    assert collect_rows(store().users.read(), "user_id", "username") == [
        ("a", "Ann"),
        ("c", None),
    ]
    assert store().logs.read().isEmpty()

    for _ in range(2):
        result = load_users_and_logs(store(), users_df, logs_df)
        assert values(store().logs.read(), "record_no") == [1, 4]
    assert store().logs.partitions == ["2026-07", "2026-08"]
    assert get_quarantined_rows(store, USERS) == [
        (1, "superseded"),
        (3, "username_too_long"),
    ]
    assert get_quarantined_rows(store, LOGS) == [
        (2, "duplicate"),
        (3, "repeated_logout"),
        (5, "unknown_user"),
        (6, "unregistered_topic"),
        (7, "response_details_not_json"),
    ]
    assert result.dropped_logs == {
        reason: 1 for _, reason in get_quarantined_rows(store, LOGS)
    }


def test_load_writes_nothing_when_input_column_is_missing(spark, store, tmp_path):
    logs_df = make_incoming_df(spark, LOGS).drop("object_id")
    with pytest.raises(SchemaMismatchError, match="object_id"):
        load_users_and_logs(store(), make_incoming_df(spark, USERS, user("a")), logs_df)
    assert snapshot_parquet_files(tmp_path) == {}


def test_incremental_load_matches_full_load(spark, store, awkward):
    data = ForumData(spark, awkward)
    full_load_store = create_store(spark)
    load_users_and_logs(full_load_store, data.incoming_users, data.incoming_logs)
    log_times = values(full_load_store.logs.read(), "log_time")
    is_first_batch = (
        F.col("log_time") < timestamp_ntz_literal(log_times[len(log_times) // 2])
    ).eqNullSafe(True)
    for batch_filter in (is_first_batch, ~is_first_batch):
        load_users_and_logs(
            store(), data.incoming_users, data.incoming_logs.filter(batch_filter)
        )
    assert_same_rows(store().logs.read(), full_load_store.logs.read())


def test_incremental_load_checks_prior_logouts_and_preserves_usernames(spark, store):
    first_batch = [
        make_log_row("a", "07-01", "logout"),
        make_log_row("a", "07-02", "logout"),
    ]
    first_batch.append(make_log_row("b", "07-03 09:00", "login"))
    second_batch = [
        make_log_row("a", "07-03", "logout"),
        make_log_row("a", "07-04", "create_topic"),
    ]
    second_batch += [
        make_log_row("b", "07-03 08:00", "logout"),
        make_log_row("b", "07-03 10:00", "logout"),
    ]
    user_batches = [user("a", "Ann"), user("b")], [user("a")]
    for users, logs in zip(
        user_batches,
        [
            as_incoming_records(first_batch),
            as_incoming_records(second_batch, first_no=4),
        ],
    ):
        logs_df = make_df(spark, LOGS.incoming_schema, logs)
        load_users_and_logs(store(), make_incoming_df(spark, USERS, *users), logs_df)
    assert collect_rows(store().users.read(), "user_id", "username") == [
        ("a", "Ann"),
        ("b", None),
    ]
    assert values(store().logs.read(), "record_no") == [1, 3, 5, 6, 7]
    assert get_quarantined_rows(store, LOGS) == [
        (2, "repeated_logout"),
        (4, "repeated_logout"),
    ]


def test_load_outcomes_are_unchanged_by_later_runs_and_reruns(spark, store):
    first_batch = [
        make_log_row("a", "07-01", "logout"),
        make_log_row("a", "07-02", "logout"),
    ]
    first_batch += [
        make_log_row("a", "07-05", "create_topic"),
        make_log_row("b", "07-05", "login"),
    ]
    second_batch = [
        make_log_row("a", "07-02", "login"),
        make_log_row("a", "07-03", "logout"),
    ]
    second_batch += [
        make_log_row("a", "07-05", "create_topic"),
        make_log_row("a", "07-06", "create_topic"),
    ]
    user_batches = [user("a")], [user("a", "Ann"), user("a"), user("b")]
    run_inputs = [
        (
            make_incoming_df(spark, USERS, *users),
            make_df(spark, LOGS.incoming_schema, logs),
        )
        for users, logs in zip(
            user_batches,
            [
                as_incoming_records(first_batch),
                as_incoming_records(second_batch, first_no=5),
            ],
        )
    ]
    first_result = load_next_delivery(store(), *run_inputs[0])
    stored_files = snapshot_parquet_files(store().logs.path)
    with stopping_at("store/logs"):
        load_next_delivery(store(), *run_inputs[1])
    load_next_delivery(store(), *run_inputs[1])
    assert load_next_delivery(store(), *run_inputs[0]) == first_result
    expected_outcomes = [
        "inserted",
        "repeated_logout",
        "unregistered_topic",
        "unknown_user",
    ]
    expected_outcomes += ["duplicate", "repeated_logout", "duplicate", "inserted"]
    assert collect_rows(load_outcomes(store()), "record_no", "outcome") == list(
        enumerate(expected_outcomes, 1)
    )
    assert stored_files.items() <= snapshot_parquet_files(store().logs.path).items()


def test_replaying_earlier_batch_does_not_overwrite_newer_username(spark, store):
    records = as_incoming_records(
        [user("a", "Ann"), user("b", "Bo"), user("a", "Anna")]
    )
    first_batch_df, second_batch_df = (
        make_df(spark, USERS.incoming_schema, batch)
        for batch in (records[:2], records[2:])
    )
    for users_df in (first_batch_df, second_batch_df, first_batch_df):
        load_next_delivery(store(), users_df, make_incoming_df(spark, LOGS))
    assert collect_rows(store().users.read(), "user_id", "username") == [
        ("a", "Anna"),
        ("b", "Bo"),
    ]
