"""Tests for declared schemas, defaults, and row-level and sequence validation rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boardpulse.exceptions import SchemaMismatchError
from boardpulse.model import LOGS, USERS
from boardpulse.operators.audits import object_audit
from boardpulse.operators.constraints import (
    column_constraints,
    integrity_report,
    malformed_ids,
)
from boardpulse.operators.schema_rules import schema_validate
from boardpulse.operators.sequence_rules import ValidationPolicy, validate_logs
from boardpulse.plans.validation_job import run_schema_validation, run_validation
from boardpulse.sources.tables import ForumData, read_table
from tests.builders import (
    make_log_row,
    parse_time,
    make_incoming_df,
    make_logs_df,
    topic,
    user,
    make_users_df,
)
from tests.compare import assert_same_rows, collect_rows, values


def test_read_table_enforces_schema_and_ignores_extra_columns(spark, tmp_path):
    users_df = make_users_df(spark, user("u"))
    users_df.withColumn("extra", F.lit(1)).write.parquet(f"{tmp_path}/wider")
    assert read_table(spark, f"{tmp_path}/wider", USERS.schema).columns == USERS.columns

    users_df.drop("email").withColumn("created_at", F.lit("soon")).write.parquet(
        f"{tmp_path}/wrong"
    )
    with pytest.raises(
        SchemaMismatchError, match="email is missing; column created_at is string"
    ):
        read_table(spark, f"{tmp_path}/wrong", USERS.schema)


def test_validation_rejects_timezone_aware_log_time(spark):
    tz_aware_df = make_logs_df(spark).withColumn(
        "log_time", F.col("log_time").cast("timestamp")
    )
    with pytest.raises(SchemaMismatchError, match="log_time"):
        schema_validate(tz_aware_df)


def test_schema_validation_splits_rows_and_reports_all_violations(spark, tmp_path):
    raw_df = make_incoming_df(
        spark,
        LOGS,
        make_log_row("u", "06-01 10:00", "login", response_details="not checked here"),
        make_log_row(None, "06-01 10:00", "Login", object_type=""),
    )
    result = run_schema_validation(raw_df, f"{tmp_path}/out")
    assert values(result.accepted, "record_no") == [1]
    assert result.counts == {"event_type_unknown,object_type_unknown,user_id_null": 1}
    assert_same_rows(
        result.accepted.union(result.dropped).select(raw_df.columns), raw_df
    )


def test_accepted_and_dropped_rows_reconcile_with_input(spark, awkward, tmp_path):
    data = ForumData(spark, awkward)
    result = run_validation(data.logs, data.users, f"{tmp_path}/logs")
    assert_same_rows(
        result.accepted.union(result.dropped).select(LOGS.columns), data.logs
    )
    dropped_df = spark.read.parquet(f"{tmp_path}/logs/accepted=false")
    assert sum(result.counts.values()) == dropped_df.count()


def test_sequence_rules_assign_drop_reasons_and_warnings(spark):
    cases = [
        (make_log_row("u", "06-01 00:00", "logout"), None, "orphan_logout"),
        (make_log_row("u", "06-02 23:59", "logout"), "repeated_logout", None),
        (
            make_log_row("u", "06-03 08:00", "login", response_details=None),
            "response_details_null",
            None,
        ),
        # Sequence rules ignore the malformed login but still use the dropped logout before it.
        (make_log_row("u", "06-03 09:00", "logout"), "repeated_logout", None),
        (make_log_row("u", "06-05 00:00", "logout"), None, "orphan_logout"),
        (make_log_row("u", "06-05 01:00", "create_topic"), None, "logged_out_topic"),
        (
            make_log_row("u", "06-05 02:00", "login", server_response="error"),
            None,
            None,
        ),
        (make_log_row("u", "06-05 03:00", "create_topic"), None, None),
        (make_log_row("u", "06-05 04:00", "logout"), None, None),
        (
            make_log_row("stranger", "06-05 05:00", "create_topic"),
            "unregistered_topic",
            None,
        ),
    ]
    logs_df = make_logs_df(spark, *[row for row, _, _ in cases])
    validated_df = validate_logs(logs_df, make_users_df(spark, user("u", " ")))
    assert collect_rows(validated_df, "log_time", "reason", "warning") == [
        (row["log_time"], reason, warning) for row, reason, warning in cases
    ]


@pytest.mark.parametrize("drop", [("no_such_rule",), ("orphan_logout",)])
def test_policy_rejects_unknown_and_conflicting_rules(drop):
    with pytest.raises(ValueError):
        ValidationPolicy(drop=drop)


def test_lengths_are_counted_in_code_points(spark):
    users_df = make_incoming_df(
        spark, USERS, user("a", "\U0001f600" * 50), user("b", "n" * 50 + " ")
    )
    violations_df = column_constraints(users_df, USERS)
    assert collect_rows(violations_df, "record_no", "column_name", "rule") == [
        (2, "username", "max_length")
    ]


def test_accepts_database_compatible_uuid_formats(spark):
    canonical = "0f8fad5b-d9cb-469f-a165-70867728950e"
    valid_ids = [
        canonical,
        canonical.upper(),
        None,
        canonical.replace("-", ""),
        f"{{0f8f-{canonical[4:]}}}",
    ]
    invalid_ids = [
        canonical + "\n",
        "",
        "{" + canonical,
        f"0f8-{canonical[3:]}",
        canonical + "-",
    ]
    malformed_df = malformed_ids(
        make_incoming_df(spark, USERS, *map(user, valid_ids + invalid_ids)), USERS
    )
    assert values(malformed_df, "value") == sorted(invalid_ids)


def test_integrity_report_counts_all_rows_with_duplicate_key(spark):
    users_df = make_users_df(spark, user("a"), user("a"), user("b", created_at=None))
    violations_df = (
        integrity_report({USERS: users_df}).filter("violations > 0").drop("table_name")
    )
    assert collect_rows(violations_df) == [
        ("created_at", "not_null", 1),
        ("user_id", "primary_key", 2),
    ]


def test_single_object_audit_matches_filtered_full_audit(spark, awkward):
    logs_df = ForumData(spark, awkward).logs
    expected_df = object_audit(logs_df).filter(
        "object_type = 'topic' AND object_id = 'pinned'"
    )
    assert_same_rows(object_audit(logs_df, "topic", "pinned"), expected_df)
