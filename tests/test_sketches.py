"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from boardpulse.functions.times import timestamp_ntz_literal
from boardpulse.operators import sketches
from boardpulse.queries import estimates
from boardpulse.queries.shared_sql import ENDED_SESSIONS
from tests.builders import parse_time
from tests.compare import collect_rows, collect_sql_rows


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_active_users(spark, any_forum):
    start_expr_by_grain = {
        "day": "log_time",
        "week": "date_trunc('week', log_time)",
        "month": "date_trunc('month', log_time)",
        "all": "min(log_time)",
    }
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{grain}' AS grain, {start_expr}::DATE, count(*), count(DISTINCT user_id)
        FROM forum_logs GROUP BY ALL"""
        for grain, start_expr in start_expr_by_grain.items()
    )
    expected = [
        (*fields, close_to(user_count))
        for *fields, user_count in collect_sql_rows(exact_sql, any_forum)
    ]
    assert collect_rows(estimates.approx_active_users(spark, any_forum)) == expected


def test_weekly_return(spark, any_forum):
    users_by_week = {}
    visits_sql = (
        "SELECT DISTINCT date_trunc('week', log_time)::DATE, user_id FROM forum_logs"
    )
    for week, user_id in collect_sql_rows(visits_sql, any_forum):
        users_by_week.setdefault(week, set()).add(user_id)
    rows = collect_rows(estimates.approx_weekly_return(spark, any_forum))
    assert [row[:2] for row in rows] == [
        (a, b) for a in users_by_week for b in users_by_week if a < b
    ]
    for first_week, later_week, first_users, later_users, shared_users in rows:
        first_ids = users_by_week[first_week]
        later_ids = users_by_week[later_week]
        assert (first_users, later_users) == (
            close_to(len(first_ids)),
            close_to(len(later_ids)),
        )
        assert abs(shared_users - len(first_ids & later_ids)) <= max(
            2, 0.05 * len(first_ids | later_ids)
        )


def test_session_quantiles(spark, any_forum):
    durations_by_day = {}
    sessions_sql = (
        f"SELECT logout_time::DATE, duration_us / 1e6 AS seconds FROM {ENDED_SESSIONS}"
    )
    for day, seconds in collect_sql_rows(sessions_sql, any_forum):
        durations_by_day.setdefault(day, []).append(seconds)
    rows = collect_rows(estimates.approx_session_quantiles(spark, any_forum))
    assert [row[:2] for row in rows] == [
        (day, len(durations)) for day, durations in durations_by_day.items()
    ]
    for day, count, *quantiles in rows:
        for probability, estimate in zip(sketches.QUANTILES.values(), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count) + 1)
            assert (
                durations_by_day[day][min_rank - 1]
                <= estimate
                <= durations_by_day[day][max_rank - 1]
            )


def test_heavy_hitters(spark, any_forum):
    exact_sql = """
    SELECT strftime(log_time, '%Y-%m') AS log_month, kind, key_id,
        (sum(count(*)) OVER (PARTITION BY log_month, kind))::BIGINT AS total, count(*) AS own
    FROM (
        SELECT log_time, 'user' AS kind, user_id AS key_id FROM forum_logs
        UNION ALL SELECT log_time, 'topic', object_id FROM forum_logs WHERE object_type = 'topic')
    WHERE key_id IS NOT NULL GROUP BY 1, 2, 3"""
    estimated_counts = {
        row[:4]: row[4]
        for row in collect_rows(estimates.approx_heavy_hitters(spark, any_forum))
    }
    for *key, total, exact_count in collect_sql_rows(exact_sql, any_forum):
        if (estimate := estimated_counts.pop((*key, total), None)) is None:
            assert exact_count < 0.005 * total
        else:
            assert (
                exact_count >= 0.004 * total
                and abs(estimate - exact_count) <= 0.001 * total
            )
    assert estimated_counts == {}


def test_error_bounds_hold_when_cardinality_exceeds_sketch_size(spark):
    """Each of two weeks has 100,000 regular users and one hot key, with 40,000 users in both."""
    row_index = F.col("id") % 150_000
    week_index = (F.col("id") >= 150_000).cast("int")
    regular_user_id = (row_index + 60_000 * week_index).cast("string")
    logs = spark.range(300_000).select(
        F.when(row_index < 100_000, regular_user_id).otherwise("busy").alias("user_id"),
        (
            timestamp_ntz_literal(parse_time("06-01"))
            + F.make_dt_interval(7 * week_index)
        ).alias("log_time"),
        *[
            F.lit(None).cast("string").alias(name)
            for name in ("object_type", "object_id")
        ],
    )
    week_pairs = collect_rows(
        sketches.approx_weekly_return(logs), "first_users", "shared_users"
    )
    assert week_pairs == [
        (close_to(100_000), pytest.approx(40_000, abs=0.05 * 160_000))
    ]
    active_users = sketches.active_users_from_sketches(
        sketches.daily_user_sketches(logs)
    )
    assert collect_rows(active_users.filter("grain = 'all'"), "active_users") == [
        (close_to(160_000),)
    ]
    heavy_hitters = collect_rows(
        sketches.approx_heavy_hitters(logs), "key_id", "estimated_rows"
    )
    assert heavy_hitters == [("busy", pytest.approx(100_000, abs=300))]
