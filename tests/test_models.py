"""Tests for the ML models: holdout accuracy, no future data leakage, and edge-case input."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest

from boardpulse.functions.times import to_day
from boardpulse.model import EVENT_TYPES, MESSAGES, TOPICS
from boardpulse.models import (
    automation,
    clustering,
    forecast,
    propensity,
    recommendations,
)
from boardpulse.period import Period
from boardpulse.queries import insights
from boardpulse.sources.tables import ForumData
from tests.builders import (
    make_log_row,
    parse_time,
    make_df,
    make_logs_df,
    message,
    on,
    user,
    make_users_df,
)
from tests.compare import assert_same_rows, collect_rows, collect_sql_rows, values

REGISTRATIONS_SQL = """(SELECT user_id, min(log_time)::DATE AS registration_day FROM forum_logs
    WHERE event_type = 'registration' AND server_response = 'success' GROUP BY user_id)"""
OUTCOME_SQL_BY_MODEL = {
    insights.predict_next_day_return: f"""
        SELECT user_id, registration_day, bool_or(log_time::DATE = registration_day + 1) AS outcome
        FROM {REGISTRATIONS_SQL} JOIN forum_logs USING (user_id)
        WHERE registration_day BETWEEN '2026-06-29' AND '2026-07-18' GROUP BY ALL""",
    insights.predict_registration: f"""
        SELECT user_id, first_day, coalesce(registration_day <= first_day + 7, false) AS outcome
        FROM (SELECT user_id, min(log_time)::DATE AS first_day FROM forum_logs
            WHERE event_type = 'first_visit' GROUP BY user_id)
        LEFT JOIN {REGISTRATIONS_SQL} USING (user_id)
        WHERE first_day BETWEEN '2026-06-28' AND '2026-07-12'
            AND coalesce(registration_day > first_day, true)""",
}


def area_under_roc(predictions):
    positives, negatives = (
        [p for *_, outcome, p in predictions if outcome == label]
        for label in (True, False)
    )
    return (1 + np.sign(np.subtract.outer(positives, negatives)).mean()) / 2


@pytest.mark.parametrize("predict", OUTCOME_SQL_BY_MODEL)
def test_predictions_beat_random_baseline_on_holdout_users(
    spark, large_sample, predict
):
    predictions = collect_rows(predict(spark, large_sample))
    assert [row[:3] for row in predictions] == collect_sql_rows(
        OUTCOME_SQL_BY_MODEL[predict], large_sample
    )
    assert area_under_roc(predictions) >= 0.58


@pytest.mark.parametrize(
    "predict", [propensity.predict_next_day_return, propensity.predict_registration]
)
def test_predictions_do_not_leak_future_data(spark, sample, predict):
    logs = ForumData(spark, sample).logs
    day = on("06-30")
    full_df, as_of_df = (
        predict(input_logs, on("06-20"), Period.of_day(day)).select(
            "user_id", "probability"
        )
        for input_logs in (logs, logs.filter(to_day() <= day))
    )
    assert not full_df.isEmpty()
    assert_same_rows(as_of_df, full_df)


def test_probability_defaults_to_half_without_training_data(spark):
    logs = make_logs_df(
        spark,
        make_log_row("", "07-01 23:59:59.999999", "registration"),
        make_log_row("", "07-02 00:00", "unknown", server_response="error"),
        make_log_row("refused", "07-01", "registration", server_response="error"),
    )
    predictions_df = propensity.predict_next_day_return(
        logs, on("06-27"), Period.parse("2026-07-01")
    )
    assert collect_rows(predictions_df) == [("", on("07-01"), True, 0.5)]


def test_rejects_training_on_unobserved_labels(spark):
    with pytest.raises(ValueError, match="not known"):
        propensity.predict_registration(
            make_logs_df(spark), on("06-27"), Period.parse("2026-07-01")
        )


def test_clusters_converge_and_explain_half_of_variance(spark, any_forum, awkward):
    shares_sql = ", ".join(
        f"avg((event_type = '{event}')::INT) AS {event}" for event in EVENT_TYPES
    )
    expected = collect_sql_rows(
        f"""SELECT user_id, count(*), {shares_sql} FROM forum_logs WHERE event_type IN {EVENT_TYPES}
        GROUP BY user_id HAVING count(*) >= 10""",
        any_forum,
    )
    rows = collect_rows(insights.cluster_users(spark, any_forum))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    features = np.array([row[2:] for row in expected])
    labels = np.array([row[2] for row in rows])
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    if any_forum != awkward:
        assert (assigned_distances**2).sum() <= 0.5 * (
            (features - features.mean(axis=0)) ** 2
        ).sum()


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    event_by_user = {"a": "login", "b": "login", "c": "view_topic"}
    rows = [
        make_log_row(user_id, f"06-1{n}", event)
        for user_id, event in event_by_user.items()
        for n in range(10)
    ]
    a, b, c = collect_rows(
        clustering.cluster_users(make_logs_df(spark, *rows)), "user_id", "cluster_id"
    )
    assert a[1] == b[1] != c[1]


def views_by_user(data_dir, comparison_op):
    viewed_topics = defaultdict(set)
    sql = f"""SELECT DISTINCT user_id, object_id FROM forum_logs WHERE log_time {comparison_op} '2026-07-13'
        AND event_type = 'view_topic' AND server_response = 'success' AND object_id IS NOT NULL"""
    for user_id, topic_id in collect_sql_rows(sql, data_dir):
        viewed_topics[user_id].add(topic_id)
    return viewed_topics


def test_recommendations_are_eligible_and_meet_popularity_baseline(
    spark, any_forum, large_sample
):
    train_views = views_by_user(any_forum, "<")
    holdout_views = views_by_user(any_forum, ">=")
    viewer_counts = Counter(
        topic for topics in train_views.values() for topic in topics
    )
    active_topics = collect_sql_rows(
        "SELECT id FROM forum_topics WHERE is_deleted IS NOT true", any_forum
    )
    popular = sorted(
        (topic for (topic,) in active_topics if topic in viewer_counts),
        key=lambda t: -viewer_counts[t],
    )
    eligible = set(popular)
    recs_by_user = defaultdict(list)
    for user_id, *entry in collect_rows(insights.recommend_topics(spark, any_forum)):
        recs_by_user[user_id].append(entry)

    hits = baseline_hits = 0
    for user_id, viewed in train_views.items():
        baseline = set(islice((topic for topic in popular if topic not in viewed), 10))
        if len(viewed) < 3 or not baseline:
            continue
        ranks, topics, scores = map(list, zip(*recs_by_user.pop(user_id)))
        assert (
            ranks == list(range(1, len(baseline) + 1))
            and scores == sorted(scores)[::-1]
        )
        assert len((set(topics) & eligible) - viewed) == len(baseline)
        hits += not holdout_views[user_id].isdisjoint(topics)
        baseline_hits += not holdout_views[user_id].isdisjoint(baseline)
    assert recs_by_user == {}
    if any_forum == large_sample:
        assert hits >= baseline_hits


def test_recommendations_exclude_viewed_topics_in_every_block(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "CANDIDATE_BLOCK", 2)
    viewed_topics = {
        "all": "abcdefg",
        "most": "abcdef",
        "some": "abd",
        "few": "a",
        None: "abcg",
    }
    views = [
        make_log_row(user_id, "07-10", "view_topic", object_id=topic_id)
        for user_id, topic_ids in viewed_topics.items()
        for topic_id in topic_ids
    ]
    topics = make_df(
        spark,
        TOPICS.schema,
        [{"id": topic_id, "title": "A title"} for topic_id in "abcdefgh"],
    )
    result_df = recommendations.recommend_topics(
        make_logs_df(spark, *views), topics, on("07-13"), k=3, groups=1, iterations=1
    )
    # Each view adds 0.25, except that a null user_id gets only the out-of-group weight, 0.0125.
    assert collect_rows(result_df) == [
        ("most", 1, "g", pytest.approx(0.2625)),
        ("some", 1, "c", pytest.approx(0.5125)),
        ("some", 2, "e", pytest.approx(0.5)),
        ("some", 3, "f", pytest.approx(0.5)),
    ]


def test_forecast_beats_hourly_mean_baseline(spark, large_sample):
    sql = "SELECT event_type, date_trunc('hour', log_time), count(*) FROM forum_logs GROUP BY ALL"
    hourly_counts = {
        (event, hour): count
        for event, hour, count in collect_sql_rows(sql, large_sample)
    }
    first_day = min(hour for _, hour in hourly_counts).date()
    cutoff = parse_time("07-13")
    train_counts = Counter()
    for (event, hour), count in hourly_counts.items():
        train_counts[event] += count if hour < cutoff else 0
    train_hours = 24 * (cutoff.date() - first_day).days

    rows = collect_rows(insights.forecast_hourly_load(spark, large_sample))
    expected_keys = [
        (event, cutoff + timedelta(hours=n))
        for event in sorted(+train_counts)
        for n in range(168)
    ]
    assert [row[:3] for row in rows] == [
        (*key, hourly_counts.get(key, 0)) for key in expected_keys
    ]
    model_error = sum(abs(actual - predicted) for *_, actual, predicted in rows)
    baseline_error = sum(
        abs(actual - train_counts[event] / train_hours) for event, _, actual, _ in rows
    )
    assert model_error <= 0.8 * baseline_error


def test_forecast_does_not_leak_future_data(spark, awkward):
    logs = ForumData(spark, awkward).logs
    week = insights.COMING_WEEK
    full_df, as_of_df = (
        forecast.forecast_hourly_load(input_logs, week).drop("actual")
        for input_logs in (logs, logs.filter(to_day() < week.first))
    )
    assert_same_rows(as_of_df, full_df)
    assert all(
        0 <= predicted < float("inf") for predicted in values(full_df, "predicted")
    )


def test_flags_spammer_and_crawler_but_not_human(spark):
    def make_periodic_events(interval, count, user_id, event_type):
        return [
            make_log_row(user_id, parse_time("06-01") + n * interval, event_type)
            for n in range(count)
        ]

    logs = make_logs_df(
        spark,
        *make_periodic_events(timedelta(seconds=5), 60, "spammer", "write_message"),
        *make_periodic_events(timedelta(hours=1), 24, "crawler", "view_topic"),
        *make_periodic_events(timedelta(minutes=7), 8, "person", "write_message"),
    )
    spam_df = make_df(
        spark, MESSAGES.schema, [message(str(n), None, "spammer") for n in range(60)]
    )
    scored_df = automation.detect_automated_users(
        logs, make_users_df(spark, user("person", "Ann")), spam_df
    )
    assert collect_rows(scored_df, "user_id", "is_automated", "alert_messages") == [
        ("crawler", True, 0),
        ("person", False, 0),
        ("spammer", True, 60),
    ]
