"""Tests for the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re
import shutil

import pytest

from boardpulse.models.recommendations import recommend_topics
from boardpulse.operators.calendar import filter_by_period
from boardpulse.period import Period
from boardpulse.queries import audits, behaviour, engagement, extracts, reports
from boardpulse.queries.catalog import named_queries, get_query_sql
from boardpulse.sources.store import create_store, with_log_layout
from boardpulse.sources.tables import ForumData
from boardpulse.sources.workspace import materialize
from tests.builders import on
from tests.compare import assert_matches_sql, assert_same_rows

READ_ONLY_MODULES = {
    module.__name__ for module in (audits, behaviour, engagement, extracts)
}
READ_ONLY_QUERIES = [
    query for query in named_queries().values() if query.__module__ in READ_ONLY_MODULES
]
PERIOD_QUERIES = (
    "daily_report_job",
    "period_report_job",
    "period_filter",
    "extract_logs",
    "data_availability",
    "error_analysis",
    "restate_reports",
)
# The empty-period check counts as an extra scan, although it stops at the first row.
GATE = 1


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def executed(spark, configure):
    """Provide a function that runs a query and returns the physical plans of all its actions."""
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.adaptive.enabled", "false")
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def capture_plans(query, data_dir):
        spark.range(1).collect()
        baseline_id = get_last_execution_id()
        query(spark, data_dir).write.format("noop").mode("append").save()
        executions = [
            status_store.execution(i).get()
            for i in range(baseline_id + 1, get_last_execution_id() + 1)
        ]
        return "\n\n".join(
            execution.physicalPlanDescription() for execution in executions
        )

    return capture_plans


def find_log_scans(plans):
    return [
        node
        for node in plans.split("\n\n")
        if re.search("Location: .*forum_logs", node)
    ]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "query", [reports.daily_report, reports.strict_daily_report, *READ_ONLY_QUERIES]
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, small_sample, plan_of, query
):
    plan = plan_of(query(spark, small_sample))
    assert not re.search("Python|InPandas|CartesianProduct|Broadcast", plan)


def test_single_day_store_read_uses_partition_pruning_and_predicate_pushdown(
    spark, small_sample, plan_of
):
    log_table = create_store(spark, logs=ForumData(spark, small_sample).logs).logs
    plan = plan_of(filter_by_period(log_table.read(), Period.parse("2026-07-01")))
    assert re.search(r"PartitionFilters: \[[^\]]*log_month#\d+ >= 2026-07", plan)
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(log_date,2026-07-01\)", plan
    )


def test_report_sorts_only_logins_and_logouts_and_prunes_unused_columns(
    spark, small_sample, executed
):
    plans = executed(reports.daily_report, small_sample)
    assert "In(event_type, [login,logout])" in plans
    assert "object_id" not in plans and "email" not in plans


@pytest.fixture(scope="module")
def partitioned(spark, small_sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned")
    for table_name in ("forum_users", "incoming_logs"):
        shutil.copy(f"{small_sample}/{table_name}.parquet", data_dir)
    logs = with_log_layout(ForumData(spark, small_sample).logs)
    logs.write.partitionBy("log_month", "log_date").parquet(
        f"{data_dir}/forum_logs.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", PERIOD_QUERIES)
def test_period_queries_prune_log_partitions(
    spark, small_sample, partitioned, executed, name
):
    query = named_queries()[name]
    scans = find_log_scans(executed(query, partitioned))
    assert scans and all(
        re.search("PartitionFilters: .*log_month.*log_date", s) for s in scans
    )
    assert_matches_sql(query(spark, partitioned), get_query_sql(query), small_sample)


def test_store_query_prunes_month_partitions(spark, small_sample, plan_of):
    store = create_store(spark, logs=ForumData(spark, small_sample).logs)
    plan = plan_of(named_queries()["error_analysis"](spark, store.root))
    assert re.search(r"PartitionFilters: \[[^\]]*log_month#\d+ >= 2026-06", plan)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("daily_report", 1),
        ("anomaly_alerts", 1),
        ("period_report_job", 1 + GATE),
        ("clean_logs", 2),
    ],
)
def test_log_scan_count(sample, executed, name, passes):
    assert len(find_log_scans(executed(named_queries()[name], sample))) == passes


@pytest.mark.parametrize("query", [reports.total_messages, reports.new_accounts])
def test_simple_count_uses_no_window_or_join(spark, small_sample, plan_of, query):
    assert not re.search("Window|Join", plan_of(query(spark, small_sample)))


def test_single_metric_queries_match_report(spark, awkward):
    report_df = materialize(reports.daily_report(spark, awkward))
    for metric in report_df.columns[1:]:
        metric_df = named_queries()[metric.removesuffix("_sec")](spark, awkward)
        assert_same_rows(
            metric_df.join(report_df, "day", "left_semi"),
            report_df.select("day", metric),
        )


def shuffles_of_raw_rows(node):
    """Count the exchanges in a physical plan that have no aggregation below them."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    is_raw_shuffle = (
        node.nodeName() == "Exchange" and "Aggregate" not in node.toString()
    )
    return is_raw_shuffle + sum(map(shuffles_of_raw_rows, children))


@pytest.mark.usefixtures("no_broadcasts")
def test_transitions_shuffle_logs_once_despite_hot_key(spark, sample, configure):
    configure("spark.sql.adaptive.enabled", "false")
    plan = (
        behaviour.event_transitions(spark, sample)._jdf.queryExecution().executedPlan()
    )
    assert "_carry" in plan.toString() and shuffles_of_raw_rows(plan) == 1


@pytest.mark.parametrize("name", ["approx_heavy_hitters", "approx_weekly_return"])
def test_sketches_are_merged_in_two_levels(spark, small_sample, plan_of, name):
    plan = plan_of(named_queries()[name](spark, small_sample))
    assert re.search(r"hashpartitioning\(.*merge_group", plan)


def test_top_k_limit_is_applied_before_shuffle(spark, small_sample, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        audits.recent_first_visits(spark, small_sample)
    )
    latest_events_plan = plan_of(audits.latest_events(spark, small_sample))
    assert re.search("WindowGroupLimit .* Partial", latest_events_plan)


@pytest.mark.usefixtures("no_broadcasts")
def test_recommendation_iterations_do_not_shuffle_string_ids(executed, small_sample):
    def count_id_shuffles(iterations):
        def query(spark, data_dir):
            data = ForumData(spark, data_dir)
            return recommend_topics(
                data.logs, data.topics, on("07-13"), iterations=iterations
            )

        plans = executed(query, small_sample)
        return len(re.findall(r"\) Exchange\nInput .*\b(?:user|topic)_id#", plans))

    assert count_id_shuffles(iterations=2) == count_id_shuffles(iterations=1) > 0
