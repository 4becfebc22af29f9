"""Load and maintenance jobs for the log table, each run against a new store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.functions.events import failed
from boardpulse.functions.times import to_day, to_year_month
from boardpulse.model import INTEGER, LOGS, TEXT, USERS, build_schema
from boardpulse.operators.calendar import collect_distinct_days
from boardpulse.operators.extracts import known_user_logs
from boardpulse.operators.skew import union_all
from boardpulse.period import Period
from boardpulse.plans import load_job, log_loads, upkeep
from boardpulse.plans.lookup_job import LOOKUPS, run_lookup
from boardpulse.queries.shared_sql import (
    ANONYMOUS,
    KNOWN_USERS,
    LOADABLE,
    LOG_COLUMNS,
    accepted_sql,
)
from boardpulse.sources.store import ForumStore, create_store
from boardpulse.sources.tables import ForumData
from boardpulse.sources.workspace import Workspace, materialize

LATER_RUNS = (date(2026, 7, 27), date(2026, 8, 3))
LOOKUP_PERIOD = Period(date(2026, 7, 10), date(2026, 7, 31))


def load_users_and_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming users and logs, load them into an empty store and read them back."""
    data = ForumData(spark, data_dir)
    store = create_store(spark)
    load_job.load_users_and_logs(store, data.incoming_users, data.incoming_logs)
    loaded_logs = known_user_logs(store.logs.read(), store.users.read())
    return loaded_logs.select(*LOGS.columns, "log_month", "username", "created_at")


LOAD_USERS_AND_LOGS_SQL = f"""
WITH users AS (
    SELECT user_id, username, coalesce(created_at, TIMESTAMP '1970-01-01') AS created_at
    FROM incoming_users
    WHERE user_id IS NOT NULL AND NOT coalesce(length(username) > 50 OR length(email) > 100, false)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY record_no DESC) = 1),
logs AS (
    SELECT {LOG_COLUMNS} FROM incoming_logs SEMI JOIN users USING (user_id) WHERE {LOADABLE}
    QUALIFY row_number() OVER (PARTITION BY user_id, log_time ORDER BY record_no) = 1)
SELECT {LOG_COLUMNS}, strftime(log_time, '%Y-%m') AS log_month, users.username, created_at
FROM {accepted_sql("logs", "users")} JOIN users USING (user_id)
"""


def recurring_load_job(
    spark: SparkSession, data_dir: str, later_runs: Sequence[date] = LATER_RUNS
) -> DataFrame:
    """Run incremental loads into a populated store and return each log record's outcome.

    Each date in ``later_runs`` is the inclusive ``received_at`` lower bound of a new run.
    """
    data, outcomes = ForumData(spark, data_dir), []
    root = create_store(spark, users=data.users, logs=data.logs).root
    run_start_flags = [(to_day("received_at") >= day).cast("int") for day in later_runs]
    for run_no in range(1, len(later_runs) + 2):
        store = ForumStore(spark, root)
        is_in_run = sum(run_start_flags, F.lit(1)) == run_no
        users = data.incoming_users.filter(is_in_run)
        logs = data.incoming_logs.filter(is_in_run)
        load_job.load_next_delivery(store, users, logs)
        outcomes.append(
            load_job.load_outcomes(store).withColumn("run_no", F.lit(run_no))
        )
    return (
        union_all(outcomes)
        .groupBy("record_no", *LOGS.key, "outcome")
        .agg(F.min("run_no").alias("run_no"))
        .select("record_no", "run_no", *LOGS.key, "outcome")
    )


RUN_OF_RECORD = (
    "1 + (received_at >= '2026-07-27')::INT + (received_at >= '2026-08-03')::INT"
)

RECURRING_LOAD_JOB_SQL = f"""
WITH runs AS (SELECT unnest([1, 2, 3]) AS run_no),
users AS (
    SELECT run_no, user_id, true AS known,
        any_value(username ORDER BY record_no DESC NULLS LAST) AS username
    FROM runs JOIN (
        SELECT user_id, username, record_no, {RUN_OF_RECORD} AS sent_in FROM incoming_users
        WHERE NOT coalesce(length(username) > 50 OR length(email) > 100, false)
        UNION ALL SELECT user_id, username, NULL, 0 FROM forum_users) ON sent_in <= run_no
    GROUP BY run_no, user_id),
records AS MATERIALIZED (
    SELECT record_no, run_no, user_id, log_time, event_type, username,
        CASE WHEN NOT loadable THEN 'invalid' WHEN known IS NULL THEN 'unknown_user'
            WHEN taken OR row_number() OVER (
                PARTITION BY user_id, log_time, loadable, known ORDER BY run_no, record_no) > 1
            THEN 'duplicate' END AS reason
    FROM (SELECT DISTINCT *, {RUN_OF_RECORD} AS run_no, {LOADABLE} AS loadable FROM incoming_logs)
    LEFT JOIN users USING (run_no, user_id)
    LEFT JOIN (SELECT user_id, log_time, true AS taken FROM forum_logs) USING (user_id, log_time)),
repeated AS (
    SELECT record_no FROM runs JOIN (
        SELECT user_id, log_time, event_type, record_no, run_no AS sent_in
        FROM records WHERE reason IS NULL
        UNION ALL SELECT user_id, log_time, event_type, NULL, 0 FROM forum_logs)
        ON sent_in <= run_no
    WHERE event_type IN ('login', 'logout')
    WINDOW w AS (PARTITION BY run_no, user_id ORDER BY log_time)
    QUALIFY sent_in = run_no AND event_type = 'logout' AND lag(event_type) OVER w = 'logout'
        AND log_time::DATE - (lag(log_time) OVER w)::DATE <= 1)
SELECT record_no, run_no, user_id, log_time,
    CASE WHEN reason IS NOT NULL THEN reason
        WHEN event_type = 'create_topic' AND {ANONYMOUS} THEN 'unregistered_topic'
        WHEN record_no IN (FROM repeated) THEN 'repeated_logout' ELSE 'inserted' END AS outcome
FROM records
"""


def monthly_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logs partitioned by month, read them back and return daily statistics."""
    store = create_store(spark, logs=ForumData(spark, data_dir).logs)
    return (
        store.logs.read()
        .groupBy("log_date", "log_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_if(F.col("response_details").isNull()).alias("null_details"),
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
        )
    )


MONTHLY_PARTITIONED_WRITE_SQL = """
SELECT log_time::DATE AS log_date, strftime(log_time, '%Y-%m') AS log_month, count(*) AS row_count,
    count(DISTINCT user_id) AS user_count, count(*) - count(response_details) AS null_details,
    min(log_time) AS first_time, max(log_time) AS last_time
FROM forum_logs GROUP BY ALL
"""


def append_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming logs, enforcing primary and foreign keys; return each record's outcome."""
    data = ForumData(spark, data_dir)
    store = create_store(spark, logs=data.logs)
    outcomes = log_loads.append_new_logs(
        store, data.incoming_logs, data.known_ids(USERS)
    )
    return outcomes.withColumn(
        "log_month", F.when(F.col("outcome") == "inserted", to_year_month())
    )


CHECKED_RECORDS = f"""(
    SELECT *, {LOADABLE} AS loadable,
        EXISTS (FROM forum_logs s WHERE s.user_id = r.user_id AND s.log_time = r.log_time) AS taken,
        record_no > min(record_no) FILTER (loadable) OVER (PARTITION BY user_id, log_time)
            AS repeated
    FROM (SELECT DISTINCT * FROM incoming_logs) r)"""

APPEND_NEW_LOGS_SQL = f"""
SELECT record_no, user_id, log_time,
    CASE WHEN NOT loadable THEN 'invalid' WHEN NOT known THEN 'unknown_user'
        WHEN taken THEN 'already_stored' WHEN repeated THEN 'duplicate'
        ELSE 'inserted' END AS outcome,
    if(outcome = 'inserted', strftime(log_time, '%Y-%m'), NULL) AS log_month
FROM (SELECT *, user_id IN {KNOWN_USERS} AS known FROM {CHECKED_RECORDS})
"""


def atomic_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each log batch atomically and return its commit status."""
    data = ForumData(spark, data_dir)
    return log_loads.load_whole_batches(
        create_store(spark, logs=data.logs), data.incoming_logs
    )


ATOMIC_BATCH_LOAD_SQL = f"""
SELECT batch_id, count(*) AS records, count(*) FILTER (NOT loadable) AS invalid_records,
    count(*) FILTER (loadable AND (taken OR repeated)) AS conflicting_records,
    invalid_records + conflicting_records = 0 AS committed, if(committed, records, 0) AS stored_rows
FROM {CHECKED_RECORDS} GROUP BY batch_id
"""


def replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late rows and corrections by overwriting month partitions; return daily statistics."""
    data = ForumData(spark, data_dir)
    log_table = create_store(spark, logs=data.logs).logs
    replaced_months = log_loads.replace_months(log_table, data.incoming_logs)
    log_table.discard_unused()
    return (
        log_table.read()
        .groupBy("log_date", "log_month")
        .agg(
            F.col("log_month").isin(replaced_months).alias("month_replaced"),
            F.count("*").alias("row_count"),
            F.count_if(failed()).alias("error_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


REPLACE_MONTHS_SQL = f"""
WITH merged AS (
    SELECT *, strftime(log_time, '%Y-%m') AS log_month
    FROM (
        SELECT user_id, log_time, server_response, record_no FROM incoming_logs WHERE {LOADABLE}
        UNION ALL SELECT user_id, log_time, server_response, NULL FROM forum_logs)
    QUALIFY
        row_number() OVER (PARTITION BY user_id, log_time ORDER BY record_no DESC NULLS LAST) = 1)
SELECT log_time::DATE AS log_date, log_month,
    log_month IN (SELECT log_month FROM merged WHERE record_no IS NOT NULL) AS month_replaced,
    count(*) AS row_count, count(*) FILTER (server_response = 'error') AS error_count,
    count(DISTINCT user_id) AS user_count
FROM merged GROUP BY log_date, log_month
"""


def loaded_log_lookups(
    spark: SparkSession, data_dir: str, period: Period | None = LOOKUP_PERIOD
) -> DataFrame:
    """Apply corrections, then look up errors, object histories, first visits and latest events."""
    data = ForumData(spark, data_dir)
    store = create_store(spark, logs=data.logs)
    log_loads.replace_months(store.logs, data.incoming_logs)
    store.logs.discard_unused()
    return union_all(
        run_lookup(store, name, period).select(F.lit(name).alias("lookup"), "*")
        for name in LOOKUPS
    )


LOADED_LOG_LOOKUPS_SQL = f"""
WITH logs AS MATERIALIZED (
    SELECT {LOG_COLUMNS} FROM (
        SELECT {LOG_COLUMNS}, record_no FROM incoming_logs WHERE {LOADABLE}
        UNION ALL SELECT {LOG_COLUMNS}, NULL FROM forum_logs)
    WHERE log_time >= '2026-07-10' AND log_time < '2026-08-01'
    QUALIFY
        row_number() OVER (PARTITION BY user_id, log_time ORDER BY record_no DESC NULLS LAST) = 1)
SELECT 'errors' AS lookup, row_number() OVER (PARTITION BY user_id ORDER BY log_time) AS place, *
FROM logs WHERE server_response = 'error'
UNION ALL
SELECT 'object_history',
    row_number() OVER (PARTITION BY object_type, object_id ORDER BY log_time, user_id), *
FROM logs WHERE object_type IN ('topic', 'message') AND object_id IS NOT NULL
UNION ALL
SELECT 'first_visits', row_number() OVER (ORDER BY log_time DESC, user_id) AS place, *
FROM logs WHERE event_type = 'first_visit' QUALIFY place <= 100
UNION ALL
SELECT 'latest_events',
    row_number() OVER (PARTITION BY event_type ORDER BY log_time DESC, user_id) AS place, *
FROM logs QUALIFY place <= 20
"""


def compact_months(
    spark: SparkSession,
    data_dir: str,
    open_month: str = "2026-08",
    rows_per_file: int = upkeep.ROWS_PER_FILE,
) -> DataFrame:
    """Append daily batches, compact closed month partitions and return monthly statistics."""
    data = ForumData(spark, data_dir)
    log_table = create_store(spark, logs=data.logs).logs
    with Workspace(spark) as workspace:
        dated_logs = data.incoming_logs.withColumn("day", to_day("received_at"))
        batches = workspace.save(
            dated_logs.dropna(subset="log_time").sortWithinPartitions("day")
        )
        for day in sorted(collect_distinct_days(batches, "day")):
            log_table.append(batches.filter(F.col("day") == day))
    files_before = log_table.count_files()
    upkeep.compact_months(log_table, open_month, rows_per_file)
    file_counts = spark.createDataFrame(
        [
            (month, files_before[month], count)
            for month, count in log_table.count_files().items()
        ],
        build_schema(log_month=TEXT, files_before=INTEGER, files_after=INTEGER),
    )
    return (
        log_table.read()
        .groupBy("log_month")
        .agg(
            (F.col("log_month") < open_month).alias("compacted"),
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.zeroifnull(F.sum(F.char_length("response_details"))).alias(
                "details_chars"
            ),
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
        )
        .join(file_counts, "log_month")
    )


# Matches the ``compact_months`` output, excluding the file counts, which depend on the cluster.
COMPACTED_MONTH_CONTENTS_SQL = """
SELECT strftime(log_time, '%Y-%m') AS log_month, log_month < '2026-08' AS compacted,
    count(*) AS row_count, count(DISTINCT user_id) AS user_count,
    coalesce(sum(length(response_details)), 0)::BIGINT AS details_chars,
    min(log_time) AS first_time, max(log_time) AS last_time
FROM (FROM forum_logs UNION ALL BY NAME FROM incoming_logs)
WHERE log_time IS NOT NULL GROUP BY log_month
"""


def expire_months(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-06"
) -> DataFrame:
    """Drop log partitions older than ``cutoff`` and return monthly row counts before and after."""
    table = create_store(spark, logs=ForumData(spark, data_dir).logs).logs
    before = materialize(
        table.read().groupBy("log_month").agg(F.count("*").alias("rows_before"))
    )
    expired_months = upkeep.expire_months(table, cutoff)
    after = table.read().groupBy("log_month").agg(F.count("*").alias("rows_after"))
    return before.join(after, "log_month", "left").select(
        "log_month",
        F.col("log_month").isin(expired_months).alias("expired"),
        "rows_before",
        F.zeroifnull("rows_after").alias("rows_after"),
    )


EXPIRE_MONTHS_SQL = """
SELECT log_month, log_month < '2026-06' AS expired, count(*) AS rows_before,
    if(expired, 0, rows_before) AS rows_after
FROM (SELECT strftime(log_time, '%Y-%m') AS log_month FROM forum_logs) GROUP BY log_month
"""
