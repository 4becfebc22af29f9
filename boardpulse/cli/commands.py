"""Subcommand handlers. Each handler's docstring is used as its CLI help text."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from boardpulse.cli import options
from boardpulse.model import ENTITIES, LOGS, USERS
from boardpulse.period import Period
from boardpulse.plans import entity_loads, log_loads, upkeep
from boardpulse.plans.database_sync import sync_database
from boardpulse.plans.load_job import load_next_delivery, load_users_and_logs
from boardpulse.plans.lookup_job import run_lookup
from boardpulse.plans.report_job import run_report
from boardpulse.plans.validation_job import run_validation
from boardpulse.queries.catalog import named_queries
from boardpulse.sources.store import ForumStore
from boardpulse.sources.tables import ForumData
from boardpulse.streaming.catalog import STREAM_JOBS


def _open_store_and_data(
    spark: SparkSession, args: Namespace
) -> tuple[ForumStore, ForumData]:
    return ForumStore(spark, args.store), ForumData(spark, args.data)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV report for a date or date range, along with any alerts."""
    period = args.period or Period.yesterday()
    read_period = period.with_lookback(args.policy.lookback_days)
    logs, users = options.open_logs_and_users(spark, args, read_period)
    run_report(
        logs, users, args.out, period, args.policy, fail_on_alert=args.fail_on_alert
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Write valid log rows and rejected rows (with the violated rule) to separate directories."""
    logs, users = options.open_logs_and_users(spark, args)
    run_validation(logs, users, f"{args.out}/logs", args.policy)


def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the store with the four forum_* tables."""
    store, data = _open_store_and_data(spark, args)
    store.fill(**{entity.name: data.stored(entity) for entity in ENTITIES})
    upkeep.log_unused_folders(store)


def load(spark: SparkSession, args: Namespace) -> None:
    """Validate incoming users and logs, then load the users followed by the logs."""
    store, data = _open_store_and_data(spark, args)
    load_users_and_logs(store, data.incoming_users, data.incoming_logs)
    upkeep.log_unused_folders(store)


def load_next(spark: SparkSession, args: Namespace) -> None:
    """Load the next delivery incrementally, preserving earlier validation results."""
    store, data = _open_store_and_data(spark, args)
    load_next_delivery(store, data.incoming_users, data.incoming_logs)
    upkeep.log_unused_folders(store)


def append_logs(spark: SparkSession, args: Namespace) -> None:
    """Append valid incoming log records that have a new key and reference an existing user."""
    store, data = _open_store_and_data(spark, args)
    log_loads.append_new_logs(
        store, data.incoming_logs, store.users.read().select("user_id")
    )


def append_batches(spark: SparkSession, args: Namespace) -> None:
    """Append each incoming batch of log records atomically."""
    store, data = _open_store_and_data(spark, args)
    log_loads.load_whole_batches(store, data.incoming_logs)


def correct_logs(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving rows and corrections into the affected monthly log partitions."""
    store, data = _open_store_and_data(spark, args)
    log_loads.replace_months(store.logs, data.incoming_logs)
    upkeep.log_unused_folders(store)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming users, topics and messages, in that order, for referential integrity."""
    store, data = _open_store_and_data(spark, args)
    entity_loads.upsert_users(store, data.incoming_users)
    user_ids = store.users.read().select("user_id")
    entity_loads.upsert_topics(store, data.incoming_topics, user_ids)
    topic_ids = store.topics.read().select("id")
    entity_loads.append_messages(store, data.incoming_messages, topic_ids, user_ids)
    upkeep.log_unused_folders(store)


def delete_users(spark: SparkSession, args: Namespace) -> None:
    """Apply the requests in user_deletions, unless blocked by referencing log rows or topics."""
    store, data = _open_store_and_data(spark, args)
    entity_loads.delete_users(
        store, data.deletion_requests, store.logs.read(), store.topics.read()
    )
    upkeep.log_unused_folders(store)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Expire log partitions before a cutoff month and list the directories safe to delete."""
    upkeep.expire_months(ForumStore(spark, args.store).logs, args.before)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by repeated loads in closed monthly log partitions."""
    upkeep.compact_months(
        ForumStore(spark, args.store).logs, args.open_month, args.rows_per_file
    )


def to_database(spark: SparkSession, args: Namespace) -> None:
    """Upsert users into a relational database, then insert the missing log rows."""
    store = ForumStore(spark, args.store)
    database = options.open_database(spark, args)
    sync_database(
        store, database, args.period, ENTITIES if args.all_tables else (USERS, LOGS)
    )


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Search the stored log for errors, object histories, first visits or the latest events."""
    matches = run_lookup(
        ForumStore(spark, args.store), args.name, args.period, args.object
    )
    _write_or_show(
        matches if args.out else matches.orderBy("place", *LOGS.key), args.out
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Process inbox files with a streaming job, resuming from its last checkpoint."""
    job = STREAM_JOBS[args.job](
        ForumStore(spark, args.store), f"{args.store}/streams/{args.job}"
    )
    streaming_query = job.start(
        *args.inbox, every=args.every, files_per_batch=args.files_per_batch
    )
    streaming_query.awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory or a store."""
    _write_or_show(named_queries()[args.name](spark, args.store or args.data), args.out)


# Maps each subcommand name to (handler, *option_groups).
COMMANDS = {
    "report": (report, options.validation, options.report),
    "validate": (validate, options.validation),
    "import": (import_tables, options.data, options.store),
    "load": (load, options.data, options.store),
    "load-next": (load_next, options.data, options.store),
    "append-logs": (append_logs, options.data, options.store),
    "append-batches": (append_batches, options.data, options.store),
    "correct-logs": (correct_logs, options.data, options.store),
    "merge": (merge, options.data, options.store),
    "delete-users": (delete_users, options.data, options.store),
    "expire": (expire, options.store, options.cutoff),
    "compact": (compact, options.store, options.compaction),
    "to-database": (to_database, options.store, options.database),
    "lookup": (lookup, options.lookup, options.store),
    "stream": (stream, options.stream, options.store),
    "query": (query, options.query),
}
