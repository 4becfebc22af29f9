"""CLI option groups and helpers that open data sources from parsed arguments."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from boardpulse.functions.times import format_year_month
from boardpulse.model import ENTITIES
from boardpulse.operators.sequence_rules import STANDARD_POLICY, STRICT_POLICY
from boardpulse.period import Period
from boardpulse.plans.database_job import ForumDatabase
from boardpulse.plans.lookup_job import LOOKUPS
from boardpulse.plans.upkeep import ROWS_PER_FILE
from boardpulse.queries.catalog import named_queries
from boardpulse.sources.database import Database
from boardpulse.sources.store import ForumStore
from boardpulse.sources.tables import ForumData
from boardpulse.streaming.catalog import STREAM_JOBS

DATA_HELP = "a folder with the tables as <name>.parquet"
STORE_HELP = "the folder of the forum store"
JDBC_HELP = "the JDBC URL of a database with the user and log tables"
OUT_HELP = "a new folder for the result; without it, show some rows"
PERIOD_METAVAR = "DAY[..DAY]"
TABLE_OPTIONS = [f"{entity.name}_table" for entity in ENTITIES]


def data(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help=DATA_HELP)


def store(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help=STORE_HELP)


def _add_database_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    )
    for table in TABLE_OPTIONS:
        parser.add_argument(
            f"--{table.replace('_', '-')}", default=getattr(ForumDatabase, table)
        )


def database(parser: ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", required=True, help=JDBC_HELP)
    parser.add_argument(
        "--all-tables", action="store_true", help="also send topics and messages"
    )
    parser.add_argument(
        "--period",
        type=Period.parse,
        metavar=PERIOD_METAVAR,
        help="send only these days of the log",
    )
    _add_database_options(parser)


def validation(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--store", help=STORE_HELP)
    source.add_argument("--data", help=DATA_HELP)
    source.add_argument("--jdbc-url", help=JDBC_HELP)
    _add_database_options(parser)
    parser.add_argument("--out", required=True, help="the folder to write into")
    parser.add_argument(
        "--strict",
        dest="policy",
        action="store_const",
        const=STRICT_POLICY,
        default=STANDARD_POLICY,
        help="count successful actions only, and drop logouts and topics that lack a login",
    )


def report(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--period",
        type=Period.parse,
        metavar=PERIOD_METAVAR,
        help="by default yesterday, in UTC",
    )
    parser.add_argument(
        "--fail-on-alert", action="store_true", help="exit with 1 after an alert"
    )


def month(text: str) -> str:
    return format_year_month(datetime.strptime(text, "%Y-%m"))


def cutoff(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--before",
        required=True,
        type=month,
        metavar="YYYY-MM",
        help="the first month to keep",
    )


def compaction(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--open-month",
        type=month,
        metavar="YYYY-MM",
        help="the first month to leave alone; by default the current one, in UTC",
    )
    parser.add_argument(
        "--rows-per-file",
        type=int,
        default=ROWS_PER_FILE,
        help="by default %(default)s",
    )


def lookup(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=LOOKUPS)
    parser.add_argument(
        "--period",
        type=Period.parse,
        metavar=PERIOD_METAVAR,
        help="search only these days",
    )
    parser.add_argument(
        "--object",
        nargs=2,
        metavar=("TYPE", "ID"),
        help="search only one topic or message",
    )
    parser.add_argument("--out", help=OUT_HELP)


def stream(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument(
        "--inbox",
        required=True,
        nargs="+",
        help="where files arrive; message-matching takes the inboxes of logs and messages, and "
        "hold-for-parents those of logs, users, topics and messages",
    )
    parser.add_argument(
        "--every", help='keep running, at an interval such as "1 minute"'
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )


def query(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of %(choices)s"
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--store", help=STORE_HELP)
    source.add_argument("--data", help=DATA_HELP)
    parser.add_argument("--out", help=OUT_HELP)


def open_database(spark: SparkSession, args: Namespace) -> ForumDatabase:
    """Open the database. Credentials come from a file, as other users can see CLI arguments."""
    jdbc_options = (
        json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    )
    table_names = {table: getattr(args, table) for table in TABLE_OPTIONS}
    return ForumDatabase(Database(spark, args.jdbc_url, jdbc_options), **table_names)


def open_logs_and_users(
    spark: SparkSession, args: Namespace, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read logs and users from the selected source. ``period`` only filters JDBC reads."""
    if args.jdbc_url:
        return open_database(spark, args).snapshot(period)
    if args.store:
        forum_store = ForumStore(spark, args.store)
        return forum_store.logs.read(), forum_store.users.read()
    forum_data = ForumData(spark, args.data)
    return forum_data.dated_logs, forum_data.users
