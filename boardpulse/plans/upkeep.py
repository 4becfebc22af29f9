"""Log table maintenance: retention and compaction of monthly partitions.

These jobs only delete files written by the current run. Unreferenced directories from earlier runs
are logged in a warning and listed by ``VersionedTable.unused_folders``, so the storage owner can
delete them once they have no active readers.
"""

from __future__ import annotations

import logging
import math
import re

from pyspark.sql import functions as F

from boardpulse.functions.times import format_year_month
from boardpulse.model import ENTITIES
from boardpulse.period import utc_now
from boardpulse.sources.atomic import VersionedTable
from boardpulse.sources.store import ForumStore

logger = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000


def _require_month(value: str, label: str) -> None:
    if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", value):
        raise ValueError(f"{label} must be a month as yyyy-MM, not {value!r}")


def _clean_up_table(table: VersionedTable) -> None:
    table.discard_unused()
    if unused_folders := table.unused_folders():
        logger.warning(
            "out of the table but on disk until you delete: %s",
            ", ".join(unused_folders),
        )


def log_unused_folders(store: ForumStore) -> None:
    """Log the directories that still hold replaced or deleted rows, for all four tables."""
    for entity in ENTITIES:
        _clean_up_table(store.table(entity))


def expire_months(log_table: VersionedTable, cutoff: str) -> list[str]:
    """Drop the partitions before ``cutoff`` (``yyyy-MM``) and return the expired months.

    No rows are read or rewritten.
    """
    _require_month(cutoff, "the cut-off")
    expired_months = [month for month in log_table.partitions if month < cutoff]
    log_table.drop_partitions(expired_months)
    logger.info("expired the months %s of %s", expired_months, log_table.path)
    _clean_up_table(log_table)
    return expired_months


def _rewrite_month(log_table: VersionedTable, month: str, num_files: int) -> None:
    """Rewrite a month as ``num_files`` files of similar size, range-partitioned by ``log_time``.

    A generated row id breaks ties, so even exact duplicates can be split across files.
    """
    month_logs = log_table.read().filter(F.col("log_month") == month)
    with_row_id = month_logs.withColumn("_place", F.monotonically_increasing_id())
    log_table.replace_partitions(
        with_row_id.repartitionByRange(num_files, "log_time", "_place"), [month]
    )


def compact_months(
    log_table: VersionedTable,
    open_month: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> list[str]:
    """Compact small files in the partitions before ``open_month`` and return the rewritten months.

    ``open_month`` defaults to the current month. A partition is rewritten only if it has more files
    than its row count requires at ``rows_per_file``, so the job is idempotent. Each partition is
    committed separately and atomically, so an interrupted run keeps its completed months.
    """
    open_month = open_month or format_year_month(utc_now())
    _require_month(open_month, "the open month")
    if rows_per_file < 1:
        raise ValueError(f"a file must hold at least one row, not {rows_per_file}")
    file_counts = log_table.count_files()
    candidate_months = [
        month
        for month, count in file_counts.items()
        if month < open_month and count > 1
    ]
    row_counts = (
        log_table.read()
        .filter(F.col("log_month").isin(candidate_months))
        .groupBy("log_month")
        .count()
    )
    target_file_counts = {
        month: math.ceil(num_rows / rows_per_file)
        for month, num_rows in row_counts.collect()
    }
    months = sorted(
        month
        for month in target_file_counts
        if file_counts[month] > target_file_counts[month]
    )
    for month in months:
        _rewrite_month(log_table, month, target_file_counts[month])
    logger.info("compacted the months %s of %s", months, log_table.path)
    _clean_up_table(log_table)
    return months
