"""Export and read the output files of a report run: the report CSV and the alert list."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boardpulse.model import DAY, REAL, REPORT_SCHEMA, TEXT, build_schema
from boardpulse.sources.files import Files, unique_name
from boardpulse.sources.workspace import empty_dataframe

# Export filenames, as strftime patterns formatted with the run timestamp.
REPORT_FILENAME_FORMAT = "result_file_%Y-%m-%d_%H-%M-%S.csv"
ALERT_FILENAME_FORMAT = "report_%Y-%m-%d_%H-%M-%S.txt"

# Space-delimited fields of an alert line, such as "2026-07-01 error_rate 0.75 exceeds 0.5".
ALERT_LINE_SCHEMA = build_schema(
    day=DAY, rule=TEXT, value=REAL, verb=TEXT, threshold=REAL
)


def export_report(report: DataFrame, output_dir: str, run_time: datetime) -> str:
    """Write the report to a single CSV file with a header, sorted by day, and return its path.

    The report has one row per day, so a single task can write it regardless of log volume. The
    file is written to a hidden staging directory and renamed once complete.
    """
    fs = Files(report.sparkSession, output_dir)
    staging_dir = f"{output_dir}/{unique_name('_draft')}"
    path = f"{output_dir}/{run_time.strftime(REPORT_FILENAME_FORMAT)}"
    sorted_df = (
        report.select(*REPORT_SCHEMA.names).coalesce(1).sortWithinPartitions("day")
    )
    try:
        sorted_df.write.csv(staging_dir, header=True)
        (part_file,) = [
            name for name in fs.names_in(staging_dir) if name.startswith("part-")
        ]
        fs.publish(f"{staging_dir}/{part_file}", path)
    finally:
        fs.remove_own(staging_dir)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report, failing on a header mismatch or a malformed line."""
    return spark.read.csv(
        path, REPORT_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )


def export_alerts(alerts: DataFrame, output_dir: str, run_time: datetime) -> str | None:
    """Write one line per daily alert to a text file and return its path.

    If there are no alerts, write nothing and return ``None``. There is at most one alert per rule
    per day, so collecting to the driver is safe regardless of log volume.
    """
    alert_rows = sorted(alerts.select("day", "rule", "value", "threshold").collect())
    if not alert_rows:
        return None
    lines = [
        f"{day} {rule} {value} exceeds {threshold}\n"
        for day, rule, value, threshold in alert_rows
    ]
    path = f"{output_dir}/{run_time.strftime(ALERT_FILENAME_FORMAT)}"
    Files(alerts.sparkSession, output_dir).publish_text(path, "".join(lines))
    return path


def read_alerts(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the output of :func:`export_alerts`. A ``None`` path returns an empty DataFrame."""
    if path is None:
        return empty_dataframe(spark, ALERT_LINE_SCHEMA).drop("verb")
    return spark.read.csv(path, ALERT_LINE_SCHEMA, sep=" ", mode="FAILFAST").drop(
        "verb"
    )
