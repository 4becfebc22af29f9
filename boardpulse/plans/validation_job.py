"""Standalone validation stage: quarantine dropped log rows and pass accepted rows downstream."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.operators.schema_rules import schema_validate
from boardpulse.operators.sequence_rules import (
    STANDARD_POLICY,
    ValidationPolicy,
    is_accepted,
    validate_logs,
)
from boardpulse.sources.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The full input split into accepted and dropped rows, with drop counts by reason."""

    accepted: DataFrame
    dropped: DataFrame
    counts: Mapping[str, int]


def log_reason_counts(
    label: str, df: DataFrame, reason_col: str = "reason"
) -> dict[str, int]:
    """Log and return the row count for each non-null value of ``reason_col``."""
    counts = dict(
        sorted(df.dropna(subset=reason_col).groupBy(reason_col).count().collect())
    )
    logger.info("%s dropped by rule: %s", label, counts)
    return counts


def _write_validation_split(
    validated: DataFrame, output_dir: str, reason_col: str
) -> ValidationResult:
    """Write all rows to a new directory in a single pass, partitioned by ``accepted``."""
    validated.write.partitionBy("accepted").parquet(output_dir)
    stored = validated.sparkSession.read.schema(validated.schema).parquet(output_dir)
    accepted = stored.filter("accepted")
    dropped = stored.filter(~F.col("accepted"))
    return ValidationResult(
        accepted, dropped, log_reason_counts("log rows", dropped, reason_col)
    )


def run_schema_validation(logs: DataFrame, output_dir: str) -> ValidationResult:
    """Split raw rows using only the schema rules. ``violations`` lists every rule a row fails."""
    return _write_validation_split(schema_validate(logs), output_dir, "violations")


def run_validation(
    logs: DataFrame,
    users: DataFrame,
    output_dir: str,
    policy: ValidationPolicy = STANDARD_POLICY,
) -> ValidationResult:
    """Split logs by schema rules, then sequence rules. ``reason`` is the rule that dropped a row."""
    with Workspace(logs.sparkSession) as workspace:
        validated = validate_logs(logs, users, policy, workspace.save)
        return _write_validation_split(
            validated.withColumn("accepted", is_accepted()), output_dir, "reason"
        )
