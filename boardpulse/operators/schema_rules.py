"""Row-level validation rules for logs: types, required columns and allowed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.events import sql_list
from boardpulse.functions.json_text import is_valid_json
from boardpulse.functions.rules import Rules, all_violations, first_violation
from boardpulse.functions.times import to_day
from boardpulse.model import LOGS, require_columns

# Validation is stricter than the table schema, which allows null response_details.
REQUIRED_COLUMNS = (*LOGS.required, "response_details")


def schema_rules() -> Rules:
    """Return the eight schema rules. Strings must match exactly, so padded values are unknown."""
    null_checks = {
        f"{name}_null": F.expr(f"{name} IS NULL") for name in REQUIRED_COLUMNS
    }
    allowed_value_checks = {
        f"{name}_unknown": F.expr(
            f"{name} IS NOT NULL AND {name} NOT IN {sql_list(values)}"
        )
        for name, values in LOGS.value_lists.items()
    }
    return null_checks | allowed_value_checks


def load_rules() -> Rules:
    """Return the rules for loading a raw row: the schema rules plus a JSON check on its details."""
    return {
        **schema_rules(),
        "response_details_not_json": ~is_valid_json(F.col("response_details")),
    }


def is_well_formed() -> Column:
    """Check whether a row passes all schema rules."""
    return first_violation(schema_rules()).isNull()


def is_loadable() -> Column:
    """Check whether a row passes all load rules."""
    return first_violation(load_rules()).isNull()


def schema_validate(logs: DataFrame) -> DataFrame:
    """Add a comma-separated list of ``violations`` and an ``accepted`` flag to every row."""
    require_columns(logs.schema, LOGS.schema, "log rows")
    validated = logs.withColumn("violations", all_violations(schema_rules()))
    return validated.withColumn("accepted", F.col("violations") == "")


def validation_report(incoming_logs: DataFrame) -> DataFrame:
    """Count failed rows and batches per ingestion day and schema rule, including zero counts.

    Rows are aggregated per batch before being exploded into one row per rule.
    """
    rule_stats = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(is_violated).alias("failed_rows"),
            F.min(F.when(is_violated, F.col("record_no"))).alias("first_record_no"),
        )
        for name, is_violated in schema_rules().items()
    ]
    return (
        incoming_logs.groupBy(to_day("received_at").alias("received_day"), "batch_id")
        .agg(F.count("*").alias("checked_rows"), F.array(*rule_stats).alias("outcomes"))
        .select("received_day", "checked_rows", F.inline("outcomes"))
        .groupBy("received_day", "rule")
        .agg(
            F.sum("checked_rows").alias("checked_rows"),
            F.sum("failed_rows").alias("failed_rows"),
            F.count("first_record_no").alias("failed_batches"),
            F.min("first_record_no").alias("first_record_no"),
        )
    )
