"""Event sequence rules, and log validation that combines them with the schema rules."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.events import failed, is_anonymous, is_event, succeeded
from boardpulse.functions.ratios import sum_if
from boardpulse.functions.rules import Rules, first_violation
from boardpulse.functions.times import to_day, truncate_to_day
from boardpulse.model import AUTH_EVENTS, LOGS, require_columns
from boardpulse.operators.extracts import (
    get_member_ids,
    deduplicate_log_records,
    with_anonymous_flag,
)
from boardpulse.operators.histories import HistorySpec, user_timeline
from boardpulse.operators.schema_rules import is_well_formed, schema_rules
from boardpulse.operators.sessions import (
    follows,
    is_recent,
    with_last_auth,
    with_previous_auth,
)
from boardpulse.operators.skew import is_sampled, lookup, union_all
from boardpulse.sources.workspace import Materializer, materialize

SEQUENCE_RULES = (
    "repeated_logout",
    "unregistered_topic",
    "orphan_logout",
    "logged_out_topic",
)


def sequence_rules(anonymous: Column) -> Rules:
    """Return the four mutually exclusive sequence rules. Rows must have ``previous_event``."""
    is_logout = is_event("logout")
    is_topic = is_event("create_topic")
    return {
        "repeated_logout": is_logout & follows("logout"),
        "unregistered_topic": is_topic & anonymous,
        "orphan_logout": is_logout & F.col("previous_event").isNull(),
        "logged_out_topic": is_topic & ~anonymous & ~follows("login"),
    }


@dataclass(frozen=True)
class ValidationPolicy:
    """Configures which sequence rules drop or warn, and whether failed attempts are accepted.

    By default a missing login only warns, because it may simply be older than a day.
    """

    drop: tuple[str, ...] = ("repeated_logout", "unregistered_topic")
    warn: tuple[str, ...] = ("orphan_logout", "logged_out_topic")
    success_only: bool = False

    def __post_init__(self) -> None:
        if unknown := {*self.drop, *self.warn} - set(SEQUENCE_RULES):
            raise ValueError(f"unknown sequence rules: {sorted(unknown)}")
        if overlap := set(self.drop) & set(self.warn):
            raise ValueError(f"rules cannot both drop and warn: {sorted(overlap)}")

    @property
    def lookback_days(self) -> int:
        """The number of preceding days that a daily report depends on.

        Topic growth needs the previous day's topics, whose logins can be one day earlier still.
        """
        return 2 if "logged_out_topic" in self.drop else 1

    @property
    def actions_in_sequence(self) -> list[str]:
        """The event types, besides logins and logouts, whose validation depends on earlier rows."""
        return (
            ["create_topic"] if "logged_out_topic" in (*self.drop, *self.warn) else []
        )

    def is_in_sequence(self) -> Column:
        """Return whether the row must be ordered within its user's history. Never null."""
        return is_event(*AUTH_EVENTS, *self.actions_in_sequence) & is_accepted()

    def without_warnings(self) -> ValidationPolicy:
        """Return a policy that drops the same rows but skips the warning-only checks."""
        return replace(self, warn=())

    def row_rules(self) -> Rules:
        """Return the row-level rules, which are applied before the sequence rules."""
        failure_rules = {"failed_attempt": ~succeeded()} if self.success_only else {}
        return {**schema_rules(), **failure_rules}

    def reason(self, anonymous: Column) -> Column:
        """Return the rule that drops the row, or null. Needs ``reason`` and ``previous_event``."""
        rules = sequence_rules(anonymous)
        return F.coalesce(
            "reason", first_violation({name: rules[name] for name in self.drop})
        )

    def warning(self, anonymous: Column) -> Column:
        """Return the violated warning rule, or null. Needs ``reason`` and ``previous_event``."""
        rules = sequence_rules(anonymous)
        return F.when(
            is_accepted(), first_violation({name: rules[name] for name in self.warn})
        )


STANDARD_POLICY = ValidationPolicy()
STRICT_POLICY = ValidationPolicy(drop=SEQUENCE_RULES, warn=(), success_only=True)


def is_accepted() -> Column:
    """Return whether the row has no rejection reason."""
    return F.expr("reason IS NULL")


def _apply_row_rules(logs: DataFrame, policy: ValidationPolicy) -> DataFrame:
    require_columns(logs.schema, LOGS.schema, "log rows")
    return logs.withColumn("reason", first_violation(policy.row_rules()))


def _with_sequence_context(df: DataFrame, policy: ValidationPolicy) -> DataFrame:
    in_sequence = df.filter(policy.is_in_sequence())
    return with_previous_auth(
        in_sequence, user_timeline(in_sequence), policy.actions_in_sequence
    )


def preaggregate_logs(
    logs: DataFrame, policy: ValidationPolicy, save: Materializer = materialize
) -> DataFrame:
    """Aggregate logs into ``rows`` counts, with the violated row rule and previous auth event.

    The logs are scanned once and materialized as narrow rows. Rows subject to sequence rules keep
    their exact timestamp; all others are aggregated by user and day.
    """
    time = F.when(policy.is_in_sequence(), F.col("log_time")).otherwise(
        truncate_to_day("log_time")
    )
    counts = save(
        _apply_row_rules(logs, policy)
        .groupBy(
            "user_id", time.alias("log_time"), "event_type", "server_response", "reason"
        )
        .agg(F.count("*").alias("rows"))
    )
    ones = F.array_repeat(F.lit(1).cast("long"), F.col("rows").cast("int"))
    exploded = counts.withColumn("rows", F.explode(ones))
    return union_all(
        [
            counts.filter(~policy.is_in_sequence()),
            _with_sequence_context(exploded, policy),
        ]
    )


def validate_logs(
    logs: DataFrame,
    users: DataFrame,
    policy: ValidationPolicy = STANDARD_POLICY,
    save: Materializer = materialize,
) -> DataFrame:
    """Annotate every log row with its ``username``, rejection ``reason`` and ``warning``.

    Schema rules run first, and the rows they reject are excluded from sequence checks. A logout
    rejected by a sequence rule still counts as the previous event for the next logout.

    The first scan materializes the rows that need ordering, plus a sample for detecting hot user
    keys. A second scan reads the remaining rows.
    """
    checked = _apply_row_rules(logs, policy)
    in_sample = F.col("_drawn")
    flagged = checked.withColumn("_drawn", is_sampled())
    materialized = save(flagged.filter(policy.is_in_sequence() | in_sample))
    events = union_all(
        [
            checked.filter(~policy.is_in_sequence()),
            _with_sequence_context(materialized, policy),
        ]
    )
    usernames = users.select("user_id", "username")
    return lookup(
        events,
        usernames,
        ["user_id"],
        "log_time",
        sampled=materialized.filter(in_sample),
    ).select(
        *logs.columns,
        "username",
        policy.reason(is_anonymous()).alias("reason"),
        policy.warning(is_anonymous()).alias("warning"),
    )


def accepted_counts(
    logs: DataFrame, users: DataFrame, policy: ValidationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count ``responses`` and ``errors`` that pass :func:`validate_logs`, by day and event type.

    Only topic creation needs a user lookup, so all other rows are aggregated before the join.
    """
    author_id = F.when(is_event("create_topic"), F.col("user_id")).alias("user_id")
    counts = (
        preaggregate_logs(logs, policy.without_warnings())
        .groupBy(
            to_day().alias("day"), "event_type", "previous_event", "reason", author_id
        )
        .agg(F.sum("rows").alias("responses"), sum_if(failed(), "rows").alias("errors"))
    )
    return (
        with_anonymous_flag(counts, get_member_ids(users))
        .filter(policy.reason(F.col("anonymous")).isNull())
        .groupBy("day", "event_type")
        .agg(F.sum("responses").alias("responses"), F.sum("errors").alias("errors"))
    )


def repeated_logouts(logs: DataFrame, timeline: HistorySpec | None = None) -> DataFrame:
    """Return logouts that follow a recent logout, whose timestamp is in ``previous_time``."""
    events = with_previous_auth(logs, timeline or user_timeline(logs))
    return events.filter(is_event("logout") & follows("logout")).drop("previous_event")


def unregistered_topics(
    logs: DataFrame, member_ids: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Return topic creation attempts by users who are not in ``member_ids``."""
    attempts = logs.filter(is_event("create_topic"))
    return lookup(
        attempts, member_ids, ["user_id"], "log_time", "left_anti", skewed_like
    )


def orphan_logouts(logs: DataFrame) -> DataFrame:
    """Return well-formed logouts with no recent preceding login or logout.

    ``older_event`` and ``older_time`` distinguish a long session from a logout with no login.
    """
    is_orphan = F.col("last_time").isNull() | ~is_recent("last_time", "log_time")
    return (
        with_last_auth(logs.filter(is_well_formed()), user_timeline(logs))
        .filter(is_event("logout") & is_orphan)
        .select(
            "user_id",
            "log_time",
            F.col("last_event").alias("older_event"),
            F.col("last_time").alias("older_time"),
        )
    )


def logged_out_topics(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Return well-formed topic creation attempts by members who were not logged in."""
    attempts = (
        with_previous_auth(
            logs.filter(is_well_formed()), user_timeline(logs), also=["create_topic"]
        )
        .filter(is_event("create_topic") & ~follows("login"))
        .withColumnRenamed("previous_time", "logout_time")
        .select("user_id", "log_time", "object_id", "server_response", "logout_time")
    )
    return lookup(
        attempts,
        get_member_ids(users),
        ["user_id"],
        spread_by="log_time",
        how="left_semi",
        skewed_like=logs.filter(is_event("create_topic")),
    )


def sequence_violations(incoming_logs: DataFrame, *user_tables: DataFrame) -> DataFrame:
    """Return raw records that are repeated logouts or topics created by unregistered users.

    Records are deduplicated by key before the checks, keeping the first one delivered.
    """
    keyed = incoming_logs.dropna(subset=list(LOGS.key)).select(
        "record_no", *LOGS.key, "event_type"
    )
    records = deduplicate_log_records(keyed, keep="first")
    logouts = repeated_logouts(records, user_timeline(keyed))
    topics = unregistered_topics(
        records,
        get_member_ids(*user_tables),
        skewed_like=keyed.filter(is_event("create_topic")),
    )
    violations = [
        logouts.withColumn("rule", F.lit("repeated_logout")),
        topics.withColumn("rule", F.lit("unregistered_topic")),
    ]
    return union_all(violations).select(
        "record_no", "user_id", "log_time", "rule", "previous_time"
    )
