"""The load job: validate raw users and logs, then write the users followed by the logs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.events import is_anonymous, is_event
from boardpulse.functions.rules import first_violation
from boardpulse.model import LOGS, USERS, require_columns
from boardpulse.operators.calendar import (
    collect_distinct_days,
    filter_by_days,
    expand_days,
)
from boardpulse.operators.deliveries import contested_keys, refuse, with_key_status
from boardpulse.operators.extracts import auth_events
from boardpulse.operators.merges import (
    check_user_records,
    merge_users,
    refuse_superseded,
)
from boardpulse.operators.schema_rules import load_rules
from boardpulse.operators.sequence_rules import (
    STANDARD_POLICY,
    is_accepted,
    repeated_logouts,
)
from boardpulse.operators.skew import lookup, deduplicate_by_key, union_all
from boardpulse.plans.log_loads import check_keys
from boardpulse.plans.validation_job import log_reason_counts
from boardpulse.sources.store import ForumStore
from boardpulse.sources.workspace import Workspace

# Adds key status columns to log records and rejects those with a key conflict.
KeyRule = Callable[[DataFrame, ForumStore, Workspace], DataFrame]


@dataclass(frozen=True)
class LoadResult:
    """Counts of dropped user and log records, by rule."""

    dropped_users: Mapping[str, int]
    dropped_logs: Mapping[str, int]


def _project_for_validation(incoming_logs: DataFrame, users: DataFrame) -> DataFrame:
    """Select the log and user columns needed for validation, with an initial ``reason``."""
    reason = first_violation(load_rules()).alias("reason")
    records = incoming_logs.select(
        "record_no", *LOGS.key, "event_type", reason
    ).distinct()
    user_flags = users.select("user_id", is_anonymous().alias("anonymous"))
    joined = lookup(
        records,
        user_flags,
        ["user_id"],
        spread_by="record_no",
        skewed_like=incoming_logs,
    )
    return refuse(joined, unknown_user=F.col("anonymous").isNull())


def _union_prior_auth_events(
    new_events: DataFrame, store: ForumStore, workspace: Workspace
) -> DataFrame:
    """Union new auth events with stored ones from the same days and the day before each.

    Quarantined repeated logouts are included because they still count as previous events.
    """
    if not store.logs.folders:
        return new_events
    days = expand_days(collect_distinct_days(new_events), before=1)
    quarantined = (
        store.quarantine(LOGS).read().filter(F.col("reason") == "repeated_logout")
    )
    prior_events = [
        auth_events(filter_by_days(df, days)).select(*LOGS.key, "event_type")
        for df in (store.logs.read(), quarantined)
    ]
    ranked = [
        df.withColumn("rank", F.lit(rank))
        for rank, df in enumerate([new_events, *prior_events])
    ]
    return workspace.save(
        deduplicate_by_key(union_all(ranked), LOGS.key, lowest="rank")
    )


def _reject_stored_keys(
    claims: DataFrame, store: ForumStore, workspace: Workspace
) -> DataFrame:
    """Reject key conflicts, keeping the stored row or else the delivery's first record per key."""
    return refuse(
        check_keys(workspace.save(claims), store.logs, workspace),
        duplicate=F.col("key_repeated"),
        already_stored=F.col("key_stored") & ~F.col("self_stored"),
    )


def _reject_processed_keys(
    claims: DataFrame, store: ForumStore, workspace: Workspace
) -> DataFrame:
    """Keep earlier rejections and reject duplicates, even of records dropped by a sequence rule."""
    quarantine = store.quarantine(LOGS).read()
    prior_rejections = quarantine.select("record_no", F.col("reason").alias("verdict"))
    records = workspace.save(
        claims.join(prior_rejections, "record_no", "left")
        .withColumn("reason", F.coalesce("verdict", "reason"))
        .drop("verdict")
    )
    days = collect_distinct_days(records.filter(is_accepted()))
    existing_keys = union_all(
        filter_by_days(df, days).select(*LOGS.key, "record_no")
        for df in (
            store.logs.read(),
            quarantine.filter(F.col("reason").isin(*STANDARD_POLICY.drop)),
        )
    )
    key_checked = with_key_status(
        records, workspace.save(contested_keys(records, existing_keys))
    )
    has_conflict = F.col("key_stored") | F.col("key_repeated")
    return refuse(key_checked, duplicate=has_conflict & ~F.col("self_stored"))


def _find_excluded_records(
    key_checked: DataFrame, store: ForumStore, workspace: Workspace
) -> DataFrame:
    """Return the ``record_no`` and ``reason`` of the log records to exclude from the write.

    Records already stored by an earlier run have a null reason.
    """
    is_stored = F.col("self_stored")
    validated = refuse(
        key_checked, unregistered_topic=is_event("create_topic") & F.col("anonymous")
    )
    validated = validated.withColumn("reason", F.when(~is_stored, F.col("reason")))
    is_new = is_accepted() & ~is_stored
    new_events = workspace.save(
        auth_events(validated)
        .filter(is_new)
        .select("record_no", *LOGS.key, "event_type")
    )
    repeated = repeated_logouts(_union_prior_auth_events(new_events, store, workspace))
    repeated = repeated.dropna(subset="record_no")
    excluded = validated.filter(~is_new).select("record_no", "reason")
    return excluded.union(repeated.select("record_no", F.lit("repeated_logout")))


def _load(
    store: ForumStore,
    user_records: DataFrame,
    incoming_logs: DataFrame,
    key_rule: KeyRule,
) -> LoadResult:
    """Validate all records, then write the quarantine, the users and the logs, in that order.

    Validation runs on a narrow projection, so full records are shuffled only once.
    """
    require_columns(incoming_logs.schema, LOGS.incoming_schema, LOGS.incoming_name)
    outcome = F.col("outcome")
    with Workspace(store.spark) as workspace:
        user_records = workspace.save(user_records)
        users = workspace.save(merge_users(store.users.read(), user_records))
        key_checked = key_rule(
            _project_for_validation(incoming_logs, users), store, workspace
        )
        excluded = workspace.save(_find_excluded_records(key_checked, store, workspace))
        log_records = workspace.save(
            incoming_logs.select(*LOGS.incoming_schema.names)
            .dropDuplicates(["record_no"])
            .join(excluded.withColumn("held_back", F.lit(True)), "record_no", "left")
        )
        result = LoadResult(
            dropped_users=log_reason_counts("user records", user_records),
            dropped_logs=log_reason_counts("log records", excluded),
        )

        store.keep_refused(USERS, user_records)
        store.keep_refused(LOGS, log_records)
        if store.users.folders and users.filter(outcome == "updated").isEmpty():
            store.users.append(users.filter(outcome == "inserted"))
        else:
            store.users.replace(users)
        store.logs.append(log_records.filter(F.col("held_back").isNull()))
    return result


def load_users_and_logs(
    store: ForumStore, incoming_users: DataFrame, incoming_logs: DataFrame
) -> LoadResult:
    """Upsert each user's latest valid record and append those users' valid log rows.

    Nulls in a user record do not overwrite stored values. A log record must pass the load rules,
    belong to a stored user, be the first with its key and pass the sequence rules, which also see
    rows from earlier loads. Those rows are not revalidated, but a resent rejected record is.

    Everything is validated before the first write, and rejected records are quarantined. Users
    are published before logs, so a failed write never leaves a log row without its user. Reruns
    do not create duplicate rows.
    """
    user_records = refuse_superseded(check_user_records(incoming_users))
    return _load(store, user_records, incoming_logs, _reject_stored_keys)


def load_next_delivery(
    store: ForumStore, incoming_users: DataFrame, incoming_logs: DataFrame
) -> LoadResult:
    """Run one scheduled incremental load. Later runs never change its validation results.

    Differs from :func:`load_users_and_logs` where batch boundaries would otherwise affect the
    result. All of a user's valid records are merged, not only the latest. A log record rejected by
    a sequence rule still reserves its key, so a later record with that key is a ``duplicate``, just
    as if both had arrived in the same delivery.

    Complete deliveries in the order they were received. A completed delivery can be replayed at
    any time, because its user records are not merged again over those of later runs.
    """
    merged = store.merged_user_records
    user_records = (
        check_user_records(incoming_users)
        .withColumn("record_hash", F.xxhash64(*USERS.incoming_schema.names))
        .join(merged.read(), merged.schema.names, "left_anti")
    )
    result = _load(store, user_records, incoming_logs, _reject_processed_keys)
    merged.append(user_records.filter(is_accepted()))
    return result


def load_outcomes(store: ForumStore) -> DataFrame:
    """Return the key and ``outcome`` of every inserted or quarantined log record."""
    inserted = (
        store.logs.read()
        .dropna(subset="record_no")
        .withColumn("outcome", F.lit("inserted"))
    )
    reason = F.col("reason")
    outcome = F.when(reason.isin(*load_rules()), "invalid").otherwise(reason)
    quarantined = store.quarantine(LOGS).read().withColumn("outcome", outcome)
    return union_all(
        df.select("record_no", *LOGS.key, "outcome") for df in (inserted, quarantined)
    )
