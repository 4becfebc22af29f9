"""Run lookups against a store's current log table, including late-arriving rows and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from boardpulse.exceptions import ConfigurationError
from boardpulse.model import LOGS
from boardpulse.operators import lookups
from boardpulse.operators.calendar import filter_by_period
from boardpulse.period import Period
from boardpulse.sources.store import ForumStore

LOOKUPS = {
    "errors": lookups.errors,
    "object_history": lookups.object_history,
    "first_visits": lookups.first_visits,
    "latest_events": lookups.latest_events,
}


def run_lookup(
    store: ForumStore,
    lookup_name: str,
    period: Period | None = None,
    only_object: tuple[str, str] | None = None,
) -> DataFrame:
    """Run one of :data:`LOOKUPS` and return the matching log rows with their rank in ``place``.

    If ``period`` is given, only its month partitions are read. ``only_object`` is an
    ``(object_type, object_id)`` pair that restricts the lookup to one topic or message.
    """
    if lookup_name not in LOOKUPS:
        raise ValueError(
            f"unknown lookup {lookup_name!r}; choose from {', '.join(LOOKUPS)}"
        )
    if not store.exists():
        raise ConfigurationError(f"there is no store in {store.root}")
    logs = filter_by_period(store.logs.read(), period) if period else store.logs.read()
    if only_object:
        object_type, object_id = only_object
        logs = logs.filter(
            (logs.object_type == object_type) & (logs.object_id == object_id)
        )
    return LOOKUPS[lookup_name](logs).select("place", *LOGS.columns)
