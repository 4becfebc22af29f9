"""Predicates on log rows and users.

Plans use these repeatedly, so the common ones are SQL expression strings, which take a single JVM
call to build.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardpulse.model import AUTH_EVENTS, MEMBER_EVENTS, OBJECT_TYPES, VISITOR_EVENTS


def sql_list(values: Iterable[str]) -> str:
    """Format the forum's enum values as a SQL list, such as ``('login', 'logout')``."""
    return f"({', '.join(map(repr, values))})"


def is_event(*event_types: str) -> Column:
    return F.expr(f"event_type IN {sql_list(event_types)}")


def is_auth() -> Column:
    """Check whether the row is a login or logout event."""
    return is_event(*AUTH_EVENTS)


def succeeded() -> Column:
    return F.expr("server_response = 'success'")


def failed() -> Column:
    return F.expr("server_response = 'error'")


def is_topic_view() -> Column:
    """Check whether the row is a successful topic view with a non-null ``object_id``."""
    return is_event("view_topic") & succeeded() & F.col("object_id").isNotNull()


def is_anonymous() -> Column:
    """Check whether ``username`` is null or empty. Whitespace-only names are not anonymous."""
    return F.expr("username IS NULL OR username = ''")


def is_allowed(anonymous: Column) -> Column:
    """Check whether the event type is allowed for the user's role."""
    return F.when(anonymous, is_event(*VISITOR_EVENTS)).otherwise(
        is_event(*MEMBER_EVENTS)
    )


def infer_object_type(event_type: Column) -> Column:
    """Return the first object type that is a substring of ``event_type``, or null."""
    return F.coalesce(
        *[F.when(event_type.contains(name), name) for name in OBJECT_TYPES]
    )
