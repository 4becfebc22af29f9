"""Named query discovery for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from boardpulse.queries import (
    audits,
    behaviour,
    databases,
    engagement,
    entity_store,
    estimates,
    extracts,
    insights,
    log_store,
    monitoring,
    quality,
    reports,
    streams,
)

Query = Callable[..., DataFrame]

MODULES = (
    reports,
    monitoring,
    extracts,
    quality,
    audits,
    behaviour,
    engagement,
    estimates,
    insights,
    log_store,
    entity_store,
    databases,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query with its default arguments, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
