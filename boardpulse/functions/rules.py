"""Evaluation of named validation rules. A rule is a predicate that is true for violating rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def _violation_columns(rules: Rules) -> list[Column]:
    violations = [F.when(is_violated, name) for name, is_violated in rules.items()]
    return violations or [F.lit(None).cast("string")]


def first_violation(rules: Rules) -> Column:
    """Return the name of the first rule the row violates, or null."""
    return F.coalesce(*_violation_columns(rules))


def all_violations(rules: Rules) -> Column:
    """Return the comma-separated names of all rules the row violates, sorted alphabetically."""
    return F.concat_ws(
        ",", *_violation_columns({name: rules[name] for name in sorted(rules)})
    )
