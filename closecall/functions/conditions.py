"""Helpers for building optional filter predicates and labelled checks."""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from closecall.functions.times import timestamp_literal

TimestampLike = str | datetime


def all_of(*conditions: Column) -> Column:
    """Combine conditions with AND. Evaluates to true if none are given."""
    return reduce(and_, conditions) if conditions else lit(True)


def any_of(*conditions: Column) -> Column:
    """Combine conditions with OR. Evaluates to false if none are given."""
    return reduce(or_, conditions) if conditions else lit(False)


def matches_filter(column: str, allowed: str | Collection[str] | None) -> Column:
    """Match rows where the column equals or is in `allowed`. `None` matches every row."""
    if allowed is None:
        return lit(True)
    return col(column).isin([allowed] if isinstance(allowed, str) else list(allowed))


def in_time_range(
    column: str, start: TimestampLike | None = None, end: TimestampLike | None = None
) -> Column:
    """Match rows where the column is within inclusive time bounds. A `None` bound is ignored."""
    conditions = []
    if start is not None:
        conditions.append(col(column) >= timestamp_literal(start))
    if end is not None:
        conditions.append(col(column) <= timestamp_literal(end))
    return all_of(*conditions)


def first_matching_label(checks: Mapping[str, Column]) -> Column:
    """Return the label of the first matching check, or null if none match."""
    return coalesce(*[when(condition, label) for label, condition in checks.items()])


def explode_matching_labels(checks: Mapping[str, Column]) -> Column:
    """Return a generator expression that emits one row with the label of each matching check."""
    labels = array(*[when(condition, label) for label, condition in checks.items()])
    return explode(when(any_of(*checks.values()), array_compact(labels)))
