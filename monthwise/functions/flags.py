"""Helpers for nullable booleans and for deriving labels from conditions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Return `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def is_distinct_from(left: str, right: str) -> Column:
    """Check whether two columns differ, using a null-safe comparison."""
    return ~F.col(left).eqNullSafe(F.col(right))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    # Use `array_remove` because `array_compact` would disable codegen for the whole projection.
    label_exprs = [
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    ]
    return F.array_remove(F.array(*label_exprs), "")


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or `otherwise` if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]
