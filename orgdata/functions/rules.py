"""Evaluate ordered rules that map labels to conditions. Null conditions are treated as false."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when

Rules = Mapping[int | str, Column]


def first_match(rules: Rules, otherwise: int | str | None = None) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none match."""
    (label, condition), *rest = rules.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matches(rules: Rules) -> Column:
    """Return the labels of all matching rules, in rule order."""
    labels = [when(condition, label) for label, condition in rules.items()]
    return array_compact(array(*labels))


def holds(condition: Column | str) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))
