"""Arithmetic expressions for scores and budgets. Nulls propagate unless a function documents otherwise."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    rint,
    size,
    try_divide,
    when,
)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Unlike plain ``least`` and ``greatest``, this preserves nulls."""
    return when(
        value.isNotNull(), least(greatest(value, lit(float(low))), lit(float(high)))
    )


def to_hundreds(amount: Column) -> Column:
    """Round to the nearest multiple of 100 using half-even rounding."""
    return rint(amount / 100) * 100


def min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Scale ``[low, high]`` to ``[0, 1]``. A constant or all-null column gets a neutral 0.5 on every row."""
    if low is None or low == high:
        return lit(0.5)
    return (value - low) / (high - low)


def map_category_to_value(category: Column, mapping: Mapping[str, float]) -> Column:
    """Map a category label to its numeric value, or to null if the label is unmapped."""
    return coalesce(
        *(when(category == label, value) for label, value in mapping.items())
    )


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum column expressions row-wise, from left to right."""
    return reduce(add, terms)


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns))


def total(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def has_variation(value: Column | str) -> Column:
    """Aggregate function: return whether the values differ.

    Variance is unreliable here because merging partitions can leave it slightly above 0 for a constant column.
    """
    return F.min(value) < F.max(value)


def array_mean(values: Column) -> Column:
    """Return the mean of a numeric array, or null if it is empty."""
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))
