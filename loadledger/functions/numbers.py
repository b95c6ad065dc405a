"""Small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def nearly_equal(left: Column, right: Column, tolerance: float) -> Column:
    """Check equality within a relative tolerance, so floating-point summation order doesn't affect ties."""
    return F.abs(left - right) <= tolerance * F.greatest(F.abs(left), F.abs(right))
