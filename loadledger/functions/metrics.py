"""Metric names and sample validation predicates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadledger.functions.clock import HOUR, MINUTE, shift_time

READ = "read"
WRITE = "write"
SIDES = (READ, WRITE)

LATE_AFTER_SECONDS = HOUR

# Spark orders NaN above infinity, so this predicate also rejects NaN.
_VALID_UNIT = "unit IS NOT NULL AND unit >= 0 AND unit < double('Infinity')"


def _metric_in(*metric_names: str) -> str:
    return f"metric_name IN ({', '.join(map(repr, metric_names))})"


class MetricFamily(NamedTuple):
    """A pair of read and write metrics that measure the same quantity."""

    read: str
    write: str

    def matches(self) -> Column:
        """Check whether the row's ``metric_name`` belongs to this family."""
        return F.expr(_metric_in(*self))

    def of_side(self) -> Column:
        """Return the metric name for the row's ``side``."""
        return F.expr(
            f"if(side = {READ!r}, {self.read!r}, {self.write!r}) AS metric_name"
        )


# Metric names as the monitoring service publishes them.
CONSUMED = MetricFamily("ConsumedReadCapacityUnits", "ConsumedWriteCapacityUnits")
PROVISIONED = MetricFamily(
    "ProvisionedReadCapacityUnits", "ProvisionedWriteCapacityUnits"
)
THROTTLED = MetricFamily("ReadThrottleEvents", "WriteThrottleEvents")


def in_families(*families: MetricFamily) -> Column:
    return F.expr(_metric_in(*(metric for family in families for metric in family)))


def select_by_side(read_value: Column | float, write_value: Column | float) -> Column:
    """Select the read or write value based on the row's ``side``."""
    return F.when(F.expr(f"side = {READ!r}"), read_value).otherwise(write_value)


def side_of_metric() -> Column:
    """Derive ``side`` from ``metric_name``, which must belong to one of the three metric families."""
    return F.expr(
        f"if({_metric_in(CONSUMED.read, PROVISIONED.read, THROTTLED.read)}, {READ!r}, {WRITE!r}) AS side"
    )


def unit_for_metrics(*metric_names: str) -> Column:
    """Return ``unit`` for the given metrics and null otherwise, for use in conditional aggregates."""
    return F.expr(f"if({_metric_in(*metric_names)}, unit, NULL)")


def has_valid_unit() -> Column:
    """Check whether ``unit`` is finite and non-negative."""
    return F.expr(_VALID_UNIT)


def is_valid_sample() -> Column:
    """Check whether the sample has a resource name, a metric name, a timestamp and a valid unit."""
    return F.expr(
        f"name IS NOT NULL AND metric_name IS NOT NULL AND ts IS NOT NULL AND {_VALID_UNIT}"
    )


def rejection_reason() -> Column:
    """Return the reason code of the first failed validation check, or null for a valid sample."""
    return (
        F.when(F.col("name").isNull(), "no_name")
        .when(F.col("metric_name").isNull(), "no_metric")
        .when(F.col("ts").isNull(), "no_time")
        .when(~has_valid_unit(), "bad_unit")
    )


def is_late() -> Column:
    """Check whether the sample was ingested more than an hour after its event time."""
    return F.col("received_at") > shift_time("ts", LATE_AFTER_SECONDS)


def per_second(units_per_minute: Column) -> Column:
    return units_per_minute / MINUTE
