"""Utilization, throttling and scaling activity of the observed provisioned capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.clock import HOUR, MINUTE, floor_time, shift_time, utc_date
from loadledger.functions.metrics import (
    CONSUMED,
    PROVISIONED,
    SIDES,
    THROTTLED,
    side_of_metric,
    unit_for_metrics,
)
from loadledger.functions.names import (
    resource_id_from_name,
    scalable_dimension_from_name,
)
from loadledger.functions.numbers import coalesce_zero, total
from loadledger.operators.scaling_rule import FAST_DECREASES_PER_DAY
from loadledger.operators.sequences import with_previous
from loadledger.operators.settings import TARGET_KEY
from loadledger.operators.usage import (
    bucket_usage,
    unpivot_sides,
    unit_sums,
    filter_valid_samples,
)

READING_VALID_SECONDS = 2 * HOUR


def compute_hourly_utilization(samples: DataFrame) -> DataFrame:
    """Compute mean and peak utilization of provisioned capacity for each hour with a capacity reading."""
    aggregates = []
    for side in SIDES:
        aggregates += [
            F.max(f"{side}_capacity").alias(f"{side}_capacity"),
            total(f"{side}_units").alias(f"{side}_consumed_units"),
            coalesce_zero(F.max(f"{side}_units")).alias(f"{side}_peak_minute_units"),
        ]
    hourly_usage = (
        bucket_usage(samples)
        .groupBy("name", floor_time("ts", HOUR).alias("hour_start"))
        .agg(*aggregates)
    )
    measures = ("capacity", "consumed_units", "peak_minute_units")
    capacity, consumed, peak = map(F.col, measures)
    return (
        unpivot_sides(hourly_usage, *measures)
        .filter(capacity.isNotNull())
        .select(
            "name",
            "side",
            "hour_start",
            *measures,
            F.try_divide(consumed, capacity * HOUR).alias("mean_utilization"),
            F.try_divide(peak, capacity * MINUTE).alias("peak_utilization"),
        )
    )


def find_over_capacity_minutes(samples: DataFrame) -> DataFrame:
    """Return the minutes in which load exceeded the effective capacity, with their throttle event counts.

    Each capacity reading is assigned to the first minute it applies to and then forward-filled. This
    makes the as-of lookup a single window over minute-level aggregates and avoids a range join.
    Picking the latest reading per minute needs a sort, so the sparse readings are aggregated separately from the load.
    """
    minute = floor_time("ts", MINUTE)
    effective_ts = F.when(F.col("ts") > minute, shift_time(minute, MINUTE)).otherwise(
        minute
    )
    reading = F.struct(
        F.col("ts").alias("capacity_ts"), F.col("unit").alias("capacity")
    )
    fill_window = Window.partitionBy("name").orderBy("ts")
    load_aggs = unit_sums()
    reading_aggs = []
    forward_filled = {}
    for side, provisioned, throttled in zip(SIDES, PROVISIONED, THROTTLED):
        load_aggs.append(
            total(unit_for_metrics(throttled)).alias(f"{side}_throttle_events")
        )
        reading_aggs.append(
            F.max(F.when(F.col("metric_name") == provisioned, reading)).alias(
                f"{side}_reading"
            )
        )
        forward_filled[f"{side}_reading"] = F.last(
            f"{side}_reading", ignorenulls=True
        ).over(fill_window)
    loads = (
        filter_valid_samples(samples, CONSUMED, THROTTLED)
        .groupBy(minute.alias("ts"), "name")
        .agg(*load_aggs)
    )
    readings = (
        filter_valid_samples(samples, PROVISIONED)
        .groupBy(effective_ts.alias("ts"), "name")
        .agg(*reading_aggs)
    )
    minute_usage = loads.unionByName(readings, allowMissingColumns=True).withColumns(
        forward_filled
    )
    minute_capacity = F.col("reading.capacity") * MINUTE
    is_fresh = F.col("reading.capacity_ts") >= shift_time("ts", -READING_VALID_SECONDS)
    return (
        unpivot_sides(minute_usage, "units", "throttle_events", "reading")
        .filter(is_fresh & (minute_capacity > 0) & (F.col("units") > minute_capacity))
        .select(
            "name",
            "side",
            "ts",
            "units",
            "reading.capacity",
            "reading.capacity_ts",
            (F.col("units") - minute_capacity).alias("excess_units"),
            "throttle_events",
        )
    )


def count_hours_at_limits(
    samples: DataFrame, scaling_targets: DataFrame, service: str
) -> DataFrame:
    """Count the hours that each autoscaled series spent at its minimum and maximum capacity."""
    capacity = F.col("level")
    return (
        filter_valid_samples(samples, PROVISIONED)
        .filter(F.col("unit") > 0)
        .groupBy("name", side_of_metric(), floor_time("ts", HOUR))
        .agg(F.max("unit").alias("level"))
        .withColumns(
            {
                "resource_id": resource_id_from_name(),
                "scalable_dimension": scalable_dimension_from_name(service),
            }
        )
        .join(scaling_targets.distinct(), TARGET_KEY)
        .groupBy("name", PROVISIONED.of_side(), "min_capacity", "max_capacity")
        .agg(
            F.count("*").alias("observed_hours"),
            F.count_if(capacity <= F.col("min_capacity")).alias("hours_at_min"),
            F.count_if(capacity >= F.col("max_capacity")).alias("hours_at_max"),
        )
    )


def summarize_scaling_activity(samples: DataFrame) -> DataFrame:
    """Count capacity increases and decreases per resource and day, and flag days that exhaust the decrease quota."""
    grouped_samples = filter_valid_samples(samples, PROVISIONED).groupBy(
        "name", side_of_metric(), "ts"
    )
    readings = grouped_samples.agg(F.max("unit").alias("unit"))
    delta = F.col("unit") - F.col("previous")
    counts = [
        F.count_if((F.col("side") == side) & condition).alias(f"{side}_{direction}")
        for side in SIDES
        for direction, condition in (("increases", delta > 0), ("decreases", delta < 0))
    ]
    return (
        with_previous(readings, ["name", "side"], "ts", "unit")
        .groupBy("name", utc_date("ts").alias("scaling_date"))
        .agg(
            *counts,
            coalesce_zero(F.max(F.abs(delta))).alias("largest_step"),
            (F.count_if(delta < 0) >= FAST_DECREASES_PER_DAY).alias("quota_used"),
        )
    )
