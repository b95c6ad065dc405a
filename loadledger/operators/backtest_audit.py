"""Validate backtest results against service limits, demand and observed capacity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.clock import MINUTE, bucket_number, utc_date
from loadledger.functions.metrics import PROVISIONED, SIDES
from loadledger.operators.scaling_rule import FAST_DECREASE_WAIT, SLOW_DECREASE_WAIT

NEGLIGIBLE_CAPACITY = 1e-6


def audit_decreases(estimates: DataFrame) -> DataFrame:
    """Flag capacity decreases and any earlier one within the last 15 and 60 rows, and add a running daily count.

    A decrease is within the last N rows if fewer than N rows have passed since it, so tracking the row
    number of the latest decrease avoids both sliding window frames.
    """
    series = Window.partitionBy("name", "metric_name").orderBy("day", "ts")
    past = series.rowsBetween(Window.unboundedPreceding, -1)
    same_day = (
        Window.partitionBy("name", "metric_name", "day")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_decrease = F.coalesce(
        F.col("estunit") < F.lag("estunit").over(series), F.lit(False)
    )

    def has_decrease_within(rows: int) -> Column:
        return F.coalesce(
            F.col("position") - F.col("last_fall") < rows, F.lit(False)
        ).alias(f"recent_fall_{rows}")

    return (
        estimates.withColumn("day", utc_date("ts"))
        .withColumns({"fell": is_decrease, "position": F.row_number().over(series)})
        .withColumn(
            "last_fall", F.max(F.when(F.col("fell"), F.col("position"))).over(past)
        )
        .select(
            "name",
            "metric_name",
            "ts",
            "estunit",
            "fell",
            has_decrease_within(FAST_DECREASE_WAIT),
            has_decrease_within(SLOW_DECREASE_WAIT),
            F.count_if("fell").over(same_day).alias("falls_today"),
        )
    )


def find_shortfall_episodes(estimates: DataFrame) -> DataFrame:
    """Find runs of consecutive minutes in which demand exceeded the simulated capacity."""
    rate, capacity = F.col("unitps"), F.col("estunit")
    row_number = F.row_number().over(
        Window.partitionBy("name", "metric_name").orderBy("ts")
    )
    return (
        estimates.filter(rate > capacity)
        .withColumn("episode", bucket_number("ts", MINUTE) - row_number)
        .groupBy("name", "metric_name", "episode")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("short_minutes"),
            F.sum((rate - capacity) * MINUTE).alias("unserved_units"),
            F.max(F.try_divide(rate, capacity)).alias("peak_ratio"),
        )
        .drop("episode")
    )


def get_configured_policies(settings: DataFrame) -> DataFrame:
    """Return ``name`` and the scaling policy fields for resources with a single, valid setting per side."""
    is_valid = (
        (F.col("target_utilization") > 0)
        & (F.col("target_utilization") <= 100)
        & (F.col("min_capacity") >= 0)
    )
    aggs, is_complete = [], F.lit(True)
    for side, metric in zip(SIDES, PROVISIONED):
        matches_side = F.col("metric_name") == metric
        aggs.append(
            F.max(F.when(matches_side, F.col("target_utilization"))).alias(
                f"{side}_utilization"
            )
        )
        aggs.append(
            F.max(F.when(matches_side, F.col("min_capacity")))
            .cast("double")
            .alias(f"{side}_min")
        )
        is_complete &= (F.count_if(matches_side) == 1) & (
            F.count_if(matches_side & is_valid) == 1
        )
    policies = settings.groupBy(F.col("index_name").alias("name")).agg(
        *aggs, is_complete.alias("complete")
    )
    return policies.filter("complete").drop("complete")


def compare_with_observed(hourly: DataFrame) -> DataFrame:
    """Compare simulated and observed capacity per resource and side, over the hours that have both."""
    abs_error = F.abs(F.col("est_provisioned_unit") - F.col("provisioned_unit"))
    return (
        hourly.filter(F.col("provisioned_unit").isNotNull())
        .groupBy("name", "side")
        .agg(
            F.count("*").alias("compared_hours"),
            F.avg("est_provisioned_unit").alias("mean_estimated"),
            F.avg("provisioned_unit").alias("mean_observed"),
            F.avg(
                F.when(abs_error < NEGLIGIBLE_CAPACITY, 0.0).otherwise(abs_error)
            ).alias("mean_abs_error"),
        )
    )
