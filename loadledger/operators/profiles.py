"""Load profiles: rate percentiles, weekly seasonality, anomalies and fleet-wide peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.config import Lookback
from loadledger.functions.clock import (
    HOUR,
    MINUTE,
    bucket_number,
    floor_time,
    hour_of_day,
    iso_weekday,
    utc_date,
)
from loadledger.functions.metrics import CONSUMED, per_second
from loadledger.functions.names import base_table
from loadledger.operators.joins import broadcast_if_small
from loadledger.operators.usage import (
    aggregate_series_minutes,
    aggregate_side_loads,
    filter_valid_samples,
)
from loadledger.sources.workspace import checkpoint

PERCENTILES = (50, 90, 99)
HOURS_PER_WEEK = 168


def compute_rate_percentiles(samples: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of each series' per-second rate over its active minutes."""
    rank_window = Window.partitionBy("name", "side").orderBy("units")
    series_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rate = per_second(F.col("units"))
    percentiles = (
        F.min(F.when(F.col("rank") * 100 >= F.col("minutes") * percent, rate)).alias(
            f"p{percent}_rate"
        )
        for percent in PERCENTILES
    )
    return (
        aggregate_series_minutes(samples)
        .withColumns(
            {
                "rank": F.row_number().over(rank_window).cast("long"),
                "minutes": F.count("*").over(series_window),
            }
        )
        .groupBy("name", CONSUMED.of_side())
        .agg(
            F.count("*").alias("active_minutes"),
            F.avg(rate).alias("mean_rate"),
            *percentiles,
            F.max(rate).alias("max_rate"),
        )
        .withColumn("peak_to_mean", F.try_divide("max_rate", "mean_rate"))
    )


def build_weekly_profile(samples: DataFrame, lookback: Lookback) -> DataFrame:
    """Compute each table's mean rate, peak rate and share of traffic by weekday and hour."""
    first_occurrence = F.pmod(
        bucket_number("ts", HOUR, lookback.start_second), F.lit(HOURS_PER_WEEK)
    )
    occurrences = F.ceil((lookback.hours - F.min(first_occurrence)) / HOURS_PER_WEEK)
    table_total = F.sum("units").over(
        Window.partitionBy("base_table_name", "metric_name")
    )
    time_keys = iso_weekday("ts").alias("iso_weekday"), hour_of_day("ts").alias(
        "hour_of_day"
    )
    return (
        aggregate_side_loads(samples, MINUTE, lookback, by=base_table())
        .groupBy("base_table_name", CONSUMED.of_side(), *time_keys)
        .agg(
            F.sum("units").alias("units"),
            (F.sum("units") / (occurrences * HOUR)).alias("mean_rate"),
            per_second(F.max("units")).alias("peak_rate"),
        )
        .withColumn("traffic_share", F.try_divide(F.col("units"), table_total))
        .drop("units")
    )


def detect_anomalous_hours(
    samples: DataFrame, threshold: float, min_observations: int
) -> DataFrame:
    """Return hours more than ``threshold`` median absolute deviations (MAD) from the series' hour-of-day median."""
    hour_window = Window.partitionBy("name", "side", "hour_of_day")
    deviation = F.col("units") - F.col("usual_units")
    mad = F.col("spread")
    return (
        aggregate_side_loads(samples, HOUR)
        .withColumn("hour_of_day", hour_of_day("ts"))
        .withColumns(
            {
                "peers": F.count("*").over(hour_window),
                "usual_units": F.median("units").over(hour_window),
            }
        )
        .filter(F.col("peers") >= min_observations)
        .withColumn("spread", F.median(F.abs(deviation)).over(hour_window))
        .filter((mad > 0) & (F.abs(deviation) > threshold * mad))
        .select(
            "name",
            CONSUMED.of_side(),
            F.col("ts").alias("hour_start"),
            "units",
            "usual_units",
            "spread",
            (deviation / mad).alias("score"),
        )
    )


def find_peak_contributors(samples: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` resources by load in the fleet's peak minute for each day and side.

    The samples are scanned twice, but neither pass shuffles the full per-resource data: the first
    aggregates to one row per metric and minute, and the second keeps only samples from the peak minutes.
    """
    consumed = filter_valid_samples(samples, CONSUMED).withColumn(
        "peak_ts", floor_time("ts", MINUTE)
    )
    peak_window = Window.partitionBy("metric_name", "peak_date").orderBy(
        F.desc("fleet_units"), "peak_ts"
    )
    peaks = checkpoint(
        consumed.groupBy("metric_name", "peak_ts")
        .agg(F.sum("unit").alias("fleet_units"))
        .withColumn("peak_date", utc_date("peak_ts"))
        .withColumn("place", F.row_number().over(peak_window))
        .filter(F.col("place") == 1)
    )
    contributor_window = Window.partitionBy("metric_name", "peak_date").orderBy(
        F.desc("units"), "name"
    )
    return (
        consumed.filter(F.col("unit") > 0)
        .join(broadcast_if_small(peaks), ["metric_name", "peak_ts"])
        .groupBy("metric_name", "peak_date", "peak_ts", "fleet_units", "name")
        .agg(F.sum("unit").alias("units"))
        .withColumn("place", F.row_number().over(contributor_window))
        .filter(F.col("place") <= top_n)
        .select(
            "metric_name",
            "peak_date",
            F.col("place").cast("long").alias("contributor_rank"),
            "peak_ts",
            "fleet_units",
            "name",
            "units",
            (F.col("units") / F.col("fleet_units")).alias("peak_share"),
        )
    )
