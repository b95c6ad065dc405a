"""Usage rollups at coarser time granularities, and their incremental updates as new samples arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.config import RateCard
from loadledger.functions.clock import DAY, HOUR, MINUTE, floor_time, utc_date
from loadledger.functions.metrics import CONSUMED, side_of_metric
from loadledger.functions.numbers import array_sum
from loadledger.functions.pricing import ondemand_cost
from loadledger.operators.usage import aggregate_series_minutes, filter_valid_samples

TIER_SECONDS = (5 * MINUTE, HOUR, DAY)
RESTATED_COLUMNS = (
    "name string, metric_name string, hour_start timestamp, units double, ondemand_cost double, first_units double, "
    "restatements bigint, last_load_date date, loads array<struct<load_date: date, units: double>>, day date"
)
_HOUR_KEY = ("name", "metric_name", "hour_start")


def build_rollup_tiers(samples: DataFrame) -> DataFrame:
    """Compute the sum, count, min and max of per-minute usage for each tier, rolling up from the finest tier."""
    finest_tier = (
        aggregate_series_minutes(samples)
        .groupBy("name", "side", floor_time("ts", TIER_SECONDS[0]).alias("ts"))
        .agg(
            F.sum("units").alias("units"),
            F.count("*").alias("active_minutes"),
            F.min("units").alias("min_minute_units"),
            F.max("units").alias("max_minute_units"),
        )
    )
    bucket_start = floor_time("ts", "period_seconds").alias("bucket_start")
    return (
        finest_tier.withColumn(
            "period_seconds", F.explode(F.lit(list(TIER_SECONDS)).cast("array<long>"))
        )
        .groupBy("name", CONSUMED.of_side(), "period_seconds", bucket_start)
        .agg(
            F.sum("units").alias("units"),
            F.sum("active_minutes").alias("active_minutes"),
            F.min("min_minute_units").alias("min_minute_units"),
            F.max("max_minute_units").alias("max_minute_units"),
        )
    )


def aggregate_hourly_by_load_date(samples: DataFrame) -> DataFrame:
    """Sum consumed ``units`` per resource, metric, hour and daily load (identified by ``load_date``)."""
    hour_start = floor_time("ts", HOUR).alias("hour_start")
    load_date = utc_date("received_at").alias("load_date")
    return (
        filter_valid_samples(samples, CONSUMED)
        .groupBy("name", "metric_name", hour_start, load_date)
        .agg(F.sum("unit").alias("units"))
        .withColumn("day", utc_date("hour_start"))
    )


def restate_hours(stored: DataFrame, arrivals: DataFrame, rates: RateCard) -> DataFrame:
    """Upsert ``arrivals`` from one or more daily loads into the stored hourly aggregates.

    Each hour tracks its per-load contributions in ``loads``. Reprocessing a load replaces its previous
    contribution, so it is never double-counted, even if it has gained rows since.
    """
    contribution = F.when(
        F.col("load_date").isNotNull(), F.struct("load_date", "units")
    )
    unchanged = F.filter(
        "earlier", lambda load: ~F.array_contains("arrived.load_date", load.load_date)
    )
    return (
        stored.unionByName(arrivals, allowMissingColumns=True)
        .groupBy(*_HOUR_KEY, "day")
        .agg(
            F.flatten(F.collect_list("loads")).alias("earlier"),
            F.collect_list(contribution).alias("arrived"),
        )
        .select(
            *_HOUR_KEY,
            "day",
            side_of_metric(),
            F.sort_array(F.concat(unchanged, "arrived")).alias("loads"),
        )
        .withColumn("units", array_sum("loads.units"))
        .withColumns(
            {
                "ondemand_cost": ondemand_cost(F.col("units"), rates),
                "first_units": F.get("loads.units", 0),
                "restatements": F.size("loads").cast("long") - 1,
                "last_load_date": F.array_max("loads.load_date"),
            }
        )
    )
