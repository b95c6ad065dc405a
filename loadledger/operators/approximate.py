"""Approximate aggregations with stated error bounds, using sketches or sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.config import Analysis, ScalingPolicy
from loadledger.functions.clock import HOUR, MINUTE, bucket_number, floor_time, utc_date
from loadledger.functions.metrics import (
    CONSUMED,
    SIDES,
    select_by_side,
    per_second,
    side_of_metric,
)
from loadledger.functions.numbers import coalesce_zero, total
from loadledger.functions.pricing import provisioned_cost
from loadledger.operators.backtest import backtest_hours
from loadledger.operators.ranking import with_global_rank
from loadledger.operators.timeline import pack_timelines
from loadledger.operators.usage import (
    bucket_usage,
    unpivot_sides,
    filter_valid_samples,
    aggregate_wide_loads,
)
from loadledger.sources.workspace import checkpoint

DIGEST_POINTS = 100
SAMPLE_BROADCAST_ROWS = 1_000_000
QUANTILE_PERCENTS = (50, 95, 99)
# 2^14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14
MIN_SAMPLE_SIZE = 200


def build_daily_digests(samples: DataFrame) -> DataFrame:
    """Build a digest of up to ``DIGEST_POINTS`` rates, weighted by ``minutes``, per series and UTC ``day``.

    Each point is the maximum rate in an equal-frequency bin of the day's minutes. The rank error is
    under one percent of the day's minutes, so the same bound holds when daily digests are merged.
    """
    aggs = (
        F.sort_array(F.collect_list(f"{side}_units")).alias(f"{side}_loads")
        for side in SIDES
    )
    by_day = (
        aggregate_wide_loads(samples)
        .withColumn("day", utc_date("ts"))
        .repartition("name", "day")
        .groupBy("name", "day")
    )
    minute_count = F.size("loads")
    bin_size = F.ceil(minute_count / DIGEST_POINTS).cast("int")

    def summarize_bin(start: Column) -> Column:
        end = F.least(start + bin_size, minute_count)
        return F.struct(
            per_second(F.get("loads", end - 1)).alias("rate"),
            (end - start).alias("minutes"),
        )

    digest = F.transform(
        F.sequence(F.lit(0), minute_count - 1, bin_size), summarize_bin
    )
    daily_loads = unpivot_sides(by_day.agg(*aggs), "loads").filter(minute_count > 0)
    return daily_loads.select("name", CONSUMED.of_side(), digest.alias("digest"), "day")


def estimate_quantiles_from_digests(digests: DataFrame) -> DataFrame:
    """Estimate rate quantiles for each series across all days in ``digests``."""
    by_rate = Window.partitionBy("name", "metric_name").orderBy("rate")
    whole_series = by_rate.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quantiles = (
        F.min(
            F.when(F.col("reached") * 100 >= F.col("overall") * percent, F.col("rate"))
        ).alias(f"p{percent}_rate")
        for percent in QUANTILE_PERCENTS
    )
    return (
        digests.repartition("name", "metric_name")
        .select("name", "metric_name", F.inline("digest"))
        .withColumns(
            {
                "reached": F.sum("minutes").over(by_rate),
                "overall": F.sum("minutes").over(whole_series),
            }
        )
        .groupBy("name", "metric_name")
        .agg(F.sum("minutes").alias("active_minutes"), *quantiles)
    )


def estimate_active_resources(samples: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct counts of active resources from daily HyperLogLog sketches."""
    trailing_week = (
        Window.partitionBy("metric_name")
        .orderBy(F.unix_date("activity_date"))
        .rangeBetween(-6, 0)
    )
    # Hash the name first: the sketch ignores empty strings, which are valid names.
    sketch = F.hll_sketch_agg(F.xxhash64("name"), SKETCH_BITS)
    return (
        filter_valid_samples(samples, CONSUMED)
        .filter(F.col("unit") > 0)
        .groupBy("metric_name", utc_date("ts").alias("activity_date"))
        .agg(F.count("*").alias("sample_count"), sketch.alias("sketch"))
        .withColumn("active_resources", F.hll_sketch_estimate("sketch"))
        .withColumn(
            "active_resources_7d",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_week)),
        )
        .drop("sketch")
    )


def find_heavy_hitters(
    samples: DataFrame, min_percent: float, num_shards: int = 4_096
) -> DataFrame:
    """Find resources that account for at least ``min_percent`` of a day's read or write units.

    A resource that meets the threshold overall also meets it within its hash shard, so each shard emits
    its total and at most ``100 / min_percent`` candidates. This bounds the summary size without missing
    any heavy hitters, and the reported sums are exact.
    """
    day_keys = ["metric_name", "usage_date"]
    units = F.col("est_units")
    # The tolerance retains resources exactly at the threshold, regardless of floating-point summation order.
    min_share = min_percent / 100 * (1 - 1e-9)
    candidate = F.when(
        (units > 0) & (units >= min_share * F.col("shard_units")),
        F.struct("name", "est_units"),
    )
    return (
        filter_valid_samples(samples, CONSUMED)
        .groupBy("metric_name", utc_date("ts").alias("usage_date"), "name")
        .agg(F.sum("unit").alias("est_units"))
        .withColumn("shard", F.pmod(F.xxhash64("name"), F.lit(num_shards)))
        .withColumn(
            "shard_units", F.sum(units).over(Window.partitionBy(*day_keys, "shard"))
        )
        .groupBy(*day_keys, "shard")
        .agg(
            F.sum(units).alias("shard_units"),
            F.collect_list(candidate).alias("candidates"),
        )
        .withColumn(
            "total_units", F.sum("shard_units").over(Window.partitionBy(*day_keys))
        )
        .select(*day_keys, F.inline("candidates"), "total_units")
        .filter(units >= min_share * F.col("total_units"))
    )


def _estimate_sampling_weights(points: DataFrame, policy: ScalingPolicy) -> DataFrame:
    """Approximate unit-hours per side (``guide``) without a backtest, for resources with both reads and writes.

    Sums the capacity required by each hour's peak minute over the hours retained by positional pairing.
    Data points are aggregated directly by hour: a bitmask tracks the minutes with data, and the peak is
    approximated as the greater of the largest data point and the per-minute mean.
    """
    minute = F.pmod(bucket_number("ts", MINUTE), F.lit(60)).cast("int")
    minute_count = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), minute))
    )
    hourly = (
        points.groupBy("name", side_of_metric(), floor_time("ts", HOUR).alias("ts"))
        .agg(
            minute_count.alias("minutes"),
            F.greatest(F.max("unit"), F.sum("unit") / minute_count).alias("peak"),
        )
        .repartition("name")
    )
    minutes = F.col("minutes")
    side_minutes = (
        F.sum(F.when(F.col("side") == side, minutes).otherwise(0)) for side in SIDES
    )
    required = (
        per_second(F.col("peak"))
        * 100
        / select_by_side(policy.read_utilization, policy.write_utilization)
    )
    capacity = F.greatest(required, select_by_side(policy.read_min, policy.write_min))
    return (
        hourly.withColumn(
            "pairs",
            F.least(
                *(count.over(Window.partitionBy("name")) for count in side_minutes)
            ),
        )
        .withColumn(
            "minutes_before",
            F.sum(minutes).over(Window.partitionBy("name", "side").orderBy("ts"))
            - minutes,
        )
        .filter(F.col("minutes_before") < F.col("pairs"))
        .groupBy("name")
        .agg(
            *(
                F.sum(F.when(F.col("side") == side, capacity)).alias(f"{side}_guide")
                for side in SIDES
            )
        )
    )


def estimate_fleet_cost(
    points: DataFrame,
    resources: DataFrame,
    analysis: Analysis,
    min_sample_size: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Estimate retuned provisioned cost per side by backtesting consumption ``points`` for 10% of ``resources``.

    Priority sampling (Duffield, Lund and Thorup, 2007) weights resources by their share of approximate
    unit-hours, using a hash of the name as the random number. Large resources are always sampled and
    contribute their backtested values directly; the others feed a ratio estimator for the rest of the
    fleet. If the sampled names are few enough to broadcast, only their usage is shuffled.
    """
    sizes = checkpoint(
        _estimate_sampling_weights(points, analysis.policy).join(
            resources, "name", "left_semi"
        )
    )
    population, *size_totals = sizes.agg(
        F.count("*"), *(F.sum(f"{side}_guide") for side in SIDES)
    ).first()
    sample_size = min(population, max(min_sample_size, population // 10))

    weight = sum(
        F.col(f"{side}_guide") / (size_total or 1.0)
        for side, size_total in zip(SIDES, size_totals)
    )
    uniform = (F.pmod(F.xxhash64("name"), F.lit(2**40)) + 1) / 2**40
    prioritized = sizes.withColumn("weight", weight).withColumn(
        "priority", F.col("weight") / uniform
    )
    ranked = checkpoint(with_global_rank(prioritized, [F.desc("priority"), "name"]))
    first_excluded = ranked.filter(F.col("rank") == sample_size + 1).first()
    threshold = first_excluded.priority if first_excluded else 0.0

    sampled_names = ranked.filter(F.col("rank") <= sample_size).select("name")
    if sample_size <= SAMPLE_BROADCAST_ROWS:
        usage = bucket_usage(
            points.join(F.broadcast(sampled_names), "name", "left_semi")
        )
    else:
        usage = bucket_usage(points).join(sampled_names, "name")
    backtest_totals = (
        backtest_hours(pack_timelines(usage), analysis.policy)
        .groupBy("name", "side")
        .agg(F.sum("est_provisioned_unit").alias("unit_hours"))
    )
    sample_prob = F.least(F.try_divide("weight", F.lit(threshold)), F.lit(1.0))
    unit_hours = F.col("unit_hours")
    size = F.col("guide")
    in_calibration_set = (sample_prob < 1) & unit_hours.isNotNull()
    ratio = F.try_divide(
        *(
            F.sum(F.when(in_calibration_set, value / sample_prob))
            for value in (unit_hours, size)
        )
    )
    estimate = total(F.when(sample_prob == 1, unit_hours)) + coalesce_zero(
        ratio
    ) * total(F.when(sample_prob < 1, size))
    return (
        unpivot_sides(ranked, "guide")
        .join(backtest_totals, ["name", "side"], "left")
        .groupBy("side")
        .agg(
            F.count("*").alias("resource_count"),
            F.count(unit_hours).alias("sampled_resources"),
            provisioned_cost(estimate, analysis.rates).alias("est_provisioned_cost"),
        )
    )
