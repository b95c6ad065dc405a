"""Fleet cost breakdowns and potential savings from the recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.config import Lookback, RateCard
from loadledger.functions.clock import utc_date
from loadledger.functions.metrics import CONSUMED, unit_for_metrics
from loadledger.functions.modes import NOT_OPTIMIZED
from loadledger.functions.names import base_table, is_index
from loadledger.functions.numbers import coalesce_zero, total
from loadledger.functions.pricing import MILLION, total_ondemand_cost, provisioned_cost
from loadledger.operators.joins import join_totals
from loadledger.operators.ledger import cost_totals
from loadledger.operators.ranking import top_n_with_tolerance, with_global_rank
from loadledger.operators.usage import (
    UNIT_COLUMNS,
    aggregate_side_hours,
    filter_valid_samples,
)
from loadledger.sources.workspace import checkpoint

NEGLIGIBLE_SAVING = 1e-6
SAVING_TOLERANCE = 1e-9

# A table is in the first tier whose limit exceeds the cumulative cost percentage of all higher-ranked tables.
TIER_LIMITS = {"A": 80, "B": 95}
LAST_TIER = "C"


def build_savings_cube(summary: DataFrame) -> DataFrame:
    """Build a cube of costs and savings by current mode, recommended mode and metric; ALL marks a subtotal."""
    dimensions = ["current_mode", "recommended_mode", "metric_name"]
    return (
        summary.cube(*dimensions)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("base_table_name").alias("table_count"),
            F.count_if(F.col("status") == NOT_OPTIMIZED).alias("not_optimized_rows"),
            F.sum("current_cost").alias("current_cost"),
            F.sum("recommended_cost").alias("recommended_cost"),
            F.sum(F.col("current_cost") - F.col("recommended_cost")).alias("saving"),
        )
        .fillna("ALL", dimensions)
        .withColumn("savings_fraction", F.try_divide("saving", "current_cost"))
    )


def get_top_savings(summary: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` tables by savings from the recommended changes, with a running total."""
    table_savings = (
        summary.filter(F.col("status") == NOT_OPTIMIZED)
        .groupBy("base_table_name")
        .agg(
            F.count("*").alias("changes"),
            *(F.sum(cost).alias(cost) for cost in ("current_cost", "recommended_cost")),
        )
        .withColumn("saving", F.col("current_cost") - F.col("recommended_cost"))
        .filter(F.col("saving") > NEGLIGIBLE_SAVING)
    )
    return top_n_with_tolerance(
        table_savings, "saving", "base_table_name", n, SAVING_TOLERANCE
    ).select(
        "base_table_name",
        F.col("rank").alias("saving_rank"),
        "changes",
        "current_cost",
        "recommended_cost",
        "saving",
        F.sum("saving").over(Window.orderBy("rank")).alias("cumulative_saving"),
    )


def _sum_consumed_units(samples: DataFrame, key: Column | str) -> DataFrame:
    totals = (
        total(unit_for_metrics(metric)).alias(column)
        for metric, column in zip(CONSUMED, UNIT_COLUMNS)
    )
    return filter_valid_samples(samples, CONSUMED).groupBy(key).agg(*totals)


def compute_cost_concentration(samples: DataFrame, rates: RateCard) -> DataFrame:
    """Rank all tables by the on-demand cost of their traffic, with cumulative cost share and ABC tier."""
    # Weights are costs in millionths, where list prices give exact sums and therefore exact ties.
    weight = (
        F.col("read_units") * rates.read_per_million
        + F.col("write_units") * rates.write_per_million
    )
    tables = checkpoint(
        _sum_consumed_units(samples, base_table()).select(
            "base_table_name", weight.alias("weight")
        )
    )
    weight_before = F.col("weight_before")
    total_weight = F.col("total_weight")
    tiers = (
        F.when(weight_before * 100 < total_weight * limit, tier)
        for tier, limit in TIER_LIMITS.items()
    )
    return with_global_rank(
        tables, [F.desc("weight"), "base_table_name"], "weight"
    ).select(
        "base_table_name",
        (F.col("weight") / MILLION).alias("ondemand_cost"),
        F.col("rank").alias("cost_rank"),
        F.try_divide(weight_before + F.col("weight"), total_weight).alias(
            "cumulative_share"
        ),
        F.coalesce(*tiers, F.lit(LAST_TIER)).alias("tier"),
    )


def compute_daily_cost_trend(hourly_costs: DataFrame) -> DataFrame:
    """Compute each table's daily cost totals, with the rolling 7-day sum and week-over-week ratio of on-demand cost."""
    date_window = Window.partitionBy("base_table_name").orderBy(
        F.unix_date("cost_date")
    )
    rolling_7d_cost = F.sum("ondemand_cost").over(date_window.rangeBetween(-6, 0))
    week_ago_cost = F.sum("ondemand_cost").over(date_window.rangeBetween(-7, -7))
    return (
        hourly_costs.groupBy(base_table(), utc_date("ts").alias("cost_date"))
        .agg(*cost_totals())
        .withColumns(
            {
                "ondemand_cost_7d": rolling_7d_cost,
                "week_ratio": F.try_divide("ondemand_cost", week_ago_cost),
            }
        )
    )


def compute_idle_capacity_cost(
    samples: DataFrame, lookback: Lookback, rates: RateCard
) -> DataFrame:
    """Compute the total provisioned cost and the cost of idle hours for each resource and side."""
    last_used = F.max(F.when(unit_for_metrics(*CONSUMED) > 0, F.col("ts"))).alias(
        "last_used_ts"
    )
    is_billed = F.col("capacity").isNotNull()
    is_idle = is_billed & (coalesce_zero("units") == 0)
    cost = provisioned_cost(F.col("capacity"), rates)
    return (
        aggregate_side_hours(samples, last_used, lookback=lookback)
        .groupBy("name", "side")
        .agg(
            F.count_if(is_billed).alias("billed_hours"),
            F.count_if(is_idle).alias("idle_hours"),
            total(cost).alias("provisioned_cost"),
            total(F.when(is_idle, cost)).alias("idle_cost"),
            total(F.when(is_billed, F.col("units"))).alias("consumed_units"),
            F.max("last_used_ts").alias("last_used_ts"),
        )
        .filter(F.col("billed_hours") > 0)
        .withColumn(
            "mostly_idle", F.col("idle_hours") * 10 >= F.col("billed_hours") * 9
        )
    )


def compute_index_amplification(samples: DataFrame, rates: RateCard) -> DataFrame:
    """Compute each index's writes and cost relative to its table, and flag indexes that are written but never read."""
    reads, writes = map(F.col, UNIT_COLUMNS)
    cost = total_ondemand_cost(reads, writes, rates).alias("ondemand_cost")
    resources = checkpoint(
        _sum_consumed_units(samples, "name").select("*", base_table(), cost)
    )
    table_totals = resources.groupBy("base_table_name").agg(
        total(F.when(~is_index(), writes)).alias("table_write_units"),
        F.sum("ondemand_cost").alias("table_cost"),
    )
    return join_totals(
        resources.filter(is_index()), table_totals, "base_table_name"
    ).select(
        "name",
        "base_table_name",
        *UNIT_COLUMNS,
        "table_write_units",
        F.try_divide("write_units", "table_write_units").alias("write_ratio"),
        "ondemand_cost",
        F.try_divide("ondemand_cost", "table_cost").alias("cost_share"),
        ((reads == 0) & (writes > 0)).alias("never_read"),
    )
