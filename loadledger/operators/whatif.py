"""What-if analysis of recommendations under alternative scaling policies and prices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, replace
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loadledger.config import Analysis, RateCard, ScalingPolicy
from loadledger.functions.metrics import PROVISIONED
from loadledger.functions.modes import COSTS, recommended_mode
from loadledger.functions.numbers import nearly_equal, total
from loadledger.functions.pricing import MILLION
from loadledger.operators.backtest import (
    HOUR_COLUMNS,
    Trial,
    aggregate_hourly_blocks,
    decode_hour_keys,
)
from loadledger.operators.joins import broadcast_or_salted_join
from loadledger.operators.ledger import cost_totals, price_hours
from loadledger.operators.scaling_rule import simulate_autoscaling
from loadledger.operators.timeline import Timeline, flat_map_timelines
from loadledger.operators.usage import unpivot_sides

# A policy is safe if demand exceeds capacity in at most one minute out of this many.
MINUTES_PER_SHORTFALL = 50
COST_TOLERANCE = 1e-9


def is_within_shortfall_limit(
    shortfall_minutes: Column | int, total_minutes: Column | int
) -> Column | bool:
    return shortfall_minutes * MINUTES_PER_SHORTFALL <= total_minutes


def validate_scenarios(scenarios: DataFrame, analysis: Analysis) -> DataFrame:
    """Fill null parameters from ``analysis`` and add a rejection ``reason``, which is null for valid scenarios."""
    defaults = {**asdict(analysis.policy), "lookback_days": analysis.lookback.days}
    utilizations = ("read_utilization", "write_utilization")
    minimums = ("read_min", "write_min")
    reason = (
        F.when(
            (F.least(*utilizations) <= 0) | (F.greatest(*utilizations) > 100),
            "utilization_out_of_range",
        )
        .when(F.least(*minimums) < 0, "negative_minimum")
        .when(F.col("lookback_days") < 1, "lookback_too_short")
    )
    filled = scenarios.withColumns(
        {column: F.coalesce(column, F.lit(value)) for column, value in defaults.items()}
    )
    return filled.withColumn("reason", reason)


def scenario_to_trial(scenario: Row, analysis: Analysis) -> Trial:
    policy = ScalingPolicy(
        scenario.read_utilization,
        scenario.write_utilization,
        scenario.read_min,
        scenario.write_min,
    )
    return Trial(policy, replace(analysis.lookback, days=scenario.lookback_days))


def select_cheapest_safe_scenario(sweep_results: DataFrame) -> DataFrame:
    """Select each resource's cheapest scenario that is safe over both sides combined, breaking ties by lowest ID."""
    measures = ("est_provisioned_cost", "short_minutes", "backtest_minutes")
    cost, shortfall_minutes, total_minutes = map(F.col, measures)
    min_safe_cost = F.min(F.when(F.col("safe"), cost)).over(
        Window.partitionBy("index_name")
    )
    candidate = F.struct(
        "scenario_id", cost, (shortfall_minutes / total_minutes).alias("short_share")
    )
    return (
        sweep_results.repartition("index_name")
        .groupBy("index_name", "scenario_id")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumn("safe", is_within_shortfall_limit(shortfall_minutes, total_minutes))
        .withColumn(
            "cheapest",
            F.col("safe") & nearly_equal(cost, min_safe_cost, COST_TOLERANCE),
        )
        .groupBy("index_name")
        .agg(
            F.count_if("safe").alias("safe_scenarios"),
            F.min(F.when(F.col("cheapest"), candidate)).alias("choice"),
        )
        .select("index_name", "safe_scenarios", "choice.*")
    )


def tune_utilization(
    timelines: DataFrame,
    policy: ScalingPolicy,
    rates: RateCard,
    lowest: int,
    highest: int,
) -> DataFrame:
    """Binary search between ``lowest`` and ``highest`` for a high but safe target utilization per resource.

    All iterations for a resource run in the task that already holds its timeline, so the search takes one pass.
    """
    if not 0 < lowest <= highest <= 100:
        raise ValueError(
            f"the bounds must satisfy 0 < lowest <= highest <= 100, got {lowest!r} and {highest!r}"
        )

    def search_target_utilization(timeline: Timeline) -> Iterator[tuple]:
        pairs = timeline.paired_by_position()
        demand = pairs.demand()

        @cache
        def simulate_capacity(target: int) -> np.ndarray:
            return simulate_autoscaling(
                demand, ScalingPolicy(target, target, policy.read_min, policy.write_min)
            )[0]

        low, high = lowest, highest
        while low < high:
            middle = (low + high + 1) // 2
            is_safe = is_within_shortfall_limit(
                np.count_nonzero(demand.rate > simulate_capacity(middle)),
                demand.rate.size,
            )
            low, high = (middle, high) if is_safe else (low, middle - 1)
        for block in aggregate_hourly_blocks(timeline, pairs, simulate_capacity(low)):
            yield low, *block

    hours = decode_hour_keys(
        flat_map_timelines(
            timelines,
            search_target_utilization,
            f"target_utilization bigint, {HOUR_COLUMNS}",
        )
    )
    return (
        price_hours(hours, rates)
        .groupBy("name", "target_utilization")
        .agg(
            is_within_shortfall_limit(
                F.sum("short_minutes"), F.sum("backtest_minutes")
            ).alias("is_safe"),
            F.sum("short_minutes").alias("short_minutes"),
            F.sum("est_provisioned_cost").alias("est_provisioned_cost"),
        )
    )


def unpivot_prices(price_plans: DataFrame) -> DataFrame:
    """Unpivot each plan's ``unit_hour`` and ``per_million`` prices into one row per ``side``."""
    return unpivot_sides(price_plans, "unit_hour", "per_million")


def reprice(
    priced_hours: DataFrame, price_plans: DataFrame, retune_threshold: float
) -> DataFrame:
    """Recompute recommendations for every price plan. Hours are aggregated first to limit join fan-out."""
    totals = (
        priced_hours.groupBy("name", "side")
        .agg(
            *cost_totals(),
            *(
                total(column).alias(column)
                for column in (
                    "est_provisioned_unit",
                    "provisioned_unit",
                    "ondemand_unit",
                )
            ),
        )
        .withColumn("standard_mode", recommended_mode(retune_threshold))
    )
    costs = {
        "est_provisioned_cost": F.col("est_provisioned_unit") * F.col("unit_hour"),
        "current_provisioned_cost": F.col("provisioned_unit") * F.col("unit_hour"),
        "ondemand_cost": F.col("ondemand_unit") * F.col("per_million") / MILLION,
    }
    return (
        broadcast_or_salted_join(
            totals, unpivot_prices(price_plans), on="side", spread_by="name"
        )
        .withColumns(costs)
        .withColumn("recommended_mode", recommended_mode(retune_threshold))
        .select(
            "plan_name",
            F.col("name").alias("index_name"),
            PROVISIONED.of_side(),
            *COSTS,
            "recommended_mode",
            (F.col("recommended_mode") != F.col("standard_mode")).alias(
                "advice_changed"
            ),
        )
    )
