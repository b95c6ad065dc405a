"""Billing advice for the next month, based on Monte Carlo simulation of minute-level traffic.

A simulated month is a sequence of resampled observed days, each scaled to the load that ``daily_load``
projects for that date. Whole days are sampled jointly for a table and its indexes, which preserves the
shape and timing of bursts.

Backtesting every simulated month would reprocess the same days many times. Instead, each resource's
timeline is backtested once per load scale, and a month's cost is interpolated from the daily costs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.config import Analysis
from loadledger.functions import modes
from loadledger.functions.metrics import PROVISIONED, SIDES, side_of_metric
from loadledger.functions.modes import COSTS
from loadledger.functions.names import base_table
from loadledger.functions.numbers import array_sum
from loadledger.functions.pricing import ondemand_cost, provisioned_cost
from loadledger.models.daily_load import sample_future_days
from loadledger.operators.advice import with_recommendation
from loadledger.operators.scaling_rule import Demand, simulate_autoscaling
from loadledger.operators.settings import AUTOSCALED
from loadledger.operators.timeline import Timeline, flat_map_timelines

# Costs are interpolated between these daily load scale factors and extrapolated linearly beyond them.
LOAD_SCALES = (0.0, 0.25, 1.0, 4.0, 64.0)
_OBSERVED_SCALE_INDEX = LOAD_SCALES.index(1.0)


def _daily_resource_usage(timelines: DataFrame, analysis: Analysis) -> DataFrame:
    """Return consumed units and backtested and actual unit-hours per resource, side, day and load ``scale``."""
    span = analysis.lookback.whole_hours
    days = analysis.lookback.days
    policy = analysis.policy

    def simulate_unit_hours(scale: float, demand: Demand) -> np.ndarray:
        if not scale or not demand.rate.any():
            return np.outer([policy.read_min, policy.write_min], np.full(days, 24.0))
        # Everything but the minimum is proportional to load, so divide the minimum by the scale and rescale the result.
        scaled_policy = replace(
            policy, read_min=policy.read_min / scale, write_min=policy.write_min / scale
        )
        return (
            simulate_autoscaling(demand, scaled_policy)[0]
            .reshape(2, days, -1)
            .mean(axis=2)
            * 24
            * scale
        )

    def backtest(timeline: Timeline) -> tuple[np.ndarray, np.ndarray]:
        """Return consumed units and backtested unit-hours, indexed by side, load scale and day."""
        pairs = timeline.paired_by_clock(span)
        demand = pairs.demand()
        daily_units = pairs.units.reshape(2, days, -1).sum(axis=2)
        units = np.stack([daily_units * scale for scale in LOAD_SCALES], axis=1)
        return units, np.stack(
            [simulate_unit_hours(scale, demand) for scale in LOAD_SCALES], axis=1
        )

    idle_usage = backtest(
        Timeline(np.empty(0, np.int64), np.empty((2, 0)), np.empty((2, 0)))
    )
    day = np.tile(np.arange(days), len(LOAD_SCALES))
    scale = np.repeat(LOAD_SCALES, days)

    def compute_usage(
        timeline: Timeline, autoscaled_sides: list[str] | None
    ) -> Iterator[tuple]:
        units, unit_hours = (
            backtest(timeline) if (timeline.units > 0).any() else idle_usage
        )
        for side, label in enumerate(SIDES):
            capacity = timeline.capacity_throughout(side, span)
            observed = (
                unit_hours[side, _OBSERVED_SCALE_INDEX, day],
                capacity.reshape(days, -1).sum(axis=1)[day],
                capacity[-1] * 24,
            )
            autoscaled = label in (autoscaled_sides or ())
            yield label, day, scale, units[side].ravel(), unit_hours[
                side
            ].ravel(), *observed, autoscaled

    schema = (
        "side string, day int, scale double, units double, backtested double, "
        "backtested_unscaled double, held double, last_held double, autoscaled boolean"
    )
    return flat_map_timelines(timelines, compute_usage, schema)


def _daily_table_costs(
    timelines: DataFrame, settings: DataFrame, analysis: Analysis
) -> DataFrame:
    """Return each table's ``costs``: a flat array of the three costs, ordered by day and then by load scale."""
    is_autoscaled = (F.col("autoscaling_enabled") == AUTOSCALED) & PROVISIONED.matches()
    # Join the settings while each resource is still one row, before it is expanded by day and scale.
    autoscaling_settings = (
        settings.select(
            F.col("index_name").alias("name"),
            side_of_metric(),
            is_autoscaled.alias("autoscaled"),
        )
        .groupBy("name")
        .agg(
            F.collect_set(F.when(F.col("autoscaled"), F.col("side"))).alias(
                "autoscaled_sides"
            )
        )
    )
    # Autoscaled capacity scales in proportion to the backtest; fixed capacity stays at its last observed value.
    scaled_unit_hours = F.col("held") * F.try_divide(
        "backtested", "backtested_unscaled"
    )
    current_unit_hours = F.coalesce(
        F.when(F.col("autoscaled"), scaled_unit_hours), "last_held", "backtested"
    )
    costs = (
        provisioned_cost(F.col("backtested"), analysis.rates),
        provisioned_cost(current_unit_hours, analysis.rates),
        ondemand_cost(F.col("units"), analysis.rates),
    )
    return (
        _daily_resource_usage(
            timelines.join(autoscaling_settings, "name", "full"), analysis
        )
        .groupBy(base_table(), "day", "scale")
        .agg(F.array(*map(F.sum, costs)).alias("costs"))
        .groupBy("base_table_name")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("day", "scale", "costs")))["costs"]
            ).alias("costs")
        )
    )


def draw_months(
    costs: np.ndarray,
    first_weekday: int,
    horizon_days: int,
    months: int,
    random: np.random.Generator,
) -> np.ndarray:
    """Return the three costs of each simulated month, given ``costs`` by observed day, load scale and cost type."""
    load = costs[:, _OBSERVED_SCALE_INDEX, COSTS.index("ondemand_cost")]
    days, factors = sample_future_days(
        load, first_weekday, horizon_days, months, random
    )
    scales = np.array(LOAD_SCALES)
    lower_index = np.searchsorted(scales[1:-1], factors.T)
    weight = (factors.T - scales[lower_index]) / np.diff(scales)[lower_index]
    by_type = costs.reshape(-1, len(COSTS)).T
    indices = days.T * len(scales) + lower_index
    return (
        (1 - weight) * by_type.take(indices, axis=1)
        + weight * by_type.take(indices + 1, axis=1)
    ).sum(axis=1)


def _is_advice_correct() -> Column:
    """Return whether a recommended change saves money or, if there is none, the other mode is no cheaper."""
    is_provisioned = F.col("current_mode") == modes.PROVISIONED_MODE
    other_mode_cost = F.when(is_provisioned, F.col("ondemand_cost")).otherwise(
        F.col("est_provisioned_cost")
    )
    has_saving = modes.current_cost() > modes.recommended_cost()
    return F.when(
        modes.optimization_status() == modes.OPTIMIZED,
        modes.current_cost() <= other_mode_cost,
    ).otherwise(has_saving)


def forecast_advice(
    timelines: DataFrame,
    settings: DataFrame,
    analysis: Analysis,
    horizon_days: int,
    months: int,
) -> DataFrame:
    """Return each table's expected costs over the horizon, recommended mode, expected saving and confidence.

    ``confidence`` is the fraction of simulated months in which the recommended change saves money. If no
    change is recommended, it is the fraction in which the other mode would not have been cheaper.
    """
    lookback = analysis.lookback
    simulate = partial(
        draw_months,
        first_weekday=lookback.first_date.weekday(),
        horizon_days=horizon_days,
        months=months,
    )

    @F.pandas_udf(", ".join(f"{cost} array<double>" for cost in COSTS))
    def simulate_monthly_costs(names: pd.Series, costs: pd.Series) -> pd.DataFrame:
        rngs = (np.random.default_rng(zlib.crc32(name.encode())) for name in names)
        costs_by_table = np.stack(costs).reshape(
            len(names), lookback.days, len(LOAD_SCALES), len(COSTS)
        )
        simulated = [
            list(simulate(table_costs, random=rng))
            for table_costs, rng in zip(costs_by_table, rngs)
        ]
        return pd.DataFrame(simulated, columns=list(COSTS))

    table_modes = settings.groupBy("base_table_name").agg(
        F.max("throughput_mode").alias("throughput_mode")
    )
    is_provisioned = F.col("current_mode") == modes.PROVISIONED_MODE
    expected = {cost: array_sum(f"months.{cost}") / months for cost in COSTS}
    expected["current_provisioned_cost"] = F.when(
        is_provisioned, expected["current_provisioned_cost"]
    ).otherwise(0.0)
    tables = (
        _daily_table_costs(timelines, settings, analysis)
        .join(table_modes, "base_table_name", "left")
        .withColumn("current_mode", modes.mode_or_ondemand("throughput_mode"))
        .withColumn("months", simulate_monthly_costs("base_table_name", "costs"))
        .withColumns(expected)
    )
    advice_cols = ["base_table_name", "current_mode", "recommended_mode"]
    outcomes = with_recommendation(tables, analysis.retune_threshold).select(
        *advice_cols,
        F.inline(F.arrays_zip(*(f"months.{cost}" for cost in COSTS))).alias(*COSTS),
    )

    saving = modes.current_cost() - modes.recommended_cost()
    return outcomes.groupBy(*advice_cols).agg(
        F.avg("est_provisioned_cost").alias("est_provisioned_cost"),
        F.avg("ondemand_cost").alias("ondemand_cost"),
        F.avg(modes.current_cost()).alias("current_cost"),
        F.avg(modes.recommended_cost()).alias("recommended_cost"),
        F.avg(saving).alias("expected_saving"),
        F.stddev(saving).alias("saving_stddev"),
        F.avg(_is_advice_correct().cast("double")).alias("confidence"),
    )


def with_outcomes(
    advice: DataFrame, timelines: DataFrame, settings: DataFrame, analysis: Analysis
) -> DataFrame:
    """Compare ``forecast_advice`` output with actual costs. The lookback of ``analysis`` is the forecast period."""

    def sum_actual_cost(cost_index: int) -> Column:
        offset = _OBSERVED_SCALE_INDEX * len(COSTS) + cost_index
        stride = len(LOAD_SCALES) * len(COSTS)
        return array_sum(
            F.filter("costs", lambda _, position: position % stride == offset)
        )

    actual = _daily_table_costs(timelines, settings, analysis).select(
        "base_table_name",
        *(
            sum_actual_cost(cost_index).alias(cost)
            for cost_index, cost in enumerate(COSTS)
        ),
    )
    forecast = advice.withColumnRenamed(
        "ondemand_cost", "expected_ondemand_cost"
    ).select(
        "base_table_name",
        "current_mode",
        "recommended_mode",
        "confidence",
        "expected_ondemand_cost",
        "expected_saving",
    )
    return forecast.join(actual, "base_table_name").select(
        *forecast.columns,
        F.col("ondemand_cost").alias("actual_ondemand_cost"),
        (modes.current_cost() - modes.recommended_cost()).alias("actual_saving"),
        _is_advice_correct().alias("paid_off"),
    )
