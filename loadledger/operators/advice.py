"""Recommend billing modes and estimate savings from hourly costs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.config import Analysis, Lookback, ScalingPolicy
from loadledger.functions import modes
from loadledger.functions.clock import HOUR, days_covered, utc_date
from loadledger.functions.metrics import PROVISIONED, select_by_side, side_of_metric
from loadledger.functions.modes import COSTS, PROVISIONED_MODE
from loadledger.functions.names import base_table
from loadledger.operators.backtest import (
    HOUR_COLUMNS,
    Trial,
    backtest_trials,
    aggregate_hourly_blocks,
    decode_hour_keys,
)
from loadledger.operators.joins import join_totals
from loadledger.operators.ledger import cost_totals, price_hours
from loadledger.operators.scaling_rule import simulate_autoscaling
from loadledger.operators.settings import AUTOSCALED, NOT_AUTOSCALED, get_table_modes
from loadledger.operators.timeline import Timeline, flat_map_timelines
from loadledger.sources.workspace import checkpoint

ADVICE_KEY = ["index_name", "metric_name"]


def with_report_keys(df: DataFrame) -> DataFrame:
    """Replace ``name`` and ``side`` with the key columns used in recommendation reports."""
    value_columns = [column for column in df.columns if column not in ("name", "side")]
    return df.select(
        F.col("name").alias("index_name"),
        base_table(),
        PROVISIONED.of_side(),
        *value_columns,
    )


def period_totals(priced_hours: DataFrame) -> DataFrame:
    """Return the three cost totals and the ``number_of_days`` they cover, per resource and side."""
    num_days = days_covered(F.min("ts"), F.max("ts")).alias("number_of_days")
    return with_report_keys(
        priced_hours.groupBy("name", "side").agg(*cost_totals(), num_days)
    )


def with_recommendation(totals: DataFrame, retune_threshold: float) -> DataFrame:
    return totals.withColumn(
        "recommended_mode", modes.recommended_mode(retune_threshold)
    )


def recommend_modes(priced_hours: DataFrame, retune_threshold: float) -> DataFrame:
    """Return the costs and cheapest mode for each resource and side, based only on metrics."""
    return with_recommendation(period_totals(priced_hours), retune_threshold).select(
        "index_name",
        "base_table_name",
        "metric_name",
        *COSTS,
        "recommended_mode",
        "number_of_days",
    )


def attach_settings(advice: DataFrame, settings: DataFrame) -> DataFrame:
    """Add each resource's ``current_mode`` and the autoscaling settings for the row's side.

    Settings are first aggregated to one row per resource, so the join cannot duplicate rows.
    """
    scaling = F.struct(
        "min_capacity", "target_utilization", "max_capacity", "autoscaling_enabled"
    )
    resource_settings = settings.groupBy("index_name").agg(
        F.when(
            F.bool_or(F.col("throughput_mode") == PROVISIONED_MODE), PROVISIONED_MODE
        ).alias("known_mode"),
        F.max(F.when(F.col("metric_name") == PROVISIONED.read, scaling)).alias("read"),
        F.max(F.when(F.col("metric_name") == PROVISIONED.write, scaling)).alias(
            "write"
        ),
    )
    side_settings = F.when(
        F.col("metric_name") == PROVISIONED.read, F.col("read")
    ).otherwise(F.col("write"))
    autoscaling_default = F.when(
        F.col("known_mode") == PROVISIONED_MODE, NOT_AUTOSCALED
    )
    return advice.join(resource_settings, "index_name", "left").select(
        *advice.columns,
        modes.mode_or_ondemand("known_mode").alias("current_mode"),
        side_settings.min_capacity.alias("current_min_capacity"),
        side_settings.max_capacity.alias("current_max_capacity"),
        side_settings.target_utilization.alias("current_target_utilization"),
        F.coalesce(side_settings.autoscaling_enabled, autoscaling_default).alias(
            "autoscaling_enabled"
        ),
    )


def summarize(
    advice: DataFrame, settings: DataFrame, policy: ScalingPolicy
) -> DataFrame:
    """Compare recommendations with current settings, reporting status, savings and the simulated policy."""
    return (
        attach_settings(advice, settings)
        .select("*", side_of_metric())
        .select(
            "index_name",
            "base_table_name",
            "metric_name",
            *COSTS,
            "recommended_mode",
            "current_mode",
            modes.optimization_status().alias("status"),
            modes.savings_fraction().alias("savings_pct"),
            modes.current_cost().alias("current_cost"),
            modes.recommended_cost().alias("recommended_cost"),
            "number_of_days",
            "current_min_capacity",
            select_by_side(float(policy.read_min), float(policy.write_min)).alias(
                "simulated_min_capacity"
            ),
            "current_target_utilization",
            select_by_side(
                float(policy.read_utilization), float(policy.write_utilization)
            ).alias("simulated_target_utilization"),
            "autoscaling_enabled",
        )
    )


def recommend_table_modes(
    advice: DataFrame, table_catalog: DataFrame, retune_threshold: float
) -> DataFrame:
    """Recommend one mode per table from the total cost of its sides and indexes, which share a billing mode."""
    candidate_modes = (modes.ONDEMAND_MODE, PROVISIONED_MODE, modes.RETUNE_MODE)
    mode_counts = F.map_from_arrays(
        F.lit(list(candidate_modes)),
        F.array(*(F.count_if(F.col("recommended_mode") == m) for m in candidate_modes)),
    )
    totals = advice.groupBy("base_table_name").agg(
        F.count("*").alias("row_count"), *cost_totals(), mode_counts.alias("votes")
    )
    return (
        with_recommendation(totals, retune_threshold)
        .join(get_table_modes(table_catalog), "base_table_name", "left")
        .withColumn("current_mode", modes.mode_or_ondemand("throughput_mode"))
        .select(
            "base_table_name",
            "row_count",
            *COSTS,
            "recommended_mode",
            (F.col("row_count") - F.col("votes")[F.col("recommended_mode")]).alias(
                "dissenting_rows"
            ),
            "current_mode",
            modes.current_cost().alias("current_cost"),
            modes.recommended_cost().alias("recommended_cost"),
        )
    )


def _backtest_all_resources(
    timelines: DataFrame, settings: DataFrame, analysis: Analysis
) -> DataFrame:
    """Return hourly backtest results, including listed or active resources that have no read/write pairs.

    Unpaired resources still need capacity. They are backtested with gaps filled and assigned the minimum
    capacity for the remaining hours of the lookback window.
    """
    policy = analysis.policy
    lookback = analysis.lookback

    def process_timeline(timeline: Timeline, listed: bool | None) -> Iterator[tuple]:
        pairs = timeline.paired_by_position()
        if not pairs.length and (
            listed or not np.isnan([timeline.units, timeline.capacity]).all()
        ):
            pairs = timeline.paired_by_clock()
            hours = np.arange(
                lookback.start_second // HOUR * HOUR, lookback.end_second, HOUR
            )
            idle = np.setdiff1d(hours, pairs.seconds[0, ::60])
            for side, min_capacity in enumerate(
                (float(policy.read_min), float(policy.write_min))
            ):
                zeros = np.zeros(len(idle), np.int64)
                minima = np.full(len(idle), min_capacity)
                yield side, idle, zeros, zeros, zeros.astype(
                    float
                ), minima, minima, timeline.capacity_at(side, idle)
        yield from aggregate_hourly_blocks(
            timeline, pairs, simulate_autoscaling(pairs.demand(), policy)[0]
        )

    listed = settings.select(
        F.col("index_name").alias("name"), F.lit(True).alias("listed")
    ).distinct()
    return decode_hour_keys(
        flat_map_timelines(
            timelines.join(listed, "name", "full"), process_timeline, HOUR_COLUMNS
        )
    )


def plan_changes(
    timelines: DataFrame, settings: DataFrame, catalog: DataFrame, analysis: Analysis
) -> DataFrame:
    """Return new read and write settings for every resource in tables where a change would reduce cost.

    Savings account for the capacity of idle, read-only and write-only indexes. The new maximum is the
    peak simulated capacity, since a lower limit would invalidate the backtest.
    """
    priced_hours = price_hours(
        _backtest_all_resources(timelines, settings, analysis), analysis.rates
    )
    peak_capacity = F.ceil(F.max("est_peak_unit")).alias("peak")
    totals = with_report_keys(
        priced_hours.groupBy("name", "side").agg(*cost_totals(), peak_capacity)
    )
    advice = checkpoint(with_recommendation(totals, analysis.retune_threshold))
    table_advice = recommend_table_modes(
        advice, catalog, analysis.retune_threshold
    ).select(
        "base_table_name",
        F.col("current_mode").alias("table_mode"),
        (F.col("recommended_mode") != modes.ONDEMAND_MODE).alias("needs_capacity"),
        (F.col("current_cost") - F.col("recommended_cost")).alias("table_saving"),
    )
    policy = analysis.policy
    needs_capacity = F.col("needs_capacity")
    action = (
        F.when(~needs_capacity, "switch_to_ondemand")
        .when(F.col("table_mode") == modes.ONDEMAND_MODE, "switch_to_provisioned")
        .when(F.col("autoscaling_enabled") == AUTOSCALED, "retune_autoscaling")
        .otherwise("enable_autoscaling")
    )
    new_settings = {
        "new_min_capacity": F.ceil(select_by_side(policy.read_min, policy.write_min)),
        "new_max_capacity": F.col("peak"),
        "new_target_utilization": select_by_side(
            policy.read_utilization, policy.write_utilization
        ).cast("double"),
    }
    changes = join_totals(
        advice, table_advice.filter(F.col("table_saving") > 0), "base_table_name"
    )
    return attach_settings(changes.select("*", side_of_metric()), settings).select(
        *ADVICE_KEY,
        "base_table_name",
        action.alias("action"),
        "current_min_capacity",
        "current_max_capacity",
        "current_target_utilization",
        *(
            F.when(needs_capacity, value).alias(column)
            for column, value in new_settings.items()
        ),
        "table_saving",
    )


def recommend_by_trial(
    timelines: DataFrame, trials: Mapping[int, Trial], analysis: Analysis
) -> DataFrame:
    """Return costs, recommended mode and under-provisioned minutes per ``trial``, resource and side."""
    totals = (
        price_hours(backtest_trials(timelines, trials), analysis.rates)
        .groupBy("trial", "name", "side")
        .agg(
            *cost_totals(),
            *(
                F.sum(column).alias(column)
                for column in ("backtest_minutes", "short_minutes")
            ),
        )
    )
    return with_recommendation(
        with_report_keys(totals), analysis.retune_threshold
    ).select(
        "trial",
        *ADVICE_KEY,
        *COSTS,
        "recommended_mode",
        "backtest_minutes",
        "short_minutes",
    )


def recommend_by_run_date(
    timelines: DataFrame, run_dates: Iterable[date], analysis: Analysis
) -> DataFrame:
    """Compute recommendations as of the start of each ``run_date``."""
    windows = (
        Lookback.until(run_date, analysis.lookback.days) for run_date in run_dates
    )
    trials = {window.end_second: Trial(analysis.policy, window) for window in windows}
    runs = recommend_by_trial(timelines, trials, analysis).withColumn(
        "run_end", F.timestamp_seconds("trial")
    )
    return runs.select(
        utc_date("run_end").alias("run_date"), *ADVICE_KEY, *COSTS, "recommended_mode"
    )


def with_recommendation_changes(history: DataFrame) -> DataFrame:
    """Add the mode recommended exactly one day earlier and a ``flipped`` flag for whether it changed."""
    run_window = Window.partitionBy(*ADVICE_KEY).orderBy("run_date")
    is_consecutive = F.lag("run_date").over(run_window) == F.date_sub("run_date", 1)
    previous_mode = F.when(is_consecutive, F.lag("recommended_mode").over(run_window))
    mode_changed = F.coalesce(
        F.col("previous_mode") != F.col("recommended_mode"), F.lit(False)
    )
    return history.withColumn("previous_mode", previous_mode).withColumn(
        "flipped", mode_changed
    )
