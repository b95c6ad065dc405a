"""Jobs that recompute recommendations under alternative assumptions."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.config import DEFAULTS, Analysis
from loadledger.functions.metrics import CONSUMED
from loadledger.operators.advice import recommend_by_trial, with_recommendation
from loadledger.operators.backtest import backtest_hours
from loadledger.operators.ledger import cost_totals, price_hours
from loadledger.operators.whatif import (
    select_cheapest_safe_scenario,
    validate_scenarios,
    reprice,
    scenario_to_trial,
    tune_utilization,
)
from loadledger.plans.fleet import Fleet
from loadledger.sources.csv_reports import write_report
from loadledger.sources.workspace import resolve_output_dir

SCENARIOS_PER_PASS = 500


def sweep_scenarios(
    fleet: Fleet, validated_df: DataFrame, per_pass: int = SCENARIOS_PER_PASS
) -> DataFrame:
    """Compute recommendations for each valid scenario. Each pass sends up to ``per_pass`` scenarios to its tasks."""
    valid_scenarios = validated_df.filter(F.col("reason").isNull()).toLocalIterator()
    result_dfs = []
    for scenarios in list(batched(valid_scenarios, per_pass)) or [()]:
        trials = {
            scenario.scenario_id: scenario_to_trial(scenario, fleet.analysis)
            for scenario in scenarios
        }
        max_lookback_days = max(
            (trial.lookback.days for trial in trials.values()), default=1
        )
        timelines = fleet.over(
            replace(fleet.analysis.lookback, days=max_lookback_days)
        ).timelines()
        result_dfs.append(recommend_by_trial(timelines, trials, fleet.analysis))
    return reduce(DataFrame.unionByName, result_dfs).withColumnRenamed(
        "trial", "scenario_id"
    )


def run_policy_scenario_sweep(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest and price the fleet under every scenario in one run. Invalid scenarios are reported with a reason."""
    fleet = Fleet(spark, data_dir, analysis)
    validated_df = validate_scenarios(fleet.table("policy_scenarios"), analysis)
    rejected_df = validated_df.filter(F.col("reason").isNotNull())
    write_report(
        rejected_df,
        f"{resolve_output_dir(spark, 'sweep', output_dir)}/rejected_scenarios",
    )
    return sweep_scenarios(fleet, validated_df)


def find_cheapest_safe_policy(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Find each resource's cheapest proposed policy that is under-provisioned in at most 2 percent of minutes.

    Only scenarios with the same lookback as ``analysis`` are considered, since costs over different periods
    are not comparable.
    """
    fleet = Fleet(spark, data_dir, analysis)
    validated_df = validate_scenarios(fleet.table("policy_scenarios"), analysis)
    return select_cheapest_safe_scenario(
        sweep_scenarios(
            fleet, validated_df.filter(F.col("lookback_days") == analysis.lookback.days)
        )
    )


def tune_target_utilization(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = DEFAULTS,
    min_target: int = 20,
    max_target: int = 90,
) -> DataFrame:
    """For each resource, find a high target utilization at which capacity still covers 98 percent of minutes."""
    timelines = Fleet(spark, data_dir, analysis).timelines(CONSUMED.matches())
    return tune_utilization(
        timelines, analysis.policy, analysis.rates, min_target, max_target
    )


def compare_price_plans(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Reprice the fleet under every price plan and show where the recommendation changes."""
    fleet = Fleet(spark, data_dir, analysis)
    return reprice(
        fleet.priced_hours(), fleet.table("price_plans"), analysis.retune_threshold
    )


def gap_filled_advice(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Compute recommendations on clock-aligned, gap-filled series, so idle hours and unpaired sides are priced."""
    hourly_df = backtest_hours(
        Fleet(spark, data_dir, analysis).timelines(), analysis.policy, fill_gaps=True
    )
    grouped = price_hours(hourly_df, analysis.rates).groupBy("name", "side")
    return with_recommendation(
        grouped.agg(F.count("*").alias("span_hours"), *cost_totals()),
        analysis.retune_threshold,
    )
