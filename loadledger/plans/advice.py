"""Jobs that produce billing mode recommendations and their intermediate tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from loadledger.config import DEFAULTS, Analysis, Lookback, ScalingPolicy
from loadledger.operators.advice import (
    ADVICE_KEY,
    recommend_table_modes,
    plan_changes,
    recommend_modes,
    summarize,
)
from loadledger.operators.backtest import backtest_minutes
from loadledger.operators.discovery import get_eligible_series
from loadledger.operators.ledger import (
    attach_provisioned,
    aggregate_hourly_usage,
    build_ledger_report,
    price_hours,
)
from loadledger.operators.quality import compute_control_totals
from loadledger.operators.timeline import pack_timelines
from loadledger.operators.usage import unpivot_usage_by_metric
from loadledger.plans.fleet import Fleet
from loadledger.sources.csv_reports import read_report, write_report
from loadledger.sources.workspace import (
    checkpoint,
    resolve_output_dir,
    write_staging_table,
)
from loadledger.threads import run_concurrently

SETTINGS_REPORT = "table_info"
SUMMARY_REPORT = "recommendation_summary"

# For each report: the resource name column and the column summed as a control total.
CONTROL_COLUMNS = {
    "metrics": ("name", "unit"),
    "estimate": ("name", "estunit"),
    "cost_estimate": ("index_name", "ondemand_cost"),
    SETTINGS_REPORT: ("index_name", "target_utilization"),
    SUMMARY_REPORT: ("index_name", "recommended_cost"),
}

CHECKOUT_ANALYSIS = Analysis(
    table_name="prod-checkout-sessions",
    policy=ScalingPolicy(
        read_utilization=60, write_utilization=80, read_min=50, write_min=10
    ),
    lookback=Lookback(days=10),
)


def publish_advice(
    fleet: Fleet, output_dir: str, debug: bool = False
) -> dict[str, DataFrame]:
    """Run the full pipeline, write each report as a CSV directory under ``output_dir`` and return them by name.

    The settings and summary are always written. ``debug`` adds the usage, per-minute backtest and
    hourly ledger; each stage is then materialized once and feeds the next, so the reports are consistent.
    These three reports are compressed because as plain text they would be many times the size of the input.
    """
    analysis = fleet.analysis
    reports = {SETTINGS_REPORT: fleet.settings()}
    if debug:
        usage = write_staging_table(
            fleet.usage_by_resource().sortWithinPartitions("name", "ts")
        )
        estimates = write_staging_table(
            backtest_minutes(pack_timelines(usage), analysis.policy)
        )
        priced_hours = write_staging_table(
            price_hours(
                attach_provisioned(aggregate_hourly_usage(estimates), usage),
                analysis.rates,
            )
        )
        advice = recommend_modes(priced_hours, analysis.retune_threshold)
        reports["metrics"] = unpivot_usage_by_metric(usage)
        reports["estimate"] = estimates
        reports["cost_estimate"] = build_ledger_report(priced_hours, analysis.policy)
    else:
        advice = fleet.advice()

    def publish_summary() -> DataFrame:
        summary = checkpoint(
            summarize(advice, reports[SETTINGS_REPORT], analysis.policy)
        )
        write_report(summary.orderBy(*ADVICE_KEY), f"{output_dir}/{SUMMARY_REPORT}")
        return summary

    write_tasks = (
        partial(
            write_report, df, f"{output_dir}/{name}", compressed=name != SETTINGS_REPORT
        )
        for name, df in reports.items()
    )
    return {
        **reports,
        SUMMARY_REPORT: run_concurrently(fleet.spark, publish_summary, *write_tasks)[0],
    }


def recommendation_summary(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = DEFAULTS,
    output_dir: str | None = None,
    debug: bool = False,
) -> DataFrame:
    """Run the full pipeline and return the recommended billing mode and savings per resource and side.

    ``analysis`` holds the table name, utilization and minimum per side, lookback days and end time.
    The settings and summary are written as CSV, overwriting those from any previous run.
    """
    fleet = Fleet(spark, data_dir, analysis)
    return publish_advice(
        fleet, resolve_output_dir(spark, "advice", output_dir), debug
    )[SUMMARY_REPORT]


def single_table_advice(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = CHECKOUT_ANALYSIS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline for one table and its indexes, with custom scaling targets and lookback window."""
    if not analysis.table_name:
        raise ValueError("the analysis must name a table")
    return recommendation_summary(spark, data_dir, analysis, output_dir)


def debug_outputs_run(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline with debug reports and return control totals computed from the written files."""
    run_dir = resolve_output_dir(spark, "advice", output_dir)
    reports = publish_advice(Fleet(spark, data_dir, analysis), run_dir, debug=True)
    control_totals = [
        compute_control_totals(
            read_report(spark, f"{run_dir}/{name}", df.schema),
            name,
            *CONTROL_COLUMNS[name],
        )
        for name, df in reports.items()
    ]
    return reduce(DataFrame.unionByName, control_totals)


def settings_inventory(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the billing mode and autoscaling settings of every table and index, and write them as CSV."""
    settings = checkpoint(Fleet(spark, data_dir, analysis).settings())
    write_report(
        settings,
        f"{resolve_output_dir(spark, 'settings', output_dir)}/{SETTINGS_REPORT}",
    )
    return settings


def discover_series(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """List the series in the metric catalog that are eligible for analysis, with their resolution."""
    return get_eligible_series(Fleet(spark, data_dir, analysis).discovered())


def usage_history(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return consumed units per minute and provisioned capacity per hour for all discovered series."""
    return unpivot_usage_by_metric(Fleet(spark, data_dir, analysis).usage())


def capacity_backtest(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return recorded usage with the simulated autoscaling capacity for each minute."""
    return Fleet(spark, data_dir, analysis).estimates()


def hourly_cost_ledger(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return each resource's current provisioned, backtested and on-demand costs for every hour with usage."""
    return build_ledger_report(
        Fleet(spark, data_dir, analysis).priced_hours(), analysis.policy
    )


def mode_recommendation(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return period costs and the cheapest billing mode per resource and side, using metrics only."""
    return Fleet(spark, data_dir, analysis).advice()


def table_level_advice(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return one recommendation per table, since its reads, writes and indexes must share a billing mode."""
    fleet = Fleet(spark, data_dir, analysis)
    return recommend_table_modes(
        fleet.advice(), fleet.table("table_catalog"), analysis.retune_threshold
    )


def settings_change_plan(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """List the action and new settings per resource and side needed to apply the table-level recommendations."""
    fleet = Fleet(spark, data_dir, analysis)
    return plan_changes(
        fleet.timelines(), checkpoint(fleet.settings()), fleet.catalog(), analysis
    )
