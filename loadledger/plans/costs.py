"""Jobs that report fleet costs and potential savings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.config import DEFAULTS, Analysis, Lookback, RateCard
from loadledger.functions.metrics import CONSUMED
from loadledger.operators import spend
from loadledger.operators.approximate import estimate_fleet_cost
from loadledger.operators.catalog import (
    aggregate_bill_by_mode,
    compute_billed_hours,
    build_mode_periods,
    evaluate_mode_switches,
    compute_hourly_table_costs,
)
from loadledger.operators.settings import filter_table_catalog
from loadledger.operators.usage import filter_by_table, filter_valid_samples
from loadledger.plans.fleet import Fleet
from loadledger.sources.tables import read_samples, read_table


def fleet_savings_rollup(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Aggregate the fleet's current cost, recommended cost and savings by mode change and side, with all subtotals."""
    return spend.build_savings_cube(Fleet(spark, data_dir, analysis).summary())


def top_savings_opportunities(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS, count: int = 100
) -> DataFrame:
    """Return the tables with the largest potential savings from the recommendations."""
    return spend.get_top_savings(Fleet(spark, data_dir, analysis).summary(), count)


def cost_concentration(
    spark: SparkSession,
    data_dir: str,
    rates: RateCard = DEFAULTS.rates,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Rank all tables by the on-demand cost of their traffic to show how concentrated that cost is."""
    return spend.compute_cost_concentration(
        read_samples(spark, data_dir, table_name, lookback), rates
    )


def daily_cost_trend(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Compute each table's daily cost under all three cost models, with a trailing week and a week-over-week ratio."""
    return spend.compute_daily_cost_trend(
        Fleet(spark, data_dir, analysis).priced_hours()
    )


def idle_capacity_cost(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Price all provisioned hours, including idle ones, to flag underutilized capacity."""
    return spend.compute_idle_capacity_cost(
        Fleet(spark, data_dir, analysis).samples(), analysis.lookback, analysis.rates
    )


def index_write_amplification(
    spark: SparkSession,
    data_dir: str,
    rates: RateCard = DEFAULTS.rates,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Compare each index's traffic and cost with its base table's to find indexes that are written but never read."""
    return spend.compute_index_amplification(
        read_samples(spark, data_dir, table_name, lookback), rates
    )


def billing_mode_history(
    spark: SparkSession, data_dir: str, table_name: str | None = None
) -> DataFrame:
    """Derive each table's billing mode periods from the change log."""
    return build_mode_periods(
        filter_table_catalog(read_table(spark, data_dir, "catalog_changes"), table_name)
    )


def billed_cost_by_mode(
    spark: SparkSession,
    data_dir: str,
    rates: RateCard = DEFAULTS.rates,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Compute each table's bill using the mode in effect for each hour, rather than its current mode."""
    catalogs = (
        read_table(spark, data_dir, name)
        for name in ("catalog_changes", "table_catalog")
    )
    return aggregate_bill_by_mode(
        compute_billed_hours(
            read_samples(spark, data_dir, table_name, lookback), *catalogs, rates
        )
    )


def mode_switch_outcomes(
    spark: SparkSession,
    data_dir: str,
    rates: RateCard = DEFAULTS.rates,
    table_name: str | None = None,
) -> DataFrame:
    """Compute the realized savings or loss of each billing mode switch, to evaluate past recommendations."""
    hourly_costs = compute_hourly_table_costs(
        read_samples(spark, data_dir, table_name), rates
    )
    return evaluate_mode_switches(
        hourly_costs, billing_mode_history(spark, data_dir, table_name)
    )


def sampled_fleet_cost(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Estimate the fleet's retuned provisioned cost by backtesting a sample of its resources."""
    fleet = Fleet(spark, data_dir, analysis)
    points = filter_valid_samples(
        filter_by_table(fleet.points(), analysis.table_name),
        CONSUMED,
        lookback=analysis.lookback,
    )
    return estimate_fleet_cost(points, fleet.discovered().filter("consumed"), analysis)
