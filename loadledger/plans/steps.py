"""Intermediate steps of the advice pipeline, exposed as tables to trace how each value is derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.config import DEFAULTS, Analysis
from loadledger.functions import names
from loadledger.functions.clock import HOUR, days_covered, floor_time
from loadledger.functions.metrics import CONSUMED, PROVISIONED, per_second
from loadledger.functions.modes import COSTS
from loadledger.functions.pricing import (
    provisioned_cost,
    request_price,
    unit_hour_price,
)
from loadledger.operators import advice, discovery, ledger, series, settings, usage
from loadledger.operators.advice import ADVICE_KEY
from loadledger.operators.backtest_audit import audit_decreases
from loadledger.operators.responses import POINT_COLUMNS, flatten_responses
from loadledger.plans.advice import (
    CHECKOUT_ANALYSIS,
    SETTINGS_REPORT,
    SUMMARY_REPORT,
    publish_advice,
    settings_inventory,
)
from loadledger.plans.exports import unpack_exports
from loadledger.plans.fleet import Fleet
from loadledger.sources.csv_reports import read_report
from loadledger.sources.tables import read_table
from loadledger.sources.workspace import resolve_output_dir

_SERIES_MINUTE_KEY = ("name", "metric_name", "ts")
_MODE_COLUMNS = ("current_mode", "recommended_mode")


# Settings


def table_descriptions(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return each table's billing mode and index count as listed in the catalog."""
    return (
        Fleet(spark, data_dir, analysis)
        .catalog()
        .select(
            "table_name",
            "billing_mode_summary.billing_mode",
            F.size(settings.index_names()).cast("long").alias("indexes"),
        )
    )


def table_billing_modes(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the billing mode of each table."""
    return settings.get_table_modes(Fleet(spark, data_dir, analysis).catalog())


def catalog_resources(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return every table and index in the catalog with its billing mode."""
    return settings.explode_resources(Fleet(spark, data_dir, analysis).catalog())


def resource_lookup_keys(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Map each discovered resource to its autoscaling resource ID."""
    resources = Fleet(spark, data_dir, analysis).discovered()
    return resources.select("name", names.resource_id_from_name().alias("resource_id"))


def listed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scaling target with each of its policies and that policy's position in the list."""
    targets = read_table(spark, data_dir, "scaling_targets").distinct()
    policies = read_table(spark, data_dir, "scaling_policies").distinct()
    return (
        targets.join(policies, settings.TARGET_KEY, "left")
        .select(*targets.columns, F.posexplode_outer("policies"))
        .select(
            *targets.columns,
            F.col("pos").cast("long").alias("place"),
            "col.target_tracking.target_value",
        )
    )


def policies_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first policy of each target, which is the only one that takes effect."""
    return settings.get_first_policies(read_table(spark, data_dir, "scaling_policies"))


def targets_with_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scaling target with its effective policy and whether autoscaling is enabled."""
    fleet = Fleet(spark, data_dir)
    return settings.attach_policies(
        fleet.table("scaling_targets"), fleet.table("scaling_policies")
    )


def target_metrics(
    spark: SparkSession, data_dir: str, service: str = DEFAULTS.service
) -> DataFrame:
    """Map each scaling target to the metric it controls."""
    metric = names.metric_from_dimension(service).alias("metric_name")
    return (
        read_table(spark, data_dir, "scaling_targets")
        .select(*settings.TARGET_KEY, metric)
        .distinct()
    )


def resources_with_targets(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Join every table and index to its scaling targets."""
    return settings.attach_targets(
        catalog_resources(spark, data_dir, analysis),
        targets_with_policies(spark, data_dir),
    )


def settings_of_both_accounts(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Union the settings from the source tables and the JSON exports, tagged by origin."""
    export_kinds = ("table_catalog", "scaling_targets", "scaling_policies")
    exported = unpack_exports(
        spark,
        data_dir,
        resolve_output_dir(spark, "exports"),
        *export_kinds,
        analysis=analysis,
    ).settings()
    stored = Fleet(spark, data_dir, analysis).settings()
    return stored.withColumn("origin", F.lit("tables")).unionByName(
        exported.withColumn("origin", F.lit("exports"))
    )


# Series and usage


def listed_metrics(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULTS.namespace
) -> DataFrame:
    """Return the metric catalog entries in ``namespace``, with one row per dimension."""
    entries = discovery.filter_by_namespace(
        read_table(spark, data_dir, "metric_catalog"), namespace
    )
    return entries.select("metric_name", F.inline_outer("dimensions"))


def catalog_series(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULTS.namespace
) -> DataFrame:
    """Map each metric catalog entry to its resource."""
    return discovery.get_listed_series(
        read_table(spark, data_dir, "metric_catalog"), namespace
    )


def resource_tables(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Map each discovered resource to its base table."""
    return (
        Fleet(spark, data_dir, analysis)
        .discovered()
        .select(F.col("name").alias("index_name"), names.base_table())
    )


def response_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all polled responses into data points, without applying corrections from later fetches."""
    return flatten_responses(read_table(spark, data_dir, "metric_responses"))


def all_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid data points from both the pushed and polled sources."""
    return usage.filter_valid_samples(Fleet(spark, data_dir).points())


def points_of_table(
    spark: SparkSession, data_dir: str, table_name: str = CHECKOUT_ANALYSIS.table_name
) -> DataFrame:
    """Return the valid data points for one table and its indexes."""
    return usage.filter_by_table(all_points(spark, data_dir), table_name)


def points_in_lookback(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the valid data points within the lookback window."""
    points = usage.filter_by_table(Fleet(spark, data_dir).points(), analysis.table_name)
    return usage.filter_valid_samples(points, lookback=analysis.lookback)


def points_of_discovered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full usage history of the series discovered in the metric catalog."""
    fleet = Fleet(spark, data_dir)
    return usage.unpivot_usage_by_metric(
        usage.filter_discovered(usage.bucket_usage(fleet.points()), fleet.discovered())
    )


def minute_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumed units per resource and minute, with reads and writes in separate columns."""
    return usage.aggregate_wide_loads(Fleet(spark, data_dir).points())


def hourly_provisioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean provisioned capacity per resource, side (read or write) and hour."""
    return ledger.get_hourly_capacity(
        usage.bucket_usage(
            Fleet(spark, data_dir).points().filter(PROVISIONED.matches())
        )
    )


def hourly_metric_means(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the hourly mean of each series in the usage history."""
    history = usage.unpivot_usage_by_metric(
        Fleet(spark, data_dir, analysis).usage()
    ).withColumn("ts", floor_time("ts", HOUR))
    return (
        history.groupBy(*_SERIES_MINUTE_KEY)
        .agg(F.avg("unit").alias("unit"))
        .select(*POINT_COLUMNS)
    )


def analysed_resources(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the distinct resources that have usage history."""
    return (
        usage.unpivot_usage_by_metric(Fleet(spark, data_dir, analysis).usage())
        .select("name")
        .distinct()
    )


# Backtest


def consumed_sides(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the backtest input: per-minute read and write consumption, partitioned by resource."""
    minute_usage = (
        Fleet(spark, data_dir, analysis)
        .usage_by_resource(CONSUMED.matches())
        .drop(*usage.CAPACITY_COLUMNS)
    )
    return usage.unpivot_loads(minute_usage)


def minute_rates(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return per-minute consumption with its rate in units per second."""
    return consumed_sides(spark, data_dir, analysis).withColumn(
        "unitps", per_second(F.col("units"))
    )


def ordered_minutes(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return per-minute consumption with each series in a single partition, sorted by timestamp."""
    return consumed_sides(spark, data_dir, analysis).sortWithinPartitions(
        "name", "side", "ts"
    )


def minute_positions(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return per-minute consumption with each row's position in its series."""
    return series.with_position(consumed_sides(spark, data_dir, analysis))


def paired_minutes(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Pair each resource's i-th read minute with its i-th write minute, dropping unmatched rows."""
    minute_usage = consumed_sides(spark, data_dir, analysis)
    return series.align_by_position(minute_usage).filter("paired").drop("paired")


def minutes_kept_by_pairing(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Unpivot the paired minutes to long format, preserving each side's timestamp."""
    return usage.unpivot_sides(paired_minutes(spark, data_dir, analysis), "ts", "units")


def recent_load_ranges(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the minimum and maximum rate over the previous two minutes, which drive scale-up decisions."""
    window_stats = series.with_trailing_windows(
        consumed_sides(spark, data_dir, analysis)
    )
    return window_stats.select(*_SERIES_MINUTE_KEY, "min_prev2", "max_prev2")


def trailing_peaks(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the peak rate over the previous 15 minutes, which drives scale-down decisions."""
    return series.with_trailing_windows(
        consumed_sides(spark, data_dir, analysis)
    ).select(*_SERIES_MINUTE_KEY, "peak_prev15")


def recent_decreases(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Flag the backtested minutes in which a recent scale-down blocks another."""
    audit = audit_decreases(Fleet(spark, data_dir, analysis).estimates())
    return audit.select(*_SERIES_MINUTE_KEY, "recent_fall_15", "recent_fall_60")


# Costs


def backtested_hours(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return consumed units and mean backtested capacity per resource, side and hour."""
    return ledger.aggregate_hourly_usage(Fleet(spark, data_dir, analysis).estimates())


def hours_with_rates(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Add each side's scaling policy and prices to the hourly backtest results."""
    policy, rates = analysis.policy, analysis.rates
    return backtested_hours(spark, data_dir, analysis).withColumns(
        {
            "metric_name": PROVISIONED.of_side(),
            **ledger.policy_columns(policy),
            "unit_hour_price": unit_hour_price(rates),
            "request_price": request_price(rates),
        }
    )


def hours_with_capacity(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the hourly backtest results with the actual provisioned capacity."""
    hourly_costs = Fleet(spark, data_dir, analysis).priced_hours()
    return hourly_costs.select(
        "name",
        "side",
        "ts",
        "ondemand_unit",
        "est_provisioned_unit",
        "provisioned_unit",
    )


def hourly_usage_costs(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the backtested provisioned cost and the on-demand cost of each hour."""
    hourly_costs = Fleet(spark, data_dir, analysis).priced_hours()
    return hourly_costs.select(
        "name", "side", "ts", "est_provisioned_cost", "ondemand_cost"
    )


def hourly_capacity_costs(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the hourly cost of the actual provisioned capacity, whether or not it was used."""
    hourly_capacity = ledger.get_hourly_capacity(
        Fleet(spark, data_dir, analysis).usage(PROVISIONED.matches())
    )
    return hourly_capacity.withColumn(
        "current_provisioned_cost",
        provisioned_cost(F.col("provisioned_unit"), analysis.rates),
    )


def hourly_current_costs(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return each hour's billed cost with the provisioned and on-demand costs it is selected from."""
    hourly_ledger = ledger.build_ledger_report(
        Fleet(spark, data_dir, analysis).priced_hours(), analysis.policy
    )
    return hourly_ledger.select(
        *ADVICE_KEY, "ts", "current_provisioned_cost", "ondemand_cost", "current_cost"
    )


def period_costs(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Sum the backtested, actual provisioned and on-demand costs per resource and side over the lookback window."""
    return advice.period_totals(Fleet(spark, data_dir, analysis).priced_hours())


def covered_periods(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the first and last active hour per resource and side, and the number of days they span."""
    hourly_costs = Fleet(spark, data_dir, analysis).priced_hours()
    time_ranges = hourly_costs.groupBy("name", "side").agg(
        F.min("ts").alias("first_hour"), F.max("ts").alias("last_hour")
    )
    return time_ranges.withColumn(
        "number_of_days", days_covered("first_hour", "last_hour")
    )


# Recommendations


def chosen_modes(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the recommended billing mode with the three costs it is based on."""
    return (
        Fleet(spark, data_dir, analysis)
        .advice()
        .select(*ADVICE_KEY, *COSTS, "recommended_mode")
    )


def advice_with_settings(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Join the advice to each resource's current billing mode and autoscaling settings."""
    fleet = Fleet(spark, data_dir, analysis)
    return advice.attach_settings(fleet.advice(), fleet.settings())


def current_modes(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the current billing mode of each resource in the advice."""
    return (
        advice_with_settings(spark, data_dir, analysis)
        .select("index_name", "current_mode")
        .distinct()
    )


def autoscaling_flags(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return whether each resource and side in the advice is autoscaled (not applicable in on-demand mode)."""
    return advice_with_settings(spark, data_dir, analysis).select(
        *ADVICE_KEY, "current_mode", "autoscaling_enabled"
    )


def unpublished_summary(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the summary as a lazy DataFrame, without writing any output."""
    return Fleet(spark, data_dir, analysis).summary()


def optimization_statuses(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return whether each resource and side already uses the recommended billing mode."""
    return unpublished_summary(spark, data_dir, analysis).select(
        *ADVICE_KEY, *_MODE_COLUMNS, "status"
    )


def current_costs(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the period's cost under the current billing mode."""
    return unpublished_summary(spark, data_dir, analysis).select(
        *ADVICE_KEY, *COSTS, "current_mode", "current_cost"
    )


def recommended_costs(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the period's cost under the recommended billing mode."""
    return unpublished_summary(spark, data_dir, analysis).select(
        *ADVICE_KEY, *COSTS, *_MODE_COLUMNS, "recommended_cost"
    )


def relative_savings(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Return the savings from the recommended billing mode, relative to the current cost."""
    summary = unpublished_summary(spark, data_dir, analysis)
    return summary.select(
        *ADVICE_KEY, *_MODE_COLUMNS, "current_cost", "recommended_cost", "savings_pct"
    )


# Published reports, read back from CSV


def _publish_and_read_report(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis,
    report_name: str,
    debug: bool = False,
) -> DataFrame:
    base_dir = resolve_output_dir(spark, "advice")
    report_df = publish_advice(Fleet(spark, data_dir, analysis), base_dir, debug)[
        report_name
    ]
    return read_report(spark, f"{base_dir}/{report_name}", report_df.schema)


def published_settings(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Write the settings report as CSV and read it back."""
    base_dir = resolve_output_dir(spark, "settings")
    report_df = settings_inventory(spark, data_dir, analysis, output_dir=base_dir)
    return read_report(spark, f"{base_dir}/{SETTINGS_REPORT}", report_df.schema)


def published_summary(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Write the summary report as CSV and read it back."""
    return _publish_and_read_report(spark, data_dir, analysis, SUMMARY_REPORT)


def published_ledger(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Write the hourly ledger along with the other debug reports and read it back."""
    return _publish_and_read_report(
        spark, data_dir, analysis, "cost_estimate", debug=True
    )
