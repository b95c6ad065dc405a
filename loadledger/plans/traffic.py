"""Jobs that profile the fleet's traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.config import DEFAULTS, Analysis, Lookback
from loadledger.operators import approximate, correlation, profiles, trends
from loadledger.operators.series import with_trailing_windows
from loadledger.operators.usage import aggregate_series_minutes
from loadledger.plans.fleet import Fleet
from loadledger.sources.stored import overwrite_table
from loadledger.sources.tables import read_samples
from loadledger.sources.workspace import resolve_output_dir


def trailing_load_windows(
    spark: SparkSession,
    data_dir: str,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Compute the recent load range and trailing peak that drive scaling decisions, per series and minute."""
    return with_trailing_windows(
        aggregate_series_minutes(read_samples(spark, data_dir, table_name, lookback))
    )


def load_percentiles(
    spark: SparkSession,
    data_dir: str,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Compute exact percentiles of each series' per-second rate to measure its burstiness."""
    return profiles.compute_rate_percentiles(
        read_samples(spark, data_dir, table_name, lookback)
    )


def weekly_load_profile(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = DEFAULTS.lookback,
    table_name: str | None = None,
) -> DataFrame:
    """Aggregate each table's traffic by weekday and hour to show whether its load is predictable."""
    return profiles.build_weekly_profile(
        read_samples(spark, data_dir, table_name), lookback
    )


def load_anomaly_hours(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 5,
    min_peers: int = 7,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Detect hours whose load is an outlier for that time of day, since they can skew the advice."""
    return profiles.detect_anomalous_hours(
        read_samples(spark, data_dir, table_name, lookback), threshold, min_peers
    )


def fleet_peak_contributors(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Find the fleet's peak minute of each day and its top contributing resources."""
    return profiles.find_peak_contributors(
        read_samples(spark, data_dir, table_name, lookback), count
    )


def usage_growth_trend(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = DEFAULTS,
    horizon_days: int = 30,
) -> DataFrame:
    """Fit a linear trend to each series' daily usage and project its on-demand cost."""
    samples = Fleet(spark, data_dir, analysis).samples()
    return trends.fit_growth_trend(
        samples, analysis.lookback, analysis.rates, horizon_days
    )


def load_level_shifts(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = DEFAULTS.lookback,
    min_days: int = 3,
    min_ratio: float = 2,
    table_name: str | None = None,
) -> DataFrame:
    """Segment each table's load history at sustained level shifts, which make the lookback window unrepresentative."""
    return trends.segment_by_level_shifts(
        read_samples(spark, data_dir, table_name), lookback, min_days, min_ratio
    )


def correlated_load_groups(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = DEFAULTS.lookback,
    threshold: float = 0.8,
    table_name: str | None = None,
) -> DataFrame:
    """Group tables with correlated traffic so that their capacity can be planned together."""
    return correlation.find_correlated_groups(
        read_samples(spark, data_dir, table_name), lookback, threshold
    )


def approx_load_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Estimate each series' rate percentiles from stored daily digests, which can be merged over any date range."""
    digests = approximate.build_daily_digests(
        read_samples(spark, data_dir, table_name, lookback)
    )
    return approximate.estimate_quantiles_from_digests(
        overwrite_table(
            digests,
            f"{resolve_output_dir(spark, 'digests', output_dir)}/digests",
            "day",
        )
    )


def approx_active_resources(
    spark: SparkSession,
    data_dir: str,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Estimate the number of distinct active resources per day and over the trailing week."""
    return approximate.estimate_active_resources(
        read_samples(spark, data_dir, table_name, lookback)
    )


def approx_heavy_resources(
    spark: SparkSession,
    data_dir: str,
    percent: float = 1,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Find the heavy-hitter resources in each day's traffic."""
    return approximate.find_heavy_hitters(
        read_samples(spark, data_dir, table_name, lookback), percent
    )
