"""Jobs that monitor actual provisioned capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.config import DEFAULTS, Lookback
from loadledger.operators import observed
from loadledger.sources.tables import read_samples, read_table


def hourly_utilization(
    spark: SparkSession,
    data_dir: str,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Compute average and peak utilization of provisioned capacity per resource and hour."""
    return observed.compute_hourly_utilization(
        read_samples(spark, data_dir, table_name, lookback)
    )


def over_capacity_minutes(
    spark: SparkSession,
    data_dir: str,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Find the minutes in which demand exceeded the capacity in effect, along with any reported throttling."""
    return observed.find_over_capacity_minutes(
        read_samples(spark, data_dir, table_name, lookback)
    )


def autoscaling_limit_pressure(
    spark: SparkSession,
    data_dir: str,
    service: str = DEFAULTS.service,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Count the hours each autoscaled resource spends at its minimum or maximum, to identify limits to adjust."""
    targets = read_table(spark, data_dir, "scaling_targets")
    return observed.count_hours_at_limits(
        read_samples(spark, data_dir, table_name, lookback), targets, service
    )


def observed_scaling_activity(
    spark: SparkSession,
    data_dir: str,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Count daily capacity increases and decreases, flagging resources that exhaust their fast-decrease quota."""
    return observed.summarize_scaling_activity(
        read_samples(spark, data_dir, table_name, lookback)
    )
