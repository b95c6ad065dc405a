"""Discover the series in the metric catalog that are eligible for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.clock import HOUR, MINUTE
from loadledger.functions.metrics import CONSUMED, PROVISIONED
from loadledger.functions.names import name_from_dimensions


def filter_by_namespace(metric_catalog: DataFrame, namespace: str) -> DataFrame:
    return metric_catalog.filter(F.col("metric_namespace") == namespace)


def get_listed_series(metric_catalog: DataFrame, namespace: str) -> DataFrame:
    """Return ``name`` and ``metric_name`` for the catalog entries in a namespace that identify a resource."""
    return (
        filter_by_namespace(metric_catalog, namespace)
        .select(name_from_dimensions("dimensions").alias("name"), "metric_name")
        .filter(F.col("name").isNotNull())
    )


def discover_resources(metric_catalog: DataFrame, namespace: str) -> DataFrame:
    """Flag whether each resource's ``consumed`` and ``provisioned`` metrics are eligible for analysis.

    A single catalog entry enables both the read and write metrics of a family: the read metric
    for ``consumed``, and the write metric for ``provisioned``.
    """
    metric = F.col("metric_name")
    return (
        get_listed_series(metric_catalog, namespace)
        .filter(metric.isin(CONSUMED.read, PROVISIONED.write))
        .groupBy("name")
        .agg(
            F.bool_or(metric == CONSUMED.read).alias("consumed"),
            F.bool_or(metric == PROVISIONED.write).alias("provisioned"),
        )
    )


def get_eligible_series(resources: DataFrame) -> DataFrame:
    """Return one row per eligible series, with its aggregation period and statistic."""
    resolutions = [
        ("consumed", CONSUMED, MINUTE, "Sum"),
        ("provisioned", PROVISIONED, HOUR, "Average"),
    ]
    series = [
        F.struct(
            F.lit(metric).alias("metric_name"),
            F.lit(period).cast("long").alias("period_seconds"),
            F.lit(statistic).alias("statistic"),
            F.col(flag_col).alias("admitted"),
        )
        for flag_col, family, period, statistic in resolutions
        for metric in family
    ]
    return (
        resources.select("name", F.inline(F.array(*series)))
        .filter("admitted")
        .drop("admitted")
    )
