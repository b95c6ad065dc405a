"""Stages of the recommendation pipeline for one fleet, exposed as lazy DataFrames that jobs build on."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from loadledger.config import DEFAULTS, Analysis, Lookback
from loadledger.functions.metrics import CONSUMED
from loadledger.operators.advice import recommend_modes, summarize
from loadledger.operators.backtest import backtest_hours, backtest_minutes
from loadledger.operators.discovery import discover_resources
from loadledger.operators.ledger import price_hours
from loadledger.operators.partitioning import repartition_by_size
from loadledger.operators.responses import POINT_COLUMNS, get_latest_points
from loadledger.operators.settings import flatten_settings, filter_table_catalog
from loadledger.operators.timeline import pack_timelines
from loadledger.operators.usage import bucket_usage, filter_discovered, filter_by_table
from loadledger.sources.tables import read_table


@dataclass(frozen=True)
class Fleet:
    """The input tables in ``data_dir`` and their analysis parameters. No method triggers a Spark job."""

    spark: SparkSession
    data_dir: str
    analysis: Analysis = DEFAULTS

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def over(self, lookback: Lookback) -> Fleet:
        """Return a copy of this fleet with a different lookback window."""
        return replace(self, analysis=replace(self.analysis, lookback=lookback))

    def catalog(self) -> DataFrame:
        """Return the catalog entries for the tables under analysis."""
        return filter_table_catalog(
            self.table("table_catalog"), self.analysis.table_name
        )

    def samples(self) -> DataFrame:
        """Return the raw samples for the tables under analysis."""
        return filter_by_table(self.table("metric_samples"), self.analysis.table_name)

    def settings(self) -> DataFrame:
        """Return the billing and autoscaling settings of every table and index."""
        scaling_tables = self.table("scaling_targets"), self.table("scaling_policies")
        return flatten_settings(self.catalog(), *scaling_tables, self.analysis.service)

    def discovered(self) -> DataFrame:
        """Return the resources in the metric catalog that are eligible for analysis."""
        resources = discover_resources(
            self.table("metric_catalog"), self.analysis.namespace
        )
        return filter_by_table(resources, self.analysis.table_name)

    def points(self) -> DataFrame:
        """Return the union of pushed samples and polled points."""
        polled = get_latest_points(self.table("metric_responses"))
        return (
            self.table("metric_samples")
            .select(*POINT_COLUMNS)
            .unionByName(polled.select(*POINT_COLUMNS))
        )

    def _bucketed(self, predicate: Column | None) -> DataFrame:
        points = filter_by_table(self.points(), self.analysis.table_name)
        if predicate is not None:
            points = points.filter(predicate)
        return bucket_usage(points, self.analysis.lookback)

    def usage(self, predicate: Column | None = None) -> DataFrame:
        """Return wide usage for discovered series in the lookback window; ``predicate`` filters points at the scan."""
        return filter_discovered(self._bucketed(predicate), self.discovered())

    def usage_by_resource(self, predicate: Column | None = None) -> DataFrame:
        """Return wide usage partitioned by resource for per-series work. The catalog join reuses that shuffle."""
        return filter_discovered(
            repartition_by_size(self._bucketed(predicate), "name", for_join=True),
            self.discovered(),
        )

    def timelines(self, predicate: Column | None = None) -> DataFrame:
        """Return usage packed into one row per resource, the input format of the backtest."""
        return pack_timelines(self.usage_by_resource(predicate), clustered=True)

    def archived_usage(self) -> DataFrame:
        """Return wide usage in the lookback window from archived minute sums, which are not in the metric catalog."""
        return bucket_usage(
            filter_by_table(self.table("usage_archive"), self.analysis.table_name),
            self.analysis.lookback,
        )

    def estimates(self) -> DataFrame:
        """Return the per-minute backtest results."""
        return backtest_minutes(
            self.timelines(CONSUMED.matches()), self.analysis.policy
        )

    def priced_hours(self) -> DataFrame:
        """Return hourly backtest results with current provisioned, estimated provisioned and on-demand costs."""
        return price_hours(
            backtest_hours(self.timelines(), self.analysis.policy), self.analysis.rates
        )

    def advice(self) -> DataFrame:
        """Return the recommended billing mode for each resource and side."""
        return recommend_modes(self.priced_hours(), self.analysis.retune_threshold)

    def summary(self) -> DataFrame:
        """Compare the recommendations with the current settings."""
        return summarize(self.advice(), self.settings(), self.analysis.policy)
