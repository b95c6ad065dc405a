"""Packs of reports that all follow one set of options."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.config import Analysis, Lookback, ScalingPolicy
from loadledger.functions.names import base_table
from loadledger.functions.numbers import total
from loadledger.options import Job, Options, bind_options
from loadledger.plans import advice, audits, capacity, costs, traffic, whatif
from loadledger.sources.csv_reports import read_report, write_report
from loadledger.sources.workspace import resolve_output_dir
from loadledger.threads import run_concurrently

# The reports of the review pack, each with the column that names its resource and the one that it is measured by.
REVIEW_REPORTS = {
    advice.settings_inventory: ("index_name", "min_capacity"),
    advice.table_level_advice: ("base_table_name", "est_provisioned_cost"),
    whatif.gap_filled_advice: ("name", "est_provisioned_cost"),
    audits.backtest_shortfall_episodes: ("name", "unserved_units"),
    costs.idle_capacity_cost: ("name", "provisioned_cost"),
    capacity.hourly_utilization: ("name", "consumed_units"),
    traffic.load_percentiles: ("name", "p99_rate"),
}
REVIEW_ANALYSIS = Analysis(
    table_name=advice.CHECKOUT_ANALYSIS.table_name,
    policy=ScalingPolicy(
        read_utilization=55, write_utilization=85, read_min=20, write_min=3
    ),
    lookback=Lookback.until(date(2024, 3, 9), days=5),
)


def deliver_reports(
    spark: SparkSession,
    data_dir: str,
    jobs: Sequence[Job],
    options: Options,
    output_dir: str,
) -> list[DataFrame]:
    """Run any ``jobs`` side by side under the same ``options``, and return what their reports hold.

    Each is written in full as CSV to ``<output_dir>/<job>``, in place of an earlier one. Options are checked
    as ``bind_options`` does, before anything runs.
    """

    def deliver(job: Job, arguments: Options) -> DataFrame:
        rows = job(spark, data_dir, **arguments)
        path = f"{output_dir}/{job.__name__}"
        write_report(rows, path)
        return read_report(spark, path, rows.schema)

    return run_concurrently(
        spark,
        *(partial(deliver, *call) for call in zip(jobs, bind_options(jobs, options))),
    )


def _compute_report_totals(report: DataFrame, scope: str, job: Job) -> DataFrame:
    resource, measure = REVIEW_REPORTS[job]
    table = (
        F.col("base_table_name")
        if "base_table_name" in report.columns
        else base_table(resource)
    )
    return report.agg(
        F.lit(scope).alias("scope"),
        F.lit(job.__name__).alias("report"),
        F.count("*").alias("row_count"),
        F.count_distinct(table).alias("table_count"),
        total(F.col(measure).cast("double")).alias("value_sum"),
    )


def scoped_report_pack(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = REVIEW_ANALYSIS,
    output_dir: str | None = None,
) -> DataFrame:
    """Seven reports for a table's review, beside the same seven for the fleet; returns control totals of the files."""
    folder = resolve_output_dir(spark, "report-pack", output_dir)
    options = asdict(analysis)
    descriptions = []
    for section in ("policy", "lookback", "rates"):
        options |= options.pop(section)
    for scope, table_name in (("fleet", None), ("table", analysis.table_name)):
        scoped = options | {"table_name": table_name}
        reports = deliver_reports(
            spark, data_dir, list(REVIEW_REPORTS), scoped, f"{folder}/{scope}"
        )
        descriptions += [
            _compute_report_totals(report, scope, job)
            for report, job in zip(reports, REVIEW_REPORTS)
        ]
    return reduce(DataFrame.unionByName, descriptions)
