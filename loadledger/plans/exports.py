"""Jobs that process JSON exports. Invalid lines are quarantined with a reason and never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.config import DEFAULTS, Analysis
from loadledger.functions.clock import utc_date
from loadledger.operators.exports import (
    LINE_ORDER,
    OK,
    validate_lines,
    get_rejected_lines,
)
from loadledger.operators.partitioning import repartition_if_small
from loadledger.operators.ranking import with_global_rank
from loadledger.operators.responses import get_latest_points
from loadledger.operators.settings import TARGET_KEY, attach_policies, explode_resources
from loadledger.operators.upserts import keep_latest
from loadledger.plans.advice import SUMMARY_REPORT, publish_advice
from loadledger.plans.fleet import Fleet
from loadledger.sources.csv_reports import write_report
from loadledger.sources.exports import (
    FILE_ORDER_COLUMNS,
    read_numbered_exports,
    read_raw_exports,
    read_rejected_exports,
    write_numbered_exports,
)
from loadledger.sources.stored import overwrite_table
from loadledger.sources.tables import read_table
from loadledger.sources.workspace import checkpoint, resolve_output_dir

# Deduplication keys for the export kinds in which a later line replaces an earlier one.
RECORD_KEYS = {
    "table_catalog": ["table_name"],
    "scaling_targets": TARGET_KEY,
    "scaling_policies": TARGET_KEY,
}


class ExportedFleet(Fleet):
    """A fleet whose ``data_dir`` is a directory of numbered JSON exports. It has no raw samples."""

    def records(self, kind: str) -> DataFrame:
        """Return the records of one export kind with their ``line_id``, keeping the latest per key if it has one."""
        records = read_numbered_exports(self.spark, self.data_dir, kind)
        return (
            keep_latest(records, RECORD_KEYS[kind], LINE_ORDER)
            if kind in RECORD_KEYS
            else records
        )

    def table(self, name: str) -> DataFrame:
        return self.records(name).drop(*LINE_ORDER)

    def points(self) -> DataFrame:
        return get_latest_points(self.records("metric_responses"), LINE_ORDER)


def unpack_exports(
    spark: SparkSession,
    data_dir: str,
    run_dir: str,
    *kinds: str,
    analysis: Analysis = DEFAULTS,
) -> ExportedFleet:
    """Validate the lines of ``kinds`` (default: all) once, write them as JSON Lines and quarantine invalid ones."""
    lines = read_table(spark, data_dir, "export_lines")
    if kinds:
        lines = lines.filter(F.col("export_kind").isin(*kinds))
    export_dir = f"{run_dir}/numbered_exports"
    write_numbered_exports(
        validate_lines(repartition_if_small(lines, "line_id")), export_dir
    )
    overwrite_table(read_rejected_exports(spark, export_dir), f"{run_dir}/quarantine")
    return ExportedFleet(spark, export_dir, analysis)


def import_raw_exports(spark: SparkSession, raw_dir: str, data_dir: str) -> DataFrame:
    """Number the lines under ``<raw_dir>/<kind>/`` and write them to a new ``export_lines`` table.

    Files are ordered by name, and later files are treated as newer.
    """
    ranked = with_global_rank(
        checkpoint(read_raw_exports(spark, raw_dir)), FILE_ORDER_COLUMNS
    )
    lines = ranked.select(F.col("rank").alias("line_id"), "export_kind", "json_text")
    lines.write.parquet(f"{data_dir}/export_lines.parquet")
    return read_table(spark, data_dir, "export_lines")


def validate_json_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a validation result per exported line, quarantine rejected lines unchanged and report the counts."""
    run_dir = resolve_output_dir(spark, "exports", output_dir)
    validated = validate_lines(
        repartition_if_small(read_table(spark, data_dir, "export_lines"), "line_id")
    )
    results = checkpoint(
        validated.withColumn(
            "json_text", F.when(F.col("verdict") != OK, F.col("json_text"))
        )
    )
    overwrite_table(get_rejected_lines(results), f"{run_dir}/quarantine")
    counts = results.groupBy("export_kind", "verdict").agg(F.count("*").alias("lines"))
    write_report(counts, f"{run_dir}/verdict_counts")
    return results.drop("json_text")


def load_table_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the exported tables and their indexes, with billing mode and lookup keys."""
    run_dir = resolve_output_dir(spark, "exports", output_dir)
    catalog = unpack_exports(spark, data_dir, run_dir, "table_catalog").records(
        "table_catalog"
    )
    return overwrite_table(
        explode_resources(catalog, *LINE_ORDER), f"{run_dir}/resources"
    )


def load_scaling_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the exported scaling targets, each with its first policy."""
    run_dir = resolve_output_dir(spark, "exports", output_dir)
    fleet = unpack_exports(
        spark, data_dir, run_dir, "scaling_targets", "scaling_policies"
    )
    return overwrite_table(
        attach_policies(
            fleet.table("scaling_targets"), fleet.table("scaling_policies")
        ),
        f"{run_dir}/targets",
    )


def load_metric_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the exported metric responses as typed points, partitioned by UTC date."""
    run_dir = resolve_output_dir(spark, "exports", output_dir)
    points = unpack_exports(spark, data_dir, run_dir, "metric_responses").points()
    return overwrite_table(
        points.withColumn("day", utc_date("ts")), f"{run_dir}/points", "day"
    ).drop("day")


def advice_from_json_exports(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = DEFAULTS,
    output_dir: str | None = None,
    debug: bool = False,
) -> DataFrame:
    """Run the full pipeline from JSON exports only, producing the same reports as a run on the input tables."""
    run_dir = resolve_output_dir(spark, "exports", output_dir)
    return publish_advice(
        unpack_exports(spark, data_dir, run_dir, analysis=analysis), run_dir, debug
    )[SUMMARY_REPORT]
