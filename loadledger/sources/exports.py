"""Readers and writers for JSON Lines exports.

A *raw* directory holds the files as exported, with one subdirectory per export kind. Later lines supersede
earlier ones, so jobs read *numbered* lines: either the ``export_lines`` table or a numbered directory in
which each JSON line contains a ``line_id`` and the exported ``record``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.operators.exports import EXPORT_KINDS, OK, STRICT_JSON
from loadledger.sources.schemas import TABLE_SCHEMAS

REJECTED = "rejected"
FILE_ORDER_COLUMNS = ("file", "block", "position")


def read_raw_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read all lines under ``<raw_dir>/<kind>/``, adding ``FILE_ORDER_COLUMNS`` to sort by file name and position."""
    file_path = F.col("_metadata.file_path")
    return (
        spark.read.schema("value string")
        .text(f"{raw_dir}/*/*")
        .select(
            F.element_at(F.split(file_path, "/"), -2).alias("export_kind"),
            F.col("value").alias("json_text"),
            file_path.alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
        )
    )


def write_numbered_exports(validated_df: DataFrame, path: str) -> None:
    """Write validated lines as JSON Lines in a single pass, with one partition per kind and one for rejected lines."""
    is_valid = F.col("verdict") == OK
    # In valid JSON, line breaks can only be whitespace between tokens, so they are safe to replace.
    single_line_json = F.regexp_replace("json_text", r"[\r\n]", " ")
    numbered_json = F.format_string(
        '{"line_id":%d,"record":%s}', "line_id", single_line_json
    )
    output_df = validated_df.select(
        F.when(is_valid, F.col("export_kind")).otherwise(REJECTED).alias("kind"),
        F.when(is_valid, numbered_json)
        .otherwise(F.to_json(F.struct(*validated_df.columns)))
        .alias("line"),
    )
    output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("kind").text(path)


def _read_export_partition(
    spark: SparkSession, path: str, kind: str, schema_ddl: str
) -> DataFrame:
    lines_df = (
        spark.read.schema(f"{schema_ddl}, kind string")
        .options(**STRICT_JSON)
        .json(path)
    )
    return lines_df.filter(F.col("kind") == kind).drop("kind")


def read_numbered_exports(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the records of one export kind with its declared schema, returning ``line_id`` and its table's columns."""
    spec = EXPORT_KINDS[kind]
    records_df = _read_export_partition(
        spark, path, kind, f"line_id bigint, record struct<{spec.schema}>"
    )
    return records_df.select("line_id", "record.*").select("line_id", *spec.columns())


def read_rejected_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the rejected lines, unmodified, along with their ``verdict``."""
    return _read_export_partition(
        spark, path, REJECTED, f"{TABLE_SCHEMAS['export_lines']}, verdict string"
    )
