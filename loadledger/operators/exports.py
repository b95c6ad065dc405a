"""Validate JSON export lines and parse them into their corresponding input tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
LINE_ORDER = ("line_id",)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_WHITE_SPACE = " \t\r\n"
_ZONED_ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"
_DIMENSIONS = "Dimensions array<struct<Name: string, Value: string>>"


class ExportKind(NamedTuple):
    """The record schema, required fields and output columns for one kind of export."""

    schema: str
    required: tuple[str, ...]
    columns: Callable[[], list[Column]]


def parse_time(value: Column) -> Column:
    """Parse a JSON number as epoch milliseconds or a string as ISO 8601 with a time zone; otherwise return null."""
    text = value.try_cast("string")
    without_seconds = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mmXXX"))
    iso_timestamp = F.when(
        text.rlike(_ZONED_ISO_TIME),
        F.coalesce(text.try_cast("timestamp_ltz"), without_seconds),
    )
    epoch_timestamp = F.timestamp_micros(
        (text.try_cast("decimal(18, 3)") * 1000).cast("long")
    )
    return F.when(F.schema_of_variant(value) == "STRING", iso_timestamp).otherwise(
        epoch_timestamp
    )


def _dimensions_column() -> Column:
    return (
        F.col("Dimensions")
        .cast("array<struct<dim_name: string, dim_value: string>>")
        .alias("dimensions")
    )


def _target_key_columns() -> list[Column]:
    return [
        F.col("ResourceId").alias("resource_id"),
        F.col("ScalableDimension").alias("scalable_dimension"),
    ]


def _table_columns() -> list[Column]:
    return [
        F.col("TableName").alias("table_name"),
        F.col("BillingModeSummary")
        .cast("struct<billing_mode: string>")
        .alias("billing_mode_summary"),
        F.col("GlobalSecondaryIndexes")
        .cast("array<struct<index_name: string>>")
        .alias("global_secondary_indexes"),
    ]


def _target_columns() -> list[Column]:
    bounds = {"MinCapacity": "min_capacity", "MaxCapacity": "max_capacity"}
    return [
        *_target_key_columns(),
        *(
            F.col(field).try_cast("long").alias(column)
            for field, column in bounds.items()
        ),
    ]


def _policy_columns() -> list[Column]:
    policies_schema = "array<struct<policy_name: string, target_tracking: struct<target_value: double>>>"
    return [
        *_target_key_columns(),
        F.col("ScalingPolicies").cast(policies_schema).alias("policies"),
    ]


def _listing_columns() -> list[Column]:
    return [
        F.col("Namespace").alias("metric_namespace"),
        F.col("MetricName").alias("metric_name"),
        _dimensions_column(),
    ]


def _response_columns() -> list[Column]:
    def cast_result(result: Column) -> Column:
        return F.struct(
            result["Label"].alias("label"),
            F.transform(result["Timestamps"], parse_time).alias("timestamps"),
            result["Values"].try_cast("array<double>").alias("units"),
        )

    return [
        _dimensions_column(),
        F.transform("MetricDataResults", cast_result).alias("metric_data_results"),
    ]


# Timestamps and values are cast per element after parsing, so a bad element nulls one data point, not the whole array.
EXPORT_KINDS = {
    "table_catalog": ExportKind(
        "TableName string, BillingModeSummary struct<BillingMode: string>, "
        "GlobalSecondaryIndexes array<struct<IndexName: string>>",
        ("TableName",),
        _table_columns,
    ),
    "scaling_targets": ExportKind(
        "ResourceId string, ScalableDimension string, MinCapacity decimal(19, 0), MaxCapacity decimal(19, 0)",
        ("ResourceId", "ScalableDimension"),
        _target_columns,
    ),
    "scaling_policies": ExportKind(
        "ResourceId string, ScalableDimension string, ScalingPolicies array<struct<PolicyName: string, "
        "TargetTrackingScalingPolicyConfiguration: struct<TargetValue: double>>>",
        ("ResourceId", "ScalableDimension"),
        _policy_columns,
    ),
    "metric_catalog": ExportKind(
        f"Namespace string, MetricName string, {_DIMENSIONS}",
        ("Namespace", "MetricName", "Dimensions"),
        _listing_columns,
    ),
    "metric_responses": ExportKind(
        f"{_DIMENSIONS}, "
        "MetricDataResults array<struct<Label: string, Timestamps: array<variant>, Values: array<string>>>",
        ("Dimensions", "MetricDataResults"),
        _response_columns,
    ),
}


def _verdict_column() -> Column:
    text = F.col("json_text")
    kind = F.col("export_kind")
    required_fields = sorted(
        {field for spec in EXPORT_KINDS.values() for field in spec.required}
    )

    # Spark's parser stops after the first value and ignores trailing content. To detect this, wrap the line
    # in an array with a sentinel: the line is a single complete object only if the sentinel is the second element.
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    fields_ddl = ", ".join(f"{field}: string" for field in [*required_fields, "seal"])

    def validate(parsed: Column) -> Column:
        record = F.get(parsed, 0)
        verdict = F.when(
            record.isNull() | ~F.get(parsed, 1)["seal"].eqNullSafe(sentinel),
            "malformed",
        )
        for name, spec in EXPORT_KINDS.items():
            has_missing_field = reduce(
                or_, (record[field].isNull() for field in spec.required)
            )
            verdict = verdict.when(
                kind == name, F.when(has_missing_field, "missing_field").otherwise(OK)
            )
        return verdict.otherwise("unknown_kind")

    # Bind the parsed line to a lambda argument so it is parsed only once, however often validation references it.
    result = F.transform(
        F.array(F.from_json(wrapped_json, f"array<struct<{fields_ddl}>>", STRICT_JSON)),
        validate,
    )[0]
    return F.when(F.btrim(text, F.lit(_JSON_WHITE_SPACE)) != "", result).otherwise(
        "empty"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``verdict``: empty, malformed, unknown_kind, missing_field or ok."""
    return lines.withColumn("verdict", _verdict_column())


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.filter(F.col("verdict") != OK)


def parse_records(validated_lines: DataFrame, kind: str) -> DataFrame:
    """Parse the valid lines of one export kind into ``line_id`` and the columns of the corresponding table."""
    spec = EXPORT_KINDS[kind]
    return (
        validated_lines.filter(
            (F.col("export_kind") == kind) & (F.col("verdict") == OK)
        )
        .select(
            "line_id",
            F.inline(F.array(F.from_json("json_text", spec.schema, STRICT_JSON))),
        )
        .select("line_id", *spec.columns())
    )
