"""Data quality checks for samples and the reports derived from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.clock import HOUR, bucket_number, utc_date
from loadledger.functions.metrics import (
    has_valid_unit,
    is_late,
    is_valid_sample,
    rejection_reason,
)
from loadledger.functions.numbers import total
from loadledger.operators.partitioning import repartition_by_size
from loadledger.operators.responses import POINT_COLUMNS
from loadledger.operators.settings import explode_resources
from loadledger.operators.usage import filter_valid_samples


def get_rejected_samples(samples: DataFrame) -> DataFrame:
    """Return the invalid samples with their original columns and a rejection ``reason``."""
    return samples.filter(~is_valid_sample()).withColumn("reason", rejection_reason())


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate valid samples, adding the first arrival time, number of ``copies`` and UTC date."""
    valid_samples = filter_valid_samples(samples).withColumn(
        "hour", bucket_number("ts", HOUR)
    )
    # Duplicates are rare, so map-side aggregation would only spill. The hour key reduces skew from hot resources.
    return (
        repartition_by_size(valid_samples, "name", "hour")
        .groupBy(*POINT_COLUMNS, "hour")
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.count("*").alias("copies"),
        )
        .drop("hour")
        .withColumn("sample_date", utc_date("ts"))
    )


def profile_samples(samples: DataFrame) -> DataFrame:
    """Count each resource's samples that are incomplete, duplicated, late or timestamped after their arrival."""
    sample_counts = samples.groupBy(*POINT_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.count_if(is_late()).alias("late"),
        F.count_if(F.col("received_at") < F.col("ts")).alias("early"),
    )

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("copies")))

    return sample_counts.groupBy("name").agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(F.col("metric_name").isNull()).alias("null_metric_rows"),
        count_rows_where(F.col("ts").isNull()).alias("null_ts_rows"),
        count_rows_where(~has_valid_unit()).alias("bad_unit_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.sum("late").alias("late_rows"),
        F.sum("early").alias("early_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def reconcile_inventory(
    table_catalog: DataFrame,
    discovered: DataFrame,
    samples: DataFrame,
    usage: DataFrame,
) -> DataFrame:
    """List every resource, the sources it appears in, and why it does or doesn't get a recommendation."""
    sources = [
        explode_resources(table_catalog).select(
            F.col("index_name").alias("name"), F.lit(True).alias("in_catalog")
        ),
        discovered.select("name", F.col("consumed").alias("discovered")),
        samples.filter(F.col("name").isNotNull()).select(
            "name", F.lit(True).alias("has_samples")
        ),
        usage.select("name", "read_units", "write_units"),
    ]
    inventory = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            sources,
        )
        .groupBy("name")
        .agg(
            *(
                (F.count_if(flag) > 0).alias(flag)
                for flag in ("in_catalog", "discovered", "has_samples")
            ),
            F.count("read_units").alias("read_minutes"),
            F.count("write_units").alias("write_minutes"),
        )
    )
    verdict = (
        F.when(~F.col("discovered"), "not_discovered")
        .when(F.greatest("read_minutes", "write_minutes") == 0, "no_usage")
        .when(F.least("read_minutes", "write_minutes") == 0, "one_sided")
        .otherwise("advised")
    )
    return inventory.withColumn("verdict", verdict)


def compute_control_totals(
    df: DataFrame, dataset: str, resource_column: str, value_column: str
) -> DataFrame:
    """Return one row with the row count, distinct resource count, sum of ``value_column`` and null cell count."""
    nulls_in_row = sum(F.col(column).isNull().cast("long") for column in df.columns)
    return df.agg(
        F.lit(dataset).alias("dataset"),
        F.count("*").alias("row_count"),
        F.count_distinct(resource_column).alias("resource_count"),
        total(value_column).alias("value_sum"),
        total(nulls_in_row).alias("null_cells"),
    )
