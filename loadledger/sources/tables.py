"""Readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.config import Lookback
from loadledger.functions.clock import in_lookback
from loadledger.functions.names import belongs_to_table
from loadledger.sources.folders import exists
from loadledger.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return exists(spark, f"{data_dir}/{table}.parquet")


def read_samples(
    spark: SparkSession,
    data_dir: str,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Read the raw samples, optionally filtered by table (including its indexes) and by lookback window."""
    samples_df = read_table(spark, data_dir, "metric_samples")
    if table_name:
        samples_df = samples_df.filter(belongs_to_table(table_name))
    return samples_df.filter(in_lookback("ts", lookback)) if lookback else samples_df
