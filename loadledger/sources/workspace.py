"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="loadledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, prefix: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Use for results that are read in full several times."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_staging_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a staging table. Use for large results that benefit from column or partition pruning."""
    spark = rows.sparkSession
    path = resolve_output_dir(spark, "staged")
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    output_df.write.partitionBy(*partition_by).parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    return staged_df.select(*rows.columns) if partition_by else staged_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Preserves lineage and leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
