"""Repartitioning helpers for inputs that are small in bytes but expensive to process."""

from __future__ import annotations

import math
from statistics import fmean

from pyspark.sql import Column, DataFrame

from loadledger.sources.folders import get_file_size

# Target rows per sort or aggregation task. A sample takes about 5 bytes in Parquet and over 100 in memory.
ROWS_PER_TASK = 750_000
_STORED_ROW_BYTES = 5
_FILE_SAMPLE_SIZE = 64


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan or checkpoint by ``key`` across all cores if it would use at most half of them."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() * 2 <= cores else df


def _estimate_row_count(df: DataFrame) -> float:
    """Estimate the number of samples in ``df`` from its input file sizes, without running a Spark job."""
    files = sorted(df.inputFiles())
    sampled_files = files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    mean_bytes = (
        fmean(get_file_size(df.sparkSession, file) for file in sampled_files)
        if files
        else 0
    )
    return len(files) * mean_bytes / _STORED_ROW_BYTES


def repartition_by_size(
    df: DataFrame,
    *keys: Column | str,
    row_count: int | None = None,
    for_join: bool = False,
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input to keep partition sizes stable.

    Adaptive query execution (AQE) only coalesces the session's fixed number of shuffle partitions, based on
    compressed size, so sizing is left to AQE only for inputs of at most ``ROWS_PER_TASK`` rows per core.
    ``for_join`` keeps at least ``spark.sql.shuffle.partitions`` partitions to avoid another shuffle in a later join.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(
        (_estimate_row_count(df) if row_count is None else row_count)
        / ROWS_PER_TASK
        / cores
    )
    min_partitions = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) if for_join else 1
    )
    return (
        df.repartition(max(task_waves * cores, min_partitions), *keys)
        if task_waves > 1
        else df.repartition(*keys)
    )
