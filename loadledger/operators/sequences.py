"""Order-dependent operations on raw events with potentially skewed keys.

A plain window sends all rows of a key to one task. These operators first partition by time bucket.
Only the first and last row of each bucket then go to a shared window partition (``lane``) per key, to
resolve bucket boundaries; interior rows stay partitioned by bucket. Timestamps must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.clock import MINUTE, bucket_number


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    bucket_seconds: int = MINUTE,
) -> DataFrame:
    """Add ``previous``: ``value_col`` from the preceding row with the same key, regardless of the time gap."""
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(time_col)
    boundary_window = Window.partitionBy(*keys, "lane").orderBy(time_col)
    bucketed = df.withColumn(
        "bucket", bucket_number(time_col, bucket_seconds)
    ).withColumns(
        {
            "before": F.lag(value_col).over(bucket_window),
            "is_first": F.lag(time_col).over(bucket_window).isNull(),
            "is_last": F.lead(time_col).over(bucket_window).isNull(),
        }
    )
    with_partition_key = bucketed.withColumn(
        "lane", F.when(~F.col("is_first") & ~F.col("is_last"), F.col("bucket"))
    )
    previous = F.when(
        F.col("is_first"), F.lag(value_col).over(boundary_window)
    ).otherwise(F.col("before"))
    return with_partition_key.select(*df.columns, previous.alias("previous"))


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    bucket_seconds: int = MINUTE,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``state_col`` into one row (gaps and islands).

    A run has ``run_start`` and ``run_length``, and ``next_start`` and ``next_state`` unless it is the last.
    """
    event_window = Window.partitionBy(*keys, "bucket").orderBy(time_col)
    partial_runs = (
        df.withColumn("bucket", bucket_number(time_col, bucket_seconds))
        .withColumn("changes", F.col(state_col) != F.lag(state_col).over(event_window))
        .withColumn("piece", F.count_if("changes").over(event_window))
        .groupBy(*keys, "bucket", "piece", state_col)
        .agg(F.min(time_col).alias("run_start"), F.count("*").alias("run_length"))
    )

    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("run_start")
    boundary_window = Window.partitionBy(*keys, "lane").orderBy("run_start")
    next_run = F.lead(
        F.struct(
            F.col("run_start").alias("next_start"), F.col(state_col).alias("next_state")
        )
    )
    is_first = F.col("piece") == 0
    return (
        partial_runs.withColumn("following", next_run.over(bucket_window))
        .withColumn(
            "lane", F.when(~is_first & F.col("following").isNotNull(), F.col("bucket"))
        )
        .withColumns(
            {
                "following": F.coalesce("following", next_run.over(boundary_window)),
                "continues": is_first
                & F.col(state_col).eqNullSafe(F.lag(state_col).over(boundary_window)),
            }
        )
        .withColumn("run", F.count_if(~F.col("continues")).over(boundary_window))
        .groupBy(*keys, "lane", "run", state_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.sum("run_length").alias("run_length"),
            F.max_by("following", "run_start").alias("following"),
        )
        .select(*keys, state_col, "run_start", "run_length", "following.*")
    )
