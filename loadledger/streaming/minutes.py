"""Per-minute aggregation of micro-batches, carrying only open minutes over to the next batch.

A large batch both opens and closes most of its minutes. Spark's state store would insert, log and
evict each one; here they are handled by a single batch aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loadledger.functions.clock import MINUTE, floor_time, timestamp_literal
from loadledger.functions.metrics import CONSUMED, PROVISIONED, unit_for_metrics
from loadledger.operators.usage import CAPACITY_COLUMNS, UNIT_COLUMNS
from loadledger.sources.stored import ParquetTable
from loadledger.streaming.feed import END_OF_TIME, Feed
from loadledger.streaming.outputs import BatchedOutput
from loadledger.threads import run_concurrently

_COUNT_COLUMNS = ("read_samples", "write_samples")
_MINUTE_SCHEMA = (
    "name string, ts timestamp, read_units double, write_units double, "
    "read_samples bigint, write_samples bigint, read_capacity double, write_capacity double"
)


def get_open_minutes_table(
    spark: SparkSession, sink: BatchedOutput, output_dir: str
) -> ParquetTable:
    """Return the state table of minutes left open by each batch of ``sink``. Only the next batch reads them."""
    schema = StructType.fromDDL(f"{_MINUTE_SCHEMA}, batch_id bigint")
    return ParquetTable(
        spark, f"{output_dir}/open_minutes/{sink.name}", schema, ["batch_id"]
    )


def _pivot_metrics(samples_df: DataFrame) -> DataFrame:
    metric_cols = zip(CONSUMED + PROVISIONED, UNIT_COLUMNS + CAPACITY_COLUMNS)
    return samples_df.withColumns(
        {column: unit_for_metrics(metric) for metric, column in metric_cols}
    ).drop("metric_name", "unit")


def _to_partial_aggregates(batch_df: DataFrame) -> DataFrame:
    count_exprs = (
        F.col(unit_col).isNotNull().cast("long").alias(count_col)
        for unit_col, count_col in zip(UNIT_COLUMNS, _COUNT_COLUMNS)
    )
    return batch_df.filter("on_time").select(
        "name", "ts", *UNIT_COLUMNS, *count_exprs, *CAPACITY_COLUMNS
    )


def _aggregate_by_minute(partials_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(column).alias(column) for column in UNIT_COLUMNS + _COUNT_COLUMNS
    )
    max_exprs = (F.max(column).alias(column) for column in CAPACITY_COLUMNS)
    return partials_df.groupBy("name", floor_time("ts", MINUTE).alias("ts")).agg(
        *sum_exprs, *max_exprs
    )


def report_closed_minutes(
    feed: Feed,
    condition: Column,
    report_fn: Callable[[DataFrame, int], DataFrame],
    sink: BatchedOutput,
    output_dir: str,
    window_seconds: int = MINUTE,
) -> DataStreamWriter:
    """Build a query that writes ``report_fn(minutes, cutoff)`` to ``sink`` as minutes close.

    A minute is closed once no on-time sample can change it. For each side, it holds the total ``units``, the
    ``samples`` count and the maximum ``capacity`` of the samples matching ``condition``. All minutes in a window
    of ``window_seconds`` are emitted together, and none before ``cutoff`` (epoch seconds) is deferred to a later batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark, partials_df = batch_df.sparkSession, _to_partial_aggregates(batch_df)
        state_table = get_open_minutes_table(spark, sink, output_dir)
        if batch_id:
            if not state_table.has_partition(batch_id - 1):
                raise FileNotFoundError(
                    f"{state_table.path} lacks the minutes that batch {batch_id - 1} left open"
                )
            partials_df = partials_df.unionByName(
                state_table.read_partition(batch_id - 1).drop("batch_id")
            )
        (watermark,) = batch_df.agg(
            F.coalesce(F.max("watermark_after"), F.lit(-END_OF_TIME))
        ).first()
        cutoff = watermark - watermark % window_seconds
        is_closed = F.col("ts") < timestamp_literal(cutoff)
        run_concurrently(
            spark,
            lambda: sink.add(
                report_fn(_aggregate_by_minute(partials_df.filter(is_closed)), cutoff),
                batch_id,
                output_dir,
            ),
            lambda: state_table.write_partition(
                batch_id, _aggregate_by_minute(partials_df.filter(~is_closed))
            ),
        )

    return sink.maintain(
        _pivot_metrics(feed.marked_samples(condition)), output_dir, process_batch
    )
