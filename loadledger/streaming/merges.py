"""Streaming pipelines that accept arbitrarily late data.

No watermark could bound their state, so they are stateless. Each micro-batch writes only its own rows
without rewriting existing daily partitions, and reprocessing a batch is idempotent.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loadledger.config import RateCard
from loadledger.functions.clock import HOUR, bucket_number, floor_time
from loadledger.functions.metrics import (
    CONSUMED,
    PROVISIONED,
    side_of_metric,
    unit_for_metrics,
)
from loadledger.functions.modes import ONDEMAND_MODE, mode_or_ondemand
from loadledger.functions.names import base_table
from loadledger.functions.numbers import coalesce_zero
from loadledger.functions.pricing import ondemand_cost, provisioned_cost
from loadledger.operators.exports import (
    LINE_ORDER,
    validate_lines,
    parse_records,
    get_rejected_lines,
)
from loadledger.operators.partitioning import repartition_by_size, repartition_if_small
from loadledger.operators.quality import get_rejected_samples
from loadledger.operators.responses import POINT_COLUMNS, flatten_responses
from loadledger.operators.settings import get_table_modes
from loadledger.operators.usage import filter_valid_samples
from loadledger.sources.stored import ParquetTable
from loadledger.sources.workspace import cached
from loadledger.streaming import outputs
from loadledger.streaming.feed import Feed
from loadledger.streaming.runner import Stages

MAX_TIME_RANGES = 32
# Maximum number of samples per batch to broadcast as 8-byte hashes.
MAX_LATE_SAMPLES = 500_000


def build_hourly_usage_stages(feed: Feed, output_dir: str) -> Stages:
    """Aggregate hourly consumed and provisioned capacity per resource and side, updating as late samples arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = filter_valid_samples(batch_df, CONSUMED, PROVISIONED).select(
            "name",
            side_of_metric(),
            floor_time("ts", HOUR).alias("hour_start"),
            unit_for_metrics(*CONSUMED).alias("units"),
            unit_for_metrics(*PROVISIONED).alias("capacity_sum"),
            PROVISIONED.matches().cast("long").alias("readings"),
        )
        outputs.HOURLY_SUMS.add(increments_df, batch_id, output_dir)

    yield [outputs.HOURLY_SUMS.maintain(feed.stream(), output_dir, process_batch)]


def compute_hourly_bill(
    hourly_sums_df: DataFrame, table_catalog_df: DataFrame, rates: RateCard
) -> DataFrame:
    """Compute on-demand and provisioned costs from the stored hourly sums and bill by each table's throughput mode."""
    billed_cost = F.when(
        F.col("throughput_mode") == ONDEMAND_MODE, F.col("ondemand_cost")
    )
    return (
        hourly_sums_df.select("*", base_table())
        .join(
            get_table_modes(table_catalog_df).hint("shuffle_hash"),
            "base_table_name",
            "left",
        )
        .select(
            "name",
            "side",
            "hour_start",
            ondemand_cost(coalesce_zero("units"), rates).alias("ondemand_cost"),
            provisioned_cost(F.try_divide("capacity_sum", "readings"), rates).alias(
                "provisioned_cost"
            ),
            mode_or_ondemand("throughput_mode").alias("throughput_mode"),
        )
        .withColumn("billed_cost", billed_cost.otherwise(F.col("provisioned_cost")))
    )


def _collect_hourly_stats(incoming_df: DataFrame) -> list[Row]:
    """Collect the ``samples`` count and the ``first`` and ``last`` second per ``hour``, sorted by ascending count."""
    stats_df = incoming_df.groupBy(bucket_number("ts", HOUR).alias("hour")).agg(
        F.count("*").alias("samples"),
        F.min("second").alias("first"),
        F.max("second").alias("last"),
    )
    return sorted(stats_df.collect(), key=lambda row: row.samples)


def _build_time_range_filter(hourly_stats: list[Row]) -> Column:
    """Build a pushdown predicate from a few ``second`` ranges that cover ``hourly_stats`` and skip the longest gaps."""
    if not (spans := sorted((row.first, row.last) for row in hourly_stats)):
        return F.lit(False)
    gaps = sorted(
        ((end, start) for (_, end), (start, _) in pairwise(spans)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            spans[0][0],
            *(bound for gap in gaps[: MAX_TIME_RANGES - 1] for bound in gap),
            spans[-1][1],
        ]
    )
    return reduce(
        or_,
        (
            F.col("second").between(start, end)
            for start, end in zip(bounds[::2], bounds[1::2])
        ),
    )


def find_duplicate_candidates(table: ParquetTable, incoming_df: DataFrame) -> DataFrame:
    """Return a superset of the stored samples that are duplicated in ``incoming_df``.

    Parquet statistics skip pages outside the incoming time ranges, but a few late samples can span every hour
    of several days. In the hours with the fewest incoming samples, a stored sample must therefore also match
    an incoming key hash. The remaining hours are not filtered by hash.
    """
    hourly_stats = _collect_hourly_stats(incoming_df)
    running_totals = accumulate(row.samples for row in hourly_stats)
    dense_hours = [
        row.hour
        for row, total in zip(hourly_stats, running_totals)
        if total > MAX_LATE_SAMPLES
    ]
    in_dense_hour = bucket_number("ts", HOUR).isin(dense_hours)
    key_hash = F.xxhash64("name", "metric_name", "ts")
    sparse_hashes_df = (
        incoming_df.filter(~in_dense_hour)
        .select(key_hash.alias("straggler"))
        .distinct()
    )
    return (
        table.read_touched(incoming_df)
        .filter(_build_time_range_filter(hourly_stats))
        .join(F.broadcast(sparse_hashes_df), key_hash == F.col("straggler"), "left")
        .filter(in_dense_hour | F.col("straggler").isNotNull())
        .drop("straggler")
    )


def _to_storage_schema(samples_df: DataFrame) -> DataFrame:
    return outputs.UNIQUE_SAMPLES.dated(
        samples_df.select(*POINT_COLUMNS, F.unix_seconds("ts").alias("second"))
    )


def append_new_samples(table: ParquetTable, samples_df: DataFrame) -> None:
    """Deduplicate the valid samples and append those that are not already in the table."""
    incoming_df = _to_storage_schema(filter_valid_samples(samples_df))
    existing_df = find_duplicate_candidates(table, incoming_df).withColumn(
        "stored", F.lit(True)
    )
    combined_df = existing_df.unionByName(incoming_df, allowMissingColumns=True).drop(
        "second", "day"
    )
    # Duplicates are rare, so map-side aggregation would only spill. Keying by hour reduces skew from hot resources.
    combined_df = repartition_by_size(
        combined_df.withColumn("hour", bucket_number("ts", HOUR)),
        "name",
        "hour",
        row_count=samples_df.count(),
    )
    # A single aggregation removes both in-batch duplicates and already stored samples, without a sort.
    new_df = (
        combined_df.groupBy(*POINT_COLUMNS, "hour")
        .agg(F.count("stored").alias("stored"))
        .filter(F.col("stored") == 0)
    )
    table.append(_to_storage_schema(new_df))


def build_sample_dedup_stages(feed: Feed, output_dir: str) -> Stages:
    """Deduplicate samples regardless of how late they are redelivered, and quarantine invalid rows."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_samples(
            outputs.UNIQUE_SAMPLES.table(batch_df.sparkSession, output_dir), batch_df
        )

    yield [
        outputs.UNIQUE_SAMPLES.maintain(feed.stream(), output_dir, process_batch),
        outputs.REJECTED_SAMPLES.append(
            get_rejected_samples(feed.stream()), output_dir
        ),
    ]


def build_point_upsert_stages(feed: Feed, output_dir: str) -> Stages:
    """Upsert data points from exported metric responses, keeping the latest line's value regardless of batch order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_lines(repartition_if_small(batch_df, "line_id"))
        ) as validated_df:
            get_rejected_lines(validated_df).write.mode("overwrite").parquet(
                f"{output_dir}/quarantine/batch_id={batch_id}"
            )
            points_df = flatten_responses(
                parse_records(validated_df, "metric_responses"), LINE_ORDER
            )
            outputs.EXPORTED_POINTS.add(points_df, batch_id, output_dir)

    yield [outputs.EXPORTED_POINTS.maintain(feed.stream(), output_dir, process_batch)]
