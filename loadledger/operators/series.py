"""Row-based windows over per-minute series, and positional alignment of a resource's reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadledger.config import RateCard
from loadledger.functions.clock import MINUTE, bucket_number
from loadledger.functions.metrics import CONSUMED, SIDES, per_second
from loadledger.functions.numbers import total
from loadledger.functions.pricing import total_ondemand_cost
from loadledger.operators.scaling_rule import FALL_WINDOW, RISE_WINDOW


def _series_window() -> WindowSpec:
    return Window.partitionBy("name", "side").orderBy("ts")


def with_position(minute_usage: DataFrame) -> DataFrame:
    """Add ``series_position``, the zero-based row number in time order."""
    return minute_usage.withColumn(
        "series_position", F.row_number().over(_series_window()).cast("long") - 1
    )


def with_trailing_windows(minute_usage: DataFrame) -> DataFrame:
    """Add the recent min/max and trailing peak of the preceding rates. Frames are row-based, so they span gaps."""
    recent = _series_window().rowsBetween(-RISE_WINDOW, -1)
    trailing = _series_window().rowsBetween(-FALL_WINDOW, -1)
    return with_position(
        minute_usage.withColumn("unitps", per_second(F.col("units")))
    ).select(
        "name",
        CONSUMED.of_side(),
        "ts",
        "series_position",
        "unitps",
        F.min("unitps").over(recent).alias("min_prev2"),
        F.max("unitps").over(recent).alias("max_prev2"),
        F.max("unitps").over(trailing).alias("peak_prev15"),
    )


def align_by_position(minute_usage: DataFrame) -> DataFrame:
    """Pivot each side's ``ts`` and ``units`` to one row per resource and position; ``paired`` if both sides exist."""
    side_columns = (
        F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{side}_{column}")
        for side in SIDES
        for column in ("ts", "units")
    )
    is_paired = (F.count("*") == len(SIDES)).alias("paired")
    return (
        with_position(minute_usage)
        .groupBy("name", "series_position")
        .agg(*side_columns, is_paired)
    )


def measure_pairing_loss(minute_usage: DataFrame, rates: RateCard) -> DataFrame:
    """Measure, per resource, the read/write time offset and the dropped usage caused by pairing by position."""
    offset = F.abs(bucket_number("read_ts", MINUTE) - bucket_number("write_ts", MINUTE))
    dropped_reads, dropped_writes = (
        total(F.when(~F.col("paired"), F.col(f"{side}_units"))) for side in SIDES
    )
    return (
        align_by_position(minute_usage)
        .groupBy("name")
        .agg(
            *(F.count(f"{side}_ts").alias(f"{side}_minutes") for side in SIDES),
            F.count_if("paired").alias("pair_count"),
            F.count_if(offset > 0).alias("misaligned_pairs"),
            F.max(offset).alias("max_offset_minutes"),
            (dropped_reads + dropped_writes).alias("dropped_units"),
            total_ondemand_cost(dropped_reads, dropped_writes, rates).alias(
                "dropped_cost"
            ),
        )
    )
