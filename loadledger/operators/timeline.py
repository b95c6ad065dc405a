"""Apply a Python function to each resource's bucketed usage, as NumPy arrays, inside a Spark task.

The input has at most one row per resource and minute of the lookback window, so group size is bounded
by the window's length (20,160 rows for 14 days) and not by the resource's traffic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadledger.functions.clock import DAY, HOUR, MINUTE
from loadledger.operators.partitioning import repartition_by_size
from loadledger.operators.scaling_rule import Demand, measure_demand
from loadledger.operators.usage import CAPACITY_COLUMNS, UNIT_COLUMNS

_UNPACK_BATCH_MINUTES = 50_000
_OUTPUT_BATCH_ROWS = 20_000
_OUTPUT_BATCH_BLOCKS = 1_000


class Pairs(NamedTuple):
    """Read minutes (row 0) and write minutes (row 1), aligned so that each column is one autoscaling step."""

    seconds: np.ndarray
    units: np.ndarray

    @property
    def length(self) -> int:
        return self.units.shape[1]

    def demand(self, prior_rate: np.ndarray | None = None) -> Demand:
        """Compute autoscaling demand. The daily decrease quota resets when a read minute falls on UTC midnight."""
        return measure_demand(
            self.units / MINUTE, self.seconds[0] % DAY == 0, prior_rate
        )


class Timeline(NamedTuple):
    """One resource's wide-format usage in time order. Row 0 is reads, row 1 writes, and NaN means no sample."""

    seconds: np.ndarray
    units: np.ndarray
    capacity: np.ndarray

    def between(self, start_second: int, end_second: int) -> Timeline:
        span = slice(*np.searchsorted(self.seconds, [start_second, end_second]))
        return Timeline(self.seconds[span], self.units[:, span], self.capacity[:, span])

    def paired_by_position(self) -> Pairs:
        """Pair the i-th read minute with the i-th write minute, truncating the longer side."""
        read_indices, write_indices = (
            np.flatnonzero(has_sample) for has_sample in ~np.isnan(self.units)
        )
        indices = np.array(
            [read_indices[: len(write_indices)], write_indices[: len(read_indices)]]
        )
        return Pairs(
            self.seconds[indices], np.take_along_axis(self.units, indices, axis=1)
        )

    def paired_by_clock(self, span: tuple[int, int] | None = None) -> Pairs:
        """Align both sides on a zero-filled minute grid over ``span`` (default: first to last hour with usage)."""
        has_sample = ~np.isnan(self.units).all(axis=0)
        seconds = self.seconds[has_sample]
        if span is None:
            span = (
                (seconds[0] // HOUR * HOUR, (seconds[-1] // HOUR + 1) * HOUR)
                if len(seconds)
                else (0, 0)
            )
        grid = np.arange(*span, MINUTE)
        units = np.zeros((2, len(grid)))
        units[:, (seconds - span[0]) // MINUTE] = np.fmax(self.units[:, has_sample], 0)
        return Pairs(np.array([grid, grid]), units)

    def capacity_at(self, side: int, hour_starts: np.ndarray) -> np.ndarray:
        """Return the actual provisioned capacity at each of ``hour_starts``, or NaN where there is no sample."""
        if not len(self.seconds):
            return np.full(len(hour_starts), np.nan)
        indices = np.minimum(
            np.searchsorted(self.seconds, hour_starts), len(self.seconds) - 1
        )
        return np.where(
            self.seconds[indices] == hour_starts, self.capacity[side, indices], np.nan
        )

    def capacity_throughout(self, side: int, span: tuple[int, int]) -> np.ndarray:
        """Interpolate provisioned capacity for every hour of ``span``; all NaN if there are no samples."""
        has_sample = ~np.isnan(self.capacity[side])
        samples = (
            (self.seconds[has_sample], self.capacity[side, has_sample])
            if has_sample.any()
            else ([0], [np.nan])
        )
        return np.interp(np.arange(*span, HOUR), *samples)


def build_sorted_timeline(seconds: np.ndarray, values: np.ndarray) -> Timeline:
    """Build a timeline from unsorted minutes; ``values`` has a row for each wide-format usage column."""
    order = np.argsort(seconds)
    values = values.take(order, axis=1)
    return Timeline(seconds[order], values[:2], values[2:])


def pack_timelines(usage: DataFrame, *keys: str, clustered: bool = False) -> DataFrame:
    """Collect wide-format usage into a ``timeline`` array, with one row per resource and any extra ``keys``.

    Packed rows are sent to Python with many resources per batch, at half the cost of a grouped map. A batch can
    be a whole partition, so ``usage`` is repartitioned into small ones unless it is already ``clustered``.
    """
    minute_struct = F.struct(
        F.unix_seconds("ts").alias("second"), *UNIT_COLUMNS, *CAPACITY_COLUMNS
    )
    # Shuffle first to avoid a map-side sort that would combine nothing: every minute is unique.
    partitioned = (
        usage if clustered else repartition_by_size(usage, "name", *keys, for_join=True)
    )
    return partitioned.groupBy("name", *keys).agg(
        F.collect_list(minute_struct).alias("timeline")
    )


def explode_timelines(timelines: DataFrame) -> DataFrame:
    """Explode timelines back to wide-format usage. A resource's rows stay colocated, allowing map-side aggregation."""
    exploded = timelines.select("name", F.inline("timeline"))
    return exploded.select(
        "name",
        F.timestamp_seconds("second").alias("ts"),
        *UNIT_COLUMNS,
        *CAPACITY_COLUMNS,
    )


def unpack_timelines(timelines: pa.ListArray) -> Iterator[Timeline]:
    """Yield a timeline per packed row (empty for null), copying from the Arrow batch in chunks to limit memory use."""
    lengths = timelines.value_lengths().fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(lengths) // _UNPACK_BATCH_MINUTES)) + 1
    )
    for chunk_start, chunk_end in pairwise([0, *split_points.tolist(), len(lengths)]):
        fields = timelines[chunk_start:chunk_end].flatten().flatten()
        seconds, *columns = (field.to_numpy(zero_copy_only=False) for field in fields)
        values = np.array(columns)
        for start, end in pairwise(
            [0, *np.cumsum(lengths[chunk_start:chunk_end]).tolist()]
        ):
            yield build_sorted_timeline(seconds[start:end], values[:, start:end])


def _to_record_batch(
    blocks: list[tuple], block_sizes: list[int], schema: pa.Schema
) -> pa.RecordBatch:
    block_indices = np.repeat(np.arange(len(block_sizes)), block_sizes)
    arrays = [
        (
            pa.array(np.concatenate(values), data_type, from_pandas=True)
            if isinstance(values[0], np.ndarray)
            else pa.array(values, data_type, from_pandas=True).take(block_indices)
        )
        for values, data_type in zip(zip(*blocks), schema.types)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def flat_map_timelines(
    timelines: DataFrame, func: Callable[..., Iterable[tuple]], output_ddl: str
) -> DataFrame:
    """Call ``func(timeline, **other_columns)`` for each packed resource.

    ``func`` yields blocks of rows: tuples with a NumPy array or a scalar for each column in
    ``output_ddl``. NaN is converted to null. The result also includes the resource's ``name``.
    """
    schema = StructType.fromDDL(f"name string, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, block_sizes, buffered_rows = [], [], 0
        for batch in batches:
            row_kwargs = batch.drop_columns("timeline").to_pylist()
            for timeline, kwargs in zip(
                unpack_timelines(batch["timeline"]), row_kwargs
            ):
                name = kwargs.pop("name")
                for block in func(timeline, **kwargs):
                    blocks.append((name, *block))
                    block_sizes.append(
                        next(
                            (
                                len(value)
                                for value in block
                                if isinstance(value, np.ndarray)
                            ),
                            1,
                        )
                    )
                    buffered_rows += block_sizes[-1]
                if (
                    buffered_rows >= _OUTPUT_BATCH_ROWS
                    or len(blocks) >= _OUTPUT_BATCH_BLOCKS
                ):
                    yield _to_record_batch(blocks, block_sizes, arrow_schema)
                    blocks, block_sizes, buffered_rows = [], [], 0
        if blocks:
            yield _to_record_batch(blocks, block_sizes, arrow_schema)

    return timelines.mapInArrow(process_batches, schema)
