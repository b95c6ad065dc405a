"""Apply Python functions to Arrow batches, using small slices to bound worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 21


def split_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each with a total size of at most ``limit`` excluding its first item."""
    if len(sizes):
        boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes or list elements in ``column``."""
    for batch in batches:
        size_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        yield from (
            batch[rows]
            for rows in split_by_size(
                size_fn(batch[column]).fill_null(0).to_numpy(), limit
            )
        )


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition. It yields columns matching ``schema_ddl`` as Arrow or NumPy arrays or lists."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def columns_ddl(df: DataFrame, *names: str) -> str:
    """Return the DDL schema string for the given pass-through columns."""
    return ", ".join(
        f"{name} {df.schema[name].dataType.simpleString()}" for name in names
    )
