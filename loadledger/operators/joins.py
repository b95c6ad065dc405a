"""Join helpers that handle unexpectedly large inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROW_LIMIT = 100_000


def _has_at_most_rows(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``limit`` rows; otherwise the join shuffles. Assumes narrow rows."""
    return F.broadcast(df) if _has_at_most_rows(df, limit) else df


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    spread_by: str,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join on a low-cardinality key, such as the read/write side.

    A small ``lookup`` is broadcast. A large one is replicated for each salt value, while ``df`` is salted by
    ``spread_by``, so that parallelism isn't limited by the number of distinct keys.
    """
    if _has_at_most_rows(lookup, limit):
        return df.join(F.broadcast(lookup), on)
    num_salts = df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(num_salts)))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated_lookup, [on, "salt"]).drop("salt")


def join_totals(
    df: DataFrame, totals: DataFrame, *on: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate grouped by ``on`` back to its source rows, whose keys may be heavily skewed.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which an
    aggregate already partitioned by the join key does not. Adding a hash to the join key forces that shuffle.
    """
    df, totals = (side.withColumn("key_hash", F.xxhash64(*on)) for side in (df, totals))
    return df.join(totals, ["key_hash", *on], how).drop("key_hash")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, so Spark auto-broadcasts it if it is small enough."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
