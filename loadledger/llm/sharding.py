"""Split an ordered table into contiguous shards of equal byte size, using only Spark expressions.

Rows are range-partitioned. The partition totals give each partition's starting offset, a window adds
the running sum within the partition, and the resulting global prefix sums are split at evenly spaced boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.llm.documents import text_or_empty
from loadledger.sources.workspace import write_staging_table


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add each row's global index (``position``) and byte ``offset``, plus the ``total`` and ``largest`` row size.

    Spark picks range boundaries by sampling, so partition ids are materialised before the totals are computed.
    """
    partitioned = write_staging_table(
        df.repartitionByRange("group", "member").withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy("range").agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
    )
    # These global windows and the broadcast handle only one row per partition.
    running_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = partition_totals.select(
        "range",
        (F.sum("rows").over(running_window) - F.col("rows")).alias("position"),
        (F.sum("bytes").over(running_window) - F.col("bytes")).alias("offset"),
        F.sum("bytes").over(full_window).alias("total"),
        F.max("largest").over(full_window).alias("largest"),
    )
    partition_window = running_window.partitionBy("range").orderBy("group", "member")
    return partitioned.join(
        F.broadcast(write_staging_table(partition_offsets)), "range"
    ).withColumns(
        {
            "position": F.col("position") + F.row_number().over(partition_window) - 1,
            "offset": F.col("offset")
            + F.sum("size").over(partition_window)
            - F.col("size"),
        }
    )


def _shard_at(offset: Column, n_shards: int) -> Column:
    """Return the shard containing byte ``offset`` when ``total`` bytes are split evenly."""
    return F.call_function(
        "div", offset.cast("decimal(20, 0)") * n_shards, F.col("total")
    ).cast("int")


def _midpoint_offset() -> Column:
    return F.col("offset") + F.shiftright("size", 1)


def _find_small_boundary_groups(prefix_sums: DataFrame, n_shards: int) -> DataFrame:
    """Find groups that span a shard boundary but are no larger than the largest row (at most one per boundary)."""
    extents = prefix_sums.groupBy("group", "total", "largest").agg(
        F.min("offset").alias("offset"), F.sum("size").alias("size")
    )
    spans_boundary = _shard_at(F.col("offset"), n_shards) != _shard_at(
        F.col("offset") + F.col("size") - 1, n_shards
    )
    return extents.filter(spans_boundary & (F.col("size") <= F.col("largest"))).select(
        "group", _shard_at(_midpoint_offset(), n_shards).alias("group_shard")
    )


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group_key: Column, sort_key: Column
) -> DataFrame:
    """Add a 0-based ``shard`` and a gapless 0-based ``slot`` within it, replacing any columns with those names.

    Shards are contiguous when ordered by ``group_key`` and then ``sort_key``, and each differs from an
    even split by at most the largest row's ``size``. A group stays in one shard unless that would break
    this bound: it is split only if it is larger than the largest row and spans a shard boundary.

    Nulls sort first, and a size that is null or below 1 counts as 1. Tied rows, including duplicates,
    get consecutive slots. Small inputs may leave some shards empty, and empty input yields an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sized_rows = df.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        F.struct(group_key.alias("value")).alias("group"),
        sort_key.alias("member"),
    )
    prefix_sums = _with_prefix_sums(sized_rows)
    boundary_groups = F.broadcast(
        write_staging_table(_find_small_boundary_groups(prefix_sums, n_shards))
    )
    shard = F.coalesce("group_shard", _shard_at(_midpoint_offset(), n_shards))
    sharded = prefix_sums.join(boundary_groups, "group", "left").withColumn(
        "shard", shard
    )
    shard_starts = F.broadcast(
        write_staging_table(
            sharded.groupBy("shard").agg(F.min("position").alias("first"))
        )
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    slot = (F.col("position") - F.col("first")).alias("slot")
    return sharded.join(shard_starts, "shard").select(*passthrough_cols, "shard", slot)


def _stored_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for its terminator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def build_shard_manifest(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` without shuffling the text.

    Documents with identical text form one group in ``assign_shards``. Null text is treated as empty.
    """
    metadata = docs.select(
        "doc_id",
        _stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    return assign_shards(
        write_staging_table(metadata),
        n_shards,
        F.col("size"),
        F.col("text_hash"),
        F.col("doc_id"),
    ).drop("text_hash")


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write ``docs`` to a new Parquet table partitioned by shard, matching the ``build_shard_manifest`` assignment."""
    sharded = assign_shards(
        docs, n_shards, _stored_size(), F.xxhash64(text_or_empty()), F.col("doc_id")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
