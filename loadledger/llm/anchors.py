"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor points of a covering code.

Every word has a codeword, its *home* anchor, within the code's covering radius. If a word also
*probes* every anchor within that radius plus the threshold, it is co-located with each word within the
threshold at that word's home anchor (Afrati et al., 2014).

A code over all 64 bits would need thousands of probes for a threshold of 3. But two fingerprints within
``d`` bits are within ``d // 2`` in one of their halves, so each half is covered separately by the
perfect Hamming code of length 31 and radius 1. That gives 2**27 anchors and 32 probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.llm.batches import map_arrow_partitions
from loadledger.llm.forests import EDGE_SCHEMA, spanning_forests
from loadledger.operators.joins import broadcast_if_small, create_literal_df
from loadledger.sources.workspace import write_staging_table

MAX_DISTANCE_LIMIT = 7
TILE_SIZE = 1024

_CODE_LENGTH = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1


def _syndrome(word: Column) -> Column:
    """Compute the syndrome, the XOR of the 1-based positions of a word's set bits. It is 0 only for codewords."""
    masks = (
        sum(1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> check & 1)
        for check in range(_CHECK_BITS)
    )
    return reduce(
        add,
        (
            F.bit_count(word.bitwiseAND(mask)) % 2 * 2**check
            for check, mask in enumerate(masks)
        ),
    )


def _build_flip_masks(spark: SparkSession, threshold: int) -> DataFrame:
    """Build a lookup table from ``syndrome`` to the ``flip`` masks that map a word to its home and probe anchors."""
    mask_rows = [
        (
            reduce(xor, (bit + 1 for bit in bits), 0),
            sum(1 << bit for bit in bits),
            is_home,
        )
        for is_home, radius in (
            (True, _COVERING_RADIUS),
            (False, _COVERING_RADIUS + threshold),
        )
        for distance in range(radius + 1)
        for bits in combinations(range(_CODE_LENGTH), distance)
    ]
    return create_literal_df(
        spark, mask_rows, "syndrome int, flip long, is_home boolean"
    )


def assign_anchors(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Expand each ``fingerprint`` into one row per probed ``anchor``, plus one for each of its two home anchors."""
    if not 0 <= max_distance <= MAX_DISTANCE_LIMIT:
        raise ValueError(f"the distance must be 0 to {MAX_DISTANCE_LIMIT} bits")
    words = (
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND(2**_CODE_LENGTH - 1)
        for shift in (0, 32)
    )
    halves_df = fingerprints_df.select(
        "fingerprint", F.posexplode(F.array(*words)).alias("half", "word")
    )
    masks_df = F.broadcast(
        _build_flip_masks(fingerprints_df.sparkSession, max_distance // 2)
    )
    anchor = F.col("word").bitwiseXOR(F.col("flip")) * 2 + F.col("half")
    joined_df = halves_df.withColumn("syndrome", _syndrome(F.col("word"))).join(
        masks_df, "syndrome"
    )
    return joined_df.select(anchor.alias("anchor"), "fingerprint", "is_home")


def _assign_tiles(anchors_df: DataFrame, tile_size: int) -> DataFrame:
    """Split each skewed anchor into a grid of tiles, each with about ``tile_size`` home rows and as many probe rows."""
    n_rows, n_cols = (
        F.ceil(F.count_if(condition) / tile_size)
        for condition in (F.col("is_home"), ~F.col("is_home"))
    )
    grids_df = anchors_df.groupBy("anchor").agg(
        F.greatest(n_rows, F.lit(1)).alias("rows"), n_cols.alias("columns")
    )
    skewed_df = broadcast_if_small(write_staging_table(grids_df.filter("columns > 1")))
    n_rows, n_cols = (F.coalesce(name, F.lit(1)) for name in ("rows", "columns"))
    row_idx, col_idx = (
        F.pmod(F.xxhash64("fingerprint"), count) for count in (n_rows, n_cols)
    )
    row_tiles = F.sequence(row_idx * n_cols, (row_idx + 1) * n_cols - 1)
    col_tiles = F.sequence(col_idx, n_rows * n_cols - 1, n_cols)
    tile = F.explode(F.when(F.col("is_home"), row_tiles).otherwise(col_tiles))
    return anchors_df.join(skewed_df, "anchor", "left").select(
        "anchor", tile.alias("tile"), "fingerprint", "is_home"
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    changes = np.diff(batch["anchor"].to_numpy(), prepend=-1) | np.diff(
        batch["tile"].to_numpy(), prepend=-1
    )
    return np.flatnonzero(changes)


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans multiple batches."""
    pending_tile: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending_tile, batch])
        last_start = _tile_starts(combined)[-1]
        pending_tile = [combined[last_start:]]
        if last_start:
            yield combined[:last_start]
    yield from pending_tile


def _find_close_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in _align_batches_to_tiles(batches):
        fingerprints, is_home = batch["fingerprint"].to_numpy(), batch[
            "is_home"
        ].to_numpy(zero_copy_only=False)
        starts = _tile_starts(batch)
        has_distinct_pair = np.minimum.reduceat(
            fingerprints, starts
        ) != np.maximum.reduceat(fingerprints, starts)
        tile_bounds = np.column_stack([starts, np.append(starts[1:], len(batch))])
        for start, stop in tile_bounds[
            has_distinct_pair & np.logical_or.reduceat(is_home, starts)
        ].tolist():
            home_fps, probe_fps = (
                fingerprints[start:stop][is_home[start:stop] == flag]
                for flag in (True, False)
            )
            distances = np.bitwise_count(
                (home_fps[:, None] ^ probe_fps).view(np.uint64)
            )
            home_idx, probe_idx = np.nonzero(
                (distances <= max_distance) & (home_fps[:, None] < probe_fps)
            )
            if len(home_idx):
                yield np.stack([probe_fps[probe_idx], home_fps[home_idx]])


def _find_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    return spanning_forests(_find_close_pairs(max_distance, batches))


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build edges with the same connected components as all distinct fingerprint pairs within ``max_distance`` bits.

    Each task returns spanning forests of the pairs it finds, so dense clusters produce few edges.
    """
    tiles_df = _assign_tiles(assign_anchors(fingerprints_df, max_distance), tile_size)
    partitioned_df = tiles_df.repartition("anchor", "tile").sortWithinPartitions(
        "anchor", "tile"
    )
    return map_arrow_partitions(
        partitioned_df, partial(_find_spanning_edges, max_distance), EDGE_SCHEMA
    )
