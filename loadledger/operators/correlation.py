"""Group tables with correlated hourly load using an exact similarity join.

A shape is a curve that has been mean-centred and scaled to unit length. Two shapes are linked (correlation
of at least ``r``) if and only if the angle between them is at most ``acos(r)``. Shapes are partitioned into
cells by their nearest pivot and their angle from it. For a pair of cells, the triangle inequality often
proves that either none or all of their shape pairs are linked, so no dot products are needed.

Identical shapes are deduplicated before comparison. The cells of the remaining pairs are split into blocks
of bounded size, and a task multiplies a pair of blocks (a tile). Instead of every linked pair, it emits
each shape's link count and one edge per shape to preserve the tile's connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.config import Lookback
from loadledger.functions.clock import HOUR, bucket_number
from loadledger.functions.metrics import CONSUMED
from loadledger.functions.names import base_table
from loadledger.operators.components import find_connected_components
from loadledger.operators.joins import join_totals, create_literal_df
from loadledger.operators.usage import build_dense_curves, filter_valid_samples
from loadledger.sources.workspace import checkpoint

SHAPES_PER_BLOCK = 2_000
# Pivots are chosen from a sample. They affect only how many comparisons are pruned, never the result.
PIVOT_SAMPLE = 4_000
MAX_PIVOTS = 128
# Ring boundaries around a pivot, as multiples of the threshold angle. Shapes in the first ring are all mutually linked.
RING_EDGES = (0.49, 0.75, 1.5)
# Tolerance in radians, larger than any rounding error in an angle.
_ANGLE_SLACK = 1e-5
# Coarse enough to make rescaled copies of a curve equal, while changing a correlation by less than 1e-10.
_SHAPE_DECIMALS = 12
_LINK_SUMMARY_COLUMNS = "leader string, anchor string, links bigint"


def _normalize_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        curves = batch["curve"].flatten().to_numpy().reshape(batch.num_rows, -1)
        shapes = curves - curves.mean(axis=1, keepdims=True)
        shapes /= np.abs(shapes).max(axis=1, keepdims=True)
        shapes = (
            np.around(
                shapes / np.linalg.norm(shapes, axis=1, keepdims=True), _SHAPE_DECIMALS
            )
            + 0.0
        )
        serialized = pa.array([shape.tobytes() for shape in shapes], pa.binary())
        yield pa.record_batch({"table": batch["base_table_name"], "shape": serialized})


def _as_matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(shapes.to_pylist())).reshape(len(shapes), -1)


def _pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(left @ right.T, -1, 1))


def _unpack_block(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    leaders, copies, shapes = members.values.flatten()
    return leaders.to_numpy(zero_copy_only=False), copies.to_numpy(), _as_matrix(shapes)


def _find_component_anchors(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with its component's first row, or -1 if isolated."""
    row_anchors = np.full(adjacency.shape[0], -1)
    column_anchors = np.full(adjacency.shape[1], -1)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        rows = [start] if row_anchors[start] < 0 else []
        while len(rows):
            row_anchors[rows] = start
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_anchors < 0))
            column_anchors[columns] = start
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_anchors < 0))
    return row_anchors, column_anchors


def _build_link_summary(
    leaders: np.ndarray, anchors: np.ndarray, links: np.ndarray
) -> pa.RecordBatch:
    link_summary = pa.record_batch(
        {"leader": leaders, "anchor": anchors, "links": links}
    )
    return link_summary.filter(pa.array(links > 0))


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each linked shape's link count (``links``) and component ``anchor`` within each tile."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_same_block, left, right in zip(
                batch["same"].to_pylist(), batch["left"], batch["right"]
            ):
                left_leaders, left_copies, left_shapes = _unpack_block(left)
                right_leaders, right_copies, right_shapes = _unpack_block(right)
                adjacency = left_shapes @ right_shapes.T >= threshold
                left_anchors, right_anchors = _find_component_anchors(adjacency)
                yield _build_link_summary(
                    left_leaders, left_leaders[left_anchors], adjacency @ right_copies
                )
                if not is_same_block:
                    yield _build_link_summary(
                        right_leaders,
                        left_leaders[right_anchors],
                        left_copies @ adjacency,
                    )

    return tiles.mapInArrow(compare_batches, _LINK_SUMMARY_COLUMNS)


def _choose_pivots(
    shapes: DataFrame, threshold_angle: float, max_pivots: int
) -> np.ndarray:
    """Choose pivots greedily: take the centroid of a sample's densest cluster, remove that cluster and repeat."""
    sample = _as_matrix(
        shapes.orderBy("digest").limit(PIVOT_SAMPLE).select("shape").toArrow()["shape"]
    )
    adjacency = sample @ sample.T >= math.cos(threshold_angle / 2)
    is_unassigned = np.ones(len(sample), bool)
    pivots = []
    np.fill_diagonal(adjacency, True)
    while is_unassigned.any() and len(pivots) < max_pivots:
        densest = np.argmax(
            np.count_nonzero(adjacency & is_unassigned, axis=1) * is_unassigned
        )
        cluster = is_unassigned & (
            sample @ sample[densest] >= math.cos(min(threshold_angle, 1)) - _ANGLE_SLACK
        )
        pivots.append(sample[cluster].sum(axis=0))
        is_unassigned &= ~cluster
    return np.array(pivots) / np.linalg.norm(pivots, axis=1, keepdims=True)


def _assign_cells(
    shapes: DataFrame, pivots: np.ndarray, threshold_angle: float
) -> DataFrame:
    """Add each shape's ``angle`` from its nearest pivot and a ``cell`` ID that encodes the pivot and the ring."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _pairwise_angles(_as_matrix(batch["shape"]), pivots)
            rings = np.searchsorted(
                np.multiply(RING_EDGES, threshold_angle), angles.min(axis=1)
            )
            assigned = batch.append_column(
                "cell", pa.array(rings * len(pivots) + angles.argmin(axis=1))
            )
            yield assigned.append_column("angle", pa.array(angles.min(axis=1)))

    schema = "leader string, copies bigint, shape binary, cell bigint, angle double"
    return shapes.select("leader", "copies", "shape").mapInArrow(assign_batches, schema)


def plan_comparisons(
    shapes: DataFrame, threshold: float, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate tiles to compare and the link summary for cell pairs known to be fully linked."""
    spark = shapes.sparkSession
    threshold_angle = math.acos(threshold)
    # More pivots improve pruning but create more tiles, so scale the pivot count with the number of shapes.
    pivots = _choose_pivots(
        shapes, threshold_angle, min(math.ceil(shapes.count() / block_size), MAX_PIVOTS)
    )
    assigned = checkpoint(_assign_cells(shapes, pivots, threshold_angle))
    cell_stats = assigned.groupBy("cell").agg(
        F.count("*"), F.sum("copies"), F.min("leader"), F.min("angle"), F.max("angle")
    )
    # Safe to collect: there is at most one cell per pivot and ring.
    cells, shape_counts, table_counts, leaders, inner_radii, outer_radii = map(
        np.array, zip(*cell_stats.collect())
    )

    pivot_angles = _pairwise_angles(
        pivots[cells % len(pivots)], pivots[cells % len(pivots)]
    )
    ring_gaps = inner_radii[:, None] - pivot_angles - outer_radii
    lower_bounds = np.maximum.reduce(
        [pivot_angles - outer_radii[:, None] - outer_radii, ring_gaps, ring_gaps.T]
    )
    is_fully_linked = (
        pivot_angles + outer_radii[:, None] + outer_radii
        < threshold_angle - _ANGLE_SLACK
    )
    is_fully_linked &= is_fully_linked.T
    is_candidate = (
        ~is_fully_linked
        & (lower_bounds <= threshold_angle + _ANGLE_SLACK)
        & (cells[:, None] <= cells)
    )

    block_counts = np.ceil(shape_counts / block_size).astype(int)
    cell_rows = zip(
        cells.tolist(),
        block_counts.tolist(),
        leaders.tolist(),
        (is_fully_linked @ table_counts).tolist(),
    )
    cell_lookup = F.broadcast(
        create_literal_df(
            spark,
            list(cell_rows),
            "cell bigint, parts int, anchor string, links bigint",
        )
    )
    assigned = assigned.join(cell_lookup, "cell")
    cell_edges = [
        (*leaders[pair].tolist(), 0) for pair in np.argwhere(np.triu(is_fully_linked))
    ]
    known_links = assigned.filter("links > 0").select("leader", "anchor", "links")
    known_links = known_links.unionByName(
        create_literal_df(spark, cell_edges, _LINK_SUMMARY_COLUMNS)
    )

    block_key = F.struct(
        "cell", F.pmod(F.xxhash64("leader"), F.col("parts")).alias("part")
    )
    members = F.collect_list(F.struct("leader", "copies", "shape"))
    blocks = checkpoint(
        assigned.groupBy(block_key.alias("block")).agg(members.alias("members"))
    )
    candidate_pairs = F.broadcast(
        create_literal_df(
            spark,
            cells[np.argwhere(is_candidate)].tolist(),
            "cell bigint, other bigint",
        )
    )
    tiles = (
        blocks.select(F.col("block").alias("left_block"), "block.cell")
        .join(candidate_pairs, "cell")
        .join(
            blocks.select(
                F.col("block").alias("right_block"), F.col("block.cell").alias("other")
            ),
            "other",
        )
        .filter(F.col("left_block") <= F.col("right_block"))
        .join(blocks.toDF("left_block", "left"), "left_block")
        .join(blocks.toDF("right_block", "right"), "right_block")
        .select(
            (F.col("left_block") == F.col("right_block")).alias("same"), "left", "right"
        )
    )
    return tiles, known_links


def group_correlated_curves(
    curves: DataFrame, threshold: float, block_size: int = SHAPES_PER_BLOCK
) -> DataFrame:
    """Group tables into connected components by correlation. Each ``curve`` must cover whole days and be non-constant."""
    tables = curves.mapInArrow(_normalize_curves, "table string, shape binary")
    tables = checkpoint(tables.withColumn("digest", F.sha2("shape", 256)))
    shapes = checkpoint(
        tables.groupBy("digest").agg(
            F.min("table").alias("leader"),
            F.count("*").alias("copies"),
            F.first("shape").alias("shape"),
        )
    )
    if shapes.isEmpty():
        link_summary = create_literal_df(curves.sparkSession, [], _LINK_SUMMARY_COLUMNS)
    else:
        tiles, known_links = plan_comparisons(shapes, threshold, block_size)
        link_summary = checkpoint(
            _compare_tiles(tiles, threshold).unionByName(known_links)
        )
    # A shape's self-link counts every table with that shape, so subtract one to exclude the table itself.
    links = link_summary.groupBy("leader").agg((F.sum("links") - 1).alias("link_count"))
    roots = find_connected_components(
        link_summary, "leader", "anchor"
    ).withColumnRenamed("node", "leader")
    grouped = shapes.join(roots, "leader", "left").withColumn(
        "group_name", F.coalesce("root", "leader")
    )
    group_sizes = grouped.groupBy("group_name").agg(F.sum("copies").alias("group_size"))
    return tables.join(
        join_totals(grouped.join(links, "leader"), group_sizes, "group_name"), "digest"
    ).select(
        F.col("table").alias("base_table_name"),
        "group_name",
        "group_size",
        "link_count",
    )


def find_correlated_groups(
    samples: DataFrame, lookback: Lookback, threshold: float
) -> DataFrame:
    """Find correlated groups among tables whose load is non-constant and positive in at least half the lookback hours."""
    consumed = filter_valid_samples(samples, CONSUMED, lookback=lookback)
    hour_index = bucket_number("ts", HOUR, lookback.start_second)
    curves = build_dense_curves(consumed, [base_table()], hour_index, lookback.hours)
    is_active = F.size(F.filter("curve", lambda units: units > 0)) * 2 >= lookback.hours
    return group_correlated_curves(
        curves.filter(is_active & (F.array_min("curve") < F.array_max("curve"))),
        threshold,
    )
