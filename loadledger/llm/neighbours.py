"""Find nearest neighbours by inner product, using a block matrix join on int8 codes.

Queries and candidates are hashed into blocks of bounded size and quantised once. For each pair of
blocks (a tile), the product of their codes estimates every inner product to within a bound derived from
the quantisation errors. A candidate is pruned only if ``k`` others, from this tile or earlier ones, are
provably nearer. The remaining candidates are rescored in double precision and merged with heaps, so the
result matches a brute-force search. Neither side is broadcast.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from loadledger.llm.batches import map_arrow_partitions

BLOCK_VALUES = 1 << 19

# Blocks are grouped into stripes, so each block is shuffled once per stripe of the other side, not once per block.
_BLOCKS_PER_STRIPE = 32
_MAX_TASKS = 200_000
_PRODUCTS_PER_BATCH = 1 << 18
_MAX_QUANTISED_VALUE = 127
# Pads every error bound by more than the worst-case floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9

type Neighbour = tuple[
    float, int
]  # (negated score, id), so the nearest neighbour sorts first


class QuantisedBlock(NamedTuple):
    """A block of vectors, each equal to ``scale * code`` plus a residual with norm at most ``error``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedBlock:
    scales = np.abs(vectors).max(axis=1).astype(float) / _MAX_QUANTISED_VALUE
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled)
    norms, errors = (
        scales * np.linalg.norm(matrix, axis=1) for matrix in (scaled, scaled - codes)
    )
    return QuantisedBlock(
        ids,
        vectors,
        codes.astype(np.int8),
        scales,
        norms,
        errors + _ROUNDING_TOLERANCE * norms,
    )


def prune_candidates(
    queries: QuantisedBlock,
    candidates: QuantisedBlock,
    k: int,
    min_scores: np.ndarray | None = None,
) -> Iterator[np.ndarray]:
    """Yield, for each query, the indices of the candidates that may be among its ``k`` nearest.

    ``min_scores`` holds each query's k-th best score from other tiles, or negative infinity if there is none.
    """
    min_scores = (
        np.full(len(queries.ids), -np.inf) if min_scores is None else min_scores
    )
    # Inner products of codes are integers, which floats represent exactly and multiply fastest.
    exact_dtype = (
        np.float32
        if candidates.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    candidate_codes = candidates.codes.T.astype(exact_dtype)
    n_candidates = len(candidates.ids)
    norms_and_errors = np.stack([candidates.norms, candidates.errors])
    kth_index = max(n_candidates - k, 0)
    step = max(_PRODUCTS_PER_BATCH // n_candidates, 1)
    for start in range(0, len(queries.ids), step):
        batch = QuantisedBlock(*(field[start : start + step] for field in queries))
        thresholds = min_scores[start : start + step, None]
        estimates = (
            (batch.codes.astype(exact_dtype) @ candidate_codes)
            * candidates.scales
            * batch.scales[:, None]
        )
        error_bounds = (
            np.column_stack([batch.errors, batch.norms + batch.errors])
            @ norms_and_errors
        )
        is_not_self = batch.ids[:, None] != candidates.ids
        if np.isneginf(thresholds).any():
            lower_bounds = np.where(is_not_self, estimates - error_bounds, -np.inf)
            thresholds = np.maximum(
                thresholds,
                np.partition(lower_bounds, kth_index, axis=1)[:, [kth_index]],
            )
        yield from map(
            np.flatnonzero, is_not_self & (estimates + error_bounds >= thresholds)
        )


def _merge_tile_top_k(
    neighbours: list[list[Neighbour]],
    queries: QuantisedBlock,
    candidates: QuantisedBlock,
    k: int,
) -> None:
    """Merge a tile's candidates into ``neighbours`` in place, pruning by each query's current k-th best score."""
    min_scores = np.array(
        [-top_k[-1][0] if len(top_k) == k else -np.inf for top_k in neighbours]
    )
    for top_k, query, indices in zip(
        neighbours,
        queries.vectors,
        prune_candidates(queries, candidates, k, min_scores),
    ):
        if len(indices):
            # cumsum fixes the summation order, so identical vectors tie exactly regardless of their position.
            scores = np.cumsum(
                candidates.vectors[indices] * query.astype(float), axis=1
            )[:, -1]
            top_k[:] = heapq.nsmallest(
                k,
                chain(top_k, zip((-scores).tolist(), candidates.ids[indices].tolist())),
            )


def _deserialize_block(packed: pa.StructScalar) -> QuantisedBlock:
    flat = QuantisedBlock(
        *(packed[field].values.to_numpy() for field in QuantisedBlock._fields)
    )
    shape = (len(flat.ids), -1)
    return flat._replace(
        vectors=flat.vectors.reshape(shape), codes=flat.codes.reshape(shape)
    )


def _search_tiles(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each query's top ``k`` across consecutive tiles that share a query block, keyed by the block's first id."""
    tiles = (
        tuple(map(_deserialize_block, tile))
        for batch in batches
        for tile in zip(batch["queries"], batch["candidates"])
    )
    for _, block_tiles in groupby(tiles, lambda tile: tile[0].ids[0]):
        neighbours: list[list[Neighbour]] = []
        for queries, candidates in block_tiles:
            neighbours = neighbours or [[] for _ in queries.ids]
            _merge_tile_top_k(neighbours, queries, candidates, k)
        yield queries.ids, neighbours


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Merge each query's partial results with a heap of size ``k``. Rows for the same query must be contiguous."""
    rows = chain.from_iterable(
        zip(batch["query_id"].to_pylist(), batch["nearest"]) for batch in batches
    )
    merged: dict[int, list[Neighbour]] = {}
    for query_id, query_rows in groupby(rows, itemgetter(0)):
        partial_results = (
            zip(*(field.to_pylist() for field in top_k.values.flatten()))
            for _, top_k in query_rows
        )
        merged[query_id] = heapq.nsmallest(k, chain.from_iterable(partial_results))
        if len(merged) * k >= _PRODUCTS_PER_BATCH:
            yield list(merged), list(merged.values())
            merged = {}
    yield list(merged), list(merged.values())


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), embedding.alias("embedding")
    )


class _BlockLayout(NamedTuple):
    """Block and stripe counts for one side of the join, keyed by vector dimension."""

    blocks: dict[int, int]
    stripes: dict[int, int]


def _plan_block_layout(vectors: DataFrame, values_per_block: int) -> _BlockLayout:
    min_splits = math.isqrt(vectors.sparkSession.sparkContext.defaultParallelism) + 1
    counts = vectors.groupBy(F.size("embedding")).count().collect()
    blocks = {
        dim: max(math.ceil(count * dim / values_per_block), min_splits)
        for dim, count in counts
    }
    stripes = {
        dim: max(math.ceil(count / _BLOCKS_PER_STRIPE), min_splits)
        for dim, count in blocks.items()
    }
    return _BlockLayout(blocks, stripes)


def _look_up_by_length(counts: dict[int, int]) -> Column:
    lookup = F.create_map(*map(F.lit, chain.from_iterable(counts.items()))).cast(
        "map<int, int>"
    )
    return lookup[F.col("length")]


def _first_occurrence_indices(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first ``max_copies`` occurrences of each distinct vector."""
    group_ids = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(group_ids, kind="stable")
    return np.sort(
        order[
            np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
            < max_copies
        ]
    )


def _build_blocks(
    vectors: DataFrame,
    layout: _BlockLayout,
    other_layout: _BlockLayout,
    max_copies: int | None = None,
) -> DataFrame:
    """Quantise vectors into blocks and replicate each ``block`` once per stripe on the other side of the join."""

    def serialize_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids = table["vec_id"].to_numpy()
        values = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
        indices = (
            _first_occurrence_indices(values, max_copies) if max_copies else slice(None)
        )
        fields = {
            name: [field.ravel()]
            for name, field in quantise(ids[indices], values[indices])._asdict().items()
        }
        return pa.table(
            {"length": table["length"][:1], "number": table["number"][:1], **fields}
        )

    schema = (
        f"length int, number long, ids array<long>, vectors {vectors.schema['embedding'].dataType.simpleString()}, "
        "codes array<byte>, scales array<double>, norms array<double>, errors array<double>"
    )
    blocks = (
        vectors.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding"))
        .withColumn(
            "number", F.pmod(F.xxhash64("vec_id"), _look_up_by_length(layout.blocks))
        )
        .groupBy("length", "number")
        .applyInArrow(serialize_block, schema)
    )
    return blocks.select(
        "length",
        (F.col("number") % _look_up_by_length(layout.stripes)).cast("int").alias("own"),
        F.explode(
            F.sequence(F.lit(0), _look_up_by_length(other_layout.stripes) - 1)
        ).alias("other"),
        F.struct(*QuantisedBlock._fields).alias("block"),
    )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    values_per_block: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its
    own id, and ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned. Each
    block holds about ``values_per_block`` vector components, regardless of the data.

    Rows are skipped if the id or vector is null, or if the vector is empty, all zeros or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by id,
    keeping the first vector in sort order. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    query_layout = _plan_block_layout(queries, values_per_block)
    candidate_layout = _plan_block_layout(candidates, values_per_block)
    query_blocks = _build_blocks(queries, query_layout, candidate_layout).toDF(
        "length", "row", "column", "queries"
    )
    # Ties between identical vectors go to the smallest ids. Keep k + 1, since one may be the query itself.
    candidate_blocks = _build_blocks(
        candidates, candidate_layout, query_layout, k + 1
    ).toDF("length", "column", "row", "candidates")

    # Block rows are few but compute-heavy, so set the partition count explicitly instead of sizing by bytes.
    join_keys = ["length", "row", "column"]
    n_stripe_pairs = sum(
        count * candidate_layout.stripes.get(dim, 0)
        for dim, count in query_layout.stripes.items()
    )
    n_partitions = min(max(n_stripe_pairs, 1), _MAX_TASKS)
    tiles = query_blocks.repartition(n_partitions, *join_keys).join(
        candidate_blocks.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )

    schema = "query_id long, nearest array<struct<negated_score: double, vec_id: long>>"
    partial_results = map_arrow_partitions(
        tiles.select("queries", "candidates"), partial(_search_tiles, k), schema
    )
    by_query = partial_results.repartition("query_id").sortWithinPartitions("query_id")
    merged = map_arrow_partitions(by_query, partial(_merge_top_k, k), schema)
    return merged.select(
        "query_id", F.posexplode("nearest").alias("place", "near")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "near.vec_id",
        (-F.col("near.negated_score")).alias("score"),
    )
