"""Tests for blockwise nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from loadledger.llm import queries
from loadledger.llm.neighbours import (
    find_nearest_neighbours,
    quantise,
    prune_candidates,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import run_corpus_sql, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k):
    def find_top_k(query_id):
        query = vectors[query_id]
        candidates = (
            item
            for item in vectors.items()
            if item[0] != query_id and len(item[1]) == len(query)
        )
        return sorted(
            (-math.fsum(np.multiply(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]

    return [
        (query_id, rank, vec_id, pytest.approx(-negated_score, rel=1e-12))
        for query_id in query_ids
        for rank, (negated_score, vec_id) in enumerate(find_top_k(query_id), 1)
    ]


def test_bounds_keep_all_true_neighbours_and_prune_most_pairs():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3_000, 32)) * rng.lognormal(0, 1, (3_000, 1))
    ids = np.arange(len(vectors))
    candidates_per_query = list(
        prune_candidates(quantise(ids[:200], vectors[:200]), quantise(ids, vectors), 10)
    )
    for query_id, candidates in enumerate(candidates_per_query):
        top_k = [
            vec_id
            for vec_id in np.argsort(-vectors @ vectors[query_id])
            if vec_id != query_id
        ][:10]
        assert set(top_k) <= set(candidates) and query_id not in candidates
    assert np.mean([len(candidates) for candidates in candidates_per_query]) < 30


def test_lower_bound_from_earlier_tiles_prunes_more_and_keeps_ties():
    vectors = np.random.default_rng(10).normal(size=(3_100, 32))
    ids = np.arange(3_100)
    scores = vectors[:100] @ vectors[100:].T
    lower_bounds = np.sort(scores, axis=1)[:, -2]
    blocks = quantise(ids[:100], vectors[:100]), quantise(ids[100:], vectors[100:])
    candidates_per_query = list(prune_candidates(*blocks, 10, lower_bounds))
    assert all(
        set(np.flatnonzero(row >= bound)) <= set(candidates)
        for row, bound, candidates in zip(scores, lower_bounds, candidates_per_query)
    )
    assert np.mean([len(candidates) for candidates in candidates_per_query]) < 5


@pytest.mark.parametrize("block_values", [64, 1 << 19])
def test_matches_brute_force_with_many_duplicate_vectors(spark, block_values):
    rng = np.random.default_rng(9)
    values = (rng.normal(size=(600, 8)) * rng.lognormal(0, 1, (600, 1))).astype(
        np.float32
    )
    values[::3] = values[1] * 50
    values[5], values[7] = values[5] * 1e30, values[7] * 1e-30
    vectors = dict(enumerate(values.tolist(), -20))
    embeddings_df = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 10 = 0"), embeddings_df, 7, block_values
    )
    assert sorted(neighbours_df.collect()) == brute_force_knn(
        vectors, range(-20, 580, 10), 7
    )


def test_ignores_invalid_vectors_and_compares_only_matching_dimensions(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 2.0],
        3: [-1.0, -1.0],
        4: [5.0],
        5: [1.0, 1.0, 1.0],
        6: [1.0, 2.0, 3.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (1, [1.0, 0.0]),
        (2, [7.0, 7.0]),
    ]
    embeddings_df = table(spark, rows, EMBEDDING_SCHEMA)
    assert sorted(
        find_nearest_neighbours(embeddings_df, embeddings_df, 20).collect()
    ) == brute_force_knn(valid_vectors, valid_vectors, 20)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], EMBEDDING_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], EMBEDDING_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, single_row_df, 3).collect()
        == find_nearest_neighbours(single_row_df, empty_df, 3).collect()
        == []
    )


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries.EMBEDDING_NEIGHBOURS_SQL)
    assert_same_rows(queries.embedding_neighbours(spark, sample_dir), expected)
