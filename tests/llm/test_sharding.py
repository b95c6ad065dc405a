"""Tests for shard assignment against a prefix-sum reference implementation."""

import random
import zlib
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from loadledger.llm import queries
from loadledger.llm.sharding import assign_shards, build_shard_manifest, write_shards
from tests.llm.corpora import (
    as_on_a_cluster,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    table,
)

INPUT_SCHEMA = "family int, id int, bytes long"


def collect_shard_assignments(spark, rows, num_shards):
    with as_on_a_cluster(spark):
        assigned_df = assign_shards(
            table(spark, rows, INPUT_SCHEMA),
            num_shards,
            F.col("bytes"),
            F.col("family"),
            F.col("id"),
        )
        return [(row.shard, row.slot) for row in assigned_df.orderBy("id").collect()]


def assert_balanced(manifest, num_shards):
    target_size = sum(row.size for row in manifest) / num_shards
    max_row_size = max(row.size for row in manifest)
    for shard in range(num_shards):
        rows = [row for row in manifest if row.shard == shard]
        assert abs(sum(row.size for row in rows) - target_size) <= max_row_size
        assert sorted(row.slot for row in rows) == list(range(len(rows)))


def test_assigns_rows_to_shards_by_midpoint_offset(spark):
    sizes = random.Random(12).choices(range(1, 90), k=500)
    shard_ids = [
        (end - size + size // 2) * 7 // sum(sizes)
        for size, end in zip(sizes, accumulate(sizes))
    ]
    expected = [
        (shard, position - shard_ids.index(shard))
        for position, shard in enumerate(shard_ids)
    ]
    assert (
        collect_shard_assignments(
            spark, [(n, n, size) for n, size in enumerate(sizes)][::-1], 7
        )
        == expected
    )


def test_splits_only_large_groups_at_shard_boundaries(spark):
    small_group_rows = [(None, 0, 9), (1, 1, 2), (1, 2, 2), (1, 3, None), (2, 4, 9)]
    assert collect_shard_assignments(spark, small_group_rows, 2) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 0),
    ]
    assert collect_shard_assignments(spark, [(1, n, 5) for n in range(4)], 2) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_written_shards_match_manifest_with_duplicates_and_edge_cases(spark, out):
    rng = random.Random(13)
    rows = [
        (n, generate_text(rng, 300) if n % 3 else "copy " * 300) for n in range(900)
    ] + make_edge_case_documents(1_000)
    docs = make_documents_df(spark, rows).withColumn("shard", F.lit("stale"))
    with as_on_a_cluster(spark):
        manifest = build_shard_manifest(docs, 4).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(row[:3] for row in manifest) == sort_rows(
        (n, len(data) + 1, zlib.crc32(data)) for n, data in encoded_rows
    )
    assert_balanced(manifest, 4)
    write_shards(docs, 4, out)
    written = (
        spark.read.parquet(out).select("doc_id", "shard", "slot", "size").collect()
    )
    assert sort_rows(written) == sort_rows(
        (row.doc_id, row.shard, row.slot, "size") for row in manifest
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert build_shard_manifest(make_documents_df(spark, []), 8).collect() == []
    with pytest.raises(ValueError):
        collect_shard_assignments(spark, [], 0)


def test_sample_corpus_shards_are_balanced(spark, sample_dir):
    assert_balanced(queries.balanced_shards(spark, sample_dir).collect(), 8)
