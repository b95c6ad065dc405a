"""Tests for SimHash fingerprints, anchors and near-duplicate groups against an all-pairs Python reference."""

import random

import numpy as np
import pytest
import xxhash

from loadledger.llm import forests, queries
from loadledger.llm.anchors import assign_anchors, build_fingerprint_edges
from loadledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from loadledger.operators.joins import create_literal_df
from tests.llm.corpora import (
    as_on_a_cluster,
    run_corpus_sql,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_component_roots(fingerprints, max_distance):
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    roots = {}
    nodes = np.array(sorted(set(fingerprints)), np.int64)
    for root in nodes.tolist():
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += nodes[
                    np.bitwise_count((nodes ^ node).view(np.uint64)) <= max_distance
                ].tolist()
    return roots


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_roots(fingerprints, 3)
    group_ids = {}
    for doc_id, fingerprint in sort_rows(
        (doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)
    ):
        yield doc_id, fingerprint, group_ids.setdefault(roots[fingerprint], doc_id)


def test_counts_each_shingle_once_across_text_chunks():
    for text in (
        generate_text(random.Random(14), 450_000),
        "a" + " " * 3_000_000 + "B",
        "a b" + " " * 2_000_000 + "c d",
    ):
        assert simhash(text.encode()) == reference_fingerprint(text)


def test_fingerprint_has_two_home_anchors_and_at_most_32_probes(spark):
    rng = random.Random(15)
    fingerprints_df = create_literal_df(
        spark, [(signed(rng.getrandbits(64)),) for _ in range(300)], "fingerprint long"
    )
    counts = (
        assign_anchors(fingerprints_df, 3)
        .groupBy("fingerprint", "is_home")
        .count()
        .collect()
    )
    assert len(counts) == 600 and all(
        count == 2 if is_home else count <= 32 for _, is_home, count in counts
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_side", "links_per_task"),
    [(3, 16, 400), (1, 1024, 10**6), (5, 64, 10**6)],
)
def test_connected_components_match_all_pairs_reference(
    spark, max_distance, tile_side, links_per_task
):
    rng, values = random.Random(max_distance), {0, 2**63, 2**64 - 1}

    def flip_random_bits(bits, distance, bit_width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), distance))

    for _ in range(150):
        values |= {
            (bits := rng.getrandbits(64)),
            flip_random_bits(bits, rng.randint(max_distance - 1, max_distance + 1)),
        }
    values |= {
        flip_random_bits(bits, rng.randint(0, 6), bit_width=20) for _ in range(300)
    }
    for _ in range(20):
        values.add(bits := flip_random_bits(bits, max_distance))
    fingerprints_df = create_literal_df(
        spark, [(signed(value),) for value in values], "fingerprint long"
    )
    roots_df = forests.find_component_roots(
        build_fingerprint_edges(fingerprints_df, max_distance, tile_side),
        links_per_task,
    )
    expected = reference_component_roots(map(signed, values), max_distance)
    assert sorted(roots_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_partial_spanning_forests_preserve_connectivity(monkeypatch):
    chain = np.random.default_rng(16).permutation(200)
    edges = [np.array([[left], [right]]) for left, right in zip(chain, chain[1:])]
    monkeypatch.setattr(forests, "LINKS_AT_ONCE", 30)
    partial_forests = list(forests.spanning_forests(edges * 2))
    (merged_forest,) = forests.spanning_forests([np.hstack(partial_forests)])
    assert len(partial_forests) > 1 and merged_forest.tolist() == [
        list(range(1, 200)),
        [0] * 199,
    ]


def test_keeps_one_row_per_group_with_duplicates_near_duplicates_and_edge_cases(spark):
    rng = random.Random(17)
    original = generate_text(rng, 900)
    rows = [
        (
            n,
            (
                f"{original} {generate_text(rng, n % 5)}"
                if n % 3
                else generate_text(rng, 50)
            ),
        )
        for n in range(90)
    ]
    rows += [(95, original.upper()), (None, original), *make_edge_case_documents(100)]
    docs = make_documents_df(spark, rows)
    expected = list(reference_duplicate_groups(rows))
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 1}) > 1
    )
    assert sort_rows(find_near_duplicate_groups(docs).collect()) == expected

    deduped_df = drop_near_duplicates(docs)
    roots = reference_component_roots((row[1] for row in expected), 3)
    assert deduped_df.columns == docs.columns
    representatives = [
        (row.doc_id, roots[reference_fingerprint(row.text)])
        for row in deduped_df.collect()
    ]
    assert sort_rows(representatives) == sort_rows(
        {(group_id, roots[fingerprint]) for _, fingerprint, group_id in expected}
    )


def test_drop_near_duplicates_shuffles_text_once(spark, capsys):
    with as_on_a_cluster(spark):
        drop_near_duplicates(make_documents_df(spark, [(1, "a"), (2, "b")])).explain()
    post_join_plan = capsys.readouterr().out.partition("SortMergeJoin")[0]
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in run_corpus_sql(
            sample_dir, "SELECT doc_id, text FROM documents"
        ).to_pylist()
    ]
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_duplicate_groups(rows)
    ]
    assert sorted(queries.simhash_components(spark, sample_dir).collect()) == expected
