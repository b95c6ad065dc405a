"""Test the containment search against a brute-force comparison of every document with every benchmark item."""

import random
import re

import pytest

from loadledger.llm import queries
from loadledger.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    run_corpus_sql,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_contamination(rows, items):
    benchmark_shingles = [
        (item_id, item_shingles)
        for item_id, text in set(items)
        if (item_shingles := get_shingles(text))
    ]
    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        negated_scores = [
            (-len(item_shingles & doc_shingles) / len(item_shingles), item_id)
            for item_id, item_shingles in benchmark_shingles
        ]
        matches = sort_rows(score for score in negated_scores if score[0] <= -0.8)
        yield (
            (doc_id, True, len(matches), -matches[0][0], matches[0][1])
            if matches
            else (doc_id, False, 0, 0.0, None)
        )


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_matches_reference_around_containment_threshold_for_all_item_sizes(
    spark, broadcast_rows
):
    rng = random.Random(18)
    template = "which of the following statements is true"
    items = [
        (
            n,
            f"{template * (n % 2)} {generate_text(rng, rng.choice([5, 9, 14, 20, 37, 70, 300]))}",
        )
        for n in range(40)
    ]
    rows = [
        (1_000, template),
        (1_001, f"{generate_text(rng, 20_000)} {items[3][1]}. {items[2][1]}"),
        *make_edge_case_documents(2_000),
    ]
    for n, (_, text) in enumerate(items * 4):
        words = text.split()
        excerpt_length = -(-4 * (len(words) - 4) // 5) + 4 + rng.choice([-1, 0, 0, 9])
        excerpt = ",\n".join(
            words[:excerpt_length] if n % 3 else words[-excerpt_length:]
        ).upper()
        rows.append((n, f"{generate_text(rng, rng.choice([0, 40]))} {excerpt}!"))
    items += [
        items[0],
        (50, None),
        (51, ""),
        (52, "Two words"),
        (53, "ka"),
        (None, "without an id of its own"),
    ]

    expected = sort_rows(reference_contamination(rows, items))
    actual_df = find_contamination(
        make_documents_df(spark, rows),
        table(spark, items, BENCHMARK_SCHEMA),
        broadcast_rows=broadcast_rows,
    )
    assert 0.5 < sum(row[1] for row in expected) / len(expected) < 0.9 and any(
        row[3] == 0.8 for row in expected
    )
    assert sort_rows(actual_df.collect()) == expected


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    item = generate_text(random.Random(19), 20)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"See: {item}"),
            (1, "same id, clean text"),
            (None, item),
            *make_edge_case_documents(100),
        ],
    )
    clean_df = drop_contaminated(docs_df, table(spark, [(1, item)], BENCHMARK_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.collect()) == sort_rows(
        row for row in docs_df.collect() if item not in (row.text or "")
    )


def test_empty_tables(spark):
    rows = [(1, "a b c d e f")]
    assert find_contamination(
        make_documents_df(spark, rows), table(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(1, False, 0, 0.0, None)]
    assert (
        find_contamination(
            make_documents_df(spark, []), table(spark, rows, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries.BENCHMARK_CONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
