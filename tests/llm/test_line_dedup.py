"""Tests for line deduplication against hand-computed cases and the reference SQL."""

from loadledger.llm import queries
from loadledger.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    as_on_a_cluster,
    run_corpus_sql,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
)

NOTICE = "This notice is just forty code points: é"


def test_line_in_five_documents_is_kept_only_in_last_document(spark):
    rows = [
        (1, f"a\n{NOTICE}\nb"),
        (2, f" \t{NOTICE.replace('This', 'THIS')}\x0b\r\n"),
        (3, NOTICE),
        (4, f"{NOTICE}\n{NOTICE}\nc"),
        (5, f"{NOTICE}\n{NOTICE}"),
        (6, NOTICE.replace("é", "É")),
        (7, f"{NOTICE}\xa0"),
        (None, f"d\n{NOTICE}"),
    ]
    assert len(NOTICE) == 40
    assert sort_rows(dedup_lines(make_documents_df(spark, rows)).collect()) == [
        (1, "a\nb", 3, 1),
        (2, "", 2, 1),
        (3, "", 1, 1),
        (4, "c", 3, 2),
        (*rows[4], 2, 0),
        (*rows[5], 1, 0),
        (*rows[6], 1, 0),
        (None, "d", 2, 1),
    ]


def test_preserves_short_lines_infrequent_lines_and_edge_case_rows(spark):
    rows = [(doc_id, NOTICE[1:]) for doc_id in range(9)] + [
        (doc_id, NOTICE) for doc_id in range(10, 14)
    ] * 2
    docs = make_documents_df(spark, rows + make_edge_case_documents(100))
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes and sort_rows(
        deduped_df.collect()
    ) == sort_rows(docs.collect())
    assert sort_rows(dedup_lines(docs.filter("doc_id in (100, 101)")).collect()) == [
        (100, None, 1, 0),
        (101, "", 1, 0),
    ]


def test_handles_skewed_line_and_large_document(spark):
    rows = [
        (0, f"{NOTICE}\nx\n" * 20_000),
        *((doc_id, f"{doc_id}\n{NOTICE}") for doc_id in range(1, 3_000)),
    ]
    with as_on_a_cluster(spark):
        text_by_id = dict(
            dedup_lines(make_documents_df(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
    assert text_by_id == {
        0: "x\n" * 20_000,
        **{doc_id: str(doc_id) for doc_id in range(1, 2_999)},
        2_999: rows[-1][1],
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries.REPEATED_LINE_REMOVAL_SQL)
    assert sum(expected["n_dropped"].to_pylist())
    assert_same_rows(queries.repeated_line_removal(spark, sample_dir), expected)
