"""Pipeline tests on a corpus with one test case per stage. The texts and the insult are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loadledger.llm.tables import default_tokenizer_path
from loadledger.sources.workspace import write_staging_table
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)

RNG = random.Random(20)
CLEAN_TEXTS = {n: generate_text(RNG, 60) for n in range(80)}
FOOTER = "All rights reserved by the publishers of this text."
BENCHMARK_TEXT = generate_text(RNG, 25)


def write_corpus(spark, output_dir, rows, labels, benchmark_items):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


@pytest.fixture
def corpus_dir(spark, out):
    rows = [
        (n, f"{text}\n{FOOTER}" if n < 6 else text) for n, text in CLEAN_TEXTS.items()
    ]
    rows += [(n, f"{generate_text(RNG, 60)} nincompoop") for n in range(100, 120)]
    # Document 200 duplicates document 0 only after line deduplication removes the footer from document 0.
    rows += [
        (200, CLEAN_TEXTS[0].upper()),
        (201, f"{generate_text(RNG, 90)} {BENCHMARK_TEXT}"),
        *make_edge_case_documents(300),
    ]
    write_corpus(
        spark,
        out,
        rows,
        [(n, int(n >= 100)) for n in range(120)],
        [(1, BENCHMARK_TEXT)],
    )
    return out


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_dtypes, removed_ids = docs.dtypes, {}
    for stage_name, run_stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, write_staging_table(run_stage(spark, docs, corpus_dir))
        removed_ids[stage_name] = {row.doc_id for row in input_docs.collect()} - {
            row.doc_id for row in docs.collect()
        }
        assert (
            docs.dtypes == expected_dtypes
            and docs.filter("n_chars <> length(text)").isEmpty()
        )
    assert list(removed_ids.values()) == [
        set(range(100, 120)),
        set(),
        {200, 301, 302},
        {201},
    ]

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    encoded = {
        row.doc_id: row.token_ids
        for row in corpus_pipeline.tokenize(spark, docs, corpus_dir).collect()
    }
    for doc_id, text in {
        **CLEAN_TEXTS,
        5: f"{CLEAN_TEXTS[5]}\n{FOOTER}",
        300: "",
    }.items():
        assert encoded[doc_id] == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_corpus_returns_no_rows(spark, out):
    write_corpus(spark, out, [], [], [])
    assert corpus_pipeline.run_pipeline(spark, out).collect() == []
