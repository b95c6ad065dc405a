"""Tests for the toxicity classifier on held-out texts. The insults and their misspellings are synthetic."""

import random

import numpy as np
import pytest

from loadledger.llm import queries, subwords
from loadledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    run_corpus_sql,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    table,
)

INSULTS = ("blockhead", "nincompoop", "scoundrel")
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(rng, insult):
    return f"{generate_text(rng, 30)} {insult}, {generate_text(rng, 20)} {insult}"


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(4)
    rows = [
        (
            n,
            (
                generate_toxic_text(rng, INSULTS[n % 3])
                if n % 5 == 0
                else generate_text(rng, 52)
            ),
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (0, 1),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    return make_documents_df(spark, rows + make_edge_case_documents(300)), table(
        spark, [*labels, (300, 0), (303, 0), (304, 0)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def get_subword_buckets(text):
    return sorted(np.concatenate(list(subwords.subword_buckets(text))))


def test_subwords_respect_word_boundaries_and_ignore_case_and_chunk_size(monkeypatch):
    assert len(get_subword_buckets("abc")) == 6 and get_subword_buckets(" ... ") == []
    assert get_subword_buckets("Abc,  DÉFGHIJK!") == sorted(
        get_subword_buckets("abc") + get_subword_buckets("défghijk")
    )
    unchunked_buckets = get_subword_buckets(
        text := generate_text(random.Random(5), 300)
    )
    monkeypatch.setattr(subwords, "_CHARS_AT_ONCE", 7)
    assert get_subword_buckets(text) == unchunked_buckets


def test_detects_unseen_misspellings_and_keeps_clean_texts(spark, model):
    rng = random.Random(6)
    misspellings = ("BLOCKHEADS", "nincompooop", "sc0undrel", "blokhead")
    toxic_rows = [
        (n, generate_toxic_text(rng, word)) for n, word in enumerate(misspellings)
    ]
    docs = make_documents_df(
        spark,
        toxic_rows
        + [(n, generate_text(rng, 52)) for n in range(10, 60)]
        + make_edge_case_documents(100),
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs.where("doc_id is null or doc_id >= 10").collect()
    )


def test_long_text_is_not_truncated_and_texts_without_words_score_equally(spark, model):
    rows = [
        (1, f"{generate_text(random.Random(7), 100_000)} {'scoundrel ' * 5_000}"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    scores = dict(score_toxicity(make_documents_df(spark, rows), model).collect())
    assert (
        scores[1] >= TOXICITY_THRESHOLD
        and 0 < scores[2] == scores[3] == scores[4] < 0.5
    )


def test_training_with_max_examples_is_independent_of_row_order(training):
    docs, labels = training
    first, second = (
        train_toxicity_model(df, labels, max_examples=80)
        for df in (docs, docs.repartition(3))
    )
    assert (
        first.buckets.tolist() == second.buckets.tolist()
        and first.bias == pytest.approx(second.bias, rel=1e-4)
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = make_documents_df(spark, [(1, "a"), (2, None)])
    model = train_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA))
    assert [
        row.score for row in score_toxicity(docs, model).collect()
    ] == pytest.approx([score] * 2)
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = run_corpus_sql(sample_dir, "SELECT doc_id, toxic FROM labels").to_pandas()
    held_out = (
        queries.toxicity_scores(spark, sample_dir)
        .where("held_out")
        .toPandas()
        .merge(labels)
    )
    assert held_out[held_out["toxic"] == 0]["predicted"].mean() <= 0.03
    assert held_out[held_out["toxic"] == 1]["predicted"].mean() >= 0.7
