"""Test the hidden Markov model against sums over all state paths, and its scores against direct token counts."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from loadledger.llm import queries
from loadledger.llm.hmm import (
    SYMBOL_DTYPE,
    Hmm,
    expected_counts,
    log10_likelihoods,
    train_hmm,
)
from loadledger.llm.language_model import (
    WORD_CLASSES,
    _score_by_lexicon,
    score_documents,
    train_language_model,
)
from loadledger.operators.joins import create_literal_df
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

RNG = np.random.default_rng(1)
MODEL = Hmm(
    RNG.dirichlet(np.ones(3)),
    RNG.dirichlet(np.ones(3), 3),
    RNG.dirichlet(np.ones(4), 3).T,
)
SEQUENCES = [
    np.array(symbols, SYMBOL_DTYPE)
    for symbols in ([0, 3, 3, 1, 2], [2, 2, 0], [1, 0, 3], [3])
]


def enumerate_state_paths(sequence):
    for path in product(range(3), repeat=len(sequence)):
        transition_probs = MODEL.transition[list(path[:-1]), list(path[1:])]
        yield path, MODEL.initial[path[0]] * transition_probs.prod() * MODEL.emission[
            sequence, path
        ].prod()


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), b""]


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(sequence)))
        for sequence in SEQUENCES[::-1]
    ]
    assert log10_likelihoods(MODEL, SEQUENCES[::-1]) == pytest.approx(expected)


def test_scaling_prevents_underflow_on_long_sequence():
    uniform_model = MODEL._replace(emission=np.full((4, 3), 0.25))
    assert log10_likelihoods(
        uniform_model, [np.zeros(20_000, SYMBOL_DTYPE)]
    ) == pytest.approx([20_000 * math.log10(0.25)])


def test_expected_counts_match_weighted_sum_over_all_paths():
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        total_prob = sum(prob for _, prob in enumerate_state_paths(sequence))
        for path, prob in enumerate_state_paths(sequence):
            np.add.at(
                expected,
                ([0, *(1 + state for state in path[:-1])], path),
                prob / total_prob,
            )
            np.add.at(expected, (4 + sequence, path), prob / total_prob)
    assert expected_counts(MODEL, SEQUENCES) == pytest.approx(expected)


def test_training_increases_likelihood_independently_of_partitioning(spark):
    sequences = [
        RNG.choice([0, 1] if i % 2 else [2, 3], 40).astype(SYMBOL_DTYPE)
        for i in range(30)
    ]
    sequences_df = create_literal_df(
        spark, [(sequence.tobytes(),) for sequence in sequences], "symbols binary"
    )
    counts = np.bincount(np.concatenate(sequences))

    def train_and_score(num_partitions, passes):
        return log10_likelihoods(
            train_hmm(sequences_df.coalesce(num_partitions), counts, 4, passes, 0),
            sequences,
        ).sum()

    assert (
        train_and_score(1, 0)
        < train_and_score(1, 1)
        < train_and_score(1, 3)
        == pytest.approx(train_and_score(4, 3), rel=1e-4)
    )


def test_counts_are_exact_and_scores_are_independent_of_broadcast_lexicon_size(spark):
    rng = random.Random(2)
    train_rows = [
        (doc_id, generate_text(rng, 60)) for doc_id in range(20)
    ] + make_edge_case_documents(100)
    eval_rows = [*train_rows, (200, "never seen KA lo"), (201, generate_text(rng, 50))]
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))

    def compute_base_score(tokens):
        return sum(
            math.log10(
                (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for token in tokens
        )

    tokenized_docs = [(doc_id, tokenize_text(text)) for doc_id, text in eval_rows]
    expected = sort_rows(
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            compute_base_score(tokens),
        )
        for doc_id, tokens in tokenized_docs
    )
    scores = []
    for max_lexicon_size in (20, 10_000):
        model = train_language_model(
            make_documents_df(spark, train_rows),
            3,
            1,
            word_symbols=20,
            listed_words=max_lexicon_size,
        )
        rows = sort_rows(
            score_documents(make_documents_df(spark, eval_rows), model).collect()
        )
        assert (
            model.train_tokens == counts.total()
            and len(model.lexicon.words) <= max_lexicon_size
        )
        assert [row[:4] for row in rows] == [
            (*row[:3], pytest.approx(row[3])) for row in expected
        ]
        scores.append([row[4] for row in rows])
    assert scores[0] == pytest.approx(scores[1], rel=1e-6) and max(scores[0]) < 0

    lexicon = model.lexicon
    symbols, counts = np.append(lexicon.symbols, range(WORD_CLASSES)), np.append(
        lexicon.counts, [0] * WORD_CLASSES
    )
    total_prob_per_state = (
        10 ** lexicon.log10_within_symbol(symbols, counts) @ model.hmm.emission[symbols]
    )
    assert total_prob_per_state == pytest.approx(1)


def test_deduplicates_out_of_lexicon_lookups_across_documents(spark):
    first_word, second_word = "x" * 70, "y" * 70
    docs_df = make_documents_df(
        spark,
        [(doc_id, f"{first_word} {second_word} {first_word}") for doc_id in range(50)],
    )
    docs_df = docs_df.select("doc_id", "text").coalesce(1)
    model = train_language_model(docs_df, 2, 1)
    assert _score_by_lexicon(docs_df, model).selectExpr(
        "explode(new_words)"
    ).collect() == [(first_word,), (second_word,)]
    assert [row.n_known for row in score_documents(docs_df, model).collect()] == [
        4
    ] * 50


def test_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []), passes=1)
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    (row,) = score_documents(make_documents_df(spark, [(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    held_out = scores[scores["held_out"]]
    assert scores["doc_id"].is_unique and 0.1 < len(held_out) / len(scores) < 0.3
    assert set(scores["train_tokens"]) == {
        scores["n_tokens"].sum() - held_out["n_tokens"].sum()
    }
    assert (held_out["score"] > held_out["base_score"]).mean() > 0.95
