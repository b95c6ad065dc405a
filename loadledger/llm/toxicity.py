"""Score toxicity with a linear softmax classifier over a bag of subword embeddings (Joulin et al., 2017).

A text is represented by the mean embedding of its words' character n-grams, so an unseen misspelling
shares most of its embeddings with the intended word. Spark counts the subwords of the labelled texts and
vectorizes each text; the embeddings and the softmax layer are then trained jointly in NumPy.

Only subwords significantly associated with a label get an embedding. The others stay at zero, so that
noise from ordinary vocabulary doesn't outweigh a few insults in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.llm.batches import map_arrow_partitions, slice_batches
from loadledger.llm.documents import text_or_empty
from loadledger.llm.subwords import BUCKETS, SubwordVectorizer, subword_buckets
from loadledger.sources.workspace import write_staging_table

TOXICITY_THRESHOLD = 0.7

# Maximum number of distinct words per text that count towards a subword, such as inflections of one stem.
_WORDS_COUNTED = 3
# The likelihood-ratio statistic that about one subword in 100,000 reaches by chance.
_SIGNIFICANCE_THRESHOLD = 20.0
# A subword's contrast is the absolute log ratio of its frequencies under the two labels.
_LEAST_CONTRAST, _TYPICAL_CONTRAST = 0.7, 3.0
# Assumed fraction of incorrect labels, which limits the influence of any single label on the fit.
_LABEL_NOISE = 0.01
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 3e-4


class ToxicityModel(NamedTuple):
    buckets: np.ndarray  # [subword], the hash buckets that have an embedding
    embeddings: np.ndarray  # [subword, dimension]
    weights: np.ndarray  # [dimension, label]
    bias: np.ndarray  # [label]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return distinct (``text``, ``toxic``) rows for a deterministic sample of labelled ids, one text per id."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id is not null and toxic in (0, 1)"
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = F.broadcast(
        write_staging_table(
            deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled, "doc_id"
    )
    return (
        labelled.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("text", "toxic")
        .distinct()
    )


def _count_subwords(examples: DataFrame) -> np.ndarray:
    """Count subword occurrences in each text's distinct words, capped per text, as a [label, bucket] array."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros((2, BUCKETS), np.int32)
        for batch in slice_batches(batches, "text"):
            for text, label in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                vocabulary = " ".join(set(text.lower().split()))
                buckets, occurrences = np.unique(
                    np.concatenate(list(subword_buckets(vocabulary))),
                    return_counts=True,
                )
                counts[label, buckets] += np.minimum(occurrences, _WORDS_COUNTED)
        nonzero_buckets = np.flatnonzero(counts.any(axis=0))
        yield nonzero_buckets, *counts[:, nonzero_buckets]

    by_bucket = map_arrow_partitions(
        examples, count_partition, "bucket int, clean int, toxic int"
    ).groupBy("bucket")
    totals = by_bucket.agg(
        *(F.sum(label).cast("int").alias(label) for label in ("clean", "toxic"))
    ).toArrow()
    counts = np.zeros((2, BUCKETS), np.int32)
    counts[:, totals["bucket"].to_numpy()] = (
        totals["clean"].to_numpy(),
        totals["toxic"].to_numpy(),
    )
    return counts


def _select_discriminative_subwords(
    counts: np.ndarray, label_totals: np.ndarray, max_nonzeros: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets and their embedding scales, which increase with contrast."""
    candidates = np.flatnonzero(counts.sum(axis=0) > 1)
    occurrences = counts[:, candidates]
    totals = _WORDS_COUNTED * label_totals[:, None]

    def g_statistic(observed: np.ndarray) -> np.ndarray:
        expected = observed.sum(axis=0) * totals / totals.sum()
        return 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)

    frequencies = (occurrences + totals / totals.sum()) / totals
    contrasts = np.abs(np.log(frequencies[1] / frequencies[0]))
    scores = np.where(
        contrasts >= _LEAST_CONTRAST,
        g_statistic(occurrences) + g_statistic(totals - occurrences),
        0,
    )
    # With very few labels nothing is significant, so fall back to a threshold of half the best score.
    threshold = min(_SIGNIFICANCE_THRESHOLD, scores.max(initial=0) / 2)
    selected = np.argsort(-scores, kind="stable")[
        : np.count_nonzero(scores > threshold)
    ]
    selected = selected[np.cumsum(occurrences[:, selected].sum(axis=0)) <= max_nonzeros]
    return candidates[selected], contrasts[selected] ** 3 / _TYPICAL_CONTRAST**2


def _collect_subword_bags(examples: DataFrame, buckets: np.ndarray) -> pa.Table:
    """Collect each example's label, in-vocabulary ``subwords`` and their relative frequencies (``shares``)."""

    def vectorize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        vectorizer = SubwordVectorizer(buckets)
        for batch in slice_batches(batches, "text"):
            subwords, frequencies = zip(*map(vectorizer.of, batch["text"].to_pylist()))
            yield batch["toxic"], subwords, frequencies

    return map_arrow_partitions(
        examples,
        vectorize_partition,
        "toxic int, subwords array<int>, shares array<float>",
    ).toArrow()


def _fit(
    bags: pa.Table, scales: np.ndarray, dimensions: int, steps: int, seed: int
) -> list[np.ndarray]:
    """Fit embeddings, weights and bias with full-batch Adam. Each embedding is learned in units of its scale.

    Mean pooling and the output layer are both linear, so embeddings are projected before they are pooled.
    """
    labels = np.eye(2)[bags["toxic"].to_numpy()]
    row_ids = pc.list_parent_indices(bags["subwords"]).to_numpy()
    subwords = pc.list_flatten(bags["subwords"]).to_numpy().astype(np.intp)
    values = pc.list_flatten(bags["shares"]).to_numpy() * scales[subwords]

    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (len(scales), dimensions))
    weights = rng.normal(0, 0.1, (dimensions, 2))
    bias = np.log(labels.mean(axis=0))
    parameters = [embeddings, weights, bias]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, steps + 1):
        pooled = [
            np.bincount(row_ids, values * logits[subwords], len(labels))
            for logits in (embeddings @ weights).T
        ]
        predicted = _softmax(np.column_stack(pooled) + bias)
        joint_probs = predicted * np.where(labels == 1, 1 - _LABEL_NOISE, _LABEL_NOISE)
        errors = predicted - joint_probs / joint_probs.sum(axis=1, keepdims=True)
        logit_grads = np.column_stack(
            [
                np.bincount(subwords, values * error[row_ids], len(scales))
                for error in errors.T
            ]
        )
        gradients = [
            logit_grads @ weights.T + _WEIGHT_DECAY * embeddings,
            embeddings.T @ logit_grads + _WEIGHT_DECAY * weights,
            errors.sum(axis=0),
        ]
        for parameter, gradient, (mean, mean_sq) in zip(parameters, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            parameter -= (
                _LEARNING_RATE
                * (mean / (1 - 0.9**step))
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return [embeddings * scales[:, None], weights, bias]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_nonzeros: int = 2_000_000,
    dimensions: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` (0 or 1) from only the text of ``docs``, joined on ``doc_id``.

    Training uses at most ``max_examples`` labelled ids, sampled by hash, and collects at most ``max_nonzeros``
    feature values in total, regardless of text length. Labels with a null id or a value other than 0 or 1
    are ignored. An id with both labels is toxic, one with several texts uses the last in sort order, and
    identical examples are deduplicated. Unless both labels occur, every text is scored with the smoothed
    fraction of toxic examples, which is 0.5 for an empty training set.
    """
    examples = write_staging_table(
        _sample_training_examples(docs, labels, max_examples)
    )
    counts_by_label = dict(examples.groupBy("toxic").count().collect())
    label_totals = np.array([counts_by_label.get(label, 0) for label in (0, 1)])
    if not label_totals.all():
        empty_vocabulary = np.zeros(0, np.intp), np.zeros((0, dimensions))
        return ToxicityModel(
            *empty_vocabulary, np.zeros((dimensions, 2)), np.log(label_totals + 1)
        )
    buckets, scales = _select_discriminative_subwords(
        _count_subwords(examples), label_totals, max_nonzeros
    )
    return ToxicityModel(
        buckets,
        *_fit(
            _collect_subword_bags(examples, buckets), scales, dimensions, steps, seed
        ),
    )


def _toxicity_probability(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buckets, embeddings, weights, bias = broadcast_model.value
        vectorizer = SubwordVectorizer(buckets)
        for texts in batches:
            text_embeddings = np.zeros((len(texts), len(weights)))
            for text_embedding, text in zip(text_embeddings, texts):
                subwords, frequencies = vectorizer.of(text.as_py())
                text_embedding += frequencies @ embeddings[subwords]
            yield pa.array(_softmax(text_embeddings @ weights + bias)[:, 1])

    return predict_toxicity(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the probability (``score``) that its full text is toxic, without a shuffle.

    A text that is null, empty or has no words maps to the zero vector, so it scores like a text with no
    in-vocabulary subwords. Rows are scored independently, including those with null or duplicate ids.
    """
    return docs.select(
        "doc_id", _toxicity_probability(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose ``score_toxicity`` score is below ``threshold``, with all their columns."""
    return docs.filter(_toxicity_probability(docs.sparkSession, model) < threshold)
