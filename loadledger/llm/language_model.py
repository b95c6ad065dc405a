"""Score texts with a hidden Markov language model and a unigram baseline.

Texts are ASCII-lowercased and split on ASCII whitespace, and one end token is appended to each.
Frequent words get a dedicated HMM symbol. All other words are emitted in two steps: the state emits the
word's suffix class, and the class emits the word according to its smoothed corpus count, with unknown
words the least likely. The model size is therefore fixed, while the vocabulary table covers the whole
corpus, grows with it and stays distributed. Its most frequent entries are broadcast, and the rest are
looked up with a join, once per batch slice that contains the word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.llm.batches import columns_ddl, map_arrow_partitions, slice_batches
from loadledger.llm.documents import text_or_empty
from loadledger.llm.hmm import SYMBOL_DTYPE, Hmm, log10_likelihoods, train_hmm
from loadledger.sources.workspace import write_staging_table

WORD_CLASSES = 256
# Additive smoothing for every word plus one unknown word, applied both within a class and in the baseline.
SMOOTHING = 0.5

_SUFFIX_CHARS = 3
_MIN_SYMBOL_COUNT = 8
_MAX_LEXICON_WORD_LENGTH = 64
_TEXT_BYTES_PER_BATCH = 1 << 23
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


class Lexicon(NamedTuple):
    """The broadcast subset of the vocabulary. Symbols below ``WORD_CLASSES`` are suffix classes."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    def log10_within_symbol(
        self, symbols: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each word's log10 probability given its symbol, which is 0 for words with a dedicated symbol."""
        class_totals = self.class_tokens + SMOOTHING * (self.class_words + 1)
        log_probs = np.zeros(len(symbols))
        class_mapped = np.flatnonzero(symbols < WORD_CLASSES)
        log_probs[class_mapped] = np.log10(
            (counts[class_mapped] + SMOOTHING) / class_totals[symbols[class_mapped]]
        )
        return log_probs


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has ``word``, ``word_class`` and ``count``; the end token is the empty string."""

    hmm: Hmm
    lexicon: Lexicon
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and each text's start offset. An appended space yields the empty end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    terminated = pc.if_else(
        pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.flatten(), tokens.offsets.to_numpy()[:-1]


def _word_classes(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
    classes = [
        zlib.crc32(suffix.encode()) % WORD_CLASSES
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(classes, SYMBOL_DTYPE)[suffixes.indices.to_numpy()]


def _look_up_tokens(
    lexicon: Lexicon, tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's symbol and count. The count is 0 for tokens missing from the lexicon."""
    indices = pc.index_in(tokens, lexicon.words).fill_null(-1).to_numpy()
    symbols = np.append(lexicon.symbols, SYMBOL_DTYPE(0))[indices]
    counts = np.append(lexicon.counts, 0)[indices]
    symbols[indices < 0] = _word_classes(tokens.filter(indices < 0))
    return symbols, counts


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            words, counts = pc.value_counts(_tokenize(batch["text"])[0]).flatten()
            yield words, _word_classes(words), counts

    partial_counts = map_arrow_partitions(
        texts, count_partition, "word string, word_class int, count long"
    )
    return partial_counts.groupBy("word", "word_class").agg(
        F.sum("count").alias("count")
    )


def _build_lexicon(
    vocabulary: DataFrame, word_symbols: int, listed_words: int
) -> Lexicon:
    """Collect the most frequent words. Ties are included or excluded together, so row order doesn't matter."""
    is_short = F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH
    histogram = (
        vocabulary.filter(is_short).groupBy("count").agg(F.count("*").alias("words"))
    )
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    counts, n_words = (
        column.to_numpy()
        for column in histogram.toArrow().sort_by([("count", "descending")]).columns
    )

    def get_min_count(max_words: int) -> int:
        return int(counts[np.cumsum(n_words) > max_words].max(initial=0)) + 1

    symbol_cutoff = max(
        get_min_count(min(word_symbols, listed_words)), _MIN_SYMBOL_COUNT
    )
    top_words = vocabulary.filter(
        is_short & (F.col("count") >= get_min_count(listed_words))
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    top_counts = top_words["count"].to_numpy()
    symbol_ids = WORD_CLASSES + np.arange(len(top_words))
    symbols = np.where(
        top_counts >= symbol_cutoff, symbol_ids, top_words["word_class"].to_numpy()
    ).astype(SYMBOL_DTYPE)

    class_tokens, class_words = np.zeros((2, WORD_CLASSES), np.int64)
    class_mapped = vocabulary.filter(~is_short | (F.col("count") < symbol_cutoff))
    for class_id, n_tokens, n_types in (
        class_mapped.groupBy("word_class").agg(F.sum("count"), F.count("*")).collect()
    ):
        class_tokens[class_id], class_words[class_id] = n_tokens, n_types
    return Lexicon(
        top_words["word"].combine_chunks().cast(pa.string()),
        top_counts,
        symbols,
        class_tokens,
        class_words,
    )


def _encode_symbol_sequences(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(tuple(lexicon))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            tokens, starts = _tokenize(batch["text"])
            symbols, _ = _look_up_tokens(Lexicon(*broadcast_lexicon.value), tokens)
            yield [[sequence.tobytes() for sequence in np.split(symbols, starts[1:])]]

    return map_arrow_partitions(texts, encode_partition, "symbols binary")


def train_language_model(
    docs: DataFrame,
    n_states: int = 16,
    passes: int = 6,
    word_symbols: int = 32_000,
    listed_words: int = 400_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on every token in the ``text`` column, using ``passes`` Baum-Welch iterations.

    At most ``word_symbols`` words get a dedicated symbol. At most ``listed_words`` word counts are
    broadcast; as long as it is at least ``word_symbols``, that limit affects only performance, not scores.
    Null text is treated as empty, and duplicate rows are all counted. Empty input yields a model that
    treats every token as unknown.
    """
    if WORD_CLASSES + word_symbols > np.iinfo(SYMBOL_DTYPE).max:
        raise ValueError(
            f"at most {np.iinfo(SYMBOL_DTYPE).max - WORD_CLASSES} words can have symbols of their own"
        )
    texts = docs.select(text_or_empty().alias("text"))
    vocabulary = write_staging_table(_count_words(texts))
    lexicon = _build_lexicon(vocabulary, word_symbols, listed_words)
    word_counts = lexicon.counts[lexicon.symbols >= WORD_CLASSES]
    symbol_counts = np.concatenate([lexicon.class_tokens, word_counts])
    hmm = train_hmm(
        write_staging_table(_encode_symbol_sequences(texts, lexicon)),
        symbol_counts,
        n_states,
        passes,
        seed,
    )
    distinct_tokens = int(lexicon.class_words.sum()) + len(word_counts)
    return LanguageModel(
        hmm, lexicon, vocabulary, int(symbol_counts.sum()), distinct_tokens
    )


def _assign_token_slots(
    tokens: pa.Array, lengths: np.ndarray
) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Dictionary-encode the tokens of consecutive texts, assigning slots (indices) in order of first appearance.

    Return, for each text, the slot of each token, the first slot unused by earlier texts, and the words it introduces.
    """
    encoded = tokens.dictionary_encode()
    offsets = np.append(0, np.cumsum(lengths))
    slot_offsets = np.append(0, np.maximum.accumulate(encoded.indices.to_numpy()) + 1)[
        offsets
    ]
    new_words = pa.ListArray.from_arrays(slot_offsets, encoded.dictionary)
    return (
        pa.ListArray.from_arrays(offsets, encoded.indices),
        slot_offsets[:-1],
        new_words,
    )


def _score_by_lexicon(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts treating out-of-lexicon words as unknown, and record those words' ``slots`` within each ``slice``."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (tuple(model.lexicon), tuple(model.hmm))
    )
    base_total = model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        lexicon = Lexicon(*broadcast_model.value[0])
        hmm = Hmm(*broadcast_model.value[1])
        for slice_id, batch in enumerate(
            slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH)
        ):
            tokens, starts = _tokenize(batch["text"])
            symbols, counts = _look_up_tokens(lexicon, tokens)
            n_tokens = np.diff(starts, append=len(tokens))
            n_known = np.add.reduceat(counts > 0, starts)
            base_scores = np.add.reduceat(
                np.log10((counts + SMOOTHING) / base_total), starts
            )
            scores = log10_likelihoods(hmm, np.split(symbols, starts[1:]))
            scores += np.add.reduceat(
                lexicon.log10_within_symbol(symbols, counts), starts
            )
            slot_columns = _assign_token_slots(
                tokens.filter(counts == 0), n_tokens - n_known
            )
            yield batch[
                "doc_id"
            ], n_tokens, n_known, base_scores, scores, *slot_columns, np.full(
                len(starts), slice_id
            )

    added_ddl = f"{_SCORE_SCHEMA}, slots array<int>, first_slot int, new_words array<string>, slice long"
    scored = map_arrow_partitions(
        texts, score_partition, f"{columns_ddl(texts, 'doc_id')}, {added_ddl}"
    )
    return scored.withColumn(
        "slice", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("slice")
    )


def _adjust_rare_word_scores(scored: pa.Table, found: pa.Table) -> pa.Table:
    """Adjust one slice's scores using the vocabulary ``count`` of each ``slot`` in ``found``."""
    slots = pc.list_flatten(scored["slots"]).to_numpy()
    row_indices = np.repeat(
        np.arange(len(scored)), pc.list_value_length(scored["slots"]).to_numpy()
    )
    counts = np.zeros(slots.max(initial=0) + 1)
    if len(found):
        counts[found["slot"].to_numpy()] = found["count"].to_numpy()
    score_deltas = np.bincount(
        row_indices, np.log10(counts / SMOOTHING + 1)[slots], len(scored)
    )
    n_known = scored["n_known"].to_numpy() + np.bincount(
        row_indices[counts[slots] > 0], minlength=len(scored)
    )
    scores = {
        name: scored[name].to_numpy() + score_deltas for name in ("base_score", "score")
    }
    return pa.table(
        {
            "doc_id": scored["doc_id"],
            "n_tokens": scored["n_tokens"],
            "n_known": n_known,
            **scores,
        }
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``score`` is the model's exact log10 probability of the full text, regardless of length. ``base_score``
    is the log10 probability under a unigram model with add-0.5 smoothing and one unknown word. Null or
    empty text consists of just the end token. Rows are scored independently, even if their ids are null or
    duplicated. Empty input yields an empty result.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    # Slice ids depend on partitioning, so materialise them before using them as a grouping key.
    scored = write_staging_table(_score_by_lexicon(texts, model))
    # Each slice looks up a word only once, so even a word that occurs in every text doesn't skew the join.
    words = scored.select(
        "slice", "first_slot", F.posexplode("new_words").alias("place", "word")
    )
    words = words.select(
        F.col("slice").alias("asker"),
        (F.col("first_slot") + F.col("place")).alias("slot"),
        "word",
    )
    slot_counts = words.join(model.vocabulary, "word").select("asker", "slot", "count")
    slices = (
        scored.drop("first_slot", "new_words")
        .groupBy("slice")
        .cogroup(slot_counts.groupBy("asker"))
    )
    return slices.applyInArrow(
        _adjust_rare_word_scores, f"{columns_ddl(texts, 'doc_id')}, {_SCORE_SCHEMA}"
    )
