"""Encode and decode a corpus with a BPE tokenizer, encoding duplicate chunks only once.

Texts are split into content-defined chunks, which are counted by digest. Each duplicate chunk is encoded
from one owner document, and its token ids are joined back to every document that contains it. The remaining
text is then encoded and the chunk boundaries are re-encoded, which gives exactly the same ids as encoding
the whole document. Texts are compressed and shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.llm.batches import columns_ddl, map_arrow_partitions, slice_batches
from loadledger.llm.chunking import chunk_bounds
from loadledger.llm.documents import select_keyed_texts
from loadledger.llm.encoder import WORD_START_PATTERN, Encoder
from loadledger.llm.salting import join_skewed
from loadledger.sources.workspace import write_staging_table

# Large enough that the roughly 100 bytes of shuffle metadata per chunk add little overhead.
CHUNK_CHARS = 1024

_COMPRESSED_BYTES_PER_BATCH = 1 << 20


def _broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[dict]:
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def _get_cached_encoder(tokenizer: Broadcast[dict]) -> Encoder:
    """Return the encoder, cached in the worker's broadcast value so it and its word cache are reused across tasks."""
    cache = tokenizer.value
    if "encoder" not in cache:
        cache["encoder"] = Encoder(cache["definition"])
    return cache["encoder"]


def _hash_chunks(
    chunk_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable]:
    """Hash reusable chunks. Skip those inside a single word, since boundary handling would fully re-encode them."""
    for batch in slice_batches(batches, "text"):
        chunks = [
            (row_idx, start, stop, xxhash.xxh3_128_digest(text[start:stop].encode()))
            for row_idx, text in enumerate(batch["text"].to_pylist())
            for start, stop in chunk_bounds(text, chunk_chars)
            if stop - start > chunk_chars // 8
            and WORD_START_PATTERN.search(text, start, stop)
        ]
        if chunks:
            row_indices, *chunk_columns = zip(*chunks)
            yield batch["key"].take(list(row_indices)), *chunk_columns


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    compressor = zstandard.ZstdCompressor()
    for batch in slice_batches(batches, "text"):
        yield batch["key"], [
            compressor.compress(text.as_buffer()) for text in batch["text"]
        ]


def _decompress_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in slice_batches(batches, "packed", _COMPRESSED_BYTES_PER_BATCH):
        yield batch, [
            decompressor.decompress(compressed).decode()
            for compressed in batch["packed"].to_pylist()
        ]


def _encode_owned_chunks(
    tokenizer: Broadcast[dict], batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable]:
    encoder = _get_cached_encoder(tokenizer)
    for batch, texts in _decompress_texts(batch.drop_null() for batch in batches):
        owned = [
            (text, chunk)
            for text, chunks in zip(texts, batch["chunks"].to_pylist())
            for chunk in chunks
        ]
        yield zip(
            *(
                (chunk["digest"], encoder.encode(text[chunk["start"] : chunk["stop"]]))
                for text, chunk in owned
            )
        )


def _encode_remaining_text(
    tokenizer: Broadcast[dict], decode: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    encoder = _get_cached_encoder(tokenizer)
    for batch, texts in _decompress_texts(batches):
        encoded_chunks = [
            [tuple(chunk.values()) for chunk in chunks or ()]
            for chunks in batch["chunks"].to_pylist()
        ]
        shared_chars = [
            sum(stop - start for start, stop, _ in chunks) for chunks in encoded_chunks
        ]
        token_ids = list(map(encoder.encode_around, texts, encoded_chunks))
        columns = batch["key"].field("doc_id"), token_ids, shared_chars
        yield (*columns, list(map(encoder.decode, token_ids))) if decode else columns


def _join_chunks(
    compressed_df: DataFrame, chunks_df: DataFrame, payload_col: str
) -> DataFrame:
    """Left-join compressed texts to their ``chunks``. Both call sites use the same join to reuse the text shuffle."""
    grouped_df = chunks_df.groupBy("key").agg(
        F.collect_set(F.struct("start", "stop", payload_col)).alias("chunks")
    )
    return compressed_df.join(grouped_df, "key", "left")


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    decode: bool = False,
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids`` and ``shared_chars`` (characters in reused chunks).

    ``tokenizer_path`` is a ``tokenizers`` library file on the driver. Tokenizers whose merges cross
    whitespace are rejected. No special tokens, truncation or padding are applied. ``chunk_chars`` is
    the mean chunk length and affects only performance. ``decode`` adds the same column as
    ``decode_documents`` without needing a second Python worker per task.

    Null or empty texts produce no tokens. Duplicate rows and null ids are preserved. Empty input gives empty output.
    """
    tokenizer = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    if not Encoder(tokenizer.value["definition"]).keeps_words_apart():
        raise ValueError(
            f"the tokenizer {tokenizer_path} does not encode words independently of each other"
        )
    texts_df = select_keyed_texts(docs)
    key_ddl = columns_ddl(texts_df, "key")
    compressed_df = map_arrow_partitions(
        texts_df, _compress_texts, f"{key_ddl}, packed binary"
    )
    hashed_df = map_arrow_partitions(
        texts_df,
        partial(_hash_chunks, chunk_chars),
        f"{key_ddl}, start int, stop int, digest binary",
    )
    chunks_df = write_staging_table(hashed_df)

    first_occurrence = F.min(F.struct("key", "start", "stop")).alias("first")
    chunk_counts_df = chunks_df.groupBy("digest").agg(
        F.count("*").alias("uses"), first_occurrence
    )
    owned_df = _join_chunks(
        compressed_df,
        chunk_counts_df.filter("uses > 1").select("digest", "first.*"),
        "digest",
    )
    encoded_df = map_arrow_partitions(
        owned_df, partial(_encode_owned_chunks, tokenizer), "digest binary, ids binary"
    )
    joined_df = _join_chunks(
        compressed_df,
        join_skewed(chunks_df, encoded_df, "digest", spread_by="key"),
        "ids",
    )
    output_ddl = f"{columns_ddl(docs.select('doc_id'), 'doc_id')}, token_ids array<int>, shared_chars long"
    output_ddl += ", decoded string" if decode else ""
    return map_arrow_partitions(
        joined_df, partial(_encode_remaining_text, tokenizer, decode), output_ddl
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column, replacing any existing one.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    tokenizer = _broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _get_cached_encoder(tokenizer)
        for batch in batches:
            texts = (
                (
                    encoder.decode(ids.values.drop_null().to_numpy())
                    if ids.is_valid
                    else ""
                )
                for ids in batch
            )
            yield pa.array(texts, pa.string())

    return encoded_df.withColumn("decoded", decode_tokens("token_ids"))
