"""Find benchmark items inside documents by MinHash containment search, using Spark expressions only.

A short item has low Jaccard similarity to a long document, so fixed-length signatures would miss it.
Instead, items are partitioned by size, and each partition's upper bound determines how many minimum
hashes its items keep: more than a containing document can be missing. A document's sketch holds its
hashes up to the largest one kept by any partition whose items could fit in the document, so it grows
with document length. Pairs whose sketches share enough hashes are then verified against the actual
shingles. The search has no false negatives.

When the index is small enough to broadcast, only matching hashes are shuffled. Joins are salted for
larger indexes, and to handle skew from items that appear in many documents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.llm.documents import (
    document_key,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from loadledger.llm.salting import join_skewed
from loadledger.operators.joins import broadcast_if_small, join_totals
from loadledger.sources.workspace import write_staging_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
INDEX_BROADCAST_ROWS = 1_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Hashes kept beyond the number a document may be missing, so one common phrase does not create a candidate pair.
_EXTRA_HASHES = 2


def _explode_shingles(texts: DataFrame, key_col: str, shingle_words: int) -> DataFrame:
    """Return one row per ``shingle`` of each text, with the text's number of shingle positions as ``places``."""
    tokenized = texts.select(
        key_col,
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    with_counts = tokenized.withColumn(
        "places", F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    shifted = (
        F.slice("words", offset + 1, F.col("places")).alias(f"word{offset}")
        for offset in range(shingle_words)
    )
    windows = with_counts.select(
        key_col, "places", F.explode(F.arrays_zip(*shifted)).alias("window")
    )
    shingle = F.concat_ws(
        " ", *(f"window.word{offset}" for offset in range(shingle_words))
    )
    return windows.select(key_col, "places", shingle.alias("shingle"))


def _min_shared_shingles(size: Column, min_containment: float) -> Column:
    """Return how many shingles a document must share with an item of ``size``, using decimals for an exact bound."""
    return F.ceil(size * F.lit(Decimal(str(min_containment)))).cast("long")


def _item_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct shingles of each ``item``, with their count as ``size``."""
    item = F.struct("item_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "item"
    )
    texts = benchmark.select(item, text_or_empty().alias("text"))
    distinct_shingles = (
        _explode_shingles(texts, "item", shingle_words)
        .select("item", "shingle")
        .distinct()
    )
    return distinct_shingles.withColumn(
        "size", F.count("*").over(Window.partitionBy("item"))
    )


def _build_item_sketches(item_shingles: DataFrame, min_containment: float) -> DataFrame:
    """Build an index of each item's minimum hashes, with its size ``partition`` and the hits a candidate requires.

    Shingles shared by several items, such as those from a question template, are ranked last to avoid
    pairing each of those items with every document that contains the phrase.
    """
    shingle_counts = item_shingles.groupBy("shingle").agg(F.count("*").alias("sharing"))
    hashed = join_totals(item_shingles, shingle_counts, "shingle").withColumns(
        {"hash": F.xxhash64("shingle"), "partition": F.ceil(F.log2("size"))}
    )
    max_size = F.pow(2, "partition").cast("long")
    sketch_length = F.least(
        "size",
        max_size - _min_shared_shingles(max_size, min_containment) + _EXTRA_HASHES,
    )
    min_shared = _min_shared_shingles(F.col("size"), min_containment)
    min_hits = sketch_length - (F.col("size") - min_shared)
    return (
        hashed.withColumn(
            "order",
            F.row_number().over(Window.partitionBy("item").orderBy("sharing", "hash")),
        )
        .filter(F.col("order") <= sketch_length)
        .select(
            "hash",
            "item",
            "partition",
            min_shared.alias("needed"),
            min_hits.alias("min_hits"),
        )
    )


def _join_index(
    doc_hashes: DataFrame, index: DataFrame, broadcast_rows: int
) -> DataFrame:
    """Join document shingles to a materialized index on ``hash``; broadcast if small, otherwise salt by ``key``."""
    if index.count() <= broadcast_rows:
        return doc_hashes.join(F.broadcast(index), "hash")
    return join_skewed(write_staging_table(doc_hashes), index, "hash", spread_by="key")


def _find_candidate_pairs(
    texts: DataFrame, item_sketches: DataFrame, shingle_words: int, broadcast_rows: int
) -> DataFrame:
    """Return the pairs of document ``key`` and ``item`` whose sketches share enough hashes."""
    # Sizes double from one partition to the next, so this collects at most 32 rows.
    partition_stats = (
        item_sketches.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    hash_limits = (
        F.when(F.col("places") >= min_shared, F.lit(max_hash).cast("long"))
        for _, min_shared, max_hash in partition_stats
    )
    doc_sketches = (
        _explode_shingles(texts, "key", shingle_words)
        .select("key", "places", F.xxhash64("shingle").alias("hash"))
        .filter(F.col("hash") <= F.array_max(F.array(*hash_limits).cast("array<long>")))
    )
    hits = _join_index(doc_sketches, item_sketches, broadcast_rows).filter(
        "places >= needed"
    )
    return (
        hits.groupBy("key", "item", "min_hits")
        .count()
        .filter("count >= min_hits")
        .select("key", "item")
    )


def _find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    min_containment: float,
    broadcast_rows: int,
) -> DataFrame:
    """Return the ``key``, ``item_id`` and exact ``containment`` of each pair that meets ``min_containment``."""
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "shingles need at least one word, and containment must lie above 0 and at most at 1"
        )
    texts = select_keyed_texts(docs)
    item_shingles = write_staging_table(_item_shingles(benchmark, shingle_words))
    candidates = write_staging_table(
        _find_candidate_pairs(
            texts,
            write_staging_table(_build_item_sketches(item_shingles, min_containment)),
            shingle_words,
            broadcast_rows,
        )
    )

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("key")), "key", "left_semi"
    )
    shingle_hash = F.xxhash64("shingle").alias("hash")
    doc_hashes = _explode_shingles(candidate_texts, "key", shingle_words).select(
        "key", "shingle", shingle_hash
    )
    hits = _join_index(
        doc_hashes,
        write_staging_table(item_shingles.select(shingle_hash).distinct()),
        broadcast_rows,
    )
    shared_shingles = join_skewed(
        candidates, item_shingles, "item", spread_by="key"
    ).join(hits, ["key", "shingle"], "left_semi")
    overlap_counts = shared_shingles.groupBy("key", "item", "size").count()
    return write_staging_table(
        overlap_counts.filter(
            F.col("count") >= _min_shared_shingles(F.col("size"), min_containment)
        ).select(
            "key", "item.item_id", (F.col("count") / F.col("size")).alias("containment")
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    broadcast_rows: int = INDEX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id`` and whether it is ``contaminated`` by ``benchmark`` (``item_id``, ``text``).

    A document contains an item if it has at least ``min_containment`` of the item's distinct shingles.
    Words are lowercased runs of letters and digits, so punctuation and spacing cannot hide a leak. The
    result also includes ``n_items``, the number of items contained, and the highest ``containment``
    with its ``item_id`` (the smallest on a tie). These are 0, 0 and null for a clean document. An index
    larger than ``broadcast_rows`` uses a shuffle join, with the same result.

    A text with fewer than ``shingle_words`` words forms a single shingle, so such an item only matches
    documents with exactly those words. Null texts and texts without words match nothing, and long texts
    are not truncated. Null ids are treated like any other id. Duplicate documents each produce a row,
    while duplicate items count once. An empty benchmark leaves every document clean, and empty ``docs``
    produces an empty result.
    """
    best_match = F.min(F.struct((-F.col("containment")).alias("lack"), "item_id"))
    matches = (
        _find_contaminated_pairs(
            docs, benchmark, shingle_words, min_containment, broadcast_rows
        )
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match.alias("strongest"))
    )
    return (
        docs.select(document_key().alias("key"))
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce(-F.col("strongest.lack"), F.lit(0.0)).alias("containment"),
            "strongest.item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    broadcast_rows: int = INDEX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, preserving all columns."""
    contaminated_keys = _find_contaminated_pairs(
        docs, benchmark, shingle_words, min_containment, broadcast_rows
    ).select("key")
    return (
        select_keyed_rows(docs)
        .join(broadcast_if_small(contaminated_keys), "key", "left_anti")
        .select("row.*")
    )
