"""Remove long lines duplicated across many documents, such as notices and licence headers.

Duplicate detection shuffles only line hashes and positions. The full texts are shuffled once, to join
them with the positions of the lines to drop.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.llm.documents import select_keyed_rows, select_keyed_texts
from loadledger.llm.salting import join_salted, salt_from, collect_salts
from loadledger.sources.workspace import write_staging_table

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but equivalent only for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = select_keyed_texts(docs).select(
        "key", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(whitespace))
    line_hash = F.unhex(F.md5(_lower_ascii(trimmed))).alias("line_hash")
    return lines.filter(F.length(trimmed) >= min_chars).select(
        "key", "position", line_hash, salt_from("key")
    )


def _find_positions_to_drop(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    lines = write_staging_table(_hash_lines(docs, min_chars))
    duplicates = (
        lines.groupBy("line_hash")
        .agg(
            F.count_distinct("key.doc_id").alias("documents"),
            F.max("key.doc_id").alias("keeper"),
            collect_salts(),
        )
        .filter(F.col("documents") >= min_documents)
    )
    lines_to_drop = join_salted(lines, duplicates, "line_hash").filter(
        ~F.col("key.doc_id").eqNullSafe(F.col("keeper"))
    )
    return lines_to_drop.groupBy("key").agg(F.collect_set("position").alias("dropped"))


def _rebuild_documents(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    joined = (
        select_keyed_rows(docs)
        .join(_find_positions_to_drop(docs, min_chars, min_documents), "key", "left")
        .select(
            "row",
            "dropped",
            F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines"),
        )
    )
    positions_to_keep = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(positions_to_keep, lambda position: F.col("lines")[position]), "\n"
    )
    is_unchanged = F.col("dropped").isNull()
    return joined.select(
        F.col("row")
        .withField(
            "text", F.when(is_unchanged, F.col("row.text")).otherwise(deduped_text)
        )
        .alias("row"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(is_unchanged, 0)
        .otherwise(F.size("dropped"))
        .cast("long")
        .alias("n_dropped"),
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` code points that occurs under at least ``min_documents`` distinct ids is kept only in
    the document with the largest id, which retains every occurrence.

    Null or empty text counts as one empty line and is left unchanged; text with every line dropped
    becomes empty. Rows with the same id count as one document, but each produces an output row. Rows
    with a null id don't count towards the threshold and keep none of the lines that reach it. Runtime is
    linear in text length. Empty input yields an empty result.
    """
    reassembled = _rebuild_documents(
        docs.select("doc_id", "text"), min_chars, min_documents
    )
    return reassembled.select("row.*", "n_lines", "n_dropped")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as in ``dedup_lines``."""
    return _rebuild_documents(docs, min_chars, min_documents).select("row.*")
