"""Column expressions and projections shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key that matches rows on both ``doc_id`` and text hash."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's join ``key`` and ``text``, replacing null text with an empty string."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the join ``key`` and the full ``row`` as a struct, avoiding name collisions with intermediate columns."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def is_held_out(num_folds: int) -> Column:
    """Return a predicate that deterministically selects one in ``num_folds`` ids and is false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)
