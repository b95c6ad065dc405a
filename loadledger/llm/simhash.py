"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated first, so exact copies add no comparisons. Edges between the distinct
fingerprints are built using anchor points and then merged into connected components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.llm.anchors import build_fingerprint_edges
from loadledger.llm.documents import select_keyed_rows, select_keyed_texts
from loadledger.llm.forests import find_component_roots
from loadledger.llm.salting import join_salted, salt_from, collect_salts
from loadledger.sources.workspace import write_staging_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Matches up to 1 MiB of text, extended to the end of the last word so that no word is split.
_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, one array per chunk of text."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        is_short = is_short and len(words) < shingle_words
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        yield np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
    if words and is_short:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8")


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes."""
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for hashes in _shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return int(np.packbits(2 * bit_counts > shingle_count).view("<i8")[0])


def _fingerprint(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text.cast("binary"))


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingles need at least one word")
    fingerprint = _fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    return write_staging_table(
        select_keyed_texts(docs).select("key", fingerprint, salt_from("key"))
    )


def _group_fingerprints(hashed_docs: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component ``root``, ``first`` document and document salts."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("has_no_id"), "key")
    nodes = write_staging_table(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), collect_salts()
        )
    )
    roots = find_component_roots(
        build_fingerprint_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Text is split on ASCII whitespace, and only A-Z are lowercased. Two documents are connected if their
    fingerprints differ in at most ``max_distance`` bits, and every such pair is found.

    A text shorter than ``shingle_words`` words forms a single shingle. A null text or one with no words has
    fingerprint 0, which is matched like any other. Long texts are not truncated. Duplicate rows are preserved,
    and matching uses only the text, not the id. ``component_id`` is null only if every id in the component is
    null. Empty input produces empty output.
    """
    hashed_docs = _fingerprint_documents(docs, shingle_words)
    groups = write_staging_table(
        _group_fingerprints(hashed_docs, max_distance).withColumn(
            "salt", salt_from("fingerprint")
        )
    )
    components = groups.groupBy("root").agg(
        F.min("first.key.doc_id").alias("component_id"), collect_salts()
    )
    component_lookup = join_salted(groups, components, "root").select(
        "fingerprint", "component_id", "salts"
    )
    return join_salted(hashed_docs, component_lookup, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, with the smallest id and all its columns."""
    groups = _group_fingerprints(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    canonical_keys = (
        groups.groupBy("root").agg(F.min("first").alias("first")).select("first.key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    # The join casts the rows' key to the nullable type in canonical_keys, so the window must use the key
    # from canonical_keys to avoid another shuffle.
    ranked_docs = canonical_keys.join(select_keyed_rows(docs), "key").withColumn(
        "repeat", row_number
    )
    return ranked_docs.filter("repeat = 1").select("row.*")
