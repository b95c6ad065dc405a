"""Report queries that run each operator over its full input table. Long outputs are returned as digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.llm.bpe import encode_documents
from loadledger.llm.decontamination import find_contamination
from loadledger.llm.documents import is_held_out, text_or_empty
from loadledger.llm.extraction import extract_main_text
from loadledger.llm.language_model import score_documents, train_language_model
from loadledger.llm.line_dedup import dedup_lines
from loadledger.llm.neighbours import find_nearest_neighbours
from loadledger.llm.sharding import build_shard_manifest
from loadledger.llm.simhash import find_near_duplicate_groups
from loadledger.llm.tables import default_tokenizer_path, read_corpus_table
from loadledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)

LANGUAGE_MODEL_FOLDS = 5
TOXICITY_FOLDS = 3


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained with one fifth of the documents held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    deduplicated = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


REPEATED_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (coalesce(doc_id = keeper, true)), ''))
           AS kept_sha256
FROM keyed LEFT JOIN repeated USING (line_key)
GROUP BY doc_id
"""


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier with one third of the labels held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        corpus_toxicity_model(spark, data_dir),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), "score", predicted
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by ``query_stride``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_stride == 0), embeddings, k
    )


EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
      AND len([value FOR value IN embedding IF value <> 0]) > 0
), scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, list_inner_product(query.vector, candidate.vector) AS score
    FROM usable AS query JOIN usable AS candidate
      ON len(query.vector) = len(candidate.vector) AND query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_shared_lines", "n_marked_lines"
    )


def encode_with_digests(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and the decoded text."""
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    encoded = encode_documents(
        docs, tokenizer_path or default_tokenizer_path(), decode=True
    )
    return encoded.withColumns(digests).drop("decoded")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the round-trip counts and digests."""
    encoded = encode_with_digests(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    return encoded.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "shared_chars"
    )


def balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    manifest = build_shard_manifest(
        read_corpus_table(spark, data_dir, "documents"), n_shards
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT kind, id,
           unnest([array_to_string(words[place + 1:place + 5], ' ') FOR place IN range(greatest(len(words) - 4, 1))])
               AS shingle
    FROM worded WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE kind = 'item'
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle) WHERE kind = 'document'
    GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment,
       first(item_id ORDER BY share DESC, item_id) AS item_id
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""
