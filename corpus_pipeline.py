"""Pipeline that cleans raw documents and tokenizes them for training.

Every stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the document schema. Each stage's operator documents its handling of nulls, empty
and long texts, duplicate rows and empty tables. Extra columns pass through the filters unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.llm.decontamination import drop_contaminated
from loadledger.llm.line_dedup import drop_repeated_lines
from loadledger.llm.queries import corpus_toxicity_model, encode_with_digests
from loadledger.llm.simhash import drop_near_duplicates
from loadledger.llm.tables import read_corpus_table
from loadledger.llm.toxicity import drop_toxic
from loadledger.sources.workspace import write_staging_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The classifier is trained on the documents in ``sf_dir``, which the labels reference."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove frequently repeated lines and recompute ``n_chars`` for non-null texts. No documents are dropped."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the encoded and decoded output."""
    return encode_with_digests(docs).drop("shared_chars")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = write_staging_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
