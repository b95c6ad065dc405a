"""Locate and read the inputs of the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def default_tokenizer_path() -> str:
    """Return the corpus tokenizer's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
