"""Small synthetic tables for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.operators.joins import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row salt lines dropped count size group score fingerprint root chunks range place segment a.b".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a two-partition DataFrame from ``rows``, with extra columns that could collide with an operator's."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_literal_df(spark, list(rows), schema)
        .coalesce(2)
        .withColumns(extra_columns)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po fe du"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_documents(first_id: int) -> list[tuple]:
    """Build rows with null, empty, blank, non-ASCII and long texts, a duplicate row, a duplicate id and null ids."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "ÄÖ İ Σ Straße\xa0x\x1cy 東京 📦",
        "One",
        generate_text(random.Random(0), 30_000),
    ]
    rows = [(first_id + offset, text) for offset, text in enumerate(texts)]
    return [
        *rows,
        rows[3],
        (first_id + 4, "two Words"),
        (None, "without an id of its own"),
        (None, None),
    ]


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in (
            "documents",
            "embeddings",
            "benchmark",
            "conversations",
            "labels",
            "pages",
        ):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable AQE partition coalescing and automatic broadcast joins."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    try:
        for key, value in spark_conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in spark_conf:
            spark.conf.unset(key)
