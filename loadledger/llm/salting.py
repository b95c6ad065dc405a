"""Join group aggregates back to their rows, using salting to handle arbitrarily skewed keys.

Each row gets a salt, the aggregation collects each group's salts, and the aggregates are replicated for
only those salts. A hot key is split across ``NUM_SALTS`` buckets, while a single-row group costs nothing extra.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.operators.joins import BROADCAST_ROW_LIMIT
from loadledger.sources.workspace import write_staging_table

NUM_SALTS = 4096
ROWS_PER_SALT = 10_000


def salt_from(*columns: Column | str) -> Column:
    """Return a ``salt`` column. It is hash-based, so it is deterministic across task retries."""
    return F.pmod(F.hash(*columns), F.lit(NUM_SALTS)).alias("salt")


def collect_salts() -> Column:
    """Return the ``salts`` aggregate column that ``join_salted`` requires."""
    return F.collect_set("salt").alias("salts")


def join_salted(df: DataFrame, aggregates: DataFrame, join_key: str) -> DataFrame:
    """Inner join the salted ``df`` with its per-group ``aggregates``."""
    replicated = aggregates.withColumn("salt", F.explode("salts")).drop("salts")
    return df.join(replicated, [join_key, "salt"]).drop("salt")


def salt_skewed_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    piece_rows: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` to both sides that splits each key in ``df`` into buckets of about ``piece_rows`` rows.

    Rows of ``lookup_df`` are replicated only for hot keys. ``df`` is counted first, so it should be
    cheap to rescan. The bucket size grows as needed to keep the hot key table, which stores keys only as
    hashes, within ``BROADCAST_ROW_LIMIT``.
    """
    piece_rows = max(piece_rows, math.ceil(df.count() / BROADCAST_ROW_LIMIT))
    salt_counts = df.groupBy(F.xxhash64(join_key).alias("crowd")).agg(
        F.ceil(F.count("*") / piece_rows).alias("pieces")
    )
    hot_keys = F.broadcast(write_staging_table(salt_counts.filter("pieces > 1")))
    n_salts = F.coalesce("pieces", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(
            hot_keys, F.xxhash64(join_key) == F.col("crowd"), "left"
        ).select(*side.columns, salt.alias("salt"))

    row_salt = F.pmod(F.xxhash64(spread_by), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return add_salt(df, row_salt), add_salt(lookup_df, all_salts)


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Run a salted inner join when ``lookup_df`` isn't aggregated from ``df`` and so can't use ``collect_salts``."""
    salted, replicated = salt_skewed_keys(df, lookup_df, join_key, spread_by)
    return salted.join(replicated, [join_key, "salt"]).drop("salt")
