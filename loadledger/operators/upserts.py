"""Idempotent upserts: replaying a batch against the stored rows produces the same table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_columns``, keeping the row with the highest version. Null versions sort lowest.

    Uses an aggregate rather than a window so that duplicates are reduced before the shuffle.
    """
    payload = [
        *version_columns,
        *(
            column
            for column in df.columns
            if column not in (*key_columns, *version_columns)
        ),
    ]
    latest = df.groupBy(*key_columns).agg(F.max(F.struct(*payload)).alias("latest"))
    return latest.select(*key_columns, "latest.*").select(*df.columns)


def make_latest_version_upsert(
    key_columns: Sequence[str], version_columns: Sequence[str]
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return an upsert function that keeps the latest version of each key, regardless of batch order."""
    return lambda existing, incoming: keep_latest(
        existing.unionByName(incoming), key_columns, version_columns
    )
