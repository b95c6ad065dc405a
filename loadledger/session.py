"""Spark session setup and recommended tuning settings.

These settings do not affect job results, so the jobs can run in any session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The recommendation job alone generates more classes than the default cache holds, so reruns would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Samples compress so well that even a few megabytes are worth splitting across several cores.
    "spark.sql.files.openCostInBytes": "1m",
    # Unlike the default INT96, this type has min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


BULK_WRITE_SETTINGS = {
    # The default, INT96, is encoded and decoded as bytes, one value at a time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tasks that write to at most this many partitions skip the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("loadledger").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
