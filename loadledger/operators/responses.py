"""Flatten nested monitoring service responses into one row per data point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.metrics import is_valid_sample
from loadledger.functions.names import name_from_dimensions
from loadledger.operators.partitioning import repartition_by_size
from loadledger.operators.upserts import keep_latest

POINT_KEY = ["name", "metric_name", "ts"]
POINT_COLUMNS = ["metric_name", "ts", "name", "unit"]
FETCH_ORDER = ("fetched_at", "response_id")


def flatten_responses(
    responses: DataFrame,
    extra_columns: Sequence[str] = FETCH_ORDER,
    by_name: bool = False,
) -> DataFrame:
    """Explode responses into valid data points, passing through each response's ``extra_columns``.

    Timestamps and units are zipped by position. The shorter array is padded with nulls, and those points are dropped.
    With ``by_name``, rows are repartitioned by resource before the arrays are exploded, with a partition
    count based on the input size.
    """
    results = responses.select(
        name_from_dimensions("dimensions").alias("name"),
        "metric_data_results",
        *extra_columns,
    ).select("name", F.inline("metric_data_results"), *extra_columns)
    points = (repartition_by_size(results, "name") if by_name else results).select(
        "name",
        F.col("label").alias("metric_name"),
        F.inline(F.arrays_zip("timestamps", "units")).alias("ts", "unit"),
        *extra_columns,
    )
    return points.filter(is_valid_sample()).select(*POINT_COLUMNS, *extra_columns)


def get_latest_points(
    responses: DataFrame, order_by: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the latest point per series and timestamp by ``order_by``, breaking ties by the highest unit.

    A few megabytes of responses can hold millions of points, too many to sort in the scan task,
    so the responses are repartitioned first.
    """
    return keep_latest(
        flatten_responses(responses, order_by, by_name=True),
        POINT_KEY,
        [*order_by, "unit"],
    )
