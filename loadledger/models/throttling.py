"""Features for predicting whether a provisioned resource will be throttled in the next hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.clock import (
    HOUR,
    MINUTE,
    bucket_number,
    floor_time,
    hour_of_day,
)
from loadledger.functions.metrics import (
    CONSUMED,
    PROVISIONED,
    THROTTLED,
    side_of_metric,
    unit_for_metrics,
)
from loadledger.functions.numbers import coalesce_zero, total
from loadledger.operators.usage import filter_valid_samples

CASE_COLUMNS = ("name", "side", "hour_start", "throttled")
_HOUR_TAIL_SECONDS = 10 * MINUTE
_MAX_UTILIZATION = 4.0


def _sqrt_capped_utilization(units: Column, seconds: int) -> Column:
    return F.sqrt(
        F.least(
            coalesce_zero(F.try_divide(units, F.col("capacity") * seconds)),
            F.lit(_MAX_UTILIZATION),
        )
    )


def build_throttling_cases(samples: DataFrame) -> DataFrame:
    """Return ``CASE_COLUMNS`` for each hour with a capacity reading, plus features from strictly earlier hours."""
    in_hour_tail = (
        F.pmod(F.unix_seconds("ts"), F.lit(HOUR)) >= HOUR - _HOUR_TAIL_SECONDS
    )
    is_throttled = unit_for_metrics(*THROTTLED) > 0
    hourly = (
        filter_valid_samples(samples, CONSUMED, PROVISIONED, THROTTLED)
        .groupBy("name", side_of_metric(), floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            total(unit_for_metrics(*CONSUMED)).alias("units"),
            total(F.when(in_hour_tail, unit_for_metrics(*CONSUMED))).alias(
                "closing_units"
            ),
            F.avg(unit_for_metrics(*PROVISIONED)).alias("capacity"),
            (F.count_if(is_throttled) > 0).alias("throttled"),
            (F.count_if(is_throttled & in_hour_tail) > 0)
            .cast("double")
            .alias("closing_hit"),
        )
        .withColumns(
            {
                "hour": bucket_number("hour_start", HOUR),
                "hour_of_day": hour_of_day("hour_start"),
                "hit": F.col("throttled").cast("double"),
                "active": (F.col("units") > 0).cast("double"),
                "utilization": _sqrt_capped_utilization(F.col("units"), HOUR),
                "closing_utilization": _sqrt_capped_utilization(
                    F.col("closing_units"), _HOUR_TAIL_SECONDS
                ),
            }
        )
    )

    # Use only cumulative frames and lags: Spark recomputes a sliding frame for every row.
    series = Window.partitionBy("name", "side").orderBy("hour")
    same_hour = Window.partitionBy("name", "side", "hour_of_day").orderBy("hour")
    past, past_same_hour = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (series, same_hour)
    )
    is_consecutive = F.lag("hour").over(series) == F.col("hour") - 1
    features = {
        "log_hit_rate": F.log(
            (coalesce_zero(F.sum("hit").over(past)) + 0.1)
            / (F.count("*").over(past) + 5)
        )
    }
    for measure in (
        "hit",
        "active",
        "utilization",
        "closing_hit",
        "closing_utilization",
    ):
        features[f"{measure}_last_hour"] = F.when(
            is_consecutive, F.lag(measure).over(series)
        ).otherwise(0.0)
    for measure in ("hit", "active", "utilization"):
        features[f"{measure}_at_same_time"] = coalesce_zero(
            F.avg(measure).over(past_same_hour)
        )
    features["active_so_far"] = coalesce_zero(F.avg("active").over(past))
    last_throttled_hour = F.max(F.when(F.col("throttled"), F.col("hour"))).over(past)
    features["hit_recency"] = coalesce_zero(
        1 / F.sqrt(F.col("hour") - last_throttled_hour)
    )
    cases = hourly.select(
        *CASE_COLUMNS,
        "capacity",
        *(value.alias(name) for name, value in features.items()),
    )
    return cases.filter(F.col("capacity").isNotNull()).drop("capacity")
