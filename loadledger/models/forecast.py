"""Forecast the hourly load of busy series by scaling each one's typical daily profile to its recent level.

Both components use medians, so they are robust to spikes and outages. Weekends and working days have
separate levels.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.config import Lookback
from loadledger.functions.clock import HOUR, bucket_number
from loadledger.functions.metrics import CONSUMED, side_of_metric
from loadledger.functions.numbers import array_sum
from loadledger.operators.usage import build_dense_curves, filter_valid_samples

LEVEL_DAYS = 2


def weekend_flags(first_date: date, days: int) -> np.ndarray:
    return (first_date.weekday() + np.arange(days)) % 7 >= 5


def _median_ratio(values: np.ndarray, divisors: np.ndarray, axis: int) -> np.ndarray:
    """Return the median of ``values / divisors``, ignoring entries whose divisor is 0."""
    return np.ma.median(np.ma.divide(values, divisors), axis=axis).filled(0)


def forecast_hourly_load(history: np.ndarray, is_weekend: np.ndarray) -> np.ndarray:
    """Forecast each row of hourly ``history`` (whole days); ``is_weekend`` covers the history and forecast days."""
    days = history.reshape(len(history), -1, 24)
    num_days = days.shape[1]
    profile = _median_ratio(days, days.mean(axis=2, keepdims=True), axis=1)
    levels = _median_ratio(days, profile[:, None, :], axis=2)
    forecast = []
    for weekend in is_weekend[num_days:]:
        matching_levels = (
            levels[:, is_weekend[:num_days] == weekend]
            if weekend in is_weekend[:num_days]
            else levels
        )
        forecast.append(
            profile * matching_levels[:, -LEVEL_DAYS:].mean(axis=1, keepdims=True)
        )
    return np.nan_to_num(np.hstack(forecast))


def forecast_series(
    samples: DataFrame, training: Lookback, horizon_days: int
) -> DataFrame:
    """Return ``actual`` and ``predicted`` unit arrays for series with load in at least half the ``training`` hours.

    Also includes each series' ``error`` and the ``baseline_error`` from repeating the last training day. Both
    are mean absolute errors normalized by the mean training load.
    """
    span = Lookback(
        training.days + horizon_days, training.end + timedelta(days=horizon_days)
    )
    is_weekend = weekend_flags(span.first_date, span.days)

    @F.pandas_udf("array<double>")
    def predict(history: pd.Series) -> pd.Series:
        return pd.Series(list(forecast_hourly_load(np.stack(history), is_weekend)))

    consumed = filter_valid_samples(samples, CONSUMED, lookback=span)
    hour = bucket_number("ts", HOUR, span.start_second)
    curves = build_dense_curves(consumed, ["name", side_of_metric()], hour, span.hours)
    horizon = span.hours - training.hours
    baseline = F.flatten(F.array_repeat(F.slice("history", -24, 24), horizon_days))
    errors = {
        error_col: array_sum(
            F.zip_with(
                "actual", forecast, lambda actual, predicted: F.abs(actual - predicted)
            )
        )
        / (array_sum("history") * horizon / training.hours)
        for error_col, forecast in (
            ("error", "predicted"),
            ("baseline_error", baseline),
        )
    }
    return (
        curves.withColumn("history", F.slice("curve", 1, training.hours))
        .where(
            F.size(F.filter("history", lambda units: units > 0)) * 2 >= training.hours
        )
        .withColumns(
            {
                "actual": F.slice("curve", training.hours + 1, horizon),
                "predicted": predict("history"),
            }
        )
        .withColumns(errors)
        .select("name", CONSUMED.of_side(), "actual", "predicted", *errors)
    )


def forecast_errors(series: DataFrame) -> DataFrame:
    """Return one row with the series count and the mean forecast and baseline errors."""
    means = (
        F.avg(error).alias(f"mean_{error}") for error in ("error", "baseline_error")
    )
    return series.agg(F.count("*").alias("series"), *means)


def explode_forecast_hours(series: DataFrame, training: Lookback) -> DataFrame:
    """Explode the forecasts into one row per series and hour."""
    return series.select(
        "name", "metric_name", F.posexplode(F.arrays_zip("actual", "predicted"))
    ).select(
        "name",
        "metric_name",
        F.timestamp_seconds(
            F.col("pos").cast("long") * HOUR + training.end_second
        ).alias("hour_start"),
        F.col("col.actual").alias("actual_units"),
        F.col("col.predicted").alias("predicted_units"),
    )
