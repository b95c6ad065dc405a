"""Linear trends and level shifts in daily load over the lookback window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.config import Lookback, RateCard
from loadledger.functions.clock import DAY, bucket_number
from loadledger.functions.metrics import CONSUMED, side_of_metric
from loadledger.functions.names import base_table
from loadledger.functions.numbers import array_sum, nearly_equal, coalesce_zero
from loadledger.functions.pricing import ondemand_cost
from loadledger.operators.usage import build_dense_curves, filter_valid_samples

NEGLIGIBLE_SLOPE = 1e-6
SPLIT_TOLERANCE = 1e-9


def _build_daily_curves(
    samples: DataFrame, lookback: Lookback, *keys: Column | str
) -> DataFrame:
    consumed = filter_valid_samples(samples, CONSUMED, lookback=lookback)
    return build_dense_curves(
        consumed, keys, bucket_number("ts", DAY, lookback.start_second), lookback.days
    )


def _mean(values: Column) -> Column:
    return array_sum(values) / F.size(values)


def _sum_squared_deviations(values: Column) -> Column:
    """Return the sum of squared deviations from the mean of an array."""
    initial = F.struct(_mean(values).alias("mean"), F.lit(0.0).alias("squares"))

    def add_squared_deviation(acc: Column, value: Column) -> Column:
        return acc.withField("squares", acc["squares"] + (value - acc["mean"]) ** 2)

    return F.aggregate(values, initial, add_squared_deviation)["squares"]


def fit_growth_trend(
    samples: DataFrame, lookback: Lookback, rates: RateCard, horizon_days: int
) -> DataFrame:
    """Fit a least-squares line to each series' daily units and project usage and cost over ``horizon_days``."""
    days, curve = lookback.days, F.col("curve")
    mean_day = (days - 1) / 2
    day_sum_squares = days * (days * days - 1) / 12
    mean = F.col("mean_daily_units")
    slope = F.col("slope")
    cross_product_sum = array_sum(
        F.transform(curve, lambda units, day: (day - mean_day) * units)
    )
    forecast_days = F.sequence(F.lit(days), F.lit(days + horizon_days - 1))
    projected = array_sum(
        F.transform(
            forecast_days,
            lambda day: F.greatest(mean + slope * (day - mean_day), F.lit(0.0)),
        )
    )
    r_squared = F.try_divide(
        slope * slope * day_sum_squares, _sum_squared_deviations(curve)
    )
    return (
        _build_daily_curves(samples, lookback, "name", side_of_metric())
        .withColumns(
            {
                "mean_daily_units": _mean(curve),
                "slope": F.try_divide(cross_product_sum, F.lit(day_sum_squares)),
            }
        )
        .withColumn(
            "slope", coalesce_zero(F.when(F.abs(slope) >= NEGLIGIBLE_SLOPE, slope))
        )
        .withColumn("projected_units", projected)
        .select(
            "name",
            CONSUMED.of_side(),
            "mean_daily_units",
            "slope",
            F.when(F.array_min(curve) < F.array_max(curve), r_squared).alias(
                "r_squared"
            ),
            "projected_units",
            ondemand_cost(F.col("projected_units"), rates).alias("projected_cost"),
        )
    )


def _split_curve(split_index: Column) -> tuple[Column, Column]:
    return F.slice("curve", 1, split_index), F.slice(
        "curve", split_index + 1, F.size("curve") - split_index
    )


def _segment_struct(first_day: Column, curve: Column, final: bool = False) -> Column:
    return F.struct(
        first_day.alias("first_day"), curve.alias("curve"), F.lit(final).alias("final")
    )


def _pieces(min_ratio: float) -> Column:
    """Split a segment at ``cut`` if the two means differ by at least a factor of ``min_ratio``, else mark it final."""
    first_day = F.col("first_day")
    split_index = F.col("cut")
    before, after = _split_curve(split_index)
    higher_mean = F.greatest(_mean(before), _mean(after))
    lower_mean = F.least(_mean(before), _mean(after))
    split_segments = F.array(
        _segment_struct(first_day, before),
        _segment_struct(first_day + split_index, after),
    )
    unsplit_segment = F.array(_segment_struct(first_day, F.col("curve"), final=True))
    return F.when(
        (higher_mean > 0) & (higher_mean >= min_ratio * lower_mean), split_segments
    ).otherwise(unsplit_segment)


def segment_by_level_shifts(
    samples: DataFrame, lookback: Lookback, min_days: int, min_ratio: float
) -> DataFrame:
    """Split each table's daily units at level shifts using binary segmentation.

    Each pass splits every segment at the earliest point that minimizes the squared error, provided the means
    differ by at least a factor of ``min_ratio``. Segments are arrays within a row, so the passes need no shuffle.
    """
    days = F.size("curve")
    candidate_splits = F.when(
        ~F.col("final") & (days >= 2 * min_days),
        F.sequence(F.lit(min_days), days - min_days),
    )
    errors = F.transform(
        candidate_splits,
        lambda index: sum(map(_sum_squared_deviations, _split_curve(index))),
    )
    is_min_error = F.transform(
        "errors",
        lambda error: nearly_equal(error, F.array_min("errors"), SPLIT_TOLERANCE),
    )
    best_split = F.get(
        candidate_splits, F.array_position(is_min_error, True).cast("int") - 1
    )
    subsegments = F.inline(_pieces(min_ratio))

    segments = _build_daily_curves(samples, lookback, base_table())
    segments = segments.withColumns({"first_day": F.lit(0), "final": F.lit(False)})
    for _ in range(lookback.days // min_days - 1):
        segments = (
            segments.withColumn("errors", errors)
            .withColumn("cut", best_split)
            .select("base_table_name", subsegments)
        )
    first_date = F.date_add(F.lit(lookback.first_date), F.col("first_day"))
    return segments.select(
        "base_table_name",
        first_date.alias("first_date"),
        F.date_add(first_date, days - 1).alias("last_date"),
        _mean(F.col("curve")).alias("mean_daily_units"),
    )
