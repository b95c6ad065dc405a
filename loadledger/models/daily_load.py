"""Simulate a table's future daily load.

Load is modelled as weekly seasonality times a level. The level is constant or has a linear trend, and may
have one changepoint, in which case only the days from then on are projected forward. Every candidate model
is fitted and weighted by its residuals and parameter count (BIC; Schwarz, 1978). Each simulation samples a
candidate, then its level and slope according to their standard errors. Growth and decline are not capped.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

MIN_DAYS_AT_LEVEL = 2
# Fitting a trend requires this many days in the segment, and this many days with load in the table's history.
MIN_DAYS_ON_TREND, MIN_USED_DAYS = 7, 4
# Drift that history cannot predict: the typical log change in monthly load, with heavy tails.
MONTHLY_DRIFT = 0.12
_DRIFT_DEGREES_OF_FREEDOM = 4
# Noise floor relative to the mean, so that noise-free data still selects a simple model.
_MIN_NOISE = 0.02
# Penalty added to the criterion for a trend and for a changepoint. Most tables have neither.
_CHANGEPOINT_PENALTY = 4.0


class CandidateFits(NamedTuple):
    """One row per candidate model. ``level`` is the level on day ``centre``; the errors are standard errors."""

    criterion: np.ndarray
    first_day: np.ndarray
    groups: (
        np.ndarray
    )  # [candidate, weekday], equal for weekdays that share a seasonal factor
    pattern: np.ndarray  # [candidate, weekday]
    fitted: np.ndarray  # [candidate, day]
    centre: np.ndarray
    level: np.ndarray
    level_error: np.ndarray
    slope: np.ndarray
    slope_error: np.ndarray


def _safe_divide(
    dividend: np.ndarray, divisor: np.ndarray, otherwise: float = 0.0
) -> np.ndarray:
    return np.divide(
        dividend,
        divisor,
        out=np.full(np.broadcast(dividend, divisor).shape, otherwise),
        where=divisor > 0,
    )


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values.sum(axis=1, keepdims=True)


def _fit_candidates(
    load: np.ndarray, weekdays: np.ndarray, specs: list[tuple[np.ndarray, bool]]
) -> CandidateFits:
    """Alternately fit the level and the weekly pattern for every possible start day of the last segment.

    Each of ``specs`` is a weekday grouping and whether the level has a trend. The fit is vectorized over all of them.
    """
    days = np.arange(len(load))
    min_lengths = (
        MIN_DAYS_ON_TREND if has_trend else MIN_DAYS_AT_LEVEL for _, has_trend in specs
    )
    starts_by_spec = [
        [0, *range(MIN_DAYS_AT_LEVEL, len(load) - min_length + 1)]
        for min_length in min_lengths
    ]
    first_days = np.concatenate(starts_by_spec)
    sizes = [len(starts) for starts in starts_by_spec]
    groups, has_trend = (np.repeat(column, sizes, axis=0) for column in zip(*specs))
    spec_slices = [
        slice(*bounds) for bounds in pairwise([0, *np.cumsum(sizes).tolist()])
    ]
    group_masks = [
        (grouping[weekdays][:, None] == grouping).astype(float) for grouping, _ in specs
    ]
    group_load = np.repeat([load @ mask for mask in group_masks], sizes, axis=0)
    is_recent = days >= first_days[:, None]
    pattern = np.ones((len(first_days), 7))
    for _ in range(4):
        weights, earlier_weights = (
            pattern[:, weekdays] * mask for mask in (is_recent, ~is_recent)
        )
        centre = _safe_divide(_row_sums(weights * days), _row_sums(weights))
        sum_squares = _row_sums(weights * (days - centre) ** 2)
        earlier_level = _safe_divide(
            _row_sums(load * ~is_recent), _row_sums(earlier_weights)
        )
        level = np.where(
            _row_sums(weights) > 0,
            _safe_divide(_row_sums(load * is_recent), _row_sums(weights)),
            earlier_level,
        )
        slope = has_trend[:, None] * _safe_divide(
            _row_sums(load * is_recent * (days - centre)),
            sum_squares * (sum_squares > 1),
        )
        levels = np.where(
            is_recent, np.maximum(level + slope * (days - centre), 0), earlier_level
        )
        group_levels = np.concatenate(
            [levels[rows] @ mask for rows, mask in zip(spec_slices, group_masks)]
        )
        pattern = _safe_divide(group_load, group_levels, otherwise=1.0)
    fitted = levels * pattern[:, weekdays]

    # The square-root transform stabilizes variance across busy and quiet days, and handles zero load.
    mse = ((np.sqrt(load) - np.sqrt(fitted)) ** 2).mean(
        axis=1
    ) + _MIN_NOISE**2 * load.mean()
    has_changepoint = first_days > 0
    num_params = groups.max(axis=1) + 1 + has_trend + 2 * has_changepoint
    residual_dof = np.maximum(len(load) - num_params, 0.5)
    criterion = len(load) * np.log(mse / residual_dof) + num_params * np.log(len(load))
    criterion += _CHANGEPOINT_PENALTY * (has_changepoint.astype(int) + has_trend)
    dispersion = 4 * (mse * len(load) / residual_dof)[:, None] * level
    level_error = np.sqrt(_safe_divide(dispersion, _row_sums(weights)))
    slope_error = has_trend[:, None] * np.sqrt(
        _safe_divide(dispersion, sum_squares * (sum_squares > 1))
    )
    trend_params = (
        column.ravel() for column in (centre, level, level_error, slope, slope_error)
    )
    return CandidateFits(criterion, first_days, groups, pattern, fitted, *trend_params)


def sample_future_days(
    load: np.ndarray,
    first_weekday: int,
    horizon: int,
    num_samples: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a resampled observed day and its load scale factor for each simulation and future day.

    ``first_weekday`` is the weekday of the first observed day, with Monday as 0. Days are sampled from the same
    weekday group in the last segment or, if there are none, from the other days with a positive fitted load.
    """
    num_days = len(load)
    if not load.any():
        return np.full((num_samples, horizon), num_days - 1), np.ones(
            (num_samples, horizon)
        )
    weekdays, future_weekdays = np.split(
        (first_weekday + np.arange(num_days + horizon)) % 7, [num_days]
    )
    groupings = [np.zeros(7, int), np.arange(7) // 5, np.arange(7)][: 1 + num_days // 7]
    trend_options = (
        (False, True)
        if num_days >= MIN_DAYS_ON_TREND and np.count_nonzero(load) >= MIN_USED_DAYS
        else (False,)
    )
    fits = _fit_candidates(
        load,
        weekdays,
        [(groups, has_trend) for groups in groupings for has_trend in trend_options],
    )
    model_weights = np.exp((fits.criterion.min() - fits.criterion) / 2)
    model_ids = rng.choice(
        len(model_weights), num_samples, p=model_weights / model_weights.sum()
    )
    sampled_fits = CandidateFits(
        *(column[model_ids].reshape(num_samples, -1) for column in fits)
    )

    level = rng.normal(sampled_fits.level, sampled_fits.level_error)
    slope = rng.normal(sampled_fits.slope, sampled_fits.slope_error)
    drift = np.exp(
        MONTHLY_DRIFT
        * np.sqrt(horizon / 30)
        * rng.standard_t(_DRIFT_DEGREES_OF_FREEDOM, (num_samples, 1))
    )
    expected = np.maximum(
        level + slope * (np.arange(num_days, num_days + horizon) - sampled_fits.centre),
        0,
    )
    expected *= sampled_fits.pattern[:, future_weekdays] * drift / drift.mean()

    # Sampling weights of the observed days depend only on the candidate and weekday, not on the simulation.
    is_same_group = fits.groups[:, :, None] == fits.groups[:, None, weekdays]
    day_weights = fits.fitted[:, None] * (
        is_same_group & (np.arange(num_days) >= fits.first_day[:, None])[:, None]
    )
    day_weights = np.where(
        day_weights.any(axis=2, keepdims=True), day_weights, fits.fitted[:, None]
    ).cumsum(axis=2)
    cum_weights = day_weights.reshape(-1, num_days).T
    indices = model_ids[:, None] * 7 + future_weekdays
    draws = rng.random((num_samples, horizon)) * cum_weights[-1].take(indices)
    days = np.zeros((num_samples, horizon), int)
    for upper_bounds in cum_weights[:-1]:
        days += upper_bounds.take(indices) <= draws
    return days, _safe_divide(
        expected, fits.fitted.take(model_ids[:, None] * num_days + days)
    )
