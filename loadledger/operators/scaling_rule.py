"""Target-tracking autoscaling, simulated minute by minute for one resource inside a Spark task.

Capacity *scales up* to the higher requirement of the last two minutes once both require at least the
current capacity. It *scales down* to the peak requirement of the last 15 minutes, subject to service
cooldowns: the first four decreases of a day must be 15 minutes apart on each side, and later ones an
hour apart across both sides, which alternate when both are eligible.

Each step depends on earlier results of both sides, so no window function can express it. Arrays
here have two rows, reads and writes, and a column per minute.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from loadledger.config import ScalingPolicy

# Autoscaling service limits, in minutes and in decreases per day.
WARM_UP_MINUTES = 3
RISE_WINDOW = 2
FALL_WINDOW = 15
FAST_DECREASE_WAIT = 15
SLOW_DECREASE_WAIT = 60
FAST_DECREASES_PER_DAY = 4


class Demand(NamedTuple):
    """Per-minute rates, and the trailing window statistics at the start of each *run* of minutes.

    Within a run the trailing peak is constant and no policy can trigger a scale-up. An idle
    period of any length is a single run.
    """

    rate: np.ndarray
    run_starts: np.ndarray
    starts_day: np.ndarray
    recent_low: np.ndarray
    recent_high: np.ndarray
    trailing_peak: np.ndarray


class ScalingState(NamedTuple):
    """Resumable simulation state. Cooldowns start at step 0, so a new resource does not scale down immediately."""

    steps: int = 0
    read_capacity: float = 0.0
    write_capacity: float = 0.0
    read_fell_at: int = 0
    write_fell_at: int = 0
    fast_decreases: int = 0
    write_has_turn: bool = True


def _moving_max(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = np.maximum(values[:, :-shift], values[:, shift:])
        current_size += shift
    return values


def _select_non_idle_minutes(rate: np.ndarray, starts_day: np.ndarray) -> np.ndarray:
    """Return minute indices, skipping those far enough into an idle period that they affect no window."""
    has_load = rate.any(axis=0, keepdims=True)
    has_load[:, :1] = True
    padded = np.concatenate([np.zeros((1, FALL_WINDOW + 1), bool), has_load], axis=1)
    return np.flatnonzero(_moving_max(padded, FALL_WINDOW + 2)[0] | starts_day)


def _may_rise(recent_low: np.ndarray) -> np.ndarray:
    """Return a mask of the minutes that could trigger a scale-up.

    Capacity covers each ``recent_low`` until it leaves the trailing window, so a smaller one can't trigger a scale-up.
    """
    previous_lows = np.concatenate(
        [np.full((2, FALL_WINDOW), -np.inf), recent_low], axis=1
    )[:, :-1]
    # Allow a tolerance: nearly equal rates may round to the same required capacity.
    return recent_low >= _moving_max(previous_lows, FALL_WINDOW) * (1 - 1e-9) - 1e-300


def measure_demand(
    rate: np.ndarray, starts_day: np.ndarray, prior_rate: np.ndarray | None = None
) -> Demand:
    """Compute trailing windows over ``rate``. To resume, pass the last ``FALL_WINDOW`` rates as ``prior_rate``."""
    prior_rate = rate[:, :0] if prior_rate is None else prior_rate
    num_prior = prior_rate.shape[1]
    minutes = _select_non_idle_minutes(rate, starts_day)
    padding = np.full((2, FALL_WINDOW - num_prior), -np.inf)
    history = np.concatenate([padding, prior_rate, rate.take(minutes, axis=1)], axis=1)[
        :, :-1
    ]
    recent = history[:, FALL_WINDOW - RISE_WINDOW :]
    low = -_moving_max(-recent, RISE_WINDOW)
    high = _moving_max(recent, RISE_WINDOW)
    low[:, : max(WARM_UP_MINUTES - num_prior, 0)] = -np.inf
    windows = np.concatenate([low, high, _moving_max(history, FALL_WINDOW)])

    starts_run = starts_day[minutes]
    starts_run[:1] = True
    low_changed, high_changed, peak_changed = np.split(
        windows[:, 1:] != windows[:, :-1], 3
    )
    may_rise = _may_rise(low)
    starts_run[1:] |= (
        peak_changed
        | (may_rise[:, 1:] & (low_changed | high_changed | ~may_rise[:, :-1]))
    ).any(axis=0)
    (runs,) = starts_run.nonzero()
    return Demand(
        rate,
        minutes[runs],
        starts_day[minutes[runs]],
        *windows.take(runs, axis=1).reshape(3, 2, -1),
    )


def _expand_changes_to_minutes(
    reads: dict[int, float], writes: dict[int, float], start: int, end: int
) -> np.ndarray:
    """Forward-fill capacity changes to every minute. Both sides are concatenated to fill one array in one pass."""
    steps = np.array([*reads, *writes, end])
    steps[len(reads) :] += end - start
    return (
        np.array([*reads.values(), *writes.values()])
        .repeat(steps[1:] - steps[:-1])
        .reshape(2, -1)
    )


def simulate_autoscaling(
    demand: Demand, policy: ScalingPolicy, state: ScalingState = ScalingState()
) -> tuple[np.ndarray, ScalingState]:
    """Return the provisioned capacity for each minute and the state needed to resume the simulation."""
    if not demand.rate.size:
        return demand.rate, state
    utilization = np.array(
        [[policy.read_utilization], [policy.write_utilization]], dtype=float
    )
    minimum = np.array([[policy.read_min], [policy.write_min]], dtype=float)

    def to_capacity(rate: np.ndarray) -> np.ndarray:
        # The rule branches on floating-point equality, so these two operations must not be reordered.
        return (rate / utilization) * 100

    (
        start,
        read,
        write,
        last_read_decrease,
        last_write_decrease,
        fast_decreases,
        is_write_turn,
    ) = state
    if start == 0:
        read, write = (
            np.maximum(to_capacity(demand.rate[:, :1]), minimum).ravel().tolist()
        )
    quota_exhausted = fast_decreases >= FAST_DECREASES_PER_DAY
    cooldown_end = (
        max(last_read_decrease, last_write_decrease) + SLOW_DECREASE_WAIT
        if quota_exhausted
        else 0
    )
    read_changes = {start: read}
    write_changes = {start: write}

    triggers, lowered = to_capacity(demand.recent_low), np.maximum(
        to_capacity(demand.trailing_peak), minimum
    )
    # Load that stays below the minimum can't change capacity, so merge such a run into the previous one.
    keep_mask = demand.starts_day | (
        triggers >= np.minimum(minimum, [[read], [write]])
    ).any(axis=0)
    keep_mask[1:] |= (lowered[:, 1:] != lowered[:, :-1]).any(axis=0)
    keep_mask[0] = True
    (indices,) = keep_mask.nonzero()
    bounds = [
        *(demand.run_starts[indices] + start).tolist(),
        start + demand.rate.shape[1],
    ]
    triggers, lowered, raised = (
        x.take(indices, axis=1)
        for x in (triggers, lowered, to_capacity(demand.recent_high))
    )
    runs = zip(
        bounds[1:],
        demand.starts_day[indices].tolist(),
        *triggers.tolist(),
        *lowered.tolist(),
    )
    for run, (
        run_end,
        starts_day,
        read_trigger,
        write_trigger,
        read_lowered,
        write_lowered,
    ) in enumerate(runs):
        if starts_day:
            fast_decreases = cooldown_end = 0
        if read_trigger >= read:
            read = read_changes[bounds[run]] = raised.item(0, run)
        if write_trigger >= write:
            write = write_changes[bounds[run]] = raised.item(1, run)

        while cooldown_end < run_end and (read_lowered < read or write_lowered < write):
            step = cooldown_end if cooldown_end > bounds[run] else bounds[run]
            decrease_read = read_lowered < read
            decrease_write = write_lowered < write
            if fast_decreases < FAST_DECREASES_PER_DAY:
                decrease_read &= step - last_read_decrease >= FAST_DECREASE_WAIT
                decrease_write &= step - last_write_decrease >= FAST_DECREASE_WAIT
                fast_decreases += decrease_read + decrease_write
            elif decrease_read and decrease_write:
                decrease_read = not is_write_turn
                decrease_write = is_write_turn
                is_write_turn = not is_write_turn
            if decrease_read:
                read = read_changes[step] = read_lowered
                last_read_decrease = step
            if decrease_write:
                write = write_changes[step] = write_lowered
                last_write_decrease = step
            cooldown_end = step + (
                1 if fast_decreases < FAST_DECREASES_PER_DAY else SLOW_DECREASE_WAIT
            )

    final = ScalingState(
        bounds[-1],
        read,
        write,
        last_read_decrease,
        last_write_decrease,
        fast_decreases,
        is_write_turn,
    )
    return (
        _expand_changes_to_minutes(read_changes, write_changes, start, bounds[-1]),
        final,
    )
