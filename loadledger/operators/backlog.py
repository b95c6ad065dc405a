"""Simulate scaling delays and retries of throttled requests, which the backtest does not model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from loadledger.config import ScalingPolicy
from loadledger.functions.clock import MINUTE
from loadledger.functions.metrics import CONSUMED
from loadledger.operators.scaling_rule import simulate_autoscaling
from loadledger.operators.timeline import Timeline, flat_map_timelines

# Backlogs below this threshold are treated as rounding error and ignored.
NEGLIGIBLE_UNITS = 0.001


def measure_backlog(
    demand: np.ndarray, capacity: np.ndarray
) -> tuple[int, int, float, float]:
    """Return the total minutes ending with a backlog, their longest run, the peak backlog and the final backlog.

    Only iterates over intervals that start with an overloaded minute.
    """
    overloaded_minutes = np.flatnonzero(demand - capacity >= NEGLIGIBLE_UNITS).tolist()
    loads, limits = (
        (demand.tolist(), capacity.tolist()) if overloaded_minutes else ([], [])
    )
    run_lengths = []
    peak = 0.0
    backlog = 0.0
    minute = 0
    for start in overloaded_minutes:
        if start < minute:
            continue
        backlog, minute = 0.0, start
        while (
            minute < len(loads)
            and (backlog := backlog + loads[minute] - limits[minute])
            >= NEGLIGIBLE_UNITS
        ):
            peak, minute = max(peak, backlog), minute + 1
        run_lengths.append(minute - start)
    return (
        sum(run_lengths),
        max(run_lengths, default=0),
        peak,
        backlog if minute == len(demand) else 0.0,
    )


def simulate_delayed_backlogs(
    timelines: DataFrame, policy: ScalingPolicy, delays: Sequence[int]
) -> DataFrame:
    """Compute backlog statistics per series, with capacity changes lagged by each of ``delays`` (in minutes).

    Each series covers every minute from its first backtested minute to its last and starts at its initial
    capacity. Unserved units are retried until served and do not affect scaling. All delays reuse a single
    backtest within the same task.
    """
    if any(delay < 0 for delay in delays):
        raise ValueError(f"a delay cannot be negative, got {delays!r}")

    def process_timeline(timeline: Timeline) -> Iterator[tuple]:
        pairs = timeline.paired_by_position()
        if not pairs.length:
            return
        capacity, _ = simulate_autoscaling(pairs.demand(), policy)
        for metric, seconds, units, side_capacity in zip(
            CONSUMED, pairs.seconds, pairs.units, capacity
        ):
            minute_offsets = (seconds - seconds[0]) // MINUTE
            demand = np.bincount(minute_offsets, units)
            capacity_per_minute = MINUTE * side_capacity.repeat(
                np.diff(minute_offsets, append=len(demand))
            )
            for delay in dict.fromkeys(delays):
                delayed_capacity = capacity_per_minute[
                    np.maximum(np.arange(len(demand)) - delay, 0)
                ]
                yield metric, delay, len(demand), *measure_backlog(
                    demand, delayed_capacity
                )

    schema = (
        "metric_name string, delay_minutes bigint, span_minutes bigint, backlog_minutes bigint, "
        "longest_backlog_minutes bigint, peak_backlog double, final_backlog double"
    )
    return flat_map_timelines(timelines, process_timeline, schema)
