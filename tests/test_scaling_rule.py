"""Example-based and property-based tests for the autoscaling rule."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadledger.config import ScalingPolicy
from loadledger.operators.scaling_rule import simulate_autoscaling
from loadledger.operators.timeline import Timeline
from tests.brute_force import reference_backtest

HALF_UTILIZATION_POLICY = ScalingPolicy(50, 50, 1, 1)


def timeline(reads, writes, first_minute=0):
    """Build a timeline with one minute per read and write rate. NaN marks a missing sample."""
    units = np.full((2, max(len(reads), len(writes))), np.nan)
    units[0, : len(reads)], units[1, : len(writes)] = reads, writes
    return Timeline(
        (first_minute + np.arange(units.shape[1])) * 60,
        units * 60,
        np.full(units.shape, np.nan),
    )


def backtest(usage, policy):
    return simulate_autoscaling(usage.paired_by_position().demand(), policy)[0]


def get_capacity_changes(capacity):
    return {
        step: value
        for step, value in enumerate(capacity.tolist())
        if step == 0 or value != capacity[step - 1]
    }


def make_ramp_down(minutes):
    return [50 * (200 - minute) for minute in range(minutes)]


@pytest.mark.parametrize(
    ("rates", "expected"),
    [
        pytest.param([50] * 20, {0: 100}, id="steady load"),
        pytest.param([0] * 20, {0: 1}, id="idle at the minimum"),
        pytest.param([50] + [500] * 4, {0: 100, 3: 1000}, id="no rise during warm-up"),
        pytest.param(
            [50] * 5 + [500] + [50] * 19,
            {0: 100, 6: 1000, 21: 100},
            id="a spike at full use raises",
        ),
        pytest.param(
            [100] + [50] * 4 + [500] + [50] * 19,
            {0: 200, 21: 100},
            id="with headroom it delays the fall",
        ),
    ],
)
def test_capacity_changes_for_equal_read_and_write_load(rates, expected):
    assert [
        get_capacity_changes(capacity)
        for capacity in backtest(timeline(rates, rates), HALF_UTILIZATION_POLICY)
    ] == [expected, expected]


def test_reads_and_writes_share_decrease_quota_then_alternate_with_writes_first():
    reads, writes = backtest(
        timeline(make_ramp_down(160), make_ramp_down(160)), HALF_UTILIZATION_POLICY
    )
    assert get_capacity_changes(reads) == {0: 20000, 16: 19900, 31: 18400, 151: 6400}
    assert get_capacity_changes(writes) == {0: 20000, 16: 19900, 31: 18400, 91: 12400}


def test_decrease_quota_resets_at_midnight():
    for capacity in backtest(
        timeline(make_ramp_down(100), make_ramp_down(100), first_minute=23 * 60),
        HALF_UTILIZATION_POLICY,
    ):
        assert get_capacity_changes(capacity) == {
            0: 20000,
            16: 19900,
            31: 18400,
            60: 15500,
            75: 14000,
        }


def test_reads_alone_can_use_entire_decrease_quota():
    reads, writes = backtest(
        timeline(make_ramp_down(130), [0] * 130), HALF_UTILIZATION_POLICY
    )
    assert get_capacity_changes(reads) == {
        0: 20000,
        16: 19900,
        31: 18400,
        46: 16900,
        61: 15400,
        121: 9400,
    }
    assert get_capacity_changes(writes) == {0: 1}


def test_reads_and_writes_can_use_last_fast_decrease_simultaneously():
    reads, writes = backtest(
        timeline(make_ramp_down(50), [100] * 16 + [50] * 15 + [25] * 19),
        HALF_UTILIZATION_POLICY,
    )
    assert get_capacity_changes(reads) == {0: 20000, 16: 19900, 31: 18400, 46: 16900}
    assert get_capacity_changes(writes) == {0: 200, 31: 100, 46: 50}


@pytest.mark.parametrize("writes", [3, 0])
def test_longer_series_is_truncated_to_match_shorter(writes):
    assert backtest(
        timeline([50] * 5, [50] * writes), HALF_UTILIZATION_POLICY
    ).shape == (2, writes)


rate_levels = st.sampled_from([np.nan, 0, 0, 0.5, 3, 7, 7.5, 40, 41, 900])
load_segments = st.tuples(rate_levels, st.sampled_from([1, 2, 16, 17, 140]))
loads = st.lists(load_segments, max_size=25).map(
    lambda segments: [rate for rate, minutes in segments for _ in range(minutes)]
)
targets = st.sampled_from([20, 62.5, 70, 100])
minimums = st.sampled_from([0, 1, 10])
policies = st.builds(ScalingPolicy, targets, targets, minimums, minimums)
timelines = st.builds(timeline, loads, loads, st.integers(900, 1440))


@settings(max_examples=400, deadline=None, derandomize=True)
@given(timelines, policies)
def test_matches_reference_implementation(usage, policy):
    pairs = usage.paired_by_position()
    expected = reference_backtest(
        (pairs.units / 60).tolist(), pairs.seconds[0] % 86_400 == 0, policy
    )
    assert backtest(usage, policy).tolist() == expected


@pytest.mark.parametrize("busy_minutes", range(76, 80))
def test_idle_period_is_not_skipped_before_both_slow_decreases(busy_minutes):
    rates = make_ramp_down(busy_minutes) + [0] * 300
    expected = reference_backtest(
        [rates, rates], [False] * len(rates), HALF_UTILIZATION_POLICY
    )
    assert (
        backtest(
            timeline(rates, rates, first_minute=1), HALF_UTILIZATION_POLICY
        ).tolist()
        == expected
    )


@settings(max_examples=100, deadline=None, derandomize=True)
@given(timelines, policies)
def test_capacity_respects_minimum_and_decrease_cooldown(usage, policy):
    for capacity, minimum in zip(
        backtest(usage, policy), (policy.read_min, policy.write_min)
    ):
        decrease_steps = np.flatnonzero(np.diff(capacity) < 0) + 1
        assert (capacity >= minimum).all()
        assert (np.diff(decrease_steps, prepend=0) >= 15).all()
