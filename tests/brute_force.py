"""Brute-force reference implementation of the scaling rule that rescans the history window at every step."""

from __future__ import annotations

from collections.abc import Sequence

from loadledger.config import ScalingPolicy


def reference_backtest(
    rates: Sequence[Sequence[float]],
    midnight_flags: Sequence[bool],
    policy: ScalingPolicy,
) -> list[list]:
    """Return the read and write capacity at each step, given read and write rate lists of equal length."""
    targets = (policy.read_utilization, policy.write_utilization)
    minimums = (policy.read_min, policy.write_min)
    capacities = [[], []]
    scale_down_steps = [set(), set()]
    quota_used, next_side = 0, 1
    for step, is_midnight in enumerate(midnight_flags):
        quota_used = 0 if is_midnight else quota_used
        scale_down_capacity = {}
        for side in (0, 1):
            required = [
                (rate / targets[side]) * 100
                for rate in rates[side][max(step - 15, 0) : max(step, 1)]
            ]
            if step < 3:
                capacities[side].append(max(required[0], minimums[side]))
            else:
                capacities[side].append(
                    max(required[-2:])
                    if min(required[-2:]) >= capacities[side][-1]
                    else capacities[side][-1]
                )
            scale_down_capacity[side] = max(
                min(max(required), capacities[side][-1]), minimums[side]
            )

        has_quota = quota_used < 4
        cooldown = 15 if has_quota else 60
        eligible_sides = [
            side
            for side in (0, 1)
            if step >= cooldown
            and scale_down_steps[side].isdisjoint(range(step - cooldown + 1, step))
        ]
        selected_sides = eligible_sides if has_quota or len(eligible_sides) == 2 else []
        if (
            not has_quota
            and selected_sides
            and all(
                scale_down_capacity[side] < capacities[side][-2]
                for side in selected_sides
            )
        ):
            selected_sides, next_side = [next_side], 1 - next_side
        for side in selected_sides:
            capacities[side][-1] = scale_down_capacity[side]
            if scale_down_capacity[side] < capacities[side][-2]:
                scale_down_steps[side].add(step)
                quota_used += has_quota
    return capacities
