"""Tests that check change plans, mode switch outcomes, backlogs and chargebacks against hand-calculated values."""

import pytest

from loadledger import Analysis, Lookback
from loadledger.functions.metrics import CONSUMED, PROVISIONED
from loadledger.plans import advice, costs, planning
from tests.fleets import timestamp_at, make_catalog_entries, make_minute_samples, sample

ONE_DAY = Analysis(lookback=Lookback(1, timestamp_at(days=1)))
ON_DEMAND = ("PAY_PER_REQUEST",)


def test_change_plan_includes_capacity_and_cost_of_idle_and_write_only_indexes(
    spark, make_fleet
):
    data_dir = make_fleet(
        metric_samples=make_minute_samples("t", [70] * 1440, [70] * 1440)
        + make_minute_samples("t:written", [], [7] * 120),
        metric_catalog=make_catalog_entries("t", "t:written"),
        table_catalog=[("t", ON_DEMAND, [("written",), ("idle",)])],
    )
    plan = (
        advice.settings_change_plan(spark, data_dir, ONE_DAY)
        .orderBy("index_name", "metric_name")
        .collect()
    )
    assert [(row.index_name, row.new_max_capacity) for row in plan] == [
        *[("t", 100)] * 2,
        *[("t:idle", 1)] * 2,
        ("t:written", 1),
        ("t:written", 10),
    ]
    ondemand_cost = 70 * 86_400 * 1.5e-6 + 7 * 7_200 * 1.25e-6
    provisioned_cost = (100 + 1 + 1) * 24 * 0.00013 + (
        100 * 24 + 24 + 10 * 2 + 22
    ) * 0.00065
    for row in plan:
        assert (row.action, row.table_saving) == (
            "switch_to_provisioned",
            pytest.approx(ondemand_cost - provisioned_cost),
        )


def test_reports_one_outcome_per_mode_switch_and_none_for_recreated_table(
    spark, make_fleet
):
    history = {
        "used": [(0, "CREATE", None), (2.5, "UPDATE", ON_DEMAND), (6, "UPDATE", None)],
        "silent": [(0, "CREATE", None), (1, "UPDATE", ON_DEMAND)],
        "young": [(0, "CREATE", None), (1, "UPDATE", ON_DEMAND)],
        "anew": [(0, "CREATE", None), (1, "DELETE", None), (2, "CREATE", ON_DEMAND)],
    }
    changes = [
        (timestamp_at(hours=hour), operation, name, mode, None)
        for name, events in history.items()
        for hour, operation, mode in events
    ]
    samples = [
        sample(PROVISIONED.read, timestamp_at(hours=hour), name, 1e4)
        for name in ("used", "anew")
        for hour in (0, 1, 7)
    ]
    samples += [
        sample(CONSUMED.read, timestamp_at(hours=hour), name, 4e6)
        for name in ("used", "young", "anew")
        for hour in (4, 7)
    ]
    data_dir = make_fleet(
        metric_samples=samples,
        catalog_changes=[(n, *change) for n, change in enumerate(changes)],
    )
    outcomes_df = (
        costs.mode_switch_outcomes(spark, data_dir)
        .orderBy("base_table_name", "switched_at")
        .drop("switched_at")
    )
    assert list(map(tuple, outcomes_df.collect())) == [
        ("silent", "Ondemand", 0, 0, 0, 0),
        pytest.approx(("used", "Ondemand", 3, 1, 3.9, 2.9)),
        pytest.approx(("used", "Provisioned", 2, 1.3, 1, -0.3)),
        ("young", "Ondemand", 7, 2, None, None),
    ]


def test_chargeback_allocates_discount_and_unused_reservation(spark, make_fleet):
    provisioned_capacity = [
        ("a", 100.0, range(20)),
        ("a:by_x", 50.0, range(10)),
        ("b", 50.0, range(10)),
        ("off", 0.0, range(24)),
    ]
    data_dir = make_fleet(
        metric_samples=[
            sample(PROVISIONED.read, timestamp_at(hours=hour), name, units)
            for name, units, hours in provisioned_capacity
            for hour in hours
        ],
        metric_catalog=make_catalog_entries(
            *(name for name, _, _ in provisioned_capacity)
        ),
        price_plans=[
            ("half", 2.0, 2.0, 1.0, 1.0, 50),
            ("none", 2.0, 2.0, 1.0, 1.0, None),
        ],
    )
    # The 100 reserved units cover half of the fleet's capacity for 10 hours and all of it for 10, then go unused for 4.
    assert list(
        map(
            tuple,
            sorted(planning.reservation_chargeback(spark, data_dir, ONE_DAY).collect()),
        )
    ) == [
        pytest.approx(("half", "read", "a", 2_500, 1_750, 350, 1_750 + 2 * 750 + 350)),
        pytest.approx(("half", "read", "b", 500, 250, 50, 250 + 2 * 250 + 50)),
    ]
