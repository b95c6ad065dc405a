"""A small fleet covering the data quality issues and boundary cases that the jobs must handle.

All data, including the malformed lines, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone

from loadledger.functions.metrics import CONSUMED, PROVISIONED, THROTTLED
from tests.fleets import (
    NAMESPACE,
    timestamp_at,
    make_dimensions,
    make_catalog_entries,
    make_minute_samples,
    sample,
)

HOT_TABLE = "prod-checkout-sessions"
EDGE_CASE_NAMES = [
    "",
    " ",
    ":x",
    "a:b:c",
    'tmp,"quoted" name',
    "two\r\nlines\\",
    "～",
    "\U0001f4e6",
    f"{HOT_TABLE} ",
    f"{HOT_TABLE}2",
]
DAILY_PHASE_OFFSETS = {
    "tide-a": 0,
    "tide-b": 1.5,
    "tide-c": 3,
    "tide-d": 12,
    "tide-a:by_day": 0,
}
RESOURCE_NAMES = [
    HOT_TABLE,
    f"{HOT_TABLE}:by_user",
    "steady",
    "zeroes",
    "reader",
    "unread:by_x",
    "polled",
    *DAILY_PHASE_OFFSETS,
    *EDGE_CASE_NAMES,
]
ON_DEMAND = ("PAY_PER_REQUEST",)
FIXED = ("PROVISIONED",)


def _make_usage_samples(rng: random.Random) -> list[tuple]:
    rows = make_minute_samples(
        "steady", [70] * 200, [70] * 190, timestamp_at(days=6, hours=22)
    )
    rows += make_minute_samples("zeroes", [0] * 30, [0] * 30) + make_minute_samples(
        "reader", [3] * 250, [], timestamp_at(days=2)
    )
    rows += make_minute_samples("unread:by_x", [], [4] * 20) + make_minute_samples(
        "unlisted", [1] * 5, [1] * 5
    )
    for minute in range(420):
        level = 400 + 300 * math.sin(minute / 25) - minute / 2
        for metric in CONSUMED * 9:
            ts = timestamp_at(
                days=9, hours=20, minutes=minute, microseconds=rng.randrange(60_000_000)
            )
            unit = max(int(level + rng.gauss(0, 40)), 0) / 2
            rows.append(
                sample(
                    metric,
                    ts,
                    HOT_TABLE,
                    unit,
                    rng.choice([3] * 30 + [1_800, 7_200, 200_000, -90]),
                )
            )
    for name, phase in DAILY_PHASE_OFFSETS.items():
        for hour in range(-24, 342):
            amplitude = 3_000 if name == "tide-d" and hour > 190 else 900
            level = (1.2 + math.sin((hour - phase) * math.pi / 12)) * amplitude
            for metric in CONSUMED:
                unit = float(
                    int(level * rng.choice([1] * 60 + [4]) + rng.randrange(90))
                )
                rows.append(
                    sample(
                        metric,
                        timestamp_at(hours=hour, minutes=rng.randrange(60)),
                        name,
                        unit,
                    )
                )
    for name in [f"{HOT_TABLE}:by_user", *EDGE_CASE_NAMES]:
        for _ in range(3):
            start = timestamp_at(minutes=rng.randrange(20_000))
            burst = make_minute_samples(
                name, *([rng.randrange(40) for _ in range(25)] for _ in CONSUMED), start
            )
            rows += rng.sample(burst, 40) + [
                sample(metric, start, name, 20.0) for metric in PROVISIONED
            ]
    return rows


def _make_capacity_samples(rng: random.Random) -> list[tuple]:
    rows = [
        sample(metric, timestamp_at(hours=hour), "steady", 200.0)
        for metric in PROVISIONED
        for hour in range(10, 300)
    ]
    for _ in range(400):
        ts = timestamp_at(
            days=9,
            hours=20,
            minutes=rng.randrange(0, 420, 7),
            seconds=rng.choice([0, 0, 1, 20, 40, 59.5]),
        )
        rows.append(
            sample(
                rng.choice(PROVISIONED),
                ts,
                HOT_TABLE,
                float(rng.choice([0, 20, 30, 40, 45])),
            )
        )
        rows.append(
            sample(rng.choice(THROTTLED), ts, HOT_TABLE, float(rng.randrange(3)))
        )
    return rows


def _make_boundary_samples() -> list[tuple]:
    read, write = CONSUMED
    base_ts = timestamp_at(days=3)
    microsecond = timedelta(microseconds=1)
    session_gap = timedelta(minutes=15)
    boundary_timestamps = [
        timestamp_at() - microsecond,
        timestamp_at(),
        timestamp_at(days=14) - microsecond,
        timestamp_at(days=14),
    ]
    edge_case_units = [None, math.nan, math.nan, math.inf, -math.inf, -1.0, -0.0, 0.0]
    return [
        *(
            sample(metric, ts, "steady", 6.0)
            for metric in CONSUMED
            for ts in boundary_timestamps
        ),
        *(sample(read, base_ts, "zeroes", unit) for unit in edge_case_units),
        *(
            sample(metric, base_ts, "steady", 1.0)
            for metric in (None, read.lower(), f"{write} ", "RequestLatency")
        ),
        *(
            sample(read, base_ts, "late", 2.0, delay)
            for delay in (3_600, 3_600.000001, 400_000, 900_000)
        ),
        *(
            sample(write, base_ts + offset, "gaps", 1.0)
            for offset in (timedelta(), session_gap, 2 * session_gap + microsecond)
        ),
        sample(PROVISIONED.read, base_ts, "stale", 1.0),
        *(
            sample(read, base_ts + timedelta(minutes=minute), "stale", 61.0)
            for minute in (0, 119, 120, 121)
        ),
        sample(read, base_ts, None, 1.0),
        (read, None, "steady", 1.0, base_ts),
        (read, None, "timeless", 1.0, base_ts),
        (read, datetime(1970, 1, 1, tzinfo=timezone.utc), "steady", 1.0, base_ts),
        (
            write,
            datetime(1969, 12, 31, 23, 59, 30, 5, tzinfo=timezone.utc),
            "steady",
            1.0,
            base_ts,
        ),
        *(
            (
                metric,
                datetime(2031, 1, 1, tzinfo=timezone.utc),
                "steady",
                9.0,
                timestamp_at(),
            )
            for metric in CONSUMED
        ),
    ]


def _make_metric_responses() -> list[tuple]:
    timestamps = [timestamp_at(days=12, minutes=minute) for minute in range(40)]
    consumed_results = [
        (metric, timestamps, [float(900 - 20 * minute) for minute in range(40)])
        for metric in CONSUMED
    ]
    polled_dimensions = make_dimensions("polled")
    corrections = [
        (
            CONSUMED.read,
            [*timestamps[:4], timestamps[0], None],
            [7.0, None, math.nan, -2.0, 8.0, 1.0, 99.0],
        ),
        (CONSUMED.write, timestamps, [5.0]),
        (PROVISIONED.read, timestamps[:1], [30.0]),
        (None, timestamps, [1.0]),
        (CONSUMED.read, None, [1.0]),
        (CONSUMED.read, timestamps, None),
        ("RequestLatency", [], []),
        None,
    ]
    index_first_dimensions = [
        (None, None),
        ("GlobalSecondaryIndexName", "by_user"),
        None,
        ("TableName", HOT_TABLE),
        ("Source", "z"),
    ]
    return [
        (1, timestamp_at(days=13), polled_dimensions, corrections),
        *[(2, timestamp_at(days=12, hours=1), polled_dimensions, consumed_results)] * 2,
        (
            3,
            timestamp_at(days=12, hours=1),
            polled_dimensions,
            [(CONSUMED.write, timestamps[5:7], [1.0, 2.0])],
        ),
        (4, timestamp_at(days=13), index_first_dimensions, consumed_results),
        *(
            (5 + i, timestamp_at(days=13), invalid_dimensions, consumed_results)
            for i, invalid_dimensions in enumerate([None, [], [("TableName", None)]])
        ),
        (8, timestamp_at(days=13), polled_dimensions, None),
    ]


def _make_scaling_configs() -> tuple[list[tuple], list[tuple]]:
    def make_tracking_policies(*target_values: float | None) -> list[tuple]:
        return [("policy", value and (value,)) for value in target_values]

    read = "ReadCapacityUnits"
    write = "WriteCapacityUnits"
    configs = [
        (
            f"table/{HOT_TABLE}",
            f"kvdb:table:{read}",
            20,
            45,
            make_tracking_policies(62.5, 10.0),
        ),
        (
            f"table/{HOT_TABLE}",
            f"kvdb:table:{write}",
            0,
            40,
            make_tracking_policies(80.0),
        ),
        (
            f"table/{HOT_TABLE}/index/by_user",
            f"kvdb:index:{read}",
            20,
            20,
            make_tracking_policies(None, 50.0),
        ),
        (f"table/{HOT_TABLE}/index/by_user", f"kvdb:index:{write}", None, 9, []),
        (
            f"table/{HOT_TABLE}",
            "kvdb:table:StreamShards",
            1,
            2,
            make_tracking_policies(50.0),
        ),
        ("table/steady", f"kvdb:table:{read}", 300, 100, make_tracking_policies(70.0)),
        ("table/tide-a", f"kvdb:table:{write}", 1, 5, None),
        ("table/a/index/b:c", f"kvdb:index:{read}", 1, None, [None]),
    ]
    targets = [row[:4] for row in configs] + [
        ("table/gone", f"kvdb:table:{read}", 1, 2)
    ]
    policies = [(*row[:2], row[4]) for row in configs] + [
        ("table/ghost", f"kvdb:table:{read}", make_tracking_policies(70.0))
    ]
    return targets + targets[:2], policies + policies[1:3]


def _make_change_events(rng: random.Random) -> list[tuple]:
    rows = []
    for change_id in range(240):
        table = rng.choice([HOT_TABLE] * 8 + ["steady", "tide-b", "fresh", "gone", ""])
        hour = rng.choice([19, 21, 22, 23])
        minute = rng.choice([0, 1, 59])
        changed_at = timestamp_at(
            days=9, hours=hour, minutes=minute, seconds=rng.randrange(9)
        )
        change_type = rng.choice(["UPDATE"] * 6 + ["CREATE", "DELETE"])
        billing_mode = rng.choice([ON_DEMAND, FIXED, FIXED, (None,), None])
        description = billing_mode, rng.choice([None, [], [("i",), ("i",), None]])
        rows.append(
            (
                change_id,
                changed_at,
                change_type,
                table,
                *((None, None) if change_type == "DELETE" else description),
            )
        )
    return rows + rows[:20]


def _make_export_lines() -> list[tuple]:
    def make_table_dimensions(table: str) -> list[dict]:
        return [
            {"Name": "Operation", "Value": None},
            {"Name": "TableName", "Value": table},
        ]

    def make_response(table: str, label: str, timestamps: list, values: list) -> dict:
        result = {"Label": label, "Timestamps": timestamps, "Values": values}
        return {
            "Dimensions": make_table_dimensions(table),
            "MetricDataResults": [result],
        }

    epoch_millis = [
        int(timestamp_at(days=5, minutes=minute).timestamp() * 1000)
        for minute in range(30)
    ]
    iso_timestamps = [
        "2024-03-06T05:30:00+05:30",
        "2024-03-06T00:01:00Z",
        "2024-03-05T16:02:00.5-08:00",
    ]
    invalid_timestamps = ["2024-03-06T00:03:00", "soon", "20240306", None, True]
    target = {
        "ResourceId": "table/café",
        "ScalableDimension": "kvdb:table:ReadCapacityUnits",
    }
    policy = {"TargetTrackingScalingPolicyConfiguration": {"TargetValue": 55}}
    catalog_entry = {"Namespace": NAMESPACE, "MetricName": CONSUMED.read}
    tables = ["café", "cut"]
    records = [
        (
            "table_catalog",
            {
                "TableName": tables[0],
                "BillingModeSummary": {"BillingMode": "PAY_PER_REQUEST"},
            },
        ),
        (
            "table_catalog",
            {
                "TableName": tables[0],
                "GlobalSecondaryIndexes": [{"IndexName": "g"}] * 2 + [{}],
            },
        ),
        ("table_catalog", {"tablename": "wrong-case"}),
        ("Table_Catalog", {"TableName": "wrong-kind"}),
        ("scaling_targets", {**target, "MinCapacity": 1, "MaxCapacity": 2}),
        ("scaling_targets", {"MinCapacity": 5, "Note": {"seal": 1}, **target}),
        (
            "scaling_targets",
            {**target, "ScalableDimension": "kvdb:table:WriteCapacityUnits"},
        ),
        ("scaling_policies", {**target, "ScalingPolicies": [policy, {}]}),
        (
            "scaling_policies",
            {**target, "ResourceId": "table/ghost", "ScalingPolicies": None},
        ),
        ("metric_catalog", {**catalog_entry, "Dimensions": []}),
        (
            "metric_catalog",
            {"Namespace": None, "MetricName": CONSUMED.read, "Dimensions": []},
        ),
        *(
            (
                "metric_catalog",
                {**catalog_entry, "Dimensions": make_table_dimensions(t)},
            )
            for t in tables
        ),
        *(
            ("metric_responses", make_response(t, m, epoch_millis, [600.5] * 29))
            for t in tables
            for m in CONSUMED
        ),
        ("metric_responses", {"Error": {"Code": "Throttling"}}),
    ]
    lines = [(kind, json.dumps(record)) for kind, record in records]
    valid_json = json.dumps(make_response("junk", CONSUMED.read, epoch_millis, [1]))
    for kind, text in (
        ("table_catalog", '{"TableName": "cut"}'),
        ("metric_responses", valid_json),
    ):
        malformed_lines = [
            text[:-1],
            f"{text} x",
            text * 2,
            f"[{text}]",
            f"{text}]",
            f"{text},{text}",
            text.replace('"', "'"),
        ]
        lines += [
            (kind, line)
            for line in (
                *malformed_lines,
                None,
                "",
                " \t\r\n",
                " ",
                "null",
                "5",
                "<html>503</html>",
            )
        ]
    correction = make_response(
        tables[0],
        CONSUMED.read,
        [*iso_timestamps, *invalid_timestamps, epoch_millis[9]],
        [1, None, 3, 4, 5, 6, 7, 8, -1],
    )
    lines.append(("metric_responses", f" {json.dumps(correction, indent=1)}\n"))
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    samples = (
        _make_usage_samples(rng)
        + _make_capacity_samples(rng)
        + _make_boundary_samples()
    )
    samples += [
        (*row[:4], row[4] + timedelta(days=rng.choice([0, 6])))
        for row in rng.sample(samples, 100)
    ]
    rng.shuffle(samples)
    targets, policies = _make_scaling_configs()
    return {
        "metric_samples": samples,
        "metric_responses": _make_metric_responses(),
        "metric_catalog": [
            *make_catalog_entries(*RESOURCE_NAMES, HOT_TABLE, "silent"),
            (NAMESPACE, CONSUMED.write, make_dimensions("unlisted")),
            (NAMESPACE, PROVISIONED.write, make_dimensions("stale")),
            *(
                (namespace, CONSUMED.read, make_dimensions("late"))
                for namespace in (None, NAMESPACE.lower())
            ),
            *(
                (NAMESPACE, CONSUMED.read, invalid_dimensions)
                for invalid_dimensions in (
                    None,
                    [],
                    [("TableName", None)],
                    [(None, "bare")],
                )
            ),
        ],
        "table_catalog": [
            (HOT_TABLE, FIXED, [("by_user",), ("by_user",), (None,), None, ("idle",)]),
            ("steady", None, None),
            ("tide-a", ON_DEMAND, [("by_day",)]),
            ("tide-b", (None,), []),
            ("a", ("pay_per_request",), [("b:c",)]),
            *(
                (name, FIXED, None)
                for name in ("", "zeroes", "two\r\nlines\\", "unused")
            ),
        ],
        "scaling_targets": targets,
        "scaling_policies": policies,
        "catalog_changes": _make_change_events(rng),
        "export_lines": _make_export_lines(),
        "policy_scenarios": [
            (1, None, None, None, None, None),
            (2, 70, 70, 1, 1, 14),
            (3, 30, 100, 0, 50, 14),
            (4, 50, None, 5, None, 5),
            (5, 70, 70, 1, 1, 2**62),
            (6, 0, 70, 1, 1, 14),
            (7, 70, 101, 1, 1, 14),
            (8, 70, 70, 1, -1, 14),
            (9, 70, 70, 1, 1, 0),
        ],
        "price_plans": [
            ("half", 0.0002, 0.0009, 0.3, 1.4, 50),
            ("deep", 0.0001, 0.0003, 2.0, 9.0, 99),
            ("free-reads", 0.0, 0.0005, 0.0, 1.0, 25),
            *(
                (f"no-deal-{discount}", 0.0001, 0.0007, 0.1, 0.2, discount)
                for discount in (None, 0, 100)
            ),
        ],
    }
