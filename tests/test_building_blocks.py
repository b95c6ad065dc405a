"""Tests for generic operators and file helpers, using Python reference implementations and round trips."""

import random
from datetime import timedelta
from itertools import accumulate, groupby, product
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadledger.operators.components import find_connected_components
from loadledger.operators.joins import (
    broadcast_if_small,
    broadcast_or_salted_join,
    create_literal_df,
)
from loadledger.operators.ranking import top_n_with_tolerance, with_global_rank
from loadledger.operators.sequences import collapse_runs, with_previous
from loadledger.sources.csv_reports import read_report, write_report
from loadledger.sources.workspace import resolve_output_dir, get_shared_dir
from tests.compare import assert_same_rows
from tests.fleets import timestamp_at


@pytest.mark.parametrize(
    "other",
    [{"k": ["a"], "v": [1.001]}, {"k": ["b"], "v": [1.0]}, {"k": ["a"], "v": [1]}],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"k": ["a"], "v": [1.0]}), pa.table(other))


def test_global_rank_handles_many_ties(spark):
    rows = [(f"t{i}", float(0 if i % 3 == 0 else i % 50)) for i in range(900)]
    df = create_literal_df(spark, rows, "name string, weight double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked = (
            with_global_rank(df, [F.desc("weight"), "name"], "weight")
            .orderBy("rank")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered = sorted(rows, key=lambda row: (-row[1], row[0]))
    *prefix_sums, total_weight = accumulate(
        (weight for _, weight in ordered), initial=0
    )
    assert ranked == [
        (*row, rank, prefix_sums[rank - 1], total_weight)
        for rank, row in enumerate(ordered, start=1)
    ]


def test_top_n_breaks_near_ties_by_name_across_cutoff(spark):
    rows = [
        ("y", 9.0 + 1e-12),
        ("x", 9.0),
        ("low", 1.0),
        *((f"t{n:02}", 5 + n * 1e-13) for n in range(40)),
    ]
    top_df = top_n_with_tolerance(
        create_literal_df(spark, rows, "name string, value double"),
        "value",
        "name",
        4,
        1e-9,
    )
    assert [row.name for row in top_df.orderBy("rank").collect()] == [
        "x",
        "y",
        "t00",
        "t01",
    ]


@pytest.mark.parametrize("bucket_seconds", [1, 7, 60, 100_000])
def test_bucketed_sequence_operators_match_reference(spark, bucket_seconds):
    rng = random.Random(bucket_seconds)
    events = {
        key: [
            (second, rng.choice("aab"))
            for second in sorted(rng.sample(range(600), 150))
        ]
        for key in "pq"
    }
    rows = [(key, *event) for key, history in events.items() for event in history]
    df = create_literal_df(spark, rows, "key string, second int, state string")
    df = df.withColumn("ts", F.timestamp_seconds("second"))

    lagged_df = with_previous(df, ["key"], "ts", "state", bucket_seconds).orderBy(
        "key", "ts"
    )
    assert [row.previous for row in lagged_df.collect()] == [
        state
        for history in events.values()
        for state in (None, *(state for _, state in history[:-1]))
    ]

    expected = []
    for key, history in events.items():
        runs = [list(run) for _, run in groupby(history, key=lambda event: event[1])]
        next_events = [run[0] for run in runs[1:]] + [(None, None)]
        expected += [
            (key, *run[0], len(run), *next_event)
            for run, next_event in zip(runs, next_events)
        ]
    runs = collapse_runs(df, ["key"], "ts", "state", bucket_seconds).orderBy(
        "key", "run_start"
    )
    columns = (
        "key",
        F.unix_seconds("run_start"),
        "state",
        "run_length",
        F.unix_seconds("next_start"),
        "next_state",
    )
    assert runs.select(*columns).collect() == expected


def test_connected_components_of_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(1).sample(range(100, 300), 200)
    components = [list(range(100)), shuffled_nodes]
    edges = [edge for chain in components for edge in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(500, 600)] + [(700, 700)]
    roots_df = find_connected_components(
        create_literal_df(spark, edges * 2, "a int, b int"), "a", "b"
    )
    components.append([999, *range(500, 600)])
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert sorted(roots_df.collect()) == sorted(expected)


def test_join_results_match_above_and_below_broadcast_limit(spark):
    rows = list(product("rw", range(20)))
    options = list(product("rw", "abc"))
    left_df = create_literal_df(spark, rows, "side string, id int")
    right_df = create_literal_df(spark, options, "side string, o string")
    expected = sorted(
        (side, row_id, option) for side, row_id in rows for option in "abc"
    )
    for limit in (2, 100):
        assert (
            sorted(
                broadcast_or_salted_join(
                    left_df, right_df, "side", "id", limit
                ).collect()
            )
            == expected
        )
    assert broadcast_if_small(right_df, limit=5) is right_df
    assert broadcast_if_small(right_df, limit=6) is not right_df


def test_csv_round_trip_preserves_text_precision_and_nulls(spark, out):
    texts = [
        None,
        "",
        " ",
        " padded\t",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "\n",
        "\r",
        "x\r\ny",
    ]
    texts += ["#", "null", "在庫📦", "text"]
    numbers = [None, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    timestamps = [None, timestamp_at() + timedelta(microseconds=1)]
    df = create_literal_df(
        spark,
        list(product(texts, numbers, timestamps)),
        "text string, number double, ts timestamp",
    )
    write_report(df, out)
    assert_same_rows(read_report(spark, out, df.schema), df, tolerance=0)


def test_default_output_dir_is_under_checkpoint_dir(spark):
    assert resolve_output_dir(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert checkpoint_dirs == [shared_dir] == [str(path) for path in tmp_path.iterdir()]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
