"""Tests comparing salted and unsalted joins on skewed data, where one hot key has a third of the rows."""

from collections import Counter

import pytest

from loadledger.llm.salting import join_skewed, salt_skewed_keys
from loadledger.operators.joins import create_literal_df
from tests.llm.corpora import sort_rows


@pytest.fixture
def rows(spark):
    return spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', nullif(string(id % 50), '7')) AS word"
    )


@pytest.fixture
def values(spark):
    return create_literal_df(
        spark,
        [("hot", 1), ("hot", 2), ("1", 3), ("absent", 4), (None, 5)],
        "word string, value int",
    )


def test_salts_only_skewed_keys_and_preserves_join_result(rows, values):
    salted_df, replicated_df = salt_skewed_keys(
        rows, values, "word", "id", piece_rows=100
    )
    assert (
        max(Counter((row.word, row.salt) for row in salted_df.collect()).values()) < 150
    )
    assert Counter(row.value for row in replicated_df.collect()) == {
        1: 10,
        2: 10,
        3: 1,
        4: 1,
        5: 1,
    }
    joined_df = salted_df.join(replicated_df, ["word", "salt"]).drop("salt")
    assert sort_rows(joined_df.collect()) == sort_rows(
        rows.join(values, "word").collect()
    )


def test_salt_bucket_size_grows_to_respect_broadcast_limit(rows, values, monkeypatch):
    monkeypatch.setattr("loadledger.llm.salting.BROADCAST_ROW_LIMIT", 6)
    salted_df, _ = salt_skewed_keys(rows, values, "word", "id", piece_rows=1)
    assert {(row.word, row.salt) for row in salted_df.collect() if row.salt} == {
        ("hot", 1)
    }


def test_empty_join_side_returns_no_rows(rows, values):
    assert join_skewed(rows.limit(0), values, "word", "id").collect() == []
    assert join_skewed(rows, values.limit(0), "word", "id").collect() == []
