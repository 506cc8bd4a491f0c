"""Salted joins equal plain joins, whatever the hub threshold."""

from __future__ import annotations

import pytest

from graphlens.operators.hubs import busy_keys, hot_keys, hub_ids, salted_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # Rows are made up for the test: one hub key with most rows, repeats, a null key.
    rows = [("H", f"t{i % 50}") for i in range(400)] + [("a", "t1"), ("a", "t1"), ("b", "t2"), (None, "t3"), ("z", "t4")]
    big = spark.createDataFrame(rows, "source STRING, target STRING")
    table = spark.createDataFrame([("H", "hub"), ("a", "A"), ("b", None)], "source STRING, name STRING")
    edges = big.select("source", "target")
    hubs = hub_ids(edges, min_rows=100)
    assert [r.id for r in hubs.collect()] == ["H"]
    plain = sorted(map(tuple, big.join(table, "source", how).collect()), key=str)
    salted = sorted(map(tuple, salted_join(big, table, "source", how, hubs).collect()), key=str)
    assert salted == plain


def test_keys_with_long_lists_are_busy_sooner(spark):
    rows = spark.range(25_000).selectExpr("IF(id < 12000, 'often', CAST(id AS STRING)) AS disease_id")
    assert [r.id for r in busy_keys(rows, "disease_id").collect()] == ["often"]
    assert hot_keys(rows, "disease_id").count() == 0
