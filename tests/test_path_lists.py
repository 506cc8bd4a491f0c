"""Paths between compounds and diseases are counted where a compound's lists are, not shuffled one by one."""

from __future__ import annotations

import pytest

from graphlens.operators import paths

# A made-up graph: compound c regulates gene g both ways, and so does the anatomy of disease d.
NODES = [("c", "c", "Compound"), ("b", "b", "Compound"), ("g", "g", "Gene"), ("a", "a", "Anatomy"), ("d", "d", "Disease"), ("e", "e", "Disease")]
EDGES = [
    ("c", "CuG", "g"), ("c", "CdG", "g"), ("b", "CuG", "g"), ("a", "AuG", "g"), ("a", "AdG", "g"),
    ("d", "DlA", "a"), ("d", "DaG", "g"), ("e", "DaG", "g"), ("b", "CtD", "d"), ("b", "CpD", "e"),
]


@pytest.fixture
def graph(spark):
    return spark.createDataFrame(NODES, "id string, name string, kind string"), spark.createDataFrame(EDGES, "source string, metaedge string, target string")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidates_are_made_distinct_without_shuffling_pairs(graph):
    nodes, edges = graph
    pairs = paths.candidate_pairs(nodes, edges)
    assert sorted(map(tuple, pairs.select("disease_id", "compound_id").collect())) == [("d", "c")]
    assert sorted(map(tuple, paths.matching_pairs(nodes, edges).select("disease_id", "compound_id").collect())) == [("d", "b"), ("d", "c")]
    assert "hashpartitioning(compound_id" in _plan(pairs)
    assert not [line for line in _plan(pairs).splitlines() if "hashpartitioning(" in line and "compound_id" in line and "disease_id" in line.split("hashpartitioning(")[1]]
