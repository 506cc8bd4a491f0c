"""Physical plans: no Python in the hot path, no cartesian products, scans pruned and pushed down."""

from __future__ import annotations

import pytest

from graphlens.plans import graph_stats, profiles, property_graph, rankings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_edge_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(graph_stats.filter_edges_by_type(spark, sf001))
    assert "PushedFilters: [In(metaedge" in plan


def test_association_counts_scan_edges_once_with_pruned_columns(spark, sf001):
    plan = plan_of(rankings.compound_association_counts(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<source:string,metaedge:string,target:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_single_disease_lookup_pushes_ids_to_the_scan(spark, sf001):
    plan = plan_of(profiles.disease_profile_one(spark, sf001, "disease::doid:0000042"))
    assert "Disease::DOID:0000042" in plan and "PushedFilters" in plan


def final_plan_of(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("Initial Plan")[0]
