"""Incremental merges are idempotent and independent of how changes are batched."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphlens.operators import merge, nodes as node_ops
from graphlens.operators.profiles import merge_entries, profile_entries
from graphlens.plans.profiles import disease_profiles
from graphlens.sources.tables import read_edge_updates, read_edges, read_node_updates, read_nodes


def rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_merge_nodes_twice_and_split(spark, odd):
    base, updates = read_nodes(spark, odd), read_node_updates(spark, odd)
    once = merge.merge_nodes(base, updates)
    assert rows(merge.merge_nodes(once, updates)) == rows(once)
    early = updates.where(F.col("batch_id") <= 40)
    late = updates.where(F.col("batch_id") > 40)
    assert rows(merge.merge_nodes(merge.merge_nodes(base, late), early)) == rows(once)


def test_current_edges_repeat_changes_nothing(spark, odd):
    base, updates = read_edges(spark, odd), read_edge_updates(spark, odd)
    once = merge.current_edges(base, updates)
    twice = merge.current_edges(base, updates.unionByName(updates))
    assert rows(once) == rows(twice)


def test_profile_folds_commute(spark, odd):
    nodes = read_nodes(spark, odd, with_position=True)
    names = node_ops.node_names(node_ops.latest_nodes(nodes))
    profiles, _ = disease_profiles(nodes, read_edges(spark, odd))
    updates = read_edge_updates(spark, odd)
    all_at_once = merge_entries(profiles, profile_entries(updates, names).rows)
    step = profiles
    for lo, hi in ((0, 20), (20, 60), (60, 100)):
        batch = updates.where((F.col("batch_id") > lo) & (F.col("batch_id") <= hi))
        step = merge_entries(step, profile_entries(batch, names).rows)
    assert rows(step) == rows(all_at_once)
    again = merge_entries(all_at_once, profile_entries(updates, names).rows)
    assert rows(again) == rows(all_at_once)


def test_current_nodes_last_change_wins(spark, odd):
    current = {r.id: r for r in merge.current_nodes(read_nodes(spark, odd, with_position=True),
                                                    read_node_updates(spark, odd)).collect()}
    changes = read_node_updates(spark, odd).collect()
    last = {}
    for c in sorted(changes, key=lambda c: (c.batch_id, c.update_id)):
        last[c.id] = c
    for node_id, change in last.items():
        assert (current[node_id].name, current[node_id].kind, current[node_id].batch_id) == (
            change.name, change.kind, change.batch_id)
