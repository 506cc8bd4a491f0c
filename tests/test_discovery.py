"""New links: patterns, duplicates, deliveries, enrichment and changes by batch, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import count

import pytest
from pyspark.sql import functions as F

from graphlens import session
from graphlens.operators import paths
from graphlens.operators.components import components
from graphlens.operators.patterns import Step, join_order, match_pattern, typed_relationships
from graphlens.plans import deliveries, duplicates, incremental
from graphlens.sources.tables import read_edge_updates, read_edges, read_lines, read_nodes
from tests.compare import assert_same

SQL_CASES = {
    "profile_diff_by_batch": (incremental.profile_diff_by_batch, incremental.PROFILE_DIFF_SQL),
    "load_delivery": (deliveries.load_delivery, deliveries.LOADED_FILES_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_jobs_match_reference_sql(spark, odd, name):
    job, sql = SQL_CASES[name]
    assert_same(job(spark, odd), odd, sql)


def test_pattern_of_many_steps(spark):
    draw = random.Random(4)
    kinds = {f"{kind}{k}": kind for kind in "ABC" for k in range(5)}
    edges = {(draw.choice([*kinds]), draw.choice(["likes", "knows"]), draw.choice([*kinds])) for _ in range(90)}
    nodes = spark.createDataFrame([(k, k, kind) for k, kind in kinds.items()] + [("A0", "twice", "B")], "id string, name string, kind string")
    rows = spark.createDataFrame([*edges, *edges], "source string, relation string, target string")
    steps = [Step("likes", "A", "B"), Step("knows", "B", None, forward=False), Step("likes", None, "C"), Step("knows", "C", "A"), Step("likes", "A", "A", forward=False)]
    own = defaultdict(set, {k: {kind} for k, kind in kinds.items()}) | {"A0": {"A", "B"}}
    fits = lambda node, kind: kind is None or kind in own[node]
    want = [(node,) for node in kinds]
    for verb, here, there, forward in steps:
        hops = [(a, b) if forward else (b, a) for a, v, b in edges if v == verb]
        want = [(*path, b) for path in want for a, b in hops if a == path[-1] and fits(a, here) and fits(b, there)]
    found = [tuple(row) for row in match_pattern(typed_relationships(rows, nodes), steps).collect()]
    assert want and Counter(found) == Counter(want)
    assert join_order([5, 1, 9, 2]) == [1, 0, 2, 3] and join_order([3]) == [0]


def storing(spark, out_dir):
    tables = count()
    return lambda df: session.materialize(df, f"{out_dir}/{next(tables)}")


def test_components_of_long_chains(spark, out_dir):
    chain = [(f"n{k:04d}", f"n{k + 1:04d}") for k in range(300)] + [("x", "star"), ("y", "star"), ("z", "star"), ("alone", "alone")]
    random.Random(1).shuffle(chain)
    found = components(spark.createDataFrame(chain, "a string, b string"), storing(spark, out_dir)).collect()
    assert {r.id: r.component for r in found} == {f"n{k:04d}": "n0000" for k in range(301)} | dict.fromkeys(["x", "y", "z", "star"], "star")
    assert len(found) == 305


def test_duplicate_compounds(spark, odd, out_dir):
    names, group = defaultdict(set), {}
    for row in read_nodes(spark, odd).where("kind = 'Compound'").collect():
        group[row.id] = row.id
        name = " ".join((row.name or "").lower().split())
        if name:
            names[name].add(row.id)
    changed = True
    while changed:
        changed = False
        for ids in names.values():
            least = min(group[k] for k in ids)
            changed |= any(group[k] != least for k in ids)
            group |= dict.fromkeys(ids, least)
    sizes = Counter(group.values())
    found = duplicates.merge_duplicate_compounds(spark, odd, out_dir)
    assert {tuple(r) for r in found.collect()} == {(k, root, sizes[root]) for k, root in group.items()}
    edges = {(group.get(s, s), code, group.get(t, t)) for s, code, t in map(tuple, read_edges(spark, odd).collect())}
    assert Counter(map(tuple, spark.read.parquet(f"{out_dir}/edges").collect())) == Counter(edges)


def test_second_load_adds_nothing(spark, odd, out_dir):
    lines = read_lines(spark, odd)
    first = deliveries.load_lines(lines, read_nodes(spark, odd), read_edges(spark, odd), f"{out_dir}/1")
    assert first.agg(F.sum("added")).first()[0] > 0
    again = deliveries.load_lines(lines, spark.read.parquet(f"{out_dir}/1/nodes"), spark.read.parquet(f"{out_dir}/1/edges"), f"{out_dir}/2")
    assert again.agg(F.sum("added")).first()[0] == 0
    assert again.where("lines <> malformed + repeated + known + added").count() == 0


def test_candidate_changes_lead_from_the_first_to_the_last_graph(spark, odd):
    nodes, edges, updates = read_nodes(spark, odd), read_edges(spark, odd), read_edge_updates(spark, odd)
    changes = [tuple(r) for r in incremental.candidate_changes_by_batch(spark, odd).collect()]
    pairs = lambda df: {tuple(r) for r in paths.candidate_pairs(nodes, df).collect()}
    after = lambda b: pairs(edges.unionByName(updates.where(F.col("batch_id") <= b).select(edges.columns)))
    state, last = pairs(edges), updates.agg(F.max("batch_id")).first()[0]
    assert changes and len({row[:3] for row in changes}) == len(changes)
    for batch in range(1, last + 1):
        state |= {row[1:3] for row in changes if row[0] == batch and row[3] == "gained"}
        state -= {row[1:3] for row in changes if row[0] == batch and row[3] == "lost"}
        if batch in (1, last // 2, last):
            assert state == after(batch)
