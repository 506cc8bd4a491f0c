"""Random small graphs: Spark results equal plain-Python brute force and ignore row order and repeats."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from graphlens.operators import degrees, paths

KINDS = {"C": "Compound", "G": "Gene", "D": "Disease", "A": "Anatomy"}
CODES = ["CuG", "CdG", "CbG", "CtD", "CpD", "DlA", "AuG", "AdG", "DaG"]

# Graphs are made up for the test: a few ids per kind, some without a node row, some of the wrong kind.
ids = st.sampled_from([f"{k}{i}" for k in "CGDA" for i in range(4)] + ["X1"])
edge = st.tuples(ids, st.sampled_from(CODES), ids)
graphs = st.tuples(st.lists(edge, min_size=1, max_size=40), st.sets(ids, max_size=17), st.booleans())


def node_rows(named, mislabel):
    rows = [(i, f"name-{i[1:]}", KINDS.get(i[0], "Other")) for i in sorted(named)]
    if mislabel and rows:
        rows.append((rows[0][0], "again", "Gene"))
    return rows


def brute_candidates(edges, nodes):
    kinds = defaultdict(set)
    for i, _, k in nodes:
        kinds[k].add(i)
    e = set(edges)
    out = set()
    for d, code, a in e:
        if code != "DlA" or d not in kinds["Disease"] or a not in kinds["Anatomy"]:
            continue
        for a2, acode, g in e:
            if a2 != a or acode not in ("AdG", "AuG") or g not in kinds["Gene"]:
                continue
            want = "CuG" if acode == "AdG" else "CdG"
            for c, ccode, g2 in e:
                if g2 == g and ccode == want and c in kinds["Compound"] and (c, "CtD", d) not in e:
                    out.add((d, c))
    return out


def brute_counts(edges):
    genes, diseases = defaultdict(set), defaultdict(set)
    for s, code, t in set(edges):
        if code in ("CbG", "CuG", "CdG"):
            genes[s].add(t)
        elif code in ("CtD", "CpD"):
            diseases[s].add(t)
    return {c: (len(genes[c]), len(diseases[c])) for c in set(genes) | set(diseases)}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graphs)
@example((
    [("D1", "DlA", "A1"), ("A1", "AdG", "G1"), ("C1", "CuG", "G1"), ("C1", "CuG", "G1"), ("C2", "CuG", "G1"),
     ("C2", "CtD", "D1"), ("A1", "AuG", "G2"), ("C3", "CdG", "G2"), ("C3", "CbG", "G2")],
    {"D1", "A1", "G1", "G2", "C1", "C2", "C3"},
    True,
))
def test_random_graphs_match_brute_force(spark, graph):
    edges, named, mislabel = graph
    nodes = node_rows(named, mislabel)
    edge_df = spark.createDataFrame(edges, "source STRING, metaedge STRING, target STRING")
    node_df = spark.createDataFrame(nodes, "id STRING, name STRING, kind STRING")
    shuffled = spark.createDataFrame(list(reversed(edges)) * 2, "source STRING, metaedge STRING, target STRING")

    want = brute_candidates(edges, nodes)
    if ("D1", "DlA", "A1") in edges and ("C3", "CdG", "G2") in edges and len(edges) == 9:
        assert want == {("D1", "C1"), ("D1", "C3")}
    for frame in (edge_df, shuffled):
        got = {(r.disease_id, r.compound_id) for r in paths.candidate_pairs(node_df, frame).collect()}
        assert got == want
    treated = {(t, s) for s, code, t in edges if code == "CtD"}
    assert not (want & treated)

    counts = brute_counts(edges)
    for frame in (edge_df, shuffled):
        got = {r.compound: (r.genes, r.diseases) for r in degrees.association_counts(frame).collect()}
        assert got == counts

    hist = {r.drug_count: r.disease_count for r in degrees.disease_drug_histogram(edge_df, k=None).collect()}
    with_drugs = {t for s, code, t in edges if code in ("CtD", "CpD")}
    assert sum(hist.values()) == len(with_drugs)
