"""Hand-worked graph: each result was worked out by hand from the job's rules."""

from __future__ import annotations

import pytest

from graphlens.operators import degrees
from graphlens.plans import profiles, property_graph, rankings
from graphlens.plans.profiles import StrictLoadError
from graphlens.sources.tables import read_edges
from tests.graphs import HAND_EDGES, HAND_NODES, write_graph


@pytest.fixture(scope="module")
def hand(tmp_path_factory) -> str:
    return write_graph(str(tmp_path_factory.mktemp("hand")), HAND_NODES, HAND_EDGES)


def short(rows, *cols):
    out = []
    for row in rows:
        out.append(tuple(str(row[c]).split("::")[-1] if isinstance(row[c], str) else row[c] for c in cols))
    return out


def test_association_counts_all_rows(spark, hand):
    rows = degrees.compound_association_counts(read_edges(spark, hand), k=None).collect()
    assert short(rows, "compound", "genes", "diseases") == [
        ("C1", 3, 1), ("C2", 2, 1), ("C9", 2, 0), ("C3", 1, 1), ("C4", 1, 1), ("C7", 1, 1), ("C5", 0, 1)
    ]


def test_disease_drug_histogram(spark, hand):
    rows = rankings.disease_drug_histogram(spark, hand).collect()
    assert sorted((r.drug_count, r.disease_count) for r in rows) == [(2, 1), (4, 1)]


def test_top_compound_names_drop_unknown_keep_namesakes(spark, hand):
    rows = rankings.top_compound_names(spark, hand).collect()
    assert [(r.name, r.genes) for r in rows] == [
        ("Alphazine", 3), ("Beta", 2), ("Gammol", 1), ("Gammol", 1), ("Curin", 1)
    ]


def test_top_compound_names_keep_unknown(spark, hand):
    rows = rankings.top_compound_names_keep_unknown(spark, hand).collect()
    assert [(r.name, r.genes) for r in rows] == [("Alphazine", 3), ("Beta", 2), ("", 2), ("Gammol", 1), ("Gammol", 1)]


def test_profiles(spark, hand, out_dir):
    rows = {r.id: r for r in profiles.build_disease_profiles(spark, hand, out_dir).collect()}
    one = rows["Disease::DOID:1"]
    assert one.CtD == ["Alphazine", "Curin", "Deltane"]
    assert one.CpD == ["Alphazine", "Beta acid"]
    assert one.DaG == ["GA", "GC"]
    assert one.DlA == ["left lobe", "skin"]
    two = rows["Disease::DOID:2"]
    assert (two.CtD, two.CpD, two.DaG, two.DlA) == (["Gammol"], ["Gammol"], [], ["skin"])
    three = rows["Disease::DOID:3"]
    assert (three.CtD, three.CpD, three.DaG, three.DlA) == ([], [], [], [])


def test_property_graph(spark, hand, out_dir):
    rows = property_graph.build_property_graph(spark, hand, out_dir).collect()
    verbs = sorted(r.relation for r in rows)
    assert len(rows) == 16
    assert verbs.count("upregulates") == 5 and verbs.count("downregulates") == 4
    assert verbs.count("treats") == 4 and verbs.count("localizes") == 3


def test_signature_reversal(spark, hand):
    rows = property_graph.signature_reversal(spark, hand).collect()
    assert [(r.source, r.target, [n.name for n in r.compound_names]) for r in rows] == [
        ("Compound::C2", "Gene::1", ["Beta acid"])
    ]


def test_unknown_neighbour_fails_strict_load(spark, tmp_path):
    folder = write_graph(str(tmp_path / "g"), HAND_NODES, HAND_EDGES + [("Compound::C9", "CtD", "Disease::DOID:1")])
    with pytest.raises(StrictLoadError, match="C9"):
        profiles.build_disease_profiles(spark, folder, str(tmp_path / "out"), strict=True)
    lenient = profiles.build_disease_profiles(spark, folder, str(tmp_path / "out2"))
    assert {r.id: r.CtD for r in lenient.collect()}["Disease::DOID:1"] == ["Alphazine", "Curin", "Deltane"]


def test_unknown_disease_changes_no_profile(spark, tmp_path):
    folder = write_graph(str(tmp_path / "g"), HAND_NODES, HAND_EDGES + [("Compound::C1", "CtD", "Disease::DOID:99")])
    rows = profiles.build_disease_profiles(spark, folder, str(tmp_path / "out")).collect()
    assert sorted(r.id for r in rows) == ["Disease::DOID:1", "Disease::DOID:2", "Disease::DOID:3"]
    counts = {r.compound: r.diseases for r in degrees.association_counts(read_edges(spark, folder)).collect()}
    assert counts["Compound::C1"] == 2


def test_empty_edge_table(spark, tmp_path):
    folder = write_graph(str(tmp_path / "g"), HAND_NODES, [])
    assert rankings.compound_association_counts(spark, folder).count() == 0
    assert rankings.disease_drug_histogram(spark, folder).count() == 0
    rows = profiles.build_disease_profiles(spark, folder, str(tmp_path / "out")).collect()
    assert len(rows) == 3 and all(r.CtD == [] and r.DlA == [] for r in rows)
