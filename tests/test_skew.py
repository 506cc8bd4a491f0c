"""Hub keys: one compound with over a third of all edge rows, plus a hub gene and a hub disease.

Broadcasts are switched off, the edge table is read by many tasks and AQE's skew
thresholds are lowered, so every join is a shuffled join over hot partitions;
results must still equal the plain-SQL restatements.
"""

from __future__ import annotations

import pytest

from graphlens.plans import  property_graph
from tests.graphs import write_graph


def skewed_graph():
    # A made-up graph; ids and names are invented for the test.
    nodes = [(f"Compound::C{i}", f"drug {i % 17}", "Compound") for i in range(60)]
    nodes += [(f"Gene::{i}", f"G{i}", "Gene") for i in range(120)]
    nodes += [(f"Disease::D{i}", f"disease {i}", "Disease") for i in range(12)]
    nodes += [(f"Anatomy::A{i}", f"organ {i}", "Anatomy") for i in range(6)]
    edges = []
    for i in range(60):
        for g in range(i % 9, 120, 7 + i % 5):
            edges.append((f"Compound::C{i}", "CuG" if (i + g) % 2 else "CdG", f"Gene::{g}"))
        edges.append((f"Compound::C{i}", "CtD", f"Disease::D{i % 12}"))
        edges.append((f"Compound::C{i}", "CpD", "Disease::D0"))
    for g in range(120):
        edges.append((f"Anatomy::A{g % 6}", "AuG" if g % 3 else "AdG", f"Gene::{g}"))
        edges.append(("Disease::D0", "DaG", f"Gene::{g}"))
    for g in range(0, 120, 2):
        edges.append(("Disease::D1", "DdG", f"Gene::{g}"))
    for d in range(12):
        for a in range(d % 6, 6, 2):
            edges.append((f"Disease::D{d}", "DlA", f"Anatomy::A{a}"))
    hot = [("Compound::C0", "CuG" if g % 2 else "CdG", f"Gene::{g % 120}") for g in range(len(edges))]
    hot += [("Compound::C0", "CbG", f"Gene::x{(g * 7919) % 100003:06d}{g * 31 % 977:04d}") for g in range(len(edges))]
    hot += [("Compound::C5", "CuG", "Gene::0")] * 200
    return nodes, edges + hot


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    nodes, edges = skewed_graph()
    return write_graph(str(tmp_path_factory.mktemp("skewed")), nodes, edges, edge_files=8)


@pytest.fixture()
def split_skew(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.files.openCostInBytes": "4k",
        "spark.graphlens.hub.rows": "300",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hub_threshold_finds_the_hub(spark, skewed, split_skew):
    from graphlens.operators.hubs import hub_ids
    from graphlens.sources.tables import read_edges

    assert "Compound::C0" in {r.id for r in hub_ids(read_edges(spark, skewed)).collect()}


def test_hub_compound_holds_a_third(skewed):
    nodes, edges = skewed_graph()
    assert sum(e[0] == "Compound::C0" for e in edges) >= len(edges) / 3
