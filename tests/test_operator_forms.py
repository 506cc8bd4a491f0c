"""Optimised plans equal their textbook forms: two-branch paths and outer-joined counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphlens.operators import degrees, paths
from graphlens.operators.edges import edges_with_endpoints, project_pairs, union_distinct
from graphlens.operators.nodes import lookup_by_id, node_labels
from graphlens.plans.incremental import edge_growth_by_batch
from graphlens.sources import lines as parse
from graphlens.sources.graph_files import scan_edges, scan_nodes
from graphlens.sources.tables import read_edges, read_nodes


def test_candidate_pairs_equal_two_branch_paths(spark, odd):
    nodes, edges = read_nodes(spark, odd), read_edges(spark, odd)
    branches = []
    for anatomy_code, compound_code in (("AdG", "CuG"), ("AuG", "CdG")):
        hops = [paths.Hop("DlA", True, "Anatomy"), paths.Hop(anatomy_code, True, "Gene"),
                paths.Hop(compound_code, False, "Compound")]
        found = paths.match_path(nodes, edges, "Disease", hops)
        branches.append(found.select(F.col("n0").alias("disease_id"), F.col("n3").alias("compound_id")))
    textbook = paths.exclude_linked_pairs(union_distinct(*branches), paths.treats(edges))
    fast = paths.candidate_pairs(nodes, edges)
    assert sorted(textbook.collect()) == sorted(fast.collect())


def test_one_scan_counts_equal_outer_joined_degrees(spark, odd):
    edges = read_edges(spark, odd)
    genes = degrees.degree(edges, ("CbG", "CuG", "CdG")).select(
        F.col("node").alias("compound"), F.col("degree").alias("genes"))
    diseases = degrees.degree(edges, ("CtD", "CpD")).select(
        F.col("node").alias("compound"), F.col("degree").alias("diseases"))
    textbook = degrees.outer_join_counts(genes, diseases).select("compound", "genes", "diseases")
    assert sorted(textbook.collect()) == sorted(degrees.association_counts(edges).collect())


def test_first_token_labels(spark):
    # Names are made up for the test.
    nodes = spark.createDataFrame([("C::1", "Beta acid", "Compound"), ("C::2", None, "Compound")], "id STRING, name STRING, kind STRING")
    assert sorted(node_labels(nodes, first_token=True).collect()) == [("C::1", "Beta"), ("C::2", "")]
    assert sorted(node_labels(nodes).collect()) == [("C::1", "Beta acid"), ("C::2", "")]


def test_scan_files_from_paths(spark, tmp_path):
    # File contents are made up for the test.
    (tmp_path / "nodes-0001.tsv").write_text("id\tname\tkind\nC::1\tBeta  acid\tCompound\r\n\nC::2\tx\n")
    (tmp_path / "edges-0001.tsv").write_text("source\tmetaedge\ttarget\nC::1 CuG G::1\nC::1\tCuG\tG::2\textra\n")
    nodes, bad_nodes = scan_nodes(spark, [str(tmp_path / "nodes-0001.tsv")])
    assert [(r.line_no, r.id, r.name, r.kind) for r in nodes.collect()] == [(2, "C::1", "Beta  acid", "Compound")]
    assert [(r.line_no, r.reason) for r in bad_nodes.collect()] == [(4, "too_few_fields")]
    tab, _ = scan_edges(spark, [str(tmp_path / "edges-0001.tsv")])
    assert [(r.line_no, r.target) for r in tab.collect()] == [(3, "G::2")]
    ws, _ = scan_edges(spark, [str(tmp_path / "edges-0001.tsv")], parse.WHITESPACE)
    assert sorted((r.line_no, r.target) for r in ws.collect()) == [(2, "G::1"), (3, "G::2")]


def test_attach_names_modes(spark):
    import pytest
    from graphlens.operators.nodes import attach_names

    # Ids and names are made up for the test.
    counts = spark.createDataFrame([("C::1", 3), ("C::9", 2)], "compound STRING, genes BIGINT")
    labels = spark.createDataFrame([("C::1", "Alpha"), ("C::1", "Omega")], "id STRING, name STRING")
    dropped = sorted((r.compound, r.name) for r in attach_names(counts, labels, "compound").collect())
    assert dropped == [("C::1", "Alpha"), ("C::1", "Omega")]
    kept = sorted((r.compound, r.name) for r in attach_names(counts, labels, "compound", "default").collect())
    assert kept == [("C::1", "Alpha"), ("C::1", "Omega"), ("C::9", "")]
    with pytest.raises(Exception, match="C::9"):
        attach_names(counts, labels, "compound", "fail").collect()


def test_pairs_endpoints_and_lookups(spark):
    # Ids are made up for the test.
    edges = spark.createDataFrame(
        [("C::1", "CuG", "G::1"), ("C::1", "CuG", "G::1"), ("C::1", "CuG", "G::9"), ("C::2", "CuG", None)],
        "source STRING, metaedge STRING, target STRING")
    nodes = spark.createDataFrame([("C::1",), ("C::1",), ("C::2",), ("G::1",)], "id STRING")
    assert [tuple(r) for r in project_pairs(edges.limit(1)).collect()] == [("C::1", "G::1")]
    assert [tuple(r) for r in project_pairs(edges.limit(1), "in").collect()] == [("G::1", "C::1")]
    assert [(r.source, r.target) for r in edges_with_endpoints(edges, nodes).collect()] == [("C::1", "G::1")] * 2
    assert [r.id for r in lookup_by_id(nodes, ["C::1", "C::7"]).collect()] == ["C::1"] * 2
    assert [r.source for r in lookup_by_id(edges, nodes.where("id = 'C::2'"), "source").collect()] == ["C::2"]


def test_edge_growth_with_distant_batch_ids(spark, tmp_path):
    # Edges and batches are made up for the test.
    edge = "source STRING, metaedge STRING, target STRING"
    spark.createDataFrame([("C::1", "CuG", "G::1")], edge).write.parquet(str(tmp_path / "kg_edges.parquet"))
    changes = [(1, 20260105, "C::1", "CuG", "G::2"), (2, 20260105, "C::1", "CuG", "G::1"),
               (3, 99991231, "C::1", "CtD", "D::1"), (4, 99991231, "C::1", "CuG", "G::2")]
    table = spark.createDataFrame(changes, f"update_id BIGINT, batch_id BIGINT, {edge}")
    table.selectExpr("*", "timestamp'2026-01-05' AS changed_at").write.parquet(str(tmp_path / "edge_updates.parquet"))
    assert sorted(map(tuple, edge_growth_by_batch(spark, str(tmp_path)).collect())) == [
        (0, "CuG", 1, 1), (20260105, "CuG", 1, 2), (99991231, "CtD", 1, 1), (99991231, "CuG", 0, 2)]
