"""Stored tables: folders per kind, replacement on a second run, quarantines beside rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from graphlens.plans import files, property_graph
from graphlens.sources.sinks import read_nodes_by_kind


def test_nodes_by_kind_replace_on_second_run(spark, odd, out_dir):
    first = sorted(files.write_nodes_by_kind(spark, odd, out_dir).collect())
    second = sorted(files.write_nodes_by_kind(spark, odd, out_dir).collect())
    assert first == second
    folders = sorted(d for d in os.listdir(out_dir) if d.startswith("kind="))
    kinds = {r.kind for r in first}
    assert len(folders) == len(kinds)
    assert "kind=Side Effect" in folders or all(" " not in k for k in kinds)
    only_genes = read_nodes_by_kind(spark, out_dir, ["Gene"]).collect()
    assert only_genes and all(r.kind == "Gene" for r in only_genes)


def test_graph_nodes_repeated_load_unchanged(spark, odd, out_dir):
    first = sorted(property_graph.property_graph_nodes(spark, odd, out_dir).collect())
    again = sorted(property_graph.property_graph_nodes(spark, odd, out_dir).collect())
    assert first == again and len(first) == len(set(first))


def test_scans_store_quarantine(spark, out_dir):
    # Lines are made up for the test.
    body = ["source\tmetaedge\ttarget", "C::1\tCuG\tG::1", "C::1 CuG G::2", "C::2\tCuG", "", "lonely"]
    lines = [(i, "edges-0001.tsv", i, line) for i, line in enumerate(body, 1)]
    table = spark.createDataFrame(lines, "line_id BIGINT, file STRING, line_no BIGINT, line STRING")
    table.write.parquet(f"{out_dir}/kg_lines.parquet")
    stored = f"{out_dir}/scanned"
    rows = files.scan_edges_whitespace(spark, out_dir, stored)
    assert sorted((r.line_no, r.source, r.target) for r in rows.collect()) == [(2, "C::1", "G::1"), (3, "C::1", "G::2")]
    kept = spark.read.parquet(stored).where(F.col("line").isNotNull())
    assert sorted((r.line_no, r.line, r.status) for r in kept.collect()) == [
        (4, "C::2\tCuG", "too_few_fields"), (6, "lonely", "too_few_fields")]
