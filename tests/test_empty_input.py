"""Loads over header-only files, and values that Spark reads back as null from folder names."""

from graphlens.plans.property_graph import property_graph_from_lines
from graphlens.sources import lines as parse
from graphlens.sources.sinks import read_nodes_by_kind, write_nodes_by_kind


def test_header_only_files(spark, out_dir):
    edges = spark.createDataFrame([("edges-0001.tsv", 1, "source\tmetaedge\ttarget")], "file string, line_no bigint, line string")
    nodes = spark.createDataFrame([("nodes-0001.tsv", 1, "id\tname\tkind")], "file string, line_no bigint, line string")
    rows, bad = parse.store_tagged(parse.tag_edge_lines(edges), f"{out_dir}/edges", ("source", "metaedge", "target"))
    assert rows.count() == 0 and bad.count() == 0
    assert property_graph_from_lines(nodes, edges, f"{out_dir}/graph").count() == 0


def test_empty_kind_comes_back_empty(spark, out_dir):
    rows = [("a", "x", ""), ("b", None, "Side Effect"), ("c", "", "7")]
    stored = write_nodes_by_kind(spark.createDataFrame(rows, "id string, name string, kind string"), f"{out_dir}/nodes")
    assert sorted(map(tuple, stored.collect())) == rows
    assert [r.id for r in read_nodes_by_kind(spark, f"{out_dir}/nodes", [""]).collect()] == ["a"]
