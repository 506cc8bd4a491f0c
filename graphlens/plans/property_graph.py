"""Property-graph jobs: verb-typed relationships, graph nodes and pattern hops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens import session
from graphlens.model import PROPERTY_GRAPH_CODES
from graphlens.operators import graph, nodes as node_ops, paths
from graphlens.operators.hubs import hub_ids
from graphlens.plans import sql_parts as sql
from graphlens.plans.profiles import fail_if_quarantined
from graphlens.sources import lines as parse
from graphlens.sources.sinks import restored
from graphlens.sources.tables import read_edges, read_nodes
from graphlens.sources.text_files import read_text_lines


def relationships(nodes: DataFrame, edges: DataFrame) -> graph.Relationships:
    """Relationships of a node table with positions; names from each source's first row."""
    first_names = node_ops.node_names(node_ops.earliest_nodes(nodes))
    return graph.property_graph(edges, first_names, nodes, hubs=hub_ids(edges, codes=PROPERTY_GRAPH_CODES))


def build_property_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Stores the relationship table and its quarantine; returns the stored relationships."""
    out_dir = out_dir or session.new_output_dir(spark, "property_graph")
    rows, quarantine = relationships(read_nodes(spark, data_dir, with_position=True), read_edges(spark, data_dir))
    if strict:
        fail_if_quarantined(quarantine.where(F.col("missing").isin("source", "both")), "source")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return session.materialize(rows, f"{out_dir}/relationships")


def match_hop(spark: SparkSession, data_dir: str, relation: str = "upregulates",
              source_kind: str = "Compound", target_kind: str = "Gene") -> DataFrame:
    """Relationships of one verb between nodes of the given kinds."""
    nodes = read_nodes(spark, data_dir, with_position=True)
    rows, _ = relationships(nodes, read_edges(spark, data_dir))
    return graph.match_hop(rows, nodes, relation, source_kind, target_kind)


def property_graph_nodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores one graph node per distinct (kind, id, name), split by kind.

    The store is written once per run and a repeated load rewrites the same rows, so
    loading twice leaves it unchanged.
    """
    out_dir = out_dir or session.new_output_dir(spark, "graph_nodes")
    distinct_nodes = graph.property_graph_nodes(read_nodes(spark, data_dir))
    distinct_nodes.write.mode("overwrite").partitionBy("kind").parquet(out_dir)
    return spark.read.schema("kind STRING, id STRING, name STRING").parquet(out_dir).select(restored("kind"), "id", "name")


def property_graph_from_lines(node_lines: DataFrame, edge_lines: DataFrame, out_dir: str) -> DataFrame:
    """The whole graph load over raw lines, split on white space.

    Stores distinct ``(kind, id, name)`` nodes and the relationship table; edges with a
    missing endpoint and short lines are quarantined.
    """
    nodes, node_bad = parse.store_tagged(
        parse.tag_node_lines(node_lines, parse.WHITESPACE), f"{out_dir}/parsed_nodes", ("id", "name", "kind")
    )
    edges, edge_bad = parse.store_tagged(
        parse.tag_edge_lines(edge_lines, parse.WHITESPACE), f"{out_dir}/parsed_edges",
        ("source", "metaedge", "target"),
    )
    graph.property_graph_nodes(nodes).write.mode("overwrite").partitionBy("kind").parquet(f"{out_dir}/nodes")
    first_names = node_ops.node_names(parse.first_line_per_id(nodes))
    rows, quarantine = graph.property_graph(edges, first_names, nodes, hubs=hub_ids(edges, codes=PROPERTY_GRAPH_CODES))
    node_bad.unionByName(edge_bad).write.mode("overwrite").parquet(f"{out_dir}/quarantined_lines")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantined_edges")
    return session.materialize(rows, f"{out_dir}/relationships")


def property_graph_from_files(spark: SparkSession, node_paths: Sequence[str], edge_paths: Sequence[str],
                              out_dir: str | None = None) -> DataFrame:
    """Reads node and edge text files and runs :func:`property_graph_from_lines`."""
    out_dir = out_dir or session.new_output_dir(spark, "graph_load")
    return property_graph_from_lines(read_text_lines(spark, node_paths), read_text_lines(spark, edge_paths), out_dir)


def signature_reversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """``CuG`` edges whose gene some disease downregulates, from compounds treating nothing."""
    current = node_ops.latest_nodes(read_nodes(spark, data_dir, with_position=True))
    edges = read_edges(spark, data_dir)
    return paths.signature_reversal(edges, current, "CuG", "DdG", hub_ids(edges, codes=("CuG", "DdG")))


def signature_reversal_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """``CdG`` edges whose gene some disease upregulates, from compounds treating nothing."""
    current = node_ops.latest_nodes(read_nodes(spark, data_dir, with_position=True))
    edges = read_edges(spark, data_dir)
    return paths.signature_reversal(edges, current, "CdG", "DuG", hub_ids(edges, codes=("CdG", "DuG")))


# Plain-SQL restatements of the same results over the tables (see sql_parts).
_RELATIONSHIPS = f"""
{sql.NODE_ROWS},
rel AS (
  SELECT DISTINCT e.source,
    CASE substr(e.metaedge, 2, 1) WHEN 'u' THEN 'upregulates' WHEN 'd' THEN 'downregulates'
         WHEN 't' THEN 'treats' WHEN 'l' THEN 'localizes' END AS relation, e.target
  FROM kg_edges e
  WHERE e.metaedge IN {sql.GRAPH_CODES} AND e.target IS NOT NULL
    AND e.source IN (SELECT id FROM kg_nodes) AND e.target IN (SELECT id FROM kg_nodes)),
relationships AS (
  SELECT r.source, r.relation, r.target, coalesce(f.name, '') AS name
  FROM rel r JOIN earliest f ON f.id = r.source)"""

PROPERTY_GRAPH_SQL = f"WITH {_RELATIONSHIPS} SELECT source, relation, target, name FROM relationships"

COMPOUND_UPREGULATES_GENE_SQL = f"""
WITH {_RELATIONSHIPS}
SELECT DISTINCT source, target FROM relationships
WHERE relation = 'upregulates'
  AND source IN (SELECT id FROM kg_nodes WHERE kind = 'Compound')
  AND target IN (SELECT id FROM kg_nodes WHERE kind = 'Gene')"""

GRAPH_NODES_SQL = "SELECT DISTINCT kind, id, coalesce(name, '') AS name FROM kg_nodes"


def _signature_reversal_sql(compound_code: str, disease_code: str) -> str:
    return f"""
WITH {sql.NODE_ROWS}
SELECT e.source, e.target,
       CASE WHEN l.kind = 'Compound' THEN [{{'name': coalesce(l.name, '')}}]
            ELSE []::STRUCT(name VARCHAR)[] END AS compound_names
FROM kg_edges e LEFT JOIN latest l ON l.id = e.source
WHERE e.metaedge = '{compound_code}' AND e.target IS NOT NULL
  AND e.target IN (SELECT target FROM kg_edges WHERE metaedge = '{disease_code}' AND target IS NOT NULL)
  AND e.source NOT IN (SELECT source FROM kg_edges WHERE metaedge = 'CtD' AND target IS NOT NULL)"""


SIGNATURE_REVERSAL_SQL = _signature_reversal_sql("CuG", "DdG")
SIGNATURE_REVERSAL_MIRROR_SQL = _signature_reversal_sql("CdG", "DuG")

PROPERTY_GRAPH_FROM_LINES_SQL = r"""
WITH tokens AS (
  SELECT file, line_no, regexp_extract_all(regexp_replace(line, '\r$', ''), '[^\s\v\x1c-\x1f\x85\pZ]+') AS f
  FROM kg_lines WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> ''),
node_lines AS (
  SELECT file, line_no, f[1] AS id, array_to_string(f[2:len(f) - 1], ' ') AS name
  FROM tokens WHERE file LIKE 'nodes-%.tsv' AND len(f) >= 1),
earliest AS (
  SELECT id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file, line_no) AS rn FROM node_lines) WHERE rn = 1),
edge_rows AS (SELECT f[1] AS source, f[2] AS metaedge, f[3] AS target FROM tokens
              WHERE file LIKE 'edges-%.tsv' AND len(f) >= 3),
rel AS (
  SELECT DISTINCT source,
    CASE substr(metaedge, 2, 1) WHEN 'u' THEN 'upregulates' WHEN 'd' THEN 'downregulates'
         WHEN 't' THEN 'treats' WHEN 'l' THEN 'localizes' END AS relation, target
  FROM edge_rows
  WHERE metaedge IN ('CdG', 'CuG', 'CtD', 'DlA', 'AuG', 'AdG')
    AND source IN (SELECT id FROM node_lines) AND target IN (SELECT id FROM node_lines))
SELECT r.source, r.relation, r.target, f.name FROM rel r JOIN earliest f ON f.id = r.source"""
