"""Parsing delivered node and edge files and storing nodes by kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens import session
from graphlens.operators.nodes import latest_nodes
from graphlens.sources import lines as parse
from graphlens.sources.sinks import write_nodes_by_kind as store_by_kind
from graphlens.sources.tables import read_lines, read_nodes


def _scan(spark: SparkSession, data_dir: str, prefix: str):
    return parse.files_matching(read_lines(spark, data_dir), prefix)


def scan_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses tab-separated edge lines; stores parsed rows and quarantined short lines."""
    out_dir = out_dir or session.new_output_dir(spark, "scanned_edges")
    tagged = parse.tag_edge_lines(_scan(spark, data_dir, "edges-"), parse.TAB)
    rows, _ = parse.store_tagged(tagged, out_dir, ("source", "metaedge", "target"))
    return rows


def scan_edges_whitespace(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses edge lines split on runs of white space, so space-separated lines parse too.

    Lines with fewer than three tokens are stored in the quarantine with their file
    and line number, beside the parsed rows.
    """
    out_dir = out_dir or session.new_output_dir(spark, "scanned_edges_whitespace")
    tagged = parse.tag_edge_lines(_scan(spark, data_dir, "edges-"), parse.WHITESPACE)
    rows, _ = parse.store_tagged(tagged, out_dir, ("source", "metaedge", "target"))
    return rows


def scan_nodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses tab-separated node lines; stores parsed rows and quarantined short lines."""
    out_dir = out_dir or session.new_output_dir(spark, "scanned_nodes")
    tagged = parse.tag_node_lines(_scan(spark, data_dir, "nodes-"), parse.TAB)
    rows, _ = parse.store_tagged(tagged, out_dir, ("id", "name", "kind"))
    return rows


def scan_nodes_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses node lines split on white space: first token id, last kind, the rest the name."""
    return parse.parse_node_lines(_scan(spark, data_dir, "nodes-"), parse.WHITESPACE).rows


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node and edge lines without exactly three tab-separated fields."""
    return parse.malformed_lines(read_lines(spark, data_dir))


def write_nodes_by_kind(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores one row per node id (its last row wins), one folder per kind."""
    out_dir = out_dir or session.new_output_dir(spark, "nodes_by_kind")
    current = latest_nodes(read_nodes(spark, data_dir, with_position=True))
    named = current.select("id", F.coalesce(F.col("name"), F.lit("")).alias("name"), "kind")
    return store_by_kind(named, out_dir)


# Plain-SQL restatements of the same results over the tables.
_BODY = r"""
body AS (
  SELECT file, line_no, line, regexp_replace(line, '\r$', '') AS text FROM kg_lines
  WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> '')"""

SCANNED_EDGES_SQL = f"""
WITH {_BODY},
f AS (SELECT file, line_no, string_split(text, chr(9)) AS f FROM body WHERE file LIKE 'edges-%.tsv')
SELECT file, line_no, f[1] AS source, f[2] AS metaedge, f[3] AS target FROM f WHERE len(f) >= 3"""

SCANNED_NODES_SQL = f"""
WITH {_BODY},
f AS (SELECT file, line_no, string_split(text, chr(9)) AS f FROM body WHERE file LIKE 'nodes-%.tsv')
SELECT file, line_no, f[1] AS id, f[2] AS name, f[3] AS kind FROM f WHERE len(f) >= 3"""

_TOKENS = r"regexp_extract_all(text, '[^\s\v\x1c-\x1f\x85\pZ]+')"

SCANNED_EDGES_WHITESPACE_SQL = f"""
WITH {_BODY},
f AS (SELECT file, line_no, {_TOKENS} AS f FROM body WHERE file LIKE 'edges-%.tsv')
SELECT file, line_no, f[1] AS source, f[2] AS metaedge, f[3] AS target FROM f WHERE len(f) >= 3"""

SCANNED_NODES_WHITESPACE_SQL = f"""
WITH {_BODY},
f AS (SELECT file, line_no, {_TOKENS} AS f FROM body WHERE file LIKE 'nodes-%.tsv')
SELECT file, line_no, f[1] AS id, array_to_string(f[2:len(f) - 1], ' ') AS name, f[len(f)] AS kind
FROM f WHERE len(f) >= 1"""

MALFORMED_LINES_SQL = f"""
WITH {_BODY},
n AS (SELECT file, line_no, line, len(string_split(text, chr(9))) AS n FROM body
      WHERE file LIKE 'nodes-%.tsv' OR file LIKE 'edges-%.tsv')
SELECT file, line_no, line, CASE WHEN n < 3 THEN 'too_few_fields' ELSE 'extra_fields' END AS reason
FROM n WHERE n <> 3"""

NODES_BY_KIND_SQL = """
WITH node_rows AS (SELECT id, name, kind, row_number() OVER () AS pos FROM kg_nodes)
SELECT id, coalesce(name, '') AS name, kind FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC) AS rn FROM node_rows) WHERE rn = 1"""
