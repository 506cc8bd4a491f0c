"""Disease profile jobs: build the profile table, look diseases up, report and export.

The profile table is the graph's materialised view for disease lookups: one row per
disease with the names of its treating and palliating compounds, associated genes
and anatomy. It is built by one aggregation over the four profile edge types and
stored sorted by id, so a lookup reads only the row groups that can hold its ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens import session
from graphlens.functions.ids import MALFORMED, MISSING, NOT_FOUND, OK, normalize_id, request_shape
from graphlens.model import PROFILE_CODES, PROFILE_INCOMING, PROFILE_OUTGOING
from graphlens.operators import nodes as node_ops
from graphlens.operators.hubs import busy_keys, hub_ids, salted_join
from graphlens.operators.profiles import (
    Profiles,
    build_profiles,
    profile_document,
    profile_report as flatten_report,
)
from graphlens.plans import sql_parts as sql
from graphlens.sources import lines as parse
from graphlens.sources.sinks import write_json_lines, write_nodes_by_kind
from graphlens.sources.tables import read_edges, read_nodes, read_requests
from graphlens.sources.text_files import read_text_lines


class StrictLoadError(ValueError):
    """A strict load met an edge whose endpoint has no node row."""


def disease_profiles(nodes: DataFrame, edges: DataFrame, wanted: DataFrame | None = None) -> Profiles:
    """Profiles from a node table with positions and an edge table (lazy, nothing written).

    Diseases are the ids with any row of kind ``Disease``; every name is the one on
    the id's last row, a null name read as empty. ``wanted`` (column ``id``) limits
    the profiles, and the edges read for them, to those ids.
    """
    names = node_ops.node_names(node_ops.latest_nodes(nodes))
    diseases = node_ops.ids_of_kind(nodes, "Disease")
    if wanted is not None:
        diseases = diseases.join(wanted.select("id").distinct(), "id", "left_semi")
        return build_profiles(diseases.join(names, "id"), edges, names, narrow=True)
    return build_profiles(diseases.join(names, "id"), edges, names, hubs=hub_ids(edges, codes=PROFILE_CODES))


def fail_if_quarantined(quarantine: DataFrame, column: str = "neighbour") -> None:
    """Strict mode: raise naming the first offending id, if any (reads at most one row)."""
    first = quarantine.select(column).limit(1).collect()
    if first:
        raise StrictLoadError(f"edge endpoint {first[0][0]!r} has no node row")


def build_disease_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           strict: bool = False) -> DataFrame:
    """Builds and stores the profile table and its quarantine; returns the stored profiles."""
    out_dir = out_dir or session.new_output_dir(spark, "disease_profiles")
    rows, quarantine = disease_profiles(read_nodes(spark, data_dir, with_position=True), read_edges(spark, data_dir))
    if strict:
        fail_if_quarantined(quarantine)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return session.materialize(rows.sortWithinPartitions("id"), f"{out_dir}/profiles")


def edges_touching(edges: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Profile edges of the given diseases, as predicates the Parquet scan can push down."""
    ids = list(ids)
    inbound = F.col("metaedge").isin(list(PROFILE_INCOMING)) & F.col("target").isin(ids)
    outbound = F.col("metaedge").isin(list(PROFILE_OUTGOING)) & F.col("source").isin(ids)
    return edges.where(inbound | outbound)


def normalize_one(spark: SparkSession, raw: str | None) -> str:
    """Normalises one user-typed id; raises on missing or malformed text."""
    row = (
        spark.createDataFrame([(raw,)], "raw STRING")
        .select(request_shape(F.col("raw")).alias("shape"), normalize_id(F.col("raw")).alias("id"))
        .first()
    )
    if row["shape"] == MISSING:
        raise ValueError("disease id is missing")
    if row["shape"] == MALFORMED:
        raise ValueError(f"disease id {raw!r} is malformed: expected <Kind>::<id>")
    return row["id"]


def disease_profile_one(spark: SparkSession, data_dir: str, raw_id: str = "disease::doid:0000042") -> DataFrame:
    """The profile of one disease given as typed text; no row when it is unknown."""
    disease_id = normalize_one(spark, raw_id)
    nodes = read_nodes(spark, data_dir, with_position=True)
    edges = edges_touching(read_edges(spark, data_dir), [disease_id])
    wanted = spark.createDataFrame([(disease_id,)], "id STRING")
    rows, _ = disease_profiles(nodes, edges, wanted)
    return rows


def requests_of_route(spark: SparkSession, data_dir: str, route: str | None) -> DataFrame:
    """One row per request id (resent copies are identical), optionally of one route."""
    requests = read_requests(spark, data_dir)
    if route is not None:
        requests = requests.where(F.col("route") == route)
    return requests.dropDuplicates(["request_id"])


def with_status(requests: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Adds ``disease_id`` (normalised) and ``status``: missing, malformed, not_found or ok."""
    shaped = requests.withColumn("shape", request_shape(F.col("disease_id"))).withColumn(
        "disease_id", normalize_id(F.col("disease_id"))
    )
    known = known_ids.select(F.col("id").alias("disease_id"), F.lit(True).alias("known")).distinct()
    joined = shaped.join(known, "disease_id", "left")
    status = F.coalesce(F.col("shape"), F.when(F.col("known"), F.lit(OK)).otherwise(F.lit(NOT_FOUND)))
    return joined.withColumn("status", status).drop("shape", "known")


def disease_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers every profile request with its normalised id, status and profile."""
    requests = requests_of_route(spark, data_dir, "profile").select("request_id", "disease_id")
    nodes = read_nodes(spark, data_dir, with_position=True)
    checked = with_status(requests, node_ops.ids_of_kind(nodes, "Disease"))
    wanted = checked.where(F.col("status") == OK).select(F.col("disease_id").alias("id"))
    profiles, _ = disease_profiles(nodes, read_edges(spark, data_dir), wanted)
    popular = busy_keys(checked, "disease_id")
    answered = salted_join(checked, profiles.withColumnRenamed("id", "disease_id"), "disease_id", "left", popular)
    return answered.select("request_id", "disease_id", "status", "name", *PROFILE_CODES)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles as printable text fields."""
    rows, _ = disease_profiles(read_nodes(spark, data_dir, with_position=True), read_edges(spark, data_dir))
    return flatten_report(rows)


def export_profiles_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON document per disease, written as JSON lines; returns ``id, document``."""
    out_dir = out_dir or session.new_output_dir(spark, "profile_documents")
    rows, _ = disease_profiles(read_nodes(spark, data_dir, with_position=True), read_edges(spark, data_dir))
    stored = session.materialize(rows.select("id", profile_document().alias("document")), f"{out_dir}/table")
    write_json_lines(stored, "document", f"{out_dir}/json")
    return stored


def disease_store_from_lines(node_lines: DataFrame, edge_lines: DataFrame, out_dir: str,
                             strict: bool = False) -> DataFrame:
    """The whole profile-store load over raw node and edge lines.

    Lines split on white space; the last node line of an
    id wins (by file name, then line number). Nodes are stored split by kind, then
    one profile per disease. Short lines and edges whose neighbour has no node line
    are quarantined, or fail the load when ``strict``.
    """
    nodes, node_bad = parse.store_tagged(
        parse.tag_node_lines(node_lines, parse.WHITESPACE), f"{out_dir}/parsed_nodes", ("id", "name", "kind")
    )
    edges, edge_bad = parse.store_tagged(
        parse.tag_edge_lines(edge_lines, parse.WHITESPACE), f"{out_dir}/parsed_edges",
        ("source", "metaedge", "target"),
    )
    current = write_nodes_by_kind(parse.latest_line_per_id(nodes), f"{out_dir}/nodes_by_kind")
    names = node_ops.node_names(current)
    diseases = current.where(F.col("kind") == "Disease").select("id", F.coalesce("name", F.lit("")).alias("name"))
    rows, edge_quarantine = build_profiles(diseases, edges, names, hubs=hub_ids(edges, codes=PROFILE_CODES))
    if strict:
        fail_if_quarantined(edge_quarantine)
    node_bad.unionByName(edge_bad).write.mode("overwrite").parquet(f"{out_dir}/quarantined_lines")
    edge_quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantined_edges")
    return session.materialize(rows.sortWithinPartitions("id"), f"{out_dir}/profiles")


def disease_store_from_files(spark: SparkSession, node_paths: Sequence[str], edge_paths: Sequence[str],
                             out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Reads node and edge text files and runs :func:`disease_store_from_lines`."""
    out_dir = out_dir or session.new_output_dir(spark, "disease_store")
    return disease_store_from_lines(read_text_lines(spark, node_paths), read_text_lines(spark, edge_paths),
                                    out_dir, strict)


# Plain-SQL restatements of the same results over the tables (see sql_parts).
DISEASE_PROFILES_SQL = f"""
WITH profile_edges AS (SELECT * FROM kg_edges), {sql.PROFILES}
SELECT id, name, CtD, CpD, DaG, DlA FROM profiles"""

DISEASE_PROFILE_0000042_SQL = f"""
WITH profile_edges AS (SELECT * FROM kg_edges), {sql.PROFILES}
SELECT id, name, CtD, CpD, DaG, DlA FROM profiles WHERE id = 'Disease::DOID:0000042'"""

PROFILE_REQUEST_ANSWERS_SQL = f"""
WITH profile_edges AS (SELECT * FROM kg_edges), {sql.PROFILES}, {sql.REQUESTS}
SELECT v.request_id, v.disease_id, v.status, p.name, p.CtD, p.CpD, p.DaG, p.DlA
FROM validated v LEFT JOIN profiles p ON p.id = v.disease_id AND v.status = 'ok'
WHERE v.route = 'profile'"""

PROFILE_REPORT_SQL = f"""
WITH profile_edges AS (SELECT * FROM kg_edges), {sql.PROFILES}
SELECT id, CASE WHEN name = '' THEN 'None' ELSE name END AS name,
       CASE WHEN len(CtD) > 0 THEN array_to_string(CtD, ', ') ELSE 'None' END AS treats,
       CASE WHEN len(CpD) > 0 THEN array_to_string(CpD, ', ') ELSE 'None' END AS palliates,
       CASE WHEN len(DaG) > 0 THEN array_to_string(DaG, ', ') ELSE 'None' END AS genes,
       CASE WHEN len(DlA) > 0 THEN array_to_string(DlA, ', ') ELSE 'None' END AS anatomy
FROM profiles"""

DISEASE_STORE_FROM_LINES_SQL = r"""
WITH tokens AS (
  SELECT file, line_no, regexp_extract_all(regexp_replace(line, '\r$', ''), '[^\s\v\x1c-\x1f\x85\pZ]+') AS f
  FROM kg_lines WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> ''),
node_lines AS (
  SELECT file, line_no, f[1] AS id, array_to_string(f[2:len(f) - 1], ' ') AS name, f[len(f)] AS kind
  FROM tokens WHERE file LIKE 'nodes-%.tsv' AND len(f) >= 1),
latest AS (
  SELECT id, name, kind FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file DESC, line_no DESC) AS rn FROM node_lines)
  WHERE rn = 1),
edge_rows AS (SELECT f[1] AS source, f[2] AS metaedge, f[3] AS target FROM tokens
              WHERE file LIKE 'edges-%.tsv' AND len(f) >= 3),
oriented AS (
  SELECT DISTINCT CASE WHEN metaedge IN ('CtD', 'CpD') THEN target ELSE source END AS disease, metaedge,
         CASE WHEN metaedge IN ('CtD', 'CpD') THEN source ELSE target END AS neighbour
  FROM edge_rows WHERE metaedge IN ('CtD', 'CpD', 'DaG', 'DlA')),
named AS (SELECT o.disease, o.metaedge, l.name FROM oriented o JOIN latest l ON l.id = o.neighbour)
SELECT d.id, d.name,
  coalesce(list_sort(list(DISTINCT x.name) FILTER (WHERE x.metaedge = 'CtD')), []::VARCHAR[]) AS CtD,
  coalesce(list_sort(list(DISTINCT x.name) FILTER (WHERE x.metaedge = 'CpD')), []::VARCHAR[]) AS CpD,
  coalesce(list_sort(list(DISTINCT x.name) FILTER (WHERE x.metaedge = 'DaG')), []::VARCHAR[]) AS DaG,
  coalesce(list_sort(list(DISTINCT x.name) FILTER (WHERE x.metaedge = 'DlA')), []::VARCHAR[]) AS DlA
FROM latest d LEFT JOIN named x ON x.disease = d.id WHERE d.kind = 'Disease' GROUP BY d.id, d.name"""

PROFILE_DOCUMENTS_SQL = f"""
WITH profile_edges AS (SELECT * FROM kg_edges), {sql.PROFILES}
SELECT id, {sql.profile_json()} AS document FROM profiles"""
