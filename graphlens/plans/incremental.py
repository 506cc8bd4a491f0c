"""Incremental-load jobs: node and edge changes, profile folding and history by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphlens import session
from graphlens.model import PROFILE_CODES, PROFILE_INCOMING
from graphlens.operators import merge, nodes as node_ops
from graphlens.operators.hubs import hub_ids
from graphlens.operators.paths import PATTERN_CODES, candidate_changes
from graphlens.plans import sql_parts as sql
from graphlens.operators.profiles import build_profiles, empty_array, merge_entries, profile_entries
from graphlens.plans.profiles import disease_profiles
from graphlens.plans.property_graph import relationships
from graphlens.sources.sinks import restored
from graphlens.sources.tables import read_edge_updates, read_edges, read_node_updates, read_nodes

EDGE_SNAPSHOT_SCHEMA = "source STRING, target STRING, first_batch BIGINT, metaedge STRING"


def merge_nodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the graph's nodes merged with all node changes as a new snapshot."""
    out_dir = out_dir or session.new_output_dir(spark, "merged_nodes")
    merged = merge.merge_nodes(read_nodes(spark, data_dir), read_node_updates(spark, data_dir))
    return session.materialize(merged, out_dir)


def node_current_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the current node table after all changes, the last change winning."""
    out_dir = out_dir or session.new_output_dir(spark, "current_nodes")
    current = merge.current_nodes(read_nodes(spark, data_dir, with_position=True), read_node_updates(spark, data_dir))
    return session.materialize(current, out_dir)


def current_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the current distinct edges, partitioned by type, with the batch that first brought each."""
    out_dir = out_dir or session.new_output_dir(spark, "current_edges")
    edges = merge.current_edges(read_edges(spark, data_dir), read_edge_updates(spark, data_dir))
    edges.write.mode("overwrite").partitionBy("metaedge").parquet(out_dir)
    return spark.read.schema(EDGE_SNAPSHOT_SCHEMA).parquet(out_dir).select(
        "source", restored("metaedge"), "target", "first_batch"
    )


def merge_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upserts edge changes into the relationship table; stores the snapshot and the quarantine."""
    out_dir = out_dir or session.new_output_dir(spark, "merged_relationships")
    nodes = read_nodes(spark, data_dir, with_position=True)
    existing, _ = relationships(nodes, read_edges(spark, data_dir))
    current = merge.current_nodes(nodes, read_node_updates(spark, data_dir))
    incoming, quarantine = merge.incoming_relationships(read_edge_updates(spark, data_dir), current)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return session.materialize(merge.upsert_relationships(existing, incoming), f"{out_dir}/relationships")


def _profiles_and_names(spark: SparkSession, data_dir: str):
    nodes = read_nodes(spark, data_dir, with_position=True)
    names = node_ops.node_names(node_ops.latest_nodes(nodes))
    profiles, _ = disease_profiles(nodes, read_edges(spark, data_dir))
    return profiles, names


def merge_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Folds every edge change into the disease profiles; stores the snapshot and the quarantine."""
    out_dir = out_dir or session.new_output_dir(spark, "merged_profiles")
    profiles, names = _profiles_and_names(spark, data_dir)
    updates = read_edge_updates(spark, data_dir)
    entries, quarantine = profile_entries(updates, names, hubs=hub_ids(updates, codes=PROFILE_CODES))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return session.materialize(merge_entries(profiles, entries).sortWithinPartitions("id"), f"{out_dir}/profiles")


def refresh_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles of all current diseases under current names, and how each differs from the profile before the changes.

    ``change`` is ``created``, ``changed`` or ``unchanged``. The new profiles are stored in
    ``<out_dir>/profiles``, edges whose neighbour is no current node in ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or session.new_output_dir(spark, "refreshed_profiles")
    nodes = node_current_names(spark, data_dir, f"{out_dir}/nodes").withColumn("name", F.coalesce("name", F.lit("")))
    edges = current_edges(spark, data_dir, f"{out_dir}/edges")
    rows, quarantine = build_profiles(
        nodes.where("kind = 'Disease'").select("id", "name"), edges, nodes.select("id", "name"), hubs=hub_ids(edges, codes=PROFILE_CODES))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    before, _ = disease_profiles(read_nodes(spark, data_dir, with_position=True), read_edges(spark, data_dir))
    content = F.struct("name", *PROFILE_CODES)
    compared = rows.join(before.select("id", content.alias("before")), "id", "left")
    change = F.when(F.col("before").isNull(), "created").when(F.col("before") == content, "unchanged").otherwise("changed")
    return session.materialize(compared.select("id", "name", *PROFILE_CODES, change.alias("change")), f"{out_dir}/profiles")


def _batched_entries(updates: DataFrame, names: DataFrame) -> DataFrame:
    """``disease, metaedge, name, batch_id`` for every named profile edge change."""
    inbound = F.col("metaedge").isin(list(PROFILE_INCOMING))
    oriented = updates.where(
        F.col("metaedge").isin(list(PROFILE_CODES)) & F.col("target").isNotNull()
    ).select(
        F.when(inbound, F.col("target")).otherwise(F.col("source")).alias("disease"),
        "metaedge",
        F.when(inbound, F.col("source")).otherwise(F.col("target")).alias("neighbour"),
        "batch_id",
    )
    return oriented.join(names.select(F.col("id").alias("neighbour"), "name"), "neighbour").select(
        "disease", "metaedge", "name", "batch_id"
    )


def _base_and_added(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Entries of the built profiles (batch 0), and those that a batch adds first: ``disease, metaedge, name, batch``."""
    nodes = read_nodes(spark, data_dir, with_position=True)
    names = node_ops.node_names(node_ops.latest_nodes(nodes))
    diseases = node_ops.ids_of_kind(nodes, "Disease").select(F.col("id").alias("disease"))
    base_entries, _ = profile_entries(read_edges(spark, data_dir), names)
    base = base_entries.join(diseases, "disease", "left_semi").distinct().withColumn("batch", F.lit(0).cast("bigint"))
    added = (
        _batched_entries(read_edge_updates(spark, data_dir), names)
        .join(diseases, "disease", "left_semi")
        .groupBy("disease", "metaedge", "name")
        .agg(F.min("batch_id").alias("batch"))
        .join(base.select("disease", "metaedge", "name"), ["disease", "metaedge", "name"], "left_anti")
    )
    return base, added


def _profile_arrays(entries: DataFrame, *keys) -> DataFrame:
    """One row per key with the sorted distinct names of each profile array."""
    arrays = [
        F.array_sort(F.collect_set(F.when(F.col("metaedge") == c, F.col("name")))).alias(c) for c in PROFILE_CODES
    ]
    return entries.groupBy(*keys).agg(*arrays).select(
        "batch_id", "id", *[F.coalesce(F.col(c), empty_array()).alias(c) for c in PROFILE_CODES]
    )


def profile_snapshots_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's arrays after every batch that changed it.

    A name enters a profile at the first batch carrying it, unless the profile already
    held it. A profile changes in exactly the batches where some name first enters,
    and its state then is the base entries plus every entry that entered up to that
    batch; so only changed (profile, batch) pairs are ever expanded.
    """
    base, added = _base_and_added(spark, data_dir)
    changes = added.select("disease", F.col("batch").alias("batch_id")).distinct()
    entries = base.unionByName(added)
    state = changes.join(entries, "disease").where(F.col("batch") <= F.col("batch_id"))
    return _profile_arrays(state, "batch_id", F.col("disease").alias("id"))


def profile_diff_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names that each batch adds to each profile's arrays, one row per changed profile."""
    _, added = _base_and_added(spark, data_dir)
    return _profile_arrays(added, F.col("batch").alias("batch_id"), F.col("disease").alias("id"))


def candidate_changes_by_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repurposing candidates that each batch of new edges brings or ends."""
    out_dir = out_dir or session.new_output_dir(spark, "candidate_changes")
    dated = merge.current_edges(read_edges(spark, data_dir), read_edge_updates(spark, data_dir))
    dated = session.materialize(dated.where(F.col("metaedge").isin(list(PATTERN_CODES))), f"{out_dir}/dated_edges")
    return candidate_changes(read_nodes(spark, data_dir), dated)


def edge_growth_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and cumulative distinct edges per batch and edge type.

    Each edge type's rows run from its first batch to the last delivered batch. Batches
    are numbered in order and these numbers are expanded, so batch ids may lie far apart
    (dates, say). The running total is a window over one type's batches.
    """
    updates = read_edge_updates(spark, data_dir)
    edges = merge.current_edges(read_edges(spark, data_dir), updates)
    new_counts = edges.groupBy(F.col("first_batch").alias("batch_id"), "metaedge").agg(
        F.count(F.lit(1)).alias("new_edges")
    )
    delivered = updates.select("batch_id").unionByName(
        spark.range(1).select(F.lit(0).cast("bigint").alias("batch_id"))
    ).distinct()
    batches = delivered.select(
        "batch_id",
        F.row_number().over(Window.orderBy("batch_id")).alias("nth"),
        F.count("batch_id").over(Window.partitionBy()).cast("int").alias("last"),
    )
    grid = (
        new_counts.groupBy("metaedge")
        .agg(F.min("batch_id").alias("batch_id"))
        .join(batches, "batch_id")
        .select("metaedge", F.explode(F.sequence("nth", "last")).alias("nth"))
        .join(batches.select("nth", "batch_id"), "nth")
    )
    running = Window.partitionBy("metaedge").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(new_counts, ["batch_id", "metaedge"], "left")
        .select("batch_id", "metaedge", F.coalesce(F.col("new_edges"), F.lit(0)).alias("new_edges"))
        .withColumn("total_edges", F.sum("new_edges").over(running))
    )


# Plain-SQL restatements of the same results over the tables (see sql_parts).
MERGED_NODES_SQL = """
SELECT DISTINCT kind, id, coalesce(name, '') AS name FROM (
  SELECT kind, id, name FROM kg_nodes UNION ALL SELECT kind, id, name FROM node_updates)"""

_CURRENT_NODES = f"""
{sql.NODE_ROWS},
last_change AS (
  SELECT id, name, kind, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, update_id DESC) AS rn FROM node_updates)
  WHERE rn = 1),
current_nodes AS (
  SELECT id, name, kind, batch_id FROM last_change
  UNION ALL
  SELECT id, name, kind, CAST(NULL AS BIGINT) FROM latest WHERE id NOT IN (SELECT id FROM node_updates))"""

CURRENT_NODES_SQL = f"WITH {_CURRENT_NODES} SELECT id, name, kind, batch_id FROM current_nodes"

_CURRENT_EDGES = """
current_edges AS (
  SELECT source, metaedge, target, min(b) AS first_batch FROM (
    SELECT source, metaedge, target, 0 AS b FROM kg_edges WHERE target IS NOT NULL
    UNION ALL
    SELECT source, metaedge, target, batch_id FROM edge_updates WHERE target IS NOT NULL)
  GROUP BY source, metaedge, target)"""

CURRENT_EDGES_SQL = f"WITH {_CURRENT_EDGES} SELECT source, metaedge, target, first_batch FROM current_edges"

EDGE_GROWTH_SQL = f"""
WITH {_CURRENT_EDGES},
batches AS (SELECT 0 AS batch_id UNION SELECT DISTINCT batch_id FROM edge_updates),
types AS (SELECT DISTINCT metaedge FROM current_edges)
SELECT b.batch_id, t.metaedge, count(*) FILTER (WHERE c.first_batch = b.batch_id) AS new_edges,
       count(*) AS total_edges
FROM batches b CROSS JOIN types t JOIN current_edges c ON c.metaedge = t.metaedge AND c.first_batch <= b.batch_id
GROUP BY b.batch_id, t.metaedge"""

MERGED_RELATIONSHIPS_SQL = f"""
WITH {_CURRENT_NODES},
verbs AS (
  SELECT DISTINCT source,
    CASE substr(metaedge, 2, 1) WHEN 'u' THEN 'upregulates' WHEN 'd' THEN 'downregulates'
         WHEN 't' THEN 'treats' WHEN 'l' THEN 'localizes' END AS relation, target, metaedge
  FROM kg_edges WHERE metaedge IN {sql.GRAPH_CODES} AND target IS NOT NULL
    AND source IN (SELECT id FROM kg_nodes) AND target IN (SELECT id FROM kg_nodes)),
existing AS (
  SELECT DISTINCT v.source, v.relation, v.target, coalesce(f.name, '') AS name
  FROM verbs v JOIN earliest f ON f.id = v.source),
incoming AS (
  SELECT DISTINCT u.source,
    CASE substr(u.metaedge, 2, 1) WHEN 'u' THEN 'upregulates' WHEN 'd' THEN 'downregulates'
         WHEN 't' THEN 'treats' WHEN 'l' THEN 'localizes' END AS relation, u.target, coalesce(c.name, '') AS name
  FROM edge_updates u JOIN current_nodes c ON c.id = u.source
  WHERE u.metaedge IN {sql.GRAPH_CODES} AND u.target IS NOT NULL
    AND u.target IN (SELECT id FROM current_nodes))
SELECT * FROM incoming
UNION ALL
SELECT * FROM existing e WHERE NOT EXISTS (
  SELECT 1 FROM incoming i WHERE i.source = e.source AND i.relation = e.relation AND i.target = e.target)"""

MERGED_PROFILES_SQL = f"""
WITH profile_edges AS (
  SELECT source, metaedge, target FROM kg_edges UNION ALL SELECT source, metaedge, target FROM edge_updates),
{sql.PROFILES}
SELECT id, name, CtD, CpD, DaG, DlA FROM profiles"""

EDGE_FIRST_ARRIVALS_SQL = """
SELECT source, metaedge, target, update_id AS first_update_id, batch_id AS first_batch FROM (
  SELECT *, row_number() OVER (PARTITION BY source, metaedge, target ORDER BY batch_id, update_id) AS rn
  FROM edge_updates WHERE target IS NOT NULL) WHERE rn = 1"""

STREAMED_NODE_TABLE_SQL = """
SELECT id, name, kind, changed_at, update_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, update_id DESC) AS rn FROM node_updates)
WHERE rn = 1"""

PROFILE_SNAPSHOTS_SQL = f"""
WITH {sql.NODE_ROWS},
diseases AS (SELECT DISTINCT id FROM kg_nodes WHERE kind = 'Disease'),
batches AS (SELECT 0 AS batch_id UNION SELECT DISTINCT batch_id FROM edge_updates),
all_edges AS (
  SELECT source, metaedge, target, 0 AS b FROM kg_edges
  UNION ALL SELECT source, metaedge, target, batch_id FROM edge_updates),
oriented AS (
  SELECT CASE WHEN metaedge IN {sql.PROFILE_IN} THEN target ELSE source END AS disease, metaedge,
         CASE WHEN metaedge IN {sql.PROFILE_IN} THEN source ELSE target END AS neighbour, b
  FROM all_edges WHERE metaedge IN {sql.PROFILE_ALL} AND target IS NOT NULL),
named AS (SELECT o.disease, o.metaedge, coalesce(l.name, '') AS name, o.b
          FROM oriented o JOIN latest l ON l.id = o.neighbour WHERE o.disease IN (SELECT id FROM diseases)),
states AS (
  SELECT t.batch_id, d.id,
    coalesce(list_sort(list(DISTINCT x.name) FILTER (WHERE x.metaedge = 'CtD')), []::VARCHAR[]) AS CtD,
    coalesce(list_sort(list(DISTINCT x.name) FILTER (WHERE x.metaedge = 'CpD')), []::VARCHAR[]) AS CpD,
    coalesce(list_sort(list(DISTINCT x.name) FILTER (WHERE x.metaedge = 'DaG')), []::VARCHAR[]) AS DaG,
    coalesce(list_sort(list(DISTINCT x.name) FILTER (WHERE x.metaedge = 'DlA')), []::VARCHAR[]) AS DlA
  FROM batches t CROSS JOIN diseases d LEFT JOIN named x ON x.disease = d.id AND x.b <= t.batch_id
  GROUP BY t.batch_id, d.id),
compared AS (
  SELECT *, lag(CtD) OVER w AS p1, lag(CpD) OVER w AS p2, lag(DaG) OVER w AS p3, lag(DlA) OVER w AS p4
  FROM states WINDOW w AS (PARTITION BY id ORDER BY batch_id))
SELECT batch_id, id, CtD, CpD, DaG, DlA FROM compared
WHERE batch_id > 0 AND (CtD <> p1 OR CpD <> p2 OR DaG <> p3 OR DlA <> p4)"""


PROFILE_DIFF_SQL = f"""
WITH {sql.NODE_ROWS},
all_edges AS (
  SELECT source, metaedge, target, 0 AS b FROM kg_edges
  UNION ALL SELECT source, metaedge, target, batch_id FROM edge_updates),
named AS (
  SELECT o.disease, o.metaedge, coalesce(l.name, '') AS name, min(o.b) AS batch_id FROM (
    SELECT CASE WHEN metaedge IN {sql.PROFILE_IN} THEN target ELSE source END AS disease, metaedge,
           CASE WHEN metaedge IN {sql.PROFILE_IN} THEN source ELSE target END AS neighbour, b
    FROM all_edges WHERE metaedge IN {sql.PROFILE_ALL} AND target IS NOT NULL) o
  JOIN latest l ON l.id = o.neighbour WHERE o.disease IN (SELECT id FROM kg_nodes WHERE kind = 'Disease')
  GROUP BY ALL)
SELECT batch_id, disease AS id,
  coalesce(list_sort(list(name) FILTER (WHERE metaedge = 'CtD')), []::VARCHAR[]) AS CtD,
  coalesce(list_sort(list(name) FILTER (WHERE metaedge = 'CpD')), []::VARCHAR[]) AS CpD,
  coalesce(list_sort(list(name) FILTER (WHERE metaedge = 'DaG')), []::VARCHAR[]) AS DaG,
  coalesce(list_sort(list(name) FILTER (WHERE metaedge = 'DlA')), []::VARCHAR[]) AS DlA
FROM named WHERE batch_id > 0 GROUP BY batch_id, disease"""

REFRESHED_PROFILES_SQL = f"""
WITH profile_edges AS (SELECT * FROM kg_edges), {sql.PROFILES},
{_CURRENT_NODES.replace(sql.NODE_ROWS + ",", "", 1)}, {_CURRENT_EDGES},
neighbours AS (
  SELECT target AS disease, metaedge, source AS id FROM current_edges WHERE metaedge IN ('CtD', 'CpD')
  UNION ALL SELECT source, metaedge, target FROM current_edges WHERE metaedge IN ('DaG', 'DlA')),
current_names AS (
  SELECT b.disease, b.metaedge, coalesce(n.name, '') AS name FROM neighbours b JOIN current_nodes n ON n.id = b.id),
refreshed AS (
  SELECT d.id, coalesce(d.name, '') AS name,
    {", ".join(f"coalesce(list_sort(list(DISTINCT c.name) FILTER (WHERE c.metaedge = '{code}')), []::VARCHAR[]) AS {code}" for code in PROFILE_CODES)}
  FROM current_nodes d LEFT JOIN current_names c ON c.disease = d.id WHERE d.kind = 'Disease' GROUP BY d.id, d.name)
SELECT r.*, CASE WHEN p.id IS NULL THEN 'created'
  WHEN (r.name, r.CtD, r.CpD, r.DaG, r.DlA) = (p.name, p.CtD, p.CpD, p.DaG, p.DlA) THEN 'unchanged' ELSE 'changed' END AS change
FROM refreshed r LEFT JOIN profiles p ON p.id = r.id"""
