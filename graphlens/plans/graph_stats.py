"""Graph inspection jobs: type filters, degrees, schema counts and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.functions.codes import code_letter_kind
from graphlens.model import CHECKED_CODES, GENE_LINK_CODES, PROFILE_CODES
from graphlens.operators import degrees, edges as edge_ops, nodes as node_ops
from graphlens.operators.hubs import hub_ids, salted_join
from graphlens.plans import sql_parts as sql
from graphlens.sources.tables import read_edges, read_nodes


def filter_edges_by_type(spark: SparkSession, data_dir: str, metaedges=PROFILE_CODES) -> DataFrame:
    """Edges of the given types, exactly as stored (repeats and null targets kept)."""
    return edge_ops.filter_edges(read_edges(spark, data_dir), metaedges)


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct compound-gene pairs over all compound-gene types."""
    pairs = edge_ops.distinct_pairs(read_edges(spark, data_dir), GENE_LINK_CODES)
    return pairs.select(F.col("source").alias("compound"), F.col("target").alias("gene"))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighbours per node, edge type and direction."""
    return degrees.node_degrees(read_edges(spark, data_dir)).select("node", "metaedge", "direction", "degree")


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes per degree value, per edge type and direction."""
    return degrees.degree_histogram(degrees.node_degrees(read_edges(spark, data_dir)))


def compound_gene_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounds per number of distinct genes."""
    return degrees.compound_gene_histogram(read_edges(spark, data_dir))


def orient_disease_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease edges re-keyed on the disease."""
    oriented = edge_ops.orient_edges(read_edges(spark, data_dir))
    return oriented.select(F.col("entity").alias("disease"), "metaedge", "neighbour")


def decode_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge row with its verb."""
    return edge_ops.decode_relations(read_edges(spark, data_dir))


def node_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per node kind."""
    return node_ops.node_kind_counts(read_nodes(spark, data_dir))


def _current_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_ops.latest_nodes(read_nodes(spark, data_dir, with_position=True)).select("id", "kind")


def _with_end_kinds(triples: DataFrame, kinds: DataFrame, hubs: DataFrame) -> DataFrame:
    """Adds the current kind of both ends; hub ids are spread over several tasks."""
    with_source = salted_join(
        triples, kinds.select(F.col("id").alias("source"), F.col("kind").alias("source_kind")), "source", "left", hubs
    )
    return salted_join(
        with_source, kinds.select(F.col("id").alias("target"), F.col("kind").alias("target_kind")), "target", "left",
        hubs,
    )


def metagraph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct edges per type and current endpoint kinds (null for an unknown id)."""
    kinds = _current_kinds(spark, data_dir)
    edges = read_edges(spark, data_dir)
    typed = _with_end_kinds(edge_ops.links(edges), kinds, hub_ids(edges))
    return typed.groupBy("metaedge", "source_kind", "target_kind").agg(F.count(F.lit(1)).alias("edges"))


def compound_regulation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound-gene pairs recorded both as upregulated and as downregulated."""
    rows = edge_ops.filter_edges(read_edges(spark, data_dir), ["CuG", "CdG"]).where(F.col("target").isNotNull())
    counted = rows.groupBy(F.col("source").alias("compound"), F.col("target").alias("gene")).agg(
        F.count_if(F.col("metaedge") == "CuG").alias("up_rows"),
        F.count_if(F.col("metaedge") == "CdG").alias("down_rows"),
    )
    return counted.where((F.col("up_rows") > 0) & (F.col("down_rows") > 0))


def namesake_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound names borne by several current compound ids."""
    current = node_ops.latest_nodes(read_nodes(spark, data_dir, with_position=True))
    return node_ops.namesakes(current, "Compound").select("name", "compounds", "ids")


def duplicate_node_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed under two or more distinct (name, kind) pairs."""
    return node_ops.duplicate_node_ids(read_nodes(spark, data_dir))


def metaedge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct pairs, sources and targets per edge type as written."""
    return read_edges(spark, data_dir).groupBy("metaedge").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source", "target").alias("pairs"),
        F.count_distinct("source").alias("sources"),
        F.count_distinct("target").alias("targets"),
    )


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct edges whose source or target (null included) names no node."""
    ids = read_nodes(spark, data_dir).select("id").distinct()
    edges = read_edges(spark, data_dir)
    hubs = hub_ids(edges)
    triples = edges.groupBy("source", "metaedge", "target").agg(F.count(F.lit(1)).alias("rows"))
    with_source = salted_join(
        triples, ids.select(F.col("id").alias("source"), F.lit(True).alias("s_ok")), "source", "left", hubs
    )
    flagged = salted_join(
        with_source, ids.select(F.col("id").alias("target"), F.lit(True).alias("t_ok")), "target", "left", hubs
    )
    missing = (
        F.when(F.col("s_ok").isNull() & F.col("t_ok").isNull(), "both")
        .when(F.col("s_ok").isNull(), "source")
        .when(F.col("t_ok").isNull(), "target")
    )
    return flagged.select("source", "metaedge", "target", missing.alias("missing"), "rows").where(
        F.col("missing").isNotNull()
    )


def edge_kind_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges whose endpoint kinds differ from the kinds the code's letters name."""
    kinds = _current_kinds(spark, data_dir)
    edges = read_edges(spark, data_dir)
    triples = edge_ops.filter_edges(edges, CHECKED_CODES).distinct()
    typed = _with_end_kinds(triples, kinds, hub_ids(edges, codes=CHECKED_CODES))
    want_source = code_letter_kind(F.substring("metaedge", 1, 1))
    want_target = code_letter_kind(F.substring(F.col("metaedge"), -1, 1))
    bad = (
        F.col("source_kind").isNull()
        | F.col("target_kind").isNull()
        | (F.col("source_kind") != want_source)
        | (F.col("target_kind") != want_target)
    )
    return typed.where(bad).select("source", "metaedge", "target", "source_kind", "target_kind")


def disease_neighbours_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named one-hop neighbours of each disease per edge type and direction."""
    nodes = read_nodes(spark, data_dir, with_position=True)
    diseases = node_ops.ids_of_kind(nodes, "Disease").withColumnRenamed("id", "disease_id")
    names = node_ops.node_names(node_ops.latest_nodes(nodes)).withColumnRenamed("id", "neighbour")
    edges = read_edges(spark, data_dir)
    rows = edges.where(F.col("target").isNotNull())
    out = rows.select(F.col("source").alias("disease_id"), "metaedge", F.lit("out").alias("direction"),
                      F.col("target").alias("neighbour"))
    inward = rows.select(F.col("target").alias("disease_id"), "metaedge", F.lit("in").alias("direction"),
                         F.col("source").alias("neighbour"))
    hops = out.unionByName(inward).join(diseases, "disease_id", "left_semi").distinct()
    return (
        salted_join(hops, names, "neighbour", "inner", hub_ids(edges))
        .groupBy("disease_id", "metaedge", "direction")
        .agg(F.count(F.lit(1)).alias("neighbour_ids"), F.array_sort(F.collect_set("name")).alias("neighbours"))
    )



# Plain-SQL restatements of the same results over the tables (see sql_parts).
FILTER_EDGES_BY_TYPE_SQL = f"SELECT source, metaedge, target FROM kg_edges WHERE metaedge IN {sql.PROFILE_ALL}"

DISTINCT_COMPOUND_GENE_PAIRS_SQL = f"""
SELECT DISTINCT source AS compound, target AS gene FROM kg_edges
WHERE metaedge IN {sql.GENE_CODES} AND target IS NOT NULL"""

_DEGREES = """
t AS (SELECT DISTINCT source, metaedge, target FROM kg_edges WHERE target IS NOT NULL),
degrees AS (
  SELECT source AS node, metaedge, 'out' AS direction, count(*) AS degree FROM t GROUP BY source, metaedge
  UNION ALL
  SELECT target AS node, metaedge, 'in' AS direction, count(*) AS degree FROM t GROUP BY target, metaedge)"""

NODE_DEGREES_SQL = f"WITH {_DEGREES} SELECT node, metaedge, direction, degree FROM degrees"

DEGREE_HISTOGRAM_SQL = f"""
WITH {_DEGREES}
SELECT metaedge, direction, degree, count(*) AS nodes FROM degrees GROUP BY metaedge, direction, degree"""

COMPOUND_GENE_HISTOGRAM_SQL = f"""
WITH g AS (
  SELECT source, count(DISTINCT target) AS genes FROM kg_edges
  WHERE metaedge IN {sql.GENE_CODES} AND target IS NOT NULL GROUP BY source)
SELECT genes, count(*) AS compounds FROM g GROUP BY genes"""

ORIENTED_DISEASE_EDGES_SQL = f"""
SELECT DISTINCT CASE WHEN metaedge IN {sql.PROFILE_IN} THEN target ELSE source END AS disease, metaedge,
       CASE WHEN metaedge IN {sql.PROFILE_IN} THEN source ELSE target END AS neighbour
FROM kg_edges WHERE metaedge IN {sql.PROFILE_ALL} AND target IS NOT NULL"""

DECODED_RELATIONS_SQL = """
SELECT source, metaedge, target,
       CASE substr(metaedge, 2, 1) WHEN 'u' THEN 'upregulates' WHEN 'd' THEN 'downregulates'
            WHEN 't' THEN 'treats' WHEN 'l' THEN 'localizes' END AS relation
FROM kg_edges"""

NODE_KIND_COUNTS_SQL = "SELECT kind, count(*) AS rows, count(DISTINCT id) AS ids FROM kg_nodes GROUP BY kind"

METAGRAPH_COUNTS_SQL = f"""
WITH {sql.NODE_ROWS},
t AS (SELECT DISTINCT source, metaedge, target FROM kg_edges WHERE target IS NOT NULL)
SELECT t.metaedge, s.kind AS source_kind, g.kind AS target_kind, count(*) AS edges
FROM t LEFT JOIN latest s ON s.id = t.source LEFT JOIN latest g ON g.id = t.target
GROUP BY t.metaedge, s.kind, g.kind"""

COMPOUND_REGULATION_CONFLICTS_SQL = """
SELECT source AS compound, target AS gene, count(*) FILTER (WHERE metaedge = 'CuG') AS up_rows,
       count(*) FILTER (WHERE metaedge = 'CdG') AS down_rows
FROM kg_edges WHERE metaedge IN ('CuG', 'CdG') AND target IS NOT NULL
GROUP BY source, target
HAVING count(*) FILTER (WHERE metaedge = 'CuG') > 0 AND count(*) FILTER (WHERE metaedge = 'CdG') > 0"""

NAMESAKE_COMPOUNDS_SQL = f"""
WITH {sql.NODE_ROWS}
SELECT coalesce(name, '') AS name, count(*) AS compounds, list_sort(list(id)) AS ids
FROM latest WHERE kind = 'Compound' GROUP BY coalesce(name, '') HAVING count(*) >= 2"""

DISEASE_NEIGHBOURS_SQL = f"""
WITH {sql.NODE_ROWS},
hops AS (
  SELECT source AS disease_id, metaedge, 'out' AS direction, target AS neighbour FROM kg_edges WHERE target IS NOT NULL
  UNION
  SELECT target, metaedge, 'in', source FROM kg_edges WHERE target IS NOT NULL)
SELECT h.disease_id, h.metaedge, h.direction, count(DISTINCT h.neighbour) AS neighbour_ids,
       list_sort(list(DISTINCT coalesce(l.name, ''))) AS neighbours
FROM hops h JOIN latest l ON l.id = h.neighbour
WHERE h.disease_id IN (SELECT id FROM kg_nodes WHERE kind = 'Disease')
GROUP BY h.disease_id, h.metaedge, h.direction"""

DUPLICATE_NODE_IDS_SQL = """
WITH named AS (SELECT id, coalesce(name, '') AS name, kind FROM kg_nodes)
SELECT id, count(*) AS rows, list_sort(list(DISTINCT name)) AS names, list_sort(list(DISTINCT kind)) AS kinds
FROM named GROUP BY id HAVING count(DISTINCT (name, kind)) >= 2"""

METAEDGE_COUNTS_SQL = """
WITH p AS (
  SELECT metaedge, count(*) AS pairs FROM (
    SELECT DISTINCT metaedge, source, target FROM kg_edges WHERE target IS NOT NULL) GROUP BY metaedge)
SELECT e.metaedge, count(*) AS rows, coalesce(any_value(p.pairs), 0) AS pairs,
       count(DISTINCT e.source) AS sources, count(DISTINCT e.target) AS targets
FROM kg_edges e LEFT JOIN p ON p.metaedge = e.metaedge GROUP BY e.metaedge"""

DANGLING_EDGES_SQL = """
WITH ids AS (SELECT DISTINCT id FROM kg_nodes),
t AS (SELECT source, metaedge, target, count(*) AS rows FROM kg_edges GROUP BY source, metaedge, target),
f AS (
  SELECT t.*, t.source IN (SELECT id FROM ids) AS s_ok,
         coalesce(t.target IN (SELECT id FROM ids), false) AS t_ok FROM t)
SELECT source, metaedge, target,
       CASE WHEN NOT s_ok AND NOT t_ok THEN 'both' WHEN NOT s_ok THEN 'source' ELSE 'target' END AS missing, rows
FROM f WHERE NOT s_ok OR NOT t_ok"""

EDGE_KIND_MISMATCHES_SQL = f"""
WITH {sql.NODE_ROWS},
t AS (SELECT DISTINCT source, metaedge, target FROM kg_edges
      WHERE metaedge IN ('CbG', 'CuG', 'CdG', 'CtD', 'CpD', 'DaG', 'DuG', 'DdG', 'DlA', 'AuG', 'AdG')),
k AS (
  SELECT t.*, s.kind AS source_kind, g.kind AS target_kind,
    CASE substr(t.metaedge, 1, 1) WHEN 'C' THEN 'Compound' WHEN 'G' THEN 'Gene' WHEN 'D' THEN 'Disease'
         WHEN 'A' THEN 'Anatomy' END AS want_source,
    CASE substr(t.metaedge, length(t.metaedge), 1) WHEN 'C' THEN 'Compound' WHEN 'G' THEN 'Gene'
         WHEN 'D' THEN 'Disease' WHEN 'A' THEN 'Anatomy' END AS want_target
  FROM t LEFT JOIN latest s ON s.id = t.source LEFT JOIN latest g ON g.id = t.target)
SELECT source, metaedge, target, source_kind, target_kind FROM k
WHERE source_kind IS NULL OR target_kind IS NULL OR source_kind <> want_source OR target_kind <> want_target"""
