"""Shared SQL fragments for the plain-SQL restatements kept beside each job.

The restatements give a job's result in plain SQL over the same tables,
registered as views under their table names; they are run by a second engine as an
independent check of the Spark plans. Row position ("table order") is the scan
order, numbered with ``row_number() OVER ()``.
"""

# Profile edge codes, compound-gene codes and the codes of the property graph.
PROFILE_IN = "('CtD', 'CpD')"
PROFILE_ALL = "('CtD', 'CpD', 'DaG', 'DlA')"
GENE_CODES = "('CbG', 'CuG', 'CdG')"
GRAPH_CODES = "('CdG', 'CuG', 'CtD', 'DlA', 'AuG', 'AdG')"

# Last and first kg_nodes row of every id, in table order.
NODE_ROWS = """
node_rows AS (SELECT id, name, kind, row_number() OVER () AS pos FROM kg_nodes),
latest AS (
  SELECT id, name, kind FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC) AS rn FROM node_rows) WHERE rn = 1),
earliest AS (
  SELECT id, name, kind FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn FROM node_rows) WHERE rn = 1)"""

# Disease profiles over the edge rows of a relation named profile_edges.
PROFILES = NODE_ROWS + f""",
diseases AS (SELECT DISTINCT id FROM kg_nodes WHERE kind = 'Disease'),
oriented AS (
  SELECT DISTINCT CASE WHEN metaedge IN {PROFILE_IN} THEN target ELSE source END AS disease, metaedge,
         CASE WHEN metaedge IN {PROFILE_IN} THEN source ELSE target END AS neighbour
  FROM profile_edges WHERE metaedge IN {PROFILE_ALL} AND target IS NOT NULL),
named AS (
  SELECT o.disease, o.metaedge, coalesce(l.name, '') AS name FROM oriented o JOIN latest l ON l.id = o.neighbour),
profiles AS (
  SELECT d.id, coalesce(l.name, '') AS name,
    coalesce(list_sort(list(DISTINCT x.name) FILTER (WHERE x.metaedge = 'CtD')), []::VARCHAR[]) AS CtD,
    coalesce(list_sort(list(DISTINCT x.name) FILTER (WHERE x.metaedge = 'CpD')), []::VARCHAR[]) AS CpD,
    coalesce(list_sort(list(DISTINCT x.name) FILTER (WHERE x.metaedge = 'DaG')), []::VARCHAR[]) AS DaG,
    coalesce(list_sort(list(DISTINCT x.name) FILTER (WHERE x.metaedge = 'DlA')), []::VARCHAR[]) AS DlA
  FROM diseases d JOIN latest l ON l.id = d.id LEFT JOIN named x ON x.disease = d.id
  GROUP BY d.id, l.name)"""

# Repurposing paths and candidate pairs; disease ids restricted by a relation named wanted_diseases.
CANDIDATES = f"""
e AS (SELECT DISTINCT source, metaedge, target FROM kg_edges WHERE target IS NOT NULL),
kind_c AS (SELECT DISTINCT id FROM kg_nodes WHERE kind = 'Compound'),
kind_g AS (SELECT DISTINCT id FROM kg_nodes WHERE kind = 'Gene'),
kind_a AS (SELECT DISTINCT id FROM kg_nodes WHERE kind = 'Anatomy'),
kind_d AS (SELECT DISTINCT id FROM kg_nodes WHERE kind = 'Disease'),
paths AS (
  SELECT DISTINCT dla.source AS disease_id, cg.source AS compound_id, ag.source AS anatomy, ag.target AS gene
  FROM e dla
  JOIN e ag ON ag.source = dla.target AND ag.metaedge IN ('AdG', 'AuG')
  JOIN e cg ON cg.target = ag.target AND cg.metaedge = CASE ag.metaedge WHEN 'AdG' THEN 'CuG' ELSE 'CdG' END
  WHERE dla.metaedge = 'DlA'
    AND dla.source IN (SELECT id FROM wanted_diseases) AND dla.source IN (SELECT id FROM kind_d)
    AND dla.target IN (SELECT id FROM kind_a) AND ag.target IN (SELECT id FROM kind_g)
    AND cg.source IN (SELECT id FROM kind_c)),
open_paths AS (
  SELECT * FROM paths p WHERE NOT EXISTS (
    SELECT 1 FROM e t WHERE t.metaedge = 'CtD' AND t.source = p.compound_id AND t.target = p.disease_id)),
pairs AS (SELECT DISTINCT disease_id, compound_id FROM open_paths),
compound_names AS (SELECT DISTINCT id, coalesce(name, '') AS name FROM kg_nodes WHERE id IN (SELECT id FROM kind_c)),
candidate_names AS (
  SELECT DISTINCT p.disease_id, n.name FROM pairs p JOIN compound_names n ON n.id = p.compound_id)"""

ALL_DISEASES = "wanted_diseases AS (SELECT DISTINCT id FROM kg_nodes WHERE kind = 'Disease'),"


def normalized(column: str) -> str:
    """SQL of the canonical id of a raw id column, null when missing or malformed."""
    kind = f"split_part({column}, '::', 1)"
    local = f"split_part({column}, '::', 2)"
    return (
        f"CASE WHEN {column} IS NULL OR {column} = '' OR strpos({column}, '::') = 0 THEN NULL "
        f"ELSE upper(substr({kind}, 1, 1)) || lower(substr({kind}, 2)) || '::' || upper({local}) END"
    )


def shape(column: str) -> str:
    """SQL of the shape status of a raw id column: missing, malformed or null."""
    return (
        f"CASE WHEN {column} IS NULL OR {column} = '' THEN 'missing' "
        f"WHEN strpos({column}, '::') = 0 THEN 'malformed' END"
    )


# Distinct requests with normalised ids and status against the Disease ids.
REQUESTS = f"""
req AS (SELECT DISTINCT request_id, route, disease_id AS raw FROM disease_requests),
checked AS (
  SELECT request_id, route, {normalized('raw')} AS disease_id, {shape('raw')} AS shape FROM req),
validated AS (
  SELECT request_id, route, disease_id,
         coalesce(shape, CASE WHEN disease_id IN (SELECT id FROM kg_nodes WHERE kind = 'Disease')
                              THEN 'ok' ELSE 'not_found' END) AS status
  FROM checked)"""


def profile_json(alias: str = "") -> str:
    """SQL of a profile's JSON document: ``_id``, ``name`` and each non-empty array."""
    p = f"{alias}." if alias else ""
    parts = [f"\'{{\"_id\":\' || to_json({p}id) || \',\"name\":\' || to_json({p}name)"]
    for code in ("CtD", "CpD", "DaG", "DlA"):
        parts.append(f"CASE WHEN len({p}{code}) > 0 THEN \',\"{code}\":\' || to_json({p}{code}) ELSE \'\' END")
    return " || ".join(parts) + " || \'}\'"


def candidates_json(column: str) -> str:
    """SQL of ``{"result": [...]}`` for a list column."""
    return f"\'{{\"result\":\' || to_json({column}) || \'}}\'"
