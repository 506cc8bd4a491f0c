"""Load a delivery of raw files into the existing graph and account for every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens import session
from graphlens.sources import lines as parse
from graphlens.sources.tables import read_edges, read_lines, read_nodes

FIELDS = ("f1", "f2", "f3")


def _rows(table: DataFrame, sort: str) -> DataFrame:
    """A graph table's distinct rows as ``sort, f1, f2, f3``; nulls read as empty."""
    return table.select(F.lit(sort).alias("sort"), *(F.coalesce(c, F.lit("")).alias(f) for c, f in zip(table.columns, FIELDS))).distinct()


def delivered_lines(lines: DataFrame) -> DataFrame:
    """Lines of node and edge files with their ``sort`` and first three fields; ``f3`` is null if one is missing."""
    base = F.element_at(F.split("file", "/"), -1)
    fields = parse.tokenize(parse.files_matching(lines, "nodes-", "edges-"), parse.TAB)
    whole = F.size("f") >= 3
    return fields.select(
        "file", "line_no", "line", F.when(base.startswith("nodes-"), "nodes").otherwise("edges").alias("sort"),
        *(F.when(whole, F.get("f", k)).alias(name) for k, name in enumerate(FIELDS)),
    )


def judge_delivery(delivered: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each distinct row of the delivery and file: ``lines`` that hold it, whether it comes ``first`` there and is ``known``.

    A row's first line lies in the first file that holds it, so only counts per file are
    joined, never single lines, and a line repeated a million times is one row.
    """
    counted = delivered.where("f3 IS NOT NULL").groupBy("sort", *FIELDS, "file").agg(F.count(F.lit(1)).alias("lines"))
    firsts = counted.groupBy("sort", *FIELDS).agg(F.min("file").alias("first_file"))
    known = _rows(nodes, "nodes").unionByName(_rows(edges, "edges")).withColumn("known", F.lit(True))
    marked = firsts.join(known, ["sort", *FIELDS], "left")
    return counted.join(marked, ["sort", *FIELDS]).select(
        "sort", *FIELDS, "file", "lines", (F.col("file") == F.col("first_file")).alias("first"), F.coalesce("known", F.lit(False)).alias("known")
    )


def load_lines(lines: DataFrame, nodes: DataFrame, edges: DataFrame, out_dir: str) -> DataFrame:
    """Stores ``nodes`` and ``edges`` with what the delivery adds, and the malformed lines; counts each file's lines."""
    delivered = delivered_lines(lines)
    judged = session.materialize(judge_delivery(delivered, nodes, edges), f"{out_dir}/delivered")
    malformed = session.materialize(delivered.where("f3 IS NULL").select("file", "line_no", "line"), f"{out_dir}/quarantine")
    added = judged.where("first AND NOT known")
    for sort, table in (("nodes", nodes), ("edges", edges)):
        new = added.where(F.col("sort") == sort).select(*(F.col(f).alias(c) for f, c in zip(FIELDS, table.columns)))
        table.unionByName(new).write.mode("overwrite").parquet(f"{out_dir}/{sort}")
    files = parse.files_matching(lines, "nodes-", "edges-").select("file").distinct()
    rows = judged.groupBy("file").agg(
        F.sum("lines").alias("rows"), F.count_if(F.col("first") & F.col("known")).alias("known"), F.count_if(F.col("first") & ~F.col("known")).alias("added")
    )
    bad = malformed.groupBy("file").agg(F.count(F.lit(1)).alias("malformed"))
    number = lambda name: F.coalesce(name, F.lit(0))
    return files.join(rows, "file", "left").join(bad, "file", "left").select(
        "file", (number("rows") + number("malformed")).alias("lines"), number("malformed").alias("malformed"),
        (number("rows") - number("known") - number("added")).alias("repeated"), number("known").alias("known"), number("added").alias("added"),
    )


def load_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the delivered lines into the graph as a new snapshot; one row per file says what became of its lines."""
    out_dir = out_dir or session.new_output_dir(spark, "loaded_delivery")
    counts = load_lines(read_lines(spark, data_dir), read_nodes(spark, data_dir), read_edges(spark, data_dir), out_dir)
    return session.materialize(counts, f"{out_dir}/files")


LOADED_FILES_SQL = r"""
WITH body AS (
  SELECT file, line_no, CASE WHEN file LIKE 'nodes-%' THEN 'nodes' ELSE 'edges' END AS sort,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM kg_lines WHERE regexp_matches(file, '^(nodes|edges)-.*\.tsv$') AND line_no <> 1 AND regexp_replace(line, '\r$', '') <> ''),
numbered AS (
  SELECT *, len(f) < 3 AS short,
         row_number() OVER (PARTITION BY sort, len(f) < 3, f[1], f[2], f[3] ORDER BY file, line_no) AS nth FROM body),
known AS (
  SELECT DISTINCT 'nodes' AS sort, coalesce(id, '') AS a, coalesce(name, '') AS b, coalesce(kind, '') AS c FROM kg_nodes
  UNION ALL SELECT DISTINCT 'edges', coalesce(source, ''), coalesce(metaedge, ''), coalesce(target, '') FROM kg_edges),
judged AS (
  SELECT n.file, CASE WHEN short THEN 'malformed' WHEN nth > 1 THEN 'repeated' WHEN k.sort IS NOT NULL THEN 'known' ELSE 'added' END AS fate
  FROM numbered n LEFT JOIN known k ON k.sort = n.sort AND k.a = f[1] AND k.b = f[2] AND k.c = f[3])
SELECT l.file, count(fate) AS lines, count(*) FILTER (WHERE fate = 'malformed') AS malformed,
       count(*) FILTER (WHERE fate = 'repeated') AS repeated, count(*) FILTER (WHERE fate = 'known') AS known,
       count(*) FILTER (WHERE fate = 'added') AS added
FROM (SELECT DISTINCT file FROM kg_lines WHERE regexp_matches(file, '^(nodes|edges)-.*\.tsv$')) l LEFT JOIN judged j ON j.file = l.file
GROUP BY l.file"""
