"""The three ranking questions, from the edge table or from raw graph files.

1. Compounds with the most distinct genes, with their distinct diseases.
2. How many diseases have n distinct drugs; the most common n.
3. Names of the compounds with the most distinct genes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphlens import session
from graphlens.functions.text import first_word
from graphlens.operators import degrees
from graphlens.operators.nodes import attach_names, latest_nodes
from graphlens.plans import sql_parts as sql
from graphlens.sources import lines as parse
from graphlens.sources.tables import read_edges, read_nodes
from graphlens.sources.text_files import read_text_lines


def compound_association_counts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top k compounds by distinct genes, with distinct diseases; ties by id."""
    return degrees.compound_association_counts(read_edges(spark, data_dir), k)


def disease_drug_histogram(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k drug counts held by the most diseases; ties by drug count."""
    return degrees.disease_drug_histogram(read_edges(spark, data_dir), k)


def named_gene_ranking(gene_counts: DataFrame, labels: DataFrame, keep_unknown: bool, k: int | None = 5) -> DataFrame:
    """Join labels before ranking so a dropped id never shortens the top k.

    ``labels`` is ``id, label``. Dropping unknown ids joins every label row of an id;
    keeping them expects one label row per id and names an unknown id ``""``.
    """
    named = attach_names(gene_counts, labels.withColumnRenamed("label", "name"), "compound",
                         "default" if keep_unknown else "drop")
    return degrees.top_k(named.select("compound", "name", "genes"), "genes", k, ["compound", "name"])


def top_compound_names(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Names of the k compounds with most genes; ids without a node row drop out, namesakes stay."""
    labels = read_nodes(spark, data_dir).select("id", first_word(F.col("name")).alias("label"))
    ranked = named_gene_ranking(degrees.gene_counts(read_edges(spark, data_dir)), labels, False, k)
    return ranked.select("name", "genes")


def top_compound_names_keep_unknown(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """As :func:`top_compound_names`, but every compound stays, named by its last node row or ``""``."""
    current = latest_nodes(read_nodes(spark, data_dir, with_position=True))
    labels = current.select("id", first_word(F.col("name")).alias("label"))
    ranked = named_gene_ranking(degrees.gene_counts(read_edges(spark, data_dir)), labels, True, k)
    return ranked.select("name", "genes")


def _ranked(df: DataFrame, question: int, order: Sequence, label, n1, n2) -> DataFrame:
    """Numbers the (at most k) rows of one answer; the window runs over those few rows only."""
    window = Window.orderBy(*order)
    return df.select(
        F.lit(question).cast("int").alias("question"),
        F.row_number().over(window).cast("int").alias("rank"),
        label.cast("string").alias("label"),
        n1.cast("bigint").alias("n1"),
        n2.cast("bigint").alias("n2"),
    )


def rankings_from_lines(node_lines: DataFrame, edge_lines: DataFrame, out_dir: str,
                        keep_unknown: bool = False, k: int = 5) -> DataFrame:
    """The whole rankings job over raw node and edge lines.

    Lines are split on runs of white space, blank lines skipped, and headers left in
    (they match no code). Edge lines with fewer than 3 tokens and node lines with
    fewer than 2 are quarantined with file and line number. Edge tokens 1-3 are
    source, code and target; node token 1 is the id and token 2 its label. Parsed
    lines are stored once, then each answer is written as its own table.
    """
    edges_tagged = parse.tag_edge_lines(edge_lines, parse.WHITESPACE, skip_header=False)
    edges, edge_bad = parse.store_tagged(edges_tagged, f"{out_dir}/parsed_edges", ("source", "metaedge", "target"))
    nodes_tagged = parse.tokenize(node_lines, parse.WHITESPACE, skip_header=False).select(
        "file", "line_no", "line", F.get("f", 0).alias("id"), F.get("f", 1).alias("label"),
        F.when(F.size("f") >= 2, F.lit(parse.OK)).otherwise(F.lit(parse.TOO_FEW)).alias("status"),
    )
    nodes, node_bad = parse.store_tagged(nodes_tagged, f"{out_dir}/parsed_nodes", ("id", "label"))
    edge_bad.unionByName(node_bad).write.mode("overwrite").parquet(f"{out_dir}/quarantine")

    if keep_unknown:
        last = F.max_by(F.col("label"), F.struct("file", "line_no"))
        labels = nodes.groupBy("id").agg(last.alias("label"))
    else:
        labels = nodes.select("id", "label")

    most_genes = degrees.compound_association_counts(edges, k)
    drug_counts = degrees.disease_drug_histogram(edges, k)
    named = named_gene_ranking(degrees.gene_counts(edges), labels, keep_unknown, k)
    answers = {
        "question1": _ranked(most_genes, 1, [F.desc("genes"), "compound"], F.col("compound"), F.col("genes"),
                             F.col("diseases")),
        "question2": _ranked(drug_counts, 2, [F.desc("disease_count"), "drug_count"], F.col("drug_count"),
                             F.col("disease_count"), F.lit(None)),
        "question3": _ranked(named, 3, [F.desc("genes"), "compound", "name"], F.col("name"), F.col("genes"),
                             F.lit(None)),
    }
    stored = []
    for name, answer in answers.items():
        stored.append(session.materialize(answer, f"{out_dir}/{name}"))
    result = stored[0]
    for part in stored[1:]:
        result = result.unionByName(part)
    return result


def rankings_from_files(spark: SparkSession, node_paths: Sequence[str], edge_paths: Sequence[str],
                        out_dir: str | None = None, keep_unknown: bool = False, k: int = 5) -> DataFrame:
    """Reads node and edge text files and runs :func:`rankings_from_lines`."""
    out_dir = out_dir or session.new_output_dir(spark, "rankings")
    return rankings_from_lines(read_text_lines(spark, node_paths), read_text_lines(spark, edge_paths),
                               out_dir, keep_unknown, k)


# Plain-SQL restatements of the same results over the tables (see sql_parts).
COMPOUND_ASSOCIATION_TOP5_SQL = """
WITH e AS (SELECT DISTINCT source, metaedge, target FROM kg_edges
           WHERE target IS NOT NULL AND metaedge IN ('CbG', 'CuG', 'CdG', 'CtD', 'CpD'))
SELECT source AS compound,
       count(DISTINCT target) FILTER (WHERE metaedge IN ('CbG', 'CuG', 'CdG')) AS genes,
       count(DISTINCT target) FILTER (WHERE metaedge IN ('CtD', 'CpD')) AS diseases
FROM e GROUP BY source ORDER BY genes DESC, compound LIMIT 5"""

DISEASE_DRUG_HISTOGRAM_TOP5_SQL = """
WITH d AS (SELECT target, count(DISTINCT source) AS drugs FROM kg_edges
           WHERE metaedge IN ('CtD', 'CpD') AND target IS NOT NULL GROUP BY target)
SELECT drugs AS drug_count, count(*) AS disease_count FROM d GROUP BY drugs
ORDER BY disease_count DESC, drug_count LIMIT 5"""

_GENE_COUNTS = """
genes AS (SELECT source, count(DISTINCT target) AS genes FROM kg_edges
          WHERE metaedge IN ('CbG', 'CuG', 'CdG') AND target IS NOT NULL GROUP BY source)"""

_FIRST_WORD = r"coalesce(regexp_extract({0}, '^[\s\v\x1c-\x1f\x85\pZ]*([^\s\v\x1c-\x1f\x85\pZ]+)', 1), '')"

TOP_COMPOUND_NAMES_SQL = f"""
WITH {_GENE_COUNTS},
labelled AS (SELECT g.source, {_FIRST_WORD.format('n.name')} AS name, g.genes
             FROM genes g JOIN kg_nodes n ON n.id = g.source)
SELECT name, genes FROM labelled ORDER BY genes DESC, source, name LIMIT 5"""

TOP_COMPOUND_NAMES_KEEP_UNKNOWN_SQL = f"""
WITH {sql.NODE_ROWS}, {_GENE_COUNTS},
labelled AS (SELECT g.source, {_FIRST_WORD.format('l.name')} AS name, g.genes
             FROM genes g LEFT JOIN latest l ON l.id = g.source)
SELECT name, genes FROM labelled ORDER BY genes DESC, source, name LIMIT 5"""

_TOKENS = r"regexp_extract_all({0}, '[^\s\v\x1c-\x1f\x85\pZ]+')"


def _rankings_from_lines_sql(keep_unknown: bool) -> str:
    if keep_unknown:
        labels = """labels AS (
  SELECT id, label FROM (SELECT id, label, row_number() OVER (PARTITION BY id ORDER BY file DESC, line_no DESC) AS rn
                         FROM node_lines) WHERE rn = 1)"""
        join = "LEFT JOIN"
    else:
        labels = "labels AS (SELECT id, label FROM node_lines)"
        join = "JOIN"
    return f"""
WITH tokens AS (
  SELECT file, line_no, {_TOKENS.format("regexp_replace(line, '\\r$', '')")} AS f FROM kg_lines
  WHERE regexp_replace(line, '\\r$', '') <> ''),
edge_rows AS (SELECT f[1] AS source, f[2] AS metaedge, f[3] AS target FROM tokens
              WHERE file LIKE 'edges-%.tsv' AND len(f) >= 3),
node_lines AS (SELECT file, line_no, f[1] AS id, f[2] AS label FROM tokens
               WHERE file LIKE 'nodes-%.tsv' AND len(f) >= 2),
{labels},
e AS (SELECT DISTINCT source, metaedge, target FROM edge_rows
      WHERE metaedge IN ('CbG', 'CuG', 'CdG', 'CtD', 'CpD')),
most_genes AS (SELECT source AS compound,
         count(DISTINCT target) FILTER (WHERE metaedge IN ('CbG', 'CuG', 'CdG')) AS genes,
         count(DISTINCT target) FILTER (WHERE metaedge IN ('CtD', 'CpD')) AS diseases
       FROM e GROUP BY source),
d AS (SELECT target, count(DISTINCT source) AS drugs FROM e WHERE metaedge IN ('CtD', 'CpD') GROUP BY target),
drug_counts AS (SELECT drugs AS drug_count, count(*) AS disease_count FROM d GROUP BY drugs),
g AS (SELECT source, count(DISTINCT target) AS genes FROM e WHERE metaedge IN ('CbG', 'CuG', 'CdG') GROUP BY source),
named AS (SELECT g.source, coalesce(l.label, '') AS label, g.genes FROM g {join} labels l ON l.id = g.source),
r1 AS (SELECT 1 AS question, row_number() OVER (ORDER BY genes DESC, compound) AS rank,
              compound AS label, genes AS n1, diseases AS n2 FROM most_genes),
r2 AS (SELECT 2, row_number() OVER (ORDER BY disease_count DESC, drug_count),
              CAST(drug_count AS VARCHAR), disease_count, NULL FROM drug_counts),
r3 AS (SELECT 3, row_number() OVER (ORDER BY genes DESC, source, label), label, genes, NULL FROM named)
SELECT CAST(question AS INTEGER) AS question, CAST(rank AS INTEGER) AS rank, label,
       CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2
FROM (SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3) WHERE rank <= 5"""


RANKINGS_FROM_LINES_SQL = _rankings_from_lines_sql(False)
RANKINGS_FROM_LINES_KEEP_UNKNOWN_SQL = _rankings_from_lines_sql(True)
