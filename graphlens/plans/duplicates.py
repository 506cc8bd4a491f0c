"""Compounds that are listed under several ids: find them and rewrite the graph to one id each."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens import session
from graphlens.operators.components import components
from graphlens.operators.hubs import hub_ids, salted_join
from graphlens.sources.tables import read_edges, read_nodes


def comparable_name(name: str) -> F.Column:
    """A name in lower case with single inner spaces; null if nothing is left."""
    spaced = F.regexp_replace(F.lower(name), r"(?U)\s+", " ")
    return F.nullif(F.trim(spaced), F.lit(""))


def canonical_ids(nodes: DataFrame, store, kind: str = "Compound") -> DataFrame:
    """``id, canonical_id, group_size`` for every id of ``kind``; ids that share a name are one.

    Each id is linked to the smallest id of each of its names, not to all others, so a very
    common name gives one link per id.
    """
    named = nodes.where(F.col("kind") == kind).select("id", comparable_name("name").alias("name")).distinct()
    least = named.where("name IS NOT NULL").groupBy("name").agg(F.min("id").alias("b"))
    links = named.join(least, "name").select(F.col("id").alias("a"), "b")
    groups = store(components(links, store))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    found = groups.join(sizes, "component")
    return named.select("id").distinct().join(found, "id", "left").select(
        "id", F.coalesce("component", "id").alias("canonical_id"), F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size")
    )


def rewrite_edges(edges: DataFrame, canonical: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """The distinct edges with both ends replaced by their canonical ids."""
    changed = canonical.where("id <> canonical_id")
    rewritten = edges.select("source", "metaedge", "target").distinct()
    for end in ("source", "target"):
        names = changed.select(F.col("id").alias(end), F.col("canonical_id").alias("_new"))
        rewritten = salted_join(rewritten, names, end, "left", hubs).withColumn(end, F.coalesce("_new", end)).drop("_new")
    return rewritten.select("source", "metaedge", "target").distinct()


def merge_duplicate_compounds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores each compound's canonical id and the rewritten edges; returns the ids."""
    out_dir = out_dir or session.new_output_dir(spark, "merged_compounds")
    rounds = count()
    found = canonical_ids(read_nodes(spark, data_dir), lambda df: session.materialize(df, f"{out_dir}/rounds/{next(rounds)}"))
    found = session.materialize(found, f"{out_dir}/compounds")
    edges = read_edges(spark, data_dir)
    rewrite_edges(edges, found, hub_ids(edges)).write.mode("overwrite").parquet(f"{out_dir}/edges")
    return found.withColumnRenamed("id", "compound_id")
