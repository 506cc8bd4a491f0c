"""Degrees, degree distributions and top-k rankings.

Counting distinct neighbours is a two-level aggregate: first on ``(node, neighbour)``,
whose hash spreads a hub's rows over every partition, then on ``node`` with a
map-side partial count, so a node holding a large share of the edges never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.model import DRUG_LINK_CODES, GENE_LINK_CODES
from graphlens.operators.edges import filter_edges, links


def top_k(df: DataFrame, by: str, k: int | None = 5, ties: Sequence[str | Column] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``ties`` ascending.

    ``k=None`` returns every row in that order. With a limit the plan is a
    ``TakeOrderedAndProject``: each partition keeps its own top k, never a full sort.
    """
    ordered = df.orderBy(F.desc(by), *[F.col(t) if isinstance(t, str) else t for t in ties])
    return ordered if k is None else ordered.limit(k)


def degree(edges: DataFrame, metaedges: Sequence[str], direction: str = "out") -> DataFrame:
    """Distinct neighbours per node over the given types: ``node, degree``."""
    node, other = ("source", "target") if direction == "out" else ("target", "source")
    return (
        filter_edges(edges, metaedges)
        .where(F.col("target").isNotNull())
        .select(F.col(node).alias("node"), F.col(other).alias("neighbor"))
        .distinct()
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def node_degrees(edges: DataFrame) -> DataFrame:
    """Distinct neighbours of every node per edge type, for both directions."""
    triples = links(edges)
    out = triples.groupBy(F.col("source").alias("node"), "metaedge").agg(
        F.lit("out").alias("direction"), F.count(F.lit(1)).alias("degree")
    )
    inward = triples.groupBy(F.col("target").alias("node"), "metaedge").agg(
        F.lit("in").alias("direction"), F.count(F.lit(1)).alias("degree")
    )
    return out.unionByName(inward)


def degree_histogram(degrees: DataFrame, by: Sequence[str] = ("metaedge", "direction")) -> DataFrame:
    """Number of nodes per degree value; no zero bucket exists."""
    return degrees.groupBy(*by, "degree").agg(F.count(F.lit(1)).alias("nodes"))


def compound_gene_histogram(edges: DataFrame, metaedges: Sequence[str] = GENE_LINK_CODES) -> DataFrame:
    """How many sources have 1, 2, ... n distinct targets over the given types."""
    return (
        degree(edges, metaedges)
        .groupBy(F.col("degree").alias("genes"))
        .agg(F.count(F.lit(1)).alias("compounds"))
    )


def association_counts(
    edges: DataFrame,
    gene_codes: Sequence[str] = GENE_LINK_CODES,
    drug_codes: Sequence[str] = DRUG_LINK_CODES,
) -> DataFrame:
    """Distinct genes and diseases of every source having a link of either family.

    One scan: the pair ``(source, target)`` is reduced once, carrying a flag per
    family, then counted per source. A missing family counts 0.
    """
    is_gene = F.col("metaedge").isin(list(gene_codes))
    is_drug = F.col("metaedge").isin(list(drug_codes))
    pairs = (
        filter_edges(edges, list(gene_codes) + list(drug_codes))
        .where(F.col("target").isNotNull())
        .groupBy("source", "target")
        .agg(F.bool_or(is_gene).alias("g"), F.bool_or(is_drug).alias("d"))
    )
    return pairs.groupBy(F.col("source").alias("compound")).agg(
        F.count_if("g").alias("genes"), F.count_if("d").alias("diseases")
    )


def disease_drug_counts(edges: DataFrame, drug_codes: Sequence[str] = DRUG_LINK_CODES) -> DataFrame:
    """Distinct drugs per target id: ``disease, drugs``."""
    return degree(edges, drug_codes, "in").select(
        F.col("node").alias("disease"), F.col("degree").alias("drugs")
    )


def disease_drug_histogram(edges: DataFrame, k: int | None = 5) -> DataFrame:
    """How many diseases have each number of distinct drugs; the k most common counts."""
    hist = (
        disease_drug_counts(edges)
        .groupBy(F.col("drugs").alias("drug_count"))
        .agg(F.count(F.lit(1)).alias("disease_count"))
    )
    return top_k(hist, "disease_count", k, ["drug_count"])


def compound_association_counts(edges: DataFrame, k: int | None = 5) -> DataFrame:
    """The k compounds with the most distinct genes, with their distinct diseases."""
    return top_k(association_counts(edges), "genes", k, ["compound"])


def gene_counts(edges: DataFrame, metaedges: Sequence[str] = GENE_LINK_CODES) -> DataFrame:
    """Distinct genes per compound: ``compound, genes``."""
    return degree(edges, metaedges).select(
        F.col("node").alias("compound"), F.col("degree").alias("genes")
    )


def outer_join_counts(left: DataFrame, right: DataFrame, on: str = "compound") -> DataFrame:
    """Full outer join of two count tables; a key missing on one side counts 0 there."""
    joined = left.join(right, on, "full")
    counts = [c for c in joined.columns if c != on]
    return joined.fillna(0, subset=counts)
