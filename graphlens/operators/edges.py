"""Edge-table operators: type filters, de-duplication, re-keying and verbs.

Edge codes always compare exactly, and rows with a null target are not edges for
any operator that builds on pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.functions.codes import relation_of
from graphlens.model import GENE_LINK_CODES, PROFILE_INCOMING, PROFILE_OUTGOING


def filter_edges(edges: DataFrame, metaedges: Sequence[str]) -> DataFrame:
    """Rows whose metaedge is one of ``metaedges`` (exact, case-sensitive); repeats kept."""
    return edges.where(F.col("metaedge").isin(list(metaedges)))


def links(edges: DataFrame, metaedges: Sequence[str] | None = None) -> DataFrame:
    """Distinct ``(source, metaedge, target)`` triples with a non-null target."""
    kept = edges if metaedges is None else filter_edges(edges, metaedges)
    return kept.where(F.col("target").isNotNull()).select("source", "metaedge", "target").distinct()


def project_pairs(edges: DataFrame, direction: str = "out") -> DataFrame:
    """``(node, neighbor)``: keyed by the source for ``out``, by the target for ``in``."""
    if direction == "out":
        return edges.select(F.col("source").alias("node"), F.col("target").alias("neighbor"))
    if direction == "in":
        return edges.select(F.col("target").alias("node"), F.col("source").alias("neighbor"))
    raise ValueError("direction is 'out' or 'in'")


def distinct_pairs(edges: DataFrame, metaedges: Sequence[str] = GENE_LINK_CODES) -> DataFrame:
    """Distinct ``(source, target)`` over the given types, the type dropped first."""
    return (
        filter_edges(edges, metaedges)
        .where(F.col("target").isNotNull())
        .select("source", "target")
        .distinct()
    )


def orient_edges(
    edges: DataFrame,
    incoming: Sequence[str] = PROFILE_INCOMING,
    outgoing: Sequence[str] = PROFILE_OUTGOING,
) -> DataFrame:
    """Re-key mixed-direction edges on one entity.

    For ``incoming`` codes the entity is the target and the neighbour the source; for
    ``outgoing`` codes the reverse. One row per distinct ``(entity, metaedge, neighbour)``.
    """
    inbound = F.col("metaedge").isin(list(incoming))
    return (
        filter_edges(edges, list(incoming) + list(outgoing))
        .where(F.col("target").isNotNull())
        .select(
            F.when(inbound, F.col("target")).otherwise(F.col("source")).alias("entity"),
            "metaedge",
            F.when(inbound, F.col("source")).otherwise(F.col("target")).alias("neighbour"),
        )
        .distinct()
    )


def decode_relations(edges: DataFrame) -> DataFrame:
    """Adds ``relation``, the verb named by the code's second character."""
    return edges.withColumn("relation", relation_of(F.col("metaedge")))


def edges_with_endpoints(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Edges whose source and target both appear in ``node_ids`` (column ``id``)."""
    ids = node_ids.select("id").distinct()
    return (
        edges.join(ids.withColumnRenamed("id", "source"), "source", "left_semi")
        .join(ids.withColumnRenamed("id", "target"), "target", "left_semi")
    )


def union_distinct(*branches: DataFrame) -> DataFrame:
    """Union by column name without duplicates."""
    out = branches[0]
    for branch in branches[1:]:
        out = out.unionByName(branch)
    return out.distinct()
