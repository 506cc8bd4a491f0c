"""Verb-typed property graph: relationships among existing nodes.

A relationship is ``(source, relation, target)`` with the verb decoded from the code's
second letter, so ``CuG`` and ``AuG`` share ``upregulates`` and only node kinds tell
them apart. Each relationship carries its source node's name.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.functions.codes import relation_of
from graphlens.model import PROPERTY_GRAPH_CODES
from graphlens.operators.edges import links
from graphlens.operators.hubs import salted_join
from graphlens.operators.nodes import ids_of_kind


class Relationships(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def property_graph(edges: DataFrame, source_names: DataFrame, node_ids: DataFrame,
                   codes: Sequence[str] = PROPERTY_GRAPH_CODES, hubs: DataFrame | None = None) -> Relationships:
    """Distinct relationships whose endpoints both exist.

    ``source_names`` is ``id, name`` (one row per id) and ``node_ids`` every known id.
    Edges with a missing endpoint go to the quarantine with ``missing`` naming the end.
    ``hubs`` (ids carrying many edges) spreads their rows over several tasks.
    """
    ids = node_ids.select("id").distinct()
    typed = links(edges, codes).select("source", "metaedge", "target")
    has_source = ids.select(F.col("id").alias("source"), F.lit(True).alias("has_source"))
    has_target = ids.select(F.col("id").alias("target"), F.lit(True).alias("has_target"))
    checked = salted_join(salted_join(typed, has_source, "source", "left", hubs), has_target, "target", "left", hubs)
    missing = (
        F.when(F.col("has_source").isNull() & F.col("has_target").isNull(), "both")
        .when(F.col("has_source").isNull(), "source")
        .when(F.col("has_target").isNull(), "target")
    )
    checked = checked.withColumn("missing", missing)
    quarantine = checked.where(F.col("missing").isNotNull()).select("source", "metaedge", "target", "missing")
    kept = checked.where(F.col("missing").isNull()).select(
        "source", relation_of(F.col("metaedge")).alias("relation"), "target"
    ).distinct()
    named = salted_join(kept, source_names.select(F.col("id").alias("source"), "name"), "source", "left", hubs)
    rows = named.select(
        "source", "relation", "target", F.coalesce(F.col("name"), F.lit("")).alias("name")
    )
    return Relationships(rows, quarantine)


def match_hop(relationships: DataFrame, nodes: DataFrame, relation: str = "upregulates",
              source_kind: str = "Compound", target_kind: str = "Gene") -> DataFrame:
    """Distinct ``(source, target)`` of one verb whose ends have rows of the given kinds."""
    return (
        relationships.where(F.col("relation") == relation)
        .select("source", "target")
        .distinct()
        .join(ids_of_kind(nodes, source_kind).withColumnRenamed("id", "source"), "source", "left_semi")
        .join(ids_of_kind(nodes, target_kind).withColumnRenamed("id", "target"), "target", "left_semi")
        .select("source", "target")
    )


def property_graph_nodes(nodes: DataFrame) -> DataFrame:
    """One node per distinct ``(kind, id, name)``; a null name reads as empty."""
    return nodes.select("kind", "id", F.coalesce(F.col("name"), F.lit("")).alias("name")).distinct()
