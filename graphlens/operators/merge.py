"""Incremental loads: merging node and edge changes into stored snapshots.

Every merge returns a new snapshot and is idempotent: merging the same changes again,
or in other batch splits, gives the same rows. Arrival order of changes is
``batch_id`` then ``update_id``; the time a change was made never orders anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.functions.codes import relation_of
from graphlens.model import PROPERTY_GRAPH_CODES
from graphlens.operators.edges import links


def merge_nodes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct ``(kind, id, name)`` over both; a rename adds a node beside the old one."""
    def keyed(df: DataFrame) -> DataFrame:
        return df.select("kind", "id", F.coalesce(F.col("name"), F.lit("")).alias("name"))

    return keyed(existing).unionByName(keyed(incoming)).distinct()


def current_nodes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Current ``id, name, kind, batch_id`` after applying changes in arrival order.

    ``base`` carries ``pos`` (table order) and loses to any change; ``updates`` carry
    ``batch_id`` and ``update_id``. An id never changed keeps its last base row and a
    null ``batch_id``.
    """
    order_type = "struct<tier:int,batch:bigint,update:bigint,file:string,row:bigint>"
    base_rows = base.select(
        "id", "name", "kind", F.lit(None).cast("bigint").alias("batch_id"),
        F.struct(F.lit(0).alias("tier"), F.lit(0).cast("bigint").alias("batch"), F.lit(0).cast("bigint").alias("update"),
                 F.col("pos.file").alias("file"), F.col("pos.row").alias("row")).cast(order_type).alias("ord"),
    )
    change_rows = updates.select(
        "id", "name", "kind", "batch_id",
        F.struct(F.lit(1).alias("tier"), F.col("batch_id").alias("batch"), F.col("update_id").alias("update"),
                 F.lit("").alias("file"), F.lit(0).cast("bigint").alias("row")).cast(order_type).alias("ord"),
    )
    last = F.max_by(F.struct("name", "kind", "batch_id"), F.col("ord"))
    return (
        base_rows.unionByName(change_rows)
        .groupBy("id")
        .agg(last.alias("n"))
        .select("id", "n.name", "n.kind", "n.batch_id")
    )


def current_edges(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct non-null-target triples with the first batch bringing each (0 for the base)."""
    base_rows = base.select("source", "metaedge", "target", F.lit(0).cast("bigint").alias("batch_id"))
    change_rows = updates.select("source", "metaedge", "target", "batch_id")
    return (
        base_rows.unionByName(change_rows)
        .where(F.col("target").isNotNull())
        .groupBy("source", "metaedge", "target")
        .agg(F.min("batch_id").alias("first_batch"))
    )


def incoming_relationships(updates: DataFrame, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Relationship rows of edge changes whose both ends are current nodes, and the rest.

    Returns ``(rows, quarantine)``; rows carry the source's current name (null read as empty).
    """
    typed = links(updates, PROPERTY_GRAPH_CODES)
    ids = current.select("id", F.coalesce(F.col("name"), F.lit("")).alias("name"))
    checked = typed.join(
        ids.select(F.col("id").alias("source"), F.col("name").alias("source_name")), "source", "left"
    ).join(ids.select(F.col("id").alias("target"), F.lit(True).alias("has_target")), "target", "left")
    ok = F.col("source_name").isNotNull() & F.col("has_target").isNotNull()
    rows = checked.where(ok).select(
        "source", relation_of(F.col("metaedge")).alias("relation"), "target", F.col("source_name").alias("name")
    ).distinct()
    quarantine = checked.where(~ok).select("source", "metaedge", "target")
    return rows, quarantine


def upsert_relationships(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert keyed on ``(source, relation, target)``; an incoming row's name overwrites."""
    key = ["source", "relation", "target"]
    kept = existing.join(incoming.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(incoming.select(*key, "name"))
