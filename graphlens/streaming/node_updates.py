"""Streaming node table: keep each node's current name and kind, the last change winning.

A streaming aggregation keyed on the id keeps the change latest in arrival order
(``batch_id``, then ``update_id``; ``changed_at`` never orders). In update mode each
micro-batch emits the ids it touched with their current row, which are upserted into
the node table as that micro-batch's epoch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphlens.streaming.common import (
    NODE_UPDATE_SCHEMA,
    StreamPaths,
    epoch_writer,
    read_deliveries,
    run_to_end,
    state_partitions,
    trigger_options,
)

NODE_TABLE_SCHEMA = "id STRING, name STRING, kind STRING, changed_at TIMESTAMP, update_id BIGINT, batch_id BIGINT"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per id, the change last in arrival order."""
    last = F.max_by(
        F.struct("name", "kind", "changed_at", "update_id", "batch_id"), F.struct("batch_id", "update_id")
    )
    return changes.groupBy("id").agg(last.alias("n")).select(
        "id", "n.name", "n.kind", "n.changed_at", "n.update_id", "n.batch_id"
    )


def start_node_updates(spark: SparkSession, paths: StreamPaths, files_per_trigger: int | None = None,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    changes = read_deliveries(spark, paths.source, NODE_UPDATE_SCHEMA, files_per_trigger)
    return (
        latest_changes(changes)
        .writeStream.outputMode("update")
        .foreachBatch(epoch_writer(paths.table))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**trigger_options(available_now, processing_time))
        .start()
    )


def read_node_table(spark: SparkSession, table: str) -> DataFrame:
    """Current nodes: per id, the upsert latest in arrival order."""
    rows = spark.read.schema(NODE_TABLE_SCHEMA).parquet(table)
    return latest_changes(rows).select("id", "name", "kind", "changed_at", "update_id")


def apply_node_updates(spark: SparkSession, paths: StreamPaths, files_per_trigger: int | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Runs the stream over everything delivered so far and returns the current node table."""
    with state_partitions(spark, partitions):
        query = start_node_updates(spark, paths, files_per_trigger)
    run_to_end([query])
    return read_node_table(spark, paths.table)
