"""Streaming edge ingest: append each new distinct edge once, with its first arrival.

Edge changes arrive in delivery order (``batch_id``, then ``update_id``). A streaming
aggregation keyed on the edge keeps, in Spark's state store, its earliest change and
the first and last micro-batch that carried it (``current_timestamp()`` is the
micro-batch's fixed trigger time, also on replay). In update mode only edges touched
by the micro-batch are emitted, and an edge is appended only in the micro-batch where
it first appeared, so a re-sent edge is never appended twice. Rows with a null target
go to a quarantine by a second, stateless stream with Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphlens.streaming.common import (
    EDGE_UPDATE_SCHEMA,
    StreamPaths,
    epoch_writer,
    read_deliveries,
    run_to_end,
    state_partitions,
    trigger_options,
)

EDGE_TABLE_SCHEMA = "source STRING, metaedge STRING, target STRING, first_update_id BIGINT, first_batch BIGINT"


def first_arrivals(changes: DataFrame) -> DataFrame:
    """Per edge: earliest change in arrival order and the micro-batches that carried it."""
    return (
        changes.where(F.col("target").isNotNull())
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("source", "metaedge", "target")
        .agg(
            F.min(F.struct("batch_id", "update_id")).alias("first"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )


def _append_new(table: str):
    write = epoch_writer(table)

    def append(batch: DataFrame, epoch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen")).select(
            "source", "metaedge", "target",
            F.col("first.update_id").alias("first_update_id"), F.col("first.batch_id").alias("first_batch"),
        )
        write(new, epoch_id)

    return append


def start_edge_ingest(spark: SparkSession, paths: StreamPaths, files_per_trigger: int | None = None,
                      available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Starts the ingest and quarantine streams; resumes from ``paths.checkpoint`` if it exists."""
    changes = read_deliveries(spark, paths.source, EDGE_UPDATE_SCHEMA, files_per_trigger)
    trigger = trigger_options(available_now, processing_time)
    ingest = (
        first_arrivals(changes)
        .writeStream.outputMode("update")
        .foreachBatch(_append_new(paths.table))
        .option("checkpointLocation", f"{paths.checkpoint}/edges")
        .trigger(**trigger)
        .start()
    )
    quarantine = (
        changes.where(F.col("target").isNull())
        .writeStream.format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", f"{paths.checkpoint}/quarantine")
        .trigger(**trigger)
        .start()
    )
    return [ingest, quarantine]


def ingest_edges(spark: SparkSession, paths: StreamPaths, files_per_trigger: int | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Runs the ingest over everything delivered so far and returns the edge table."""
    with state_partitions(spark, partitions):
        queries = start_edge_ingest(spark, paths, files_per_trigger)
    run_to_end(queries)
    return read_edge_table(spark, paths.table)


def read_edge_table(spark: SparkSession, table: str) -> DataFrame:
    """The appended edges; each edge is stored once, in the epoch that first saw it."""
    return spark.read.schema(EDGE_TABLE_SCHEMA).parquet(table).select(
        "source", "metaedge", "target", "first_update_id", "first_batch"
    )
