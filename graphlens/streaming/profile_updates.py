"""Streaming disease profiles: fold edge changes into stored profiles by set union.

Changes are re-keyed on the disease and named by a static node-name table
(stream-static joins). Spark's state store keeps, per disease, the set of names each
profile array gained; every micro-batch emits the diseases it touched, and their
whole profile (stored base arrays united with everything gained so far) is upserted
as the micro-batch's epoch folder. The result does not depend on batch sizes or on
where the job was stopped. Changes whose neighbour has no node row are quarantined
by a second, stateless stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphlens.model import PROFILE_CODES, PROFILE_INCOMING
from graphlens.operators.profiles import empty_array, neighbor_sets
from graphlens.streaming.common import (
    EDGE_UPDATE_SCHEMA,
    StreamPaths,
    read_deliveries,
    read_written,
    run_to_end,
    state_partitions,
    trigger_options,
)

PROFILE_TABLE_SCHEMA = "id STRING, name STRING, CtD ARRAY<STRING>, CpD ARRAY<STRING>, DaG ARRAY<STRING>, DlA ARRAY<STRING>"


def oriented_changes(changes: DataFrame) -> DataFrame:
    """Profile edge changes as ``disease, metaedge, neighbour``."""
    inbound = F.col("metaedge").isin(list(PROFILE_INCOMING))
    return changes.where(F.col("metaedge").isin(list(PROFILE_CODES)) & F.col("target").isNotNull()).select(
        F.when(inbound, F.col("target")).otherwise(F.col("source")).alias("disease"),
        "metaedge",
        F.when(inbound, F.col("source")).otherwise(F.col("target")).alias("neighbour"),
        "update_id",
        "batch_id",
    )


def _upsert_profiles(base: DataFrame, table: str):
    def upsert(gained: DataFrame, epoch_id: int) -> None:
        renamed = gained.select(F.col("disease").alias("id"), *[F.col(c).alias(f"gained_{c}") for c in PROFILE_CODES])
        joined = base.join(renamed, "id")
        merged = [
            F.array_sort(F.array_union(F.col(c), F.coalesce(F.col(f"gained_{c}"), empty_array()))).alias(c)
            for c in PROFILE_CODES
        ]
        rows = joined.select("id", "name", *merged)
        rows.write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")

    return upsert


def start_profile_updates(spark: SparkSession, paths: StreamPaths, base_profiles: DataFrame,
                          names: DataFrame, files_per_trigger: int | None = None,
                          available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Starts the fold and quarantine streams.

    ``base_profiles`` is a stored profile table and ``names`` a stored ``id, name``
    table; both are read as static sides of the stream.
    """
    changes = oriented_changes(read_deliveries(spark, paths.source, EDGE_UPDATE_SCHEMA, files_per_trigger))
    named = changes.join(names.select(F.col("id").alias("neighbour"), "name"), "neighbour")
    entries = named.join(base_profiles.select(F.col("id").alias("disease")), "disease", "left_semi")
    trigger = trigger_options(available_now, processing_time)
    fold = (
        neighbor_sets(entries)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert_profiles(base_profiles, paths.table))
        .option("checkpointLocation", f"{paths.checkpoint}/profiles")
        .trigger(**trigger)
        .start()
    )
    unnamed = changes.join(names.select(F.col("id").alias("neighbour")), "neighbour", "left_anti")
    quarantine = (
        unnamed.writeStream.format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", f"{paths.checkpoint}/quarantine")
        .trigger(**trigger)
        .start()
    )
    return [fold, quarantine]


def read_profile_table(spark: SparkSession, base_profiles: DataFrame, table: str) -> DataFrame:
    """Current profiles: the latest upsert of each profile, else its base row."""
    upserts = read_written(spark, PROFILE_TABLE_SCHEMA + ", epoch BIGINT", table)
    if upserts is None:
        return base_profiles
    latest = upserts.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in ("name",) + PROFILE_CODES]), F.col("epoch")).alias("p")
    ).select("id", *[F.col(f"p.{c}").alias(c) for c in ("name",) + PROFILE_CODES])
    untouched = base_profiles.join(latest.select("id"), "id", "left_anti")
    return untouched.unionByName(latest)


def fold_profile_updates(spark: SparkSession, paths: StreamPaths, base_profiles: DataFrame, names: DataFrame,
                         files_per_trigger: int | None = None, partitions: int | None = None) -> DataFrame:
    """Runs the fold over everything delivered so far and returns the current profiles."""
    with state_partitions(spark, partitions):
        queries = start_profile_updates(spark, paths, base_profiles, names, files_per_trigger)
    run_to_end(queries)
    return read_profile_table(spark, base_profiles, paths.table)
