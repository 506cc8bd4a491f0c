"""Where jobs put what they write.

Outputs and lineage cuts go to a shared folder: ``spark.graphlens.output.dir`` when
set, otherwise a ``graphlens`` folder under the session's checkpoint directory
(``spark.checkpoint.dir``). Neither is ever a machine-local temporary folder chosen
here; a job fails rather than guess one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.graphlens.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names for job outputs."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        raise RuntimeError(
            f"no output folder: set {OUTPUT_CONF} or spark.checkpoint.dir to a shared path"
        )
    return checkpoint.rstrip("/") + "/graphlens"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Reading the written table back cuts the lineage, so later stages and repeated
    actions start from the stored files instead of recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
