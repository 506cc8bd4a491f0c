"""Laying the edge table out for pruning: one folder per edge type.

Every job selects edge types with a filter on ``metaedge``. Stored as
``kg_edges.parquet/metaedge=<code>/``, that filter becomes a partition filter and a job
reads only the folders of its types instead of the whole table. Rows inside a type are
clustered by source, so lookups by source skip row groups. The readers of
:mod:`graphlens.sources.tables` read either layout unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphlens.sources.sinks import restored
from graphlens.sources.tables import read_edges, table_path

STORED_EDGE_SCHEMA = "source STRING, target STRING, metaedge STRING"


def store_edges_by_type(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes ``<out_dir>/kg_edges.parquet`` partitioned by edge type; returns the stored edges."""
    path = table_path(out_dir, "kg_edges")
    (
        read_edges(spark, data_dir)
        .repartition("metaedge", "source")
        .sortWithinPartitions("metaedge", "source")
        .write.mode("overwrite")
        .partitionBy("metaedge")
        .parquet(path)
    )
    return spark.read.schema(STORED_EDGE_SCHEMA).parquet(path).select("source", restored("metaedge"), "target")
