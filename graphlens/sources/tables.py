"""Readers for the graph's Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part files).
Where "the last row wins", the row position is taken from the Parquet scan itself
(``_metadata.file_path`` then ``_metadata.row_index``), so table order survives any
partitioning and needs no extra column in the data.

Edge rows compress to a few bytes each, so a file split of Spark's default size would
hand tens of millions of them to one task, whose aggregates then hold gigabytes. Edge
tables are therefore read in splits of at most ``spark.graphlens.edge.split`` bytes.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
EDGE_SPLIT_CONF = "spark.graphlens.edge.split"
DEFAULT_EDGE_SPLIT = "8m"


def _bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([bkmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def limit_splits(spark: SparkSession) -> None:
    """Lowers the session's split size to that of edge tables; a smaller one stays.

    Spark sizes splits when a query runs, so the setting has to outlast the reader.
    """
    most = spark.conf.get(EDGE_SPLIT_CONF, DEFAULT_EDGE_SPLIT)
    if _bytes(spark.conf.get(SPLIT_CONF)) > _bytes(most):
        spark.conf.set(SPLIT_CONF, most)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def row_position() -> F.Column:
    """Sortable position of a row in its Parquet table: file path, then row index."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def read_nodes(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    """``kg_nodes``: id, name, kind [, pos]."""
    nodes = read_table(spark, data_dir, "kg_nodes")
    if with_position:
        return nodes.select("id", "name", "kind", row_position().alias("pos"))
    return nodes.select("id", "name", "kind")


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``kg_edges``: source, metaedge, target."""
    limit_splits(spark)
    return read_table(spark, data_dir, "kg_edges").select("source", "metaedge", "target")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``kg_lines``: the raw text of delivered node and edge files, one row per line."""
    return read_table(spark, data_dir, "kg_lines").select("file", "line_no", "line")


def read_node_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "node_updates")


def read_edge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_splits(spark)
    return read_table(spark, data_dir, "edge_updates")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "disease_requests")
