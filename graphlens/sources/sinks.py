"""Writing stored graph tables and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORED_NODE_SCHEMA = "id STRING, name STRING, kind STRING"


def restored(column: str) -> F.Column:
    """A text partition column as written: Spark reads the folder of an empty value back as null."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def write_nodes_by_kind(nodes: DataFrame, path: str) -> DataFrame:
    """Stores ``id, name, kind`` with one folder per kind value and returns the stored rows.

    Any kind is accepted, spaces included; a second write to the same path replaces
    the first. Reading back uses a fixed schema, so a kind that looks like a number
    stays a string.
    """
    nodes.select("id", "name", "kind").write.mode("overwrite").partitionBy("kind").parquet(path)
    return read_nodes_by_kind(nodes.sparkSession, path)


def read_nodes_by_kind(spark, path: str, kinds=None) -> DataFrame:
    """Reads a store written by :func:`write_nodes_by_kind`; ``kinds`` prunes folders."""
    stored = spark.read.schema(STORED_NODE_SCHEMA).parquet(path)
    if kinds is not None:
        stored = stored.where(restored("kind").isin(list(kinds)))
    return stored.select("id", "name", restored("kind"))


def write_json_lines(df: DataFrame, document: str, path: str) -> None:
    """Writes one JSON document per line, as text, from the string column ``document``."""
    df.select(F.col(document).alias("value")).write.mode("overwrite").text(path)
