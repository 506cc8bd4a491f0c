"""Reading raw tab-separated graph files with their line numbers.

Spark's text source gives lines but no line numbers. A file larger than a split is
read by several tasks, so a line's number is the number of lines in the file's
earlier splits plus its place inside its own split. Both come from one small
aggregate per split (one row per file block), never from one task reading a whole
file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of text files as ``file, line_no, line``.

    Lines end at ``\\n`` only, so a trailing carriage return stays in ``line``;
    ``file`` is the file's full path and ``line_no`` counts from 1.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = (
        spark.read.option("lineSep", "\n")
        .text(list(paths))
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
        )
    )
    # Rows of one split are contiguous in one partition, so their ids are consecutive.
    splits = raw.groupBy("file", "block").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.select(
        "file",
        "block",
        "first_seq",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
    )
    return raw.join(splits, ["file", "block"]).select(
        "file",
        (F.col("lines_before") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line",
    )
