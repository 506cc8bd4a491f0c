"""Token counts of documents in flat token files that have no index.

Such a file is a plain row of fixed-width token ids in which one id ends each document.
Tasks read separate blocks of a file and find that id with one vectorised comparison. A
document may begin blocks before it ends, so a prefix scan over the blocks' summaries
carries on the number of documents and the last end seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphlens.session import materialize, new_output_dir

BLOCK_BYTES = 8 << 20


def list_blocks(spark: SparkSession, path: str, width: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, tokens, block, first, count`` of every block of the files below ``path``."""
    each = max(block_bytes // width, 1)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens"))
    blocks = files.where("tokens > 0").select(
        "file", "tokens", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("tokens") - 1) / each))).alias("block"))
    first = F.col("block") * each
    return blocks.select("*", first.alias("first"), F.least(F.lit(each), F.col("tokens") - first).alias("count"))


def find_ends(tokens: np.ndarray, end_id: int, first: int, total: int) -> np.ndarray:
    """Places of ``end_id`` in a block that begins at ``first``; an open last document ends at ``total``."""
    ends = np.flatnonzero(tokens == end_id) + first
    if first + len(tokens) == total and tokens[-1] != end_id:
        ends = np.append(ends, total)
    return ends


def _scan(width: int, end_id: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "/", row["file"]))
                with store.open_input_file(name) as file:
                    data = file.read_at(row["count"] * width, row["first"] * width)
                ends = find_ends(np.frombuffer(data, f"<u{width}"), end_id, row["first"], row["tokens"])
                yield pa.record_batch(
                    [pa.array([row[n]]) for n in ("file", "tokens", "block")] + [pa.array([ends], pa.list_(pa.int64()))],
                    ["file", "tokens", "block", "ends"])

    return scan


def count_tokens(spark: SparkSession, path: str, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``file, document, first_token, n_tokens, closed``.

    ``document`` counts from 0 within the file, and ``n_tokens`` leaves out the end id. Two
    end ids in a row enclose an empty document. Tokens after the last end id are a document
    that isn't ``closed``. Empty files have no documents; a partial id at a file's end is ignored.
    """
    blocks = list_blocks(spark, path, width, block_bytes)
    dealt = blocks.repartition(4 * spark.sparkContext.defaultParallelism, "file", "block")
    found = materialize(
        dealt.mapInArrow(_scan(width, end_id), "file string, tokens bigint, block bigint, ends array<bigint>"),
        new_output_dir(spark, "token_files"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select("file", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last"))
    documents = found.join(scanned, ["file", "block"]).select("file", "tokens", "documents", "last", "ends", F.posexplode("ends").alias("k", "end"))
    first = F.when(F.col("k") == 0, F.col("last")).otherwise(F.get("ends", F.col("k") - 1)) + 1
    return documents.select(
        "file", (F.col("documents") + F.col("k")).alias("document"), first.alias("first_token"),
        (F.col("end") - first).alias("n_tokens"), (F.col("end") < F.col("tokens")).alias("closed"))
