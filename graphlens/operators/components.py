"""Connected components of an undirected graph of links, however long its chains are.

Each round points every node at the smallest node it knows: first its larger neighbours, then
its smaller ones. The number of rounds grows with the logarithm of a chain's length. The
smallest neighbour comes from an aggregate that combines before the shuffle, so a node with
millions of links is no single task. Every round is stored, so a lost executor costs one round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _larger_neighbours(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of them (``a`` is larger than ``b``)."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id, component`` for every id with a link in ``links`` (``a``, ``b``): the smallest id that it reaches.

    ``store`` writes a table and reads it back. Links of an id to itself and null ids are ignored.
    """
    linked = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = store(linked), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, current = state, store(_smaller_neighbours(_larger_neighbours(current)))
    roots = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
