"""Joins that stay balanced when one node carries a large share of the edges.

Edge rows are often joined to per-node attributes (names, kinds, existence) on one
endpoint. A hub node then sends all its edge rows to the one task that owns its key.
:func:`hub_ids` finds the ids that occur on at least ``min_rows`` edge endpoints (a
map-side partially aggregated count) and keeps the ``MOST_HUBS`` largest, so their list
can be broadcast whatever the number of edges; an id beyond them holds too small a share
of all rows to unbalance a join. :func:`salted_join` spreads a hub's rows
over ``salts`` tasks by a hash of the row and copies the hub's single attribute row
to each of them; all other ids join as usual. The salt is a hash, not a random
number, so a retried task puts every row where the first attempt did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HUB_ROWS_CONF = "spark.graphlens.hub.rows"
DEFAULT_HUB_ROWS = 2_000_000
SALTS = 64
MOST_HUBS = 10_000
BUSY_ROWS = 10_000


def hub_rows(spark: SparkSession) -> int:
    """Endpoint rows that make an id a hub (session setting ``spark.graphlens.hub.rows``)."""
    return int(spark.conf.get(HUB_ROWS_CONF, str(DEFAULT_HUB_ROWS)))


def _largest(counted: DataFrame, min_rows: int) -> DataFrame:
    """Of ``id, rows``, the ids with at least ``min_rows`` rows, up to ``MOST_HUBS`` of them."""
    return counted.where(F.col("rows") >= min_rows).orderBy(F.desc("rows"), "id").limit(MOST_HUBS).select("id")


def hub_ids(edges: DataFrame, min_rows: int | None = None, codes: Sequence[str] | None = None) -> DataFrame:
    """Ids on at least ``min_rows`` edge endpoints: ``id``; ``codes`` limits the search to the edge types in use."""
    if codes is not None:
        edges = edges.where(F.col("metaedge").isin(list(codes)))
    min_rows = min_rows or hub_rows(edges.sparkSession)
    ends = edges.select(F.explode(F.array("source", "target")).alias("id")).where(F.col("id").isNotNull())
    return _largest(ends.groupBy("id").agg(F.count(F.lit(1)).alias("rows")), min_rows)


def hot_keys(rows: DataFrame, key: str, min_rows: int | None = None) -> DataFrame:
    """Values of ``key`` on at least ``min_rows`` rows, as column ``id`` (the ``MOST_HUBS`` largest)."""
    rows = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    return _largest(rows, min_rows or hub_rows(rows.sparkSession))


def busy_keys(rows: DataFrame, key: str) -> DataFrame:
    """:func:`hot_keys` for a join that gives each row a long list: far fewer rows fill a task then."""
    return hot_keys(rows, key, min(hub_rows(rows.sparkSession), BUSY_ROWS))


def salted_join(rows: DataFrame, table: DataFrame, key: str, how: str = "inner",
                hubs: DataFrame | None = None, salts: int = SALTS) -> DataFrame:
    """``rows.join(table, key, how)`` with hub keys spread over ``salts`` tasks.

    ``table`` must hold at most one row per key (a per-node attribute table), so the
    copies made for hubs number at most ``salts`` times the hub count. ``how`` is one
    of ``inner``, ``left``, ``left_semi`` or ``left_anti``: the joins whose output rows
    come from ``rows``.
    """
    if hubs is None:
        return rows.join(table, key, how)
    flags = F.broadcast(hubs.select(F.col("id").alias(key), F.lit(True).alias("_hub")).distinct())
    payload = [c for c in rows.columns if c != key] or [key]
    spread = rows.join(flags, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hub"), F.pmod(F.xxhash64(*payload), F.lit(salts))).otherwise(F.lit(0)),
    ).drop("_hub")
    copies = table.join(flags, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hub"), F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint")))
                  .otherwise(F.array(F.lit(0).cast("bigint")))),
    ).drop("_hub")
    return spread.join(copies, [key, "_salt"], how).drop("_salt")
