"""Mix sources to target weights by systematic sampling.

Every document of a source is due the same expected number of copies. Laid end to end
in order of size, these shares form a line; with one random offset per source, a
document is emitted once for each whole number that its share crosses. The mix then
differs from its target by no more than about the source's largest document. Of
``OFFSETS`` random offsets, each source takes the one that comes nearest, which matters
where few long documents hold most words. A rerun emits the same copies.

The order is global: rows are range-partitioned and sorted once, numbered within
their partition, and the partitions' row counts are summed up, so a source that holds
most rows is spread over many tasks. Only sizes and keys are sorted, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphlens.session import materialize, new_output_dir
from graphlens.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
OFFSETS = 16


def _stored(df: DataFrame) -> DataFrame:
    return materialize(df, new_output_dir(df.sparkSession, "mixing"))


def number_rows(df: DataFrame, *order: F.Column, name: str = "position") -> DataFrame:
    """Stored copy of ``df`` with each row's place (from 0) in the global ``order``."""
    placed = _stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .select(F.struct(*df.columns).alias("row"), F.monotonically_increasing_id().alias("place"))
    )
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = F.broadcast(sizes.select("part", F.coalesce(before, F.lit(0)).alias("start")))
    within = F.col("place") - F.shiftleft("part", 33)
    return placed.withColumn("part", part).join(starts, "part").select("row.*", (F.col("start") + within).alias(name))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (one row per ``source`` with its ``source_size``) with a ``target`` for each source.

    The targets add up to ``share`` times all sizes. Sources in code-point order (null last)
    take ``weights`` in turn. A target stops at ``most`` times its source's size, and the
    excess goes to the others by weight.
    """
    ranked = number_rows(sizes, F.col("source").asc_nulls_last(), name="place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int") + 1)
    ranked = _stored(ranked.withColumn("weight", weight.cast("double")).drop("place"))
    cap = most * F.col("source_size")
    total, per_weight, free = None, 0.0, None
    while True:
        full = cap <= per_weight * F.col("weight")
        now = ranked.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(full, cap)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("free")
        ).first()
        total = share * (now["all"] or 0)
        if not now["free"] or now["free"] == free:
            break
        free = now["free"]
        per_weight = (total - (now["full"] or 0)) / free
    return ranked.withColumn("target", F.least(cap, per_weight * F.col("weight")).cast("double"))


def with_copies(docs: DataFrame, source: str, size: str, key: str, seed: int = 0, copies: str = "copies", **targets) -> DataFrame:
    """``docs`` with ``copies`` (how often the mix takes the row), ``source_size`` and ``target``.

    Rows of equal size are ordered by a hash of ``key``. A null source is a source of its own,
    a source without words has target zero and gives no copies.
    Columns already called like a new one are replaced.
    """
    rows = docs.drop(copies, "source_size", "target")
    shuffled = F.xxhash64(key, F.lit(seed))
    ranked = number_rows(rows, F.col(source).asc_nulls_last(), F.col(size), shuffled, name="_place")
    sources = ranked.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"), F.min("_place").alias("_first"))
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = source_targets(_stored(sources), **targets).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_size"), F.col("target").alias("_target"), "_first", due.alias("_due")
    )
    joined = ranked.join(planned, ranked[source].eqNullSafe(planned["_source"]))
    place = F.col("_place") - F.col("_first")

    def crossed(offset: Column) -> Column:
        return F.floor(offset + F.col("_due") * (place + 1)) - F.floor(offset + F.col("_due") * place)

    offsets = [F.pmod(F.xxhash64("_source", F.lit(seed), F.lit(k)), F.lit(1_000_000)) / 1_000_000 for k in range(OFFSETS)]
    missed = [F.struct(F.abs(F.sum(F.col(size) * crossed(offset)) - F.first("_target")), F.first(offset).alias("offset")) for offset in offsets]
    nearest = _stored(joined.groupBy("_source").agg(F.least(*missed)["offset"].alias("_offset")))
    nearest = nearest.withColumnRenamed("_source", "_name")
    chosen = joined.join(nearest, joined["_source"].eqNullSafe(nearest["_name"]))
    return chosen.select(*rows.columns, crossed(F.col("_offset")).alias(copies), F.col("_size").alias("source_size"), F.col("_target").alias("target"))


def word_count(text: str = "text") -> F.Column:
    """Words between white space in a whole text; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it; columns are unchanged."""
    rows = _stored(docs.select(
        F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("key"), F.col(source).alias("source"),
        word_count(text).alias("size"), F.monotonically_increasing_id().alias("at"),
    ))
    taken = with_copies(rows.drop("row"), "source", "size", "key", **options).where("copies > 0").select("at", "copies")
    copied = rows.select("at", "row").join(taken.hint("shuffle_hash"), "at")
    return copied.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    mixed = with_copies(docs, "source", "size", "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
