"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch holds the ``k`` smallest distinct hashes of a text's five-word shingles. The
sketch of two texts together follows from their sketches alone, so parts can be merged
in any order, and two sketches estimate how much the texts resemble or contain each
other and how many distinct shingles they have. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphlens.sources.tables import read_table

SHINGLE_WORDS = 5
SIZE = 128
_BLANK = " \t\n\x0b\f\r"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, k: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text: its ``k`` smallest distinct shingle hashes, ascending.

    A text of fewer words is one shingle; null, empty and blank texts have empty sketches.
    """
    def hashes(words: Column) -> Column:
        at = lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(shingle_words)))
        last = F.greatest(F.size(words) - shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), at)

    clean = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_BLANK))
    found = _let(F.split(clean, r"[\x20\x09-\x0D]+"), hashes)
    return F.when(clean == "", F.array().cast("array<bigint>")).otherwise(F.slice(F.sort_array(F.array_distinct(found)), 1, k))


def merged(a: Column, b: Column, k: int = SIZE) -> Column:
    """The sketch of everything that two sketches cover."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Share of shingles that two texts have in common, of all that either has (two empty texts: 1)."""
    both = _let(merged(a, b, k), lambda top: F.size(F.array_intersect(top, F.array_intersect(a, b))) / F.size(top))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both)


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Distinct shingles behind a sketch: exact below ``k``, estimated from the largest hash kept otherwise."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Share of the first text's shingles that the second has too (an empty first text: 1).

    The estimate is rough for a first text much shorter than the second, whose few hashes
    mostly lie beyond the second's sketch.
    """
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(common / distinct_shingles(a, k), F.lit(1.0)))


def merge_by(df: DataFrame, key: str, sketches: str = "sketch", k: int = SIZE) -> DataFrame:
    """One sketch for each ``key`` over all its rows; only the smallest hashes of each task are shuffled."""
    hashes = df.select(key, F.explode(sketches).alias("_hash")).distinct()
    place = F.row_number().over(Window.partitionBy(key).orderBy("_hash"))
    least = hashes.withColumn("_place", place).where(F.col("_place") <= k)
    return least.groupBy(key).agg(F.sort_array(F.collect_list("_hash")).alias(sketches))


def with_next(docs: DataFrame, key: str, following: str = "following") -> DataFrame:
    """``docs`` with the row that follows each, by descending ``key``; the first follows the last.

    ``key`` is a whole number; null keys come last and rows of equal keys are ordered by hash.
    The keys are cut into ranges of about equal row counts, and the top rows of a range are
    copied to the range above, so the rows move once and no task sees them all.
    """
    spark = docs.sparkSession
    whole = F.struct(*docs.columns)
    place = F.coalesce(F.col(f"row.{key}").cast("bigint"), F.lit(-(2**63)))
    rows = docs.select(whole.alias("row")).select("row", place.alias("place"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("place", [k / ranges for k in range(1, ranges)] or [0.5], 20 * ranges)).first()[0]
    if not cuts:
        return docs.withColumn(following, F.lit(None).cast(docs.schema))
    cuts = sorted(set(cuts))
    powers = F.lit([2**k for k in reversed(range(len(cuts).bit_length()))])
    reached = lambda low, step: (low + step <= len(cuts)) & (F.get(F.lit(cuts), low + step - 1) <= F.col("place"))
    part = F.aggregate(powers, F.lit(0), lambda low, step: F.when(reached(low, step), low + step).otherwise(low))
    rows = rows.withColumn("part", part)
    tops = {r["part"]: r["top"] for r in rows.groupBy("part").agg(F.max("place").alias("top")).collect()}
    full = sorted(tops)
    above = dict(zip(full, full[1:] + full[:1], strict=True))
    top = F.lit([tops.get(k, 0) for k in range(full[-1] + 1)])
    target = F.lit([above.get(k, 0) for k in range(full[-1] + 1)])
    copies = F.when(F.get(top, F.col("part")) == F.col("place"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    dealt = rows.withColumn("copy", F.explode(copies)).withColumn(
        "part", F.when(F.col("copy"), F.get(target, F.col("part"))).otherwise(F.col("part")))
    order = Window.partitionBy("part").orderBy("copy", F.desc("place"), F.xxhash64("row"))
    return dealt.withColumn("next", F.lead("row").over(order)).where("not copy").select("row.*", F.col("next").alias(following))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited copy and to the next document.

    The edited copy ends with the start of the next document instead of its own last third.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs, "doc_id").withColumn("n_chars", F.char_length("text").cast("bigint"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("following.text", F.lit(1), cut))
    rows = rows.withColumn("edited", edited).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), sketch(F.col("text")).alias("own"),
        sketch(F.col("edited")).alias("changed"), sketch(F.col("following.text")).alias("next"),
    )
    digits = lambda name: F.array_join(F.transform(name, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", digits("own").alias("fingerprint"), digits("changed").alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"), resemblance(F.col("own"), F.col("next")).alias("near_next"),
    )
