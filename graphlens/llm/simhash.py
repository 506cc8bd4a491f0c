"""SimHash near-duplicates found through Golay codewords.

A document's fingerprint has one bit for each bit that is set in over half of its
shingle hashes; near copies differ in few bits. To find all fingerprints within
``max_distance`` bits of each other without comparing every pair:

1. The 64 bits are split into segments of 23, 23 and 18 bits. Of at most two differing
   bits, no more than two segments can hold one, so at least one segment is equal.
2. Another segment is decoded with the perfect (23, 12) Golay code, together with its 23
   one-bit neighbours. That yields one or six codeword indices, and two segments that
   differ in up to two bits always share one.
3. The equal segment and a codeword index form a key. Fingerprints that share a key are
   joined and their distance is verified.

Equal fingerprints are merged first. A key that many different fingerprints share (a
large group of near copies) isn't joined pair by pair: its fingerprints are linked
through their one-bit neighbours instead, because two values differ in up to two bits
exactly when such neighbourhoods meet, and at most 65 values meet in one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlens.session import materialize, new_output_dir
from graphlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Different fingerprints that may share a key and still be compared pair by pair.
PAIRED = 64
#: Links for each task while groups are merged; the tasks become fewer as the links do.
LINKS_A_TASK = 500_000

#: Lowest bit and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the Golay code.
GOLAY = 0b110001110101

_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).copy().view(np.uint64).ravel()


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's shingles of lower-cased words, repeats included.

    A text of fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    lanes = _SPREAD[hashes.astype(">u8").view(np.uint8).reshape(-1, 8)]
    lanes = np.concatenate([lanes, np.zeros((-len(lanes) % 255, 8), np.uint64)]).reshape(-1, 255, 8)
    counts = lanes.sum(1).view(np.uint8).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _fingerprints(text: str, shingle_words: int) -> F.Column:
    @F.arrow_udf(T.LongType())
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


@lru_cache(maxsize=1)
def codewords() -> np.ndarray:
    """For each 23-bit value, the index of the only codeword within three bits of it."""
    index = np.arange(4096)
    words = np.zeros(4096, np.int64)
    for bit in range(12):
        words ^= np.where(index >> bit & 1, GOLAY << bit, 0)
    ones = 1 << np.arange(23)
    two = (ones[:, None] ^ ones).ravel()
    errors = np.unique(np.concatenate([[0], ones, two, (two[:, None] ^ ones).ravel()]))
    table = np.zeros(1 << 23, np.int16)
    table[words[:, None] ^ errors] = index[:, None]
    return table


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, as a flat array and the number of keys of each."""
    table, flips = codewords(), np.append(0, 1 << np.arange(23))
    parts = [(prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    keys, fresh = [], []
    for equal, near in ((0, 1), (1, 0), (2, 0)):
        near_by = np.sort(table[parts[near][:, None] ^ flips].astype(np.int64), axis=1)
        keys.append((equal << 35) | (parts[equal][:, None] << 12) | near_by)
        fresh.append(np.diff(near_by, axis=1, prepend=-1) != 0)
    fresh = np.concatenate(fresh, axis=1)
    return np.concatenate(keys, axis=1)[fresh], fresh.sum(1)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _keys(prints: pa.Array) -> pa.Array:
    keys, counts = golay_keys(prints.to_numpy(zero_copy_only=False).view(np.uint64))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(keys))


def _stored(df: DataFrame) -> DataFrame:
    return materialize(df, new_output_dir(df.sparkSession, "simhash"))


def near_links(prints: DataFrame, paired: int = PAIRED) -> DataFrame:
    """Links ``a, b`` between the distinct values of ``fingerprint`` that connect all within two bits.

    Values that share a crowded key are connected through others of their neighbourhood,
    so the number of links stays in proportion to the values.
    """
    keys = prints.select("fingerprint", F.explode(_keys("fingerprint")).alias("key"))
    sizes = _stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    shared = _stored(keys.join(sizes, "key"))
    few = shared.where(F.col("n") <= paired)
    pairs = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(few.select("key", F.col("fingerprint").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE))
        .select("a", "b")
    )
    crowded = shared.where(F.col("n") > paired).select("fingerprint").distinct()
    neighbours = F.expr("concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))")
    met = (
        crowded.select("fingerprint", F.explode(neighbours).alias("near"))
        .groupBy("near").agg(F.sort_array(F.collect_set("fingerprint")).alias("met"))
        .where(F.size("met") > 1)
        .select(F.col("met")[0].alias("a"), F.explode(F.expr("slice(met, 2, 64)")).alias("b"))
    )
    return pairs.union(met).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (``a, b``); connected nodes get equal labels.

    In each round every node moves to the neighbour that comes first in an order drawn anew,
    and links between moved nodes remain. The nodes shrink by a constant factor, so few
    rounds are needed, and a group that became one node drops out.
    """
    edges = _stored(links.union(links.select("b", "a")).where("a <> b").distinct())
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    turn = 0
    while left := edges.count():
        turn += 1
        tasks = left // LINKS_A_TASK + 1
        rank = lambda name: F.struct(F.xxhash64(F.col(name), F.lit(turn)).alias("rank"), F.col(name).alias("node"))
        moved = _stored(
            edges.coalesce(tasks).groupBy("a").agg(F.min(rank("b")).alias("best"))
            .select("a", F.least(F.col("best"), rank("a"))["node"].alias("to"))
        )
        labels = _stored(
            labels.join(moved.withColumnRenamed("a", "label"), "label", "left")
            .select("node", F.coalesce("to", "label").alias("label"))
        )
        edges = _stored(
            edges.coalesce(tasks).join(moved, "a").select(F.col("to").alias("x"), "b")
            .join(moved.select(F.col("a").alias("b"), "to"), "b").select(F.col("x").alias("a"), F.col("to").alias("b"))
            .where("a <> b").distinct()
        )
    return labels


def _groups(prints: DataFrame, key: str) -> DataFrame:
    """For each distinct ``fingerprint``, the smallest ``key`` in its group as ``group``."""
    merged = _stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    labels = connected(near_links(merged.select("fingerprint")))
    labelled = merged.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint"))
    labelled = _stored(labelled)
    firsts = _stored(labelled.groupBy("label").agg(F.min("first").alias("group")))
    return _stored(labelled.join(firsts, "label").select("fingerprint", "group"))


def _checked(max_distance: int) -> None:
    if max_distance != MAX_DISTANCE:
        raise ValueError(f"the codeword keys find fingerprints within {MAX_DISTANCE} bits, not {max_distance}")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id`` (the smallest id reachable over links).

    Null, empty and blank texts share fingerprint zero and are linked like any other.
    Repeated rows stay; a group whose ids are all null has a null component.
    """
    _checked(max_distance)
    prints = _stored(docs.select(F.col(doc_id).alias("doc_id"), _fingerprints(text, shingle_words).alias("fingerprint")))
    return prints.join(_groups(prints, "doc_id"), "fingerprint").select(
        "doc_id", "fingerprint", F.col("group").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Null ids come last, and of repeated rows one stays. Columns are unchanged.
    """
    _checked(max_distance)
    rows = _stored(docs.select(
        F.struct(*docs.columns).alias("doc"), _fingerprints(text, shingle_words).alias("fingerprint"),
        F.monotonically_increasing_id().alias("row"),
    ))
    prints = rows.select("fingerprint", F.struct(
        F.col(f"doc.{doc_id}").isNull().alias("no_id"), F.col(f"doc.{doc_id}").alias("id"), "row").alias("place"))
    surplus = prints.join(_groups(prints, "place"), "fingerprint").where(F.col("place.row") != F.col("group.row"))
    return rows.join(_stored(surplus.select("place.row")), "row", "left_anti").select("doc.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint as hex digits and the smallest id of its near-duplicate group."""
    found = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
