"""Benchmark decontamination with suffix arrays of the training texts.

Each task builds suffix arrays over the words of its documents, one per piece of a few
megabytes, and binary-searches every benchmark suffix in them. A found suffix marks the
words it covers, so a document knows where and how much it repeats of which item. Two
facts keep the arrays small without losing a match: a suffix holding a word that no
item has within its first words can match nothing, and all comparisons end after
``window`` words, since longer matches are unions of overlapping windows.

The benchmark is the stated query set. It is sent to the tasks in blocks of at most
``block_chars`` characters; a larger benchmark takes several passes whose finds add up.
Documents are never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.llm import texts as tx
from graphlens.session import materialize, new_output_dir
from graphlens.sources.tables import read_table

WINDOW = 13
BLOCK_CHARS = 4_000_000
FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,n_words:bigint>>>"
_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64())]))),
])


class Benchmark(NamedTuple):
    """Distinct windows of the items as sortable keys, with the items that hold each."""

    words: np.ndarray
    first: np.ndarray
    last: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    owner_bounds: np.ndarray
    items: list
    window: int


def _keys(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int, fill: int) -> np.ndarray:
    """The next ``lengths`` word codes from each start, padded with ``fill``, as byte strings that sort alike."""
    steps = np.arange(width)
    at = np.minimum(starts[:, None] + steps, max(len(codes) - 1, 0))
    return np.where(steps < lengths[:, None], codes[at], fill).astype(">u4").view(f"S{4 * width}").ravel()


def index_benchmark(items: list, texts: list, window: int = WINDOW) -> Benchmark:
    """Windows of ``window`` words of each item; an item of fewer words is one window."""
    data, offsets = tx.flat(pa.array([t or "" for t in texts], pa.large_string()))
    words = tx.split(tx.LOWER[data], offsets, tx.ALNUM)
    vocabulary, codes = np.unique(words.hashes, return_inverse=True)
    codes = codes + 1
    sizes = np.diff(words.bounds)
    each = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
    owner = np.repeat(np.arange(len(items)), each)
    starts = np.repeat(words.bounds[:-1] - np.cumsum(each) + each, each) + np.arange(each.sum())
    lengths = np.minimum(sizes[owner], window)
    _, at, which = np.unique(_keys(codes, starts, lengths, window, 0), return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([which, owner], 1), axis=0) if len(at) else np.zeros((0, 2), int)
    kept, lengths = starts[at], lengths[at]
    return Benchmark(
        vocabulary, _keys(codes, kept, lengths, window, 0), _keys(codes, kept, lengths, window, 2**32 - 1), lengths,
        pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(at) + 1)), items, window,
    )


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def search(texts: pa.Array, benchmark: Benchmark, earlier: list | None = None) -> list[dict]:
    """For each text: words, words inside any benchmark window, the items found, and the covered spans.

    ``earlier`` holds what former passes over other parts of the benchmark found.
    """
    data, offsets = tx.flat(texts)
    words = tx.split(tx.LOWER[data], offsets, tx.ALNUM)
    count, bounds = len(words.starts), words.bounds
    out = [{"n_words": int(n), "n_hit": 0, "items": [], "spans": []} for n in np.diff(bounds)]
    marks = np.zeros(count + 1, np.int64)
    items: dict[int, set] = {}
    for k, old in enumerate(earlier or []):
        for span in old["spans"]:
            marks[bounds[k] + span["start"]] += 1
            marks[bounds[k] + span["start"] + span["n_words"]] -= 1
        if old["items"]:
            items[k] = set(old["items"])

    if count and len(benchmark.words):
        codes = np.minimum(np.searchsorted(benchmark.words, words.hashes), len(benchmark.words) - 1)
        known = benchmark.words[codes] == words.hashes
        codes = np.where(known, codes + 1, 0)
        stops = np.where(known, count, np.arange(count))
        stops = np.append(stops, count)
        stops[bounds[bounds < count]] = bounds[bounds < count]
        reach = np.minimum.accumulate(stops[:0:-1])[::-1] - np.arange(count)
        suffixes = np.flatnonzero(known & (reach >= benchmark.lengths.min()))
        keys = _keys(codes, suffixes, np.minimum(reach[suffixes], benchmark.window), benchmark.window, 0)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        low, high = np.searchsorted(keys, benchmark.first, "left"), np.searchsorted(keys, benchmark.last, "right")
        hit = np.flatnonzero(high > low)
        if len(hit):
            at, window = suffixes[_ranges(low[hit], (high - low)[hit])], np.repeat(hit, (high - low)[hit])
            marks += np.bincount(at, minlength=count + 1) - np.bincount(at + benchmark.lengths[window], minlength=count + 1)
            pairs = np.unique(np.stack([np.searchsorted(bounds, at, "right") - 1, window], 1), axis=0)
            owned = np.diff(benchmark.owner_bounds)[pairs[:, 1]]
            found = np.stack([np.repeat(pairs[:, 0], owned), benchmark.owners[_ranges(benchmark.owner_bounds[pairs[:, 1]], owned)]], 1)
            for k, item in np.unique(found, axis=0).tolist():
                items.setdefault(k, set()).add(benchmark.items[item])

    for k, found in items.items():
        out[k]["items"] = sorted(x for x in found if x is not None)
    covered = np.cumsum(marks[:-1]) > 0
    if covered.any():
        edge = np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))
        cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < count)]
        cuts = np.unique(cuts[covered[cuts] & covered[cuts - 1]])
        starts = np.sort(np.append(np.flatnonzero(edge == 1), cuts))
        ends = np.sort(np.append(np.flatnonzero(edge == -1), cuts))
        owners = np.searchsorted(bounds, starts, "right") - 1
        for k, a, b in zip(owners.tolist(), starts.tolist(), ends.tolist(), strict=True):
            out[k]["spans"].append({"start": a - int(bounds[k]), "n_words": b - a})
            out[k]["n_hit"] += b - a
    return out


def _searcher(shared):
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([x for piece in tx.pieces(texts) for x in search(piece, shared.value)], _FOUND)

    return find


def _next_searcher(shared):
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out, done = [], 0
        for piece in tx.pieces(texts):
            out += search(piece, shared.value, earlier.slice(done, len(piece)).to_pylist())
            done += len(piece)
        return pa.array(out, _FOUND)

    return find


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text", found: str = "found", window: int = WINDOW,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a column ``found``: ``n_words, n_hit, items, spans`` of each whole text.

    All columns of ``docs`` stay; one already called ``found`` is replaced. Null and empty
    texts have no words and no finds. Items without words are never found, and items with a
    null id mark words but are not listed. Repeated rows are judged one by one.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow()
        shared = spark.sparkContext.broadcast(index_benchmark(rows["item"].to_pylist(), rows["text"].to_pylist(), window))
        if k == 0:
            docs = docs.withColumn(found, _searcher(shared)(F.col(text)))
        else:
            docs = materialize(docs, new_output_dir(spark, "decontamination"))
            docs = docs.withColumn(found, _next_searcher(shared)(F.col(text), F.col(found)))
    return docs


def contaminated(found: str = "found") -> F.Column:
    """Whether at least one word, and at least a twentieth of all, lies in benchmark passages."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that repeat benchmark passages; columns and other rows stay."""
    kept = find_benchmark(docs, benchmark, found="_benchmark_found", **options)
    return kept.where(~contaminated("_benchmark_found")).select(*docs.columns)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether it should go."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), contaminated().alias("contaminated"),
        "found.spans",
    )
