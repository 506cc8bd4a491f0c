"""Language-model scores from a probabilistic suffix tree.

The tree predicts a text's next byte from the bytes before it. It keeps contexts of
different lengths: a longer one only where it is frequent enough and where its
next-byte distribution diverges from that of the context one byte shorter. Distributions
are smoothed with those of the shorter contexts. Scoring always uses the longest kept
context that ends at the present place.

Texts are read as lower-cased words with single spaces and one end mark. Spark counts
byte sequences and words over the whole training corpus; both tables grow with it. The
tree has two kinds of contexts:

* Short ones of up to ``DEPTH`` bytes, which may span words. Those that make up at least
  ``LEAST_SHARE`` of all places become an automaton that every task holds.
* Long ones that reach back to the start of the present word, however long and rare it
  is. Along a word their chances multiply to the word's share of all words, so the word
  counts stand for them. Counts of rare words are looked up by a join, so this part is
  never cut and grows with the corpus.

A word's chance mixes what both kinds say; a word never seen is spelled by the first.

Beside the model's score stands a baseline from single word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.llm import texts as tx
from graphlens.session import materialize, new_output_dir
from graphlens.sources.tables import read_table

DEPTH = 6
LEAST_SHARE = 2e-6
#: Least gain in log likelihood over all occurrences, for each next byte seen, for a context to stay.
LEAST_GAIN = 1.0
#: Weight of the shorter context's distribution for each next byte seen.
SMOOTHING = 2.0
#: Words with at least this share of all training words are looked up in each task.
FREQUENT = 1 / 50_000

END, SPACE = 10, 32
#: Weight of the contexts that reach back to a word's start, against those of up to ``DEPTH`` bytes.
WHOLE_WORDS = 0.1
LANES = 4096
#: Contexts whose distributions are worked out at once.
ROWS = 8192


def stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, tx.Words]:
    """All texts as one row of bytes, where each begins in it, and their words.

    A text takes ``DEPTH`` end marks as its past, then its words, then one end mark.
    """
    data, offsets = tx.flat(texts)
    data = tx.LOWER[data]
    words = tx.split(data, offsets, tx.SOLID)
    count, length = np.diff(words.bounds), words.ends - words.starts
    size = np.add.reduceat(np.append(length + 1, 0), np.minimum(words.bounds[:-1], len(length))) * (count > 0) + (count == 0)
    begins = np.append(0, np.cumsum(size + DEPTH))
    out = np.full(begins[-1], END, np.uint8)
    before = np.append(0, np.cumsum(length + 1))
    owner = np.repeat(np.arange(len(count)), count)
    to = begins[owner] + DEPTH + before[:-1] - before[words.bounds[owner]]
    at = np.flatnonzero(tx.SOLID[data])
    out[at + np.repeat(to - words.starts, length)] = data[at]
    last = np.zeros(len(length), bool)
    last[words.bounds[1:][count > 0] - 1] = True
    out[(to + length)[~last]] = SPACE
    return out, begins, words


def _scored(begins: np.ndarray) -> np.ndarray:
    """Which places of a stream are part of a text, not of its past."""
    past = (begins[:-1, None] + np.arange(DEPTH)).ravel()
    flags = np.ones(begins[-1], bool)
    flags[past] = False
    return flags


def _merge(parts: list) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys)
    keys, counts = keys[order], np.concatenate([c for _, c in parts])[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)


def _sequences(texts: pa.Array) -> tuple[np.ndarray, tx.Words]:
    """For every place of the texts, the byte there and the ``DEPTH`` before it as one number."""
    data, begins, words = stream(texts)
    keys = np.zeros(max(len(data) - DEPTH, 0), np.uint64)
    for k in range(DEPTH + 1):
        keys = (keys << np.uint64(8)) | data[k : k + len(keys)]
    return keys[_scored(begins)[DEPTH:]], words


def _count(batches: Iterator[pa.RecordBatch], waiting: int = 2_000_000, held: int = 3_000_000) -> Iterator[pa.RecordBatch]:
    """Counts of byte sequences (kind 0), words (1) and texts (2) in a partition.

    New counts are merged once there are ``waiting`` of them, and handed on once ``held`` different ones remain.
    """
    parts: dict = {0: [], 1: [], 2: []}

    def emit() -> Iterator[pa.RecordBatch]:
        for kind, own in parts.items():
            if own:
                keys, counts = _merge(own)
                own.clear()
                yield pa.record_batch([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)], ["kind", "key", "n"])

    for batch in batches:
        for piece in tx.pieces(batch.column(0)):
            keys, words = _sequences(piece)
            parts[0].append(_tally(keys))
            parts[1].append(_tally(words.hashes))
            parts[2].append((np.zeros(1, np.uint64), np.array([len(piece)])))
            if sum(len(keys) for own in parts.values() for keys, _ in own[1:]) > waiting:
                for own in parts.values():
                    own[:] = [_merge(own)]
                if sum(len(own[0][0]) for own in parts.values()) > held:
                    yield from emit()
    yield from emit()


def count_corpus(docs: DataFrame, text: str = "text") -> DataFrame:
    """Stored counts over all texts: ``kind, key, n`` for byte sequences (0), words by hash (1) and texts (2)."""
    counted = docs.select(F.col(text)).mapInArrow(_count, "kind int, key bigint, n bigint")
    return materialize(counted.groupBy("kind", "key").agg(F.sum("n").alias("n")), new_output_dir(docs.sparkSession, "suffix_tree"))


class Automaton(NamedTuple):
    """``move`` and ``cost`` by state and symbol: the next state and the log10 chance of the symbol."""

    symbols: np.ndarray
    move: np.ndarray
    cost: np.ndarray


class Tree:
    """``past, next, n`` rows of the frequent contexts of each length, and the automaton that each task builds from them."""

    def __init__(self, levels: list, least_gain: float) -> None:
        self.levels, self.least_gain = levels, least_gain

    @cached_property
    def automaton(self) -> Automaton:
        return build(self.levels, self.least_gain)


def learn(counts: DataFrame, least_share: float = LEAST_SHARE, least_gain: float = LEAST_GAIN) -> Tree:
    """The contexts frequent enough to keep, from ``kind`` 0 of stored corpus counts.

    Counts of shorter contexts are summed up from the next longer ones. At most ``1 / least_share``
    contexts of a length are frequent, which bounds what is broadcast and what the tree holds.
    """
    level = counts.where("kind = 0").select(
        F.shiftrightunsigned("key", 8).alias("past"), F.col("key").bitwiseAND(F.lit(255)).alias("next"), "n")
    total = level.agg(F.sum("n")).first()[0] or 0
    levels = []
    for depth in reversed(range(DEPTH + 1)):
        if depth < DEPTH:
            past = F.col("past").bitwiseAND(F.lit((1 << 8 * depth) - 1))
            level = materialize(level.groupBy(past.alias("past"), "next").agg(F.sum("n").alias("n")), new_output_dir(counts.sparkSession, "suffix_tree"))
        often = level.groupBy("past").agg(F.sum("n").alias("all")).where(F.col("all") >= least_share * total).select("past")
        rows = level.join(F.broadcast(often), "past", "left_semi").select("past", "next", "n").toArrow()
        levels.append([rows[name].to_numpy() for name in ("past", "next", "n")])
    return Tree(levels[::-1], least_gain)


def build(levels: list, least_gain: float = LEAST_GAIN) -> Automaton:
    """An automaton from ``past, next, n`` rows of each context length, shortest first.

    Its two tables are filled in place, ``ROWS`` contexts at a time.
    """
    used = np.unique(levels[0][1])
    symbols, width = np.zeros(256, np.int16), len(used) + 1
    symbols[used] = np.arange(1, width)
    if not len(used):
        return Automaton(symbols, np.zeros((1, width), np.int32), np.full((1, width), np.log10(1 / 256), np.float32))
    contexts = [np.unique(past) for past, _, _ in levels]
    first = np.cumsum([0, *map(len, contexts)])
    move, chances = np.zeros((first[-1], width), np.int32), np.empty((first[-1], width), np.float32)
    for depth, (past, following, n) in enumerate(levels):
        own = contexts[depth]
        order = np.argsort(past)
        cells, following, n = np.searchsorted(own, past[order]), symbols[following[order]], n[order]
        if depth:
            shorter = first[depth - 1] + np.searchsorted(contexts[depth - 1], own & ((1 << 8 * (depth - 1)) - 1))
        for start in range(0, len(own), ROWS):
            stop = min(start + ROWS, len(own))
            rows, part = slice(first[depth] + start, first[depth] + stop), slice(*np.searchsorted(cells, [start, stop]))
            table = np.zeros((stop - start, width))
            np.add.at(table, (cells[part] - start, following[part]), n[part])
            above = chances[shorter[start:stop]] if depth else 1.0 / 256
            seen = (table > 0).sum(1, keepdims=True)
            chance = (table + SMOOTHING * seen * above) / (table.sum(1, keepdims=True) + SMOOTHING * seen)
            if depth:
                gain = (table * np.log(chance / above)).sum(1, keepdims=True)
                chance = np.where(gain >= least_gain * seen, chance, above)
                move[rows] = move[shorter[start:stop]]
            chances[rows] = chance
        if depth + 1 < len(levels):
            longer = contexts[depth + 1]
            at = np.minimum(np.searchsorted(own, longer >> 8), len(own) - 1)
            known = np.flatnonzero(own[at] == longer >> 8)
            move[first[depth] + at[known], symbols[longer[known] & 255]] = first[depth + 1] + known
    return Automaton(symbols, move, np.log10(chances, out=chances))


def spell(texts: pa.Array, model: Automaton) -> tuple[np.ndarray, np.ndarray, tx.Words]:
    """Log10 chance of each word with the space or end mark after it, where each text begins in these, and the words.

    A text without words has one entry, for its end mark.
    """
    data, begins, words = stream(texts)
    codes = model.symbols[data]
    lanes = min(LANES, max(1, len(codes) // 64))
    steps = -(-len(codes) // lanes)
    padded = np.concatenate([np.zeros(DEPTH, codes.dtype), codes, np.zeros(lanes * steps - len(codes), codes.dtype)])
    read = padded[(np.arange(lanes) * steps)[None, :] + np.arange(steps + DEPTH)[:, None]]
    width, move, cost = model.move.shape[1], model.move.ravel(), model.cost.ravel()
    state, costs = np.zeros(lanes, np.int64), np.empty((steps, lanes), np.float32)
    for k in range(steps + DEPTH):
        at = state * width + read[k]
        if k >= DEPTH:
            costs[k - DEPTH] = cost[at]
        state = move[at].astype(np.int64)
    scored = _scored(begins)
    each = costs.T.ravel()[: len(codes)] * scored
    stops = np.flatnonzero(scored & ((data == SPACE) | (data == END)))
    firsts = np.append(0, np.cumsum(np.maximum(np.diff(words.bounds), 1)))
    return np.add.reduceat(each, np.append(0, stops[:-1] + 1), dtype=np.float64) if len(stops) else np.zeros(0), firsts, words


def score(texts: pa.Array, model: Automaton) -> tuple[np.ndarray, tx.Words]:
    """Log10 probability of each text by the contexts of up to ``DEPTH`` bytes, and the texts' words."""
    spelled, firsts, words = spell(texts, model)
    return np.add.reduceat(spelled, firsts[:-1]) if len(spelled) else spelled, words


class Lexicon(NamedTuple):
    """Frequent words by hash with their counts, and the number of words and texts in the corpus."""

    keys: np.ndarray
    counts: np.ndarray
    words: int
    texts: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each word, 0 for those that aren't frequent."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.counts[at], 0)


_PARTS = pa.struct([
    ("score", pa.float64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("logs", pa.float64()),
    ("rare", pa.list_(pa.struct([("key", pa.int64()), ("spelled", pa.float32())]))),
])


def _parts(texts: pa.Array, model: Automaton, lexicon: Lexicon) -> pa.Array:
    """Scores and counts of each text, with every word that isn't frequent taken as unseen and listed in ``rare``."""
    spelled, firsts, words = spell(texts, model)
    count = np.diff(words.bounds)
    scores = np.zeros(len(spelled))
    real = np.repeat(count > 0, np.maximum(count, 1))
    scores[~real] = spelled[~real]
    if lexicon.words:
        after = np.full(len(spelled), np.log10(max(lexicon.words - lexicon.texts, 1) / lexicon.words))
        after[firsts[1:] - 1] = np.log10(min(lexicon.texts, lexicon.words) / lexicon.words)
    else:
        after = np.zeros(len(spelled))
    own, seen = (spelled - after)[real], lexicon.find(words.hashes)
    often = seen > 0
    scores[real] = spelled[real] + np.log10(1 - WHOLE_WORDS)
    odds = np.log(WHOLE_WORDS / (1 - WHOLE_WORDS) * seen[often] / max(lexicon.words, 1)) - own[often] * np.log(10)
    scores[np.flatnonzero(real)[often]] += np.logaddexp(0, odds) / np.log(10)
    within = lambda values: np.diff(np.append(0, np.cumsum(values))[words.bounds])
    listed = pa.StructArray.from_arrays(
        [pa.array(words.hashes[~often].view(np.int64)), pa.array(own[~often].astype(np.float32))], ["key", "spelled"])
    return pa.StructArray.from_arrays([
        pa.array(np.add.reduceat(scores, firsts[:-1]) if len(scores) else scores), pa.array(count + 1), pa.array(within(often)),
        pa.array(within(np.where(often, np.log10(seen + 1.0), 0.0))),
        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~often))[words.bounds], pa.int32()), listed),
    ], fields=list(_PARTS))


def _scorer(shared):
    from pyspark.sql.pandas.types import from_arrow_type

    @F.arrow_udf(from_arrow_type(_PARTS))
    def parts(texts: pa.Array) -> pa.Array:
        tree, lexicon = shared.value
        out = [_parts(piece, tree.automaton, lexicon) for piece in tx.pieces(texts)]
        return pa.concat_arrays(out) if out else pa.array([], _PARTS)

    return parts


def score_texts(docs: DataFrame, counts: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every whole text.

    ``counts`` comes from :func:`count_corpus`. Null and empty texts consist of the end mark;
    repeated rows are scored each, and a text of any length is read whole.
    The baseline gives each token (words and the end mark) its smoothed share of the training
    tokens. Frequent words are looked up in the tasks, all others by a join on their hash.
    """
    spark = docs.sparkSession
    words = counts.where("kind = 1")
    texts = counts.where("kind = 2").agg(F.sum("n")).first()[0] or 0
    sums = words.agg(F.sum("n").alias("n"), F.count("n").alias("distinct")).first()
    running = sums["n"] or 0
    total, distinct = running + texts, sums["distinct"] + (texts > 0)
    often = words.where(F.col("n") >= max(1.0, FREQUENT * total)).select("key", "n").toArrow()
    keys, seen = often["key"].to_numpy().view(np.uint64), often["n"].to_numpy()
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((learn(counts), Lexicon(keys[order], seen[order], running, texts)))

    rows = docs.select(F.col(doc_id).alias("doc_id"), _scorer(shared)(F.col(text)).alias("part"))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "part.*")
    rows = materialize(rows, new_output_dir(spark, "suffix_tree"))
    odds = F.log10(F.col("n") * (WHOLE_WORDS / (1 - WHOLE_WORDS) / max(running, 1))) - F.col("spelled")
    rare = (
        rows.select("row", F.explode("rare").alias("word")).select("row", "word.*")
        .join(words.where(F.col("n") < max(1.0, FREQUENT * total)).select("key", "n"), "key")
        .groupBy("row").agg(
            F.count("n").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("log"),
            F.sum(F.when(odds > 15, odds).otherwise(F.log10(1 + F.pow(F.lit(10.0), odds)))).alias("gain"))
    )
    share = float(np.log10(total + distinct + 1))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("log", F.lit(0.0)) + float(np.log10(texts + 1.0)) - F.col("n_tokens") * share).alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a seventh of the ids, by checksum; null ids are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the suffix tree, beside a baseline of word counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, count_corpus(docs.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), *scored.columns[1:])
