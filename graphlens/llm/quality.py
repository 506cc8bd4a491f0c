"""Quality classifier: a generalised additive model with pairwise interactions.

Texts are described by a few numeric features, each cut into bins. Training boosts in
cycles: every feature in turn gets a shallow tree fitted to the present errors, and the
tree's steps are added to that feature's lookup table. Afterwards the pairs of features
that explain most of what is left get two-way tables the same way. A score is the sum
of one table entry per feature and pair, so it can be read entry by entry.

The model is fitted on a sample of at most about ``sample_rows`` labelled texts; every
text is scored whole, inside Spark tasks.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlens.llm import texts as tx
from graphlens.sources.tables import read_table

SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, RIDGE = 150, 0.15, 2.0

FEATURES = (
    "length", "words", "word_length", "capitals", "digits", "stops", "symbols", "marks", "bars", "beyond_ascii",
    "lines", "distinct_words", "short_words", "symbol_ends",
)


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_CAPITALS, _DIGITS, _STOPS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789"), _bytes(".,;:'\"()-")
_SYMBOLS, _MARKS, _BARS, _LINES = _bytes("#$%&*+/<=>@[\\]^_`{}~"), _bytes("!?"), _bytes("|"), _bytes("\n")
_WIDE = np.arange(256) >= 128


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares are zero where a text has nothing to share."""
    data, offsets = tx.flat(texts)
    words = tx.split(tx.LOWER[data], offsets, tx.SOLID)
    size, count = np.diff(offsets), np.diff(words.bounds)
    per = lambda total, base: np.asarray(total, float) / np.maximum(base, 1)

    def within(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags, dtype=np.int64))
        return total[bounds[1:]] - total[bounds[:-1]]

    length = words.ends - words.starts
    owner = np.repeat(np.arange(len(size), dtype=np.uint64), count)
    distinct = np.unique((owner << np.uint64(40)) | (words.hashes >> np.uint64(24))) >> np.uint64(40)
    ends = data[words.ends - 1] if len(length) else data[:0]
    return np.stack([
        np.log1p(size), np.log1p(count), per(within(length, words.bounds), count),
        *(per(within(table[data], offsets), size) for table in (_CAPITALS, _DIGITS, _STOPS, _SYMBOLS, _MARKS, _BARS, _WIDE)),
        per(within(_LINES[data], offsets), count),
        per(np.bincount(distinct.astype(np.int64), minlength=len(size)), count),
        per(within(length <= 3, words.bounds), count),
        per(within((_SYMBOLS | _MARKS | _BARS)[ends], words.bounds), count),
    ], axis=1)


class Model(NamedTuple):
    """Bin edges and a table per feature, and two-way tables over coarser bins."""

    base: float
    edges: list
    tables: list
    pairs: list
    pair_tables: list


def _leaves(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree with up to two cuts over ordered bins."""
    total = [np.append(0.0, np.cumsum(x)) for x in (gradient, weight)]
    n = len(gradient)
    score = lambda a, b: (total[0][b] - total[0][a]) ** 2 / (total[1][b] - total[1][a] + RIDGE)
    low, high = np.triu_indices(n + 1)
    gains = score(0, low) + score(low, high) + score(high, n)
    best = int(np.argmax(gains))
    values = np.zeros(n)
    for a, b in ((0, low[best]), (low[best], high[best]), (high[best], n)):
        values[a:b] = (total[0][b] - total[0][a]) / (total[1][b] - total[1][a] + RIDGE)
    return float(gains[best] - score(0, n)), values


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts a two-way grid once along each axis."""
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight)]
    n = len(gradient)
    best, values = -1.0, np.zeros_like(gradient)
    for a in range(1, n):
        for b in range(1, n):
            boxes = ((0, a, 0, b), (0, a, b, n), (a, n, 0, b), (a, n, b, n))
            parts = [[s[q, t] - s[p, t] - s[q, r] + s[p, r] for s in sums] for p, q, r, t in boxes]
            gain = sum(g * g / (w + RIDGE) for g, w in parts)
            if gain > best:
                best = gain
                for (p, q, r, t), (g, w) in zip(boxes, parts, strict=True):
                    values[p:q, r:t] = g / (w + RIDGE)
    return best, values


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Fit the model to feature rows and 0/1 labels; without both labels it scores their share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return Model(base, [np.zeros(0)] * len(FEATURES), [np.zeros(1)] * len(FEATURES), [], [])
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T]
    bins = [np.searchsorted(e, x, "right") for e, x in zip(edges, rows.T, strict=True)]
    tables, total = [np.zeros(len(e) + 1) for e in edges], np.full(len(labels), base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for table, own in zip(tables, bins, strict=True):
            step = _leaves(*(np.bincount(own, x, len(table)) for x in errors()))[1] * RATE
            table += step
            total += step[own]

    coarse = [own * PAIR_BINS // len(table) for own, table in zip(bins, tables, strict=True)]
    grid = lambda a, b, x: np.bincount(coarse[a] * PAIR_BINS + coarse[b], x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)
    gradient, weight = errors()
    gains = {(a, b): _quarters(grid(a, b, gradient), grid(a, b, weight))[0] for a, b in combinations(range(len(edges)), 2)}
    pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in pairs]
    for _ in range(rounds // 5):
        for (a, b), table in zip(pairs, pair_tables, strict=True):
            step = _quarters(*(grid(a, b, x) for x in errors()))[1] * RATE
            table += step
            total += step[coarse[a], coarse[b]]
    return Model(base, edges, tables, pairs, pair_tables)


def predict(model: Model, rows: np.ndarray) -> np.ndarray:
    """Chance of label 1 for each feature row."""
    bins = [np.searchsorted(e, x, "right") for e, x in zip(model.edges, rows.T, strict=True)]
    total = np.full(len(rows), model.base)
    for table, own in zip(model.tables, bins, strict=True):
        total += table[own]
    for (a, b), table in zip(model.pairs, model.pair_tables, strict=True):
        total += table[bins[a] * PAIR_BINS // len(model.tables[a]), bins[b] * PAIR_BINS // len(model.tables[b])]
    return 1 / (1 + np.exp(-total))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    rows = [features(piece) for piece in tx.pieces(texts)]
    return pa.array(np.concatenate(rows).tolist() if rows else [], pa.list_(pa.float64()))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit the model to the texts of labelled ids.

    Ids without a label are ignored, and one labelled both ways counts as its higher label.
    Of more than ``sample_rows`` labelled ids, about that many are drawn by a hash of the id.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(label).alias("label"))
    share = sample_rows / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .join(F.broadcast(drawn), "doc_id").select(_features("text").alias("row"), F.col("label").cast("double")).toArrow()
    )
    found = np.array(rows["row"].to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(found.T)
    return fit(found[order], rows["label"].to_numpy()[order])


def quality_score(model: Model, text: str = "text") -> F.Column:
    """Chance that a whole text has label 1; null and empty texts are scored as empty."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(predict(model, features(piece)) for piece in tx.pieces(texts))]))

    return score(text)


def keep_good(docs: DataFrame, model: Model, text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score below ``least``; columns and other rows stay."""
    return docs.where(quality_score(model, text) >= least)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether an id's label is kept from training: a third of the ids, by checksum; null ids are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
