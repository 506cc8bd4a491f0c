"""Systematic mixing against a plain version of its targets and a copy-by-copy line."""

import random

import pytest
from pyspark.sql import functions as F

from graphlens.llm import mixing as mx


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, out, free = share * sum(sizes.values()), {}, set(names)
    while free:
        per = left / sum(weight[s] for s in free)
        full = {s for s in free if most * sizes[s] <= per * weight[s]}
        if not full:
            return out | {s: per * weight[s] for s in free}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return out


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(2)
    names = ["b"] * 6 + ["a", "B", "é", None, "c"]
    rows = [(k, draw.choice(names), " ".join(["w"] * draw.choice([0, 1, 3, 3, 40])), "x") for k in range(1500)]
    rows += [(None, "b", None, "x"), (7, "b", "w w", "x"), (7, "b", "w w", "x"), (8, "empty", "", "x")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, target string").repartition(5)


def test_targets_and_taken_words(docs):
    sized = docs.withColumn("size", mx.word_count())
    rows = mx.with_copies(sized, "source", "size", "doc_id").collect()
    assert len(rows) == docs.count()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    want = plain_targets(sizes)
    for name, target in want.items():
        own = [r for r in rows if r.source == name]
        assert all(abs(r.target - target) < 1e-6 and r.source_size == sizes[name] for r in own)
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= 2 * 40
        assert all(0 <= r.copies <= 2 for r in own)
    again = mx.with_copies(sized.repartition(3), "source", "size", "doc_id").collect()
    key = lambda r: (str(r.doc_id), str(r.source), r["size"], r.copies)
    assert sorted(map(key, rows)) == sorted(map(key, again))


def test_mixed_rows(docs):
    mixed = mx.mix(docs)
    assert mixed.columns == docs.columns
    words = lambda df: df.agg(F.sum(mx.word_count())).first()[0]
    assert abs(words(mixed) - 1.5 * words(docs)) < 7 * 80
    assert mx.mix(docs.limit(0)).count() == 0


def test_other_columns_stay(docs):
    named = docs.selectExpr("*", "doc_id AS source_size", "doc_id AS weight", "doc_id AS copies", "doc_id AS size").where("doc_id > 8")
    mixed = mx.mix(named)
    assert mixed.columns == named.columns and mixed.count() > 0
    assert mixed.where("target <> 'x' OR source_size <> doc_id OR weight <> doc_id OR copies <> doc_id OR size <> doc_id").count() == 0


def test_few_long_documents_come_near_their_target(spark):
    sizes = [400, 300, 250, 200, 30, 20, 10, 9, 8, 7, 5, 3, 1]
    rows = spark.createDataFrame([(k, "a", n) for k, n in enumerate(sizes)] + [(99, "b", 5000)], "doc_id long, source string, size long")
    own = [r for r in mx.with_copies(rows, "source", "size", "doc_id", weights=(1, 4)).collect() if r.source == "a"]
    assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) < 100


def test_word_count(spark):
    rows = spark.createDataFrame([("a b\t\nc",), (None,), ("",), ("   x",)], "text string")
    assert [r[0] for r in rows.select(mx.word_count()).collect()] == [3, 0, 0, 2]
