"""Bottom-k sketches against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from graphlens.llm import fingerprints as fp


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def pairs(spark):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(3000)]
    rows = [("", None), (" \n", "a b"), ("A b", "a  B "), ("a b c d e", "a b c d e f")]
    for _ in range(60):
        a = [draw.choice(words) for _ in range(draw.randint(5, 1500))]
        cut = draw.randint(0, len(a))
        rows.append((" ".join(a), " ".join(a[:cut] + [draw.choice(words) for _ in range(draw.randint(0, 700))])))
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "k int, a string, b string")
    return rows, df.select("k", fp.sketch(F.col("a")).alias("a"), fp.sketch(F.col("b")).alias("b"))


def test_estimates(pairs):
    rows, df = pairs
    a, b = F.col("a"), F.col("b")
    got = df.select("k", fp.resemblance(a, b), fp.containment(a, b), fp.distinct_shingles(a), a == b).collect()
    for k, like, inside, count, same in got:
        x, y = map(shingles, rows[k])
        assert abs(like - (len(x & y) / len(x | y) if x | y else 1)) < 0.17
        if len(x) * 3 >= len(y):
            assert abs(inside - (len(x & y) / len(x) if x else 1)) < 0.3
        assert abs(count - len(x)) <= 0.35 * len(x)
        assert same == (x == y) or len(x) > 128


def test_merging_parts_equals_the_whole(spark):
    words = [f"w{k % 700}" for k in range(2000)]
    parts = [" ".join(words[k : k + 104]) for k in range(0, 1900, 100)]
    df = spark.createDataFrame([("x", p) for p in parts] + [("y", "one"), ("y", None)], "g string, text string")
    got = {r.g: r.sketch for r in fp.merge_by(df.withColumn("sketch", fp.sketch(F.col("text"))), "g").collect()}
    whole = " ".join(words[:1904])
    assert got["x"] == spark.createDataFrame([(whole,)], "t string").select(fp.sketch(F.col("t"))).first()[0]
    assert len(got["y"]) == 1


@pytest.mark.parametrize("ids", [[5], [5, 3], list(range(0, 900, 7)), [4, 4, 4, 2, None], [None, None], []])
def test_next_row(spark, ids):
    df = spark.createDataFrame([(i, f"t{i}", "x") for i in ids], "doc_id long, text string, part string").repartition(3)
    got = fp.with_next(df, "doc_id").collect()
    order = sorted((i for i in ids if i is not None), reverse=True) + [i for i in ids if i is None]
    want = sorted(zip(order, order[1:] + order[:1], strict=True), key=str)
    assert sorted(((r.doc_id, r.following.doc_id) for r in got), key=str) == want
    assert all(r.following.text == f"t{r.following.doc_id}" for r in got)
