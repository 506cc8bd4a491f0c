"""The additive model against held-out labels and plain feature counts."""

import random

import numpy as np
import pyarrow as pa

from graphlens.llm import quality as ql


def made_up(draw, good):
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(1, 80))]
    return " ".join(words if good else [w.upper() + draw.choice(["!!", "***", ""]) for w in words[:9] * 4])


def rows(spark, n, seed):
    draw = random.Random(seed)
    return spark.createDataFrame([(k, made_up(draw, k % 3 > 0), k % 3 > 0, "x") for k in range(n)], "doc_id long, text string, good boolean, score string")


def test_features_of_known_text():
    got = dict(zip(ql.FEATURES, ql.features(pa.array(["AB c1\nab!"]))[0], strict=True))
    assert np.isclose(got["capitals"], 2 / 9) and np.isclose(got["digits"], 1 / 9) and np.isclose(got["marks"], 1 / 9)
    assert np.isclose(got["words"], np.log(4)) and np.isclose(got["distinct_words"], 1) and np.isclose(got["symbol_ends"], 1 / 3)


def test_interaction_is_learnt():
    draw = np.random.default_rng(1)
    x = draw.random((4000, len(ql.FEATURES)))
    y = ((x[:, 2] > 0.5) ^ (x[:, 5] > 0.5)).astype(float)
    model = ql.fit(x[:3000], y[:3000])
    assert model.pairs[0] == (2, 5)
    assert ((ql.predict(model, x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_held_out_accuracy_and_odd_rows(spark):
    docs = rows(spark, 900, 1)
    labels = docs.selectExpr("doc_id", "int(good) quality").unionByName(spark.createDataFrame([(None, 1), (5, None), (7, 0), (99999, 1)], "doc_id long, quality int"))
    model = ql.train(docs, labels, sample_rows=600)
    fresh = rows(spark, 300, 2)
    kept = ql.keep_good(fresh, model)
    assert kept.columns == fresh.columns
    good = [r.good for r in kept.collect()]
    assert len(good) >= 190 and np.mean(good) > 0.97
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "fine words " * 50_000)], "doc_id long, text string")
    scores = [r[0] for r in odd.select(ql.quality_score(model)).collect()]
    assert scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores)
    assert ql.keep_good(odd.limit(0), model).count() == 0


def test_no_labels(spark):
    docs = rows(spark, 5, 1)
    model = ql.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(ql.quality_score(model)).collect()} == {0.5}
