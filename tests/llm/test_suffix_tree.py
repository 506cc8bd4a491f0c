"""Suffix-tree scores against a plain walk over contexts, and the word baseline against plain counts."""

import os
import random
from collections import Counter, defaultdict
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest

from graphlens.llm import suffix_tree as st
from tests.conftest import data_root


def made_up(draw):
    syllables = ["the", "cat", "Sa", "on", "ma", "é", "tion", "er", "in", "bo", "lu", "ki", "pra", "ve"]
    return " ".join("".join(draw.choice(syllables) for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(0, 60)))


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(6)
    texts = [made_up(draw) for _ in range(400)] + [None, "", " \n "]
    return texts, spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")


def lower(text):
    return (text or "").encode().lower().split()


def test_stream():
    data, begins, _ = st.stream(pa.array(["A  b", "", " cd "]))
    rows = [bytes(data[a:b]) for a, b in zip(begins, begins[1:], strict=False)]
    assert rows == [b"\n" * st.DEPTH + x for x in (b"a b\n", b"\n", b"cd\n")]


def test_baseline_and_scores(spark, corpus):
    texts, docs = corpus
    counts = st.count_corpus(docs.where("doc_id % 3 > 0"))
    tally = Counter(w for k, t in enumerate(texts) if k % 3 for w in [*lower(t), "end"])
    total, distinct = sum(tally.values()), len(tally)
    rows = {r.doc_id: r for r in st.score_texts(docs, counts).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        tokens = [*lower(text), "end"]
        r = rows[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in tally for w in tokens), total)
        assert r.base_score == pytest.approx(sum(log10((tally[w] + 1) / (total + distinct + 1)) for w in tokens))


def test_held_out_texts_are_likelier_than_under_the_baseline(spark):
    """On a few million words; on far fewer, single word counts predict better."""
    held = st.language_model_report(spark, os.path.join(data_root(), "sf0.1")).where("held_out").collect()
    assert len(held) > 100
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_automaton_uses_the_longest_context(spark, corpus):
    texts, docs = corpus
    model = st.learn(st.count_corpus(docs), least_share=1e-3).automaton
    longest = st.learn(st.count_corpus(docs), least_share=1e-9).automaton
    assert len(longest.move) > len(model.move)
    sample = [t for t in texts if t][:40]
    got, _ = st.score(pa.array(sample), model)
    for text, value in zip(sample, got, strict=True):
        state, total = 0, 0.0
        for k, byte in enumerate(b"\n" * st.DEPTH + b" ".join(lower(text)) + b"\n"):
            code = model.symbols[byte]
            total += float(model.cost[state, code]) if k >= st.DEPTH else 0
            state = model.move[state, code]
        assert value == pytest.approx(total, rel=1e-4)
    assert np.allclose((10.0 ** model.cost.astype(float))[:, 1:].sum(1), 1, atol=0.2)


def plain_model(texts, least_share):
    """Chances of the next byte by context, from plain counts; a context that isn't kept is left out."""
    tally = defaultdict(Counter)
    for text in texts:
        row = b"\n" * st.DEPTH + b" ".join(lower(text)) + b"\n"
        for k in range(st.DEPTH, len(row)):
            for depth in range(st.DEPTH + 1):
                tally[row[k - depth : k]][row[k]] += 1
    places, chances = sum(tally[b""].values()), {}
    for context in sorted(tally, key=len):
        seen = tally[context]
        if sum(seen.values()) < least_share * places:
            continue
        above = chances[context[1:]] if context else [1 / 256] * 256
        size = sum(seen.values()) + st.SMOOTHING * len(seen)
        own = [(seen[b] + st.SMOOTHING * len(seen) * above[b]) / size for b in range(256)]
        gain = sum(n * log(own[b] / above[b]) for b, n in seen.items())
        chances[context] = own if not context or gain >= st.LEAST_GAIN * len(seen) else above
    return chances


def test_scores_against_a_plain_tree_and_plain_word_shares(spark, corpus, monkeypatch):
    """Every word mixes its spelling by the longest kept contexts with its share of all words; frequent and rare alike."""
    texts, docs = corpus
    train = [t for k, t in enumerate(texts) if k % 3]
    chances = plain_model(train, st.LEAST_SHARE)
    shares = Counter(w for t in train for w in lower(t))
    words = sum(shares.values())

    def plain(text):
        row, total, start = b"\n" * st.DEPTH + b" ".join(lower(text)) + b"\n", 0.0, st.DEPTH
        spelled = 0.0
        for k in range(st.DEPTH, len(row)):
            depth = next(d for d in range(st.DEPTH, -1, -1) if row[k - d : k] in chances)
            spelled += log10(chances[row[k - depth : k]][row[k]])
            if row[k] in b" \n":
                last = (len(train) if row[k] == 10 else words - len(train)) / words
                whole = shares[row[start:k]] / words * last
                total += log10((1 - st.WHOLE_WORDS) * 10**spelled + st.WHOLE_WORDS * whole) if k > start else spelled
                start, spelled = k + 1, 0.0
        return total

    for frequent in (st.FREQUENT, 1 / 300, 1.0):
        monkeypatch.setattr(st, "FREQUENT", frequent)
        got = {r.doc_id: r.score for r in st.score_texts(docs, st.count_corpus(docs.where("doc_id % 3 > 0"))).collect()}
        for k, text in enumerate(texts):
            assert got[k] == pytest.approx(plain(text), rel=1e-4), (frequent, text)


def test_long_and_repeated_texts(spark, corpus):
    _, docs = corpus
    long = "the cat " * 200_000 + "x" * 100_000
    rows = spark.createDataFrame([(1, long), (1, long), (None, "the cat")], "doc_id long, text string")
    scores = [r.score for r in st.score_texts(rows, st.count_corpus(docs)).collect()]
    assert len(scores) == 3 and scores[0] == scores[1] < scores[2] < 0


def test_nothing_to_learn_from(spark, corpus):
    _, docs = corpus
    rows = st.score_texts(docs.limit(3), st.count_corpus(docs.limit(0))).collect()
    assert len(rows) == 3 and all(r.n_known == 0 and r.train_tokens == 0 for r in rows)
    assert st.score_texts(docs.limit(0), st.count_corpus(docs)).count() == 0
