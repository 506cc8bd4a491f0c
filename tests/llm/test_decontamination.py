"""Benchmark search against a plain window-by-window version."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphlens.llm import decontamination as dc

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(text, items, window):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, item_text in items:
        own = WORD.findall(lower(item_text))
        size = min(window, len(own))
        for q in range(len(own) - size + 1) if own else ():
            for p in range(len(words) - size + 1):
                if words[p : p + size] == own[q : q + size]:
                    hit |= set(range(p, p + size))
                    found.add(item)
    return {"n_words": len(words), "n_hit": len(hit), "items": sorted(found)}


TEXT = st.lists(st.sampled_from(["a", "B", "b", "é", "c1", "of", "-", "x"]), max_size=30).map(" ".join)


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXT, max_size=5), st.lists(TEXT, max_size=4), st.integers(1, 5), st.integers(0, 4))
def test_same_as_plain_windows(texts, benchmark, window, cut):
    items = [(str(k), t) for k, t in enumerate(benchmark)]
    parts = [items[:cut], items[cut:]]
    got = None
    for part in parts:
        index = dc.index_benchmark([i for i, _ in part], [t for _, t in part], window)
        got = dc.search(pa.array(texts, pa.string()), index, got)
    for text, row in zip(texts, got, strict=True):
        assert {k: row[k] for k in ("n_words", "n_hit", "items")} == plain(text, items, window)
        assert sum(s["n_words"] for s in row["spans"]) == row["n_hit"]


@pytest.fixture(scope="module")
def benchmark(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    return spark.createDataFrame([(1, passage), (2, "only three words"), (3, None), (4, ""), (None, "lone item")], "item_id long, text string")


def test_odd_rows_and_blocks(spark, benchmark):
    passage = " ".join(f"W{k}," for k in range(3, 18))
    long = "filler " * 400 + passage
    rows = [(1, passage, 0), (1, passage, 0), (2, long, 1), (3, None, 2), (None, "", 3), (5, "Only-three WORDS", 4), (6, "clean text", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    for block_chars in (10**6, 40):
        got = dc.find_benchmark(docs, benchmark, block_chars=block_chars).select("doc_id", "found.*", dc.contaminated().alias("bad")).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"], r.bad) for r in got) == [
            ("1", 15, 15, ["1"], True), ("1", 15, 15, ["1"], True), ("2", 415, 15, ["1"], False), ("3", 0, 0, [], False),
            ("5", 3, 3, ["2"], True), ("6", 2, 0, [], False), ("None", 0, 0, [], False),
        ]
    kept = dc.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == 4
    assert dc.drop_contaminated(docs.limit(0), benchmark).count() == 0
    assert dc.drop_contaminated(docs, benchmark.limit(0)).count() == 7
