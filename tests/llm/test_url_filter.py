"""Url parts and rules against plain string code, and splits against brute force."""

from itertools import combinations
from math import log

import pytest
from pyspark.sql import functions as F

from graphlens.llm import url_filter as uf

URLS = [
    "http://A.Example.ORG/es/x?q", "https://example.org/en/15#t", "x://notexample.org/en/15", "http://x.com/de/", "http://x.com",
    "http://x.com/fr/2", "http://org/", "none", "", None, "a://b://c/d", "http://?q/es/", "HTTP://Ünï.net/É?x", "://z.net/y",
]


def plain(url):
    _, mark, rest = (url or "").partition("://")
    cut = lambda text, ends: text[: min([text.find(e) for e in ends if e in text] or [len(text)])]
    host = cut(rest, "/?#") if mark else ""
    path = cut(rest[len(host):], "?#") if mark else ""
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(r), v, r) for v, r in uf.RULES if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_parts_and_rules(spark):
    df = spark.createDataFrame([(u,) for u in URLS], "url string").select(uf.host().alias("h"), uf.path().alias("p"))
    got = df.select("h", "p", uf.matching_rule(F.col("h"), F.col("p")).alias("r")).select("h", "p", "r.*").collect()
    assert [tuple(r) for r in got] == [plain(u) for u in URLS]


def test_split_is_likeliest():
    counts, total = {"the": 50, "there": 20, "re": 9, "cat": 30, "at": 40, "in": 30}, 1000
    weight = lambda w: log(counts[w] / total) if w in counts else log(10 / total) - len(w) * log(10)
    for name in ("therecat", "thein", "catxat", "q"):
        splits = [[name[a:b] for a, b in zip((0, *c), (*c, len(name)), strict=True)] for n in range(len(name)) for c in combinations(range(1, len(name)), n)]
        got = uf.split_words(name, counts, total)
        assert "".join(got) == name
        assert sum(map(weight, got)) == pytest.approx(max(sum(map(weight, s)) for s in splits))


def test_verdicts_and_odd_rows(spark):
    hosts = [f"{w}{v}.net" for w in ("green", "water", "paper", "stone") for v in ("house", "garden", "river")]
    bad = ["bestcasinobonus.net", "casinojackpot.net", "pokerjackpot.net", "slotsjackpot.net", "jackpotlottery.net"]
    rows = [(k, f"http://{h}/page/{k}", "<p>green water paper stone house garden river best jackpot online</p>", "x") for k, h in enumerate(hosts * 3 + bad)]
    rows += [(100, "http://jackpotonline.net/page/1", "", "x"), (None, None, None, "x"), (1, "", "", "x"), (1, "", "", "x"), (2, "http://" + "a" * 3000 + ".net/", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    got = uf.judge(pages).collect()
    assert len(got) == len(rows)
    blocked = {r.host for r in got if r.verdict == "block"}
    assert blocked == {*bad, "jackpotonline.net"}
    assert uf.judge(pages.limit(0)).count() == 0


def test_each_word_has_its_own_weight(spark):
    """``jackpot`` and the made-up ``bupenor`` have the same hash modulo 65,536."""
    rows = [(f"http://{a}{b}.net/bupenor/1",) for a in ("green", "water", "paper", "stone") for b in ("house", "garden", "river")]
    rows += [(f"http://{w}jackpot.net/page/1",) for w in ("casino", "poker", "slots", "lottery")] + [("http://jackpotonline.net/page/1",)]
    text = "<p>green water paper stone house garden river jackpot online</p>"
    pages = spark.createDataFrame([(u, text) for u, in rows], "url string, html string")
    parts = pages.select(uf.host().alias("host"), uf.path().alias("path"))
    hosts = uf.split_hosts(parts.select("host").distinct(), uf.word_counts(pages))
    weights = {r.word: r.weight for r in uf.train(parts, hosts).collect()}
    assert weights["jackpot"] > 0 > weights["bupenor"]
    counts = {"jackpot": (4, 1), "bupenor": (0, 12)}
    words = [(w, "jackpot" in r.host and r.host != "jackpotonline.net") for r in hosts.collect() for w in set(r.words)]
    words += [(w, "jackpot" in u and "online" not in u) for u, in rows for w in (u.split("/")[3], "0")]
    bad, good = sum(b for _, b in words), sum(not b for _, b in words)
    for word, (b, g) in counts.items():
        smooth = uf.SMOOTHING * (b + g) / (bad + good)
        assert weights[word] == pytest.approx(log((b + smooth) / (bad + uf.SMOOTHING)) - log((g + smooth) / (good + uf.SMOOTHING)))
