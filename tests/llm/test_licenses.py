"""License phrases against word-by-word search, and notices against a plain edit distance."""

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from graphlens.llm import licenses as lc

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return len(words), sorted(
        (k, label) for phrase, label in lc.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["GNU General", "public", "license", "Apache", "MIT", "cc", "by", "é", "x-", "İ", ".", "mit_license"]), max_size=14), max_size=4))
def test_phrases(parts):
    texts = [draw.join(p) for p, draw in zip(parts, [" ", ", ", "\n", ""], strict=False)]
    for text, got in zip(texts, lc.scan(pa.array(texts, pa.string())), strict=True):
        assert (got["n_words"], sorted((p["word"], p["label"]) for p in got["places"])) == plain(text)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edited_notices_are_found():
    draw = random.Random(4)
    for notice, label in lc.NOTICES.items():
        allowed = len(notice) // lc.CHARS_PER_EDIT
        for _ in range(20):
            text = list(notice)
            for _ in range(allowed):
                at = draw.randrange(len(text))
                text[at : at + 1] = draw.choice([[], ["z"], [text[at], "z"]])
            text = "".join(text)
            found = [s for s in lc.find_notices("some words " + text + " and more") if s[0] == label]
            assert found, (notice, text)
            assert all(distance(notice, ("some words " + text + " and more")[a:b]) <= e for n, a, b, e, length in found if length == len(notice))
    assert lc.find_notices("nothing of this kind is granted here") == []


def test_notices_across_comment_lines():
    for notice, label in lc.NOTICES.items():
        for gap in ("\n", "\r\n * ", "\n    // ", "  *\n *\n *  ", "\n#"):
            text = "/*  é\n\n * " + notice.replace(" ", gap) + "\n * and more"
            found = [s for s in lc.find_notices(text) if s[0] == label and s[4] == len(notice)]
            assert [(text[a:b], edits) for _, a, b, edits, _ in found] == [(notice.replace(" ", gap), 0)]


def test_many_places_in_a_long_text():
    places = lc.scan(pa.array(["é mit license " * 50_000]))[0]["places"]
    assert [p["word"] for p in places] == list(range(1, 150_000, 3))


def test_odd_rows(spark):
    rows = [(None, None), (1, ""), (2, "x " * 100_000 + "MIT License"), (2, "x " * 100_000 + "MIT License"), (3, "Licenced undr the Apache Licence, Version 2.0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [r[0] for r in docs.select(lc.license_marks()).collect()]
    assert [r.n_words for r in got] == [0, 0, 100_002, 100_002, 8]
    assert [[p.word for p in r.places] for r in got] == [[], [], [100_000], [100_000], []]
    assert [n.label for n in got[4].notices] == ["apache"] and got[4].notices[0].edits == 3
