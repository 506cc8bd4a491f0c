"""License scans: fixed phrases, and short notices found despite small edits.

A notice that may differ in ``k`` characters is cut into ``k + 1`` pieces. However the
edits fall, one piece is intact, so an exact search for the pieces finds every place
worth a look. There the ``regex`` library matches the whole notice with at most ``k``
insertions, deletions and substitutions and gives its exact span. White space and comment
marks between words count as one space, so a line break inside a notice uses up no edits.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from graphlens.llm import texts as tx
from graphlens.sources.tables import read_table

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices, lower-cased with single spaces, and the label that each supports.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under the apache license, version 2.0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "licensed under cc by-nc": "cc-by-nc",
    "licensed under cc by-sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "permission to use, copy, modify, and/or distribute this software": "isc",
    "all rights reserved": "reserved",
}
#: Characters of a notice for each edit that is allowed.
CHARS_PER_EDIT = 12

_WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]"
#: White space, with the comment marks and further white space after it, unless it is a single space.
_WIDE = re.compile(r"\s[\s*#/;%!<>|-]+|[^\S ]")
_GAP = "[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
SPAN = ("label", "start", "end", "edits", "length")
_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
    ("notices", pa.list_(pa.struct([("label", pa.string()), *((n, pa.int64()) for n in SPAN[1:])]))),
])


@lru_cache(maxsize=8)
def _searches(notices: tuple) -> tuple[dict, list]:
    """Regular expressions of the phrases by first word, and seeds, edits and pattern of each notice."""
    phrases = {p: re.compile(f"(?<!{_WORD}){_GAP.join(p.split())}(?!{_WORD})") for p in PHRASES}
    fuzzy = []
    for notice, label in notices:
        edits = max(1, len(notice) // CHARS_PER_EDIT)
        cuts = [len(notice) * k // (edits + 1) for k in range(edits + 2)]
        seeds = [(notice[a:b], a) for a, b in zip(cuts, cuts[1:], strict=False)]
        fuzzy.append((label, notice, edits, seeds, regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={edits}}}")))
    return phrases, fuzzy


def find_phrases(text: str) -> list[tuple[str, int]]:
    """Label and start of every place where a phrase's words stand in a row in a lower-cased text."""
    phrases, _ = _searches(())
    return [(PHRASES[p], m.start()) for p, found in phrases.items() if p.split()[-1] in text for m in found.finditer(text)]


def _originals(text: str, places: list[int]) -> list[int]:
    """Where characters of ``text`` with its wide gaps as single spaces stand in ``text`` itself."""
    after, lost = [0], [0]
    for m in _WIDE.finditer(text):
        lost.append(lost[-1] + m.end() - m.start() - 1)
        after.append(m.end() - lost[-1])
    return [place + lost[bisect_right(after, place) - 1] for place in places]


def find_notices(text: str, notices: dict = NOTICES) -> list[tuple]:
    """Spans ``(label, start, end, edits, length)`` of notices in a lower-cased text, by start.

    ``length`` is that of the notice. Spans of one notice don't overlap.
    """
    found, whole = [], text
    text = _WIDE.sub(" ", whole)
    for label, notice, edits, seeds, pattern in _searches(tuple(notices.items()))[1]:
        spots = []
        for seed, offset in seeds:
            at = text.find(seed)
            while at >= 0:
                spots.append(at - offset)
                at = text.find(seed, at + 1)
        end = 0
        for spot in sorted(set(spots)):
            if spot + len(notice) - edits <= end:
                continue
            low = max(end, spot - edits)
            m = pattern.search(text, low, spot + len(notice) + 2 * edits)
            if m:
                found.append((label, *m.span(), sum(m.fuzzy_counts), len(notice)))
                end = m.end()
    if found and text != whole:
        starts, lasts = _originals(whole, [s[1] for s in found]), _originals(whole, [s[2] - 1 for s in found])
        found = [(s[0], start, last + 1, *s[3:]) for s, start, last in zip(found, starts, lasts, strict=True)]
    return sorted(found, key=lambda s: (s[1], s[0]))


def scan(texts: pa.Array, notices: dict = NOTICES) -> list[dict]:
    """For each text: its words, the phrases found as ``label, word`` places, and the spans of notices."""
    data, offsets = tx.flat(texts)
    words = tx.split(data, offsets, tx.ALNUM, hashed=False)
    out = []
    for k, text in enumerate(texts.to_pylist()):
        low = text.encode().lower().decode()
        places, phrases = [], find_phrases(low)
        if phrases and not text.isascii():
            chars = np.flatnonzero((data[offsets[k] : offsets[k + 1]] & 0xC0) != 0x80)
            phrases = [(label, int(chars[start])) for label, start in phrases]
        for label, start in phrases:
            at = int(offsets[k]) + start
            places.append({"label": label, "word": int(np.searchsorted(words.starts, at) - words.bounds[k])})
        spans = [dict(zip(SPAN, s, strict=True)) for s in find_notices(low, notices)]
        out.append({"n_words": int(words.bounds[k + 1] - words.bounds[k]), "places": places, "notices": spans})
    return out


def license_marks(text: str = "text", notices: dict = NOTICES) -> F.Column:
    """``n_words``, ``places`` of phrases and spans of ``notices`` in a whole text column; null counts as empty."""

    @F.arrow_udf(from_arrow_type(_FOUND))
    def marks(texts: pa.Array) -> pa.Array:
        return pa.array([x for piece in tx.pieces(texts) for x in scan(piece, notices)], _FOUND)

    return marks(text)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names: places of known phrases, and labels that notices add.

    The score is 1 for a phrase or an exact notice, and lower by the share of edited characters.
    """
    found = read_table(spark, data_dir, "documents").select("doc_id", license_marks().alias("found")).select("doc_id", "found.*")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    closest = F.array_max(F.transform("notices", lambda s: 1 - s["edits"] / s["length"]))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        listed(F.col("places.label")).alias("base_labels"),
        listed(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(closest, F.lit(0.0))).alias("score"), "notices",
    )
