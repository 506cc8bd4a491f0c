"""Secret scans: fixed patterns, and guess costs for values in credential contexts.

Patterns find assigned passwords and tokens, access key ids and long hex strings. Other
values that stand where a credential would (``DB_PASS=...``, ``Authorization: Bearer ...``)
are judged by how many guesses they take: dynamic programming finds the cheapest way to
split a value into known words, dates, repeats, keyboard walks and brute-force spans.
Words are ranked by how often the corpus itself uses them. Placeholders such as
``changeme123`` and ordinary words are cheap and pass; random strings are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from math import log10
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlens.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
_NAME = (
    r"(?:password|passwd|secret|token|api_?key|(?<![a-z0-9])(?:pwd|pass|passphrase|passcode|credentials?|auth|bearer|"
    r"private[_-]?key|access[_-]?key|client[_-]?id|login|pin))"
)
_ASSIGNED = r"""["']?\x20*[:=]"""
#: A value after a credential's name; a name that is followed by a value of its own isn't one.
CONTEXT = re.compile(
    rf"""(?ai){_NAME}(?:{_ASSIGNED}\x20*(?:bearer\x20+|basic\x20+)?["']?|\x20+(?=[^\s"']*[0-9]))(?!{_NAME}{_ASSIGNED})([^\s"'<>,;]+)"""
)
#: Guesses, as a power of ten, from which a value in a credential context counts as a secret.
LEAST_GUESSES = 10.0

#: Words that people often use in passwords and placeholders, most common first.
COMMON = (
    "password pass admin welcome login secret letmein user test master root guest changeme default example hello "
    "monkey dragon sunshine princess football baseball shadow michael superman batman trust love money summer winter "
    "spring autumn monday friday january december access token key api service server database mysql oracle cisco "
    "demo sample placeholder your here none null true false insert value enter string name email company local host"
).split()
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "0123456789")
#: How many of the corpus's words are ranked, which bounds what every task is sent.
RANKED_WORDS = 50_000
#: Words of running text: between spaces or before punctuation, and not right after a colon or an equals sign.
RUNNING_WORD = r"(?<!\S)(?<![:=]\s)\p{L}{4,}(?![^\s.,;:!?)])"
#: Links, mail addresses and file paths, whose parts are judged one by one.
ADDRESS = re.compile(r"(?a)[A-Za-z][A-Za-z0-9+.-]*://|[\w.+-]+@[\w-]+\.[\w.-]+$|(?:~|\.{1,2})?/[\w.-]+(?:/[\w.-]*)+$")
ADDRESS_PART = re.compile(r"[^/?&=@:]+")
DATE = re.compile(r"(?:19|20)\d\d(?:([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
#: Guesses, as powers of ten, for years and days by their length, for a walk, and for how often a unit repeats.
DATE_COSTS = {4: 2.0, 8: 4.5, 10: 4.5}
WALK_COST, REPEAT_COST = 2.2, 0.5
#: Longest unit of a repeat; one more character alone would cost ``LEAST_GUESSES``.
LONGEST_UNIT = 9
LOOKS = str.maketrans("4301$5@7", "aeolssat")


#: Letter pairs that are frequent in English, French, German or Spanish words.
PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li "
    "ch ll be ma si om ur ca el ta la ns di ho pe ec pr no ct us ac il tr ly nc et ut ss so un lo wa ge ie ee wi em ad ol rt na ul ni "
    "mo ai sh id ia am qu ue ei ui au eu".split()
)
#: How many digits, small letters, other letters and marks there are to guess from.
CLASSES = (10, 26, 26, 33)
#: Marks that join words, paths and times or stand around a name to be filled in.
JOINTS = "-_./:${}%<>"


def _kind(character: str) -> int:
    """The class of a character, as its place in ``CLASSES``."""
    return 0 if character.isdigit() else 1 if character.islower() else 2 if character.isalpha() else 3


def _character_cost(value: str, at: int) -> float:
    """Guesses for one character, as a power of ten, after the one before it.

    What goes on as a word or a number would costs 1. Any other character costs the size of
    its class, and more where the one before is of another class.
    """
    this, last = value[at], value[at - 1] if at else ""
    if this in JOINTS or this.isdigit() and last.isdigit() or (last + this).lower() in PAIRS:
        return 1.0
    return log10(CLASSES[_kind(this)]) + (0.0 if last and _kind(last) == _kind(this) else 0.5)


class Ranks(NamedTuple):
    """Guesses for each known word, as a power of ten, and the length of the longest one."""

    costs: dict[str, float]
    longest: int


def rank(words: Iterable[str] = ()) -> Ranks:
    """Guesses by rank: words common in passwords first, then ``words``, most frequent first."""
    costs: dict[str, float] = {}
    for word in (*COMMON, *words):
        costs.setdefault(word, log10(len(costs) + 2))
    return Ranks(costs, max(map(len, costs)))


def corpus_ranks(docs: DataFrame, text: str = "text", most: int = RANKED_WORDS) -> Ranks:
    """Ranks of the ``most`` words that running text uses most often, counted over all whole texts."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(RUNNING_WORD), F.lit(0))).alias("word"))
    counts = found.groupBy(F.lower("word").alias("word")).agg(F.count("*").alias("n"))
    return rank(r.word for r in counts.orderBy(F.desc("n"), "word").limit(most).collect())


@cache
def _basic() -> Ranks:
    return rank()


@cache
def _steps() -> set:
    return {pair for row in KEYBOARD for line in (row, row[::-1]) for pair in zip(line, line[1:], strict=False)}


def value_cost(value: str, ranks: Ranks | None = None) -> float:
    """Guesses for a value as a power of ten: for a link, mail address or path those of its dearest part."""
    if ADDRESS.match(value):
        return max((guess_cost(part, ranks) for part in ADDRESS_PART.findall(value)), default=0.0)
    return guess_cost(value, ranks)


def guess_cost(value: str, ranks: Ranks | None = None) -> float:
    """Guesses needed for ``value``, as a power of ten, over its cheapest segmentation."""
    known, longest = ranks or _basic()
    steps, low = _steps(), value.lower()
    if len(low) != len(value):
        low = value
    plain, size, never = low.translate(LOOKS), len(value), float("inf")
    cost = [0.0] + [never] * size
    #: Least cost before a repeat of each unit length, or before a walk, that reaches up to each place.
    repeats, walks = {unit: [never] * (size + 1) for unit in range(1, LONGEST_UNIT + 1)}, [never] * (size + 1)
    same, walk = [0] * (LONGEST_UNIT + 1), 0
    for stop in range(1, size + 1):
        best = cost[stop - 1] + _character_cost(value, stop - 1)
        for start in range(max(stop - longest, 0), stop - 2):
            guesses = known.get(plain[start:stop])
            if guesses is not None:
                own = low[start:stop]
                best = min(best, cost[start] + guesses + 0.5 * (value[start:stop] != own) + 0.5 * (plain[start:stop] != own))
        for length, guesses in DATE_COSTS.items():
            if stop >= length and value[stop - 1].isdigit() and DATE.fullmatch(value, stop - length, stop):
                best = min(best, cost[stop - length] + guesses)
        for unit, before in repeats.items():
            same[unit] = same[unit] + 1 if stop > unit and value[stop - 1] == value[stop - 1 - unit] else 0
            shortest = max(2 * unit, 3)
            if same[unit] >= shortest - unit:
                before[stop] = min(cost[stop - shortest], before[stop - unit])
                best = min(best, before[stop] + unit + REPEAT_COST)
        walk = walk + 1 if stop > 1 and (low[stop - 2], low[stop - 1]) in steps else 0
        if walk >= 2:
            walks[stop] = min(cost[stop - 3], walks[stop - 1])
            best = min(best, walks[stop] + WALK_COST)
        cost[stop] = best
    return cost[size]


def find_secrets(text: str | None, least_guesses: float = LEAST_GUESSES, ranks: Ranks | None = None) -> list[tuple]:
    """Spans ``(kind, start, end, value_start)`` of a whole text, by start and then kind.

    Within a kind spans don't overlap. A ``guess`` span is only the value, and never one that
    lies within a pattern's span; where a pattern ends inside a value, the whole value is judged.
    """
    if not text:
        return []
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    known, passed, reach = sorted(s[1:3] for s in found), 0, 0
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        while passed < len(known) and known[passed][0] <= start:
            reach = max(reach, known[passed][1])
            passed += 1
        if reach < end and value_cost(m[1], ranks) >= least_guesses:
            found.append(("guess", start, end, start))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


_SPAN = T.StructType([T.StructField("kind", T.StringType()), *(T.StructField(n, T.LongType()) for n in ("start", "end", "value_start"))])


def secret_spans(text: str = "text", least_guesses: float = LEAST_GUESSES, ranks: Broadcast | None = None) -> F.Column:
    """All spans of a text column, as ``kind, start, end, value_start`` in code points; none for null texts.

    ``ranks`` are those of :func:`corpus_ranks`, broadcast; without them only the common passwords are known words.
    """

    @F.arrow_udf(T.ArrayType(_SPAN))
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), *((n, pa.int64()) for n in ("start", "end", "value_start"))]))
        names = ("kind", "start", "end", "value_start")
        return pa.array([[dict(zip(names, s, strict=True)) for s in find_secrets(t.as_py(), least_guesses, ranks.value if ranks else None)] for t in texts], kind)

    return spans(text)


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]", least_guesses: float = LEAST_GUESSES,
           length: str | None = None) -> DataFrame:
    """``docs`` with every secret's value replaced by ``mark``; all rows, other columns and null texts stay.

    Known words are those of ``docs`` itself. Where ``length`` names a column, it is set to the
    new text's length in code points.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(corpus_ranks(docs, text))

    @F.arrow_udf(T.StringType())
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for scalar in texts:
            whole, parts, done = scalar.as_py(), [], 0
            for _, _, end, start in find_secrets(whole, least_guesses, ranks.value):
                if start >= done:
                    parts += [whole[done:start], mark]
                done = max(done, end)
            out.append("".join([*parts, whole[done:]]) if parts else whole)
        return pa.array(out, pa.string())

    cleaned = docs.withColumn(text, clean(text))
    return cleaned.withColumn(length, F.coalesce(F.char_length(text), F.lit(0)).cast("bigint")) if length else cleaned


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of pattern spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    ranks = spark.sparkContext.broadcast(corpus_ranks(docs))
    docs = docs.select("doc_id", secret_spans(ranks=ranks).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    return docs.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
