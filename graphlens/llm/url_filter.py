"""URL filters: listed rules first, then the words in a host and path.

Host names often join words (``cheappillsonline``). The cheapest split under a unigram
model, found with the Viterbi algorithm, recovers them; word frequencies come from the
text of all pages. Multinomial naive Bayes then weighs the words of host and path. It
learns from hosts that carry a word of a short seed list, and so extends to other words
that such hosts use. Each host counts a word once, however many pages it has.
"""

from __future__ import annotations

import re
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlens.session import materialize, new_output_dir
from graphlens.sources.tables import read_table

#: Verdict and rule; a rule is a host (with its subdomains) and the start of a path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Words that mark a host as unwanted for training.
UNWANTED = (
    "ads adult bet bets betting bonus casino cialis crack dating escort gambling keygen loan lottery malware pills poker "
    "porn replica sex slots spam torrent viagra warez xxx"
).split()
LONGEST_WORD = 24
SMOOTHING = 10.0
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: str = "url") -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _CAPITALS, _SMALL)


def path(url: str = "url") -> Column:
    """The part after the host up to ``?`` or ``#``; empty for null urls and those without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """``verdict`` and ``rule`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "block")):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def word_counts(texts: DataFrame, text: str = "html") -> DataFrame:
    """``word, n``: how often each run of letters occurs in the visible text."""
    visible = F.lower(F.regexp_replace(text, "(?s)<[^>]*>", " "))
    words = texts.select(F.explode(F.regexp_extract_all(visible, F.lit("[a-z]+"), F.lit(0))).alias("word"))
    return words.where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def split_words(name: str, counts: dict, total: int) -> list[str]:
    """The likeliest split of every run of letters in ``name`` into words; digits count as ``0``."""
    unknown = lambda size: log(10 / total) - size * log(10)
    out = []
    for run in re.findall("[a-z]+|[0-9]+", name):
        if run[0].isdigit():
            out.append("0")
            continue
        best = [(0.0, 0)]
        for stop in range(1, len(run) + 1):
            options = []
            for start in range(max(0, stop - LONGEST_WORD), stop):
                seen = counts.get(run[start:stop])
                options.append((best[start][0] + (log(seen / total) if seen else unknown(stop - start)), start))
            best.append(max(options))
        words, stop = [], len(run)
        while stop:
            start = best[stop][1]
            words.append(run[start:stop])
            stop = start
        out += reversed(words)
    return out


@F.arrow_udf(T.ArrayType(T.StringType()))
def _substrings(names: pa.Array) -> pa.Array:
    runs = ([r for r in re.findall("[a-z]+", n.as_py())] for n in names)
    return pa.array([
        sorted({r[a:b] for r in own for a in range(len(r)) for b in range(a + 2, min(a + LONGEST_WORD, len(r)) + 1)}) for own in runs
    ], pa.list_(pa.string()))


def split_hosts(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """Stored ``host, words`` for distinct ``host`` rows, split under the word counts."""
    total = (counts.agg(F.sum("n")).first()[0] or 0) + 1000
    seeds = {word: max(total // 100_000, 1) for word in UNWANTED}

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def split(names: pa.Array, known: pa.Array) -> pa.Array:
        rows = zip(names.to_pylist(), known.to_pylist(), strict=True)
        return pa.array([split_words(n, seeds | {k["word"]: k["n"] for k in own}, total) for n, own in rows], pa.list_(pa.string()))

    inside = hosts.select("host", F.explode(_substrings("host")).alias("word")).join(counts, "word")
    known = inside.groupBy("host").agg(F.collect_list(F.struct("word", "n")).alias("known"))
    joined = hosts.join(known, "host", "left").withColumn("known", F.coalesce("known", F.array().cast("array<struct<word:string,n:bigint>>")))
    return materialize(joined.select("host", split("host", "known").alias("words")), new_output_dir(hosts.sparkSession, "url_filter"))


def path_words(path: Column) -> Column:
    """Lower-cased runs of letters in a path, and ``0`` for each number."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(path), "[0-9]+", "0"), F.lit("[a-z]+|0"), F.lit(0))


def train(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Stored ``word, weight`` of naive Bayes, as log odds that a url with the word is unwanted.

    ``pages`` has ``host, path``; ``hosts`` the split ``words`` of each host. A word's share in
    either kind is smoothed with its share in both, so a word that both use alike weighs
    nothing. Every word has a weight of its own.
    """
    unwanted = F.arrays_overlap("words", F.lit(UNWANTED)).cast("int")
    marked = hosts.select("host", "words", unwanted.alias("unwanted"))
    in_paths = pages.select("host", F.explode(path_words(F.col("path"))).alias("word")).distinct().join(marked.select("host", "unwanted"), "host")
    words = marked.select("host", F.explode(F.array_distinct("words")).alias("word"), "unwanted").unionByName(in_paths)
    seen = words.groupBy("word").agg(F.sum("unwanted").alias("bad"), F.sum(1 - F.col("unwanted")).alias("good"))
    seen = materialize(seen, new_output_dir(hosts.sparkSession, "url_filter"))
    bad, good = (n or 0 for n in seen.agg(F.sum("bad"), F.sum("good")).first())
    smooth = (F.col("bad") + F.col("good")) * (SMOOTHING / max(bad + good, 1))
    weight = F.log((F.col("bad") + smooth) / (bad + SMOOTHING)) - F.log((F.col("good") + smooth) / (good + SMOOTHING))
    return seen.select("word", weight.alias("weight"))


def total_weights(rows: DataFrame, key: str, words: Column, weights: DataFrame) -> DataFrame:
    """``key, odds``: the summed weights of the different ``words`` of each distinct ``key``; none for keys without words.

    Weights are summed as decimals, so that their order doesn't matter.
    """
    each = rows.select(key, F.explode(F.array_distinct(words)).alias("word")).join(weights, "word")
    return each.groupBy(key).agg(F.sum(F.col("weight").cast("decimal(20,12)")).cast("double").alias("odds"))


def judge(pages: DataFrame, url: str = "url", html: str = "html", rules: tuple = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``odds``.

    Columns of these names are replaced. A url that no rule fits is blocked when its words are
    likelier in unwanted urls. Null urls and those without a host have no words, and pass.
    Repeated rows are judged alike.
    """
    new = ("host", "path", "rule", "verdict", "odds")
    spark = pages.sparkSession
    parts = pages.select(host(url).alias("host"), path(url).alias("path"))
    counts = materialize(word_counts(pages, html), new_output_dir(spark, "url_filter"))
    hosts = split_hosts(parts.select("host").distinct(), counts)
    weights = train(parts, hosts)

    # Paths with the same words weigh the same, so each set of words is summed up once.
    in_path = F.array_join(F.array_sort(F.array_distinct(path_words(F.col("path")))), " ")
    pairs = materialize(parts.select("host", in_path.alias("in_path")).distinct(), new_output_dir(spark, "url_filter"))
    of_hosts = total_weights(hosts, "host", F.col("words"), weights).withColumnRenamed("odds", "host_odds")
    of_paths = total_weights(pairs.select("in_path").where("in_path <> ''").distinct(), "in_path", F.split("in_path", " "), weights)
    scored = pairs.join(of_hosts, "host", "left").join(of_paths, "in_path", "left").select(
        F.col("host").alias("_host"), F.col("in_path").alias("_in_path"),
        (F.coalesce("host_odds", F.lit(0.0)) + F.coalesce("odds", F.lit(0.0))).alias("odds"))
    scored = materialize(scored, new_output_dir(spark, "url_filter"))

    kept = [c for c in pages.columns if c not in new or c in (url, html)]
    rows = pages.select(F.struct(*kept).alias("page"), host(url).alias("host"), path(url).alias("path")).withColumn("in_path", in_path)
    rows = rows.join(scored, (F.col("host") == F.col("_host")) & (F.col("in_path") == F.col("_in_path"))).select(
        "page", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("found"), "odds")
    learnt = F.when(F.col("odds") > 0, "block").otherwise("allow")
    return rows.select("page.*", "host", "path", "found.rule", F.coalesce("found.verdict", learnt).alias("verdict"), "odds")


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the url of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "odds")
