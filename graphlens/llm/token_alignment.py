"""Align the tokens of two tokenizers, to carry labels or probabilities from one to the other.

Every text is tokenised whole by both. Wherever both have a token that begins with a space
and the tokens before it end at the same byte, the text is cut into windows; their alignment
is remembered by their token ids, as most words return. Within a window, tokens are grouped
between the bytes at which tokens of both end, and the last tokens of a group are linked.

:func:`align` gives each document's groups and links, :func:`link_counts` how often the
corpus links two ids. One of two linked tokens ends with all bytes of the other, so the
number of linked id pairs is at most the bytes of both vocabularies (some 500,000 for
50,000 and 32,000 tokens) and their counts can be sent to all tasks, however large the corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlens.llm.piece_encoding import SPACE, read_model
from graphlens.llm.texts import pieces
from graphlens.session import materialize, new_output_dir
from graphlens.sources.tables import read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
#: How byte-level tokenizers cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Windows that a task remembers before it starts anew, keeping those that it met since.
REMEMBERED = 200_000
LINK = T.StructType([T.StructField(name, T.IntegerType()) for name in ("a", "b", "n")])
ALIGNMENT = T.StructType([
    *(T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups")),
    T.StructField("groups", T.StringType()),
    T.StructField("links", T.ArrayType(LINK)),
])


class Vocabulary:
    """The bytes of each token, their number, and whether they begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.size = [len(t) for t in tokens]
        self.sizes = np.array(self.size)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])


def byte_alphabet() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def byte_level_ranks(tokenizer: bytes) -> dict[bytes, int]:
    """The ids of a byte-level BPE tokenizer's tokens; the ids must rise in order of merging."""
    model, alphabet = json.loads(tokenizer)["model"], byte_alphabet()
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    order = [model["vocab"][m] for m in merged]
    if order != sorted(order) or len(order) + 256 != len(model["vocab"]):
        raise ValueError("the tokenizer's ids don't follow its merges")
    return {bytes(map(alphabet.__getitem__, token)): k for token, k in model["vocab"].items()}


class Aligner:
    """Aligns texts between a byte-level tokenizer (a) and a SentencePiece model (b).

    Windows are remembered by the ids of both, packed as 4-byte numbers with those of b below zero
    (``~b``), which also find b's sizes and names at the end of the lists shared with a.
    """

    def __init__(self, a: bytes, b: bytes):
        ranks = byte_level_ranks(a)
        self.encode_a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.a = Vocabulary(sorted(ranks, key=ranks.get))
        model = sentencepiece.SentencePieceProcessor(model_proto=b)
        self.encode_b = model.encode
        names = [(model.is_byte(k), model.id_to_piece(k)) for k in range(model.get_piece_size())]
        self.b = Vocabulary([bytes([int(p[3:5], 16)]) if is_byte else p.replace(SPACE, " ").encode() for is_byte, p in names])
        self.size = self.a.size + self.b.size[::-1]
        self.name = [f",{k}" for k in (*range(len(self.a.size)), *reversed(range(len(self.b.size))))]
        self.remembered: dict[bytes, tuple[str, bytes]] = {}
        self.earlier: dict[bytes, tuple[str, bytes]] = {}

    def window(self, ids: bytes) -> tuple[str, bytes]:
        """A window's groups as text, and its links as 8-byte numbers (``a`` in the upper half, ``b`` in the lower)."""
        size, name = self.size, self.name
        ends, groups, links = {}, [], []
        end = start = 0
        shown = ""
        both = memoryview(ids).cast("i").tolist()
        for place, token in enumerate(both):
            if token < 0:
                break
            end += size[token]
            ends[end] = place
        end = 0
        for token in both[place:]:
            end += size[token]
            shown += name[token]
            last = ends.get(end)
            if last is not None:
                groups.append("".join([name[k] for k in both[start : last + 1]])[1:] + "|" + shown[1:])
                links.append(both[last] << 32 | ~token)
                start, shown = last + 1, ""
        return ";".join(groups), pack(f"{len(links)}q", *links)

    def windows(self, ids_a: np.ndarray, ids_b: np.ndarray) -> list[bytes]:
        """The packed ids of a text's windows, in order."""
        ends_a, ends_b = np.cumsum(self.a.sizes[ids_a]), np.cumsum(self.b.sizes[ids_b])
        at_a = np.flatnonzero(self.a.spaced[ids_a[1:]]) + 1
        at_b = np.flatnonzero(self.b.spaced[ids_b[1:]]) + 1
        shared = np.searchsorted(ends_b[at_b - 1], ends_a[at_a - 1])
        met = shared < len(at_b)
        met[met] = ends_b[at_b[shared[met]] - 1] == ends_a[at_a[met] - 1]
        cuts_a = np.concatenate([[0], at_a[met], [len(ids_a)]])
        cuts_b = np.concatenate([[0], at_b[shared[met]], [len(ids_b)]])
        packed = np.empty(len(ids_a) + len(ids_b), np.int32)
        packed[np.arange(len(ids_a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = ids_a
        packed[np.arange(len(ids_b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = ~ids_b
        data, cuts = packed.tobytes(), (4 * (cuts_a + cuts_b)).tolist()
        return [data[start:end] for start, end in zip(cuts, cuts[1:])]

    def _known(self, window: bytes) -> tuple[str, bytes]:
        known = self.remembered.get(window)
        if known is None:
            known = self.earlier.get(window) or self.window(window)
            if len(self.remembered) >= REMEMBERED:
                self.earlier, self.remembered = self.remembered, {}
            self.remembered[window] = known
        return known

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray]:
        """Tokens of both, the groups as text, and all links as numbers."""
        spaced = " " + (text or "")
        a, b = (self.encode_a(spaced), self.encode_b(text)) if text else ([], [])
        if not text or any(b"".join(map(own.tokens.__getitem__, ids)) != spaced.encode() for own, ids in ((self.a, a), (self.b, b))):
            return 0, 0, "", np.zeros(0, np.int64)
        windows = self.windows(np.array(a), np.array(b))
        aligned = [known or self._known(window) for window, known in zip(windows, map(self.remembered.get, windows))]
        links = np.frombuffer(b"".join([own for _, own in aligned]), np.int64)
        return len(a), len(b), ";".join([groups for groups, _ in aligned]), links


@lru_cache(maxsize=1)
def _aligner(a: bytes, b: bytes) -> Aligner:
    return Aligner(a, b)


def _aligned(own: Aligner, texts: pa.Array) -> pa.Array:
    rows = [own.align(text.as_py()) for text in texts]
    linked = [np.unique(links, return_counts=True) for *_, links in rows]
    pairs = np.concatenate([codes for codes, _ in linked])
    columns = pairs >> 32, pairs & 0xFFFFFFFF, np.concatenate([counts for _, counts in linked])
    links = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns], names=LINK.names)
    ends = np.cumsum([0, *(len(codes) for codes, _ in linked)])
    return pa.StructArray.from_arrays([
        pa.array([n_a for n_a, *_ in rows], pa.int64()),
        pa.array([n_b for _, n_b, *_ in rows], pa.int64()),
        pa.array([len(links) for *_, links in rows], pa.int64()),
        pa.array([groups for _, _, groups, _ in rows], pa.string()),
        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), links),
    ], names=ALIGNMENT.names)


def align(docs: DataFrame, a: bytes, b: bytes, text: str = "text", into: str = "alignment") -> DataFrame:
    """``docs`` with the alignment of ``text`` instead of the text, as the struct ``into``.

    ``a`` and ``b`` are the contents of a byte-level tokenizer file and a SentencePiece model;
    ``a`` reads the text behind a space, as ``b`` puts one in front by itself. ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that the tokens don't spell, has no
    tokens. A column already called ``into`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, into)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(a, b)
        for batch in batches:
            done = 0
            for part in pieces(batch.column(len(kept))):
                rows = batch.slice(done, len(part))
                done += len(part)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], _aligned(own, part)], names=[*kept, into])

    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(into, ALIGNMENT)])
    return docs.select(*kept, text).mapInArrow(work, schema)


def link_counts(aligned: DataFrame, links: str = "links") -> DataFrame:
    """How often all documents link ids ``a`` and ``b``: ``a, b, count, best`` (no ``a`` is linked to ``b`` more often)."""
    counted = aligned.select(F.inline(links)).groupBy("a", "b").agg(F.sum("n").alias("count"))
    return counted.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, groups and links, and how usual its links are in the corpus."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE), "rb") as file:
        byte_level = file.read()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align(docs, byte_level, read_model()).select(
        "doc_id", "alignment.*", F.monotonically_increasing_id().alias("row")
    ).withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(""))
    aligned = materialize(aligned.drop("groups"), new_output_dir(spark, "token_alignment"))
    counts = materialize(link_counts(aligned), new_output_dir(spark, "token_links"))
    judged = (
        aligned.select("row", F.inline("links"))
        .join(F.broadcast(counts), ["a", "b"])
        .groupBy("row")
        .agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    )
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return aligned.join(judged, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", number("n_links"), number("n_best"), number("count_sum"), "groups_sha256"
    )
