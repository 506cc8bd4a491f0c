"""SentencePiece BPE encoding by fitting tokens, and decoding.

Merging gives every prefix of a word exactly one last token. A word is read from the left:
the longest piece that fits the token before it is taken, and taken back for a shorter one
where nothing fits after it. Two tokens fit if merging their joined text gives the same two
again; that is seen by undoing their merges, the latest first. A place from which no way
leads on is tried once, so the work is linear in the length of a text, however long its words are.

Texts and tokens are those of the model's own library, without begin and end ids. Models
need byte fallback, no normalisation and a space put in front of texts; others are refused.
The model travels to the tasks as bytes, so only the caller needs its file.
"""

from __future__ import annotations

import codecs
import math
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import takewhile

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlens.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words whose ids a task remembers before it starts anew, keeping those that it met since, and the longest in characters.
REMEMBERED, REMEMBERED_CHARS = 250_000, 40
PROBE = " A  ﬁ x\n▁ \U0001f600."


def _one_each(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one_each", _one_each)


class PieceEncoder:
    """Encodes and decodes single texts with the vocabulary of one model."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        self.pieces = [library.id_to_piece(k) for k in every]
        plain = [k for k in every if not (library.is_control(k) or library.is_unknown(k) or library.is_byte(k) or library.is_unused(k))]
        self.score = {self.pieces[k]: library.get_score(k) for k in plain}
        self.ids = {self.pieces[k]: k for k in plain}
        self.byte_ids = {int(self.pieces[k][3:5], 16): k for k in every if library.is_byte(k)}
        self._split_off_spaces()
        self.bytes = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, k in self.byte_ids.items():
            self.bytes[k] = bytes([value])
        for k in every:
            if library.is_control(k):
                self.bytes[k] = b""
            elif library.is_unknown(k):
                self.bytes[k] = " ⁇ ".encode()
        self.segments = self._segments()
        self.fitting: dict[tuple[int, int], bool] = {}
        self._undo_merges()
        self.remembered: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        if len(self.byte_ids) != 256 or self.encode(PROBE).tolist() != library.encode(PROBE):
            raise ValueError("the model normalises texts, lacks byte fallback or isn't of the BPE type")

    def _split_off_spaces(self) -> None:
        """Pieces of several spaces that tie for the lowest score are merged last, from the left."""
        runs = [p for p in self.ids if len(p) > 1 and not p.strip(SPACE)]
        scores = {self.score[p] for p in runs}
        self.runs: dict[int, int] = {}
        if len(scores) == 1 and len(runs) > 1:
            self.runs = {len(p): self.ids.pop(p) for p in runs}
        rest = [self.score[p] for p in self.ids if len(p) > 1]
        if len(set(rest)) < len(rest) or (self.runs and min(rest) <= scores.pop()):
            raise ValueError("pieces share a score, so their order of merging is open")

    def _segments(self) -> Callable[[str], list[str]]:
        """Cuts a text where no piece can cross: after letters, before spaces and around unknown characters."""
        single = {p for p in self.ids if len(p) == 1}
        joined = {pair for p in self.ids for pair in zip(p, p[1:])}
        letters, found = set(), {c for c in single if c.isalpha()}
        while found:
            letters |= found
            found = {b for a, b in joined if a in letters} - letters
        if SPACE in letters or any(b == SPACE != a for a, b in joined) or {c for pair in joined for c in pair} - single:
            raise ValueError("pieces hold characters that are no pieces, or spaces after letters")
        letter, other = ("".join(map(re.escape, sorted(chars))) for chars in (letters, single - letters - {SPACE}))
        return re.compile(f"{SPACE}*+(?:[{letter}]++|[{other}]++[{letter}]*+)|{SPACE}++|.", re.DOTALL).findall

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored neighbours are joined first, the leftmost on ties."""
        parts = list(text)
        while True:
            joined = [self.score.get(a + b) if a + b in self.ids else None for a, b in zip(parts, parts[1:])]
            best = max((s for s in joined if s is not None), default=None)
            if best is None:
                return parts
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _undo_merges(self) -> None:
        """The order in which pieces are made, the two parts of each, and the next shorter piece that begins it."""
        self.order, self.parts = [0] * len(self.pieces), {}
        self.tokens = {p: k for p, k in self.ids.items() if len(p) == 1}
        longer = sorted((p for p in self.ids if len(p) > 1), key=self.score.get, reverse=True)
        for place, piece in enumerate(longer, 1):
            self.order[self.ids[piece]] = place
        for place, piece in enumerate(longer, 1):
            halves = ((self.tokens.get(piece[:cut]), self.tokens.get(piece[cut:])) for cut in range(1, len(piece)))
            made = next((pair for pair in halves if None not in pair and self.fits(*pair, place)), None)
            if made:
                self.parts[self.ids[piece]], self.tokens[piece] = made, self.ids[piece]
            elif self.merge(piece) == [piece]:
                raise ValueError("a piece is made of pieces that are merged after it")
        self.shorter = {k: next((self.tokens[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.tokens), -1) for p, k in self.tokens.items()}
        beginnings = ahocorasick.Automaton()
        self.begun: dict[str, int] = {}
        for piece in sorted(self.tokens, key=len):
            beginnings.add_word(piece, True)
            for end in range(1, len(piece) + 1):
                begun = piece[:end]
                self.begun[begun] = self.tokens.get(begun, self.begun.get(begun[:-1], -1))
        self.longest = max(map(len, self.tokens))
        self.known_length = beginnings.longest_prefix

    def fits(self, before: int, piece: int, until: float = math.inf) -> bool:
        """Whether ``piece`` stays a token of its own after the token ``before``, up to the merge numbered ``until``."""
        pieces, ids, order = self.pieces, self.ids, self.order
        while True:
            joined = ids.get(pieces[before] + pieces[piece])
            if joined is not None and order[joined] < until:
                return False
            if order[before] > order[piece]:
                until, before = order[before], self.parts[before][1]
            elif order[piece]:
                until, piece = order[piece] + 1, self.parts[piece][0]
            else:
                return True

    def _known(self, word: str) -> bytes:
        """The packed ids of a segment, remembered if it is short."""
        known = self.remembered.get(word)
        if known is None:
            known = self.earlier.get(word) or array("i", self._segment(word)).tobytes()
            if len(word) <= REMEMBERED_CHARS:
                if len(self.remembered) >= REMEMBERED:
                    self.earlier, self.remembered = self.remembered, {}
                self.remembered[word] = known
        return known

    def _segment(self, word: str) -> tuple[int, ...] | list[int]:
        """Ids of a run of spaces, signs and letters, or of one unknown character."""
        if len(word) == 1 and word not in self.ids:
            return tuple(self.byte_ids[b] for b in word.encode())
        size, dead, longest = len(word), set(), self.longest
        fitting, pieces, shorter = self.fitting, self.pieces, self.shorter
        ids, last, at, piece = [], -1, 0, self._longest(word)
        while True:
            end = at + len(pieces[piece])
            fits = end not in dead
            if fits and ids:
                fits = fitting.get((last, piece))
                if fits is None:
                    fits = fitting[last, piece] = self.fits(last, piece)
            if fits:
                ids.append(piece)
                if end == size:
                    break
                last, at, piece = piece, end, self._longest(word[end : end + longest])
                continue
            piece = shorter[piece]
            while piece < 0:
                dead.add(at)
                taken = ids.pop()
                at -= len(pieces[taken])
                last, piece = ids[-1] if ids else -1, shorter[taken]
        return self._join_spaces(ids) if self.runs and word.startswith(SPACE * 2) else ids

    def _longest(self, rest: str) -> int:
        """The longest piece that begins ``rest``."""
        return self.begun[rest[: self.known_length(rest)]]

    def _join_spaces(self, ids: list[int]) -> list[int]:
        space = self.ids[SPACE]
        count = sum(1 for _ in takewhile(space.__eq__, ids))
        if count < 2:
            return ids
        sizes: list[int] = []
        for _ in range(count):
            sizes.append(1)
            while len(sizes) > 1 and sizes[-2] + sizes[-1] in self.runs:
                sizes[-2:] = [sizes[-2] + sizes[-1]]
        return [self.runs.get(size, space) for size in sizes] + ids[count:]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; an empty text has none."""
        words = self.segments(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join([own or self._known(word) for word, own in zip(words, map(self.remembered.get, words))]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; each byte that is no part of a character becomes U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "one_each")
        first = next((k for k in ids if self.bytes[k]), None)
        return text[1:] if first is not None and self.pieces[first].startswith(SPACE) else text


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, built once in each Python process."""
    return PieceEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """A model's bytes; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoder(model: bytes) -> Callable[[str | Column], Column]:
    """A column function from texts to ``array<int>``; null gives null."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        own = piece_encoder(model)
        ids = [own.encode(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, ends[:0]])), mask=texts.is_null())

    return encode


def decoder(model: bytes) -> Callable[[str | Column], Column]:
    """A column function from ``array<int>`` to texts; null gives null."""

    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        own, known = piece_encoder(model), ids.is_valid().to_pylist()
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        flat = ids.flatten().to_numpy()
        return pa.array([own.decode(flat[a:b].tolist()) if valid else None for valid, a, b in zip(known, ends, ends[1:])], pa.string())

    return decode


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them.

    A null text counts as empty: no tokens, digests of the empty string.
    """
    model = read_model()
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = docs.select("doc_id", encoder(model)("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoder(model)("ids"), 256).alias("decoded_sha256"),
    )
