"""Texts of an Arrow column as flat byte arrays, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is worked on alone.
PIECE_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of digits, ASCII letters and every character beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

#: Bytes of words between white space (space, tab, line feed to carriage return).
SOLID = np.ones(256, bool)
SOLID[9:14] = SOLID[32] = False

_MIX = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Word positions: byte ranges, each text's first word, and a 64-bit hash per word."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of ``texts`` of about ``limit`` bytes; null texts become empty."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + limit, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` and the offset at which each begins (one more at the end)."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets * 0
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _STEP, np.uint64), np.full(size, pow(_STEP, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def split(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, hashed: bool = True) -> Words:
    """Words of every text: maximal runs of ``word_bytes``, never across two texts."""
    size = len(data)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < size)]
    begins[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.zeros(0, np.uint64)
    if hashed and len(starts):
        up, down = _powers(1 << max(int(size + 1).bit_length(), PIECE_BYTES.bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_MIX[data] * up[:size], out=total[1:])
        hashes = (total[stops] - total[starts]) * down[starts]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_STEP)
    return Words(starts, stops, np.searchsorted(starts, offsets), hashes)
