"""Separator scan against splitting whole files, over odd block sizes."""

import numpy as np
import pytest

from graphlens.llm import token_files as tf

END = 7


def plain(tokens):
    rows, start = [], 0
    for k, token in enumerate(tokens):
        if token == END:
            rows.append((len(rows), start, k - start, True))
            start = k + 1
    return rows + ([(len(rows), start, len(tokens) - start, False)] if start < len(tokens) else [])


@pytest.mark.parametrize("width,block", [(2, 6), (4, 40), (2, 1 << 20)])
def test_counts(spark, tmp_path, width, block):
    draw = np.random.default_rng(1)
    files = {"a.bin": draw.integers(5, 12, 300), "b.bin": np.full(50, 1), "c.bin": np.array([END, END]), "d.bin": np.zeros(0, int), "e.bin": np.append(np.ones(40, int), END)}
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(tokens.astype(f"<u{width}").tobytes())
    rows = tf.count_tokens(spark, str(tmp_path), END, width, block).collect()
    for name, tokens in files.items():
        own = sorted((r.document, r.first_token, r.n_tokens, r.closed) for r in rows if r.file.endswith(name))
        assert own == plain(tokens.tolist())
