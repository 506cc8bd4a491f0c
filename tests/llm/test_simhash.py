"""SimHash groups against brute force over all pairs."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from graphlens.llm import simhash as sh


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("text", [None, "", "  ", "One", "one Two", "a b c", "Ünï É ß x " * 300, "w " * 5000 + "end"])
def test_fingerprint(text):
    assert sh.fingerprint(text) == plain_fingerprint(text)


def test_keys_meet_within_two_bits():
    draw = random.Random(3)
    for _ in range(300):
        value = draw.getrandbits(64)
        other = value ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64))
        keys, counts = sh.golay_keys(np.array([value, other], np.uint64))
        assert set(keys[: counts[0]]) & set(keys[counts[0] :])
        assert len(keys) <= 36


@pytest.mark.parametrize("paired", [64, 2])
def test_links_connect_all_near_values(spark, paired):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        prints.append(draw.choice(prints) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ draw.choice([0, 1 << draw.randrange(64)]))
    prints = sorted(set(prints))
    rows = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    links = sh.near_links(rows, paired=paired)
    labels = {np.int64(r.node).astype(np.uint64).item(): r.label for r in sh.connected(links).collect()}
    got = [labels.get(p, p) for p in prints]
    want = plain_groups(prints)
    assert len(set(got)) == len(set(want)) == len(set(zip(got, want, strict=True)))


def test_groups_and_odd_rows(spark):
    base = " ".join(f"word{k}" for k in range(3000))
    texts = [(9, base), (4, base + " more"), (7, base.upper()), (7, base.upper()), (None, base), (1, None), (2, ""), (3, "Other text here"), (None, "lone one")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, fingerprint string")
    got = {(r.doc_id, r.component_id) for r in sh.near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(t) for _, t in texts]
    assert (prints[0] ^ prints[1]).bit_count() <= 2
    assert got == {(9, 4), (4, 4), (7, 4), (None, 4), (1, 1), (2, 1), (3, 3), (None, None)}
    kept = sh.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "None"]
    assert sh.near_duplicate_groups(docs.where(F.lit(False))).count() == 0
    assert sh.drop_near_duplicates(docs.where(F.lit(False))).count() == 0
