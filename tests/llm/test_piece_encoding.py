"""Piece encoding and decoding against the model's own library."""

import hashlib
import random

import pytest
import sentencepiece

from graphlens.llm import piece_encoding as pe
from graphlens.sources.tables import read_table


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=pe.read_model())


@pytest.fixture(scope="module")
def own():
    return pe.piece_encoder(pe.read_model())


def test_random_texts(library, own):
    draw = random.Random(1)
    parts = [" ", "  ", "▁", "a", "t", "h", "e", "in", "\n", "\t", "\0", ".", "..", "é", "é", "日", "本", "😀", "the", "s", "<s>", "<0x41>", " " * 7, "x" * 5]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        ids = library.encode(text)
        assert own.encode(text).tolist() == ids, repr(text)
        assert own.decode(ids) == library.decode(ids), repr(text)


def test_runs_and_long_texts(library, own):
    for text in [*(" " * n for n in range(1, 130)), " " * 999 + "a", "ab" * 20_000, "the " * 20_000, "\n" * 5000, "日" * 5000]:
        assert own.encode(text).tolist() == library.encode(text)


def test_decoding_of_any_ids(library, own):
    draw = random.Random(2)
    for _ in range(5000):
        ids = [draw.choice([draw.randrange(3, 259), draw.randrange(library.get_piece_size()), 259]) for _ in range(draw.randint(0, 8))]
        assert own.decode(ids) == library.decode(ids), ids


def test_fitting_tokens_are_kept_by_merging(own):
    word = "▁unbelievable"
    ids = own.encode("unbelievable").tolist()
    assert [own.pieces[k] for k in ids] == own.merge(word)


def test_fitting_pairs_are_those_that_merging_keeps(own):
    draw = random.Random(3)
    tokens = sorted(own.ids.values())
    for pair in [draw.sample(tokens, 2) for _ in range(5000)] + [[k, k] for k in tokens[:2000]]:
        texts = [own.pieces[k] for k in pair]
        assert own.fits(*pair) == (own.merge("".join(texts)) == texts), texts


def test_new_words_are_encoded_without_merging_their_texts(library, monkeypatch):
    fresh = pe.PieceEncoder(pe.read_model())
    monkeypatch.setattr(fresh, "merge", None)
    text = "unbelievable reenoran mentementing ofreonshed"
    assert fresh.encode(text).tolist() == library.encode(text)


def test_columns(spark):
    model = pe.read_model()
    rows = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, "", None), (None, None, "y")], "id long, text string, ids string")
    found = rows.select("id", "ids", pe.encoder(model)("text").alias("tokens")).withColumn("text", pe.decoder(model)("tokens"))
    assert [(r.id, r.ids, r.text) for r in found.collect()] == [(1, "x", "a b"), (1, "x", "a b"), (2, None, ""), (None, "y", None)]
    assert rows.limit(0).select(pe.encoder(model)("text")).count() == 0


def test_report_of_odd_documents(spark, odd, library):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for row in read_table(spark, odd, "documents").select("doc_id", "text").collect():
        ids = library.encode(row.text or "")
        want.append((row.doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids) if ids else "")))
    found = [tuple(r) for r in pe.encoding_report(spark, odd).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
