"""Token alignment against a plain version over all pairs of tokens, with the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from graphlens.llm import token_alignment as ta
from graphlens.llm.piece_encoding import read_model
from graphlens.sources.tables import read_table

TEXTS = ["a", " a", "Hello, wörld!\n\nnaïve  tokens", "no▁space", "日本語 text 😀 end ", "<|endoftext|> <s>", "x" * 3000, "\0\t", "the " * 500, "don't we'll  \n ", "", None]


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], ta.BYTE_LEVEL_FILE), "rb") as file:
        return file.read(), read_model()


def plain(texts, files):
    """Each text's ids, groups and links, from the ends that tokens of both share."""
    a = Tokenizer.from_str(files[0].decode())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    alphabet = ta.byte_alphabet()
    out = []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text or "")
        ends = []
        for ids, spell in (
            (ids_a, lambda k: bytes(alphabet[c] for c in a.id_to_token(k))),
            (ids_b, lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()),
        ):
            written, own = b"", []
            for k in ids:
                written += spell(k)
                own.append(len(written))
            ends.append((own, written))
        if not text or any(written != (" " + text).encode() for _, written in ends):
            out.append(([], [], "", []))
            continue
        (ends_a, _), (ends_b, _) = ends
        place_a, place_b = ({end: k + 1 for k, end in enumerate(ends)} for ends in (ends_a, ends_b))
        groups, links, start_a, start_b = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            end_a, end_b = place_a[end], place_b[end]
            groups.append(",".join(map(str, ids_a[start_a:end_a])) + "|" + ",".join(map(str, ids_b[start_b:end_b])))
            links.append((ids_a[end_a - 1], ids_b[end_b - 1]))
            start_a, start_b = end_a, end_b
        out.append((ids_a, ids_b, ";".join(groups), links))
    return out


def test_alignment_of_texts(spark, files):
    rows = spark.createDataFrame([(k, text, "old") for k, text in enumerate(TEXTS)], "id int, text string, alignment string")
    found = {r.id: r.alignment for r in ta.align(rows, *files).collect()}
    for k, (ids_a, ids_b, groups, links) in enumerate(plain(TEXTS, files)):
        own = found[k]
        assert (own.n_a, own.n_b, own.n_groups, own.groups) == (len(ids_a), len(ids_b), len(links), groups)
        assert {(x.a, x.b): x.n for x in own.links} == Counter(links)
    assert ta.align(rows.limit(0), *files).columns == ["id", "alignment"]


def test_remembered_windows_are_renewed(files, monkeypatch):
    monkeypatch.setattr(ta, "REMEMBERED", 3)
    own = ta.Aligner(*files)
    texts = [t for t in TEXTS if t] * 2
    for text, (_, _, groups, _) in zip(texts, plain(texts, files)):
        assert own.align(text)[2] == groups


def test_report_of_odd_documents(spark, odd, files):
    docs = read_table(spark, odd, "documents").select("doc_id", "text").collect()
    aligned = plain([r.text for r in docs], files)
    counts = Counter(link for *_, links in aligned for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = [
        (r.doc_id, len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for r, (a, b, groups, links) in zip(docs, aligned)
    ]
    assert sorted(map(tuple, ta.alignment_report(spark, odd).collect()), key=str) == sorted(want, key=str)
