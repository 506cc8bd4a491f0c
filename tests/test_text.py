"""Id normalisation, tokenising and reading text files with line numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphlens.functions import first_word, strip_one_cr, whitespace_tokens
from graphlens.sources import lines as parse
from graphlens.sources.text_files import read_text_lines


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v STRING").select(expr(F.col("v")).alias("r")).first()["r"]


def test_tokens_and_words(spark):
    assert _one(spark, "  a\t b c\x1cd \r", whitespace_tokens) == ["a", "b", "c", "d"]
    assert _one(spark, "   ", whitespace_tokens) == []
    assert _one(spark, "  Beta acid", first_word) == "Beta"
    assert _one(spark, "   ", first_word) == ""
    assert _one(spark, None, first_word) == ""
    assert _one(spark, "x\r\r", strip_one_cr) == "x\r"


def test_tab_and_whitespace_node_parsing(spark):
    # Lines are made up for the test, including broken ones.
    rows = [
        ("nodes-0.tsv", 1, "id\tname\tkind"),
        ("nodes-0.tsv", 2, "Side Effect::S1\tdry  mouth\tSide Effect"),
        ("nodes-0.tsv", 3, '"Q::1\t"quoted\tCompound\textra'),
        ("nodes-0.tsv", 4, "G::1 short"),
        ("nodes-0.tsv", 5, "\r"),
        ("nodes-0.tsv", 6, "A::1\t\tAnatomy\r"),
    ]
    lines = spark.createDataFrame(rows, "file STRING, line_no BIGINT, line STRING")
    tab, bad = parse.parse_node_lines(lines, parse.TAB)
    got = {r.line_no: (r.id, r.name, r.kind) for r in tab.collect()}
    assert got == {
        2: ("Side Effect::S1", "dry  mouth", "Side Effect"),
        3: ('"Q::1', '"quoted', "Compound"),
        6: ("A::1", "", "Anatomy"),
    }
    assert [r.line_no for r in bad.collect()] == [4]
    ws = {r.line_no: (r.id, r.name, r.kind) for r in parse.parse_node_lines(lines, parse.WHITESPACE).rows.collect()}
    assert ws[2] == ("Side", "Effect::S1 dry mouth Side", "Effect")
    assert ws[4] == ("G::1", "", "short")
    assert ws[6] == ("A::1", "", "Anatomy")


def test_text_lines_numbered_across_splits(spark, tmp_path):
    path = tmp_path / "edges-0001.tsv"
    body = [f"S::{i}\tCuG\tG::{i % 7}" for i in range(1, 5001)]
    body[10] = "S::short\tCuG"
    path.write_text("source\tmetaedge\ttarget\n" + "\n".join(body) + "\n\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = read_text_lines(spark, [str(path)])
        assert lines.rdd.getNumPartitions() > 5
        got = {r.line_no: r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == 5002
    assert got[1] == "source\tmetaedge\ttarget"
    assert got[2] == body[0] and got[5001] == body[-1] and got[5002] == ""
    assert all(got[i + 2] == body[i] for i in range(len(body)))


def test_text_lines_of_files_packed_into_one_task(spark, tmp_path):
    paths = []
    for i in range(3):
        path = tmp_path / f"nodes-{i:04d}.tsv"
        path.write_text("".join(f"N::{i}-{j}\tname {j}\tGene\n" for j in range(1, 4 + i)))
        paths.append(str(path))
    lines = read_text_lines(spark, paths)
    assert lines.rdd.getNumPartitions() == 1
    got = sorted((r.file.split("/")[-1], r.line_no, r.line) for r in lines.collect())
    want = sorted((f"nodes-{i:04d}.tsv", j, f"N::{i}-{j}\tname {j}\tGene") for i in range(3) for j in range(1, 4 + i))
    assert got == want


def test_rankings_from_files_last_node_line_wins_across_files(spark, tmp_path):
    from graphlens.plans.rankings import rankings_from_files

    # Files are made up for the test: C::1 is renamed in the later node file.
    (tmp_path / "nodes-0000.tsv").write_text("id\tname\tkind\nC::1\tOld name\tCompound\nC::2\tBeta\tCompound\n")
    (tmp_path / "nodes-0001.tsv").write_text("id\tname\tkind\nC::1\tNew name\tCompound\n")
    (tmp_path / "edges-0000.tsv").write_text(
        "source\tmetaedge\ttarget\nC::1\tCuG\tG::1\nC::1\tCbG\tG::2\nC::2 CdG G::1\nC::9\tCuG\tG::1\nshort\n"
    )
    nodes = [str(tmp_path / "nodes-0000.tsv"), str(tmp_path / "nodes-0001.tsv")]
    edges = [str(tmp_path / "edges-0000.tsv")]
    kept = rankings_from_files(spark, nodes, edges, str(tmp_path / "out1"), keep_unknown=True)
    q3 = [(r.rank, r.label, r.n1) for r in kept.where("question = 3").orderBy("rank").collect()]
    assert q3 == [(1, "New", 2), (2, "Beta", 1), (3, "", 1)]
    dropped = rankings_from_files(spark, nodes, edges, str(tmp_path / "out2"))
    q3 = [(r.rank, r.label, r.n1) for r in dropped.where("question = 3").orderBy("rank").collect()]
    assert q3 == [(1, "New", 2), (2, "Old", 2), (3, "Beta", 1)]
    quarantined = spark.read.parquet(str(tmp_path / "out1" / "quarantine")).collect()
    assert [(r.file.split("/")[-1], r.line_no) for r in quarantined] == [("edges-0000.tsv", 6)]
