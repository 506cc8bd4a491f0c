"""The command-line runner writes a job's result."""

from __future__ import annotations

from graphlens.__main__ import main


def test_run_a_file_job(spark, tmp_path):
    # File contents are made up for the test.
    nodes, edges, out = (str(tmp_path / name) for name in ("n.tsv", "e.tsv", "result"))
    (tmp_path / "n.tsv").write_text("id\tname\tkind\nDisease::D1\tfirst disease\tDisease\nGene::1\tGA\tGene\n")
    (tmp_path / "e.tsv").write_text("source\tmetaedge\ttarget\nDisease::D1\tDaG\tGene::1\n")
    assert main(["disease_store_from_files", out, "--nodes", nodes, "--edges", edges]) == 0
    (row,) = spark.read.parquet(out).collect()
    assert row.id == "Disease::D1" and row.DaG == ["GA"]
