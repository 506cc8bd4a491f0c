"""Parsing raw node and edge lines into graph rows.

Input is a lines table ``file, line_no, line`` (from :func:`read_text_lines` or a
stored copy of delivered files). Line 1 of each file is a header. A line that is empty
once one trailing carriage return is removed is skipped. Two splitting modes:

* ``tab``: fields are split on tab characters only and kept exactly as written.
* ``whitespace``: tokens are runs of non-space characters, for files whose
  separators were rewritten as spaces. A node line's first token is the id, its last the kind, and the tokens
  between, joined by single spaces, the name.

Parsing tags every line ``ok`` or with the reason it is quarantined, so one bad line
never fails a load. :func:`store_tagged` writes the tagged lines once, partitioned by
status, and hands back the parsed rows and the quarantine as two cheap reads.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.functions.text import strip_one_cr, tab_fields, whitespace_tokens

TAB = "tab"
WHITESPACE = "whitespace"
OK = "ok"
TOO_FEW = "too_few_fields"
QUARANTINE_COLUMNS = ("file", "line_no", "line", "reason")


class Parsed(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def files_matching(lines: DataFrame, *prefixes: str) -> DataFrame:
    """Lines of files whose base name starts with one of ``prefixes`` and ends in ``.tsv``."""
    base = F.element_at(F.split(F.col("file"), "/"), -1)
    named = F.lit(False)
    for prefix in prefixes:
        named = named | base.startswith(prefix)
    return lines.where(named & base.endswith(".tsv"))


def body_lines(lines: DataFrame, skip_header: bool = True) -> DataFrame:
    """Drop headers and blank lines; add ``text``, the line without one trailing CR."""
    text = strip_one_cr(F.col("line"))
    body = lines.select("file", "line_no", "line", text.alias("text")).where(F.col("text") != "")
    if skip_header:
        body = body.where(F.col("line_no") != 1)
    return body


def split_line(mode: str) -> F.Column:
    if mode == TAB:
        return tab_fields(F.col("text"))
    if mode == WHITESPACE:
        return whitespace_tokens(F.col("text"))
    raise ValueError(f"unknown split mode {mode!r}; use 'tab' or 'whitespace'")


def tokenize(lines: DataFrame, mode: str, skip_header: bool = True) -> DataFrame:
    """``file, line_no, line, f``: the body lines with their fields or tokens."""
    return body_lines(lines, skip_header).select("file", "line_no", "line", split_line(mode).alias("f"))


def _status(need: int) -> F.Column:
    return F.when(F.size("f") >= need, F.lit(OK)).otherwise(F.lit(TOO_FEW)).alias("status")


def tag_edge_lines(lines: DataFrame, mode: str = TAB, skip_header: bool = True) -> DataFrame:
    """Every body line with ``source, metaedge, target`` (fields 1-3) and a status."""
    return tokenize(lines, mode, skip_header).select(
        "file",
        "line_no",
        "line",
        F.get("f", 0).alias("source"),
        F.get("f", 1).alias("metaedge"),
        F.get("f", 2).alias("target"),
        _status(3),
    )


def tag_node_lines(lines: DataFrame, mode: str = TAB, skip_header: bool = True) -> DataFrame:
    """Every body line with ``id, name, kind`` and a status.

    Tab mode needs three fields. Whitespace mode needs one token, which is then both
    id and kind with an empty name.
    """
    if mode == TAB:
        need, name, kind = 3, F.get("f", 1), F.get("f", 2)
    else:
        need = 1
        name = F.array_join(F.slice("f", 2, F.greatest(F.size("f") - 2, F.lit(0))), " ")
        kind = F.element_at("f", -1)
    tokens = tokenize(lines, mode, skip_header)
    return tokens.select(
        "file",
        "line_no",
        "line",
        F.get("f", 0).alias("id"),
        F.when(F.size("f") >= need, name).alias("name"),
        F.when(F.size("f") >= need, kind).alias("kind"),
        _status(need),
    )


def split_tagged(tagged: DataFrame, columns: tuple[str, ...]) -> Parsed:
    """Parsed rows (``file, line_no`` and ``columns``) and quarantined lines."""
    rows = tagged.where(F.col("status") == OK).select("file", "line_no", *columns)
    bad = tagged.where(F.col("status") != OK).select(
        "file", "line_no", "line", F.col("status").alias("reason")
    )
    return Parsed(rows, bad)


def store_tagged(tagged: DataFrame, path: str, columns: tuple[str, ...]) -> Parsed:
    """Writes tagged lines once, partitioned by status, and splits the stored table.

    The text of a line is stored only where it is quarantined.
    """
    kept = tagged.withColumn("line", F.when(F.col("status") != OK, F.col("line")))
    kept.write.mode("overwrite").partitionBy("status").parquet(path)
    stored = tagged.sparkSession.read.schema(tagged.schema).parquet(path)
    return split_tagged(stored, columns)


def parse_edge_lines(lines: DataFrame, mode: str = TAB, skip_header: bool = True) -> Parsed:
    """Edge rows ``file, line_no, source, metaedge, target``; fields after the third are ignored."""
    return split_tagged(tag_edge_lines(lines, mode, skip_header), ("source", "metaedge", "target"))


def parse_node_lines(lines: DataFrame, mode: str = TAB, skip_header: bool = True) -> Parsed:
    """Node rows ``file, line_no, id, name, kind``."""
    return split_tagged(tag_node_lines(lines, mode, skip_header), ("id", "name", "kind"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Node and edge lines that do not have exactly three tab-separated fields."""
    graph_files = files_matching(lines, "nodes-", "edges-")
    parts = body_lines(graph_files).select(
        "file", "line_no", "line", F.size(tab_fields(F.col("text"))).alias("n")
    )
    reason = F.when(F.col("n") < 3, TOO_FEW).when(F.col("n") > 3, "extra_fields")
    return parts.select("file", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_line_per_id(nodes: DataFrame) -> DataFrame:
    """One parsed node row per id: the last by file name, then line number."""
    last = F.max_by(F.struct("name", "kind"), F.struct("file", "line_no"))
    return nodes.groupBy("id").agg(last.alias("n")).select("id", "n.name", "n.kind")


def first_line_per_id(nodes: DataFrame) -> DataFrame:
    """One parsed node row per id: the first by file name, then line number."""
    first = F.min_by(F.struct("name", "kind"), F.struct("file", "line_no"))
    return nodes.groupBy("id").agg(first.alias("n")).select("id", "n.name", "n.kind")
