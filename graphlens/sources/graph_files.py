"""Scanning delivered node and edge files straight from paths.

``scan_edges`` and ``scan_nodes`` read tab-separated text files (local, HDFS or any
Hadoop file system URI), number their lines and parse them in ``tab`` or
``whitespace`` mode, returning the parsed rows and the quarantined lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from graphlens.sources import lines as parse
from graphlens.sources.text_files import read_text_lines


def scan_edges(spark: SparkSession, paths: str | Sequence[str], mode: str = parse.TAB,
               header: bool = True) -> parse.Parsed:
    """Edge rows ``file, line_no, source, metaedge, target`` and quarantined short lines."""
    return parse.parse_edge_lines(read_text_lines(spark, paths), mode, skip_header=header)


def scan_nodes(spark: SparkSession, paths: str | Sequence[str], mode: str = parse.TAB,
               header: bool = True) -> parse.Parsed:
    """Node rows ``file, line_no, id, name, kind`` and quarantined short lines."""
    return parse.parse_node_lines(read_text_lines(spark, paths), mode, skip_header=header)
