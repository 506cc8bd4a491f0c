"""Typed path patterns of any length over verb-typed relationships.

A pattern is a list of :class:`Step`, each with a verb, a direction and the kinds of both its
ends. Consecutive steps share a node. Every step becomes one table of distinct node pairs; the
chain is joined from its smallest table outwards, always taking the smaller neighbour next, so
the largest tables meet rows that the others have narrowed already.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlens.operators.nodes import kind_sets


class Step(NamedTuple):
    """``here -relation-> there`` if ``forward``, else ``here <-relation- there``; a kind of None fits every node."""

    relation: str
    here_kind: str | None
    there_kind: str | None
    forward: bool = True


def typed_relationships(relationships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct ``source, relation, target`` with all kinds of both ends: ``source_kinds, target_kinds``."""
    kinds = kind_sets(nodes)
    typed = relationships.select("source", "relation", "target").distinct()
    for end in ("source", "target"):
        typed = typed.join(kinds.select(F.col("id").alias(end), F.col("kinds").alias(f"{end}_kinds")), end)
    return typed


def _fits(step: Step) -> F.Column:
    ends = ("source", "target") if step.forward else ("target", "source")
    fits = F.col("relation") == step.relation
    for end, kind in zip(ends, (step.here_kind, step.there_kind)):
        if kind is not None:
            fits = fits & F.array_contains(f"{end}_kinds", kind)
    return fits


def join_order(sizes: list[int]) -> list[int]:
    """Steps of a chain in order of joining: the smallest first, then the smaller neighbour of those joined."""
    first = last = sizes.index(min(sizes))
    order = [first]
    while len(order) < len(sizes):
        if first == 0 or (last + 1 < len(sizes) and sizes[last + 1] < sizes[first - 1]):
            last += 1
            order.append(last)
        else:
            first -= 1
            order.append(first)
    return order


def match_pattern(typed: DataFrame, steps: list[Step], names: list[str] | None = None) -> DataFrame:
    """Every distinct path that fits ``steps``, a column for each node (``n0``, ``n1``, ... unless named).

    ``typed`` comes from :func:`typed_relationships`; store it first, as each step reads it.
    A path may visit a node twice.
    """
    if not steps:
        raise ValueError("a pattern needs at least one step")
    names = names or [f"n{k}" for k in range(len(steps) + 1)]
    counts = typed.agg(*(F.count_if(_fits(step)).alias(f"step{k}") for k, step in enumerate(steps))).first()
    tables = []
    for k, step in enumerate(steps):
        ends = ("source", "target") if step.forward else ("target", "source")
        tables.append(typed.where(_fits(step)).select(F.col(ends[0]).alias(names[k]), F.col(ends[1]).alias(names[k + 1])))

    def extend(path: DataFrame, table: DataFrame) -> DataFrame:
        return path.join(table, [c for c in table.columns if c in path.columns])

    return reduce(extend, [tables[k] for k in join_order(list(counts))]).select(*names)
