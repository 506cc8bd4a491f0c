"""Disease profiles: one denormalised row per disease.

A profile holds the names of compounds treating (``CtD``) and palliating (``CpD``) the
disease, of genes it associates with (``DaG``) and of anatomy it localizes in
(``DlA``). Arrays are distinct, sorted by binary string order and never null.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.model import PROFILE_CODES, PROFILE_INCOMING, PROFILE_OUTGOING
from graphlens.operators.edges import orient_edges
from graphlens.operators.hubs import salted_join

def empty_array() -> Column:
    """A typed empty string array."""
    return F.array().cast("array<string>")


class Profiles(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def profile_entries(edges: DataFrame, names: DataFrame, diseases: DataFrame | None = None,
                    hubs: DataFrame | None = None) -> Profiles:
    """Long form ``disease, metaedge, name`` of profile edges, plus edges whose neighbour has no name row.

    ``names`` is ``id, name``, one row per known node. ``diseases`` (column ``id``)
    narrows the edges to those diseases before neighbour names are joined; the
    quarantine then covers only their edges.
    """
    oriented = orient_edges(edges, PROFILE_INCOMING, PROFILE_OUTGOING).withColumnRenamed("entity", "disease")
    if diseases is not None:
        oriented = oriented.join(diseases.select(F.col("id").alias("disease")), "disease", "left_semi")
    named = salted_join(oriented, names.select(F.col("id").alias("neighbour"), "name"), "neighbour", "left", hubs)
    entries = named.where(F.col("name").isNotNull()).select("disease", "metaedge", "name")
    quarantine = named.where(F.col("name").isNull()).select(
        "disease", "metaedge", "neighbour", F.lit("neighbour_without_node").alias("reason")
    )
    return Profiles(entries, quarantine)


def neighbor_sets(entries: DataFrame, codes: Sequence[str] = PROFILE_CODES, key: str = "disease") -> DataFrame:
    """Pivots entries into one sorted, distinct name array per code."""
    arrays = [
        F.array_sort(F.collect_set(F.when(F.col("metaedge") == code, F.col("name")))).alias(code)
        for code in codes
    ]
    return entries.groupBy(key).agg(*arrays)


def attach_sets(diseases: DataFrame, sets: DataFrame, codes: Sequence[str] = PROFILE_CODES) -> DataFrame:
    """Every disease keeps its row; a disease without edges gets empty arrays."""
    joined = diseases.join(sets.withColumnRenamed("disease", "id"), "id", "left")
    return joined.select("id", "name", *[F.coalesce(F.col(c), empty_array()).alias(c) for c in codes])


def build_profiles(diseases: DataFrame, edges: DataFrame, names: DataFrame, narrow: bool = False,
                   hubs: DataFrame | None = None) -> Profiles:
    """Profiles of ``diseases`` (``id, name``) from raw edges and node names.

    The quarantine lists every profile edge whose neighbour has no name; with
    ``narrow`` (lookups of a few diseases) edges are cut to those diseases first and
    the quarantine covers only them.
    """
    entries, quarantine = profile_entries(edges, names, diseases if narrow else None, hubs)
    if not narrow:
        entries = entries.join(diseases.select(F.col("id").alias("disease")), "disease", "left_semi")
    return Profiles(attach_sets(diseases, neighbor_sets(entries)), quarantine)


def merge_entries(profiles: DataFrame, entries: DataFrame, codes: Sequence[str] = PROFILE_CODES) -> DataFrame:
    """Folds new ``disease, metaedge, name`` entries into profiles by set union.

    Entries of diseases without a profile change nothing; untouched profiles pass
    through unchanged.
    """
    added = neighbor_sets(entries.join(profiles.select(F.col("id").alias("disease")), "disease", "left_semi"), codes)
    joined = profiles.join(added.select(F.col("disease").alias("id"), *[F.col(c).alias(f"_{c}") for c in codes]), "id", "left")
    merged = [
        F.array_sort(F.array_union(F.col(c), F.coalesce(F.col(f"_{c}"), empty_array()))).alias(c) for c in codes
    ]
    return joined.select("id", "name", *merged)


def _text_or_none(value: Column) -> Column:
    return F.when(F.size(value) > 0, F.array_join(value, ", ")).otherwise(F.lit("None"))


def profile_report(profiles: DataFrame) -> DataFrame:
    """Printable fields: lists joined by ``", "``, and ``None`` for an empty list or name."""
    return profiles.select(
        "id",
        F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.lit("None")).otherwise(F.col("name")).alias("name"),
        _text_or_none(F.col("CtD")).alias("treats"),
        _text_or_none(F.col("CpD")).alias("palliates"),
        _text_or_none(F.col("DaG")).alias("genes"),
        _text_or_none(F.col("DlA")).alias("anatomy"),
    )


def profile_document(codes: Sequence[str] = PROFILE_CODES) -> Column:
    """JSON object with ``_id``, ``name`` and each non-empty array; empty arrays are omitted."""
    fields = [F.col("id").alias("_id"), F.col("name")]
    fields += [F.when(F.size(F.col(c)) > 0, F.col(c)).alias(c) for c in codes]
    return F.to_json(F.struct(*fields))


def candidate_document(names: Column) -> Column:
    """JSON object ``{"result": [...]}``."""
    return F.to_json(F.struct(names.alias("result")))
