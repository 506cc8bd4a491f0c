"""Decoding metaedge codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphlens.model import KIND_LETTERS, VERBS


def relation_of(code: Column) -> Column:
    """Verb named by the code's second character, case-sensitive; null otherwise."""
    letter = F.substring(code, 2, 1)
    verb = F.lit(None).cast("string")
    for key, name in reversed(list(VERBS.items())):
        verb = F.when(letter == key, F.lit(name)).otherwise(verb)
    return verb


def code_letter_kind(letter: Column) -> Column:
    """Node kind named by one code letter, null for an unknown letter."""
    kind = F.lit(None).cast("string")
    for key, name in KIND_LETTERS.items():
        kind = F.when(letter == key, F.lit(name)).otherwise(kind)
    return kind
