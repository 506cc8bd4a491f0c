"""Repair the structure of chat conversations at least cost.

A sound conversation has an optional system turn, then pairs of a user and an assistant turn.
Each turn is kept, given another role or deleted, and empty turns can be inserted; blank and
repeated turns must go, and a turn that is kept without an end mark costs extra. Of the
cheapest repairs, the one whose edits read first in the alphabet is taken.

The repair is a weighted interval parse. A symbol of the grammar stands for the turns between
two places of the pattern and has rules ``X[p,q] -> X[p,r] X[r,q]`` and ``X[p,q] -> one edited
turn``; the cell of a span holds each symbol's cheapest edits. Insertions close the cells of
single turns. As there is a rule for each middle place ``r``, any cut of a span gives its
minimum, so spans are joined bottom-up by doubling length and the work stays near-linear.

Only a letter for each turn goes into the parse, and equal letter sequences are parsed once.
Texts stay in their rows. A conversation's turns are sorted together, which spills to disk if
they are many, and its letters and its edits are one value each, a byte or two per turn.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from graphlens.session import materialize, new_output_dir

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
SPACES = r"[\x20\x09-\x0D]"

#: Places of the pattern: at the start, behind the system turn, behind a user turn, behind an assistant turn.
PLACES = range(4)
STEPS = {(0, 1): "s", (0, 2): "u", (1, 2): "u", (2, 3): "a", (3, 2): "u"}
ENDS = (0, 3)
REPAIR = T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()), T.StructField("roles", T.StringType())])

Cell = dict[tuple[int, int], tuple[int, str, str]]


def _join(left: Cell, right: Cell) -> Cell:
    """The cheapest edits of two neighbouring spans: ``(cost, audit, roles)`` for each symbol."""
    joined: Cell = {}
    for (start, middle), (cost, audit, roles) in left.items():
        for end in PLACES:
            after = right.get((middle, end))
            if after is None:
                continue
            before = joined.get((start, end))
            total = cost + after[0]
            if before is None or total <= before[0]:
                found = total, audit + after[1], roles + after[2]
                if before is None or found < before:
                    joined[start, end] = found
    return joined


@lru_cache(maxsize=1)
def _insertions() -> Cell:
    """The cheapest insertions that lead from one place to another, none included."""
    stay: Cell = {(p, p): (0, "", "") for p in PLACES}
    once = stay | {step: (INSERT_COST, INSERT, role) for step, role in STEPS.items() if role != "s"}
    closed = once
    for _ in PLACES:
        closed = _join(closed, once)
    return closed


@lru_cache(maxsize=64)
def _turn(letter: str) -> Cell:
    """The cell of one turn, with insertions on both sides."""
    role, extra = letter.lower(), TRUNCATED_COST * letter.isupper()
    cell: Cell = {(p, p): (DELETE_COST, DELETE, "-") for p in PLACES}
    if letter != "-":
        for step, wanted in STEPS.items():
            if wanted == role:
                cell[step] = extra, KEEP, role
            elif wanted != "s":
                cell[step] = REROLE_COST + extra, REROLE, wanted
    return _join(_join(_insertions(), cell), _insertions())


def repair(letters: str) -> tuple[int, str, str]:
    """Cost, edits and roles of the cheapest repair of a sequence of turns.

    A turn is the first letter of its role (``x`` for none of the three), upper-case if it is
    truncated, or ``-`` if it must go. Each edit has a letter in ``roles`` too: the role that the
    turn has then, or ``-`` if it is deleted. No turns need no edits.
    """
    if not letters:
        return 0, "", ""
    spans = [_turn(letter) for letter in letters]
    while len(spans) > 1:
        pairs = [_join(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    return min(spans[0][0, end] for end in ENDS if (0, end) in spans[0])


@F.arrow_udf(REPAIR)
def _repairs(letters: pa.Array) -> pa.Array:
    rows = [repair(own) for own in letters.to_pylist()]
    return pa.array([dict(zip(REPAIR.names, row)) for row in rows], pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("roles", pa.string())]))


def initial(role: str | Column) -> Column:
    return F.substring(role, 1, 1)


def judge_turns(turns: DataFrame, conversation: str = "conv_id", order: tuple[str, ...] = ("turn",), role: str = "role", text: str = "text") -> DataFrame:
    """``turns`` with ``place`` (from 1), ``fault`` (blank, duplicate, truncated or null) and ``illegal``.

    ``order`` (nulls first) must decide between any two turns of a conversation that differ.
    A turn is illegal if its role may not follow the one before it. Null roles and texts read as
    a space; turns without a conversation are left out. Columns already called like a new one are replaced.
    """
    sequence = Window.partitionBy(conversation).orderBy(*(F.col(c).asc_nulls_first() for c in order))
    said = turns.where(F.col(conversation).isNotNull()).withColumns({c: F.coalesce(c, F.lit(" ")) for c in (role, text)})
    placed = said.withColumns({
        "place": F.row_number().over(sequence).cast("bigint"),
        "illegal": ~F.concat(F.lag(initial(role)).over(sequence), initial(role)).isin("su", "ua", "au"),
    })
    alike = Window.partitionBy(conversation, role, F.sha2(text, 256)).orderBy("place")
    last = F.regexp_extract(text, rf"([^\x20\x09-\x0D]){SPACES}*\z", 1)
    fault = (
        F.when(last == "", "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    return placed.withColumns({"fault": fault, "illegal": F.coalesce("illegal", F.lit(False))})


def repair_conversations(judged: DataFrame, conversation: str = "conv_id", role: str = "role") -> DataFrame:
    """The cheapest repair of every conversation of :func:`judge_turns`: ``cost, audit, roles`` (see :func:`repair`)."""
    known = F.when(initial(role).isin("s", "u", "a"), initial(role)).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    sequences = judged.groupBy(conversation).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda turn: turn["letter"]), "").alias("letters")
    )
    sequences = materialize(sequences, new_output_dir(judged.sparkSession, "turn_letters"))
    repairs = sequences.select("letters").distinct().withColumn("repair", _repairs("letters"))
    return sequences.join(repairs, "letters").select(conversation, "repair.*")


def repaired_turns(judged: DataFrame, repairs: DataFrame, conversation: str = "conv_id", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations, one row per turn: ``conversation, place, role, text`` (places rise, with gaps).

    Turns that keep their role keep its full name; others are called ``user`` or ``assistant``.
    """
    edits = repairs.select(conversation, F.posexplode(F.split("audit", "")).alias("at", "edit"), "audit", "roles").where(F.col("edit") != "")
    new_role = F.when(F.substring("roles", F.col("at") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    nth = F.sum((F.col("edit") != INSERT).cast("bigint")).over(Window.partitionBy(conversation).orderBy("at"))
    edits = edits.select(conversation, F.col("at"), "edit", new_role.alias("new_role"), F.when(F.col("edit") != INSERT, nth).alias("place"))
    said = judged.select(conversation, "place", F.col(role).alias("old_role"), F.col(text).alias("old_text"))
    return edits.where(F.col("edit") != DELETE).join(said, [conversation, "place"], "left").select(
        conversation,
        F.col("at").alias("place"),
        F.when(F.col("edit") == KEEP, F.col("old_role")).otherwise(F.col("new_role")).alias(role),
        F.coalesce("old_text", F.lit("")).alias(text),
    )
