"""Pathways over-represented among a disease's genes: exact tails of the hypergeometric distribution."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphlens.operators.edges import links
from graphlens.operators.nodes import ids_of_kind

#: Logarithms of the first factorials; larger ones come from Stirling's series, exact to about 1e-14 from there.
SMALL = [math.lgamma(n + 1) for n in range(20)]


def log_factorial(n: Column) -> Column:
    x = n.cast("double") + 1
    series = (x - 0.5) * F.log(x) - x + math.log(2 * math.pi) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    return F.when(n < len(SMALL), F.get(F.array(*map(F.lit, SMALL)), n.cast("int"))).otherwise(series)


def _log_choose(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def _tail(first: Column, last: Column, step: int, ratio) -> Column:
    """The sum of the terms from ``first`` to ``last``, as a multiple of the first one."""
    places = F.when(first != last, F.sequence(first, last - step, F.lit(step).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    zero = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(so_far: Column, at: Column) -> Column:
        term = so_far["term"] * ratio(at)
        return F.struct(term.alias("term"), (so_far["sum"] + term).alias("sum"))

    return F.aggregate(places, zero, add, lambda end: end["sum"])


def at_least(shared: Column, drawn: Column, marked: Column, total: int) -> Column:
    """Probability that ``drawn`` of ``total`` genes include at least ``shared`` of ``marked`` ones.

    Sums run away from the most likely number, so their terms only fall: upwards from
    ``shared`` if it is above the mean, else downwards from ``shared - 1`` for the complement.
    """
    rest = F.lit(total) - marked
    chance = lambda k: F.exp(_log_choose(marked, k) + _log_choose(rest, drawn - k) - _log_choose(F.lit(total), drawn))
    up = lambda k: (marked - k) * (drawn - k) / ((k + 1) * (rest - drawn + k + 1))
    down = lambda k: k * (rest - drawn + k) / ((marked - k + 1) * (drawn - k + 1))
    most, least = F.least(drawn, marked), F.greatest(drawn - rest, F.lit(0).cast("bigint"))
    above = F.col("_above")
    upper = F.when(above, chance(shared) * _tail(shared, most, 1, up))
    lower = F.when(~above & (shared > least), chance(shared - 1) * _tail(shared - 1, least, -1, down))
    return F.least(F.coalesce(upper, 1 - lower, F.lit(1.0)), F.lit(1.0))


def pathway_enrichment(nodes: DataFrame, edges: DataFrame, store) -> DataFrame:
    """Every disease and pathway that share a gene, with p-value and its Benjamini-Hochberg adjustment.

    The background is every gene of any pathway. ``store`` writes a table and reads it back.
    """
    member = store(links(edges, ["GpPW"]).select(F.col("source").alias("gene"), F.col("target").alias("pathway_id")))
    total, pathways = member.agg(F.count_distinct("gene"), F.count_distinct("pathway_id")).first()
    diseases = ids_of_kind(nodes, "Disease").withColumnRenamed("id", "disease_id")
    affected = (
        links(edges, ["DaG"]).select(F.col("source").alias("disease_id"), F.col("target").alias("gene"))
        .join(diseases, "disease_id", "left_semi").join(member.select("gene").distinct(), "gene", "left_semi")
    )
    affected = store(affected)
    count = F.count(F.lit(1))
    shared = (
        affected.join(member, "gene").groupBy("disease_id", "pathway_id").agg(count.alias("shared_genes"))
        .join(affected.groupBy("disease_id").agg(count.alias("disease_genes")), "disease_id")
        .join(member.groupBy("pathway_id").agg(count.alias("pathway_genes")), "pathway_id")
    )
    mean = F.col("disease_genes") * F.col("pathway_genes") / F.lit(max(total, 1))
    tested = store(shared.withColumn("_above", F.col("shared_genes") > mean).withColumn(
        "p_value", at_least(F.col("shared_genes"), F.col("disease_genes"), F.col("pathway_genes"), total)
    ).drop("_above"))
    rising = Window.partitionBy("disease_id").orderBy("p_value")
    falling = Window.partitionBy("disease_id").orderBy(F.desc("p_value"))
    adjusted = F.col("p_value") * pathways / F.count(F.lit(1)).over(rising)
    return tested.withColumn("q_value", adjusted).withColumn("q_value", F.least(F.min("q_value").over(falling), F.lit(1.0))).select(
        "disease_id", "pathway_id", "shared_genes", "disease_genes", "pathway_genes", "p_value", "q_value"
    )
