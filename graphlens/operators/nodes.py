"""Node-table operators: one row per id, kind sets, names and node-table checks.

Node tables may list an id more than once. Where a single row per id is needed, the
caller chooses the last or the first row by a position column (``pos``), which the
Parquet readers take from the scan itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_nodes(nodes: DataFrame, order_by: str = "pos") -> DataFrame:
    """One row per id with the name and kind of its last row by ``order_by``."""
    last = F.max_by(F.struct("name", "kind"), F.col(order_by))
    return nodes.groupBy("id").agg(last.alias("n")).select("id", "n.name", "n.kind")


def earliest_nodes(nodes: DataFrame, order_by: str = "pos") -> DataFrame:
    """One row per id with the name and kind of its first row by ``order_by``."""
    first = F.min_by(F.struct("name", "kind"), F.col(order_by))
    return nodes.groupBy("id").agg(first.alias("n")).select("id", "n.name", "n.kind")


def name_or_empty(name: str = "name") -> F.Column:
    return F.coalesce(F.col(name), F.lit(""))


def node_names(one_row_per_id: DataFrame) -> DataFrame:
    """``id, name`` with a null name read as the empty string."""
    return one_row_per_id.select("id", name_or_empty().alias("name"))


def kind_sets(nodes: DataFrame) -> DataFrame:
    """``id, kinds``: every kind an id is listed under.

    Kind filters select from this one aggregate instead of filtering the node rows, so
    the several kind filters of one query share a single scan and shuffle of the
    node table (Spark reuses the identical exchange).
    """
    return nodes.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def ids_of_kind(nodes: DataFrame, kind: str) -> DataFrame:
    """Distinct ids having at least one row of ``kind``."""
    return kind_sets(nodes).where(F.array_contains("kinds", kind)).select("id")


def all_names_of_kind(nodes: DataFrame, kind: str) -> DataFrame:
    """Every distinct ``(id, name)`` over rows of ids that have a row of ``kind``.

    Name-level results use every name an id was ever listed under.
    """
    ids = ids_of_kind(nodes, kind)
    return (
        nodes.join(ids, "id", "left_semi")
        .select("id", name_or_empty().alias("name"))
        .distinct()
    )


def lookup_by_id(df: DataFrame, ids, column: str = "id") -> DataFrame:
    """Rows whose ``column`` is one of ``ids`` (a list, or a DataFrame with an ``id`` column)."""
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col("id").alias(column)).distinct()
        return df.join(keys, column, "left_semi")
    return df.where(F.col(column).isin(list(ids)))


def node_kind_counts(nodes: DataFrame) -> DataFrame:
    """Rows and distinct ids per kind value."""
    return nodes.groupBy("kind").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")
    )


def duplicate_node_ids(nodes: DataFrame) -> DataFrame:
    """Ids listed with at least two distinct (name, kind) pairs, with all their names and kinds."""
    named = nodes.select("id", name_or_empty().alias("name"), "kind")
    rows = named.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    variants = (
        named.distinct()
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("name")).alias("names"),
            F.array_sort(F.collect_set("kind")).alias("kinds"),
        )
        .where(F.col("variants") >= 2)
    )
    return variants.join(rows, "id").select("id", "rows", "names", "kinds")


def namesakes(current: DataFrame, kind: str = "Compound") -> DataFrame:
    """Names borne by two or more ids whose current row has ``kind``."""
    return (
        current.where(F.col("kind") == kind)
        .select("id", name_or_empty().alias("name"))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("compounds"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("compounds") >= 2)
    )


def node_labels(nodes: DataFrame, first_token: bool = False) -> DataFrame:
    """``id, name``; with ``first_token`` only the name's first word, as short ranking labels."""
    from graphlens.functions.text import first_word

    name = first_word(F.col("name")) if first_token else name_or_empty()
    return nodes.select("id", name.alias("name"))


def attach_names(df: DataFrame, labels: DataFrame, key: str, unknown: str = "drop",
                 default: str = "") -> DataFrame:
    """Adds ``name`` from ``labels`` (``id, name``) to ``df`` by its ``key`` column.

    ``unknown`` decides what happens to a key without a label row: ``drop`` removes the
    row (every label row of a known key gives a row), ``default`` keeps it named
    ``default``, and ``fail`` raises when the names are read, naming the key.
    """
    named = labels.select(F.col("id").alias(key), F.col("name").alias("_label"))
    if unknown == "drop":
        return df.join(named, key, "inner").withColumnRenamed("_label", "name")
    joined = df.join(named.withColumn("_known", F.lit(True)), key, "left")
    if unknown == "default":
        name = F.coalesce(F.col("_label"), F.lit(default))
    elif unknown == "fail":
        name = F.when(
            F.col("_known").isNull(), F.raise_error(F.concat(F.lit("no node row for id "), F.col(key)))
        ).otherwise(F.col("_label"))
    else:
        raise ValueError("unknown is 'drop', 'default' or 'fail'")
    return joined.withColumn("name", name).drop("_label", "_known")
