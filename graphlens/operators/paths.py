"""Multi-hop patterns over the graph: repurposing candidates, typed path matching,
signature reversal and the gene support of known treatments.

A compound c is a repurposing candidate for a disease d when d localizes in an
anatomy a (``DlA``) that regulates a gene g one way while c regulates g the other
way (``AdG`` with ``CuG``, or ``AuG`` with ``CdG``), every node has a row of the kind
its role needs, and c does not already treat d (``CtD``).

The two pattern branches are one equi-join: each anatomy-gene edge is turned into
the compound code it wants (``AdG`` wants ``CuG``, ``AuG`` wants ``CdG``), the
disease side is reduced to distinct ``(disease, gene, wanted)`` routes, and
compounds join on ``(gene, code)``. Ids are de-duplicated before names are attached,
so name fan-out never multiplies the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphlens.model import OPPOSITE_REGULATION
from graphlens.operators.edges import links
from graphlens.operators.hubs import salted_join
from graphlens.operators.nodes import all_names_of_kind, ids_of_kind

# Every edge type the repurposing pattern reads.
PATTERN_CODES = ("DlA", "AdG", "AuG", "CuG", "CdG", "CtD")
PATHS_PER_TASK = 2_000_000


def _kind_ids(nodes: DataFrame, kind: str, column: str) -> DataFrame:
    return ids_of_kind(nodes, kind).withColumnRenamed("id", column)


def pattern_links(edges: DataFrame, codes) -> DataFrame:
    """Distinct pattern edges of the given codes: ``source, code, target``.

    All codes of the pattern are reduced in one aggregate, and each hop selects its
    codes from the aggregate's output column ``code``. The aggregate is identical in
    every hop, so one query scans and shuffles the edge table once and every hop
    reads that shuffle (the filter cannot move below the aggregate and split it). The
    code travels as its position in the code list, a number, so the aggregate stays a
    hash aggregate.
    """
    vocabulary = F.array(*[F.lit(c) for c in PATTERN_CODES])
    reduced = (
        edges.where(F.col("metaedge").isin(list(PATTERN_CODES)) & F.col("target").isNotNull())
        .groupBy("source", "metaedge", "target")
        .agg(F.min(F.array_position(vocabulary, F.col("metaedge"))).alias("code_no"))
    )
    wanted = [PATTERN_CODES.index(c) + 1 for c in codes]
    return reduced.where(F.col("code_no").isin(wanted)).select(
        "source", F.element_at(vocabulary, F.col("code_no").cast("int")).alias("code"), "target"
    )


def disease_anatomy(nodes: DataFrame, edges: DataFrame, diseases: DataFrame | None = None) -> DataFrame:
    """``DlA`` edges between typed nodes: ``disease_id, anatomy``.

    ``diseases`` (column ``id``) restricts the pattern to those diseases before any
    other join, so a lookup touches only their edges.
    """
    dla = pattern_links(edges, ["DlA"]).select(F.col("source").alias("disease_id"), F.col("target").alias("anatomy"))
    if diseases is not None:
        dla = dla.join(diseases.select(F.col("id").alias("disease_id")).distinct(), "disease_id", "left_semi")
    return (
        dla.join(_kind_ids(nodes, "Disease", "disease_id"), "disease_id", "left_semi")
        .join(_kind_ids(nodes, "Anatomy", "anatomy"), "anatomy", "left_semi")
    )


def anatomy_genes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Anatomy-gene regulation with the compound code it calls for: ``anatomy, gene, wanted``."""
    wanted = F.lit(None).cast("string")
    for anatomy_code, compound_code in OPPOSITE_REGULATION.items():
        wanted = F.when(F.col("code") == anatomy_code, F.lit(compound_code)).otherwise(wanted)
    return (
        pattern_links(edges, list(OPPOSITE_REGULATION))
        .select(F.col("source").alias("anatomy"), F.col("target").alias("gene"), wanted.alias("wanted"))
        .join(_kind_ids(nodes, "Anatomy", "anatomy"), "anatomy", "left_semi")
        .join(_kind_ids(nodes, "Gene", "gene"), "gene", "left_semi")
    )


def compound_genes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compound-gene regulation between typed nodes: ``compound_id, gene, wanted``."""
    return (
        pattern_links(edges, list(OPPOSITE_REGULATION.values()))
        .select(
            F.col("source").alias("compound_id"),
            F.col("target").alias("gene"),
            F.col("code").alias("wanted"),
        )
        .join(_kind_ids(nodes, "Compound", "compound_id"), "compound_id", "left_semi")
        .join(_kind_ids(nodes, "Gene", "gene"), "gene", "left_semi")
    )


def disease_routes(nodes: DataFrame, edges: DataFrame, diseases: DataFrame | None = None,
                   keep_anatomy: bool = False) -> DataFrame:
    """Distinct ``(disease_id, gene, wanted)`` reachable through an anatomy.

    With ``keep_anatomy`` the anatomy stays as a column (one row per route).
    """
    routes = disease_anatomy(nodes, edges, diseases).join(anatomy_genes(nodes, edges), "anatomy")
    cols = ["disease_id", "gene", "wanted"] + (["anatomy"] if keep_anatomy else [])
    return routes.select(*cols).distinct()


def treats(edges: DataFrame) -> DataFrame:
    """Existing ``CtD`` pairs: ``disease_id, compound_id``."""
    return pattern_links(edges, ["CtD"]).select(
        F.col("target").alias("disease_id"), F.col("source").alias("compound_id")
    )


def exclude_linked_pairs(pairs: DataFrame, linked: DataFrame,
                         on: tuple[str, ...] = ("disease_id", "compound_id")) -> DataFrame:
    """Pairs without a matching row in ``linked`` (anti-join on both columns)."""
    return pairs.join(linked.select(*on).distinct(), list(on), "left_anti")


def _listed_diseases(nodes: DataFrame, edges: DataFrame, diseases: DataFrame | None = None) -> tuple[DataFrame, int]:
    """``compound_id, diseases``: for every gene that a compound regulates, the diseases whose routes call for it.

    Also the number of tasks for taking the lists apart, so that none holds more pairs as the graph grows.
    """
    key = ["gene", "wanted"]
    lists = disease_routes(nodes, edges, diseases).groupBy(*key).agg(F.collect_list("disease_id").alias("diseases"))
    compounds = compound_genes(nodes, edges)
    return compounds.join(lists, key).select("compound_id", "diseases"), path_tasks(compounds, lists, key)


def matching_pairs(nodes: DataFrame, edges: DataFrame, diseases: DataFrame | None = None) -> DataFrame:
    """Distinct ``(disease_id, compound_id)`` with a path, whether or not the compound treats the disease.

    Disease lists are shuffled to their compound and taken apart only there, so pairs are made
    distinct where they arise instead of being shuffled one by one.
    """
    lists, tasks = _listed_diseases(nodes, edges, diseases)
    return lists.repartition(tasks, "compound_id").select(F.explode("diseases").alias("disease_id"), "compound_id").distinct()


def candidate_pairs(nodes: DataFrame, edges: DataFrame, diseases: DataFrame | None = None) -> DataFrame:
    """Distinct ``(disease_id, compound_id)`` repurposing candidates at id level.

    Known treatments travel to the compound beside the lists of :func:`matching_pairs`, and drop their pairs there.
    """
    # Like the other hops' joins, this drops null ids, so all hops still share one scan of the edges.
    known = treats(edges).where("compound_id IS NOT NULL").select("compound_id", F.array("disease_id").alias("diseases"), F.lit(True).alias("treated"))
    lists, tasks = _listed_diseases(nodes, edges, diseases)
    both = lists.withColumn("treated", F.lit(False)).unionByName(known).repartition(tasks, "compound_id")
    pairs = both.select(F.explode("diseases").alias("disease_id"), "compound_id", "treated").groupBy("disease_id", "compound_id")
    return pairs.agg(F.max("treated").alias("treated")).where("NOT treated").drop("treated")


def path_tasks(starts: DataFrame, lists: DataFrame, key: list[str]) -> int:
    """Tasks for counting the paths of ``starts`` to the ``diseases`` listed under their ``key``.

    Lists are small beside the paths they stand for, so their bytes say too little.
    """
    ends = lists.groupBy(*key).agg(F.sum(F.size("diseases")).alias("ends"))
    paths = starts.groupBy(*key).count().join(ends, key).agg(F.sum(F.col("count") * F.col("ends"))).first()[0] or 0
    return max(starts.sparkSession.sparkContext.defaultParallelism, -(-paths // PATHS_PER_TASK))


def rule_recall(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per treated disease, how many treating compounds the path rule finds and how many chance would.

    ``expected`` is the number of treatments among as many compounds picked at random.
    """
    known = (
        treats(edges)
        .join(_kind_ids(nodes, "Disease", "disease_id"), "disease_id", "left_semi")
        .join(_kind_ids(nodes, "Compound", "compound_id"), "compound_id", "left_semi")
    )
    diseases = known.select(F.col("disease_id").alias("id")).distinct()
    both = matching_pairs(nodes, edges, diseases).withColumn("matches", F.lit(True)).join(
        known.withColumn("treats", F.lit(True)), ["disease_id", "compound_id"], "full"
    )
    compounds = ids_of_kind(nodes, "Compound").count()
    counts = both.groupBy("disease_id").agg(
        F.count("treats").alias("treating"), F.count("matches").alias("matched"), F.count_if(F.col("treats") & F.col("matches")).alias("recovered")
    )
    return counts.withColumn("expected", F.col("treating") * F.col("matched") / F.lit(compounds))


def candidate_changes(nodes: DataFrame, dated_edges: DataFrame) -> DataFrame:
    """``batch_id, disease_id, compound_id, change`` of every candidate gained or lost by a batch.

    ``dated_edges`` are distinct edges with ``first_batch`` (0: there before any batch). A path
    exists from the latest first batch of its edges, a pair has a path from the earliest of
    its paths, and stops being a candidate with its ``CtD`` edge; so no state is rebuilt per batch.
    """
    dated = dated_edges.where(F.col("metaedge").isin(list(PATTERN_CODES)) & F.col("target").isNotNull())
    of = lambda codes, source, target: dated.where(F.col("metaedge").isin(list(codes))).select(
        F.col("source").alias(source), F.col("target").alias(target), "metaedge", F.col("first_batch").alias(f"from_{source}")
    )
    typed = lambda df, column, kind: df.join(_kind_ids(nodes, kind, column), column, "left_semi")
    located = typed(typed(of(["DlA"], "disease_id", "anatomy").drop("metaedge"), "disease_id", "Disease"), "anatomy", "Anatomy")
    calls_for = F.create_map(*(F.lit(code) for item in OPPOSITE_REGULATION.items() for code in item))
    regulated = typed(of(OPPOSITE_REGULATION, "anatomy", "gene").withColumn("metaedge", calls_for[F.col("metaedge")]), "gene", "Gene")
    routes = located.join(regulated, "anatomy").groupBy("disease_id", "gene", "metaedge").agg(
        F.min(F.greatest("from_disease_id", "from_anatomy")).alias("from_route")
    )
    acting = typed(of(OPPOSITE_REGULATION.values(), "compound_id", "gene"), "compound_id", "Compound")
    pairs = routes.join(acting, ["gene", "metaedge"]).groupBy("disease_id", "compound_id").agg(
        F.min(F.greatest("from_route", "from_compound_id")).alias("gained")
    )
    treated = of(["CtD"], "compound_id", "disease_id").select("compound_id", "disease_id", F.col("from_compound_id").alias("lost"))
    spans = pairs.join(treated, ["disease_id", "compound_id"], "left").where("lost IS NULL OR gained < lost")
    changes = F.array(F.struct(F.col("gained").alias("batch_id"), F.lit("gained").alias("change")), F.struct(F.col("lost").alias("batch_id"), F.lit("lost").alias("change")))
    return spans.select("disease_id", "compound_id", F.inline(changes)).where("batch_id > 0").select("batch_id", "disease_id", "compound_id", "change")


def candidate_support(nodes: DataFrame, edges: DataFrame, diseases: DataFrame | None = None) -> DataFrame:
    """Per candidate pair, distinct supporting (anatomy, gene) routes, genes and anatomies.

    The paths are shuffled once, by pair. A gene or anatomy is counted where it comes first
    within its pair, so no path is copied for each of the counts.
    """
    pair = ["disease_id", "compound_id"]
    paths = (
        disease_routes(nodes, edges, diseases, keep_anatomy=True)
        .join(compound_genes(nodes, edges), ["gene", "wanted"])
        .select(*pair, "anatomy", "gene")
        .repartition(*pair)
        .distinct()
    )
    first = lambda column, other: F.row_number().over(Window.partitionBy(*pair, column).orderBy(other)) == 1
    counted = exclude_linked_pairs(paths, treats(edges)).withColumn("new_gene", first("gene", "anatomy"))
    return counted.withColumn("new_anatomy", first("anatomy", "gene")).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("routes"),
        F.count_if("new_gene").alias("genes"),
        F.count_if("new_anatomy").alias("anatomies"),
    )


def candidate_names(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct ``(disease_id, name)``: every name any row of a candidate compound bears."""
    names = all_names_of_kind(nodes, "Compound").withColumnRenamed("id", "compound_id")
    return pairs.join(names, "compound_id").select("disease_id", "name").distinct()


def repurposing_candidates(nodes: DataFrame, edges: DataFrame, diseases: DataFrame | None = None) -> DataFrame:
    """Candidate compound names per disease (all diseases when ``diseases`` is None)."""
    return candidate_names(candidate_pairs(nodes, edges, diseases), nodes)


def edges_sharing_target(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` whose target is the target of some row of ``right``."""
    return left.join(right.select("target").distinct(), "target", "left_semi")


def exclude_linked_sources(left: DataFrame, right: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Rows of ``left`` whose source is the source of no row of ``right``."""
    return salted_join(left, right.select("source").distinct(), "source", "left_anti", hubs)


def nest_names(df: DataFrame, current_nodes: DataFrame, kind: str = "Compound",
               hubs: DataFrame | None = None) -> DataFrame:
    """Adds ``compound_names``: ``[{name}]`` from the source's current row if it has ``kind``, else ``[]``."""
    named = current_nodes.where(F.col("kind") == kind).select(
        F.col("id").alias("source"),
        F.array(F.struct(F.coalesce(F.col("name"), F.lit("")).alias("name"))).alias("compound_names"),
    )
    empty = F.array().cast("array<struct<name:string>>")
    return salted_join(df, named, "source", "left", hubs).withColumn(
        "compound_names", F.coalesce(F.col("compound_names"), empty)
    )


def signature_reversal(edges: DataFrame, current_nodes: DataFrame, compound_code: str = "CuG",
                       disease_code: str = "DdG", hubs: DataFrame | None = None) -> DataFrame:
    """Compound-gene edges whose gene a disease regulates the other way, from compounds treating nothing.

    One row per matching edge row (repeats stay), with the compound's current name.
    """
    rows = edges.where((F.col("metaedge") == compound_code) & F.col("target").isNotNull())
    disease_rows = edges.where((F.col("metaedge") == disease_code) & F.col("target").isNotNull())
    treating = edges.where((F.col("metaedge") == "CtD") & F.col("target").isNotNull())
    kept = exclude_linked_sources(edges_sharing_target(rows, disease_rows), treating, hubs)
    return nest_names(kept.select("source", "target"), current_nodes, hubs=hubs).select(
        "source", "target", "compound_names"
    )


class Hop:
    """One step of a path pattern: an edge type walked forward or backward to a node kind."""

    def __init__(self, metaedge: str, forward: bool = True, kind: str | None = None):
        self.metaedge = metaedge
        self.forward = forward
        self.kind = kind

    def __repr__(self) -> str:
        arrow = "->" if self.forward else "<-"
        return f"Hop({arrow}{self.metaedge}{arrow}{self.kind})"


def match_path(nodes: DataFrame, edges: DataFrame, start_kind: str | None, hops: list[Hop]) -> DataFrame:
    """Distinct node tuples ``n0 .. nk`` matching a fixed-length pattern of typed hops.

    Each hop is an equi-join on the node reached so far; edges are de-duplicated and
    nodes filtered by kind (semi-joins) before they join, so repeated rows never
    multiply paths.
    """
    current = None
    for i, hop in enumerate(hops):
        here, there = f"n{i}", f"n{i + 1}"
        ends = ("source", "target") if hop.forward else ("target", "source")
        step = links(edges, [hop.metaedge]).select(F.col(ends[0]).alias(here), F.col(ends[1]).alias(there))
        if hop.kind is not None:
            step = step.join(_kind_ids(nodes, hop.kind, there), there, "left_semi")
        if current is None:
            if start_kind is not None:
                step = step.join(_kind_ids(nodes, start_kind, here), here, "left_semi")
            current = step
        else:
            current = current.join(step, here)
    return current.distinct()


def treatment_gene_support(edges: DataFrame, compound_codes=("CbG", "CuG", "CdG"),
                           disease_codes=("DaG", "DuG", "DdG")) -> DataFrame:
    """Per known ``CtD`` or ``CpD`` pair, the genes the compound and the disease both link to.

    Only existing treatment edges are examined, so the work grows with those edges and
    the compounds' gene lists, never with all compound-disease pairs.
    """
    treated = links(edges, ["CtD", "CpD"]).select(
        F.col("source").alias("compound_id"), F.col("target").alias("disease_id"),
        F.when(F.col("metaedge") == "CtD", F.lit("treats")).otherwise(F.lit("palliates")).alias("relation"),
    )
    compound_genes = links(edges, list(compound_codes)).select(
        F.col("source").alias("compound_id"), F.col("target").alias("gene")
    ).distinct()
    disease_genes = links(edges, list(disease_codes)).select(
        F.col("source").alias("disease_id"), F.col("target").alias("gene")
    ).distinct()
    shared = (
        treated.select("compound_id", "disease_id").distinct()
        .join(compound_genes, "compound_id")
        .join(disease_genes, ["disease_id", "gene"], "left_semi")
        .groupBy("compound_id", "disease_id")
        .agg(F.count(F.lit(1)).alias("shared_genes"))
    )
    return treated.join(shared, ["compound_id", "disease_id"], "left").select(
        "compound_id", "disease_id", "relation", F.coalesce(F.col("shared_genes"), F.lit(0)).alias("shared_genes")
    )
