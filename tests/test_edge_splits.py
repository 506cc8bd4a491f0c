"""Edge tables are read by tasks of bounded size, and dated in one shuffle."""

from __future__ import annotations

from graphlens.operators.merge import current_edges
from graphlens.sources.tables import EDGE_SPLIT_CONF, SPLIT_CONF, limit_splits, read_edges


def test_edge_tables_are_read_in_small_splits(spark, tmp_path):
    rows = spark.range(50_000).selectExpr("concat('Compound::', id) AS source", "'CbG' AS metaedge", "concat('Gene::', id) AS target")
    rows.coalesce(1).write.parquet(str(tmp_path / "kg_edges.parquet"))
    before = spark.conf.get(SPLIT_CONF)
    try:
        spark.conf.set(SPLIT_CONF, "128m")
        spark.conf.set(EDGE_SPLIT_CONF, "16k")
        edges = read_edges(spark, str(tmp_path))
        assert edges.rdd.getNumPartitions() >= 20
        assert edges.count() == 50_000
        spark.conf.set(SPLIT_CONF, "4k")
        limit_splits(spark)
        assert spark.conf.get(SPLIT_CONF) == "4k"
    finally:
        spark.conf.unset(EDGE_SPLIT_CONF)
        spark.conf.set(SPLIT_CONF, before)


def test_current_edges_shuffles_the_edges_once(spark):
    base = spark.createDataFrame([("a", "CtD", "b"), ("a", "CtD", "b"), ("a", "CtD", None)], "source STRING, metaedge STRING, target STRING")
    updates = spark.createDataFrame(
        [("a", "CtD", "b", 3), ("c", "CtD", "b", 5), ("c", "CtD", "b", 4), ("c", "CtD", None, 4)],
        "source STRING, metaedge STRING, target STRING, batch_id BIGINT",
    )
    edges = current_edges(base, updates)
    assert edges._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, edges.collect())) == [("a", "CtD", "b", 0), ("c", "CtD", "b", 4)]
