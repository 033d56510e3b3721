"""Connected components of an undirected graph given as an edge DataFrame.

The alternating large-star / small-star rounds of Kiveris et al. ("Connected Components in
MapReduce and Beyond", 2014) turn every component into a star around its smallest node in
O(log^2 n) rounds.  Each round is a grouped minimum (combined map-side, so a hub with
millions of neighbours is not gathered in one task) and a join back to the edges (where
adaptive execution splits a hub's skewed partition).  Edge tables are checkpointed to the
shared checkpoint folder each round so lineage stays short and lost executors only redo one
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.sources.workspace import ensure_checkpoint_dir


def _normalize(edges: DataFrame) -> DataFrame:
    """Undirected simple edges stored once as (a, b) with a < b."""
    e = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return e.where(F.col("a") != F.col("b")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    n = _both_ways(edges)
    m = n.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = n.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalize(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    n = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))  # v < u
    m = n.groupBy("u").agg(F.min("v").alias("m"))
    out = n.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return _normalize(out)


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40)).alias("h")
    ).collect()[0]
    return (row["n"], row["h"])


def component_labels(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b`` naming nodes.
    Returns (node, cluster).  Nodes without edges are their own cluster.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = _normalize(edges).checkpoint()
    before = _fingerprint(current)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        after = _fingerprint(nxt)
        current = nxt
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    # At convergence each component is a star centred on its smallest node.
    labels = _both_ways(current).groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("cluster"))
    labels = labels.withColumnRenamed("u", "node")
    all_nodes = nodes.select("node").distinct()
    out = all_nodes.join(labels, "node", "left")
    return out.select("node", F.coalesce(F.col("cluster"), F.col("node")).alias("cluster"))
