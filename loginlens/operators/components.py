"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``leader``, the smallest node of its component, for every node but the leaders.

    ``edges`` has two bigint columns ``a`` and ``b``.  Large-star and small-star
    steps alternate until every component is a star: each step links a node's
    neighbours to the smallest of them, which takes a number of rounds that
    grows with the logarithm of the component size, and no task ever holds a
    node's neighbours together.  Each round is written to the checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(lowest, "u")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (large.join(lowest, "a").where(F.col("b") != F.col("m"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(lowest.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("leader"))
        before = now
