"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest_root(links: DataFrame) -> DataFrame:
    """Each ``a`` with its links and the smallest node among itself and its neighbours.

    Both sides grow with the links, so neither is broadcast.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least.hint("merge"), "a").withColumn("root", F.least("a", "least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_nearest_root(both).filter("b > a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    rows = _nearest_root(down).select(F.explode(F.array(
        F.struct(F.col("b").alias("a"), F.col("root").alias("b")),
        F.struct(F.col("a").alias("a"), F.col("root").alias("b")))).alias("x"))
    return rows.select("x.a", "x.b").filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's least node.

    The number of rounds grows with the logarithm of the longest chain. Each round is written
    to the shared checkpoint folder, so a lost executor costs one round at most. Repeated
    links and links of a node to itself are allowed; the latter alone give no row.
    """
    links = links.select("a", "b").filter("a <> b").distinct().checkpoint()
    state = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        # Contraction has ended when every node points at a root and nothing moves.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b"), F.col("b")).distinct())
        state = now
