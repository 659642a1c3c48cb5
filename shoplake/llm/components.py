"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplake.config import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) of comparable ids, one row (node, component) per node; a component is named by its smallest node.

    Each round points every node's larger neighbours at its smallest one, then
    every node's smaller neighbours likewise, until nothing changes. The number
    of rounds grows with the logarithm of the longest chain. Each round is
    written to the shared folder, so a lost executor costs one round at most.
    """

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Hot nodes are aggregated before the shuffle; the join then splits skewed keys.
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        linked = pairs.join(least, "a")
        if larger:
            return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(linked.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    state = lambda pairs: pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs = materialize(pairs, "components")
    before, now = None, state(pairs)
    while now != before:
        pairs = materialize(star(star(pairs, True), False), "components")
        before, now = now, state(pairs)
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
