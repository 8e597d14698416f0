"""Connected components of a link table, by repeatedly hanging nodes on smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from threadlens.session import checkpoint_dir


def _stable(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every node's larger (or, one way, its smaller) neighbours to its smallest neighbour or itself."""
    out = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if both_ways:
        out = out.union(links.select("b", "a"))
    least = out.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = out.join(least, "u")
    if both_ways:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every node of ``links`` (``a``, ``b``).

    Each round replaces the links by at most as many that reach further down, until every node hangs on its
    component's smallest. Rounds grow with the logarithm of the longest chain. Nulls and self-links drop out.
    """
    links = _stable(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        links = _stable(_hang(_hang(links, both_ways=True), both_ways=False))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        links.select("b", "b").distinct())
