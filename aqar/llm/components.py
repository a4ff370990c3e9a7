"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aqar.session import stored


def _to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step. Links go from ``a`` to a smaller ``b``; each node's neighbours move to its least neighbour."""
    if both_ways:  # only the larger neighbours of a node move
        near = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        moved = near.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:  # the smaller neighbours move, and the node with them
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.select("a", F.col("m").alias("b")))
    return moved.filter("a > b").distinct()


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links, stored, and numbers that tell whether two tables of links are the same."""
    seen = Observation()
    out = stored(links.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"),
                               F.max(F.xxhash64("b", "a")).alias("m")), "links")
    return out, tuple(seen.get[k] for k in "nxm")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (columns a, b) that isn't it.

    Links from an id to itself and links with NULL add nothing.
    """
    now, seen = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    while seen[0]:
        before = seen
        now, seen = _written(_to_least(stored(_to_least(now, True), "links"), False))
        if seen == before:
            break
    return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
