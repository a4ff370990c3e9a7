"""Ranks and running totals over whole tables without a single-task window.

``number_rows`` numbers rows 1..n in a total order and adds running totals. The
table is range-partitioned and sorted on the order keys, each row notes its
partition and its place in it, and that copy is written once to the shared
folder. Ranks, partition counts and partition totals all come from the written
copy: a recomputed range partitioning may draw other limits, and offsets of one
partitioning don't fit the rows of another. Only one row per partition meets in
one task. No task ever holds more than its own range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqar.session import stored

PLACE_BITS = 33  # monotonically_increasing_id: partition above, place in it below


def _as_cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order, rank: str | None = None, totals: dict[str, str] | None = None) -> DataFrame:
    """Add ``rank`` = 1..n (long) and, for each ``{name: column}``, the running total up to and with the row.

    ``order`` should end with a unique key; rows that tie get different ranks in no fixed order.
    """
    cols = _as_cols(order)
    totals = totals or {}
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    placed = stored(
        df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", PLACE_BITS))
        .withColumn("_place", F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))).drop("_at"), "ranged")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                       *[F.sum(c).alias(f"_t_{n}") for n, c in totals.items()])
    offsets = sums.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n"),
                          *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_t_{n}") for n in totals])
    if totals:
        so_far = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
        placed = placed.select("*", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(n) for n, c in totals.items()])
    out = placed.join(F.broadcast(offsets), "_part")  # one row per partition
    if rank:
        out = out.withColumn(rank, F.col("_n") + F.col("_place") + 1)
    for n in totals:
        out = out.withColumn(n, F.col(n) + F.col(f"_t_{n}"))
    return out.drop("_part", "_place", "_n", *[f"_t_{n}" for n in totals])


def rank_rows(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (give a total order: end with a unique key)."""
    return number_rows(df, order, rank=name).withColumn(name, F.col(name).cast("int"))


def average_rank(df: DataFrame, col: str, name: str) -> DataFrame:
    """Ascending rank of ``col`` with ties sharing their mean rank (1-based), via counts per value."""
    counts = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    upto = number_rows(counts, ["_v"], totals={"_upto": "_c"})
    ranks = upto.select("_v", (F.col("_upto") - (F.col("_c") - 1) / 2.0).alias(name))
    return df.join(ranks, df[col].eqNullSafe(ranks["_v"]), "left").drop("_v")


def exact_percentile(df: DataFrame, col: str, share: float, buckets: int = 1024) -> float | None:
    """The value below which ``share`` of the non-NULL values lie, interpolated as by a full sort; NULL without values.

    Each pass counts the values of a range in equal buckets and goes on with the bucket that holds the wanted place, so
    neither a task nor the driver ever has more than ``buckets`` counts. ``df`` is read several times.
    """
    values = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    whole = values.agg(F.count("x"), F.min("x"), F.max("x")).first()
    if not whole[0]:
        return None

    def value_at(place: int) -> float:
        low, high, before = whole[1], whole[2], 0
        while low < high:
            bucket = F.least(F.floor((F.col("x") - low) / (high - low) * buckets), F.lit(buckets - 1))
            rows = (values.filter(F.col("x").between(low, high)).groupBy(bucket.alias("b"))
                    .agg(F.count("x").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("b").collect())
            for r in rows:
                if place < before + r["n"]:
                    break
                before += r["n"]
            low, high = r["low"], r["high"]
        return low

    at = share * (whole[0] - 1)
    first = value_at(int(at))
    return first if at == int(at) else first + (at - int(at)) * (value_at(int(at) + 1) - first)
