"""Contiguous shards of nearly equal byte size.

Rows are put in order, each range of the order sums its own sizes, and the sums
before a range turn its running totals into global ones. Equal steps of the
global total are the cuts, so every shard is one stretch of the order and differs
from the mean by one row's size at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqar.session import stored

PLACE_BITS = 33  # monotonically_increasing_id has the partition above them


def balanced_shards(rows: DataFrame, size: str, order: list[str], shards: int = 16) -> DataFrame:
    """All rows and columns of ``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``size`` names a column of whole numbers of at least 1; a NULL size counts as 1. Rows that tie in ``order``
    follow one another in no fixed order, each with its own slot; NULL keys come first. No rows give no rows.
    """
    sized = rows.withColumn("_size", F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(1)), F.lit(1)))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once: a range partitioning that is worked out again may draw other limits.
    ranged = stored(sized.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()), "ranged").withColumn("_part", F.shiftright("_at", PLACE_BITS))
    before, upto = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("_part").orderBy("_at")
    sums = ranged.groupBy("_part").agg(F.count("_at").alias("_n"), F.sum("_size").alias("_bytes")).select(
        "_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_n", "_bytes")])
    placed = (ranged.withColumns({"_place": F.row_number().over(upto), "_sum": F.sum("_size").over(upto)})
              .join(F.broadcast(sums), "_part")  # one row per partition
              .withColumns({"_rank": F.col("_n") + F.col("_place"), "_upto": F.col("_bytes") + F.col("_sum")})
              .drop("_at", "_part", "_n", "_bytes", "_place", "_sum"))
    total = placed.agg(F.max("_upto")).first()[0] or 1
    # The shard in which the middle of the row's bytes falls, in whole numbers: (2 upto - size) * shards / (2 total).
    middle = 2 * F.col("_upto") - F.col("_size")
    cut = placed.withColumn("shard", F.floor(middle.cast("decimal(38,0)") * shards / (2 * total)).cast("int"))
    first = cut.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return (cut.join(F.broadcast(first), "shard")  # one row per shard
            .withColumn("slot", F.col("_rank") - F.col("_first"))
            .drop("_size", "_rank", "_upto", "_first"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where each document goes: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard, slot, by doc_id."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return balanced_shards(sized, "size", ["doc_id", "size", "text_crc32"], shards)


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write whole documents to ``path``, one folder ``shard=N`` for each shard; each row goes to one, also where ids repeat."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = docs.drop("shard").select("doc_id", F.struct(*[c for c in docs.columns if c != "shard"]).alias("row"),
                                      (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = balanced_shards(sized, "size", ["doc_id", "size", "text_crc32"], shards)
    placed.select("row.*", "shard").write.partitionBy("shard").parquet(path)
