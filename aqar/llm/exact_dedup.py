"""Exact duplicates by progressive refinement: length, then a hash of the first characters, then the full hash.

White space doesn't count. Each step keeps only groups that still have several
members, so full hashes are computed only for texts that agree in length and
beginning. The rows of a group never meet in one task: groups are summarised with
partial aggregation and joined back from a written table, where Spark can split a
hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqar.session import stored

PREFIX_CHARS = 200


def without_space(text: Column) -> Column:
    """The text without \\x20 and \\x09-\\x0D; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]", "")


def numbered(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``row`` with these columns of each row, and ``at``, a number that no other row has, whatever its doc_id."""
    return stored(docs.select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("at")), "numbered-rows")


def _squeezed(rows: DataFrame) -> DataFrame:
    """``at``, doc_id, chars, the text without white space, and its length and the hash of its first characters."""
    squeezed = without_space(F.col("row.text"))
    return rows.select("at", "row.doc_id", F.length(F.coalesce("row.text", F.lit(""))).alias("chars"), squeezed.alias("squeezed"),
                       F.length(squeezed).alias("length"), F.xxhash64(F.substring(squeezed, 1, PREFIX_CHARS)).alias("prefix"))


def _members(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The groups of ``numbered`` rows that agree with others in length and prefix, and these lengths and prefixes."""
    short = stored(_squeezed(rows).select("length", "prefix"), "text-lengths")
    lengths = short.groupBy("length").count().filter("count > 1").select("length")
    alike = stored(short.join(lengths, "length", "left_semi").groupBy("length", "prefix").count().filter("count > 1")
                   .select("length", "prefix"), "alike-texts")
    full = stored(_squeezed(rows).join(alike, ["length", "prefix"], "left_semi").select(
        "at", "doc_id", "chars", F.unhex(F.sha2("squeezed", 256)).alias("digest")), "text-digests")
    groups = stored(full.groupBy("digest").agg(
        F.min(F.struct((-F.col("chars")).alias("chars"), "doc_id", "at")).alias("first"),
        F.count(F.lit(1)).alias("group_size")), "equal-texts")
    return full.join(groups, "digest").select(
        "at", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("at") == F.col("first.at")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256")), alike


def exact_groups(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, keep_id, group_size (long), kept and text_sha256.

    Texts are equal when they are the same without white space; NULL is an empty text. Of equal texts the one with
    the most characters stays, then the one with the smallest doc_id (NULL ids first), and one row where several share
    both. ``text_sha256`` is the digest of the text without white space. Other columns are not read.
    """
    rows = numbered(docs, ["doc_id", "text"])
    members, alike = _members(rows)
    alone = _squeezed(rows).select("doc_id", "length", "prefix", F.sha2("squeezed", 256).alias("text_sha256")).join(
        alike, ["length", "prefix"], "left_anti").select(
            "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return members.drop("at").unionAll(alone)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those whose text another, kept row has."""
    rows = numbered(docs, docs.columns)
    dropped = _members(rows)[0].filter(~F.col("kept")).select("at")
    return rows.join(dropped, "at", "left_anti").select("row.*")
