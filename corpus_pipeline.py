"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all that the one before it kept
and returns a DataFrame, which is written as Parquet and read again for the next
stage. All but the last return the columns of ``docs``. ``data_dir`` holds the
tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqar.llm import exact_dedup, mixing, near_dedup, packing, quality, queries
from aqar.session import stored
from aqar.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    return quality.drop_bad_documents(docs, queries.quality_model(spark, data_dir), queries.LEAST_QUALITY)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mixed_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, some repeated so that the languages reach their target shares of tokens."""
    return mixing.mix_documents(docs, queries.language_model(spark, data_dir), queries.LANGUAGE_WEIGHTS,
                                queries.tokenizer_path("word_bpe_49k.json"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return packing.pack(docs, queries.tokenizer_path("word_bpe_49k.json"), queries.TEXT_END)


STAGES = [
    ("quality", good_quality),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("language_mix", mixed_languages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
