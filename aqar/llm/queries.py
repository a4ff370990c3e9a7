"""Jobs over the corpus tables: each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqar.llm import byte_dedup, exact_dedup, mixing, near_dedup, packing, passage_dedup, quality, sharding, token_automaton, token_counts, vector_search
from aqar.session import shared_dir
from aqar.sources.tables import read_table

CONTEXT_TOKENS = 1024
NEIGHBOURS = 20
QUERY_STEP = 20
LEAST_QUALITY = 0.3
TEXT_END = 2
LANGUAGE_WEIGHTS = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}  # shares of tokens to train on


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context.

    The cache lies in the shared folder, one for each data folder, so that a later run over a grown table encodes
    only its new texts.
    """
    corpus = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    counts = token_counts.count_tokens(_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"),
                                       f"{shared_dir(spark)}/token-counts/{corpus}")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = token_automaton.encode_and_decode(_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, contiguous in doc_id."""
    return sharding.shard_documents(_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth embedding, over all others."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = (read_table(spark, data_dir, "embeddings").filter(F.col("embedding").isNotNull() & finite)
               .select("vec_id", vector_search.whole_weights(F.col("embedding")).alias("weights")))
    return vector_search.top_k(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, with the digest of the text without white space."""
    return exact_dedup.exact_groups(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles with another of the group."""
    return near_dedup.near_groups(_documents(spark, data_dir))


def held_out() -> Column:
    """A fifth of the documents, by a hash of the id, from which no label is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> quality.LineModel:
    """The line model fitted on labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return quality.fit_on_table(_documents(spark, data_dir), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes."""
    scored = quality.score_documents(_documents(spark, data_dir), quality_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, as ids with an end mark each, packed into sequences of 4096 ids."""
    return packing.pack(_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"), end_id=TEXT_END)


def language_model(spark: SparkSession, data_dir: str) -> mixing.DomainModel:
    """A classifier of languages, fitted on the documents that the label table lists."""
    docs = _documents(spark, data_dir).withColumn("domain", F.col("lang"))
    return mixing.fit_domains(docs, among=read_table(spark, data_dir, "labels").select("doc_id").distinct())


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take each document so that the languages reach their target shares of tokens."""
    return mixing.document_rates(_documents(spark, data_dir), language_model(spark, data_dir), LANGUAGE_WEIGHTS,
                                 tokenizer_path("word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages of 50 words that an earlier document has."""
    return passage_dedup.drop_repeated_passages(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without strings of 50 bytes that an earlier document has."""
    return byte_dedup.drop_repeated_bytes(_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
