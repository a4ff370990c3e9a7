"""Token counts of documents through a cache of text digests.

A count depends only on the text and the tokenizer. The cache stores counts by
the digest of the text and the digest of the tokenizer file. Documents look up
their counts there; only texts that nobody has counted are encoded, each distinct
one once, and their counts are appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqar.session import stored

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def _cached(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """For each row of ``docs``: doc_id, n_bytes (UTF-8) and n_tokens of the whole text.

    ``tokenizer_file`` is read where the job is started and sent to the executors; ``cache`` is a folder that all
    executors reach. Counts are without begin, end or added special tokens. NULL counts as an empty text, with 0
    tokens. Rows with equal texts or equal ids each get their own row. Other columns are not read.
    """
    spark = docs.sparkSession
    layout = Path(tokenizer_file).read_text(encoding="utf-8")
    version = hashlib.sha256(layout.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"),
                        F.xxhash64("doc_id").alias("row"))
    keys = stored(keyed.select("doc_id", "digest", "row", F.octet_length("text").cast("long").alias("n_bytes")), "text-keys")
    known = _cached(spark, cache).filter(F.col("tokenizer") == version)
    # One row of each text that is not in the cache; its key with the digest spreads the copies of a hot text.
    misses = stored(keys.groupBy("digest").agg(F.min("row").alias("row")).join(known, "digest", "left_anti"), "uncounted")
    shipped = spark.sparkContext.broadcast(layout)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from aqar.llm.encoding import encoder_of
        encoder = encoder_of(shipped.value)
        for b in batches:
            yield pd.DataFrame({"digest": b["digest"], "n_tokens": [len(encoder.ids(t)) // 4 for t in b["text"]]})

    counted = (keyed.join(misses, ["digest", "row"], "left_semi").select("digest", "text")
               .mapInPandas(encode, "digest binary, n_tokens long")
               .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    counted.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    # Two runs at once may have stored a digest twice.
    counts = _cached(spark, cache).filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keys.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
