"""Ids stay exact beside missing ones, and repeated keys neither add nor lose rows."""

import os

import pytest
from pyspark.sql import functions as F

from aqar.llm import byte_dedup, near_dedup, packing, passage_dedup, quality, sharding, token_counts, vector_search

BIG = 1 << 60


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(BIG + 1, "one text"), (None, "no id"), (BIG + 3, "another text")], "doc_id long, text string").coalesce(1)


def test_large_ids_beside_a_missing_one(spark, rows):
    layout = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    for got in (near_dedup.near_groups(rows), packing.pack(rows, layout, 2), byte_dedup.drop_repeated_bytes(rows),
                passage_dedup.drop_repeated_passages(rows), quality.score_documents(rows, quality.fit_on_table(rows.limit(0), rows.select("doc_id", F.lit(1).alias("quality"))))):
        assert {r["doc_id"] for r in got.collect()} == {BIG + 1, None, BIG + 3}


def test_a_cache_with_repeated_digests_adds_no_rows(spark, rows, tmp_path):
    layout, cache = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json", str(tmp_path / "counts")
    want = sorted(r["n_tokens"] for r in token_counts.count_tokens(rows, layout, cache).collect())
    spark.createDataFrame(spark.read.parquet(cache).collect(), token_counts.CACHE_SCHEMA).write.mode("append").parquet(cache)
    assert sorted(r["n_tokens"] for r in token_counts.count_tokens(rows, layout, cache).collect()) == want


def test_written_shards_hold_each_row_once(spark, docs, tmp_path):
    path = str(tmp_path / "shards")
    sharding.write_shards(docs.unionAll(docs), path, 4)
    got = spark.read.parquet(path)
    assert sorted(map(str, got.select(docs.columns).collect())) == sorted(map(str, docs.unionAll(docs).collect()))
    assert {r["shard"] for r in got.select("shard").distinct().collect()} <= {0, 1, 2, 3}


def test_vectors_that_share_an_id_count_as_the_smallest(spark):
    vectors = spark.createDataFrame([(1, [1]), (2, [9]), (2, [3])], "vec_id long, weights array<long>")
    got = vector_search.top_k(vectors, vectors.filter("vec_id = 1"), 5).collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 3)]
