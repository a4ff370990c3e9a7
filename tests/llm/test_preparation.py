import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aqar.llm import mixing, packing, quality, queries, sharding, token_counts, vector_search
from aqar.llm.texthash import Chunk


@pytest.fixture(scope="session")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_and_their_cache(spark, docs, no_docs, with_null_id, texts, folder, tmp_path):
    path, cache = folder + "/byte_bpe_50k.json", str(tmp_path / "counts")
    library = Tokenizer.from_file(path)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts}
    for _ in range(2):
        assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path, cache).collect()} == want
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in texts})
    assert token_counts.count_tokens(with_null_id, path, cache).count() == len(texts) + 1
    assert token_counts.count_tokens(no_docs, path, cache).count() == 0


def test_shards_are_contiguous_and_even(spark, docs, no_docs, texts):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 90).cast("int")).alias("text"))
    got = sharding.shard_documents(rows).orderBy("doc_id").toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(size) == 16 and size.max() - size.min() <= 2 * got["size"].max() and got["shard"].is_monotonic_increasing
    assert all(g["slot"].tolist() == list(range(len(g))) for _, g in got.groupby("shard"))
    assert sharding.shard_documents(docs.unionAll(docs)).count() == 2 * docs.count()
    upto, rows = 0, [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts]
    total, want, slots = sum(n for _, n, _ in rows), [], {}
    for i, n, crc in rows:
        shard = (2 * upto + n) * 4 // (2 * total)
        want.append((i, n, crc, shard, slots.get(shard, 0)))
        slots[shard], upto = slots.get(shard, 0) + 1, upto + n
    assert sorted(map(tuple, sharding.shard_documents(docs, 4).select("doc_id", "size", "text_crc32", "shard", "slot").collect())) == want
    assert sharding.shard_documents(no_docs).count() == 0


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-2, 3, 8).tolist()) for i in range(300)] + [(900, None), (901, [1, None]), (None, [1])]
    vectors = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    got = vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5, block_rows=70)
    want = []
    for q, a in rows[:300:50]:
        best = sorted((-int(np.dot(a, b)), i) for i, b in rows[:300] if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_cutting_patterns_cover_the_demand_with_few_sequences():
    demand = {3: 500, 5: 301, 7: 99, 10: 40}
    patterns = packing.cutting_patterns(demand, 16)
    assert all(sum(k * n for k, n in p.items()) <= 16 for p, _ in patterns)
    assert {k: sum(p.get(k, 0) * t for p, t in patterns) for k in demand} == demand
    assert sum(t for _, t in patterns) <= -(-sum(k * n for k, n in demand.items()) // 16) + 8
    assert packing.cutting_patterns({}, 16) == []


def test_packing_keeps_every_id_once(docs, no_docs, texts, folder):
    path = folder + "/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    got = packing.pack(docs, path, end_id=2, sequence=256).toPandas()
    for i, t in texts:
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        own = got[got["doc_id"] == i].sort_values("start")
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() == len(ids)
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s["length"].sum() <= 256 and s["offset"].tolist() == (s["length"].cumsum() - s["length"]).tolist()
    assert packing.pack(no_docs, path, end_id=2).count() == 0


def test_rates_meet_the_targets(spark, docs, no_docs, folder):
    path = folder + "/word_bpe_49k.json"
    words = {"a": "alpha beta gamma delta", "b": "uno dos tres quatro"}
    rows = [(i, " ".join([words["a" if i % 4 else "b"]] * 5), "a" if i % 4 else "b") for i in range(400)]
    made_up = spark.createDataFrame(rows + [(1000, None, "a"), (1001, "", None)], "doc_id long, text string, domain string")
    model = mixing.fit_domains(made_up)
    got = mixing.document_rates(made_up, model, {"a": 0.5, "b": 0.5}, path).toPandas()
    share = (got["rate"] * got["n_tokens"]).groupby(got["domain"]).sum()
    assert abs(share["b"] / share.sum() - 0.5) < 0.05 and got["rate"].min() >= 0
    assert got.set_index("doc_id").loc[1000, "rate"] == 1
    assert mixing.mix_documents(docs, model, {"a": 1.0}, path).columns == docs.columns
    assert mixing.document_rates(no_docs, model, {"a": 1.0}, path).count() == 0
    assert mixing.document_rates(docs, mixing.fit_domains(made_up.limit(0)), {}, path).count() == docs.count()


def test_scarce_domains_reach_their_targets_or_the_result_says_so(spark, folder):
    words = {"a": "alpha beta gamma delta", "b": "uno dos tres quatro", "c": "wyk zyx hyj kyw"}
    rows = [(i, " ".join([words[d]] * 5), d) for i in range(1000) for d in ["c" if i % 100 == 0 else "b" if i % 20 == 1 else "a"]]
    made_up = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit_domains(made_up)
    for target in (0.03, 0.2):  # the second is beyond 4 times the tokens that there are
        weights = {"a": 0.85 - target, "b": 0.15, "c": target}
        got = mixing.document_rates(made_up, model, weights, folder + "/word_bpe_49k.json").toPandas()
        own = got["doc_id"].map({i: d for i, _, d in rows})
        share = (got["rate"] * got["n_tokens"]).groupby(own).sum()
        share /= share.sum()
        told = got.groupby("domain")[["wanted_share", "reached_share"]].first()
        if target == 0.03:
            assert np.allclose(share[list("abc")], [0.82, 0.15, 0.03], atol=0.005)
        else:
            assert share["c"] < 0.15 and got["rate"][own == "c"].min() > 3.9
        assert got["rate"].max() <= 4
        assert np.allclose(told["wanted_share"], [weights[d] for d in told.index])
        assert np.allclose(told["reached_share"], share[told.index], atol=0.005)


@pytest.mark.parametrize("target, least, most", [([0.5, 0.3, 0.2], 0, 4), ([0.75, 0.05, 0.2], 0.5, 2), ([0.1, 0.1, 0.8], 0, 1.5)])
def test_rates_equal_a_bounded_least_squares_solution(spark, target, least, most):
    rng = np.random.default_rng(5)
    p, n = rng.dirichlet([0.4, 0.4, 0.4], 60), rng.integers(0, 500, 60)
    known = spark.createDataFrame([(int(a), b.tolist()) for a, b in zip(n, p)], "n_tokens long, p array<double>")
    shared, target = (p * n[:, None]).T @ p, np.array(target) * n.sum()
    steps, reached = mixing.fit_rates(known, shared, target, least, most)
    rate = np.array([r[0] for r in known.select(mixing.rate_after(steps, least, most)).collect()])
    assert rate.min() >= least and rate.max() <= most and np.allclose((rate * n) @ p, reached)
    exact, scale = np.ones(60), np.linalg.inv(shared)  # every step that plain Python can take
    for _ in range(20_000):
        exact = np.clip(exact + p @ scale @ (target - (exact * n) @ p), least, most)
    assert np.abs(reached - (exact * n) @ p).max() < 0.005 * n.sum()


def test_mixing_repeats_scarce_domains_and_keeps_every_document(spark, folder):
    words = {"a": "alpha beta gamma delta", "b": "uno dos tres quatro", "c": "wyk zyx hyj kyw"}
    rows = [(i, " ".join([words[d]] * 5), d) for i in range(400) for d in ["b" if i % 4 == 0 else "c" if i % 4 == 1 else "a"]]
    made_up = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit_domains(made_up)
    path = folder + "/word_bpe_49k.json"
    times = mixing.mix_documents(made_up, model, {"a": 0.5, "b": 0.5}, path).groupBy("doc_id", "domain").count().toPandas()
    assert len(times) == 400
    total = times.groupby("domain")["count"].sum()
    tokens = {d: len(Tokenizer.from_file(path).encode(w, add_special_tokens=False).ids) for d, w in words.items()}
    assert total["a"] == 200 and total["c"] == 100
    assert total["b"] * tokens["b"] == pytest.approx(total["a"] * tokens["a"], rel=0.15)


def test_quality_on_held_out_documents(spark, data_root, docs, no_docs):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(tables + "/labels.parquet")
    got = queries.document_quality(spark, tables).join(labels, "doc_id").filter("held_out and quality is not null").toPandas()
    assert (got["predicted"] == got["quality"]).mean() > 0.95
    model = queries.quality_model(spark, tables)
    scores = quality.score_documents(docs, model).toPandas()
    assert len(scores) == docs.count() and scores["score"].between(0, 1).all()
    assert quality.score_documents(no_docs, model).count() == 0
    untrained = quality.fit_on_table(no_docs, labels)
    assert quality.drop_bad_documents(docs, untrained).columns == docs.columns
    assert {r["score"] for r in quality.score_documents(docs, untrained).collect()} == {0.5}


def test_quality_doesn_t_hang_on_single_signs(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(tables + "/labels.parquet").filter("quality is not null").filter(queries.held_out())
    plain = spark.read.parquet(tables + "/documents.parquet").withColumn("text", F.regexp_replace("text", "[!|]", ""))
    got = quality.score_documents(plain, queries.quality_model(spark, tables)).join(labels, "doc_id").toPandas()
    right = (got["score"] >= queries.LEAST_QUALITY) == (got["quality"] == 1)
    assert right[got["quality"] == 1].mean() > 0.95 and right[got["quality"] == 0].mean() > 0.5


def test_line_features_equal_a_plain_count():
    text = "good good day\n\n  two words\nx"
    tables = np.random.default_rng(1).normal(size=(quality.TABLES, quality.BUCKETS))
    chunk = Chunk([b"", text.encode(), b"day"])
    x, length, lines = quality.line_features(chunk, tables)
    assert lines.tolist() == [0, 3, 1] and length.tolist() == [13, 9, 1, 3]
    word = {w: quality.line_features(Chunk([w.encode()]), tables)[0][0] for w in ("good", "day", "two", "words", "x")}
    assert np.isclose(x[0, 1], (2 * word["good"][1] + word["day"][1]) / 3, atol=1e-5) and np.isclose(x[3], word["day"]).all()
    assert np.isclose(x[1, 1], (word["two"][1] + word["words"][1]) / 2, atol=1e-5)
    assert np.isclose(x[0, 3], np.tanh(5 / 3)) and x[1, 3] == 0 and x[2, 0] == 0


def test_marginals_equal_an_enumeration_of_all_labellings():
    x, agree = np.array([0.3, -1.2, 2.0, 0.4]), 0.8
    p = np.zeros(4)
    total = same = 0.0
    for y in np.ndindex(2, 2, 2, 2):
        w = np.exp(np.dot(y, x) + agree * sum(a == b for a, b in zip(y, y[1:])))
        total, p, same = total + w, p + w * np.array(y), same + w * (y[1] == y[2])
    got, both = quality.marginals(np.append(x, 5.0), np.array([4, 1]), agree)
    assert np.allclose(got[:4], p / total) and np.isclose(both[1], same / total) and np.isclose(got[4], 1 / (1 + np.exp(-5)))


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, data_root):
    import corpus_pipeline
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(tables + "/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.select("doc_id").distinct().count(), stage(spark, docs, tables).persist()
        after = docs.select("doc_id").distinct().count()
        assert docs.columns == columns and 0.7 * before < after <= before, name
        assert after == before if name == "language_mix" else after == docs.count(), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == after and packed.filter("start = 0").count() == docs.count()
