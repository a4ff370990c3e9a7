import numpy as np

from aqar.llm import hard_negatives

SCHEMA = "vec_id long, label int, weights array<long>, rank string, score long"  # the last two only clash in name


def expected(rows, anchors, positives, negatives, percent):
    out = set()
    for a in anchors:
        best = sorted((-int(np.dot(rows[a][1], v)), i) for i, (_, v) in rows.items() if i != a)
        for s, p in [x for x in best if rows[x[1]][0] == rows[a][0]][:positives]:
            near = [(n, -t) for t, n in best if rows[n][0] != rows[a][0] and percent * -s <= 100 * -t <= 100 * -s]
            out |= {(a, p, k + 1, n, -s, t) for k, (n, t) in enumerate(near[:negatives])}
    return out


def test_equals_brute_force_with_ties_and_blocks(spark, monkeypatch):
    rng = np.random.default_rng(1)
    big = 1 << 60
    rows = {big + 2 * i + 1: (int(rng.integers(0, 3)), rng.integers(-2, 4, 6).tolist()) for i in range(240)}
    made_up = [(i, label, v, "x", 1) for i, (label, v) in rows.items()]
    made_up += [made_up[0], (1, None, [1], None, None), (2, 1, None, None, None), (3, 1, [1, None], None, None), (None, 1, [1], None, None)]
    vectors = spark.createDataFrame(made_up, SCHEMA)
    anchors = [i for i in rows if i % 7 == 0]
    for blocks in (10_000, 50):
        monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", blocks)
        monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", blocks)
        got = hard_negatives.mine_hard_negatives(vectors, vectors.filter("vec_id % 7 = 0"), 4, 3, 70)
        assert {tuple(r) for r in got.collect()} == expected(rows, anchors, 4, 3, 70)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_only_one_label_has_no_negatives(spark):
    vectors = spark.createDataFrame([(i, 1, [i], "", 0) for i in range(9)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(vectors, vectors).count() == 0
