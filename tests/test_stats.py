import math

from pyspark.sql import functions as F

from aqar.operators.stats import _u_counts, compare_samples


def test_exact_mann_whitney_distribution():
    counts = _u_counts(3, 4)
    assert sum(counts) == math.comb(7, 3)
    assert counts[0] == 1 and counts[-1] == 1


def test_small_samples_known_answers(spark):
    a, b = [1.0, 2.0, 3.5], [4.0, 5.0, 6.0, 7.0]
    s = spark.createDataFrame([("a", x) for x in a] + [("b", x) for x in b] + [("a", None)], "sample string, x double")
    r = compare_samples(s, "t").first()
    assert r["n_a"] == 3 and r["n_b"] == 4
    assert r["mannwhitney_u"] == 0.0
    assert abs(r["mw_pvalue"] - 2 / 35) < 1e-12
    ma, mb = sum(a) / 3, sum(b) / 4
    va = sum((x - ma) ** 2 for x in a) / 2
    vb = sum((x - mb) ** 2 for x in b) / 3
    assert abs(r["t_stat"] - (ma - mb) / math.sqrt(va / 3 + vb / 4)) < 1e-12
    pooled = math.sqrt((2 * va + 3 * vb) / 5)
    assert abs(r["cohens_d"] - (ma - mb) / pooled) < 1e-12
    assert 0 < r["t_pvalue"] < 0.05 and r["significant_5pct"]


def test_ties_use_normal_approximation_and_zero_variance(spark):
    rows = [("a", 1.0)] * 12 + [("b", 1.0)] * 12
    r = compare_samples(spark.createDataFrame(rows, "sample string, x double"), "t").first()
    assert r["t_pvalue"] is None and r["significant_5pct"] is False
    assert r["cohens_d"] is None
    assert r["mw_pvalue"] is None or abs(r["mw_pvalue"] - 1.0) < 1e-12


def test_millions_of_equal_values_still_give_a_p_value(spark):
    same = spark.range(3_000_000).select(F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("sample"),
                                         F.when(F.col("id") < 10, 5.0).otherwise(100.0).alias("x"))
    r = compare_samples(same, "ties").first()
    assert r["n_a"] == r["n_b"] == 1_500_000 and 0 <= r["mw_pvalue"] <= 1
