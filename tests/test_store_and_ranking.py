import tempfile

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from aqar.functions.ranking import average_rank, exact_percentile, number_rows, rank_rows
from aqar.sinks.store import TableStore


def test_publish_is_atomic_and_idempotent(spark):
    st = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    first = st.publish("t", df)
    again = st.publish("t", df.orderBy(F.col("k").desc()))
    assert first["changed"] and not again["changed"]
    assert sorted(r["k"] for r in st.read("t").collect()) == [1, 2]
    st.publish("t", df.filter("k = 1"))
    assert [r["k"] for r in st.read("t").collect()] == [1]
    assert len(st.records("t")) == 2


def test_rank_rows_matches_a_global_row_number(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"), (F.col("id") % 13).alias("g"))
    got = rank_rows(df, [F.col("g").desc(), F.col("k")], "r").select("k", "r")
    want = df.select("k", F.row_number().over(Window.orderBy(F.col("g").desc(), "k")).alias("r"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_ranks_and_totals_are_gapless_over_many_rows_with_extra_columns(spark):
    n = 1_000_000
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("k"), F.lit("x").alias("note"), F.lit(2).alias("w"))
    got = number_rows(df, ["k"], rank="r", totals={"upto": "w"})
    bad = got.filter((F.col("r") != F.col("k") + 1) | (F.col("upto") != 2 * F.col("r"))).count()
    assert bad == 0 and got.select("r").distinct().count() == n


def test_average_rank_shares_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,), (None,)], "x double")
    ranks = sorted((r["x"], r["rk"]) for r in average_rank(df.filter("x is not null"), "x", "rk").collect())
    assert ranks == [(1.0, 1.0), (2.0, 2.5), (2.0, 2.5), (3.0, 4.0)]


def test_exact_percentile_equals_a_full_sort(spark):
    rng = np.random.default_rng(4)
    for values in ([5.0], [1.0, 2.0, 2.0, 9.0], rng.normal(0, 1, 3000).tolist(), (10.0 ** rng.uniform(-8, 8, 500)).tolist()):
        rows = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
        for share in (0.0, 0.03, 0.5, 1.0):
            assert np.isclose(exact_percentile(rows, "x", share, buckets=16), np.quantile(values, share), rtol=1e-12)
    assert exact_percentile(rows.limit(0), "x", 0.5) is None
