import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from aqar.ml.anomaly import isolation_forest
from aqar.ml.forecast import forecast_one


def test_planted_outliers_rank_first_and_partitioning_does_not_matter(spark):
    rng = np.random.default_rng(0)
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, (300, 2)))]
    rows += [(1000, 25.0, -30.0), (1001, -40.0, 35.0)]   # made-up outliers
    df = spark.createDataFrame(rows, "k long, a double, b double")
    one = isolation_forest(df.repartition(1), "k", ["a", "b"], 0.02).orderBy("anomaly_score").collect()
    many = isolation_forest(df.repartition(7), "k", ["a", "b"], 0.02).orderBy("anomaly_score").collect()
    assert {one[0]["k"], one[1]["k"]} == {1000, 1001}
    assert [(r["k"], round(r["anomaly_score"], 12)) for r in one] == \
           [(r["k"], round(r["anomaly_score"], 12)) for r in many]
    flagged = [r for r in one if r["is_anomaly"]]
    unflagged = [r for r in one if not r["is_anomaly"]]
    assert max(r["anomaly_score"] for r in flagged) < min(r["anomaly_score"] for r in unflagged)
    assert all(-1 <= r["anomaly_score"] <= 0 for r in one)


def test_linear_series_is_forecast_exactly():
    ds = [dt.date(2018 + q // 4, 3 * (q % 4) + 1, 1) for q in range(14)]
    days = np.array([(d - ds[0]).days for d in ds], dtype=float)
    pdf = pd.DataFrame({"property_type": "Units", "ds": ds, "y": 1000.0 + 2.5 * days})
    out = forecast_one(pdf, periods=4)
    assert len(out) == 18 and out["is_forecast"].sum() == 4
    for d, yhat, lo, hi in zip(out["ds"], out["yhat"], out["yhat_lower"], out["yhat_upper"]):
        want = 1000.0 + 2.5 * (d - ds[0]).days
        assert abs(yhat - want) <= 1e-6 * abs(want)
        assert lo <= yhat <= hi
    assert list(out["ds"])[-4:] == [dt.date(2021, 7, 1), dt.date(2021, 10, 1), dt.date(2022, 1, 1),
                                    dt.date(2022, 4, 1)]


def test_short_series_gives_no_rows():
    pdf = pd.DataFrame({"property_type": "Land", "ds": [dt.date(2020, 1, 1), dt.date(2020, 4, 1)], "y": [1.0, 2.0]})
    assert forecast_one(pdf).empty


def test_kmeans_segments_and_tiers(spark):
    from aqar.ml.tiers import investment_tiers, segment_areas
    rows = []
    for i in range(12):
        c = i % 3
        rows.append((f"area{i}", 10 + 100 * c + i, 1000 * (c + 1) + i, 30.0 + 30 * c, 20.0 + 30 * c, 40.0,
                     5 + c, 1000.0, 10.0 + 30 * c))
    summary = spark.createDataFrame(rows, "area_name_en string, n_projects long, total_units long, "
                                          "avg_completion double, ready_rate double, offplan_rate double, "
                                          "n_developers long, avg_duration_days double, delivery_rate double")
    seg = segment_areas(summary, k=3, starts=3)
    got = {r["area_name_en"]: r["cluster"] for r in seg.collect()}
    groups = {}
    for i in range(12):
        groups.setdefault(i % 3, set()).add(got[f"area{i}"])
    assert all(len(v) == 1 for v in groups.values()) and len({next(iter(v)) for v in groups.values()}) == 3
    tiers = {r["area_name_en"]: r["tier_rank"] for r in investment_tiers(seg).collect()}
    assert tiers["area2"] == 1 and tiers["area0"] == 3


def test_a_few_areas_are_clustered_in_one_task_however_they_lie(spark):
    from aqar.ml.tiers import segment_areas
    some = F.col("id").cast("double")
    summary = spark.range(40).repartition(20).select(
        F.concat(F.lit("area"), "id").alias("area_name_en"), F.col("id").alias("n_projects"), F.col("id").alias("total_units"),
        some.alias("avg_completion"), some.alias("ready_rate"), F.col("id").alias("n_developers"), some.alias("delivery_rate"))
    seg = segment_areas(summary, k=4, starts=2)
    assert seg.rdd.getNumPartitions() == 1
    assert seg.count() == 40 and seg.select("cluster").distinct().count() == 4
