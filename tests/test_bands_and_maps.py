"""Bands, boards, maps, series and request features, worked out by hand."""
import datetime as dt

import pytest
from pyspark.sql import functions as F
from aqar.operators import areas, developers, features, market


def test_smoothed_index_averages_the_last_quarters_before_rebasing(spark):
    tickets = [100.0, 300.0, None, 200.0]
    rows = [(2020, q + 1, 20201.0 + q, f"Q{q + 1}", "Units", "Sales", t) for q, t in enumerate(tickets)] + [(2020, 1, 20201.0, "Q1", "Units", "Mortgages", 5.0)]
    summary = spark.createDataFrame(rows, "year int, quarter_number int, period double, period_label string, property_type string, "
                                          "transaction_group string, avg_value_per_txn double")
    got = [r["index_value"] for r in market.price_index_smoothed(summary, n=2).orderBy("period").collect()]
    assert got == [100.0, 200.0, 300.0, 200.0]  # means 100, 200, 300 (one quarter has no ticket), 200
    series = [(r["ds"], r["y"]) for r in market.forecast_series(summary).orderBy("ds").collect()]
    assert series == [(dt.date(2020, 1, 1), 100.0), (dt.date(2020, 4, 1), 300.0), (dt.date(2020, 10, 1), 200.0)]


def test_coverage_names_the_missing_years(spark):
    got = market.coverage(spark.createDataFrame([(2019,), (2022,), (2019,), (2021,)], "year int")).first()
    assert (got["years"], got["missing"], got["year_range"]) == ([2019, 2021, 2022], [2020], "2019-2022") and "2020" in got["note"]
    whole = market.coverage(spark.createDataFrame([(2019,), (2020,)], "year int")).first()
    assert whole["missing"] == [] and whole["note"] is None


def test_marker_radius_follows_the_chosen_metric(spark):
    exposure = spark.createDataFrame([("a", 100, 7), ("b", 25, 0), ("no centroid", 999, 1)], "area_name_en string, total_units long, overdue_units long")
    centroids = spark.createDataFrame([("a", 25.0, 55.0), ("b", 25.1, 55.1), ("empty", 1.0, 1.0)], "area_name_en string, lat double, lon double")
    got = {r["area_name_en"]: (r["metric_value"], r["radius"], r["n_mapped"], r["n_areas"]) for r in areas.area_geo_layer(exposure, centroids).collect()}
    assert got == {"a": (100.0, 24.0, 2, 3), "b": (25.0, 10.5, 2, 3)}
    with pytest.raises(ValueError):
        areas.area_geo_layer(exposure, centroids, "colour")


def test_boards_take_both_ends_of_the_ranking(spark):
    ranked = spark.createDataFrame([(f"d{i}", i, 100.0 - i) for i in range(1, 6)], "developer_name string, rank int, reliability_score double")
    display = spark.createDataFrame([("d1", "First"), ("d5", "Last")], "developer_name string, display_name string")
    got = developers.developer_leaderboards(ranked, ranked.withColumnRenamed("reliability_score", "reputation_score"), display, 2, 2, 1)
    assert sorted((r["board"], r["position"], r["developer_name"], r["display_name"], r["score"]) for r in got.collect()) == [
        ("reliability_bottom", 1, "d5", "Last", 95.0), ("reliability_bottom", 2, "d4", None, 96.0),
        ("reliability_top", 1, "d1", "First", 99.0), ("reliability_top", 2, "d2", None, 98.0), ("reputation_top", 1, "d1", "First", 99.0)]


def test_area_sketches_stay_near_the_exact_figures(spark):
    pr = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, "small").otherwise("large").alias("area_name_en"), F.lit(2).alias("no_of_units"),
                                    (F.col("id") % 4000).cast("string").alias("developer_name"), (F.col("id") % 101).cast("double").alias("percent_completed"))
    got = {r["area_name_en"]: r for r in areas.approx_area_profile(pr).collect()}
    assert got["small"]["n_projects"] == 10_000 and got["large"]["total_units"] == 40_000
    for r in got.values():
        assert abs(r["approx_developers"] - 4000) <= 200 and [r["p25_pct"], r["p50_pct"], r["p75_pct"]] == pytest.approx([25, 50, 75], abs=1)


def test_cohort_median_sketch_is_an_observed_value_near_the_median(spark):
    pr = spark.range(10_001).select((2020 + F.col("id") % 2).cast("int").alias("start_year"), (F.col("id") % 97).cast("double").alias("percent_completed"))
    exact = {r["start_year"]: r["median_pct"] for r in features.cohort_medians(pr).collect()}
    for r in features.approx_cohort_medians(pr).collect():
        assert abs(r["approx_median_pct"] - exact[r["start_year"]]) <= 1 and r["approx_median_pct"] == int(r["approx_median_pct"])


def test_risk_bands_at_their_limits(spark):
    cases = [(80.0, None, "low", "low"), (79.9, None, "moderate", "moderate"), (55.0, 9.9, "moderate", "early_stage"), (30.0, 50.0, "elevated", "elevated"),
             (29.9, 100.0, "high", "high"), (45.0, 50.0, "elevated", "low"), (32.5, 50.0, "elevated", "moderate"), (17.5, 50.0, "high", "elevated")]
    got = spark.createDataFrame(cases, "pct double, peer double, band string, cohort string").select(
        features.risk_band(F.col("pct")), features.cohort_band(F.col("pct"), F.col("peer"))).collect()
    assert [tuple(r) for r in got] == [(b, c) for _, _, b, c in cases]


def test_requests_take_the_record_of_their_developer_or_the_fallback(spark):
    pr = spark.createDataFrame([("d1", True, 100.0, 10, 400, "b"), ("d1", False, 50.0, 20, 600, "a"), ("d2", False, 0.0, 6, 800, "a")],
                               "developer_name string, is_delivered boolean, percent_completed double, no_of_units int, planned_duration_days int, project_type string")
    bodies = ['{"developer_name": "d1", "no_of_units": 5, "no_of_villas": "2", "project_type": "b"}',
              '{"developer_name": "new", "planned_duration_days": null, "start_year": 2020}', '{"no_of_units": 5}', '{"developer_name": "d1", "no_of_units": -1}', 'text']
    raw = spark.createDataFrame([(i, b, i) for i, b in enumerate(bodies)] + [(0, "text", 99)], "request_id long, body string, received_at long")
    valid = features.validate_requests(raw)
    assert {r["request_id"]: r["reason"] for r in valid.collect()} == {
        0: None, 1: None, 2: "invalid developer_name", 3: "invalid no_of_units", 4: "invalid body"}
    got = {r["request_id"]: tuple(r)[1:] for r in features.featurize_requests(valid, features.developer_reference(pr), features.type_categories(pr)).collect()}
    assert got[0] == (5, 0, 2, 0, 7, 900, 2025, 2, 30, 50, 75, 1)
    assert got[1] == (0, 0, 0, 0, 0, 600, 2020, 1.5, 18, pytest.approx(100 / 3), 50, -1)
    assert len(got) == 2
