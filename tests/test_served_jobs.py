"""Loads, exports and whole jobs over the smallest tables, against plain Python over the clean tables."""
import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from aqar.plans import ingest, market, models, projects, reports


@pytest.fixture(scope="module")
def clean(spark, smoke_dir):
    return ingest.clean_projects(spark, smoke_dir).toPandas()


def test_after_a_load_analyses_read_the_stored_table_alone(spark, smoke_dir, tmp_path):
    for name in ("deal_stats", "project_rows"):
        shutil.copy(f"{smoke_dir}/{name}.parquet", tmp_path)
    folder = str(tmp_path)
    before = market.transaction_summary(spark, folder)
    ingest.load_transactions(spark, folder)
    ingest.load_projects(spark, folder)
    for job, table in ((market.transaction_summary, "clean_transactions"), (projects.area_summary, "clean_projects")):
        files = job(spark, folder).inputFiles()
        assert files and all(f"/{table}/v=" in f for f in files)
    after = market.transaction_summary(spark, folder)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_quarantine_has_each_rejected_row_with_its_reasons(spark, smoke_dir):
    got = {r["dataset"]: (r["n"], r["bare"]) for r in ingest.quarantine_rows(spark, smoke_dir).groupBy("dataset").agg(
        F.count("*").alias("n"), F.count_if(F.expr("reasons is null or size(reasons) = 0")).alias("bare")).collect()}
    want = {"transactions": ingest.validated_transactions(spark, smoke_dir), "projects": ingest.validated_register(spark, smoke_dir)}
    counts = {k: df.filter("not is_valid").count() for k, df in want.items()}
    assert got == {k: (n, 0) for k, n in counts.items() if n}


def test_filtered_watchlist_tells_what_it_shows(spark, smoke_dir, clean):
    late = clean[clean["is_offplan"] & clean["project_end_date"].map(lambda d: isinstance(d, dt.date) and d < dt.date(2026, 1, 1))]
    stalled = late[late["percent_completed"] < 30]
    got = projects.watchlist_filter(spark, smoke_dir).toPandas()
    assert set(got["project_id"]) == set(stalled["project_id"]) and len(got) == len(stalled) > 0
    assert set(got["n_shown"]) == {len(stalled)} and set(got["units_shown"]) == {stalled["no_of_units"].sum()}
    area = late["area_name_en"].iloc[0]
    got = projects.watchlist_filter(spark, smoke_dir, zombies_only=False, areas=[area]).toPandas()
    assert set(got["project_id"]) == set(late[late["area_name_en"] == area]["project_id"])
    developer = got["developer_name"].iloc[0]
    few = projects.watchlist_filter(spark, smoke_dir, zombies_only=False, areas=[area], developers=[developer]).toPandas()
    assert set(few["project_id"]) == set(got[got["developer_name"] == developer]["project_id"])


def test_headline_figures(spark, smoke_dir, clean):
    got = reports.market_kpis(spark, smoke_dir).collect()
    assert len(got) == 1
    r, off = got[0], clean[clean["is_offplan"]]
    risky = off[off["percent_completed"] < 30]["no_of_units"].sum()
    assert r["offplan_units"] == off["no_of_units"].sum() and r["at_risk_units"] == risky
    assert r["offplan_share"] == pytest.approx(100 * off["no_of_units"].sum() / clean["no_of_units"].sum())
    assert r["delivery_rate"] == pytest.approx(100 * clean["is_delivered"].mean())
    years = [x[0] for x in ingest.clean_transactions(spark, smoke_dir).select("year").distinct().collect()]
    assert r["year_range"] == f"{int(min(years))}-{int(max(years))}"


def test_money_in_words(spark):
    cases = [(2.5e9, "AED 2.50B"), (-1.25e9, "AED -1.25B"), (1e6, "AED 1.0M"), (999_999.0, "AED 999,999"), (0.0, "AED 0")]
    df = spark.createDataFrame(cases, "x double, want string")
    assert [r[0] for r in df.select(reports.aed_text("x")).collect()] == [w for _, w in cases]


def test_scores_factors_and_stored_runs_belong_to_one_model(spark, smoke_dir):
    best = models.train_delivery_model(spark, smoke_dir).first()
    runs = models.model_runs(spark, smoke_dir).toPandas()
    assert len(runs) == 3 and runs["is_best"].sum() == 1 and runs["val_mae"].min() == best["val_mae"]
    assert runs.loc[runs["is_best"], "setting"].tolist() == [best["setting"]]
    splits = models.feature_importance(spark, smoke_dir).toPandas()
    assert sorted(splits["rank"]) == list(range(1, 13)) and splits.sort_values("rank")["importance"].is_monotonic_decreasing
    scores = models.score_requests(spark, smoke_dir).toPandas().set_index("request_id")
    assert scores["predicted_pct"].between(0, 100).all() and scores.index.is_unique
    parts = models.shap_contributions(spark, smoke_dir).toPandas()
    total = parts.groupby("request_id")["contribution"].sum() + parts.groupby("request_id")["base_value"].first()
    assert set(total.index) == set(scores.index)
    assert (total.clip(0, 100) - scores["predicted_pct"]).abs().max() < 0.006  # scores have two decimals
    top = models.top_factors(spark, smoke_dir).toPandas()
    size = parts.assign(size=parts["contribution"].abs()).groupby("request_id")["size"]
    assert (top.groupby("request_id").size() == 8).all()
    first = top[top["position"] == 1].set_index("request_id")
    assert first["contribution"].abs().equals(size.max().loc[first.index].rename("contribution"))
    assert ((top["direction"] == "raises") == (top["contribution"] >= 0)).all()
