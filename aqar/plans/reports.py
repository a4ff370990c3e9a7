"""Dashboard headline, weekly report content, nightly refresh and workbook scan jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqar.operators import developers as D
from aqar.operators import market as M
from aqar.operators import supply as S
from aqar.plans import ingest
from aqar.plans.market import summary
from aqar.plans.projects import AS_OF
from aqar.session import stored

def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row dashboard headline: momentum, pipeline, risk, stalled projects, peak supply year, coverage."""
    pr = ingest.clean_projects(spark, data_dir)
    tx = ingest.clean_transactions(spark, data_dir)
    mom = M.market_momentum(M.transaction_summary(tx))
    risk = S.delivery_risk_exposure(pr, 30.0)
    totals = S.overdue_totals(S.overdue_flags(pr, AS_OF, 30.0), 30.0)
    supply = S.supply_by_end_year(pr, 2024)
    peak = supply.select(F.max_by(F.struct("end_year", "units"),
                                  F.struct(F.col("units"), -F.col("end_year"))).alias("p"))
    cov = M.coverage(tx)
    base = pr.agg(
        F.coalesce(F.sum(F.when(F.col("is_offplan"), F.col("no_of_units"))), F.lit(0)).cast("long").alias("offplan_units"),
        F.coalesce(F.sum("no_of_units"), F.lit(0)).cast("long").alias("_all_units"),
        (F.avg(F.col("is_delivered").cast("double")) * 100).alias("delivery_rate"))
    return base.select(
        mom.select("period_label").scalar().alias("period_label"),
        mom.select("value_aed").scalar().alias("value_aed"),
        mom.select("all_time_high").scalar().alias("all_time_high"),
        mom.select("cagr_pct").scalar().alias("cagr_pct"),
        mom.select("first_label").scalar().alias("first_label"),
        "offplan_units",
        (F.try_divide(F.col("offplan_units").cast("double"), F.col("_all_units").cast("double")) * 100)
        .alias("offplan_share"),
        "delivery_rate",
        risk.select("at_risk_units").scalar().alias("at_risk_units"),
        risk.select("at_risk_share").scalar().alias("at_risk_share"),
        totals.select("n_zombie").scalar().alias("n_zombie"),
        totals.select("zombie_units").scalar().alias("zombie_units"),
        peak.select(F.col("p.end_year")).scalar().cast("int").alias("peak_year"),
        peak.select(F.col("p.units")).scalar().cast("long").alias("peak_units"),
        cov.select("year_range").scalar().alias("year_range"))


def aed_text(x) -> F.Column:
    """Money as ``AED x.xxB`` from 1e9, ``AED x.xM`` from 1e6, else a grouped integer."""
    c = F.col(x) if isinstance(x, str) else x
    return (F.when(F.abs(c) >= 1e9, F.format_string("AED %.2fB", c / 1e9))
            .when(F.abs(c) >= 1e6, F.format_string("AED %.1fM", c / 1e6))
            .otherwise(F.concat(F.lit("AED "), F.format_number(c, 0))))


def weekly_report(spark: SparkSession, data_dir: str, forecast_type: str = "Units") -> DataFrame:
    """Weekly report content as one long table (section, rank, label, metric, value, text)."""
    from aqar.plans import models
    sm = summary(spark, data_dir)
    pr = ingest.clean_projects(spark, data_dir)
    hg = M.headline_growth(sm)
    def row(rank, label, metric, text):
        return F.struct(F.lit("growth").alias("section"), F.lit(rank).alias("rank"), F.col(label).alias("label"),
                        F.lit(metric).alias("metric"), F.col(metric).cast("double").alias("value"),
                        text.alias("text"))

    def pct(c):
        return F.format_string("%+.1f%%", c)

    growth = hg.select(F.inline(F.array(
        row(1, "latest_label", "latest_value", aed_text("latest_value")),
        row(2, "latest_label", "latest_count", F.format_number("latest_count", 0)),
        row(3, "prev_label", "value_chg_1q_pct", pct("value_chg_1q_pct")),
        row(4, "year_ago_label", "value_chg_4q_pct", pct("value_chg_4q_pct")),
        row(5, "prev_label", "count_chg_1q_pct", pct("count_chg_1q_pct")),
        row(6, "year_ago_label", "count_chg_4q_pct", pct("count_chg_4q_pct")))))
    movers = M.index_movers(M.price_index(sm)).select(
        F.lit("index_movers").alias("section"), "rank", F.col("property_type").alias("label"),
        F.lit("change_pts").alias("metric"), F.col("change_pts").alias("value"),
        F.format_string("%s %.1f (%+.1f pts)", "latest_label", "latest_index", "change_pts").alias("text"))
    split = S.offplan_vs_ready(pr).select(
        F.lit("inventory").alias("section"),
        F.when(F.col("segment") == "Off-plan", 1).otherwise(2).alias("rank"),
        F.col("segment").alias("label"), F.lit("total_units").alias("metric"),
        F.col("total_units").cast("double").alias("value"),
        F.format_string("%d projects, %s units, %.2f%% complete", "n_projects",
                        F.format_number("total_units", 0), "avg_completion").alias("text"))
    devs = D.developer_reputation(pr, 3).filter(F.col("rank") <= 5).select(
        F.lit("top_developers").alias("section"), "rank",
        F.substring("developer_name", 1, 40).alias("label"), F.lit("reputation_score").alias("metric"),
        F.col("reputation_score").alias("value"),
        F.format_string("%d projects, %.1f%% delivered", "n_projects", "delivered_rate").alias("text"))
    parts = [growth, movers, split, devs]
    try:  # the forecast is worked out here, so that its failure leaves the rest of the report
        fc = stored(models.forecast_all(spark, data_dir).filter(
            (F.col("property_type") == forecast_type) & F.col("is_forecast")).orderBy("ds").limit(1), "report-forecast")
        parts.append(fc.select(F.lit("forecast").alias("section"), F.lit(1).alias("rank"),
                               F.date_format("ds", "yyyy-MM-dd").alias("label"), F.lit("yhat").alias("metric"),
                               F.col("yhat").alias("value"),
                               F.format_string("%s next quarter: %s (80%%: %s to %s)", F.lit(forecast_type),
                                               F.format_number("yhat", 0), F.format_number("yhat_lower", 0),
                                               F.format_number("yhat_upper", 0)).alias("text")))
    except Exception as e:
        logging.getLogger(__name__).warning("the report has no forecast: %s", e)
    an = models.transaction_anomalies(spark, data_dir).persist()
    n_flag = an.filter("is_anomaly").select(F.count(F.lit(1)).cast("double")).scalar()
    parts.append(spark.range(1).select(F.lit("anomalies").alias("section"), F.lit(0).alias("rank"),
                                       F.lit("flagged").alias("label"), F.lit("n_anomalies").alias("metric"),
                                       n_flag.alias("value"), F.lit(None).cast("string").alias("text")))
    worst = an.filter("is_anomaly").orderBy("anomaly_score", "period_label", "property_type").limit(5)
    parts.append(worst.select(
        F.lit("anomalies").alias("section"),
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("anomaly_score", "period_label", "property_type"))
        .cast("int").alias("rank"),
        F.concat_ws(" ", "period_label", "property_type").alias("label"), F.lit("anomaly_score").alias("metric"),
        F.col("anomaly_score").alias("value"), aed_text("value_aed").alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select(*out.columns))
    return out.select(F.col("section"), F.col("rank").cast("int"), "label", "metric",
                      F.col("value").cast("double"), "text")


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh, then (re)train the completion model and publish one versioned snapshot manifest."""
    from aqar.plans import models, refresh
    counts = refresh.etl_refresh(spark, data_dir).collect()
    st = ingest.store(spark)
    tm, _ = models.delivery_bundle(spark, data_dir, st.read("clean_projects"))
    rows = []
    for name in ("clean_transactions", "clean_projects", "report_transactions", "report_projects", "quarantine"):
        c = st.current(name)
        rows.append((name, c["version"], c["path"], int(c["rows"])))
    rows.append(("delivery_model", tm.path.rsplit("=", 1)[-1], tm.path, tm.n_train + tm.n_val))
    manifest = spark.createDataFrame(rows, "component string, version string, path string, rows bigint")
    st.publish("snapshot_manifest", manifest)
    loaded = {r["dataset"]: r["loaded"] for r in counts}
    return st.read("snapshot_manifest").withColumn(
        "refreshed_rows", F.when(F.col("component") == "clean_transactions", F.lit(loaded.get("transactions")))
        .when(F.col("component") == "clean_projects", F.lit(loaded.get("projects"))))
