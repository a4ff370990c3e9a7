"""Model jobs: completion model, explanations, segments, anomalies and forecasts.

The completion model is trained once per input: a fingerprint of the feature
table identifies a saved bundle in the store's append-only run log, so every
scoring or explanation job in a session (or a later one on the same store)
reuses the stored model and lookups instead of refitting.
"""

from __future__ import annotations

import datetime as _dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqar.ml import anomaly as AN
from aqar.ml import delivery as DL
from aqar.ml import explain as EX
from aqar.ml import forecast as FC
from aqar.ml import tiers as TI
from aqar.operators import areas as A
from aqar.operators import features as FE
from aqar.operators import market as M
from aqar.plans.ingest import clean_projects, store
from aqar.plans.market import summary
from aqar.sinks.store import fingerprint

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("bundle_path", T.StringType()),
    T.StructField("input_fingerprint", T.StringType()), T.StructField("trained_at", T.TimestampType()),
    T.StructField("setting", T.IntegerType()), T.StructField("n_trees", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()), T.StructField("num_leaves", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()), T.StructField("val_mae", T.DoubleType()),
    T.StructField("val_r2", T.DoubleType()), T.StructField("val_rmse", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
])
_LOCK = threading.Lock()


def delivery_bundle(spark: SparkSession, data_dir: str, projects: DataFrame | None = None):
    """The trained completion model and its lookups for this input, training if none is stored.

    The input is ``projects``, or else the clean register of ``data_dir``.
    """
    with _LOCK:
        pr = clean_projects(spark, data_dir) if projects is None else projects
        feats = FE.build_features(pr).persist()
        _, fp = fingerprint(feats)
        st = store(spark)
        runs = st.read_appended("model_runs", RUNS_SCHEMA)
        hit = (runs.filter((F.col("input_fingerprint") == fp) & F.col("is_best"))
               .orderBy(F.col("trained_at").desc()).limit(1).collect())
        if hit:
            try:
                feats.unpersist()
                return DL.load_bundle(spark, hit[0]["bundle_path"])
            except ValueError:
                pass
        tm = DL.train(feats)
        lookups = {"developer_reference": FE.developer_reference(pr),
                   "type_categories": FE.type_categories(pr),
                   "cohort_medians": FE.cohort_medians(pr)}
        path = DL.save_bundle(spark, tm, st.root, lookups)
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        run_id = path.rsplit("=", 1)[-1]
        rows = [(run_id, path, fp, now, r["setting"], r["n_trees"], r["learning_rate"], r["num_leaves"],
                 r["max_depth"], r["val_mae"], r["val_r2"], r["val_rmse"], r["is_best"]) for r in tm.runs]
        st.append("model_runs", spark.createDataFrame(rows, RUNS_SCHEMA))
        feats.unpersist()
        return DL.load_bundle(spark, path)


def train_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning setting with its hold-out metrics (trains and stores the model if needed)."""
    tm, _ = delivery_bundle(spark, data_dir)
    m = tm.metrics()
    return spark.createDataFrame(
        [(tm.setting, tm.n_train, tm.n_val, m["val_mae"], m["val_r2"], m["val_rmse"])],
        "setting int, n_train bigint, n_val bigint, val_mae double, val_r2 double, val_rmse double")


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every setting tried in the training run with its parameters and metrics."""
    tm, _ = delivery_bundle(spark, data_dir)
    rows = [(r["setting"], r["n_trees"], r["learning_rate"], r["num_leaves"], r["max_depth"], r["val_mae"],
             r["val_r2"], r["val_rmse"], r["is_best"]) for r in tm.runs]
    return spark.createDataFrame(rows, "setting int, n_trees int, learning_rate double, num_leaves int, "
                                       "max_depth int, val_mae double, val_r2 double, val_rmse double, "
                                       "is_best boolean")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split counts per feature of the winning model, ranked."""
    tm, _ = delivery_bundle(spark, data_dir)
    imp = spark.createDataFrame(DL.feature_importance(tm), "feature string, importance double")
    from pyspark.sql import Window
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def _request_features(spark: SparkSession, data_dir: str, lookups: dict) -> DataFrame:
    from aqar.plans.analysis import validate_requests
    valid = validate_requests(spark, data_dir)
    return FE.featurize_requests(valid, lookups["developer_reference"], lookups["type_categories"]), valid


def _predictions(tm, lookups: dict, feats: DataFrame, valid: DataFrame) -> DataFrame:
    """Each request with its prediction in 0..100 (``_v``) and the median of its cohort."""
    pred = tm.predict(feats).select("request_id", "prediction")
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0))
    base = (pred.join(valid.select("request_id", "developer_name", "start_year"), "request_id")
            .withColumn("_v", clipped))
    return FE.peer_pct(base, lookups["cohort_medians"])


def score_features(tm, lookups: dict, feats: DataFrame, valid: DataFrame) -> DataFrame:
    """Predictions, risk bands, cohort context and track record for featurised requests."""
    with_peer = _predictions(tm, lookups, feats, valid)
    ref = lookups["developer_reference"].filter(F.col("kind") == "developer").select(
        "developer_name", "dev_n_projects", "dev_delivered_rate", "dev_avg_completion")
    j = with_peer.join(ref, "developer_name", "left")
    return j.select("request_id",
                    (F.round(F.col("_v") * 100) / 100).alias("predicted_pct"),
                    FE.risk_band(F.col("_v")).alias("risk_band"),
                    "peer_pct",
                    FE.cohort_band(F.col("_v"), F.col("peer_pct")).alias("cohort_band"),
                    "dev_n_projects", "dev_delivered_rate", "dev_avg_completion")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted completion for every valid request with risk bands and track record."""
    tm, lookups = delivery_bundle(spark, data_dir)
    feats, valid = _request_features(spark, data_dir, lookups)
    return score_features(tm, lookups, feats, valid)


def delivery_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request judged against its cohort, with the hold-out metrics of the model that scored it."""
    tm, lookups = delivery_bundle(spark, data_dir)
    m = tm.metrics()
    return _predictions(tm, lookups, *_request_features(spark, data_dir, lookups)).select(
        "request_id", "start_year", (F.round(F.col("_v") * 100) / 100).alias("predicted_pct"), "peer_pct",
        FE.delivery_verdict(F.col("_v"), F.col("peer_pct")).alias("verdict"),
        *[F.lit(m[k]).cast("double").alias(k) for k in ("val_mae", "val_r2", "val_rmse")])


def shap_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-request, per-feature exact TreeSHAP contributions and the base value."""
    tm, lookups = delivery_bundle(spark, data_dir)
    feats, _ = _request_features(spark, data_dir, lookups)
    trees, base = EX.tree_paths(tm.nodes)
    return EX.explain(feats, trees, base, list(FE.FEATURES))


def top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features moving each request's prediction most."""
    return EX.top_factors(shap_contributions(spark, data_dir), n=8)


def segment_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area profiles clustered into four segments."""
    return TI.segment_areas(A.area_summary(clean_projects(spark, data_dir)), k=4, starts=10, seed=42)


def investment_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area scores and cluster tiers."""
    return TI.investment_tiers(segment_areas(spark, data_dir))


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest flags over Sales quarter x type observations (5% contamination)."""
    rows = M.group_rows(summary(spark, data_dir), "Sales")
    feats = ["value_aed", "count", "avg_value_per_txn"]
    keyed = rows.withColumn("_key", F.concat_ws("|", "period_label", "property_type"))
    imputed = AN.impute_median_finite(keyed.select("_key", *feats), feats).select(
        "_key", *[F.col(c).alias("_x_" + c) for c in feats])
    scored = AN.isolation_forest(imputed, "_key", ["_x_" + c for c in feats], 0.05)
    return (keyed.join(scored.select("_key", "anomaly_score", "is_anomaly"), "_key")
            .select("year", "quarter_number", "period_label", "property_type", "value_aed", "count",
                    "avg_value_per_txn", "anomaly_score", "is_anomaly"))


def project_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest flags over projects (3% contamination)."""
    pr = clean_projects(spark, data_dir)
    feats = ["percent_completed", "no_of_units", "total_assets", "planned_duration_days"]
    imputed = AN.impute_median_finite(pr.select("project_id", *feats), feats).select(
        "project_id", *[F.col(c).alias("_x_" + c) for c in feats])
    scored = AN.isolation_forest(imputed, "project_id", ["_x_" + c for c in feats], 0.03)
    return (pr.join(scored.select("project_id", "anomaly_score", "is_anomaly"), "project_id")
            .select("project_id", "master_project_en", "area_name_en", "developer_name", "project_status",
                    "percent_completed", "no_of_units", "planned_duration_days", "anomaly_score", "is_anomaly"))


def forecast_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-quarter trend forecast of the Sales ticket per property type."""
    return FC.forecast_all(M.forecast_series(summary(spark, data_dir)), periods=4, seed=42)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the ticket forecasts of past quarters missed, and how often their interval held."""
    return FC.backtest(M.forecast_series(summary(spark, data_dir)), periods=4, seed=42)


def expected_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project's completion against a model that never saw it."""
    return DL.expected_completion(clean_projects(spark, data_dir))
