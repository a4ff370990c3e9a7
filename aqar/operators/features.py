"""Model features, scoring lookups and request validation.

Developer signals come from one grouped aggregate joined back to the projects
(the aggregate has one row per developer; AQE broadcasts it when small and
splits a skewed developer's partition otherwise). Medians are exact
``median`` aggregates, whose buffers hold one entry per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqar.functions.numbers import is_whole, safe_div
from aqar.functions.ranking import number_rows
from aqar.session import stored

FEATURES = ("no_of_units", "no_of_buildings", "no_of_villas", "no_of_lands", "total_assets",
            "planned_duration_days", "start_year", "dev_n_projects", "dev_total_units",
            "dev_delivered_rate_loo", "dev_avg_completion_loo", "project_type_code")
TARGET = "target"
COUNTS = ("no_of_units", "no_of_buildings", "no_of_villas", "no_of_lands")

# Request defaults for omitted keys.
REQUEST_DEFAULTS = {"no_of_units": 0, "no_of_buildings": 0, "no_of_villas": 0, "no_of_lands": 0,
                    "planned_duration_days": 900.0, "start_year": 2025}


def developer_aggregates(pr: DataFrame) -> DataFrame:
    return pr.groupBy("developer_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("is_delivered").cast("double")).alias("_sd"),
        F.sum("percent_completed").alias("_sp"),
        F.coalesce(F.sum("no_of_units"), F.lit(0)).cast("double").alias("_su"))


def type_categories(pr: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL project types and their 0-based codes."""
    types = pr.filter(F.col("project_type").isNotNull()).select("project_type").distinct()
    return types.withColumn("project_type_code",
                            (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("project_type")) - 1)
                            .cast("double"))


def type_code(categories: DataFrame) -> Column:
    """Code of ``project_type``, -1 if it has none. The few types come as one map, so no row moves for them."""
    codes = categories.select(F.map_from_entries(F.collect_list(F.struct("project_type", "project_type_code")))).scalar()
    return F.coalesce(F.try_element_at(codes, F.col("project_type")), F.lit(-1.0))


def build_features(pr: DataFrame) -> DataFrame:
    """The twelve features and the completion target per project, NULLs filled with exact medians."""
    agg = developer_aggregates(pr)
    glob = pr.select(F.struct(F.avg(F.col("is_delivered").cast("double")).alias("gd"),
                              F.avg("percent_completed").alias("gp"))).scalar()
    g_del, g_pct = glob.getField("gd"), glob.getField("gp")
    j = pr.join(agg, "developer_name")
    one = F.col("_n") <= 1
    loo_del = F.when(one, g_del * 100).otherwise(
        (F.col("_sd") - F.col("is_delivered").cast("double")) / (F.col("_n") - 1) * 100)
    loo_pct = F.when(one, g_pct).otherwise((F.col("_sp") - F.col("percent_completed")) / (F.col("_n") - 1))
    raw = j.select(
        "project_id",
        *[F.col(c).cast("double").alias(c) for c in COUNTS],
        sum((F.col(c).cast("double") for c in COUNTS), F.lit(0.0)).alias("total_assets"),
        F.col("planned_duration_days").cast("double").alias("planned_duration_days"),
        F.col("start_year").cast("double").alias("start_year"),
        F.col("_n").cast("double").alias("dev_n_projects"),
        F.col("_su").alias("dev_total_units"),
        loo_del.alias("dev_delivered_rate_loo"),
        loo_pct.alias("dev_avg_completion_loo"),
        type_code(type_categories(pr)).alias("project_type_code"),
        F.col("percent_completed").alias(TARGET))
    return median_impute(raw, ["planned_duration_days", "start_year"])  # the others are never NULL


def median_impute(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULL (and NaN) in each column by that column's exact median; an all-NULL column gets 0."""
    meds = df.select(F.struct(*[F.coalesce(F.median(F.col(c)), F.lit(0.0)).alias(c) for c in cols])).scalar()
    return df.withColumns({c: F.when(F.col(c).isNull() | F.isnan(c), meds.getField(c)).otherwise(F.col(c))
                           for c in cols})


def developer_reference(pr: DataFrame) -> DataFrame:
    """Plain per-developer track record plus one fallback row for unknown developers."""
    dev = pr.groupBy("developer_name").agg(
        (F.avg(F.col("is_delivered").cast("double")) * 100).alias("dev_delivered_rate"),
        F.avg("percent_completed").alias("dev_avg_completion"),
        F.count(F.lit(1)).cast("double").alias("dev_n_projects"),
        F.coalesce(F.sum("no_of_units"), F.lit(0)).cast("double").alias("dev_total_units"))
    rows = dev.select(F.lit("developer").alias("kind"), "developer_name", "dev_delivered_rate",
                      "dev_avg_completion", "dev_n_projects", "dev_total_units",
                      F.lit(None).cast("double").alias("planned_duration_days"))
    g = pr.agg((F.avg(F.col("is_delivered").cast("double")) * 100).alias("d"),
               F.avg("percent_completed").alias("p"),
               F.median(F.col("planned_duration_days").cast("double")).alias("dur"))
    m = dev.select(F.struct(F.median("dev_n_projects").alias("n"), F.median("dev_total_units").alias("u"))).scalar()
    fallback = g.select(F.lit("fallback").alias("kind"), F.lit(None).cast("string").alias("developer_name"),
                        F.col("d").alias("dev_delivered_rate"), F.col("p").alias("dev_avg_completion"),
                        m.getField("n").alias("dev_n_projects"),
                        m.getField("u").alias("dev_total_units"),
                        F.col("dur").alias("planned_duration_days"))
    return rows.unionByName(fallback)


def cohort_medians(pr: DataFrame) -> DataFrame:
    """Exact median completion per start-year cohort."""
    return (pr.filter(F.col("start_year").isNotNull()).groupBy("start_year")
            .agg(F.count(F.lit(1)).alias("n_projects"), F.median("percent_completed").alias("median_pct")))


def approx_cohort_medians(pr: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median completion per cohort with a bounded-memory sketch (an observed value)."""
    return (pr.filter(F.col("start_year").isNotNull()).groupBy("start_year")
            .agg(F.count(F.lit(1)).alias("n_projects"),
                 F.percentile_approx("percent_completed", 0.5, accuracy).alias("approx_median_pct")))


# ---- scoring requests ------------------------------------------------------------------

def _json_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))


def validate_requests(raw: DataFrame) -> DataFrame:
    """Parse request bodies, apply defaults and check every field; one row per request_id."""
    dedup = raw.groupBy("request_id").agg(F.min_by("body", "received_at").alias("body"))
    v = F.try_parse_json(F.col("body"))
    keys = F.json_object_keys(F.col("body"))
    staged = dedup.select("request_id", v.alias("_v"), keys.alias("_keys"))

    def present(k):
        return F.array_contains(F.col("_keys"), k)

    def num(k):
        return F.try_variant_get(F.col("_v"), f"$.{k}", "double")

    def typ(k):
        return _json_type(F.col("_v"), k)

    is_obj = F.col("_keys").isNotNull() & F.col("_v").isNotNull()
    dev_ok = present("developer_name") & (typ("developer_name") == "STRING")

    def is_num(k):
        t = typ(k)
        return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL") | (
            (t == "STRING") & F.try_variant_get(F.col("_v"), f"$.{k}", "string").rlike(
                r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"))

    checks = [("body", ~is_obj), ("developer_name", ~dev_ok)]
    values = {}
    for k in ("no_of_units", "no_of_buildings", "no_of_villas", "no_of_lands"):
        x = num(k)
        ok = ~present(k) | (is_num(k) & is_whole(x) & x.between(0, 2**31 - 1))
        checks.append((k, ~F.coalesce(ok, F.lit(False))))
        values[k] = F.when(present(k), x).otherwise(F.lit(0.0)).try_cast("int")
    dur = num("planned_duration_days")
    dur_null = present("planned_duration_days") & (typ("planned_duration_days") == "VOID")
    dur_ok = ~present("planned_duration_days") | dur_null | (is_num("planned_duration_days") & (dur >= 0))
    checks.append(("planned_duration_days", ~F.coalesce(dur_ok, F.lit(False))))
    values["planned_duration_days"] = F.when(~present("planned_duration_days"), F.lit(900.0)).when(
        dur_null, F.lit(None).cast("double")).otherwise(dur)
    sy = num("start_year")
    sy_ok = ~present("start_year") | (is_num("start_year") & is_whole(sy) & sy.between(1990, 2100))
    checks.append(("start_year", ~F.coalesce(sy_ok, F.lit(False))))
    values["start_year"] = F.when(present("start_year"), sy).otherwise(F.lit(2025.0)).try_cast("int")
    pt_t = typ("project_type")
    pt_ok = ~present("project_type") | pt_t.isin("STRING", "VOID")
    checks.append(("project_type", ~F.coalesce(pt_ok, F.lit(False))))
    reason = F.lit(None).cast("string")
    for name, bad in reversed(checks):
        reason = F.when(F.coalesce(bad, F.lit(True)), F.lit(f"invalid {name}")).otherwise(reason)
    staged = staged.withColumn("reason", reason)
    valid = F.col("reason").isNull()

    def keep(expr):
        return F.when(valid, expr)

    return staged.select(
        "request_id", valid.alias("valid"),
        keep(F.try_variant_get(F.col("_v"), "$.developer_name", "string")).alias("developer_name"),
        keep(F.try_variant_get(F.col("_v"), "$.project_type", "string")).alias("project_type"),
        *[keep(values[k]).alias(k) for k in ("no_of_units", "no_of_buildings", "no_of_villas", "no_of_lands")],
        keep(values["planned_duration_days"]).alias("planned_duration_days"),
        keep(values["start_year"]).alias("start_year"),
        "reason")


def featurize_requests(valid_requests: DataFrame, reference: DataFrame, categories: DataFrame) -> DataFrame:
    """The twelve features of each valid request; unknown developers take the fallback row."""
    req = valid_requests.filter("valid")
    dev = reference.filter(F.col("kind") == "developer").select(
        "developer_name", F.col("dev_n_projects").alias("_n"), F.col("dev_total_units").alias("_u"),
        F.col("dev_delivered_rate").alias("_d"), F.col("dev_avg_completion").alias("_p"))
    fb_row = (reference.filter(F.col("kind") == "fallback")
              .select(F.struct(*[F.max(c).alias(c) for c in ("dev_n_projects", "dev_total_units",
                                                              "dev_delivered_rate", "dev_avg_completion",
                                                              "planned_duration_days")])).scalar())
    fb_n, fb_u = fb_row.getField("dev_n_projects"), fb_row.getField("dev_total_units")
    fb_d, fb_p = fb_row.getField("dev_delivered_rate"), fb_row.getField("dev_avg_completion")
    fb_dur = fb_row.getField("planned_duration_days")
    j = req.join(dev, "developer_name", "left")
    counts = [F.col(c).cast("double").alias(c) for c in COUNTS]
    total = sum((F.col(c).cast("double") for c in COUNTS), F.lit(0.0))
    return j.select(
        "request_id", *counts, total.alias("total_assets"),
        F.coalesce(F.col("planned_duration_days"), fb_dur).alias("planned_duration_days"),
        F.col("start_year").cast("double").alias("start_year"),
        F.coalesce(F.col("_n"), fb_n).alias("dev_n_projects"),
        F.coalesce(F.col("_u"), fb_u).alias("dev_total_units"),
        F.coalesce(F.col("_d"), fb_d).alias("dev_delivered_rate_loo"),
        F.coalesce(F.col("_p"), fb_p).alias("dev_avg_completion_loo"),
        type_code(categories).alias("project_type_code"))


def features_from_others(pr: DataFrame, others: DataFrame) -> DataFrame:
    """The twelve features of projects, with everything that concerns other projects taken from ``others`` alone."""
    year = others.select(F.median(F.col("start_year").cast("double"))).scalar()
    asked = pr.select(F.col("project_id").alias("request_id"), F.lit(True).alias("valid"), "developer_name", "project_type", *COUNTS,
                      "planned_duration_days", F.coalesce(F.col("start_year").cast("double"), year).alias("start_year"))
    return (featurize_requests(asked, developer_reference(others), type_categories(others))
            .withColumnRenamed("request_id", "project_id").fillna(0.0, ["planned_duration_days", "start_year"]))


def feature_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Per feature: n_train, n_requests, train_mean, request_mean and psi, the population stability index of requests.

    Values are rounded to 6 decimals. The training values' deciles, each an observed value, bound the bins and belong to the
    bin below. Shares under 0.0001 count as that. Means and psi are NULL when a side has no rows.
    """
    def long(df: DataFrame, train: int) -> DataFrame:
        return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("value"))
                                             for c in FEATURES])).alias("f")).select("f.*", F.lit(train).alias("train"))

    both = long(training, 1).unionAll(long(requests, 0)).groupBy("feature", "value").agg(
        F.sum("train").alias("t"), F.sum(1 - F.col("train")).alias("r"))
    placed = number_rows(both, ["feature", "value"], totals={"upto": "t"})
    total = placed.groupBy("feature").agg(F.sum("t").alias("n"), (F.min(F.col("upto") - F.col("t"))).alias("before"))
    own = stored(placed.join(total, "feature").withColumn("upto", F.col("upto") - F.col("before")), "feature-values")
    cut = [F.min(F.when((F.col("upto") * 10 >= F.col("n") * k) & (F.col("n") > 0), F.col("value"))) for k in range(1, 10)]
    cuts = own.groupBy("feature").agg(F.array_distinct(F.array_compact(F.array(*cut))).alias("cuts"))
    place = F.size(F.filter("cuts", lambda c: c < F.col("value")))
    sums = own.join(cuts, "feature").groupBy("feature", "cuts", place.alias("bin")).agg(
        F.sum("t").alias("t"), F.sum("r").alias("r"), F.sum(F.col("value") * F.col("t")).alias("ts"), F.sum(F.col("value") * F.col("r")).alias("rs"))
    one = sums.groupBy("feature", "cuts").agg(
        F.sum("t").alias("n_train"), F.sum("r").alias("n_requests"), F.sum("ts").alias("ts"), F.sum("rs").alias("rs"),
        F.map_from_entries(F.collect_list(F.struct("bin", F.struct("t", "r")))).alias("bins"))  # ten at most

    def share(k: Column, side: str, n: str) -> Column:
        count = F.coalesce(F.try_element_at("bins", k).getField(side), F.lit(0))
        return F.greatest(F.try_divide(count, F.col(n)), F.lit(0.0001))

    def part(k: Column) -> Column:
        p, q = share(k, "t", "n_train"), share(k, "r", "n_requests")
        return (q - p) * F.log(q / p)

    psi = F.aggregate(F.transform(F.sequence(F.lit(0), F.size("cuts")), part), F.lit(0.0), lambda a, b: a + b)
    names = training.sparkSession.createDataFrame([(c,) for c in FEATURES], "feature string")
    zero = F.lit(0).cast("long")
    return names.join(one, "feature", "left").select(
        "feature", F.coalesce("n_train", zero).alias("n_train"), F.coalesce("n_requests", zero).alias("n_requests"),
        F.try_divide("ts", "n_train").alias("train_mean"), F.try_divide("rs", "n_requests").alias("request_mean"),
        F.when((F.col("n_train") > 0) & (F.col("n_requests") > 0), psi).alias("psi"))


def risk_band(pct: Column) -> Column:
    return (F.when(pct >= 80, "low").when(pct >= 55, "moderate").when(pct >= 30, "elevated").otherwise("high"))


def cohort_band(pct: Column, peer: Column) -> Column:
    ratio = safe_div(pct, peer)
    by_peer = (F.when(peer < 10, "early_stage").when(ratio >= 0.9, "low").when(ratio >= 0.65, "moderate")
               .when(ratio >= 0.35, "elevated").otherwise("high"))
    return F.when(peer.isNull(), risk_band(pct)).otherwise(by_peer)


def delivery_verdict(pct: Column, peer: Column) -> Column:
    """A predicted completion against the median of its start-year cohort, in plain terms."""
    return (F.when(peer.isNull(), "no_cohort").when(peer < 10, "too_new").when(pct >= 0.9 * peer, "on_pace")
            .otherwise("falling_behind"))


def peer_pct(scored: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Cohort median for each row's start_year: 0 after the last cohort, 100 before the first, NULL in a gap."""
    lo = cohorts.select(F.min("start_year")).scalar()
    hi = cohorts.select(F.max("start_year")).scalar()
    c = cohorts.select(F.col("start_year").alias("_sy"), F.col("median_pct").alias("_med"))
    j = scored.join(c, scored["start_year"] == c["_sy"], "left")
    peer = (F.when(F.col("start_year") > hi, F.lit(0.0)).when(F.col("start_year") < lo, F.lit(100.0))
            .otherwise(F.col("_med")))
    return j.withColumn("peer_pct", peer).drop("_sy", "_med")
