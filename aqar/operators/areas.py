"""Area profiles, overdue exposure, the map layer and approximate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqar.functions.numbers import safe_div

AREA_METRICS = ("total_units", "n_projects", "avg_completion", "delivery_rate", "overdue_units")


def area_summary(pr: DataFrame) -> DataFrame:
    """Per area: counts, completion, ready/off-plan/delivery rates (0..100), developers, duration."""
    def rate(flag):
        return F.avg(F.col(flag).cast("double")) * 100
    return pr.groupBy("area_name_en").agg(
        F.count(F.lit(1)).alias("n_projects"),
        F.coalesce(F.sum("no_of_units"), F.lit(0)).cast("long").alias("total_units"),
        F.avg("percent_completed").alias("avg_completion"),
        rate("is_ready").alias("ready_rate"),
        rate("is_offplan").alias("offplan_rate"),
        F.countDistinct("developer_name").alias("n_developers"),
        F.avg("planned_duration_days").alias("avg_duration_days"),
        rate("is_delivered").alias("delivery_rate"),
    )


def area_overdue_exposure(summary: DataFrame, watch: DataFrame) -> DataFrame:
    """Area profile plus units of overdue off-plan projects per area (0 when none)."""
    per = watch.groupBy("area_name_en").agg(F.sum("no_of_units").cast("long").alias("overdue_units"))
    return (summary.join(per, "area_name_en", "left")
            .withColumn("overdue_units", F.coalesce(F.col("overdue_units"), F.lit(0)).cast("long")))


def area_geo_layer(exposure: DataFrame, centroids: DataFrame, metric: str = "total_units") -> DataFrame:
    """Areas with a centroid, the chosen metric and a marker radius scaled by its maximum."""
    if metric not in AREA_METRICS:
        raise ValueError(f"metric must be one of {AREA_METRICS}")
    n_areas = exposure.select(F.count(F.lit(1))).scalar()
    mapped = (exposure.join(centroids.select("area_name_en", "lat", "lon"), "area_name_en")
              .withColumn("metric_value", F.col(metric).cast("double")))
    vmax = mapped.select(F.max("metric_value")).scalar()
    n_mapped = mapped.select(F.count(F.lit(1))).scalar()
    denom = F.when(vmax == 0, F.lit(1.0)).otherwise(vmax)
    return mapped.select("area_name_en", "lat", "lon", "metric_value",
                         (6 + 18 * safe_div(F.col("metric_value"), denom)).alias("radius"),
                         n_mapped.alias("n_mapped"), n_areas.alias("n_areas"))


def approx_area_profile(pr: DataFrame, accuracy: int = 10000, rsd: float = 0.02) -> DataFrame:
    """Per area: exact counts, approximate distinct developers and completion quartiles (bounded memory)."""
    q = F.percentile_approx("percent_completed", [0.25, 0.5, 0.75], accuracy)
    a = pr.groupBy("area_name_en").agg(
        F.count(F.lit(1)).alias("n_projects"),
        F.coalesce(F.sum("no_of_units"), F.lit(0)).cast("long").alias("total_units"),
        F.approx_count_distinct("developer_name", rsd).alias("approx_developers"),
        q.alias("_q"))
    return a.select("area_name_en", "n_projects", "total_units", "approx_developers",
                    F.col("_q")[0].alias("p25_pct"), F.col("_q")[1].alias("p50_pct"), F.col("_q")[2].alias("p75_pct"))
