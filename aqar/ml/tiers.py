"""Area segments (k-means) and investment tiers.

Areas are clustered with MLlib ``KMeans`` on six standardised profile columns;
ten seeded starts run concurrently from driver threads and the lowest
within-cluster sum of squares wins. Every step of every start is a job over all
areas, so these lie in as few partitions as their number asks for. Tiers rank clusters by the mean of a
rank-based area score; ranks come from counts per value and a distributed
prefix sum rather than a single-task window.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqar.functions.ranking import average_rank

SEGMENT_FEATURES = ("n_projects", "total_units", "avg_completion", "ready_rate", "n_developers", "delivery_rate")
TASK_AREAS = 100_000  # clustered in one task
SCORE_WEIGHTS = (("delivery_rate", 0.40), ("avg_completion", 0.35), ("ready_rate", 0.15), ("log_units", 0.10))


def segment_areas(summary: DataFrame, k: int = 4, starts: int = 10, seed: int = 42) -> DataFrame:
    """area_summary columns plus ``cluster`` (0..k-1)."""
    data = summary.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("_f_" + c)
                                 for c in SEGMENT_FEATURES]).persist()
    distinct_points = data.select(*["_f_" + c for c in SEGMENT_FEATURES]).distinct().count()
    kk = max(1, min(k, distinct_points))
    prep = Pipeline(stages=[
        VectorAssembler(inputCols=["_f_" + c for c in SEGMENT_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True),
    ]).fit(data)
    z = prep.transform(data.coalesce(-(-data.count() // TASK_AREAS) or 1)).persist()

    def fit(i):
        km = KMeans(k=kk, seed=seed + i, featuresCol="_z", predictionCol="cluster", maxIter=300, tol=0.0)
        m = km.fit(z)
        return m.summary.trainingCost, i, m

    with ThreadPoolExecutor(max_workers=starts) as pool:
        fitted = list(pool.map(fit, range(starts)))
    best = min(fitted, key=lambda x: (x[0], x[1]))[2]
    out = best.transform(z).withColumn("cluster", F.col("cluster").cast("int"))
    cols = [c for c in summary.columns] + ["cluster"]
    result = out.select(*cols)
    data.unpersist()
    return result


def investment_tiers(segments: DataFrame) -> DataFrame:
    """Rank-based area score and tiers of clusters by their mean score."""
    df = segments.withColumn("log_units", F.log1p(F.col("total_units").cast("double")))
    n = df.select(F.count(F.lit(1))).scalar()
    for c, _ in SCORE_WEIGHTS:
        df = average_rank(df, c, "_r_" + c)
    score = sum((F.lit(w) * F.col("_r_" + c) / n for c, w in SCORE_WEIGHTS), F.lit(0.0))
    scored = df.withColumn("area_score", score)
    per_cluster = scored.groupBy("cluster").agg(F.avg("area_score").alias("_m"))
    tiers = per_cluster.select("cluster", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.col("_m").desc(), F.col("cluster"))).cast("int").alias("tier_rank"))
    return (scored.join(tiers, "cluster")
            .select("area_name_en", "cluster", "area_score", "tier_rank",
                    F.concat(F.lit("Tier "), F.col("tier_rank").cast("string")).alias("investment_tier")))
