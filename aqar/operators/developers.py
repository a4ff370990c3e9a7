"""Developer and area concentration, developer scores and leaderboards.

Per-holder tables come from one grouped aggregation with map-side partial
aggregation, so a developer that owns a large share of the projects costs no
more than any other. Scalars over the aggregated table (totals, HHI, min/max)
are scalar subqueries that Spark evaluates once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqar.functions.numbers import round_half_even, safe_div
from aqar.functions.ranking import rank_rows


def concentration(pr: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Top-n holders by units with shares, top-n share, total, HHI and market structure."""
    per = pr.groupBy(F.col(key).alias("holder")).agg(F.sum("no_of_units").cast("long").alias("units"))
    total = per.select(F.coalesce(F.sum("units"), F.lit(0)).cast("long")).scalar()
    frac = safe_div(F.col("units").cast("double"), total.cast("double"))
    hhi = per.select(F.coalesce(F.sum(F.pow(frac, 2) * 10000), F.lit(0.0))).scalar()
    top = per.orderBy(F.col("units").desc(), F.col("holder")).limit(n)
    w = Window.partitionBy(F.lit(0))
    out = (top.withColumn("rank", F.row_number().over(w.orderBy(F.col("units").desc(), F.col("holder"))).cast("int"))
           .withColumn("share", F.coalesce(frac * 100, F.lit(0.0)))
           .withColumn("top_n_share", F.sum("share").over(w))
           .withColumn("total_units", total)
           .withColumn("hhi", hhi))
    return out.select("rank", "holder", "units", "share", "top_n_share", "total_units", "hhi",
                      F.when(F.col("hhi") < 1500, "competitive").otherwise("concentrated").alias("market_structure"))


def developer_profile(pr: DataFrame) -> DataFrame:
    pct = F.col("percent_completed")
    return pr.groupBy("developer_name").agg(
        F.count(F.lit(1)).alias("n_projects"),
        F.coalesce(F.sum("no_of_units"), F.lit(0)).cast("long").alias("total_units"),
        F.avg(pct).alias("avg_completion"),
        (F.avg(F.col("is_delivered").cast("double")) * 100).alias("delivered_rate"),
        (F.avg(F.col("is_ready").cast("double")) * 100).alias("ready_rate"),
        F.avg("planned_duration_days").alias("avg_duration_days"),
        F.countDistinct("area_name_en").alias("n_areas"),
    )


def developer_reputation(pr: DataFrame, min_projects: int = 1) -> DataFrame:
    """Track record per developer and a score from delivery, completion and log-scaled size."""
    prof = developer_profile(pr).filter(F.col("n_projects") >= min_projects)
    log_units = F.log1p(F.col("total_units").cast("double"))
    bounds = prof.select(F.struct(F.min(log_units).alias("lo"), F.max(log_units).alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    scale = (log_units - lo) / (hi - lo + F.lit(1e-9)) * 100
    scored = prof.withColumn(
        "reputation_score",
        round_half_even(0.60 * F.col("delivered_rate") + 0.25 * F.col("avg_completion") + 0.15 * scale, 2))
    ranked = rank_rows(scored, [F.col("reputation_score").desc(), F.col("developer_name")], "rank")
    return ranked.select("rank", "developer_name", "n_projects", "total_units", "avg_completion",
                         "delivered_rate", "ready_rate", "avg_duration_days", "n_areas", "reputation_score")


def developer_reliability(pr: DataFrame, as_of, min_projects: int = 10) -> DataFrame:
    """Reliability score per developer with at least ``min_projects`` projects; overdue work lowers it."""
    from aqar.operators.supply import _date
    overdue = (F.col("is_offplan") & F.col("project_end_date").isNotNull()
               & (F.col("project_end_date") < _date(as_of)))
    per = (pr.groupBy("developer_name").agg(
        F.count(F.lit(1)).alias("n_projects"),
        F.coalesce(F.sum("no_of_units"), F.lit(0)).cast("long").alias("total_units"),
        (F.avg(F.col("is_delivered").cast("double")) * 100).alias("delivered_rate"),
        F.avg("percent_completed").alias("avg_completion"),
        F.count_if(overdue).alias("overdue_projects"),
        F.coalesce(F.sum(F.when(overdue, F.col("no_of_units"))), F.lit(0)).cast("long").alias("overdue_units"))
        .filter(F.col("n_projects") >= min_projects)
        .withColumn("overdue_share", F.col("overdue_projects") / F.col("n_projects"))
        .withColumn("reliability_score", 0.4 * F.col("delivered_rate") + 0.3 * F.col("avg_completion")
                    + 0.3 * (100 - 100 * F.col("overdue_share"))))
    ranked = rank_rows(per, [F.col("reliability_score").desc(), F.col("developer_name")], "rank")
    return ranked.select(
        "rank", "developer_name", "n_projects", "total_units",
        round_half_even("delivered_rate", 1).alias("delivered_rate"),
        round_half_even("avg_completion", 1).alias("avg_completion"),
        "overdue_projects", "overdue_units",
        round_half_even("overdue_share", 1).alias("overdue_share"),
        round_half_even("reliability_score", 1).alias("reliability_score"))


def developer_leaderboards(reliability: DataFrame, reputation: DataFrame, display: DataFrame,
                           top: int = 8, bottom: int = 8, reputation_top: int = 5) -> DataFrame:
    """Top and bottom developers by reliability and the top by reputation, with display names."""
    rel_top = (reliability.orderBy("rank").limit(top)
               .select(F.lit("reliability_top").alias("board"), "developer_name",
                       F.col("reliability_score").alias("score"), F.col("rank").alias("_o")))
    rel_bot = (reliability.orderBy(F.col("rank").desc()).limit(bottom)
               .select(F.lit("reliability_bottom").alias("board"), "developer_name",
                       F.col("reliability_score").alias("score"), (-F.col("rank")).alias("_o")))
    rep_top = (reputation.orderBy("rank").limit(reputation_top)
               .select(F.lit("reputation_top").alias("board"), "developer_name",
                       F.col("reputation_score").alias("score"), F.col("rank").alias("_o")))
    boards = rel_top.unionByName(rel_bot).unionByName(rep_top)
    pos = F.row_number().over(Window.partitionBy("board").orderBy("_o")).cast("int")
    return (boards.join(display.select("developer_name", "display_name"), "developer_name", "left")
            .select("board", pos.alias("position"), "developer_name", "display_name", "score"))
