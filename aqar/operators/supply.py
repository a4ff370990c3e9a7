"""Supply pipeline, delivery risk and the overdue watchlist over clean projects.

Each metric is one grouped aggregation (partial aggregation map-side) over the
project table, optionally followed by a window over the aggregated result,
whose size is the number of end years or bands, not the number of projects.
``as_of`` is always an explicit date so results do not move with the clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqar.functions.numbers import round_half_even, safe_div
from aqar.functions.ranking import rank_rows

LOW_BAND, MID_BAND, HIGH_BAND = "<30% built", "30-70% built", ">70% built"


def _date(d) -> F.Column:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def offplan_vs_ready(pr: DataFrame) -> DataFrame:
    """Always two rows: the off-plan and the ready inventory side by side."""
    def seg(flag):
        f = F.col(flag)
        return [F.count_if(f), F.coalesce(F.sum(F.when(f, F.col("no_of_units"))), F.lit(0)),
                F.avg(F.when(f, F.col("percent_completed"))), F.avg(F.when(f, F.col("no_of_units"))),
                F.avg(F.when(f, F.col("planned_duration_days")))]
    names = ["n", "u", "c", "upp", "d"]
    a = pr.agg(*[e.alias(f"o_{n}") for e, n in zip(seg("is_offplan"), names)],
               *[e.alias(f"r_{n}") for e, n in zip(seg("is_ready"), names)])

    def st(label, p):
        return F.struct(F.lit(label).alias("segment"), F.col(f"{p}_n").cast("long").alias("n_projects"),
                        F.col(f"{p}_u").cast("long").alias("total_units"),
                        round_half_even(F.col(f"{p}_c"), 2).alias("avg_completion"),
                        round_half_even(F.col(f"{p}_upp"), 1).alias("avg_units_per_project"),
                        round_half_even(F.col(f"{p}_d"), 1).alias("avg_duration_days"))
    return a.select(F.inline(F.array(st("Off-plan", "o"), st("Ready", "r"))))


def _dated_offplan(pr: DataFrame, first_year: int) -> DataFrame:
    return (pr.filter(F.col("is_offplan") & F.col("project_end_date").isNotNull())
            .withColumn("end_year", F.year("project_end_date").cast("int"))
            .filter(F.col("end_year") >= first_year))


def supply_by_end_year(pr: DataFrame, first_year: int = 2024) -> DataFrame:
    """Off-plan projects and units per planned end year from ``first_year``, with running units."""
    per_year = (_dated_offplan(pr, first_year).groupBy("end_year")
                .agg(F.count(F.lit(1)).alias("projects"), F.sum("no_of_units").cast("long").alias("units")))
    run = Window.partitionBy(F.lit(0)).orderBy("end_year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.withColumn("cumulative_units", F.sum("units").over(run).cast("long"))


def progress_band(pct) -> F.Column:
    p = F.col(pct) if isinstance(pct, str) else pct
    return F.when(p <= 30, LOW_BAND).when(p <= 70, MID_BAND).otherwise(HIGH_BAND)


def supply_by_progress_band(pr: DataFrame, first_year: int = 2024) -> DataFrame:
    """Off-plan units per planned end year and build-progress band (observed pairs only)."""
    return (_dated_offplan(pr, first_year).withColumn("progress_band", progress_band("percent_completed"))
            .groupBy("end_year", "progress_band").agg(F.sum("no_of_units").cast("long").alias("units")))


def near_term_supply_risk(bands: DataFrame, last_year: int = 2027) -> DataFrame:
    """Units due by ``last_year``, those in the lowest band, and their share."""
    near = bands.filter(F.col("end_year") <= last_year)
    a = near.agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("near_total_units"),
                 F.coalesce(F.sum(F.when(F.col("progress_band") == LOW_BAND, F.col("units"))), F.lit(0))
                 .cast("long").alias("near_risky_units"))
    return a.withColumn("risky_share_pct", safe_div("near_risky_units", "near_total_units") * 100)


def delivery_risk_exposure(pr: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Share of the off-plan unit pipeline in projects below ``threshold`` percent built."""
    off = pr.filter("is_offplan")
    risky = F.col("percent_completed") < threshold
    a = off.agg(F.coalesce(F.sum("no_of_units"), F.lit(0)).cast("long").alias("pipeline_units"),
                F.coalesce(F.sum(F.when(risky, F.col("no_of_units"))), F.lit(0)).cast("long").alias("at_risk_units"),
                F.count_if(risky).alias("at_risk_projects"))
    return a.select("pipeline_units", "at_risk_units", "at_risk_projects",
                    F.coalesce(safe_div("at_risk_units", "pipeline_units") * 100, F.lit(0.0)).alias("at_risk_share"),
                    F.lit(float(threshold)).alias("threshold"))


def at_risk_by_area(pr: DataFrame, threshold: float = 30.0, n: int = 10) -> DataFrame:
    """Top n areas by off-plan units in projects below the threshold."""
    risky = F.col("percent_completed") < threshold
    per_area = (pr.filter("is_offplan").groupBy("area_name_en")
                .agg(F.sum("no_of_units").cast("long").alias("pipeline_units"),
                     F.coalesce(F.sum(F.when(risky, F.col("no_of_units"))), F.lit(0)).cast("long")
                     .alias("at_risk_units"))
                .withColumn("at_risk_share", safe_div("at_risk_units", "pipeline_units") * 100))
    top = per_area.orderBy(F.col("at_risk_units").desc(), F.col("area_name_en")).limit(n)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("at_risk_units").desc(),
                                                                     F.col("area_name_en")))
    return top.select(rank.cast("int").alias("rank"), "area_name_en", "pipeline_units", "at_risk_units",
                      "at_risk_share")


def overdue_flags(pr: DataFrame, as_of, zombie_threshold: float = 30.0) -> DataFrame:
    """Off-plan projects whose planned end is strictly before ``as_of``, with months overdue and zombie flag."""
    od = pr.filter(F.col("is_offplan") & F.col("project_end_date").isNotNull()
                   & (F.col("project_end_date") < _date(as_of)))
    return od.select(
        "project_id", "master_project_en", "area_name_en", "developer_name", "project_status",
        "percent_completed", "no_of_units", "project_end_date",
        round_half_even(F.datediff(_date(as_of), F.col("project_end_date")) / F.lit(30.44), 1)
        .alias("months_overdue"),
        (F.col("percent_completed") < zombie_threshold).alias("is_zombie"),
    )


def overdue_watchlist(pr: DataFrame, as_of, zombie_threshold: float = 30.0) -> DataFrame:
    """Overdue off-plan projects ranked zombies first, then most units, then id."""
    od = overdue_flags(pr, as_of, zombie_threshold)
    ranked = rank_rows(od, [F.col("is_zombie").desc(), F.col("no_of_units").desc(), F.col("project_id")],
                       "position")
    return ranked.select("position", *[c for c in od.columns])


def watchlist_choices(watch: DataFrame, display: DataFrame) -> DataFrame:
    """Distinct developer display names and areas of the watchlist, numbered in code-point order for each filter."""
    shown = watch.select("area_name_en", "developer_name").distinct().join(display, "developer_name", "left")
    names = F.create_map(F.lit("area"), F.col("area_name_en"), F.lit("developer"), F.col("display_name"))
    choices = shown.select(F.explode(names).alias("filter", "value")).filter("value is not null").distinct()
    ranked = rank_rows(choices, ["filter", "value"], "position")
    before = ranked.groupBy("filter").agg((F.min("position") - 1).alias("_before"))
    return ranked.join(before, "filter").select("filter", (F.col("position") - F.col("_before")).alias("position"), "value")


def overdue_totals(watch: DataFrame, zombie_threshold: float = 30.0) -> DataFrame:
    """Counts and units of overdue and zombie projects (zeros when none)."""
    z = F.col("is_zombie")
    return watch.agg(
        F.count(F.lit(1)).alias("n_overdue"),
        F.coalesce(F.sum("no_of_units"), F.lit(0)).cast("long").alias("overdue_units"),
        F.count_if(z).alias("n_zombie"),
        F.coalesce(F.sum(F.when(z, F.col("no_of_units"))), F.lit(0)).cast("long").alias("zombie_units"),
        F.lit(float(zombie_threshold)).alias("threshold"))
