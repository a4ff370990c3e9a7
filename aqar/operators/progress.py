"""Building progress between the fetches of the projects API, and where it leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def percent_changes(history: DataFrame) -> DataFrame:
    """Add ``percent_change``: completion against the project's previous fetch, NULL for its first."""
    by_time = Window.partitionBy("project_id").orderBy("fetched_at", "fetch_id")
    return history.withColumn("percent_change", F.col("percent_completed") - F.lag("percent_completed").over(by_time))


def completion_outlook(history: DataFrame) -> DataFrame:
    """When each off-plan project finishes at the pace between its first and last fetch, and how late that is.

    Fetches with a completion of 0 don't count, as 0 may mean unknown. A project needs fetches on two days.
    """
    at, row = F.struct("fetched_at", "fetch_id"), F.struct(
        "fetched_at", "area_name_en", "developer_name", "no_of_units", "percent_completed", "project_end_date", "is_offplan")
    ends = history.filter("percent_completed > 0").groupBy("project_id").agg(
        F.min_by(row, at).alias("f"), F.max_by(row, at).alias("l"))
    days = F.datediff("l.fetched_at", "f.fetched_at")
    return (ends.filter(F.col("l.is_offplan") & (days >= 1))
            .withColumn("pace", (F.col("l.percent_completed") - F.col("f.percent_completed")) / days)
            .select("project_id", F.to_date("l.fetched_at").alias("last_fetch"), "l.area_name_en", "l.developer_name",
                    "l.no_of_units", "l.percent_completed", "l.project_end_date", "pace")
            .withColumn("days_to_finish", F.when(F.col("percent_completed") == 100, 0.0)
                        .when(F.col("pace") > 0, (100 - F.col("percent_completed")) / F.col("pace")))
            .withColumn("days_late", F.col("days_to_finish") - F.datediff("project_end_date", "last_fetch")))


def promised_vs_delivered(history: DataFrame) -> DataFrame:
    """Units promised for each month and those delivered in it, per area, within the months of the history.

    A project counts from its first fetch with building under way, whose area, units and planned end hold. It is delivered in
    the month of the first later fetch that says so. kept_units are the promised units delivered by then.
    """
    at, row = F.struct("fetched_at", "fetch_id"), F.struct("area_name_en", "no_of_units", "project_end_date")
    under_way = history.filter("percent_completed > 0 and percent_completed < 100").groupBy("project_id").agg(
        F.min(at).alias("since"), F.min_by(row, at).alias("p"))
    done = (history.filter("is_delivered").select("project_id", at.alias("at")).join(under_way, "project_id").filter("at > since")
            .groupBy("project_id").agg(F.min("at.fetched_at").alias("delivered")))
    range_ = history.select(F.struct(F.trunc(F.min("fetched_at"), "MM").alias("low"), F.trunc(F.max("fetched_at"), "MM").alias("high"))).scalar()
    each = under_way.join(done, "project_id", "left").select(
        "p.area_name_en", F.coalesce("p.no_of_units", F.lit(0)).cast("long").alias("units"),
        F.trunc("p.project_end_date", "MM").alias("promised"), F.trunc("delivered", "MM").alias("delivered"))
    none = F.lit(0).cast("long")
    promised = each.filter(F.col("promised").between(range_["low"], range_["high"])).select(
        F.col("promised").alias("month"), "area_name_en", F.lit(1).alias("promised_projects"), F.col("units").alias("promised_units"),
        F.when(F.col("delivered") <= F.col("promised"), F.col("units")).otherwise(none).alias("kept_units"),
        none.alias("delivered_projects"), none.alias("delivered_units"))
    delivered = each.filter("delivered is not null").select(
        F.col("delivered").alias("month"), "area_name_en", none.alias("promised_projects"), none.alias("promised_units"),
        none.alias("kept_units"), F.lit(1).alias("delivered_projects"), F.col("units").alias("delivered_units"))
    sums = ["promised_projects", "promised_units", "kept_units", "delivered_projects", "delivered_units"]
    return promised.unionByName(delivered).groupBy("month", "area_name_en").agg(*[F.sum(c).cast("long").alias(c) for c in sums])
