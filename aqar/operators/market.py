"""Market time series over clean transactions.

The first step (``transaction_summary``) is a grouped aggregation over the
clean transactions with partial aggregation map-side. Everything after it
works on the summary, whose size is bounded by the calendar (quarters x 4
property types x 3 groups), so ordered windows over whole series are cheap
whatever the input volume. "Row" offsets count observed quarters, not
calendar quarters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqar.functions.numbers import safe_div
from aqar.operators.transactions import PROPERTY_TYPES

PERIOD_KEYS = ("year", "quarter_number", "period", "period_label")


def transaction_summary(tx: DataFrame) -> DataFrame:
    """Value, deal count and average ticket per quarter, property type and group."""
    value = F.sum(F.when(F.col("measure") == "Value", F.col("amount")))
    count = F.sum(F.when(F.col("measure") == "Number", F.col("amount")))
    return (tx.groupBy(*PERIOD_KEYS, "property_type", "transaction_group")
            .agg(value.alias("value_aed"), count.alias("count"))
            .withColumn("avg_value_per_txn", safe_div("value_aed", "count"))
            .select(F.col("year").cast("int"), F.col("quarter_number").cast("int"), "period",
                    "period_label", "property_type", "transaction_group", "value_aed", "count",
                    "avg_value_per_txn"))


def group_rows(summary: DataFrame, group: str = "Sales") -> DataFrame:
    return summary.filter(F.col("transaction_group") == group)


def _wide_by_type(df: DataFrame, value_col: str, types=PROPERTY_TYPES) -> DataFrame:
    """One row per period with one column per property type (fixed column set)."""
    return (df.groupBy("period", "period_label")
            .agg(*[F.max(F.when(F.col("property_type") == t, F.col(value_col))).alias(t) for t in types]))


def average_value_per_txn(summary: DataFrame, group: str = "Sales", types=PROPERTY_TYPES) -> DataFrame:
    """Average ticket per period, one column per property type; periods with no ticket dropped."""
    wide = _wide_by_type(group_rows(summary, group), "avg_value_per_txn", types)
    any_ticket = F.lit(False)
    for t in types:
        any_ticket = any_ticket | F.col(t).isNotNull()
    return wide.filter(any_ticket).select("period", "period_label", *types)


def rebase_index(df: DataFrame, value_col: str) -> DataFrame:
    """index_value = value / the type's first non-NULL value (period order) * 100."""
    w = (Window.partitionBy("property_type").orderBy("period")
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    base = F.first(F.col(value_col), ignorenulls=True).over(w)
    return df.withColumn("index_value", safe_div(F.col(value_col), base) * F.lit(100.0))


def price_index(summary: DataFrame, group: str = "Sales") -> DataFrame:
    """Average-ticket index per property type, 100 at the type's first quarter with a ticket."""
    return (rebase_index(group_rows(summary, group), "avg_value_per_txn")
            .select("period", "period_label", "property_type", "index_value"))


def price_index_smoothed(summary: DataFrame, n: int = 4, group: str = "Sales") -> DataFrame:
    """Price index after a trailing mean of the ticket over the last n observed quarters."""
    w = Window.partitionBy("property_type").orderBy("period").rowsBetween(1 - n, 0)
    smoothed = group_rows(summary, group).withColumn("smoothed", F.avg("avg_value_per_txn").over(w))
    return rebase_index(smoothed, "smoothed").select("period", "period_label", "property_type", "index_value")


def volume_trends(summary: DataFrame, group: str = "Sales", with_calendar: bool = False) -> DataFrame:
    """Total deal count and value per period across property types (NULL counted as 0)."""
    keys = ["period", "period_label"] + (["year", "quarter_number"] if with_calendar else [])
    return (group_rows(summary, group).groupBy(*keys)
            .agg(F.coalesce(F.sum("count"), F.lit(0.0)).alias("count"),
                 F.coalesce(F.sum("value_aed"), F.lit(0.0)).alias("value_aed"))
            .select("period", "period_label", "count", "value_aed",
                    *(["year", "quarter_number"] if with_calendar else [])))


def market_slice(summary: DataFrame, group: str = "Mortgages", types=("Units", "Villa")) -> DataFrame:
    """One group and chosen types: price index, per-period totals and the all-time Sales deal count."""
    rows = group_rows(summary, group).filter(F.col("property_type").isin(*types))
    indexed = rebase_index(rows, "avg_value_per_txn")
    per_period = Window.partitionBy("period")
    all_time = group_rows(summary, "Sales").select(F.coalesce(F.sum("count"), F.lit(0.0))).scalar()
    return indexed.select(
        "period", "period_label", "property_type", "index_value",
        F.coalesce(F.sum("count").over(per_period), F.lit(0.0)).alias("period_count"),
        F.coalesce(F.sum("value_aed").over(per_period), F.lit(0.0)).alias("period_value"),
        all_time.alias("all_time_sales_count"),
    )


def seasonal_profile(summary: DataFrame, group: str = "Sales") -> DataFrame:
    """Mean deal count per calendar quarter, its share of the overall mean, and seasonality strength."""
    per_q = (group_rows(summary, group).filter(F.col("count").isNotNull())
             .groupBy("quarter_number").agg(F.avg("count").alias("avg_count")))
    whole = Window.partitionBy(F.lit(0))
    overall = F.avg("avg_count").over(whole)
    return per_q.select(
        F.col("quarter_number").cast("int"), "avg_count",
        (safe_div(F.col("avg_count"), overall) * 100).alias("pct_of_avg"),
        safe_div(F.stddev_samp("avg_count").over(whole), overall).alias("seasonality_strength"),
    )


def coverage(tx: DataFrame) -> DataFrame:
    """Years present, years missing between the first and last, the range label and a note."""
    years = F.sort_array(F.collect_set(F.col("year").cast("int")))
    agg = tx.agg(years.alias("years"), F.min("year").cast("int").alias("lo"), F.max("year").cast("int").alias("hi"))
    missing = F.array_except(F.sequence(F.col("lo"), F.col("hi")), F.col("years"))
    return (agg.withColumn("missing", F.sort_array(missing))
            .select("years", "missing",
                    F.concat_ws("-", F.col("lo").cast("string"), F.col("hi").cast("string")).alias("year_range"),
                    F.when(F.size("missing") > 0,
                           F.concat(F.lit("No data for "),
                                    F.array_join(F.transform("missing", lambda y: y.cast("string")), ", "),
                                    F.lit("; those years are skipped in every series."))).alias("note")))


def market_momentum(summary: DataFrame, group: str = "Sales") -> DataFrame:
    """Latest quarter against the all-time high, the same quarter a year earlier, the prior row and the first row."""
    vt = volume_trends(summary, group, with_calendar=True)
    whole = Window.partitionBy(F.lit(0))
    ordered = Window.partitionBy(F.lit(0)).orderBy("period")
    tagged = vt.select(
        "*",
        F.row_number().over(ordered.orderBy(F.col("period").desc())).alias("_rn_desc"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.max("value_aed").over(whole).alias("_max"),
        F.lag("value_aed").over(ordered).alias("_prior_value"),
        F.lag("period_label").over(ordered).alias("_prior_label"),
        F.first("value_aed").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_first_value"),
        F.first("period_label").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_first_label"),
        F.first("period").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_first_period"),
    )
    latest = tagged.filter((F.col("_rn_desc") == 1) & (F.col("_n") >= 2)).alias("l")
    year_ago = vt.select(F.col("year").alias("y_year"), F.col("quarter_number").alias("y_q"),
                         F.col("value_aed").alias("y_value"), F.col("period_label").alias("y_label"))
    j = latest.join(year_ago, (F.col("y_year") == F.col("year") - 1) & (F.col("y_q") == F.col("quarter_number")),
                    "left")
    span = F.greatest(F.col("period") - F.col("_first_period"), F.lit(1e-9))
    cagr = (F.pow(safe_div(F.col("value_aed"), F.col("_first_value")), F.lit(1.0) / span) - 1) * 100
    return j.select(
        "period_label", "value_aed", "count",
        (F.col("value_aed") >= F.col("_max")).alias("all_time_high"),
        ((safe_div(F.col("value_aed"), F.col("y_value")) - 1) * 100).alias("yoy_pct"),
        F.col("y_label").alias("yoy_label"),
        ((safe_div(F.col("value_aed"), F.col("_prior_value")) - 1) * 100).alias("last_comp_pct"),
        F.col("_prior_label").alias("last_comp_label"),
        cagr.alias("cagr_pct"),
        F.col("_first_label").alias("first_label"),
        F.col("_first_value").alias("first_value"),
    )


def credit_series(summary: DataFrame) -> DataFrame:
    """Sales and mortgage value per period with their ratio; periods lacking either group dropped."""
    g = F.col("transaction_group")
    agg = (summary.groupBy("period", "period_label")
           .agg(F.count_if(g == "Sales").alias("_ns"), F.count_if(g == "Mortgages").alias("_nm"),
                F.coalesce(F.sum(F.when(g == "Sales", F.col("value_aed"))), F.lit(0.0)).alias("sales_value"),
                F.coalesce(F.sum(F.when(g == "Mortgages", F.col("value_aed"))), F.lit(0.0)).alias("mortgage_value")))
    return (agg.filter((F.col("_ns") > 0) & (F.col("_nm") > 0))
            .select("period", "period_label", "sales_value", "mortgage_value",
                    safe_div("mortgage_value", "sales_value").alias("mortgage_to_sales")))


def credit_profile(series: DataFrame, k: int = 4) -> DataFrame:
    """Mean ratio over the first and last k rows, and the latest ratio."""
    asc = Window.partitionBy(F.lit(0)).orderBy("period")
    desc = Window.partitionBy(F.lit(0)).orderBy(F.col("period").desc())
    t = series.select("*", F.row_number().over(asc).alias("_a"), F.row_number().over(desc).alias("_d"))
    return t.agg(
        F.avg(F.when(F.col("_a") <= k, F.col("mortgage_to_sales"))).alias("early_avg"),
        F.avg(F.when(F.col("_d") <= k, F.col("mortgage_to_sales"))).alias("recent_avg"),
        F.max_by("mortgage_to_sales", "period").alias("latest"),
        F.max_by("period_label", "period").alias("latest_label"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") > 0).drop("_n")


def ticket_trends(summary: DataFrame, group: str = "Sales", back: int = 4) -> DataFrame:
    """Latest ticket per type and its change against ``back`` observed quarters earlier."""
    rows = group_rows(summary, group).filter(F.col("avg_value_per_txn").isNotNull())
    w = Window.partitionBy("property_type").orderBy("period")
    t = rows.select("property_type", "period", "period_label", "avg_value_per_txn",
                    F.lag("avg_value_per_txn", back).over(w).alias("_back"),
                    F.row_number().over(w.orderBy(F.col("period").desc())).alias("_rd"),
                    F.count(F.lit(1)).over(Window.partitionBy("property_type")).alias("_n"))
    return (t.filter((F.col("_rd") == 1) & (F.col("_n") >= back + 1))
            .select("property_type", F.col("avg_value_per_txn").alias("latest"),
                    F.col("period_label").alias("latest_label"),
                    ((safe_div(F.col("avg_value_per_txn"), F.col("_back")) - 1) * 100).alias("chg_4q_pct")))


def sales_mix_long(summary: DataFrame, group: str = "Sales") -> DataFrame:
    rows = group_rows(summary, group)
    total = F.sum("value_aed").over(Window.partitionBy("period"))
    return rows.select("period", "period_label", "property_type",
                       (safe_div(F.col("value_aed"), total) * 100).alias("share"))


def sales_mix(summary: DataFrame, group: str = "Sales", types=PROPERTY_TYPES) -> DataFrame:
    """Each type's percentage of the period's value, one column per type."""
    return _wide_by_type(sales_mix_long(summary, group), "share", types).select(
        "period", "period_label", *types)


def sales_mix_shift(summary: DataFrame, k: int = 4, group: str = "Sales") -> DataFrame:
    """Mean share per type over the first and last k periods of the mix, and the shift."""
    long = sales_mix_long(summary, group)
    periods = long.select("period").distinct()
    ranked = periods.select("period",
                            F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("period")).alias("_a"),
                            F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("period").desc())).alias("_d"))
    j = long.filter(F.col("share").isNotNull()).join(ranked, "period")
    out = j.groupBy("property_type").agg(
        F.avg(F.when(F.col("_a") <= k, F.col("share"))).alias("early_share"),
        F.avg(F.when(F.col("_d") <= k, F.col("share"))).alias("recent_share"))
    return out.withColumn("shift", F.col("recent_share") - F.col("early_share"))


def headline_growth(summary: DataFrame, group: str = "Sales") -> DataFrame:
    """Latest count and value with changes against 1 and 4 observed quarters back."""
    vt = volume_trends(summary, group)
    w = Window.partitionBy(F.lit(0)).orderBy("period")
    t = vt.select("*",
                  F.lag("count", 1).over(w).alias("_c1"), F.lag("value_aed", 1).over(w).alias("_v1"),
                  F.lag("period_label", 1).over(w).alias("_l1"),
                  F.lag("count", 4).over(w).alias("_c4"), F.lag("value_aed", 4).over(w).alias("_v4"),
                  F.lag("period_label", 4).over(w).alias("_l4"),
                  F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("period").desc())).alias("_rd"))
    t = t.filter(F.col("_rd") == 1)

    def chg(latest, back):
        return (safe_div(F.col(latest), F.coalesce(F.col(back), F.col(latest))) - 1) * 100

    return t.select(
        F.col("period_label").alias("latest_label"), F.col("count").alias("latest_count"),
        F.col("value_aed").alias("latest_value"),
        F.coalesce("_l1", "period_label").alias("prev_label"),
        F.coalesce("_l4", "period_label").alias("year_ago_label"),
        chg("count", "_c1").alias("count_chg_1q_pct"), chg("value_aed", "_v1").alias("value_chg_1q_pct"),
        chg("count", "_c4").alias("count_chg_4q_pct"), chg("value_aed", "_v4").alias("value_chg_4q_pct"),
    )


def index_movers(index: DataFrame) -> DataFrame:
    """Latest index per type and its change in points since the previous quarter with an index."""
    rows = index.filter(F.col("index_value").isNotNull())
    w = Window.partitionBy("property_type").orderBy("period")
    t = rows.select("property_type", "period", "period_label", "index_value",
                    F.lag("index_value").over(w).alias("_prev"),
                    F.row_number().over(w.orderBy(F.col("period").desc())).alias("_rd"))
    latest = t.filter((F.col("_rd") == 1) & F.col("_prev").isNotNull()).select(
        "property_type", F.col("period_label").alias("latest_label"),
        F.col("index_value").alias("latest_index"),
        (F.col("index_value") - F.col("_prev")).alias("change_pts"))
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("change_pts").desc(),
                                                                     F.col("property_type")))
    return latest.withColumn("rank", rank.cast("int"))


def forecast_series(summary: DataFrame, group: str = "Sales") -> DataFrame:
    """Ticket series per type dated at quarter starts; quarters without a ticket are absent."""
    return (group_rows(summary, group).filter(F.col("avg_value_per_txn").isNotNull())
            .select("property_type",
                    F.make_date(F.col("year"), F.col("quarter_number") * 3 - 2, F.lit(1)).alias("ds"),
                    F.col("avg_value_per_txn").alias("y")))
