"""Two-sample tests: Welch t, Mann-Whitney U and Cohen's d.

Moments come from one conditional aggregation. Mann-Whitney ranks are built
from counts per distinct value and a range-partitioned prefix sum, so no task
holds a whole sample. p-values use the regularised incomplete beta and the
complementary error function of the bundled commons-math3 library through
``reflect`` (JVM-side); only the exact small-sample Mann-Whitney p-value, a
recurrence over at most 8 x n values, runs in a vectorised pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from aqar.functions.numbers import safe_div
from aqar.functions.ranking import number_rows

EXACT_MAX = 8


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def _finite_or(x: Column, default: float) -> Column:
    """The value when finite, else ``default``: the library takes primitive doubles and rejects NULL."""
    x = x.cast("double")
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(default)).otherwise(x)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL when an argument is NULL or not finite."""
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & ~F.isnan(x) & ~F.isnan(a) & ~F.isnan(b)
    return F.when(ok, _reflect_double("org.apache.commons.math3.special.Beta", "regularizedBeta",
                                      _finite_or(x, 0.5), _finite_or(a, 1.0), _finite_or(b, 1.0)))


def erfc(x: Column) -> Column:
    """Complementary error function; NULL for NULL input."""
    return F.when(x.isNotNull() & ~F.isnan(x),
                  _reflect_double("org.apache.commons.math3.special.Erf", "erfc", _finite_or(x, 0.0)))


def _u_counts(n1: int, n2: int) -> list[int]:
    """Number of orderings giving each U value 0..n1*n2 when there are no ties.

    Recurrence on the largest value: if it belongs to sample 1 it beats all n2
    values of sample 2 (U grows by n2), otherwise it adds nothing.
    """
    table = {(0, j): [1] for j in range(n2 + 1)}
    for i in range(1, n1 + 1):
        table[(i, 0)] = [1]
        for j in range(1, n2 + 1):
            out = [0] * (i * j + 1)
            for u, c in enumerate(table[(i - 1, j)]):
                out[u + j] += c
            for u, c in enumerate(table[(i, j - 1)]):
                out[u] += c
            table[(i, j)] = out
    return table[(n1, n2)]


@pandas_udf(T.DoubleType())
def mann_whitney_exact_p(u: pd.Series, n1: pd.Series, n2: pd.Series, exact: pd.Series) -> pd.Series:
    """Two-sided exact p-value 2 * P(U >= max(U, n1*n2 - U)), capped at 1; NULL where not exact."""
    out = []
    for uu, a, b, ok in zip(u, n1, n2, exact):
        if not ok or pd.isna(uu) or pd.isna(a) or pd.isna(b) or a == 0 or b == 0:
            out.append(None)
            continue
        a, b = int(a), int(b)
        counts = _u_counts(min(a, b), max(a, b))
        total = float(sum(counts))
        big = max(uu, a * b - uu)
        tail = sum(c for k, c in enumerate(counts) if k >= big - 1e-9)
        out.append(min(1.0, 2.0 * tail / total))
    return pd.Series(out, dtype="float64")


def compare_samples(samples: DataFrame, comparison: str) -> DataFrame:
    """One-row test record for a frame of (``sample`` in {'a','b'}, ``x`` double), NULL x dropped."""
    s = samples.filter(F.col("x").isNotNull() & ~F.isnan("x"))
    isa, isb = F.col("sample") == "a", F.col("sample") == "b"
    mom = s.agg(
        F.count_if(isa).alias("n_a"), F.count_if(isb).alias("n_b"),
        F.avg(F.when(isa, F.col("x"))).alias("mean_a"), F.avg(F.when(isb, F.col("x"))).alias("mean_b"),
        F.var_samp(F.when(isa, F.col("x"))).alias("var_a"), F.var_samp(F.when(isb, F.col("x"))).alias("var_b"))
    # Mann-Whitney: counts per distinct value, running count of smaller values, average ranks.
    per_value = s.groupBy("x").agg(F.count_if(isa).alias("ca"), F.count(F.lit(1)).alias("c"))
    ranked = number_rows(per_value, ["x"], totals={"_upto": "c"})
    ties = F.col("c").cast("double")
    rank_stats = ranked.agg(
        F.sum(F.col("ca") * (F.col("_upto") - (F.col("c") - 1) / 2.0)).alias("rank_sum_a"),
        F.sum(ties * ties * ties - ties).alias("tie_term"),
        F.max("c").alias("max_tie"))
    rs = rank_stats.select(F.struct("rank_sum_a", "tie_term", "max_tie")).scalar()
    r = mom.select("*", rs.getField("rank_sum_a").alias("rank_sum_a"), rs.getField("tie_term").alias("tie_term"),
                   rs.getField("max_tie").alias("max_tie"))
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    se2 = safe_div(F.col("var_a"), na) + safe_div(F.col("var_b"), nb)
    t = safe_div(F.col("mean_a") - F.col("mean_b"), F.sqrt(se2))
    dof = safe_div(se2 * se2, safe_div(F.pow(safe_div(F.col("var_a"), na), 2), na - 1)
                   + safe_div(F.pow(safe_div(F.col("var_b"), nb), 2), nb - 1))
    t_ok = t.isNotNull() & ~F.isnan(t) & dof.isNotNull() & ~F.isnan(dof)
    t_p = F.when(t_ok, regularized_beta(dof / (dof + t * t), dof / 2, F.lit(0.5)))
    u = F.col("rank_sum_a") - na * (na + 1) / 2
    n = na + nb
    mu = na * nb / 2
    sigma = F.sqrt(na * nb / 12 * ((n + 1) - safe_div(F.col("tie_term"), n * (n - 1))))
    u_big = F.greatest(u, na * nb - u)
    z = safe_div(u_big - mu - 0.5, sigma)
    normal_p = F.least(F.lit(1.0), erfc(z / F.sqrt(F.lit(2.0))))
    exact = ((F.col("n_a") <= EXACT_MAX) | (F.col("n_b") <= EXACT_MAX)) & (F.col("max_tie") <= 1)
    mw_p = F.when((F.col("n_a") > 0) & (F.col("n_b") > 0),
                  F.when(exact, mann_whitney_exact_p(u, F.col("n_a"), F.col("n_b"), F.coalesce(exact, F.lit(False))))
                  .otherwise(normal_p))
    pooled = F.sqrt(safe_div((na - 1) * F.col("var_a") + (nb - 1) * F.col("var_b"), n - 2))
    d = F.when((F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (pooled != 0),
               safe_div(F.col("mean_a") - F.col("mean_b"), pooled))
    out = r.select(F.lit(comparison).alias("comparison"), F.col("n_a").cast("long"), F.col("n_b").cast("long"),
                   "mean_a", "mean_b", F.when(t_ok, t).alias("t_stat"), t_p.alias("t_pvalue"),
                   F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), u).alias("mannwhitney_u"),
                   mw_p.alias("mw_pvalue"), d.alias("cohens_d"))
    return out.withColumn("significant_5pct",
                          F.when(F.col("t_pvalue").isNull(), F.lit(False))
                          .otherwise(F.least("t_pvalue", "mw_pvalue") < 0.05))


def compare_property_type_prices(summary: DataFrame, type_a: str = "Villa", type_b: str = "Units",
                                 group: str = "Sales") -> DataFrame:
    rows = summary.filter((F.col("transaction_group") == group) & F.col("property_type").isin(type_a, type_b))
    samples = rows.select(F.when(F.col("property_type") == type_a, "a").otherwise("b").alias("sample"),
                          F.col("avg_value_per_txn").alias("x"))
    return compare_samples(samples, f"{type_a} vs {type_b}")


def compare_offplan_vs_ready(pr: DataFrame) -> DataFrame:
    samples = (pr.filter(F.col("is_offplan") | F.col("is_ready"))
               .select(F.when(F.col("is_offplan"), "a").otherwise("b").alias("sample"),
                       F.col("percent_completed").alias("x")))
    return compare_samples(samples, "Off-plan vs Ready")
