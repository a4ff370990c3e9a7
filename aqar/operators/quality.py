"""Validation reports: accepted and rejected counts with a sample of the first failures.

The sample needs each failing row's 0-based position in source order. Instead
of numbering every row with a global window (one task), the first ``sample``
rejected rows are found with a distributed top-k, and their positions are
counted in one more aggregation pass: position = number of rows whose source
key sorts before it, plus the row's rank among exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("accepted", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("acceptance_rate", T.DoubleType()),
    T.StructField("error_sample", T.ArrayType(T.StringType())),
])


def _key_less(order_cols: list[str], values: list) -> F.Column:
    """Lexicographic (c1, c2, ...) < (v1, v2, ...) over non-null keys."""
    cond = F.lit(False)
    eq = F.lit(True)
    for c, v in zip(order_cols, values):
        cond = cond | (eq & (F.col(c) < F.lit(v)))
        eq = eq & (F.col(c) == F.lit(v))
    return cond


def validation_report(validated: DataFrame, dataset: str, order_cols: list[str],
                      sample: int = 25) -> DataFrame:
    """One-row report for a validated frame carrying ``is_valid`` and ``reasons``."""
    spark = validated.sparkSession
    failing = (validated.filter(~F.col("is_valid"))
               .orderBy(*order_cols).limit(sample)
               .select(*order_cols, "reasons").collect())
    distinct_keys = []
    for r in failing:
        k = tuple(r[c] for c in order_cols)
        if k not in distinct_keys:
            distinct_keys.append(k)
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_valid")).alias("accepted")]
    for i, k in enumerate(distinct_keys):
        aggs.append(F.count_if(_key_less(order_cols, list(k))).alias(f"_before_{i}"))
    r = validated.agg(*aggs).first()
    total, accepted = int(r["total"]), int(r["accepted"])
    messages, seen = [], {}
    for row in failing:
        k = tuple(row[c] for c in order_cols)
        i = distinct_keys.index(k)
        pos = int(r[f"_before_{i}"]) + seen.get(k, 0)
        seen[k] = seen.get(k, 0) + 1
        messages.append(f"row {pos}: " + ", ".join(row["reasons"]))
    rate = accepted / total if total else 0.0
    return spark.createDataFrame([(dataset, total, accepted, total - accepted, rate, messages)],
                                 REPORT_SCHEMA)
