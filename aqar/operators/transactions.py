"""Quarterly transaction statistics: conform, validate, deduplicate, clean.

The raw table holds one text cell per workbook cell plus ``source_row`` (the
0-based workbook row). Validation tags every row with machine-readable reason
codes in one narrow stage; the keep-first deduplication is a single grouped
aggregation (partial aggregation map-side, so a restated key never funnels all
of its copies through one sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqar.functions.numbers import INTEGER_TEXT, is_whole, parse_number
from aqar.functions.text import ustrip

# Allowed values of the three dimension columns (case-sensitive).
PROPERTY_TYPES = ("Units", "Building", "Land", "Villa")
TRANSACTION_GROUPS = ("Sales", "Mortgages", "Other")
MEASURES = ("Value", "Number")
# English quarter labels and their numbers.
QUARTER_LABELS = {"First Quarter": 1, "Second Quarter": 2, "Third Quarter": 3, "Fourth Quarter": 4}

RAW_CELLS = ("year", "quarter", "quarter_number", "property_type", "transaction_group", "measure", "amount")
KEY = ("year", "quarter_number", "property_type", "transaction_group", "measure")
CLEAN_COLUMNS = ("id", "year", "quarter", "quarter_number", "property_type", "transaction_group",
                 "measure", "amount", "period", "period_label")

REASON_CODES = ("bad_year", "missing_quarter", "bad_quarter_number", "bad_property_type",
                "bad_group", "bad_measure", "bad_amount")


def _quarter_label_map():
    return F.create_map(*[F.lit(x) for kv in QUARTER_LABELS.items() for x in kv])


def validate_transactions(raw: DataFrame) -> DataFrame:
    """Parse the text cells and attach ``reasons`` (sorted codes) and ``is_valid``.

    Output columns: source_row, typed year, quarter, quarter_number, property_type,
    transaction_group, measure, amount, reasons, is_valid.
    """
    s = {c: ustrip(F.col(c)) for c in RAW_CELLS}
    year_num = F.when(s["year"].rlike(INTEGER_TEXT), s["year"].try_cast("long"))
    qn_cell = parse_number(s["quarter_number"])
    qn = F.coalesce(qn_cell, F.try_element_at(_quarter_label_map(), s["quarter"]).cast("double"))
    amount = parse_number(s["amount"])
    staged = raw.select(
        F.col("source_row"),
        year_num.alias("_year"),
        F.when(s["quarter"] != "", s["quarter"]).alias("quarter"),
        qn.alias("_qn"),
        s["property_type"].alias("property_type"),
        s["transaction_group"].alias("transaction_group"),
        s["measure"].alias("measure"),
        amount.alias("amount"),
    )
    checks = [
        ("bad_year", F.col("_year").isNull() | ~F.col("_year").between(1990, 2100)),
        ("missing_quarter", F.col("quarter").isNull()),
        ("bad_quarter_number", F.col("_qn").isNull() | ~is_whole(F.col("_qn"))
         | ~F.col("_qn").between(1, 4)),
        ("bad_property_type", F.col("property_type").isNull() | ~F.col("property_type").isin(*PROPERTY_TYPES)),
        ("bad_group", F.col("transaction_group").isNull()
         | ~F.col("transaction_group").isin(*TRANSACTION_GROUPS)),
        ("bad_measure", F.col("measure").isNull() | ~F.col("measure").isin(*MEASURES)),
        ("bad_amount", F.col("amount").isNull() | (F.col("amount") < 0) | F.isnan(F.col("amount"))),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))
    return (staged
            .withColumn("reasons", F.array_sort(reasons))
            .withColumn("is_valid", F.size("reasons") == 0)
            .withColumn("year", F.when(F.col("is_valid"), F.col("_year").cast("int")))
            .withColumn("quarter_number", F.when(F.col("is_valid"), F.col("_qn").cast("int")))
            .drop("_year", "_qn"))


def clean_transactions(validated: DataFrame) -> DataFrame:
    """Keep the first valid row (smallest source_row) per key and add period columns.

    The clean table is bounded by the calendar (quarters x 4 types x 3 groups x
    2 measures), so numbering it with one ordered window is cheap at any input size.
    """
    valid = validated.filter("is_valid")
    first = (valid.groupBy(*KEY)
             .agg(F.min_by(F.struct("quarter", "amount"), F.col("source_row")).alias("v"))
             .select(*KEY, "v.quarter", "v.amount"))
    with_period = (first
                   .withColumn("period", F.col("year") + (F.col("quarter_number") - 1) / F.lit(4.0))
                   .withColumn("period_label", F.concat(F.col("year").cast("string"), F.lit("Q"),
                                                        F.col("quarter_number").cast("string"))))
    order = Window.orderBy("period", "property_type", "transaction_group", "measure")
    return (with_period.withColumn("id", F.row_number().over(order).cast("int"))
            .select(*CLEAN_COLUMNS))


def transaction_quarantine(validated: DataFrame) -> DataFrame:
    return (validated.filter(~F.col("is_valid"))
            .select(F.lit("transactions").alias("dataset"),
                    F.lit(None).cast("string").alias("source_file"),
                    F.col("source_row").cast("long").alias("source_row"),
                    F.col("reasons")))
