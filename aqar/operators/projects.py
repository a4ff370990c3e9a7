"""Project register: conform, validate, deduplicate and enrich.

Input is text cells plus a source-position struct ``_pos`` whose ascending
order is the source order (``(source_file, source_row)`` for workbooks,
``(page_no, record_no)`` for API records). Validation is one narrow stage;
keep-first is one grouped ``min_by`` over ``project_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqar.functions.numbers import is_whole, parse_date, parse_number, truncate_to_long
from aqar.functions.text import MISSING_MARKERS, OFFPLAN_STATUSES, READY_STATUSES, normalise_status, ustrip

TEXT_CELLS = ("project_id", "project_name", "master_project_en", "area_id", "area_name_en",
              "developer_id", "developer_name", "master_developer_name", "project_status",
              "project_type", "percent_completed", "no_of_units", "no_of_buildings", "no_of_villas",
              "no_of_lands", "project_start_date", "project_end_date")
WORKBOOK_HEADINGS = tuple("project_type_en" if c == "project_type" else c for c in TEXT_CELLS)
COUNTS = ("no_of_units", "no_of_buildings", "no_of_villas", "no_of_lands")

MAX_COUNT = 2**31 - 1  # the clean table holds counts as int

CLEAN_COLUMNS = ("project_id", "project_name", "master_project_en", "area_id", "area_name_en",
                 "developer_id", "developer_name", "master_developer_name", "project_status",
                 "project_type", "percent_completed", "no_of_units", "no_of_buildings", "no_of_villas",
                 "no_of_lands", "project_start_date", "project_end_date", "planned_duration_days",
                 "start_year", "is_ready", "is_offplan", "is_delivered", "total_assets")

REASON_CODES = ("bad_project_id", "missing_area", "missing_developer", "missing_status",
                "negative_count", "bad_number", "bad_date")


def conform_register(raw: DataFrame) -> DataFrame:
    """Register rows to the common text layout: ``project_type`` from ``project_type_en``."""
    cols = []
    for c in TEXT_CELLS:
        if c == "project_type":
            src = "project_type_en" if "project_type_en" in raw.columns else (
                "project_type_ar" if "project_type_ar" in raw.columns else None)
        else:
            src = c if c in raw.columns else None
        cols.append((F.col(src) if src else F.lit(None)).cast("string").alias(c))
    return raw.select(F.struct(F.col("source_file"), F.col("source_row")).alias("_pos"),
                      F.col("source_file"), F.col("source_row"), *cols)


def validate_projects(conformed: DataFrame) -> DataFrame:
    """Coerce the text cells and attach sorted ``reasons`` and ``is_valid``.

    Blank, ``NaN`` and ``NaT`` cells are missing. Ids and counts truncate toward
    zero; missing counts and percent are 0; percent is clamped to 0..100.
    Built as three narrow projections (strip, parse, check) so every regular
    expression runs once per cell.
    """
    keep = [k for k in ("source_file", "source_row", "fetch_id", "page_no", "record_no") if k in conformed.columns]
    stripped = conformed.select("_pos", *keep, *[ustrip(F.col(k)).alias(k) for k in TEXT_CELLS])
    cells = stripped.select("_pos", *keep, *[
        F.when(F.col(k).isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(F.col(k)).alias(k)
        for k in TEXT_CELLS])
    numeric = ["project_id", "area_id", "developer_id", "percent_completed", *COUNTS]
    dates = ["project_start_date", "project_end_date"]
    parsed = cells.select("*", *[parse_number(F.col(k)).alias("_n_" + k) for k in numeric],
                          *[parse_date(F.col(k)).alias("_d_" + k) for k in dates],
                          normalise_status(F.col("project_status"), stripped=True).alias("_status"))
    n = {k: F.col("_n_" + k) for k in numeric}
    out = {
        "project_id": F.when(is_whole(n["project_id"]), n["project_id"].try_cast("long")),
        "project_name": F.col("project_name"),
        "master_project_en": F.col("master_project_en"),
        "area_id": truncate_to_long(n["area_id"]),
        "area_name_en": F.col("area_name_en"),
        "developer_id": truncate_to_long(n["developer_id"]),
        "developer_name": F.col("developer_name"),
        "master_developer_name": F.col("master_developer_name"),
        "project_status": F.col("_status"),
        "project_type": F.col("project_type"),
        "percent_completed": F.least(F.greatest(F.coalesce(n["percent_completed"], F.lit(0.0)), F.lit(0.0)),
                                     F.lit(100.0)),
        "project_start_date": F.col("_d_project_start_date"),
        "project_end_date": F.col("_d_project_end_date"),
    }
    for k in COUNTS:
        out[k] = F.coalesce(truncate_to_long(n[k]), F.lit(0))
    typed = parsed.select("*", *[out[k].alias("_o_" + k) for k in TEXT_CELLS])
    bad_number = F.lit(False)
    for k in ["area_id", "developer_id", "percent_completed", *COUNTS]:
        bad_number = bad_number | (F.col(k).isNotNull() & F.col("_n_" + k).isNull())
    for k in COUNTS:
        bad_number = bad_number | (F.col("_o_" + k) > MAX_COUNT)
    bad_date = F.lit(False)
    for k in dates:
        bad_date = bad_date | (F.col(k).isNotNull() & F.col("_d_" + k).isNull())
    negative = F.lit(False)
    for k in COUNTS:
        negative = negative | (F.col("_o_" + k) < 0)
    checks = [
        ("bad_project_id", F.col("_o_project_id").isNull()),
        ("missing_area", F.col("_o_area_name_en").isNull()),
        ("missing_developer", F.col("_o_developer_name").isNull()),
        ("missing_status", F.col("_o_project_status").isNull()),
        ("negative_count", negative),
        ("bad_number", bad_number),
        ("bad_date", bad_date),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])))
    return typed.select(
        "_pos", *keep,
        *[F.col("_o_" + k).alias(k) for k in TEXT_CELLS],
        reasons.alias("reasons"),
    ).withColumn("is_valid", F.size("reasons") == 0)


def clean_projects(validated: DataFrame, group_keys: tuple[str, ...] = ()) -> DataFrame:
    """Keep the first valid row per project_id (source order) and add derived columns.

    ``group_keys`` (for example ``fetch_id``) deduplicate within each group instead.
    """
    base = [k for k in TEXT_CELLS if k != "project_id"]
    # Valid rows sort before invalid ones, so each group's minimum is its first valid row when it has
    # one; folding validity into the ordering (rather than filtering first) keeps the validation
    # expressions from being evaluated twice by filter push-down.
    order = F.struct((~F.col("is_valid")).alias("_invalid"), F.col("_pos"))
    first = (validated.groupBy(*group_keys, "project_id")
             .agg(F.min_by(F.struct("is_valid", *base), order).alias("v"))
             .filter(F.col("v.is_valid") & F.col("project_id").isNotNull())
             .select(*group_keys, "project_id", *[F.col("v." + k).alias(k) for k in base]))
    return enrich_projects(first, group_keys)


def enrich_projects(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns plus duration, start year, status flags and total assets."""
    dur = F.datediff(F.col("project_end_date"), F.col("project_start_date"))
    out = df.select(
        *extra,
        F.col("project_id").cast("long").alias("project_id"),
        "project_name", "master_project_en",
        F.col("area_id").cast("long").alias("area_id"), "area_name_en",
        F.col("developer_id").cast("long").alias("developer_id"), "developer_name",
        "master_developer_name", "project_status", "project_type",
        F.col("percent_completed").cast("double").alias("percent_completed"),
        *[F.col(k).try_cast("int").alias(k) for k in COUNTS],
        "project_start_date", "project_end_date",
        F.when(dur >= 0, dur).cast("int").alias("planned_duration_days"),
        F.year("project_start_date").cast("int").alias("start_year"),
        F.coalesce(F.col("project_status").isin(*READY_STATUSES), F.lit(False)).alias("is_ready"),
        F.coalesce(F.col("project_status").isin(*OFFPLAN_STATUSES), F.lit(False)).alias("is_offplan"),
        (F.col("percent_completed") >= 100).alias("is_delivered"),
        (F.col("no_of_units").cast("long") + F.col("no_of_buildings").cast("long")
         + F.col("no_of_villas").cast("long") + F.col("no_of_lands").cast("long"))
        .try_cast("int").alias("total_assets"),
    )
    return out


def project_quarantine(validated: DataFrame) -> DataFrame:
    return (validated.filter(~F.col("is_valid"))
            .select(F.lit("projects").alias("dataset"),
                    F.col("source_file").cast("string").alias("source_file"),
                    F.col("source_row").cast("long").alias("source_row"),
                    F.col("reasons")))
