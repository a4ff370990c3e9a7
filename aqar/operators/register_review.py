"""Checks of the project register: name spellings, dropped revisions, differences from another source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqar.functions.text import collapse_ws
from aqar.operators.projects import CLEAN_COLUMNS, enrich_projects

COMPARED = ("project_name", "area_id", "area_name_en", "developer_id", "developer_name", "master_developer_name",
            "project_status", "project_type", "percent_completed", "no_of_units", "no_of_buildings", "no_of_villas",
            "no_of_lands", "project_start_date", "project_end_date")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def differing(left: str, right: str, columns) -> Column:
    """Sorted names of the columns whose values differ between two structs; NULL equals NULL only."""
    return F.array_compact(F.array(*[
        F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in sorted(columns)]))


def name_spellings(pr: DataFrame) -> DataFrame:
    """Developer and area names spelled in several ways that differ only in white space or the case of A-Z."""
    names = F.create_map(F.lit("developer"), F.col("developer_name"), F.lit("area"), F.col("area_name_en"))
    counts = (pr.select(F.explode(names).alias("field", "spelling")).filter("spelling is not null")
              .groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("n_projects"))
              .withColumn("name", F.translate(collapse_ws("spelling"), UPPER, LOWER)))
    several = counts.groupBy("field", "name").agg(
        F.min_by("spelling", F.struct(-F.col("n_projects"), F.col("spelling"))).alias("preferred"),
        F.count(F.lit(1)).alias("n_spellings")).filter("n_spellings > 1")
    return counts.join(several, ["field", "name"]).select("field", "spelling", "n_projects", "preferred", "n_spellings")


def dropped_revisions(validated: DataFrame) -> DataFrame:
    """Valid register rows that keep-first drops although they say something else than the kept row of their project."""
    values = [c for c in CLEAN_COLUMNS if c != "project_id"]
    rows = enrich_projects(validated.filter("is_valid"), ("source_file", "source_row")).select(
        "project_id", "source_file", "source_row", F.struct(*values).alias("own"))
    kept = rows.groupBy("project_id").agg(
        F.min_by(F.struct("source_file", "source_row", "own"), F.struct("source_file", "source_row")).alias("k")).select(
        "project_id", F.col("k.source_file").alias("kept_file"), F.col("k.source_row").alias("kept_row"), F.col("k.own").alias("kept"))
    return (rows.join(kept, "project_id").withColumn("changed", differing("own", "kept", values))
            .filter(F.size("changed") > 0).dropDuplicates(["source_file", "source_row"])
            .select("source_file", "source_row", "project_id", "kept_file", "kept_row", "changed"))


def reconcile(register: DataFrame, api: DataFrame) -> DataFrame:
    """Projects that only one of two sources has, or that differ between them."""
    sides = [df.select("project_id", F.struct(*COMPARED).alias(side)) for df, side in ((register, "r"), (api, "a"))]
    state = F.when(F.col("a").isNull(), "register_only").when(F.col("r").isNull(), "api_only").otherwise("changed")
    both = sides[0].join(sides[1], "project_id", "full").withColumn("state", state)
    names = F.when(F.col("state") == "changed", differing("r", "a", COMPARED)).otherwise(F.array().cast("array<string>"))
    return (both.withColumn("differences", names).filter("state != 'changed' or size(differences) > 0")
            .select("project_id", "state", "differences", F.col("r.percent_completed").alias("register_pct"),
                    F.col("a.percent_completed").alias("api_pct")))
