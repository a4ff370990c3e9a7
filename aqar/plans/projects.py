"""Project, supply, developer, area and name jobs over the raw register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqar.operators import areas as A
from aqar.operators import developers as D
from aqar.operators import names as N
from aqar.operators import register_review as R
from aqar.operators import supply as S
from aqar.functions.text import normalise_status as _normalise_status
from aqar.plans.ingest import clean_projects, validated_register
from aqar.sources.tables import read_table

# Reporting date of the overdue metrics: a fixed parameter, never the wall clock.
AS_OF = "2026-01-01"


def _pr(spark, data_dir) -> DataFrame:
    return clean_projects(spark, data_dir)


def _names(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "developer_names")


def normalise_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw status spelling with its readable status."""
    raw = read_table(spark, data_dir, "project_rows").select("project_status")
    return (raw.filter(F.col("project_status").isNotNull()).distinct()
            .select(F.col("project_status").alias("raw_status"),
                    _normalise_status(F.col("project_status")).alias("status")))


def transliterate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latin rendering of every developer name in the clean projects."""
    return N.transliterate_names(_pr(spark, data_dir))


def developer_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """English display name and known flag per developer name."""
    return N.developer_display(_pr(spark, data_dir), _names(spark, data_dir))


def english_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean projects with English developer and project-type names."""
    return N.english_view(_pr(spark, data_dir), _names(spark, data_dir))


def developer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique labels of known developers ordered by project count."""
    return N.developer_labels(_pr(spark, data_dir), _names(spark, data_dir))


def area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development profile per area."""
    return A.area_summary(_pr(spark, data_dir))


def offplan_vs_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Off-plan against ready inventory, always two rows."""
    return S.offplan_vs_ready(_pr(spark, data_dir))


def supply_by_end_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Off-plan projects and units per planned end year from 2024, with running units."""
    return S.supply_by_end_year(_pr(spark, data_dir), first_year=2024)


def supply_by_progress_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Off-plan units per planned end year and progress band."""
    return S.supply_by_progress_band(_pr(spark, data_dir), first_year=2024)


def near_term_supply_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units promised by 2027 and the share in projects at most 30% built."""
    return S.near_term_supply_risk(S.supply_by_progress_band(_pr(spark, data_dir), 2024), last_year=2027)


def delivery_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the off-plan unit pipeline below 30% built."""
    return S.delivery_risk_exposure(_pr(spark, data_dir), threshold=30.0)


def at_risk_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 areas by at-risk off-plan units."""
    return S.at_risk_by_area(_pr(spark, data_dir), threshold=30.0, n=10)


def developer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-5 developer shares of units and the HHI."""
    return D.concentration(_pr(spark, data_dir), "developer_name", n=5)


def area_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-5 area shares of units and the HHI."""
    return D.concentration(_pr(spark, data_dir), "area_name_en", n=5)


def overdue_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue off-plan projects with months overdue and the zombie flag."""
    return S.overdue_watchlist(_pr(spark, data_dir), AS_OF, 30.0)


def overdue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and units of overdue and zombie projects."""
    return S.overdue_totals(S.overdue_flags(_pr(spark, data_dir), AS_OF, 30.0), 30.0)


def area_overdue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area profile with overdue off-plan units per area."""
    pr = _pr(spark, data_dir)
    return A.area_overdue_exposure(A.area_summary(pr), S.overdue_flags(pr, AS_OF, 30.0))


def watchlist_filter(spark: SparkSession, data_dir: str, zombies_only: bool = True,
                     areas: list[str] | None = None, developers: list[str] | None = None) -> DataFrame:
    """The overdue watchlist in English display form, filtered, with shown totals."""
    pr = _pr(spark, data_dir)
    od = S.overdue_flags(pr, AS_OF, 30.0)
    disp = N.developer_display(pr, _names(spark, data_dir)).select("developer_name", "display_name")
    v = od.join(disp, "developer_name", "left")
    if zombies_only:
        v = v.filter("is_zombie")
    if areas is not None:
        v = v.filter(F.col("area_name_en").isin(*areas))
    if developers is not None:
        v = v.filter(F.col("display_name").isin(*developers))
    shown = v.select(F.count(F.lit(1))).scalar()
    units = v.select(F.coalesce(F.sum("no_of_units"), F.lit(0)).cast("long")).scalar()
    return v.select("project_id", F.col("master_project_en").alias("master_project"), "area_name_en",
                    F.col("display_name").alias("developer_name"), "project_status", "percent_completed",
                    "no_of_units", "project_end_date", "months_overdue", "is_zombie",
                    shown.alias("n_shown"), units.alias("units_shown"))


def watchlist_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The developers and areas by which the overdue watchlist can be filtered."""
    pr = _pr(spark, data_dir)
    display = N.developer_display(pr, _names(spark, data_dir)).select("developer_name", "display_name")
    return S.watchlist_choices(S.overdue_flags(pr, AS_OF, 30.0), display)


def name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Developers and areas that count as several because of case or spacing."""
    return R.name_spellings(_pr(spark, data_dir))


def dropped_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid register rows that the load drops although they carry other values."""
    return R.dropped_revisions(validated_register(spark, data_dir))


def developer_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Developer track record and reputation score (all developers)."""
    return D.developer_reputation(_pr(spark, data_dir), min_projects=1)


def developer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability score per developer with at least ten projects."""
    return D.developer_reliability(_pr(spark, data_dir), AS_OF, min_projects=10)


def developer_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top/bottom reliability and top reputation boards with display names."""
    pr = _pr(spark, data_dir)
    return D.developer_leaderboards(D.developer_reliability(pr, AS_OF, 10), D.developer_reputation(pr, 3),
                                    N.developer_display(pr, _names(spark, data_dir)))


def area_geo_layer(spark: SparkSession, data_dir: str, metric: str = "total_units") -> DataFrame:
    """Map layer of areas with centroids and a marker radius from the chosen metric."""
    pr = _pr(spark, data_dir)
    exposure = A.area_overdue_exposure(A.area_summary(pr), S.overdue_flags(pr, AS_OF, 30.0))
    return A.area_geo_layer(exposure, read_table(spark, data_dir, "area_centroids"), metric)


def approx_area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area approximate distinct developers and completion quartiles."""
    return A.approx_area_profile(_pr(spark, data_dir))
