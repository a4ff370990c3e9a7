"""Load jobs: validate, clean and store the two datasets."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqar.operators import projects as P
from aqar.operators import transactions as TX
from aqar.operators.quality import validation_report
from aqar.session import input_state, materialize, store_root, stored
from aqar.sinks.store import TableStore
from aqar.sources.tables import read_table
from aqar.sources.workbook import scan_workbooks


def store(spark: SparkSession) -> TableStore:
    return TableStore(spark, store_root(spark))


# ---- lazy building blocks shared by the analytics jobs -------------------------------

def _key(data_dir: str, what: str) -> tuple:
    return (what, os.path.abspath(data_dir) if "://" not in data_dir else data_dir)


def table_state(spark: SparkSession, data_dir: str, table: str) -> str:
    return input_state(spark, f"{data_dir.rstrip('/')}/{table}.parquet")


def _published(spark: SparkSession, data_dir: str, table: str, raw: str) -> DataFrame | None:
    """The stored version of a clean table, if it was made from the present input and the store works."""
    try:
        st = store(spark)
        now = st.current(table)
        if now is None or not now["rows"] or now["made_from"] != table_state(spark, data_dir, raw):
            return None
        return spark.read.parquet(now["path"])
    except Exception as e:  # whatever is wrong with the store, the raw tables still serve
        logging.getLogger(__name__).warning("the stored %s can't be read: %s", table, e)
        return None


def validated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """deal_stats with typed cells, reason codes and validity (materialised once per session)."""
    return materialize(spark, _key(data_dir, "validated_transactions"),
                       lambda: TX.validate_transactions(read_table(spark, data_dir, "deal_stats")))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions: the stored table if a load made it from this input, else cleaned once a session."""
    published = _published(spark, data_dir, "clean_transactions", "deal_stats")
    return _transactions_from_raw(spark, data_dir) if published is None else published


def _transactions_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(spark, _key(data_dir, "clean_transactions"),
                       lambda: TX.clean_transactions(validated_transactions(spark, data_dir)))


def validated_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """project_rows with typed cells, reason codes and validity (materialised once per session)."""
    return materialize(spark, _key(data_dir, "validated_register"), lambda: P.validate_projects(
        P.conform_register(read_table(spark, data_dir, "project_rows"))))


def clean_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean projects: the stored table if a load made it from this register, else cleaned once a session."""
    published = _published(spark, data_dir, "clean_projects", "project_rows")
    return _projects_from_raw(spark, data_dir) if published is None else published


def _projects_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(spark, _key(data_dir, "clean_projects"),
                       lambda: P.clean_projects(validated_register(spark, data_dir)))


# ---- jobs that write --------------------------------------------------------------------

def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and clean deal_stats; store the clean table, quarantine and report."""
    st = store(spark)
    validated = validated_transactions(spark, data_dir)
    st.publish("clean_transactions", TX.clean_transactions(validated),
               made_from=table_state(spark, data_dir, "deal_stats"))
    st.publish("quarantine_transactions", TX.transaction_quarantine(validated))
    st.publish("report_transactions", validation_report(validated, "transactions", ["source_row"]))
    return st.read("clean_transactions")


def load_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform, validate, deduplicate and enrich project_rows; store clean table, quarantine and report."""
    st = store(spark)
    validated = validated_register(spark, data_dir)
    st.publish("clean_projects", P.clean_projects(validated),
               made_from=table_state(spark, data_dir, "project_rows"))
    st.publish("quarantine_projects", P.project_quarantine(validated))
    report = validation_report(validated, "projects", ["source_file", "source_row"])
    st.publish("report_projects", report)
    accepted = report.first()["accepted"]
    loaded = st.read("clean_projects").count()
    st.publish("dedup_log_projects", spark.createDataFrame(
        [("projects", accepted, loaded, accepted - loaded)],
        "dataset string, accepted long, loaded long, duplicates_dropped long"))
    return st.read("clean_projects")


def served_tables(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame, DataFrame]:
    """Clean transactions and projects, and where they come from.

    Both come from the store ('database') when it has both, made from this input and with rows. Otherwise, also when
    the store fails, both are cleaned from the raw tables ('local files').
    """
    transactions = _published(spark, data_dir, "clean_transactions", "deal_stats")
    projects = _published(spark, data_dir, "clean_projects", "project_rows")
    if transactions is not None and projects is not None:
        return "database", transactions, projects
    return "local files", _transactions_from_raw(spark, data_dir), _projects_from_raw(spark, data_dir)


def serve_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source serves the clean tables, and how many rows of each."""
    source, transactions, projects = served_tables(spark, data_dir)
    counts = [df.groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("dataset"), F.lit(source).alias("source"), "n_rows")
        for name, df in (("transactions", transactions), ("projects", projects))]
    return counts[0].unionAll(counts[1])


def validation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected counts per dataset with the first 25 failures."""
    tx = validation_report(validated_transactions(spark, data_dir), "transactions", ["source_row"])
    pr = validation_report(validated_register(spark, data_dir), "projects", ["source_file", "source_row"])
    return tx.unionByName(pr)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected raw row with its reason codes; stored beside the clean tables."""
    q = TX.transaction_quarantine(validated_transactions(spark, data_dir)).unionByName(
        P.project_quarantine(validated_register(spark, data_dir)))
    st = store(spark)
    st.publish("quarantine", q)
    return st.read("quarantine")


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the delivered register workbooks as text cells, and the workbooks that can't be read."""
    return scan_workbooks(read_table(spark, data_dir, "workbooks"))


def workbook_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean projects of the delivered workbooks, by the same rules as the register."""
    rows = stored(workbook_rows(spark, data_dir).filter("cells IS NOT NULL"), "workbook-rows")
    cells = [F.col("cells")[c].alias(c) for c in P.WORKBOOK_HEADINGS]
    return P.clean_projects(P.validate_projects(P.conform_register(rows.select("source_file", "source_row", *cells))))
