"""Keep a current-projects table up to date from the API page log, as a stream.

Pages arrive in any order, late or twice. The stream keeps the pages of each unfinished
fetch as keyed state. As soon as a fetch is whole and successful its pages are passed on,
once, and only a mark of it stays; so a batch reads its own pages and the state of their
fetches, however long the log is. The valid records of a fetch replace the current row
of a project when its page-1 ``fetched_at`` is later (ties: larger fetch_id). Projects missing
from a later fetch keep their last row. The merge is a grouped ``max_by`` per project, so the
result does not depend on arrival order, and a repeated merge changes nothing.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqar.operators import projects as P
from aqar.operators.progress import percent_changes
from aqar.sources import api_pages as API
from aqar.sinks.store import TableStore
from aqar.streaming.batches import BatchLog, keep_state_on_disk, stream_files

CURRENT_COLUMNS = ("project_id", "fetch_id", "fetched_at", "project_name", "area_id", "area_name_en",
                   "developer_id", "developer_name", "master_developer_name", "project_status", "project_type",
                   "percent_completed", "no_of_units", "no_of_buildings", "no_of_villas", "no_of_lands",
                   "project_start_date", "project_end_date", "planned_duration_days", "start_year", "is_ready",
                   "is_offplan", "is_delivered", "total_assets")
APPLIED_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType())])


def fetch_rows(pages: DataFrame, fetch_ids: DataFrame) -> DataFrame:
    """Clean rows of the given successful fetches, one per (fetch_id, project_id), with fetched_at."""
    status = API.fetch_status(API.parsed_pages(pages)).join(fetch_ids, "fetch_id", "left_semi")
    recs = API.fetch_records(pages.join(fetch_ids, "fetch_id", "left_semi"))
    validated = P.validate_projects(API.conform_api_records(recs))
    clean = P.clean_projects(validated, group_keys=("fetch_id",))
    return clean.join(status.select("fetch_id", "fetched_at"), "fetch_id")


def merge_current(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per project, the row of the fetch with the latest page-1 fetched_at (ties: larger fetch_id)."""
    both = current.select(*CURRENT_COLUMNS).unionByName(new_rows.select(*CURRENT_COLUMNS))
    others = [c for c in CURRENT_COLUMNS if c != "project_id"]
    return (both.groupBy("project_id")
            .agg(F.max_by(F.struct(*others), F.struct("fetched_at", "fetch_id")).alias("r"))
            .select("project_id", *[F.col("r." + c).alias(c) for c in others]))


def finished_fetches(pages: DataFrame) -> DataFrame:
    """The pages of each fetch, up to its last one, in the batch in which it becomes whole and successful.

    ``pages`` is a stream of the page log. Pages after MAX_PAGES are never read, which bounds the state of a fetch.
    """
    names = pages.columns
    parsed = (API.with_records(pages.filter(F.col("page_no").between(1, API.MAX_PAGES)), names)
              .select(*names, "ok", "n_records"))

    def collect(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        known = pickle.loads(state.get[0]) if state.exists else {}
        if known is None:  # passed on before
            return
        for b in batches:
            for row in b.itertuples(index=False):
                known.setdefault(row.page_no, tuple(row))
        at = {n: dict(zip([*names, "ok", "n_records"], row)) for n, row in known.items()}
        last = min((n for n, r in at.items() if r["ok"] and API.ends_fetch(n, r["n_records"], r["page_size"])), default=0)
        if last and all(n in at and at[n]["ok"] for n in range(1, last + 1)):
            state.update((pickle.dumps(None),))
            yield pd.DataFrame([known[n][:len(names)] for n in range(1, last + 1)], columns=names)
        else:
            state.update((pickle.dumps(known),))

    return parsed.groupBy("fetch_id").applyInPandasWithState(collect, pages.schema, "pages binary", "append", "NoTimeout")


class ApiUpsert:
    def __init__(self, spark: SparkSession, store: TableStore, stream: str, page_schema: T.StructType):
        self.spark = spark
        self.store = store
        self.log = BatchLog(store, stream)
        self.page_schema = page_schema
        self.table = f"current_projects_{stream.split('/')[-1]}"

    def current(self) -> DataFrame | None:
        return self.store.read(self.table) if self.store.exists(self.table) else None

    def keep(self, batch_id: int, rows: DataFrame) -> None:
        """Merge the rows of newly completed fetches into the current table."""
        cur = self.current()
        self.store.publish(self.table, merge_current(rows.limit(0) if cur is None else cur, rows))

    def apply(self, pages: DataFrame, batch_id: int) -> None:
        pages = pages.persist()
        if not pages.isEmpty():
            self.keep(batch_id, fetch_rows(pages, pages.select("fetch_id").distinct()))
        pages.unpersist()


class ApiHistory(ApiUpsert):
    """Keeps the rows of every applied fetch instead of the latest ones."""

    def keep(self, batch_id: int, rows: DataFrame) -> None:
        self.log.write(batch_id, "history", rows)


def _process(up: ApiUpsert, source_path: str, stream: str) -> T.StructType:
    """Apply every page available now, resuming from the checkpoint; returns the schema of a fetch's rows."""
    keep_state_on_disk(up.spark)
    q = (finished_fetches(stream_files(up.spark, source_path, up.page_schema))
         .writeStream.foreachBatch(up.apply)
         .option("checkpointLocation", f"{up.store.root}/streams/{stream}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return fetch_rows(up.spark.createDataFrame([], up.page_schema), up.spark.createDataFrame([], APPLIED_SCHEMA)).schema


def run(spark: SparkSession, source_path: str, store: TableStore, stream: str) -> DataFrame:
    """Process every page available now (resuming from the checkpoint) and return the current table."""
    up = ApiUpsert(spark, store, stream, spark.read.parquet(source_path).schema)
    schema = _process(up, source_path, stream)
    cur = up.current()
    return (spark.createDataFrame([], schema) if cur is None else cur).select(*CURRENT_COLUMNS)


def run_history(spark: SparkSession, source_path: str, store: TableStore, stream: str) -> DataFrame:
    """Process every page available now and return each successful fetch's projects with their progress."""
    up = ApiHistory(spark, store, stream, spark.read.parquet(source_path).schema)
    schema = _process(up, source_path, stream)
    rows = up.log.read(spark, "history", schema).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    return percent_changes(rows.select("project_id", "fetch_id", "fetched_at", *P.CLEAN_COLUMNS[1:]))
