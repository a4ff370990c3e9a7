"""Versioned table store: whole-table replacement without partial reads.

Each publish writes the rows to a new version folder, then appends one commit
record to the store's commit log. Readers resolve a table through the latest
commit, so they see either the old or the new version, never a half-written
one. A publish whose content fingerprint equals the current version's writes
nothing, so re-running a job on unchanged input leaves the store unchanged.
Old versions are kept; nothing is deleted.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def content_sums(df: DataFrame) -> list[Column]:
    """Aggregates for an order-independent content hash: row count and a wide sum of row hashes.

    The hash function skips NULLs, so each row's hash also covers which of its columns are NULL.
    """
    cols = [F.col(c) for c in df.columns]
    row_hash = F.xxhash64(*cols, *[c.isNull() for c in cols]).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h")]


def fingerprint(df: DataFrame) -> tuple[int, str]:
    """Row count and content hash of ``df``."""
    return _named(df, df.agg(*content_sums(df)).first().asDict())


def _named(df: DataFrame, sums: dict) -> tuple[int, str]:
    return int(sums["n"]), f"{sums['n']}:{sums['h']}:{df.schema.simpleString()}"


class TableStore:
    """Named tables under one root folder, replaced atomically by version.

    The commit log is a folder of small marker files, one per commit, whose
    names carry the table, commit time and version; listing it through the
    Hadoop FileSystem API needs no Spark job and works on any shared store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = self.root + "/_commits"
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- commit log -------------------------------------------------------------------------
    def _markers(self, table: str) -> list:
        """Paths of the table's commit markers, latest first: their names hold the commit time."""
        log = self._Path(self.log_path)
        if not self._fs.exists(log):
            return []
        names = {s.getPath().getName(): s.getPath() for s in self._fs.listStatus(log)}
        own = [n for n in names if n.startswith(_safe(table) + "~") and n.endswith(".json")]
        return [names[n] for n in sorted(own, reverse=True)]

    def _record(self, marker) -> dict:
        stream = self._fs.open(marker)
        try:
            return json.loads(bytes(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8"))
        finally:
            stream.close()

    def records(self, table: str) -> list[dict]:
        """All commit records of a table, oldest first."""
        return [r for r in map(self._record, reversed(self._markers(table))) if r["table"] == table]

    def current(self, table: str):
        """The latest commit record of a table (as a Row), or None. Reads one marker, however many there are."""
        return next((Row(**r) for r in map(self._record, self._markers(table)) if r["table"] == table), None)

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def read(self, table: str) -> DataFrame:
        c = self.current(table)
        if c is None:
            raise KeyError(f"table {table!r} has no committed version under {self.root}")
        return self.spark.read.parquet(c["path"])

    def publish(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
                made_from: str | None = None) -> dict:
        """Replace a table's content; returns the commit record as a dict.

        Writing and hashing are one pass. If the content turns out to be the current one, the new copy is removed.
        ``made_from`` notes the state of the input, so that readers can tell whether the table is up to date.
        """
        sums = Observation()
        version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/{table}/v={version}"
        writer = df.observe(sums, *content_sums(df)).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        n, fp = _named(df, sums.get)
        cur = self.current(table)
        if cur is not None and cur["fingerprint"] == fp:
            self._fs.delete(self._Path(path), True)
            record = cur.asDict()
            if made_from and record.get("made_from") != made_from:
                record |= {"made_from": made_from, "committed_at": _now()}
                self._append_commit(record)
            return {**record, "changed": False}
        record = {"table": table, "version": version, "path": path, "rows": n, "fingerprint": fp,
                  "made_from": made_from, "committed_at": _now()}
        self._append_commit(record)
        return {**record, "changed": True}

    def _append_commit(self, record: dict) -> None:
        rec = dict(record)
        if isinstance(rec.get("committed_at"), _dt.datetime):
            rec["committed_at"] = rec["committed_at"].isoformat()
        name = f"{_safe(rec['table'])}~{rec['committed_at'].replace(':', '')}~{uuid.uuid4().hex[:8]}.json"
        final = self._Path(f"{self.log_path}/{name}")
        tmp = self._Path(f"{self.log_path}/.{name}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(rec).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            raise OSError(f"could not commit {final}")

    def append(self, table: str, df: DataFrame) -> str:
        """Add rows to an append-only table (one folder per batch)."""
        version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/{table}/batch={version}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read_appended(self, table: str, schema: T.StructType) -> DataFrame:
        if not self._fs.exists(self._Path(f"{self.root}/{table}")):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")


def _now() -> str:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="microseconds")


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in name)
