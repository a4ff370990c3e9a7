"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "aqar", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults this library is tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without that setting gets a fresh private folder,
    so cluster jobs always write to the folder the cluster names.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    own = tempfile.mkdtemp(prefix="aqar-")
    spark.conf.set("spark.checkpoint.dir", own)
    sc.setCheckpointDir(os.path.join(own, "checkpoints"))
    return own


def store_root(spark: SparkSession) -> str:
    """Folder of the stored tables: ``aqar.store.dir`` or a child of the shared folder."""
    configured = spark.conf.get("aqar.store.dir", None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/aqar-store"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint folder at the shared folder when it has none."""
    root = shared_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/checkpoints")
    return root


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df, name: str = "step"):
    """The rows of ``df`` written once to the shared folder and read back.

    Cuts the lineage, fixes what a recomputation could change, survives the loss
    of executors, and lets later joins start from a plain scan, whose shuffles
    AQE can split when a key is hot. The write's shuffle files go when it ends.
    """
    return _write_step(df, f"{shared_dir(df.sparkSession)}/steps/{name}-{uuid.uuid4().hex}")


@contextmanager
def stored_within(df, name: str = "step"):
    """Like ``stored``, for rows that nothing reads after the ``with`` block: their folder goes when it ends."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/steps/{name}-{uuid.uuid4().hex}"
    try:
        yield _write_step(df, path)
    finally:
        at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)


def _write_step(df, path: str):
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


_MATERIALIZED: dict = {}


def _files(spark: SparkSession, folder: str) -> tuple:
    """Name, size and time of the files of the tables in a folder."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = list(fs.listStatus(at)) if fs.exists(at) else []
    found += [f for d in found if d.isDirectory() for f in fs.listStatus(d.getPath())]
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found))


def input_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of a table's files."""
    return hashlib.sha256(repr(_files(spark, path)).encode()).hexdigest()


def materialize(spark: SparkSession, key: tuple, build, as_table: bool = True):
    """A DataFrame computed once per session, key and state of the input files, with its lineage cut.

    A part of the key that is a path names a folder of input tables; when a file there changes, the result is computed anew.

    Shared inputs (validated and cleaned tables) feed many jobs. They are
    written once as a Parquet table in the shared folder and read back, so every
    downstream plan is short, multi-pass jobs rescan a materialised table
    instead of recomputing the cleaning, the scan keeps column pruning and
    filter push-down, and the result survives the loss of executors. Frames
    with types Parquet cannot hold use a reliable checkpoint instead.
    """
    root = ensure_checkpoint_dir(spark)
    inputs = tuple(_files(spark, p) for p in key if isinstance(p, str) and "/" in p)
    k = (id(spark.sparkContext._jsc), spark.conf.get("spark.checkpoint.dir", None), inputs) + tuple(key)
    if k not in _MATERIALIZED:
        df = build()
        if as_table:
            name = "-".join(str(p).strip("/").replace("/", "_") for p in key)[-120:]
            path = f"{root}/materialized/{name}-{uuid.uuid4().hex[:12]}"
            df.write.parquet(path)
            _MATERIALIZED[k] = spark.read.parquet(path)
        else:
            df = df.persist()
            _MATERIALIZED[k] = df.checkpoint(eager=True)
            df.unpersist()
    return _MATERIALIZED[k]
