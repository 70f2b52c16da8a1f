"""Stored tables with atomic replacement.

A stored table is a folder of versions. Each write goes to a new version
folder and, only after Spark's commit protocol has finished it, a completion
record is written to a folder of its own. No two writers share a folder, so
jobs may store tables at the same time. Readers take the newest committed
version, so:

* a rerun replaces a table (the new version wins) and never appends to it;
* a job stopped part way leaves an uncommitted folder that no reader sees;
* nothing is ever deleted, so no path from a setting or argument is removed.

The store lives under ``staylens.store.dir`` when that is set, otherwise
under Spark's ``spark.sql.warehouse.dir``: both name shared storage on a
cluster. Tables derived from a source folder are kept by its files' paths,
sizes and modification times, so changed sources never meet old results.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.sources.schemas import TABLES

STORE_DIR_SETTING = "staylens.store.dir"

#: Mounted folders found to be shared, by application.
_SHARED: set[tuple[str, str]] = set()

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)
_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_key", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("at", T.TimestampType()),
    ]
)


def store_root(spark: SparkSession) -> str:
    """The folder that holds stored tables for this session."""
    root = spark.conf.get(STORE_DIR_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/staylens"
        local = spark.sparkContext.master.split("[")[0] in ("local", "local-cluster")
        if root.startswith("file:") and not local:
            _require_shared(spark, root)
    return root.rstrip("/")


def _require_shared(spark: SparkSession, root: str) -> None:
    """Fails if the folder is one of a single machine's disk, not a mount that all machines share.

    Both have the same kind of path, so every core writes a row there, once per application, and all are read back.
    """
    key = (spark.sparkContext.applicationId, root)
    if key in _SHARED:
        return
    tasks = spark.sparkContext.defaultParallelism
    path = f"{root}/_shared/{uuid.uuid4().hex}"
    spark.range(0, tasks, 1, tasks).write.parquet(path)
    if spark.read.schema("id long").parquet(path).count() != tasks:
        raise ValueError(f"{root} is a folder of one machine; set {STORE_DIR_SETTING} to shared storage")
    _SHARED.add(key)


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Names the present state of the raw tables' files; only their listing is read."""
    tables = "{" + ",".join(f"{t}.parquet,{t}.csv" for t in TABLES) + "}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{source_dir.rstrip('/')}/{tables}")
    state = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return hashlib.md5(str(files.agg(F.count("*"), state).first()).encode()).hexdigest()[:12]


def source_slug(source_dir: str) -> str:
    """A short folder name that identifies a source folder."""
    tail = re.sub(r"[^A-Za-z0-9.]+", "_", source_dir.rstrip("/")).strip("_")[-40:]
    return f"{tail}-{hashlib.md5(source_dir.encode()).hexdigest()[:8]}"


class TableStore:
    """Versioned tables under one folder, with a completion record for each version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_sources(cls, spark: SparkSession, source_dir: str, namespace: str = "tables") -> TableStore:
        """The store for tables derived from one source folder in its present state."""
        return cls(spark, f"{store_root(spark)}/{source_slug(source_dir)}/{source_fingerprint(spark, source_dir)}/{namespace}")

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    @property
    def run_log(self) -> str:
        return f"{self.root}/_runs"

    def _log(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(f"{path}/*")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current(self, name: str, run_id: str | None = None):
        """The newest committed version of a table as a Row (optionally within one run), or None."""
        commits = self._log(self.commit_log, _COMMIT_SCHEMA)
        if commits is None:
            return None
        mine = commits.filter(F.col("table_name") == name)
        if run_id is not None:
            mine = mine.filter(F.col("run_id") == run_id)
        rows = mine.orderBy(F.desc("committed_at"), F.desc("version")).limit(1).collect()
        return rows[0] if rows else None

    def has(self, name: str, run_id: str | None = None) -> bool:
        return self.current(name, run_id) is not None

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", options: dict | None = None, run_id: str | None = None) -> str:
        """Write a new version of a table and commit it; returns its folder."""
        return self.save(name, lambda path: df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(path), fmt, run_id)

    def save(self, name: str, write: Callable[[str], None], fmt: str, run_id: str | None = None) -> str:
        """Have ``write`` fill the folder of a new version, a model for instance, and commit it; returns the folder."""
        now = datetime.now(timezone.utc)
        version = f"{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/v={version}"
        write(path)
        commit = self.spark.createDataFrame([(name, version, path, fmt, now.replace(tzinfo=None), run_id)], _COMMIT_SCHEMA)
        commit.coalesce(1).write.parquet(f"{self.commit_log}/{version}")
        return path

    def start_run(self, run_key: str) -> str:
        """Resume the newest unfinished run with this key, or start a new one; returns its id."""
        runs = self._log(self.run_log, _RUN_SCHEMA)
        if runs is not None:
            last = runs.filter(F.col("run_key") == run_key).orderBy(F.desc("at")).limit(1).collect()
            if last:
                rid = last[0]["run_id"]
                finished = runs.filter((F.col("run_id") == rid) & (F.col("status") == "finished")).limit(1).collect()
                if not finished:
                    return rid
        rid = f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        self._mark(rid, run_key, "started")
        return rid

    def finished_run(self, run_key: str) -> str | None:
        """The newest finished run with this key, or None."""
        runs = self._log(self.run_log, _RUN_SCHEMA)
        if runs is None:
            return None
        done = runs.filter((F.col("run_key") == run_key) & (F.col("status") == "finished"))
        rows = done.orderBy(F.desc("at"), F.desc("run_id")).limit(1).collect()
        return rows[0]["run_id"] if rows else None

    def finish_run(self, run_id: str, run_key: str) -> None:
        self._mark(run_id, run_key, "finished")

    def _mark(self, run_id: str, run_key: str, status: str) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(run_id, run_key, status, now)], _RUN_SCHEMA)
        row.coalesce(1).write.parquet(f"{self.run_log}/{run_id}-{status}-{uuid.uuid4().hex[:8]}")

    def read(self, name: str, options: dict | None = None, run_id: str | None = None, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed version of a table (optionally within one run)."""
        row = self.current(name, run_id)
        if row is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        return self.spark.read.format(row["format"]).options(**(options or {})).load(row["path"], schema=schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version and return it read back, which also cuts the lineage."""
        return self.spark.read.parquet(self.write(name, df))
