"""Warehouse storage: layered Parquet tables replaced safely, append-only tables, and run folders.

A plain Parquet overwrite deletes the old files before the new ones are
complete, so a failed load would leave an empty table. Here every full
refresh writes a new version folder, and only after the write succeeds is a
commit record appended to the warehouse's commit log. Readers take the latest
committed version, so a failed load leaves the previous contents in place.
Commit records are tiny Parquet files, each written to a folder of its own, so
jobs that commit at the same time never share a folder; no file is ever
rewritten in place.

The warehouse root comes from the session: ``spark.layercake.warehouse`` if
set, otherwise a ``layercake`` folder under ``spark.sql.warehouse.dir``. On
a cluster both name shared storage.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOT_SETTING = "spark.layercake.warehouse"
#: With a file open for each partition value, a task needn't sort its rows by these before it writes them.
OPEN_FILES_SETTING, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", "200"

COMMITS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])

# Stands for every table of a layer in the record of a drop.
ALL_TABLES = "*"


def default_root(spark: SparkSession) -> str:
    root = spark.conf.get(ROOT_SETTING, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/layercake"


def checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, else ``fallback``."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (configured or fallback).rstrip("/")


def source_tag(source_dir: str) -> str:
    """A short, stable folder name for the warehouse built from ``source_dir``."""
    base = os.path.basename(source_dir.rstrip("/")) or "source"
    return f"{base}-{hashlib.sha1(source_dir.encode()).hexdigest()[:8]}"


def new_run_id() -> str:
    return _dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def started_at(run_id: str) -> _dt.datetime:
    """When the run began; the same for a run that was stopped and resumed."""
    return _dt.datetime.strptime(run_id.split("-")[0], "%Y%m%dT%H%M%S")


def attempt_id(run_id: str) -> str:
    """A folder name unique to one write attempt of a run, so a resumed run never meets a half-written folder."""
    return f"{run_id}-{uuid.uuid4().hex[:6]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materializes ``df`` in the session's checkpoint folder when one is set, so later passes read it back.

    Without a checkpoint folder the plan is returned unchanged and later
    passes recompute it.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def folders(version: dict) -> list[str]:
    """The folders that make up a committed version: one, or one for each part that is replaced by itself."""
    return version["path"].split("\n")


class Warehouse:
    """Layered tables under one root folder.

    Tables stored by month, year or status are written without sorting: the session's ``OPEN_FILES_SETTING`` is set
    unless it was before. It is never taken back, since another job may be writing meanwhile.
    """

    def __init__(self, spark: SparkSession, root: str):
        if spark.conf.get(OPEN_FILES_SETTING, "0") == "0":
            spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
        self.spark = spark
        self.root = root.rstrip("/")
        self._held: list[tuple] | None = None

    @contextmanager
    def one_commit(self) -> Iterator["Warehouse"]:
        """A view of this warehouse whose commits all take effect together when the block ends, or not at all if it fails.

        Inside the block its own tables are read as written; other readers keep those of before.
        """
        before = self._held or []
        own = Warehouse(self.spark, self.root)
        own._held = list(before)
        yield own
        new = own._held[len(before):]
        if self._held is None:
            self._write_commits(new)
        else:
            self._held += new

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """The session's warehouse for tables loaded from ``source_dir``."""
        return cls.for_session(spark, source_tag(source_dir))

    @classmethod
    def for_session(cls, spark: SparkSession, name: str | None = None) -> "Warehouse":
        root = default_root(spark)
        return cls(spark, f"{root}/{name}" if name else root)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # Versioned tables -------------------------------------------------------------------------------

    def _commit_log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMITS).option("recursiveFileLookup", "true").parquet(self.path("_commits"))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current(self, layer: str, name: str, version: str | None = None) -> dict | None:
        """The latest committed version of a table as a dict, or None; with ``version``, the one that run wrote."""
        for record in reversed(self._held or []):
            if record[:2] == (layer, name) and version in (None, record[2]):
                return dict(zip(COMMITS.fieldNames(), record))
        log = self._commit_log()
        if log is None:
            return None
        named = F.col("table_name") == name
        wanted = named | (F.col("table_name") == ALL_TABLES) if version is None else named & (F.col("version") == version)
        rows = (log.where((F.col("layer") == layer) & wanted)
                .orderBy(F.col("committed_at").desc(), F.col("version").desc()).limit(1).collect())
        return rows[0].asDict() if rows and rows[0]["table_name"] != ALL_TABLES else None

    def read(self, layer: str, name: str, version: str | None = None) -> DataFrame:
        cur = self.current(layer, name, version)
        if cur is None:
            raise LookupError(f"{layer}.{name} has no committed version under {self.root}")
        return self.spark.read.parquet(*folders(cur))

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def write_version(self, layer: str, name: str, df: DataFrame, run_id: str,
                      partition_by: list[str] | None = None) -> tuple[str, int]:
        """Writes ``df`` as a new, not yet committed version; returns its path and row count.

        The row count is observed during the write, without a second pass.
        """
        path = self.path(layer, name, f"version={attempt_id(run_id)}")
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path, int(obs.get["rows"])

    def commit(self, layer: str, name: str, version: str, path: str, rows: int) -> None:
        record = (layer, name, version, path, rows)
        if self._held is None:
            self._write_commits([record])
        else:
            self._held.append(record)

    def _write_commits(self, records: list[tuple]) -> None:
        """Writes all ``records`` as one file, so that readers see either all of them or none."""
        now = _dt.datetime.now()
        timed = [(*r, now + _dt.timedelta(microseconds=k)) for k, r in enumerate(records)]
        if timed:
            self.spark.createDataFrame(timed, COMMITS).coalesce(1).write.parquet(self.path("_commits", uuid.uuid4().hex))

    def versions_since(self, layer: str, name: str, version: str, minutes: int = 10) -> list[dict]:
        """Versions of a table committed since ``version`` was, none from before a drop of the layer.

        Clocks of other machines may differ, so those of the last ``minutes`` before it are included.
        """
        log = self._commit_log()
        if log is None:
            return []
        own = log.where((F.col("layer") == layer) & F.col("table_name").isin(name, ALL_TABLES))
        start = own.where(F.col("version") == version).agg(F.min("committed_at")).first()[0]
        if start is None:
            return []
        late = own.where(F.col("committed_at") > start - _dt.timedelta(minutes=minutes)).orderBy("committed_at").collect()
        dropped = max((k for k, r in enumerate(late, 1) if r["table_name"] == ALL_TABLES), default=0)
        return [r.asDict() for r in late[dropped:]]

    def drop_layers(self, layers: Sequence[str]) -> None:
        """Drops every table of ``layers``: readers no longer find them. Their files are left to the storage's cleaning."""
        run_id = new_run_id()
        self._write_commits([(layer, ALL_TABLES, run_id, "", 0) for layer in layers])

    def replace(self, layer: str, name: str, df: DataFrame, run_id: str,
                partition_by: list[str] | None = None) -> int:
        """Replaces a table whole: writes a new version, then commits it. Returns the rows written."""
        path, rows = self.write_version(layer, name, df, run_id, partition_by)
        self.commit(layer, name, run_id, path, rows)
        return rows

    def define_table(self, layer: str, name: str, schema: T.StructType, run_id: str) -> None:
        """Creates a table empty with ``schema``, replacing its current version if there is one."""
        self.replace(layer, name, self.spark.createDataFrame([], schema), run_id)

    # Committed appends ------------------------------------------------------------------------------

    def append_version(self, layer: str, name: str, df: DataFrame, run_id: str,
                       partition_by: list[str] | None = None) -> tuple[str, int]:
        """Adds ``df`` to an append-only table as one committed load; returns its path and row count.

        Readers see a load only after its commit record exists, so a load that
        fails half-way adds nothing.
        """
        path, rows = self.write_version(layer, name, df, run_id, partition_by)
        self.commit(f"{layer}+", name, run_id, path, rows)
        return path, rows

    def committed_paths(self, layer: str, name: str) -> list[str]:
        log = self._commit_log()
        if log is None:
            return []
        rows = log.where((F.col("layer") == f"{layer}+") & (F.col("table_name") == name)).select("path").collect()
        return sorted(r["path"] for r in rows)

    def read_versions(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        """Every committed load of an append-only table; empty with ``schema`` when there is none."""
        paths = self.committed_paths(layer, name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(layer, name)).parquet(*paths)

    # Append-only tables -----------------------------------------------------------------------------

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Adds rows in a folder of their own, so that several jobs can append at the same time."""
        df.write.parquet(self.path(layer, name, uuid.uuid4().hex))

    def read_appended(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema).option("recursiveFileLookup", "true")
        try:
            return reader.parquet(self.path(layer, name))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
