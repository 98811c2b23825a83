"""Publish a job's tables as one complete, never-overwritten snapshot.

Parquet has no transactions, so a job writes every table of its snapshot
into a new folder and writes a manifest last. Readers only use folders with
a manifest; a run stopped midway leaves the previous snapshot untouched and
its own folder unpublished.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from lumicat import schemas

MANIFEST = "_manifest"

# Declared schemas of the tables a snapshot may hold.
SNAPSHOT_SCHEMAS = {
    "files": schemas.FILES,
    "file_paths": schemas.FILE_PATHS,
    "store": schemas.STORE,
    "plan": schemas.PLAN,
    "errors": schemas.ERRORS,
    "retired": schemas.RETIRED,
    "imports": schemas.IMPORTS,
}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly in ``path``; none when it does not exist."""
    fs, p = _fs_path(spark, path)
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def new_snapshot_folder(root: str) -> str:
    """A fresh folder name below ``root``, ordered by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write ``tables`` under ``folder`` and then the manifest; return the
    tables read back from storage."""
    if exists(spark, folder):
        raise FileExistsError(f"snapshot folder already exists: {folder}")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    names = sorted(tables)
    spark.createDataFrame([(",".join(names), dt.datetime.now(dt.timezone.utc).isoformat())],
                          "tables string, published_at string") \
        .coalesce(1).write.mode("errorifexists").json(f"{folder}/{MANIFEST}")
    return read_snapshot(spark, folder, names)


def is_published(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{MANIFEST}/_SUCCESS")


def read_snapshot(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """The tables of a published snapshot, read with their declared schemas."""
    if not is_published(spark, folder):
        raise FileNotFoundError(f"no published snapshot at {folder}")
    return {n: spark.read.schema(SNAPSHOT_SCHEMAS[n]).parquet(f"{folder}/{n}") for n in names}


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest published snapshot folder below ``root``, if any."""
    folders = sorted(f for f in list_folders(spark, root) if f.rsplit("/", 1)[1].startswith("snapshot-"))
    for folder in reversed(folders):
        if is_published(spark, folder):
            return folder
    return None
