"""Publishing tables so that readers only ever see complete outputs.

A published table is a folder of versions, ``<table>/v=<version>/``, each a
complete Parquet write that Spark's committer marks with ``_SUCCESS`` when the
job commits. Readers take the greatest complete version. A write that stops
midway leaves a version without the marker, which readers ignore, and a rerun
simply publishes a new complete version; nothing is deleted, so an older
complete version stays readable until the new one is committed.

Versions are ordered by name: callers pass a sortable tag (a micro-batch id) or
get a UTC timestamp. Listing goes through Hadoop's FileSystem API, so any file
system the cluster can write works (HDFS, object stores, local disk).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
SUCCESS_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def new_version_tag() -> str:
    """A version tag that sorts after every earlier one from this clock."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the complete versions of a published table, oldest first."""
    fs, hpath, jvm = _fs_and_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                names.append(name)
    return sorted(names)


def version_path(table_dir: str, tag: str) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{tag}"


def _matches(name: str, tag: str) -> bool:
    base = f"{VERSION_PREFIX}{tag}"
    return name == base or name.startswith(base + ".")


def find_version(spark: SparkSession, table_dir: str, tag: str) -> str | None:
    """Path of the complete version published under ``tag``, if any."""
    for name in complete_versions(spark, table_dir):
        if _matches(name, tag):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def publish(df: DataFrame, table_dir: str, tag: str | None = None) -> str:
    """Write ``df`` as a new complete version of ``table_dir``; returns its path.

    With a ``tag`` that is already published the call does nothing, which makes
    a retried micro-batch or a rerun of the same step idempotent. A stopped
    earlier attempt under the same tag is left alone and a fresh folder
    ``v=<tag>.<suffix>`` (sorting right after it) is written instead.
    """
    spark = df.sparkSession
    tag = tag or new_version_tag()
    done = find_version(spark, table_dir, tag)
    if done is not None:
        return done
    path = version_path(table_dir, tag)
    if _exists(spark, path):
        path = f"{path}.{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return fs.exists(hpath)


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = complete_versions(spark, table_dir)
    return f"{table_dir.rstrip('/')}/{versions[-1]}" if versions else None


def read_published(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The latest complete version of a published table, or None if there is none."""
    path = latest_version_path(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


BATCH_PREFIX = "batch="


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> str:
    """Write ``df`` as the rows of micro-batch ``batch_id`` of an append-only table.

    A batch already written completely is not written again, so a replayed
    micro-batch adds nothing twice.
    """
    spark = df.sparkSession
    name = f"{BATCH_PREFIX}{batch_id:012d}"
    path = f"{table_dir.rstrip('/')}/{name}"
    fs, hpath, jvm = _fs_and_path(spark, path)
    if fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, SUCCESS_MARKER)):
        return path
    if fs.exists(hpath):
        path = f"{path}.{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def complete_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Complete batches of an append-only table: batch id -> folder."""
    fs, hpath, jvm = _fs_and_path(spark, table_dir)
    found: dict[int, str] = {}
    if not fs.exists(hpath):
        return found
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(BATCH_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                batch_id = int(name[len(BATCH_PREFIX):].split(".")[0])
                found.setdefault(batch_id, status.getPath().toString())
    return found


def read_appended(spark: SparkSession, table_dir: str, schema, after: int = -1) -> DataFrame:
    """Complete batches of an append-only table with ids above ``after`` (empty if none)."""
    paths = [p for b, p in sorted(complete_batches(spark, table_dir).items()) if b > after]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
