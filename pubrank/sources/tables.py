"""Raw export tables, stage tables and the shared working folder.

Raw exports land as Parquet, one table per export. ``read_raw`` checks that the
columns a job needs exist before any work starts, so a renamed export fails fast.
Stage tables are written with Spark's committer: a folder holding ``_SUCCESS`` is a
complete stage.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# The eight raw exports and the columns the cleaning jobs read from each.
RAW_COLUMNS = {
    "app_records": ("record_no", "batch_no", "exported_at", "cells"),
    "genre_rows": ("app_ref", "genre"),
    "category_rows": ("app_id", "category", "overflow"),
    "tag_rows": ("app_id", "tag"),
    "description_rows": ("app_ref", "summary", "extensive", "about", "overflow"),
    "promo_rows": ("app_id", "header_image", "background", "screenshots", "movies"),
    "review_rows": ("record_no", "cells"),
    "insight_rows": (
        "app_id", "developer", "publisher", "owners_range", "price", "initial_price", "discount",
        "concurrent_users_yesterday", "languages", "genres", "average_forever", "average_2weeks",
        "median_forever", "median_2weeks", "batch_no", "exported_at",
    ),
}


class MissingColumnsError(ValueError):
    """A raw export lacks columns a job needs."""


class MissingWorkFolderError(RuntimeError):
    """A session on a cluster names no folder that all its machines share."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read one raw export and check it has the needed columns (all known ones by default)."""
    df = spark.read.parquet(table_path(data_dir, name))
    need = tuple(columns) if columns is not None else RAW_COLUMNS.get(name, ())
    missing = [c for c in need if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{name}: missing columns {missing}")
    return df


def validate_inputs(spark: SparkSession, data_dir: str, names=None) -> None:
    """Check every raw export a full refresh reads, before running any stage."""
    for name in names or RAW_COLUMNS:
        read_raw(spark, data_dir, name)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only when a session on a single machine names none (local runs, tests) is a fresh
    temporary folder made and registered as the checkpoint folder. On a cluster that
    would lose rows, as executors do not share their disks, so a job there fails.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise MissingWorkFolderError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="pubrank-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), *parts])


def input_fingerprint(*parts: str) -> str:
    """Short stable id of a job's inputs, used to keep state of different inputs apart."""
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark write (a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class Clustering(NamedTuple):
    """Rows with equal ``key`` lie in one of ``buckets`` parts, the same one in every table with this clustering,
    so Spark joins and groups such tables by key without moving their rows."""

    key: str
    buckets: int


def write_clustered(df: DataFrame, path: str, by: Clustering) -> None:
    name = f"writing_{uuid.uuid4().hex}"
    parts = df.repartition(by.buckets, by.key)
    parts.write.bucketBy(by.buckets, by.key).sortBy(by.key).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # the files stay, as the table names their folder itself


def read_clustered(spark: SparkSession, path: str, by: Clustering) -> DataFrame:
    """A table written by ``write_clustered``; the session's catalog learns how its rows lie."""
    name = f"clustered_{hashlib.sha1(path.encode()).hexdigest()}"
    columns = spark.read.parquet(path)._jdf.schema().toDDL()
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY ({by.key}) SORTED BY ({by.key}) INTO {by.buckets} BUCKETS LOCATION '{path}'")
    spark.catalog.refreshTable(name)  # its folder may have been written anew since the session first read it
    return spark.table(name)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a stage table. CSV gets a header (also when empty) and plain UTF-8."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", True).option("encoding", "UTF-8").option("emptyValue", "")
    w.save(path)


def file_system(spark: SparkSession, path: str):
    """Hadoop's path object for ``path`` and the file system it lies in."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def commit_table(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet",
                 single_file: bool = False, by: Clustering | None = None,
                 when_written: Callable[[str], object] | None = None) -> str:
    """Write ``df`` to a fresh sibling folder, call ``when_written`` with it and rename it to ``path``.

    Readers never see a half-written table, and nothing already at ``path`` is
    touched: when another writer committed first, this call's own folder is removed
    and the committed table stands. Returns the folder that holds the table.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    tmp = f"{parent}/_writing-{name}-{uuid.uuid4().hex[:12]}"
    if by:
        write_clustered(df, tmp, by)
    else:
        write_table(df.coalesce(1) if single_file else df, tmp, fmt)
    if when_written:
        when_written(tmp)
    src, fs = file_system(spark, tmp)
    dst, _ = file_system(spark, path)
    # A rename onto an existing folder would nest the folder inside it, so only rename
    # when the target is absent.
    if not fs.exists(dst) and fs.rename(src, dst):
        return path
    if is_complete(spark, path):
        fs.delete(src, True)
        return path
    return tmp


def write_stats(spark: SparkSession, stats: DataFrame, path: str) -> str:
    """Write a one-row statistics DataFrame as one JSON object in one file (once)."""
    if is_complete(spark, path):
        return path
    return commit_table(spark, stats, path, fmt="json", single_file=True)

