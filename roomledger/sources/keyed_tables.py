"""Stored tables that are merged in place: buckets of a key, of which a merge rewrites only some.

Rows lie in buckets by a hash of their key. A merge reads the buckets that its new rows
fall into, writes them anew below ``data``, and then writes a new version of the table:
a list that names each bucket's folder, below ``versions``. Buckets it did not touch keep
their files. Readers take the newest complete version, so a merge that is stopped half way
changes nothing, and a version stays readable while the next one is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Merges the stored rows of some buckets, None if there are none yet, with new rows of these buckets.
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def _subfolders(spark: SparkSession, path: str, holding: str = "") -> list[str]:
    """Names of the folders in ``path`` that hold a file named ``holding``; none if there is no such path."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()] if fs.exists(root) else []
    return [f.getName() for f in found if not holding or fs.exists(hadoop.Path(f, holding))]


def _numbers(versions: list[str]) -> list[int]:
    return [int(name.removeprefix("v=")) for name in versions]


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest complete version of the table at ``path``, if any."""
    return max(_numbers(_subfolders(spark, f"{path}/versions", "_SUCCESS")), default=None)


def bucket_folders(spark: SparkSession, path: str, version: int) -> tuple[int, dict[int, str]]:
    """Number of buckets of the table, and the folder of each that has rows in ``version``."""
    rows = spark.read.schema("buckets int, bucket int, folder string").json(f"{path}/versions/v={version}").collect()
    return rows[0]["buckets"], {r["bucket"]: r["folder"] for r in rows if r["folder"] is not None}


def bucket_of(key: str, buckets: int) -> Column:
    """Bucket of a key. It is the task that a shuffle by ``key`` over as many partitions brings the row to."""
    return F.pmod(F.hash(key), F.lit(buckets))


def read_keyed(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """The table at ``path``, in its newest version unless told; None if it was never written."""
    version = latest_version(spark, path) if version is None else version
    if version is None:
        return None
    _, folders = bucket_folders(spark, path, version)
    if not folders:
        return spark.read.parquet(f"{path}/empty")
    return spark.read.parquet(*[f"{path}/{folder}" for folder in folders.values()])


def merge_keyed(
    spark: SparkSession, path: str, updates: DataFrame, key: str, merge: Merge, buckets: int | None = None
) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` as its next version; returns the whole table.

    ``merge`` gets the stored rows of the touched buckets and the updates, and returns these buckets'
    new rows, which must keep their ``key``. Updates without a key are left out. A new table gets
    ``buckets`` buckets, by default as many as the session's shuffles have partitions. Merges of one
    table must follow one another.
    """
    version = latest_version(spark, path)
    updates = updates.filter(F.col(key).isNotNull())
    if version is None:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        folders, stored = {}, None
        touched = list(range(buckets))
    else:
        buckets, folders = bucket_folders(spark, path, version)
        touched = [r["bucket"] for r in updates.select(bucket_of(key, buckets).alias("bucket")).distinct().collect()]
        there = [f"{path}/{folders[b]}" for b in touched if b in folders]
        stored = spark.read.parquet(*there) if there else None
    if not touched:
        return read_keyed(spark, path, version)

    run = f"data/{uuid.uuid4().hex}"
    merged = merge(stored, updates)
    merged.withColumn("_bucket", bucket_of(key, buckets)).write.partitionBy("_bucket").parquet(f"{path}/{run}")
    written = _subfolders(spark, f"{path}/{run}")
    folders = {b: f for b, f in folders.items() if b not in set(touched)}
    folders |= {int(name.removeprefix("_bucket=")): f"{run}/{name}" for name in written}
    if not folders:
        spark.createDataFrame([], merged.schema).write.mode("ignore").parquet(f"{path}/empty")
    rows = [(buckets, b, f) for b, f in folders.items()] or [(buckets, None, None)]
    listed = spark.createDataFrame(rows, "buckets int, bucket int, folder string")
    # A merge that was stopped while it wrote its list has used up a number.
    number = max(_numbers(_subfolders(spark, f"{path}/versions")), default=-1) + 1
    listed.coalesce(1).write.json(f"{path}/versions/v={number}")
    return spark.read.schema(merged.schema).parquet(*[f"{path}/{f}" for f in folders.values() or ["empty"]])
