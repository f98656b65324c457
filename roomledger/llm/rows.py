"""Rows with a key of their own, for tables whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keys up to this number (about 100 MB) are sent to every task rather than shuffling the texts.
BROADCAST_KEYS = 4_000_000


def held_out() -> Column:
    """True for one document in five, by a checksum of its ``doc_id``: labels of these are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def free_name(docs: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as it takes to be no column of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def have_own_ids(docs: DataFrame) -> bool:
    """Whether every row has a ``doc_id`` that no other row has."""
    ids = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).count()
    return ids.filter("doc_id is null or count > 1").isEmpty()


def keyed_rows(docs: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """The rows with a number that no other row has, and the name of its column.

    Where every row has a ``doc_id`` of its own, that is the number. Else the rows are numbered
    and stored below ``folder``, since a number given anew at each read could fall to another row.
    """
    name = free_name(docs, "_row")
    if have_own_ids(docs):
        return docs.withColumn(name, F.col("doc_id").cast("long")), name
    return _numbered_rows(docs, name, folder), name


def _numbered_rows(docs: DataFrame, name: str, folder: str) -> DataFrame:
    docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    return docs.sparkSession.read.parquet(f"{folder}/rows")


def stable_rows(docs: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """The rows with a number that depends on what they hold alone, and the name of its column.

    Where every row has a ``doc_id`` of its own, that is the number. Else it is a hash of id, text,
    source and place among equal rows. Which of some equal rows gets which number does not matter, so
    the same rows always make the same table, however they are stored.
    """
    name = free_name(docs, "_number")
    if have_own_ids(docs):
        return docs.withColumn(name, F.col("doc_id").cast("long")), name
    key = free_name(docs, "_row")
    rows = _numbered_rows(docs, key, folder)
    content = F.xxhash64(F.col("doc_id").cast("string"), "text", F.col("source").cast("string"))
    lying = rows.select(key, content.alias("content"), F.shiftright(key, 33).alias("part"))
    # Equal rows are counted where they lie first, so that no task gets all of them.
    earlier = Window.partitionBy("content").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lying.groupBy("content", "part").count()
    parts = parts.select("content", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    here = F.row_number().over(Window.partitionBy("content", "part").orderBy(key))
    placed = lying.withColumn("here", here).join(parts, ["content", "part"])
    numbers = placed.select(key, F.xxhash64("content", F.col("before") + F.col("here")).alias(name))
    return rows.join(numbers, key).drop(key), name


def without_rows(rows: DataFrame, key: str, dropped: DataFrame, folder: str) -> DataFrame:
    """The ``rows`` of :func:`keyed_rows` but those whose ``key`` is in ``dropped``, without that column."""
    dropped.write.parquet(f"{folder}/dropped")
    dropped = rows.sparkSession.read.parquet(f"{folder}/dropped")
    if dropped.count() <= BROADCAST_KEYS:
        dropped = F.broadcast(dropped)
    return rows.join(dropped, key, "left_anti").drop(key)
