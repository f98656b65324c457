"""Latest record per key: the "current" view of an upload log, and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.sources.keyed_tables import merge_keyed


def latest_per_key(df: DataFrame, key: str, seq: str) -> DataFrame:
    """Keep, for every non-null ``key``, the row with the greatest ``seq``.

    Rows with a NULL key are dropped. ``row_number() = 1`` lets Spark insert a
    partial per-key limit before the shuffle, so each key sends at most one
    row per map task over the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(seq).desc())
    return (
        df.filter(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def current_rooms(room_uploads: DataFrame) -> DataFrame:
    """Current rooms ``(id, name, upload_seq)``: the latest upload of each id."""
    return latest_per_key(room_uploads.select("id", "name", "upload_seq"), "id", "upload_seq")


STUDENT_FIELDS = ["id", "birthday", "name", "room", "sex", "upload_seq"]


def current_students(student_uploads: DataFrame) -> DataFrame:
    """Current students: the latest upload of each id, values as sent."""
    return latest_per_key(student_uploads.select(*STUDENT_FIELDS), "id", "upload_seq")


def upsert_latest(
    spark: SparkSession, updates: DataFrame, path: str, key: str, seq: str, buckets: int | None = None
) -> DataFrame:
    """Merge ``updates`` into the table stored at ``path``; the greatest ``seq`` of a key wins.

    Only the buckets that the updated keys fall into are read and written, see
    :mod:`roomledger.sources.keyed_tables`. Re-applying the same updates, in any batches,
    gives the same rows, and a job killed half way leaves the previous version in place.
    """

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return latest_per_key(new if stored is None else stored.unionByName(new), key, seq)

    return merge_keyed(spark, path, updates, key, merge, buckets)
