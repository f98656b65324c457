"""Validity spans of a changing attribute, such as each student's room over the upload log.

A span starts at a key's first record and at every record whose value
differs from the previous record's value (NULL is a value: two NULLs in a row
are no change). It is valid from its first record's sequence number until the
sequence number that starts the next span; the last span is current.

The stored history can be merged with new records incrementally: only keys
that appear in the new records are recomputed, from their open span and the
records after the last one already merged, so merging the same records again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.operators.events import utc_day
from roomledger.sources.keyed_tables import merge_keyed

SPAN_COLUMNS = ["id", "room", "valid_from", "valid_to", "is_current"]


def spans(records: DataFrame, key: str = "id", value: str = "room", seq: str = "upload_seq") -> DataFrame:
    """``(id, room, valid_from, valid_to, is_current, last_seq)`` from records with a non-null key."""
    w = Window.partitionBy(key).orderBy(seq)
    marked = records.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("id"),
        F.col(value).alias("room"),
        F.col(seq).alias("seq"),
        F.lag(F.col(value)).over(w).alias("_prev"),
        F.row_number().over(w).alias("_n"),
        F.max(F.col(seq)).over(Window.partitionBy(key)).alias("last_seq"),
    )
    starts = marked.filter((F.col("_n") == 1) | ~F.col("room").eqNullSafe(F.col("_prev")))
    nxt = Window.partitionBy("id").orderBy("seq")
    return starts.select(
        "id",
        "room",
        F.col("seq").alias("valid_from"),
        F.lead("seq").over(nxt).alias("valid_to"),
        "last_seq",
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_spans(history: DataFrame | None, records: DataFrame) -> DataFrame:
    """History after merging ``records`` ``(id, room, upload_seq)`` into ``history``.

    Records at or below a key's last merged sequence number are taken as
    already merged. Keys absent from ``records`` keep their spans unchanged.
    """
    records = records.filter(F.col("id").isNotNull()).select("id", "room", "upload_seq")
    if history is None:
        return spans(records)
    open_spans = history.filter("is_current").select(
        "id", F.col("room").alias("_open_room"), F.col("valid_from").alias("_open_from"), "last_seq"
    )
    fresh = records.join(open_spans, "id", "left").filter(
        F.col("last_seq").isNull() | (F.col("upload_seq") > F.col("last_seq"))
    )
    touched = fresh.select("id").distinct()
    seeds = open_spans.join(touched, "id", "left_semi").select(
        "id", F.col("_open_room").alias("room"), F.col("_open_from").alias("upload_seq")
    )
    redone = spans(seeds.unionByName(fresh.select("id", "room", "upload_seq")))
    kept = history.join(touched, "id", "left_anti")
    closed = history.join(touched, "id", "left_semi").filter(~F.col("is_current"))
    # Closed spans of a re-merged key keep their bounds; their last_seq follows the key's.
    closed = closed.drop("last_seq").join(
        redone.groupBy("id").agg(F.max("last_seq").alias("last_seq")), "id"
    )
    cols = SPAN_COLUMNS + ["last_seq"]
    return kept.select(*cols).unionByName(closed.select(*cols)).unionByName(redone.select(*cols))


def merge_history(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """Merge ``records`` into the history stored at ``path`` as a new version; returns it.

    Only the buckets of the ids in ``records`` are read and written.
    """
    return merge_keyed(spark, path, records, "id", merge_spans)


def daily_counts(
    records: DataFrame,
    key: str = "id",
    value: str = "room",
    seq: str = "upload_seq",
    ts: str = "loaded_at",
) -> DataFrame:
    """``(value, day, students)``: keys holding each value at the end of each UTC day.

    A key holds, at the end of a day, the value of its record with the
    greatest ``seq`` among those loaded (``ts``) by then; before its first
    record it holds nothing, and a NULL value counts for no room. Rows run
    from the first day a value is held to the last day of the records, for
    days on which at least one key holds it.

    Records are first reduced to the last one per key and day (a partial
    aggregate, so a key re-sent all day costs one row per map task), then
    each key's days become change events (+1 to the new value, -1 to the old
    one), summed per value and day. Windows therefore see at most one row
    per key and day, or per value and day, however busy a key is.
    """
    day = utc_day(ts)
    # max and max_by keep fixed-width buffers, so the aggregate stays hash-based.
    per_day = records.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k"), day.alias("day")).agg(
        F.max(seq).alias("_s"), F.max_by(value, seq).alias("_v")
    )
    by_key = Window.partitionBy("_k").orderBy("day")
    so_far = by_key.rowsBetween(Window.unboundedPreceding, 0)
    held = per_day.withColumn(
        "_state", F.struct(F.max_by("_v", "_s").over(so_far).alias("v"))
    ).withColumn("_prev", F.lag("_state").over(by_key))
    moved = held.filter(
        F.col("_prev").isNull() | ~F.col("_state.v").eqNullSafe(F.col("_prev.v"))
    )
    steps = moved.select(
        "day",
        F.inline(
            F.array(
                F.struct(F.col("_state.v").alias(value), F.lit(1).alias("d")),
                F.struct(F.col("_prev.v").alias(value), F.lit(-1).alias("d")),
            )
        ),
    ).filter(F.col(value).isNotNull())
    deltas = steps.groupBy(value, "day").agg(F.sum("d").alias("_d"))
    last_day = records.agg(F.max(day)).first()[0]
    by_room = Window.partitionBy(value).orderBy("day")
    runs = deltas.withColumn(
        "students", F.sum("_d").over(by_room.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_until", F.date_sub(F.lead("day").over(by_room), 1))
    filled = runs.filter(F.col("students") > 0).select(
        value,
        F.explode(F.sequence(F.col("day"), F.coalesce(F.col("_until"), F.lit(last_day)))).alias("day"),
        F.col("students").cast("bigint").alias("students"),
    )
    return filled
