"""Streaming check-in jobs: exactly-once dedup, hourly counts and late-arrival split.

Check-ins arrive as files in ``received_at`` order.

1. **Dedup.** A streaming aggregation per ``event_id`` keeps the earliest received
   copy in Spark's state store, below the checkpoint. Each micro-batch meets only the
   state of its own events, so its cost does not grow with the stored history.
   Events never seen before are written to the partition ``batch=<id>`` of the events
   table with dynamic partition overwrite, so a batch replayed after a failure
   rewrites its own partition instead of appending twice.
2. **Results.** The UTC days touched by the batch's new events are recomputed
   from the stored events of just those days (the table is partitioned by
   day, so only they are read) and overwrite their day partitions of the
   result tables. A late event updates its own hour or day, however late.

Progress and seen events live in the streaming checkpoint on shared storage, results in
tables, so the query survives the loss of executors and restarts anywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.events import utc_day, utc_hour

# An event is late when it arrives more than an hour after it happened.
LATE_AFTER_SECONDS = 3600

# Seen events outgrow the memory of the executors, so their state is kept on disk. A batch saves
# what it changed in the state, not the files that hold it.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

CHECKIN_SCHEMA = (
    "event_id bigint, student_id bigint, app string, app_version string, os string, "
    "checkin_at timestamp, received_at timestamp"
)
EVENTS_SCHEMA = CHECKIN_SCHEMA + ", day date, batch bigint"
HOURLY_SCHEMA = "app string, hour timestamp, events bigint, students bigint, day date"
DAILY_LATE_SCHEMA = "app string, on_time bigint, late bigint, max_delay_s bigint, day date"
CHECKIN_COLUMNS = ["event_id", "student_id", "app", "app_version", "os", "checkin_at", "received_at"]


def state_partitions(spark: SparkSession) -> int:
    """How many parts the seen events are kept in: one per core, at most ``spark.sql.shuffle.partitions``.

    Every batch opens and saves each part, however few events it has for it. The first
    batch settles their number for as long as the checkpoint is used.
    """
    return min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def first_copies(stream: DataFrame) -> DataFrame:
    """Each event of a micro-batch as first received, with ``_new``: no earlier batch had it.

    All rows of a micro-batch carry one and the same processing time. An event whose
    first and last processing times are equal has come in this batch only.
    """
    copy = F.struct(*CHECKIN_COLUMNS)
    seen = stream.withColumn("_at", F.current_timestamp()).groupBy("event_id").agg(
        F.min_by(copy, "received_at").alias("_copy"), F.min("_at").alias("_first"), F.max("_at").alias("_last")
    )
    return seen.select("_copy.*", (F.col("_first") == F.col("_last")).alias("_new"))


def store_new_events(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Append the new events of a batch of :func:`first_copies` to ``<root>/events``; returns them.

    The rows returned can be read until the next batch is stored.

    They are written as they come from the state first. Dealing them out to their days is
    then an ordinary query of ``spark``, which sizes its tasks by the rows of each day.
    """
    batch.filter("_new").drop("_new").write.mode("overwrite").parquet(f"{root}/_fresh")
    fresh = _read(spark, f"{root}/_fresh", CHECKIN_SCHEMA).withColumn("day", utc_day("checkin_at"))
    fresh = fresh.withColumn("batch", F.lit(batch_id).cast("bigint"))
    _overwrite_partitions(fresh.hint("rebalance", "day"), f"{root}/events", "day", "batch")
    return fresh


def touched_days(new_events: DataFrame) -> list:
    """UTC days of the batch's new events; a short list, one value per calendar day."""
    return [r["day"] for r in new_events.select("day").distinct().filter("day is not null").collect()]


def hourly_counts(events: DataFrame) -> DataFrame:
    """``(app, hour, events, students, day)`` over unique events."""
    return (
        events.withColumn("hour", utc_hour("checkin_at"))
        .groupBy("app", "hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("student_id").alias("students"),
        )
        .withColumn("day", utc_day("hour"))
    )


def late_split(events: DataFrame, late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    """``(app, day, on_time, late, max_delay_s)`` over unique events."""
    delay = F.unix_micros("received_at") - F.unix_micros("checkin_at")
    late = delay > F.lit(late_after_s * 1_000_000)
    return events.groupBy("app", utc_day("checkin_at").alias("day")).agg(
        F.count(F.when(~late, 1)).alias("on_time"),
        F.count(F.when(late, 1)).alias("late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


def late_events(events: DataFrame, late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    delay = F.unix_micros("received_at") - F.unix_micros("checkin_at")
    return events.filter(delay > F.lit(late_after_s * 1_000_000))


def _refresh(events_path: str, days: list, result_path: str, compute: Callable[[DataFrame], DataFrame], spark):
    """Recompute the result rows of ``days`` from the stored events of those days."""
    if not days:
        return
    # Only the folders of these days are listed, however many days and batches are stored.
    reader = spark.read.schema(EVENTS_SCHEMA).option("basePath", events_path)
    events = reader.parquet(*[f"{events_path}/day={day}" for day in days])
    result = compute(events)
    if "day" not in result.columns:
        raise ValueError("result must carry a day column")
    _overwrite_partitions(result, result_path, "day")


def run_checkin_stream(
    stream: DataFrame,
    root: str,
    hourly: bool = True,
    daily_late: bool = True,
) -> None:
    """Process every check-in file available now, then stop; rerun to continue.

    ``stream`` is a streaming DataFrame of check-ins in ``received_at``
    order. Writes ``<root>/events`` (unique events), ``<root>/hourly``,
    ``<root>/daily_late`` and the side table ``<root>/late_events``;
    ``<root>/_checkpoint`` holds the progress and the seen events.
    """
    spark = stream.sparkSession
    events_path = f"{root}/events"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        new = store_new_events(spark, batch, batch_id, root)
        days = touched_days(new) if hourly or daily_late else []
        if daily_late:
            _overwrite_partitions(
                late_events(new).withColumn("batch", F.lit(batch_id).cast("bigint")),
                f"{root}/late_events",
                "batch",
            )
            _refresh(events_path, days, f"{root}/daily_late", late_split, spark)
        if hourly:
            _refresh(events_path, days, f"{root}/hourly", hourly_counts, spark)

    settings = STATE_STORE | {"spark.sql.shuffle.partitions": str(state_partitions(spark))}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = (
            first_copies(stream)
            .writeStream.foreachBatch(each_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    query.awaitTermination()


def read_checkin_files(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of check-in Parquet files under ``landing`` in arrival order."""
    reader = spark.readStream.schema(CHECKIN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def stored_events(spark: SparkSession, root: str) -> DataFrame:
    """Unique events stored so far."""
    return _read(spark, f"{root}/events", EVENTS_SCHEMA).select(*CHECKIN_COLUMNS)


def stored_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts per app as of the last processed batch."""
    return _read(spark, f"{root}/hourly", HOURLY_SCHEMA).select("app", "hour", "events", "students")


def stored_daily_late(spark: SparkSession, root: str) -> DataFrame:
    """On-time and late counts per app and day as of the last processed batch."""
    return _read(spark, f"{root}/daily_late", DAILY_LATE_SCHEMA).select(
        "app", "day", "on_time", "late", "max_delay_s"
    )


def stored_late_events(spark: SparkSession, root: str) -> DataFrame:
    """The side table of late events."""
    return _read(spark, f"{root}/late_events", CHECKIN_SCHEMA + ", batch bigint")
