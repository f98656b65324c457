"""Upload batches loaded as units: a batch is stored whole, or refused whole with its violations.

Whether a batch may load depends on what earlier batches stored. Batches are therefore settled in
passes: each pass decides every batch that no undecided earlier one can still affect, however many
those are, and later passes read the keys of the undecided rest only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.operators.rules import room_flags, stored_rooms, stored_students, student_value_flags
from roomledger.sources.json_uploads import few_bodies_at_once, inspect_files
from roomledger.sources.tables import read_table


def last_valid_files(files: DataFrame) -> DataFrame:
    """``batch_id, kind, arrived_at, recs``: per batch and kind the valid file that arrived last.

    The greater file name wins a tie. Where no file is valid, ``recs`` is NULL.
    """
    place = F.when(F.col("valid"), F.struct("arrived_at", "file_name"))
    judged = inspect_files(files.filter("batch_id is not null"))
    return judged.groupBy("batch_id", "kind").agg(
        F.max_by("recs", place).alias("recs"), F.max(place)["arrived_at"].alias("arrived_at")
    )


def batch_records(files: DataFrame, complete: DataFrame) -> DataFrame:
    """Records of complete batches with ``_bad``, the rules each breaks within its batch.

    ``at`` is the batch's place in the order of arrival; ``away`` marks students whose room is
    not in the batch's own rooms file.
    """
    records = files.join(complete.select("batch_id", "at"), "batch_id").select("batch_id", "at", "kind", F.inline("recs"))
    nothing = {"birthday": F.lit(None).cast("string"), "room": F.lit(None).cast("long"), "sex": F.lit(None).cast("string")}
    rooms = room_flags(records.filter("kind = 'rooms'").withColumns(nothing))
    rows = rooms.unionByName(student_value_flags(records.filter("kind = 'students'")))
    rows = rows.select("batch_id", "at", F.col("kind").alias("table"), "id", "name", "birthday", "room", "sex", "_bad")

    key = ["batch_id", "table", "id"]
    repeated = rows.filter("id is not null").groupBy(*key).agg((F.count("*") > 1).alias("_repeated"))
    duplicate = F.array(F.struct(F.lit("duplicate").alias("rule"), F.lit("id").alias("column")))
    rows = rows.join(repeated.filter("_repeated"), key, "left").withColumn(
        "_bad", F.when(F.col("_repeated"), F.concat("_bad", duplicate)).otherwise(F.col("_bad"))
    )
    own = repeated.filter("table = 'rooms'").select("batch_id", F.col("id").alias("room"), F.lit(True).alias("_own"))
    return rows.join(own, ["batch_id", "room"], "left").withColumn(
        "away", F.col("room").isNotNull() & F.col("_own").isNull()
    ).drop("_own", "_repeated")


def settle_batches(asks: DataFrame, folder: str) -> DataFrame:
    """``table, id, stored_at``: the keys that loaded batches store, with the place of the batch.

    ``asks (batch_id, at, table, id, own)`` lists the keys that each batch brings (``own``) and the
    rooms it needs from earlier ones. A batch loads if nothing it brings is stored and all it needs is.
    """
    spark = asks.sparkSession
    schema = asks.select("batch_id", "at", "table", "id", "own").schema.add("outcome", "string")
    passes: list[str] = []
    while True:
        settled = spark.read.schema(schema).parquet(*passes) if passes else spark.createDataFrame([], schema)
        stored = settled.filter("own and outcome = 'loaded'").select("table", "id", F.col("at").alias("stored_at"))
        if passes:
            asks = spark.read.schema(schema).parquet(passes[-1]).filter("outcome = 'waits'").drop("outcome")
        if asks.isEmpty():
            return stored
        first = asks.filter("own").groupBy("table", "id").agg(F.min("at").alias("first"))
        seen = asks.join(first, ["table", "id"], "left").join(stored, ["table", "id"], "left")
        there = F.coalesce(F.col("stored_at") < F.col("at"), F.lit(False))
        may_come = ~there & F.coalesce(F.col("first") < F.col("at"), F.lit(False))
        refused = F.when(F.col("own"), there).otherwise(~there & ~may_come)
        outcome = F.when(F.bool_or(refused), "refused").when(F.bool_or(may_come), "waits").otherwise("loaded")
        decided = seen.groupBy("batch_id").agg(outcome.alias("outcome"))
        passes.append(f"{folder}/{len(passes)}")
        asks.join(decided, "batch_id").select(*schema.names).write.parquet(passes[-1])


def with_stored_rules(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Records whose ``_bad`` also names ids stored before their batch, and rooms that were not."""
    before = F.coalesce(F.col("stored_at") < F.col("at"), F.lit(False))
    flag = lambda rule, column: F.array(F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column")))
    add = lambda failed, new: F.when(failed, F.concat("_bad", new)).otherwise(F.col("_bad"))
    rows = records.join(stored, ["table", "id"], "left").withColumn("_bad", add(before, flag("stored", "id")))
    rooms = stored.filter("table = 'rooms'").select(F.col("id").alias("room"), "stored_at")
    rows = rows.drop("stored_at").join(rooms, "room", "left")
    return rows.withColumn("_bad", add(F.col("away") & ~before, flag("foreign_key", "room"))).drop("stored_at")


def load_batches(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Load upload batches in order of arrival, from empty tables, refusing each that breaks a table rule.

    ``files`` has ``file_name, batch_id, kind, arrived_at, body``. A batch counts as arrived with the
    later of its two files. Below ``out``, overwriting: the tables ``rooms`` and ``students``;
    ``violations`` with each broken rule of the refused batches; ``incomplete`` with the batches that lack
    a valid file of either kind. Returns ``batch_id, outcome, rooms, students, bad_rooms, bad_students``.
    """
    folder = run_folder(spark, "load_batches")
    with few_bodies_at_once(spark):
        last_valid_files(files).write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    has = lambda kind: F.coalesce(F.bool_or((F.col("kind") == kind) & F.col("recs").isNotNull()), F.lit(False))
    batches = files.groupBy("batch_id").agg(
        (~has("rooms")).alias("no_rooms"), (~has("students")).alias("no_students"), F.max("arrived_at").alias("arrived_at")
    )
    batches.filter("no_rooms or no_students").drop("arrived_at").write.mode("overwrite").parquet(f"{out}/incomplete")
    complete = batches.filter("not no_rooms and not no_students").select("batch_id", F.struct("arrived_at", "batch_id").alias("at"))

    batch_records(files, complete).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    sound = records.join(records.filter("size(_bad) > 0").select("batch_id").distinct(), "batch_id", "left_anti")
    brought = sound.select("batch_id", "at", "table", "id", F.lit(True).alias("own"))
    needed = sound.filter("away").select("batch_id", "at", F.lit("rooms").alias("table"), F.col("room").alias("id"), F.lit(False).alias("own"))
    brought.union(needed.distinct()).write.parquet(f"{folder}/asks")
    stored = settle_batches(spark.read.parquet(f"{folder}/asks"), f"{folder}/passes")

    with_stored_rules(records, stored).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    bad = F.size("_bad") > 0
    count = lambda which, name: F.count_if(which).alias(name)
    per_batch = judged.groupBy("batch_id").agg(
        count(F.col("table") == "rooms", "rooms"), count(F.col("table") == "students", "students"),
        count((F.col("table") == "rooms") & bad, "bad_rooms"), count((F.col("table") == "students") & bad, "bad_students"),
    )
    result = complete.select("batch_id").join(per_batch, "batch_id", "left").fillna(0)
    refused = F.col("bad_rooms") + F.col("bad_students") > 0
    result = result.select("batch_id", F.when(refused, "refused").otherwise("loaded").alias("outcome"), *per_batch.columns[1:])
    result.write.parquet(f"{folder}/result")
    result = spark.read.parquet(f"{folder}/result")

    judged.select("batch_id", "table", F.col("id").alias("key"), F.inline("_bad")).write.mode("overwrite").parquet(f"{out}/violations")
    kept = judged.join(result.filter("outcome = 'loaded'"), "batch_id", "left_semi")
    stored_rooms(kept.filter("table = 'rooms'")).write.mode("overwrite").parquet(f"{out}/rooms")
    stored_students(kept.filter("table = 'students'")).write.mode("overwrite").parquet(f"{out}/students")
    return result


def batches_append(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Outcome of loading every complete upload batch as one unit, in order of arrival."""
    return load_batches(spark, read_table(spark, base, "upload_files"), out or run_folder(spark, "batches_append"))
