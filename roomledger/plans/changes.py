"""Jobs that apply room admin changes (deletes and re-keys) to the current tables.

Students refer to rooms by id and do not follow a re-keyed room: when a room
is deleted or takes a new id, every student whose room is that id gets a NULL
room, as a foreign key declared ``ON DELETE SET NULL ON UPDATE SET NULL``
behaves. Each job writes its resulting tables under the shared folder named by
``spark.checkpoint.dir`` and returns a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.config import checkpoint_root, run_folder
from roomledger.operators.changes import (
    APPLIED,
    normalize_changes,
    replay,
)
from roomledger.operators.constraints import key_violations
from roomledger.operators.relations import refers
from roomledger.plans.reports import load_current
from roomledger.sources.tables import read_table


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def delete_rooms(rooms: DataFrame, students: DataFrame, deleted_ids: DataFrame):
    """Remove rooms whose id is in ``deleted_ids`` and null the room of their students.

    Returns ``(rooms, students, removed)``: the rooms left, the students with
    their room set to NULL where it was removed, and the removed room ids.
    Unknown ids remove nothing.
    """
    ids = deleted_ids.select(F.col(deleted_ids.columns[0]).alias("_gone")).distinct()
    removed = rooms.select("id").join(ids, F.col("id") == F.col("_gone"), "left_semi")
    kept = rooms.join(removed.select(F.col("id").alias("_gone")), F.col("id") == F.col("_gone"), "left_anti")
    hit = removed.select(F.col("id").alias("_hit"))
    nulled = students.join(hit, refers(F.col("room"), F.col("_hit"), F.col("id")), "left").withColumn(
        "room", F.when(F.col("_hit").isNull(), F.col("room"))
    ).drop("_hit")
    return kept, nulled, removed


def on_delete_set_null(spark: SparkSession, base: str) -> DataFrame:
    """Delete the rooms named by delete changes; their students get a NULL room.

    Writes the rooms left and the updated students; returns one row per
    current student with its room afterwards and the number of rooms removed.
    """
    rooms, students = load_current(spark, base)
    changes = normalize_changes(read_table(spark, base, "room_changes"))
    deleted_ids = changes.filter(F.col("action") == "delete").select("room_id")
    kept, nulled, removed = delete_rooms(rooms, students, deleted_ids)
    out = run_folder(spark, "on_delete_set_null")
    _write(kept, f"{out}/rooms")
    stored = _write(nulled, f"{out}/students")
    n_removed = removed.count()
    return stored.select(
        F.col("id").alias("student_id"), "room", F.lit(n_removed).cast("bigint").alias("deleted_rooms")
    )


def latest_mapping(changes: DataFrame) -> DataFrame:
    """``(old_id, new_id)`` from re-key changes: the latest change per room wins."""
    w = Window.partitionBy("room_id").orderBy(F.col("changed_at").desc(), F.col("change_id").desc())
    rekeys = normalize_changes(changes).filter(
        (F.col("action") == "rekey") & F.col("new_id").isNotNull()
    )
    return (
        rekeys.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(F.col("room_id").alias("old_id"), "new_id")
    )


def rekey_rooms(rooms: DataFrame, students: DataFrame, mapping: DataFrame):
    """Give mapped rooms their new id once; students of every re-keyed room get a NULL room.

    Returns ``(rooms, students)``; rooms carry ``old_id`` and may clash on id.
    """
    moved = rooms.join(mapping, rooms["id"] == mapping["old_id"], "left")
    changed = F.col("new_id").isNotNull() & (F.col("new_id") != F.col("id"))
    rekeyed = moved.select(
        F.when(changed, F.col("new_id")).otherwise(F.col("id")).alias("id"),
        F.col("id").alias("old_id"),
        *[c for c in rooms.columns if c != "id"],
        changed.alias("_changed"),
    )
    hit = rekeyed.filter("_changed").select(F.col("old_id").alias("_hit"))
    nulled = students.join(hit, refers(F.col("room"), F.col("_hit"), F.col("id")), "left").withColumn(
        "room", F.when(F.col("_hit").isNull(), F.col("room"))
    ).drop("_hit")
    return rekeyed.drop("_changed"), nulled


def on_update_set_null(spark: SparkSession, base: str) -> DataFrame:
    """Re-key rooms by the latest re-key of each id and null the room of their students.

    Writes the re-keyed rooms, the updated students and the primary-key
    clashes among the new ids; returns one row per resulting room.
    """
    rooms, students = load_current(spark, base)
    mapping = latest_mapping(read_table(spark, base, "room_changes"))
    rekeyed, nulled = rekey_rooms(rooms, students, mapping)
    out = run_folder(spark, "on_update_set_null")
    stored = _write(rekeyed, f"{out}/rooms")
    _write(nulled, f"{out}/students")
    _write(key_violations(stored, "id"), f"{out}/key_violations")
    holders = Window.partitionBy("id")
    return stored.select(
        F.col("id").alias("room_id"),
        "old_id",
        (F.count(F.lit(1)).over(holders) > 1).alias("key_clash"),
    )


def apply_changes(rooms: DataFrame, students: DataFrame, changes: DataFrame):
    """Replay the change log against the current tables.

    Returns ``(report, rooms, students)``: one row per change with its outcome
    and the students it set to NULL, the rooms at their final ids (deleted ones
    gone) and the students with their rooms nulled.
    """
    outcomes, firsts, chains = replay(changes, rooms.select("id"))
    per_room = (
        students.filter(F.col("room").isNotNull())
        .groupBy("room")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    nulled_by = firsts.join(per_room, firsts["key"] == per_room["room"]).select(
        "change_id", F.col("_n").alias("students_nulled")
    )
    report = outcomes.join(nulled_by, "change_id", "left").select(
        "change_id",
        "outcome",
        F.when(F.col("outcome") == APPLIED, F.coalesce(F.col("students_nulled"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("students_nulled"),
    )
    final_rooms = (
        rooms.join(chains, rooms["id"] == chains["original_id"])
        .filter(~F.col("deleted"))
        .select(F.col("final_id").alias("id"), *[c for c in rooms.columns if c != "id"])
    )
    freed = firsts.select(F.col("key").alias("_freed"))
    final_students = students.join(freed, refers(F.col("room"), F.col("_freed"), F.col("id")), "left").withColumn(
        "room", F.when(F.col("_freed").isNull(), F.col("room"))
    ).drop("_freed")
    return report, final_rooms, final_students


def room_changes_apply(spark: SparkSession, base: str) -> DataFrame:
    """Apply deletes and re-keys in time order and report each change's outcome.

    Writes the resulting rooms and students and the primary-key violations of
    the resulting room ids (none when the log is applied as specified).
    """
    checkpoint_root(spark)
    rooms, students = load_current(spark, base)
    report, final_rooms, final_students = apply_changes(
        rooms, students, read_table(spark, base, "room_changes")
    )
    out = run_folder(spark, "room_changes_apply")
    stored_rooms = _write(final_rooms, f"{out}/rooms")
    _write(final_students, f"{out}/students")
    _write(key_violations(stored_rooms, "id"), f"{out}/key_violations")
    return _write(report, f"{out}/report")


def room_rekey_resolve(spark: SparkSession, base: str) -> DataFrame:
    """Each current room's final id after every applied re-key, or deletion."""
    checkpoint_root(spark)
    rooms, _ = load_current(spark, base)
    return replay(read_table(spark, base, "room_changes"), rooms.select("id")).parents
