"""Jobs over the current room and student tables: joins, groupings, nesting, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.operators.constraints import orphans
from roomledger.operators.history import SPAN_COLUMNS, daily_counts, merge_history
from roomledger.operators.latest import upsert_latest
from roomledger.operators.ranking import with_position
from roomledger.operators.relations import child_aggregates, childless, join_children, nest
from roomledger.plans.reports import (
    average_birthday,
    birthday_range,
    load_current,
    room_counts,
    typed_students,
)
from roomledger.sources.tables import read_table


def agg_avg_date(spark: SparkSession, base: str) -> DataFrame:
    """Average birthday per room, as a yyyymmdd-number mean and as a true mean in days."""
    rooms, students = load_current(spark, base)
    return average_birthday(rooms, typed_students(students)).select(
        F.col("id").alias("room_id"), "avg_yyyymmdd", "avg_days"
    )


def agg_min_max(spark: SparkSession, base: str) -> DataFrame:
    """Earliest and latest known birthday per room with students."""
    rooms, students = load_current(spark, base)
    return birthday_range(rooms, typed_students(students)).select(
        F.col("id").alias("room_id"), "earliest", "latest"
    )


def sort_desc(spark: SparkSession, base: str) -> DataFrame:
    """Every room with its place when sorted by student count descending, then id."""
    rooms, students = load_current(spark, base)
    counts = room_counts(rooms, students).select("room_id", "num")
    placed = with_position(counts, [F.col("num").desc(), F.col("room_id").asc()])
    return placed.select("pos", "room_id", "num")


def agg_group_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Students grouped by room id with the room's name; equal names stay separate rows."""
    rooms, students = load_current(spark, base)
    grouped = child_aggregates(
        rooms,
        students,
        "id",
        "room",
        F.min("id").alias("min_student_id"),
        F.max("id").alias("max_student_id"),
    )
    return grouped.select(F.col("id").alias("room_id"), "name", "min_student_id", "max_student_id")


def join_inner(spark: SparkSession, base: str) -> DataFrame:
    """Each student paired with its room; students without a room and empty rooms dropped."""
    rooms, students = load_current(spark, base)
    r = rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name"))
    s = students.select(F.col("id").alias("student_id"), "room")
    return join_children(r, s, "room_id", "room", "inner").select(
        "student_id", "room_id", "room_name"
    )


def join_left(spark: SparkSession, base: str) -> DataFrame:
    """Every room with each of its students; an empty room appears once with no student."""
    rooms, students = load_current(spark, base)
    r = rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name"))
    s = students.select(F.col("id").alias("student_id"), "room")
    return join_children(r, s, "room_id", "room", "left").select(
        "room_id", "room_name", "student_id"
    )


def nest_join(spark: SparkSession, base: str) -> DataFrame:
    """One row per room with its students' ids in upload order; empty rooms get []."""
    rooms, students = load_current(spark, base)
    nested = nest(
        rooms.select("id", "name"), students, "id", "room", "upload_seq", ["id"], "students"
    )
    return nested.select(
        F.col("id").alias("room_id"),
        "name",
        F.transform("students", lambda s: s["id"]).alias("student_ids"),
    )


def join_childless(spark: SparkSession, base: str) -> DataFrame:
    """Rooms that no current student lives in."""
    rooms, students = load_current(spark, base)
    return childless(rooms, students, "id", "room").select(F.col("id").alias("room_id"), "name")


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    """Current students whose room is not a current room; a NULL room is never an orphan."""
    rooms, students = load_current(spark, base)
    return orphans(students, rooms, "room", "id").select(F.col("id").alias("student_id"), "room")


def rooms_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge room uploads into a stored room table keyed by id; the latest record wins."""
    target = run_folder(spark, "rooms_upsert")
    updates = read_table(spark, base, "room_uploads").select("id", "name", "upload_seq")
    return upsert_latest(spark, updates, target, "id", "upload_seq")


def students_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge student uploads into a stored student table keyed by id; the latest record wins."""
    target = run_folder(spark, "students_upsert")
    updates = read_table(spark, base, "student_uploads").select(
        "id", "birthday", "name", "room", "sex", "upload_seq"
    )
    return upsert_latest(spark, updates, target, "id", "upload_seq")


def students_room_history(spark: SparkSession, base: str) -> DataFrame:
    """Each student's room over the upload sequence, one validity span per assignment.

    The uploads are merged into a stored history table; merging them again
    leaves it unchanged.
    """
    target = run_folder(spark, "students_room_history")
    records = read_table(spark, base, "student_uploads").select("id", "room", "upload_seq")
    return merge_history(spark, target, records).select(*SPAN_COLUMNS)


def room_occupancy_daily(spark: SparkSession, base: str) -> DataFrame:
    """Students assigned to each room at the end of each UTC day, by the dated upload history.

    A student's room on a day is the one in their latest upload loaded by the
    end of that day; rooms appear from the first day they hold a student to
    the last upload day, on days they hold at least one.
    """
    records = read_table(spark, base, "student_uploads").select("id", "room", "upload_seq", "loaded_at")
    return daily_counts(records)
