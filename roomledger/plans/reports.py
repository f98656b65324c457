"""The four room reports, and the current-table views they are built on.

Reports take a rooms table ``(id, name)`` and a typed students table
``(id, birthday DATE, room, sex)`` whose sex is already upper-cased or NULL,
so they run unchanged over the raw current uploads or over stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.dates import days_to_years, parse_birthday, yyyymmdd
from roomledger.functions.values import normalize_sex
from roomledger.operators.latest import current_rooms, current_students
from roomledger.operators.ranking import top_k
from roomledger.operators.relations import child_aggregates
from roomledger.sources.tables import read_table

TOP = 5


def load_current(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Current rooms and current students (values as sent) from the upload tables."""
    rooms = current_rooms(read_table(spark, base, "room_uploads"))
    students = current_students(read_table(spark, base, "student_uploads"))
    return rooms, students


def typed_students(students: DataFrame) -> DataFrame:
    """Students with birthday parsed to a date and sex normalised to M, F or NULL."""
    return students.withColumn("birthday", parse_birthday(F.col("birthday"))).withColumn(
        "sex", normalize_sex(F.col("sex"))
    )


def room_counts(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """``(room_id, name, num)``: students per room, rooms without students counting 0."""
    joined = child_aggregates(
        rooms, students, "id", "room", F.count("id").alias("num"), how="left"
    )
    return joined.select(
        F.col("id").alias("room_id"), "name", F.coalesce(F.col("num"), F.lit(0)).alias("num")
    )


def average_birthday(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """``(id, name, avg_yyyymmdd, avg_days)`` for rooms with at least one student."""
    return child_aggregates(
        rooms,
        students,
        "id",
        "room",
        F.avg(yyyymmdd(F.col("birthday"))).cast("double").alias("avg_yyyymmdd"),
        F.avg(F.unix_date(F.col("birthday"))).cast("double").alias("avg_days"),
    )


def youngest_rooms(
    rooms: DataFrame, students: DataFrame, k: int = TOP, mode: str = "yyyymmdd"
) -> DataFrame:
    """``(rank, room_id, name)``: the ``k`` rooms with the latest average birthday.

    ``mode="yyyymmdd"`` averages dates written as numbers year*10000+month*100+day,
    ``mode="days"`` takes the true mean date. A room whose students have no
    known birthday ranks after all others; ties go to the smaller room id.
    """
    if mode not in ("yyyymmdd", "days"):
        raise ValueError(f"unknown averaging mode {mode!r}")
    score = "avg_yyyymmdd" if mode == "yyyymmdd" else "avg_days"
    scored = average_birthday(rooms, students)
    ranked = top_k(scored, [F.col(score).desc_nulls_last(), F.col("id").asc()], k)
    return ranked.select("rank", F.col("id").alias("room_id"), "name")


def birthday_range(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """``(id, name, earliest, latest)`` for rooms with at least one student."""
    return child_aggregates(
        rooms,
        students,
        "id",
        "room",
        F.min("birthday").alias("earliest"),
        F.max("birthday").alias("latest"),
    )


def widest_age_gap(rooms: DataFrame, students: DataFrame, k: int = TOP) -> DataFrame:
    """``(rank, room_id, name, difference)``: the ``k`` rooms with the widest birthday spread.

    ``difference`` is the days between the latest and earliest known birthday
    in years to four places; NULL when no birthday is known, ranked last.
    """
    spread = birthday_range(rooms, students).withColumn(
        "difference", days_to_years(F.datediff(F.col("latest"), F.col("earliest")))
    )
    ranked = top_k(spread, [F.col("difference").desc_nulls_last(), F.col("id").asc()], k)
    return ranked.select("rank", F.col("id").alias("room_id"), "name", "difference")


def mixed_sex_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """``(room_id, name)``: rooms whose students include two distinct non-null sexes.

    ``sex`` is already normalised to M or F, so a room is mixed exactly when
    the flag ``sex = 'M'`` has both values, i.e. its min and max differ. That
    needs no distinct aggregation (one shuffle instead of two) and, being a
    fixed-width boolean, stays in the hash aggregate rather than a sort.
    """
    is_m = F.col("sex") == F.lit("M")
    both = child_aggregates(
        rooms,
        students.filter(F.col("sex").isNotNull()),
        "id",
        "room",
        (F.min(is_m) != F.max(is_m)).alias("_mixed"),
    )
    return both.filter(F.col("_mixed")).select(F.col("id").alias("room_id"), "name")


# Jobs over the upload tables.


def count_stud(spark: SparkSession, base: str) -> DataFrame:
    """Number of current students in each current room, empty rooms included."""
    rooms, students = load_current(spark, base)
    return room_counts(rooms, students)


def min_avg(spark: SparkSession, base: str) -> DataFrame:
    """The five rooms with the latest average birthday (yyyymmdd mean), in rank order."""
    rooms, students = load_current(spark, base)
    return youngest_rooms(rooms, typed_students(students))


def max_diff(spark: SparkSession, base: str) -> DataFrame:
    """The five rooms with the widest gap between oldest and youngest student."""
    rooms, students = load_current(spark, base)
    return widest_age_gap(rooms, typed_students(students))


def diff_sex_rooms(spark: SparkSession, base: str) -> DataFrame:
    """Rooms whose current students include both sexes."""
    rooms, students = load_current(spark, base)
    return mixed_sex_rooms(rooms, typed_students(students))
