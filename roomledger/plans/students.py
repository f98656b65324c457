"""Jobs that tidy the student table: places for students without a room, people stored twice."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from roomledger.config import run_folder
from roomledger.functions.dates import parse_birthday
from roomledger.operators.components import connected_components
from roomledger.operators.constraints import orphans
from roomledger.operators.ranking import with_position
from roomledger.plans.reports import load_current, room_counts

#: Places of one room that are listed at once.
PLACES_AT_ONCE = 100_000

# Ship this module's helpers with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fill_level(occupied: dict[int, int], newcomers: int) -> int:
    """Students per room up to which rooms fill when ``newcomers`` always take the emptiest one.

    ``occupied`` holds the number of rooms by how many students they have.
    """
    level, rooms = 0, 0
    for students, more in sorted(occupied.items()):
        if rooms and rooms * (students - level) >= newcomers:
            break
        newcomers -= rooms * (students - level)
        level, rooms = students, rooms + more
    return level + -(-newcomers // rooms) if rooms else 0


def rehouse(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """``(student_id, old_room, new_room, occupants)`` for each student without one of the ``rooms``.

    In order of id, each takes the room with the fewest students at that moment, the smaller
    id of several. So the places are taken in order of how many students the room has before, then
    room id, and the n-th student gets the n-th place. Without rooms, the new room is NULL.
    """
    roomless = orphans(students, rooms, "room", "id").select("id", "room").union(
        students.filter("room is null").select("id", "room")
    )
    roomless = with_position(roomless, [F.col("id")])
    counts = room_counts(rooms, students).select("room_id", "num")
    # n students fill rooms in fewer than sqrt(2n) + 1 different ways, so few rows are fetched.
    occupied = {r["num"]: r["count"] for r in counts.groupBy("num").count().collect()}
    last = fill_level(occupied, roomless.count()) - 1
    pieces = counts.filter(F.col("num") <= last).select(
        "room_id", F.explode(F.sequence(F.col("num"), F.lit(last).cast("long"), F.lit(PLACES_AT_ONCE).cast("long"))).alias("first")
    )
    places = pieces.select(
        "room_id", F.explode(F.sequence("first", F.least(F.col("first") + PLACES_AT_ONCE - 1, F.lit(last)))).alias("before")
    )
    places = with_position(places, [F.col("before"), F.col("room_id")])
    return roomless.join(places, "pos", "left").select(
        F.col("id").alias("student_id"), F.col("room").alias("old_room"),
        F.col("room_id").alias("new_room"), (F.col("before") + 1).alias("occupants"),
    )


def students_rehouse(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Give every current student without a room the emptiest one; one row per student moved.

    The students with their new rooms are written to ``out``, by default a folder of this run.
    """
    folder = run_folder(spark, "students_rehouse")
    rooms, students = load_current(spark, base)
    rehouse(rooms, students).write.parquet(f"{folder}/moves")
    moves = spark.read.parquet(f"{folder}/moves")
    new_rooms = moves.select(F.col("student_id").alias("id"), "new_room")
    students.join(new_rooms, "id", "left").withColumn("room", F.coalesce("new_room", "room")).drop("new_room").write.parquet(
        out or f"{folder}/students")
    return moves


@pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names with letters and their accents as single characters where Unicode has them (NFC)."""
    return names.map(lambda n: n if n is None else unicodedata.normalize("NFC", n))


def comparable(name: Column) -> Column:
    """A name in lower case and composed form, with single spaces between its parts."""
    lower = F.lower(name)
    # Only names beyond ASCII are sent to Python.
    whole = F.coalesce(composed(F.when(lower.rlike(r"[^\x00-\x7F]"), lower)), lower)
    return F.trim(F.regexp_replace(whole, " +", " "))


def one_edit_links(names: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` that join all ``names (born, compared, node)`` one edit apart.

    Names that differ by a replaced character are equal without it, at the same place. A name
    with one character more than another is equal to it without that character. So names meet in
    small groups by what is left of them, and no pairs are compared.
    """
    rest = lambda i: F.concat(F.substring("compared", F.lit(1), i - 1), F.substring("compared", i + 1, F.length("compared")))
    # Place 0 stands for the whole name.
    left = F.transform(
        F.sequence(F.lit(0), F.length("compared")),
        lambda i: F.struct(i.alias("place"), F.when(i == 0, F.col("compared")).otherwise(rest(i)).alias("rest")),
    )
    # Both windows below need the rows of a group together, so these are dealt out once.
    keys = names.select("born", "node", F.inline(left)).repartition("born", "rest")
    group, same_place = Window.partitionBy("born", "rest"), Window.partitionBy("born", "rest", "place")
    least = F.when(F.min("place").over(group) == 0, F.min("node").over(group)).otherwise(F.min("node").over(same_place))
    return keys.select(least.alias("u"), F.col("node").alias("v")).filter("u <> v")


def student_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Students who are stored under several ids: same birthday, names at most one typing error apart.

    People are linked through others too. ``person_id`` is the smallest of a person's ids,
    ``ids`` their number. Students without a name or a known birthday match nobody.
    """
    folder = run_folder(spark, "student_duplicates")
    _, students = load_current(spark, base)
    students.select(
        "id", "name", parse_birthday(F.col("birthday")).alias("born"), comparable(F.col("name")).alias("compared")
    ).filter("born is not null and compared <> ''").write.parquet(f"{folder}/students")
    students = spark.read.parquet(f"{folder}/students")
    names = students.groupBy("born", "compared").agg(F.min("id").alias("node"), F.count("*").alias("n"))
    people = connected_components(one_edit_links(names), folder)
    names = names.join(people, "node", "left").withColumn("person_id", F.coalesce("component", "node"))
    ids = names.groupBy("person_id").agg(F.sum("n").alias("ids")).filter("ids > 1")
    found = names.select("born", "compared", "person_id").join(ids, "person_id")
    return students.join(found, ["born", "compared"]).select(F.col("id").alias("student_id"), "person_id", "ids", "name")
