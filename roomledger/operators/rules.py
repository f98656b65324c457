"""Table rules of the stored rooms and students tables, checked before anything is written.

Spark does not enforce primary keys, lengths, enums or foreign keys on file
tables, so both tables are validated as DataFrames first: every violation
becomes one row ``(table, rule, column, key)`` and only rows without any
violation are stored. The checks are projections plus two anti-joins (foreign
key, already-stored ids); nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.dates import parse_birthday
from roomledger.functions.values import char_length_rtrim, in_int_range, normalize_sex, to_int
from roomledger.operators.relations import refers

# Declared column lengths: rooms.name VARCHAR(10), students.name VARCHAR(30).
ROOM_NAME_LENGTH = 10
STUDENT_NAME_LENGTH = 30

VIOLATION_COLUMNS = ["table", "rule", "column", "key"]


def _flags(*checks: tuple[str, str, Column]) -> Column:
    """Array of ``struct(rule, column)`` for the checks that fail on a row."""
    items = [
        F.when(failed, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column")))
        for rule, column, failed in checks
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def room_flags(rooms: DataFrame) -> DataFrame:
    """Rooms with ``_bad``: the rules each room breaks."""
    return rooms.withColumn(
        "_bad",
        _flags(
            ("null", "id", F.col("id").isNull()),
            ("range", "id", ~in_int_range(F.col("id"))),
            ("length", "name", char_length_rtrim(F.col("name")) > ROOM_NAME_LENGTH),
        ),
    )


def _student_checks() -> list[tuple[str, str, Column]]:
    """Checks of a student's own values."""
    return [
        ("null", "id", F.col("id").isNull()),
        ("range", "id", ~in_int_range(F.col("id"))),
        ("length", "name", char_length_rtrim(F.col("name")) > STUDENT_NAME_LENGTH),
        ("date", "birthday", F.col("birthday").isNotNull() & parse_birthday(F.col("birthday")).isNull()),
        ("enum", "sex", F.col("sex").isNotNull() & normalize_sex(F.col("sex")).isNull()),
    ]


def student_value_flags(students: DataFrame) -> DataFrame:
    """Students with ``_bad``: the rules each breaks by its own values, whatever rooms there are."""
    return students.withColumn("_bad", _flags(*_student_checks()))


def student_flags(students: DataFrame, valid_room_ids: DataFrame) -> DataFrame:
    """Students with ``_bad``: the rules each breaks, the foreign key against ``valid_room_ids``."""
    known = valid_room_ids.select(F.col(valid_room_ids.columns[0]).alias("_room")).withColumn(
        "_known", F.lit(True)
    )
    joined = students.join(known, refers(students["room"], known["_room"], students["id"]), "left")
    foreign_key = ("foreign_key", "room", F.col("room").isNotNull() & F.col("_known").isNull())
    return joined.withColumn("_bad", _flags(*_student_checks(), foreign_key)).drop("_room", "_known")


def add_repeat_check(flagged: DataFrame) -> DataFrame:
    """Also flag rows whose id stands on more than one row (primary key within the rows)."""
    repeated = flagged.groupBy(F.col("id").alias("_id")).count().filter("count > 1 and _id is not null")
    duplicate = F.struct(F.lit("duplicate").alias("rule"), F.lit("id").alias("column"))
    hit = flagged.join(repeated.select("_id"), flagged["id"] == F.col("_id"), "left")
    return hit.withColumn(
        "_bad",
        F.when(F.col("_id").isNotNull(), F.array_append(F.col("_bad"), duplicate)).otherwise(F.col("_bad")),
    ).drop("_id")


def add_stored_check(flagged: DataFrame, stored_ids: DataFrame | None) -> DataFrame:
    """Also flag rows whose id is already stored (primary key against stored rows)."""
    if stored_ids is None:
        return flagged
    ids = stored_ids.select(F.col(stored_ids.columns[0]).cast("bigint").alias("_stored")).distinct()
    hit = flagged.join(ids, flagged["id"] == ids["_stored"], "left")
    stored = F.struct(F.lit("stored").alias("rule"), F.lit("id").alias("column"))
    return hit.withColumn(
        "_bad",
        F.when(F.col("_stored").isNotNull(), F.array_append(F.col("_bad"), stored)).otherwise(F.col("_bad")),
    ).drop("_stored")


def violations(flagged: DataFrame, table: str) -> DataFrame:
    """One row per broken rule: ``(table, rule, column, key)`` with the row's id as key."""
    return flagged.select(F.col("id").alias("key"), F.explode("_bad").alias("v")).select(
        F.lit(table).alias("table"), "v.rule", "v.column", "key"
    )


def stored_rooms(flagged: DataFrame) -> DataFrame:
    """Valid rooms in their stored form ``(id INT, name)``.

    The INT conversion is guarded by its range test even though only valid
    rows reach it: the optimizer may evaluate derived predicates on the
    converted key before the validity filter.
    """
    return flagged.filter(F.size("_bad") == 0).select(to_int(F.col("id")).alias("id"), "name")


def stored_students(flagged: DataFrame) -> DataFrame:
    """Valid students in their stored form: ids INT, birthday DATE, sex M or F."""
    return flagged.filter(F.size("_bad") == 0).select(
        to_int(F.col("id")).alias("id"),
        parse_birthday(F.col("birthday")).alias("birthday"),
        "name",
        to_int(F.col("room")).alias("room"),
        normalize_sex(F.col("sex")).alias("sex"),
    )


def validate(
    rooms: DataFrame,
    students: DataFrame,
    stored_room_ids: DataFrame | None = None,
    stored_student_ids: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check both tables; returns ``(valid rooms, valid students, violations)``.

    A student's room must be the id of a room that passes its own rules, or
    of a room already stored.
    """
    rflag = add_stored_check(add_repeat_check(room_flags(rooms)), stored_room_ids)
    valid_room_ids = rflag.filter(F.size("_bad") == 0).select("id")
    if stored_room_ids is not None:
        valid_room_ids = valid_room_ids.unionByName(
            stored_room_ids.select(F.col(stored_room_ids.columns[0]).cast("bigint").alias("id"))
        )
    sflag = add_repeat_check(student_flags(students, valid_room_ids.distinct()))
    sflag = add_stored_check(sflag, stored_student_ids)
    found = violations(rflag, "rooms").unionByName(violations(sflag, "students"))
    return stored_rooms(rflag), stored_students(sflag), found
