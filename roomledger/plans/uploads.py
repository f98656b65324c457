"""Jobs over the raw upload records: counts, projections and rule checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.dates import days_to_years as to_years
from roomledger.functions.dates import parse_birthday
from roomledger.functions.values import SEX_VALUES, in_int_range
from roomledger.operators.constraints import (
    conform_students,
    enum_violations,
    key_violations,
    length_violations,
)
from roomledger.operators.events import utc_day
from roomledger.operators.ranking import with_position
from roomledger.operators.relations import collect_ordered
from roomledger.operators.rules import room_flags, student_flags
from roomledger.sources.tables import read_table

ROOM_NAME_LIMIT = 10
STUDENT_NAME_LIMIT = 30


def agg_count(spark: SparkSession, base: str) -> DataFrame:
    """Per room value of the raw uploads (NULL is a group): rows with an id, and all rows."""
    s = read_table(spark, base, "student_uploads")
    return s.groupBy("room").agg(F.count("id").alias("n_ids"), F.count(F.lit(1)).alias("n_rows"))


def agg_count_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Per non-null room: distinct student ids and distinct sex values (trimmed, upper-cased)."""
    s = read_table(spark, base, "student_uploads").filter(F.col("room").isNotNull())
    sex = F.upper(F.trim(F.col("sex")))
    sex = F.when(sex != "", sex)
    return s.groupBy("room").agg(
        F.count_distinct("id").alias("students"), F.count_distinct(sex).alias("sexes")
    )


def having_filter(spark: SparkSession, base: str) -> DataFrame:
    """Student ids whose upload records hold more than one room value (NULL counts as one)."""
    s = read_table(spark, base, "student_uploads").filter(F.col("id").isNotNull())
    rooms = F.count_distinct("room") + F.max(F.col("room").isNull().cast("int"))
    grouped = s.groupBy("id").agg(rooms.alias("rooms"), F.count(F.lit(1)).alias("records"))
    return grouped.filter(F.col("rooms") > 1)


def project_alias(spark: SparkSession, base: str) -> DataFrame:
    """Raw room uploads renamed, with the name's length and whether the id fits INT."""
    r = read_table(spark, base, "room_uploads")
    return r.select(
        "upload_seq",
        F.col("id").alias("room_id"),
        F.col("name").alias("room_name"),
        F.char_length("name").alias("name_chars"),
        in_int_range(F.col("id")).alias("in_int_range"),
    )


def _age_days(df: DataFrame) -> DataFrame:
    loaded = utc_day("loaded_at")
    return df.withColumn("days", F.datediff(loaded, parse_birthday(F.col("birthday"))))


def date_diff_days(spark: SparkSession, base: str) -> DataFrame:
    """Days from each uploaded birthday to the (UTC) date its record was loaded."""
    return _age_days(read_table(spark, base, "student_uploads")).select("upload_seq", "days")


def days_to_years(spark: SparkSession, base: str) -> DataFrame:
    """Each uploaded student's age in years, to four places, at the date of loading."""
    aged = _age_days(read_table(spark, base, "student_uploads"))
    return aged.select("upload_seq", to_years(F.col("days")).alias("years"))


def conform_types(spark: SparkSession, base: str) -> DataFrame:
    """Raw student values cast to the target types, with the list of values that did not fit."""
    s = read_table(spark, base, "student_uploads")
    return conform_students(s).select("upload_seq", "id", "birthday", "name", "room", "sex", "bad")


def primary_key_report(uploads: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """Per upload file: NULL ids, ids sent twice in the file and ids already stored."""
    return key_violations(uploads.select("file_name", "id"), "id", ["file_name"], stored_ids)


def check_primary_key(
    spark: SparkSession, base: str, stored_ids: Iterable[int] | DataFrame | None = None
) -> DataFrame:
    """Primary-key violations of student ids within each upload file."""
    s = read_table(spark, base, "student_uploads")
    if stored_ids is not None and not isinstance(stored_ids, DataFrame):
        stored_ids = spark.createDataFrame([(int(i),) for i in stored_ids], "id bigint")
    return primary_key_report(s, stored_ids)


def check_length(spark: SparkSession, base: str) -> DataFrame:
    """Room names over 10 and student names over 30 characters, trailing blanks ignored."""
    rooms = length_violations(read_table(spark, base, "room_uploads"), "name", ROOM_NAME_LIMIT)
    students = length_violations(
        read_table(spark, base, "student_uploads"), "name", STUDENT_NAME_LIMIT
    )
    return rooms.select(F.lit("rooms").alias("kind"), "upload_seq", "chars").unionByName(
        students.select(F.lit("students").alias("kind"), "upload_seq", "chars")
    )


def check_enum(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded sex values that are not M or F in any case (blanks make a value invalid)."""
    s = read_table(spark, base, "student_uploads")
    return enum_violations(s, "sex", SEX_VALUES).select("upload_seq", F.col("sex").alias("value"))


RECORD_FIELDS = ["upload_seq", "file_name", "birthday", "name", "room", "sex"]


def agg_collect_ordered(spark: SparkSession, base: str) -> DataFrame:
    """Every upload record of each student id as a JSON array in upload order."""
    s = read_table(spark, base, "student_uploads").filter(F.col("id").isNotNull())
    grouped = collect_ordered(s, "id", "upload_seq", RECORD_FIELDS, "recs")
    return grouped.select(
        "id",
        F.size("recs").cast("bigint").alias("n"),
        F.to_json("recs", {"ignoreNullFields": "false"}).alias("records"),
    )


FILE_SUMMARY_SQL = """
SELECT file_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM room_uploads
GROUP BY file_name
"""


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register ``tables`` as temporary views under their names and run ``statement``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def sql_select(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct ids per upload file of the rooms, through Spark SQL."""
    tables = {"room_uploads": read_table(spark, base, "room_uploads")}
    return run_sql(spark, tables, FILE_SUMMARY_SQL)


# Row rules counted per upload file, in report order.
FILE_RULES = ["range", "length", "date", "enum", "foreign_key"]


def file_rule_counts(flagged: DataFrame, table: str) -> DataFrame:
    """Per ``file_name`` of ``flagged`` rows (with ``_bad``): records, bad records and counts per rule.

    ``null_id`` counts records without an id and ``duplicate_id`` records
    whose id occurs more than once in the file. Repeated ids are found by a
    partial aggregate on ``(file_name, id)`` and joined back as a short list
    of keys, so a file that repeats one id many times costs no large group.
    """
    keyed = flagged.filter(F.col("id").isNotNull())
    repeated = (
        keyed.groupBy("file_name", "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("file_name", "id", F.lit(True).alias("_dup"))
    )
    marked = flagged.join(repeated, ["file_name", "id"], "left")
    null_id = F.col("id").isNull()
    dup = F.coalesce(F.col("_dup"), F.lit(False))
    bad = null_id | dup | (F.size("_bad") > 0)

    def tally(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    def breaks(rule: str) -> F.Column:
        return F.exists("_bad", lambda x: x["rule"] == rule)

    rules = [tally(breaks(r)).alias(r) for r in FILE_RULES]
    return marked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        tally(bad).alias("bad_records"),
        tally(null_id).alias("null_id"),
        tally(dup).alias("duplicate_id"),
        *rules,
    ).select(F.lit(table).alias("table"), "*")


def upload_quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per upload file: how many records break each table rule, with the worst files ranked first.

    Records are checked with the stored tables' rules (INT range, name length,
    birthday date, sex enum). A student's room must be the id of a room
    upload that passes its own rules. ``rank`` orders files by bad records,
    then by table and file name.
    """
    rooms = room_flags(read_table(spark, base, "room_uploads"))
    valid_room_ids = rooms.filter((F.size("_bad") == 0) & F.col("id").isNotNull()).select("id").distinct()
    students = student_flags(read_table(spark, base, "student_uploads"), valid_room_ids)
    summary = file_rule_counts(rooms, "rooms").unionByName(file_rule_counts(students, "students"))
    order = [F.col("bad_records").desc(), F.col("table").asc(), F.col("file_name").asc()]
    return with_position(summary, order, "rank").select(
        F.col("rank").cast("bigint"), "table", "file_name", "records", "bad_records", "null_id",
        "duplicate_id", *FILE_RULES,
    )
