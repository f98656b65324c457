"""Export jobs: nested rooms as JSON or XML, reports as files, export by format name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.functions.xml import render_record
from roomledger.operators.batch_documents import batch_documents
from roomledger.operators.latest import current_rooms, current_students
from roomledger.operators.relations import nest
from roomledger.plans import reports
from roomledger.sources.files import (
    check_format,
    export,
    json_text,
    read_export,
    read_json,
    read_xml_text,
    stringify,
    write_json,
    write_nested_document,
    write_xml,
)
from roomledger.sources.json_uploads import inspect_body
from roomledger.sources.tables import read_table

# Student fields in the order a nested room lists them.
STUDENT_FIELDS = ["birthday", "id", "name", "room", "sex"]

REPORTS = {
    "count_stud": reports.count_stud,
    "min_avg": reports.min_avg,
    "max_diff": reports.max_diff,
    "diff_sex_rooms": reports.diff_sex_rooms,
}


def declared_tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Current rooms ``(id, name)`` and current students, values as sent; both inputs read with their declared schemas."""
    rooms = current_rooms(read_table(spark, base, "room_uploads", declared=True)).select("id", "name")
    return rooms, current_students(read_table(spark, base, "student_uploads", declared=True))


def nest_students(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms ``(id, name, students)``, each with its students in upload order."""
    return nest(rooms, students, "id", "room", "upload_seq", STUDENT_FIELDS, "students")


def nested_rooms(spark: SparkSession, base: str) -> DataFrame:
    """Current rooms, each with its current students."""
    return nest_students(*declared_tables(spark, base))


def merge_export(
    spark: SparkSession, base: str, fmt: str = "json", out: str | None = None
) -> DataFrame:
    """Nest current students under their rooms and write them as JSON or XML, overwriting.

    In the JSON document each student is a line of its own, so a room may have any number of them.
    Returns one row per room with its students as a JSON array text.
    """
    check_format(fmt)
    out = out or f"{run_folder(spark, 'merge_export')}/result"
    # Found once; the document and the result are both made from the stored rows.
    stored = run_folder(spark, "merge_export")
    for name, rows in zip(("rooms", "students"), declared_tables(spark, base)):
        rows.write.parquet(f"{stored}/{name}")
    rooms, students = (spark.read.parquet(f"{stored}/{name}") for name in ("rooms", "students"))
    nested = nest_students(rooms, students)
    if fmt == "json":
        write_nested_document(rooms, students, out, "id", "room", ["upload_seq", "id"], STUDENT_FIELDS, "students")
    else:
        write_xml(nested, out)
    return nested.select(
        F.col("id").alias("room_id"),
        "name",
        F.to_json("students", {"ignoreNullFields": "false"}).alias("students"),
    )


def batch_bodies(files: DataFrame) -> DataFrame:
    """``(batch_id, rooms, students)``: the body of each batch's last valid file of either kind, else NULL.

    The last file is the one that arrived last, then the one with the greater name.
    """
    place = F.struct("arrived_at", "file_name")
    last = lambda kind: F.max_by("body", F.when((F.col("kind") == kind) & F.col("valid"), place)).alias(kind)
    judged = files.withColumn("valid", inspect_body(F.col("body"))["reason"].isNull())
    return judged.filter("batch_id is not null").groupBy("batch_id").agg(last("rooms"), last("students"))


def incomplete_batches(files: DataFrame) -> DataFrame:
    """Batches without a valid rooms file or a valid students file: ``batch_id, no_rooms, no_students``."""
    bodies = batch_bodies(files)
    lacks = bodies.select("batch_id", F.isnull("rooms").alias("no_rooms"), F.isnull("students").alias("no_students"))
    return lacks.filter("no_rooms or no_students")


def batch_merge_export(
    spark: SparkSession, base: str, fmt: str = "json", out: str | None = None
) -> DataFrame:
    """Nest each batch's students under its rooms, straight from the raw files, as one document per batch.

    Every record keeps its fields as sent. Documents are written below ``out`` in a
    folder per batch, overwriting, and returned as ``(batch_id, document)``. Batches that
    lack a valid file have none; :func:`incomplete_batches` lists them.
    """
    check_format(fmt)
    folder = run_folder(spark, "batch_merge_export")
    bodies = batch_bodies(read_table(spark, base, "upload_files")).dropna(subset=["rooms", "students"])
    bodies.write.parquet(f"{folder}/bodies")
    documents = batch_documents(spark.read.parquet(f"{folder}/bodies"), fmt)
    documents.write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    documents.write.partitionBy("batch_id").mode("overwrite").text(out or f"{folder}/result")
    return documents


def json_sink_nested(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write nested rooms as files that are each one JSON array, non-ASCII escaped; read the records back."""
    out = out or f"{run_folder(spark, 'json_sink_nested')}/result"
    nested = nested_rooms(spark, base)
    write_json(nested, out)
    back = read_json(spark, out, nested.schema)
    return json_text(back, ascii_only=False).withColumnRenamed("value", "record")


def _pair_by_text(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    """Join rows with equal ``col`` one to one, numbering repeats on both sides."""
    w = Window.partitionBy(col).orderBy(F.lit(1))
    lnum = left.withColumn("_n", F.row_number().over(w))
    rnum = right.withColumn("_n", F.row_number().over(w))
    return lnum.join(rnum, [col, "_n"]).drop("_n")


def json_sink_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the max_diff report as JSON (name and difference as a string) and read it back.

    The files hold objects with ``name`` and ``difference`` only; each record
    read back is given the rank of the report row with the same text.
    """
    out = out or f"{run_folder(spark, 'json_sink_report')}/max_diff"
    report = stringify(reports.max_diff(spark, base), {"difference": 4})
    body = report.select("name", "difference")
    write_json(body, out, ascii_only=False)
    back = json_text(read_json(spark, out, body.schema), ascii_only=False)
    ranked = report.select(
        "rank",
        F.to_json(F.struct("name", "difference"), {"ignoreNullFields": "false"}).alias("value"),
    )
    return _pair_by_text(ranked, back, "value").select("rank", F.col("value").alias("record"))


def xml_render(spark: SparkSession, base: str) -> DataFrame:
    """Each nested room rendered as line-based XML text."""
    nested = nested_rooms(spark, base)
    return nested.select(F.col("id").alias("room_id"), render_record(nested.schema).alias("xml"))


def xml_sink(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the XML of all nested rooms as text files and read the records back."""
    out = out or f"{run_folder(spark, 'xml_sink')}/result"
    nested = nested_rooms(spark, base)
    write_xml(nested, out)
    return read_xml_text(spark, out, nested.schema.fields[0].name)


def export_format(
    spark: SparkSession, base: str, fmt: str = "json", out: str | None = None
) -> DataFrame:
    """Export current rooms ``(id, name)`` as ``fmt``; return the records read back as JSON text."""
    check_format(fmt)
    out = out or f"{run_folder(spark, 'export_format')}/rooms"
    rooms = current_rooms(read_table(spark, base, "room_uploads")).select("id", "name")
    export(rooms, out, fmt)
    return read_export(spark, out, fmt, rooms.schema)


def report_export(
    spark: SparkSession,
    base: str,
    report: str = "max_diff",
    fmt: str = "json",
    out: str | None = None,
) -> DataFrame:
    """Compute one room report and write it under its name as JSON or XML, overwriting.

    Dates and decimals become strings, ``difference`` with exactly four places.
    Returns the written records read back as JSON object text.
    """
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; expected one of {sorted(REPORTS)}")
    check_format(fmt)
    out = f"{out or run_folder(spark, 'report_export')}/{report}"
    rows = stringify(REPORTS[report](spark, base), {"difference": 4})
    export(rows, out, fmt)
    return read_export(spark, out, fmt, rows.schema)
