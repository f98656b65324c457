"""The room reports as indented JSON documents, and a preview of what admin changes would do to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.operators.ranking import with_position
from roomledger.plans.changes import apply_changes
from roomledger.plans.reports import load_current, typed_students
from roomledger.plans.tables import report_rows, tagged
from roomledger.sources.files import stringify
from roomledger.sources.tables import read_table

#: Field that a report's objects hold besides ``name``.
VALUES = {"count_stud": "num", "max_diff": "difference"}
#: Shortest escapes of JSON text; other characters below a blank take four hex digits.
ESCAPES = {"\\": "\\\\", '"': '\\"', "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
ESCAPES |= {chr(c): f"\\u{c:04x}" for c in range(32) if chr(c) not in ESCAPES}


def json_value(value: Column, kind: str) -> Column:
    """A number or text as JSON, characters as themselves where JSON allows it; NULL is ``null``."""
    text = value.cast("string")
    if kind == "string":
        # The backslash comes first, before others bring in more of them.
        for plain, escaped in ESCAPES.items():
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        text = F.concat(F.lit('"'), text, F.lit('"'))
    return F.coalesce(text, F.lit("null"))


def document_lines(rows: DataFrame, order: list[Column], fields: list[str]) -> DataFrame:
    """``(line, text)``: the rows as an indented JSON array of objects, every bracket and field on its own line.

    Lines are numbered from 1 under the total order ``order``; no row is ever held with another.
    """
    placed = with_position(rows, order, "_at")
    width = len(fields) + 2
    last = placed.agg(F.max("_at")).first()[0]
    if last is None:
        return rows.sparkSession.createDataFrame([(1, "[]")], "line long, text string")
    texts = [F.lit("    {")]
    for i, name in enumerate(fields):
        value = json_value(F.col(name), rows.schema[name].dataType.simpleString())
        texts.append(F.concat(F.lit(f'        "{name}": '), value, F.lit("," if i < len(fields) - 1 else "")))
    texts.append(F.when(F.col("_at") == last, "    }").otherwise("    },"))
    lines = placed.select("_at", F.posexplode(F.array(*texts)).alias("_n", "text"))
    lines = lines.select((F.lit(2) + (F.col("_at") - 1) * width + F.col("_n")).cast("long").alias("line"), "text")
    ends = rows.sparkSession.createDataFrame([(1, "["), (last * width + 2, "]")], "line long, text string")
    return lines.union(ends)


def report_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write each room report as one JSON document, indented by four spaces, and return the documents' lines.

    Objects hold the room's name, and its number of students in ``count_stud`` or its difference in years, as
    text with four decimals, in ``max_diff``. Ranked reports keep their order, the others go by room id. The files
    of a document, joined in order of their names, form it. Returns ``report, line, text``.
    """
    out = out or f"{run_folder(spark, 'report_files')}/reports"
    rooms, students = load_current(spark, base)
    result = None
    for name, rows in report_rows(rooms, typed_students(students)).items():
        order = [F.col("rank" if "rank" in rows.columns else "room_id")]
        fields = ["name", *([VALUES[name]] if name in VALUES else [])]
        lines = document_lines(stringify(rows, {"difference": 4}), order, fields)
        lines.orderBy("line").select("text").write.mode("overwrite").text(f"{out}/{name}")
        part = lines.select(F.lit(name).alias("report"), "line", "text")
        result = part if result is None else result.union(part)
    return result


def room_changes_preview(spark: SparkSession, base: str) -> DataFrame:
    """What would change in the room reports if all admin changes were applied; nothing stored is touched.

    One row per report and room that would enter it (``added``), leave it (``removed``) or stand there with other
    values (``changed``), with the values of both sides. A re-keyed room leaves under its old id and may enter
    under its new one.
    """
    rooms, students = load_current(spark, base)
    _, new_rooms, new_students = apply_changes(rooms, students, read_table(spark, base, "room_changes"))
    folder = run_folder(spark, "room_changes_preview")
    sides = []
    for side, r, s in (("old", rooms, students), ("new", new_rooms, new_students)):
        r.write.parquet(f"{folder}/{side}/rooms")
        typed_students(s).write.parquet(f"{folder}/{side}/students")
        stored = [spark.read.parquet(f"{folder}/{side}/{table}") for table in ("rooms", "students")]
        rows = None
        for name, report in report_rows(*stored).items():
            rows = tagged(name, report) if rows is None else rows.unionByName(tagged(name, report))
        sides.append(rows.select("report", "room_id", F.struct("name", "rank", "num", "difference").alias(side)))
    both = sides[0].join(sides[1], ["report", "room_id"], "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    values = [F.col(f"{side}.{v}").alias(f"{side}_{v}") for v in ("name", "rank", "num", "difference") for side in ("old", "new")]
    return both.select("report", "room_id", change.alias("change"), *values)
