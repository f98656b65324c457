"""Report documents and the preview of admin changes, against plain Python."""

from __future__ import annotations

import glob
import json

from pyspark.sql import functions as F

from conftest import data_dir
from roomledger.plans import reports
from roomledger.plans.report_files import document_lines, report_files, room_changes_preview


def test_documents_equal_an_indented_dump(spark, scratch):
    base = data_dir("odd")
    lines = report_files(spark, base, out=scratch).collect()
    for name, fields in (("count_stud", ["name", "num"]), ("min_avg", ["name"]), ("max_diff", ["name", "difference"]), ("diff_sex_rooms", ["name"])):
        rows = getattr(reports, name)(spark, base).collect()
        rows.sort(key=lambda r: r["rank"] if "rank" in r else r["room_id"])
        want = [{f: r[f] if f != "difference" or r[f] is None else f"{r[f]:.4f}" for f in fields} for r in rows]
        got = sorted((r.line, r.text) for r in lines if r.report == name)
        assert [n for n, _ in got] == list(range(1, len(got) + 1))
        assert [text for _, text in got] == json.dumps(want, indent=4, ensure_ascii=False).split("\n")
        written = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/{name}/part-*")))
        assert json.loads(written) == want


def test_odd_names_and_no_rows(spark):
    # Made-up names with every character that JSON escapes.
    names = ["a\\b\"c/", "".join(map(chr, range(1, 32))), None, "\\n é", ""]
    rows = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    text = [r.text for r in document_lines(rows, [F.col("id")], ["name"]).orderBy("line").collect()]
    assert text == json.dumps([{"name": n} for n in names], indent=4, ensure_ascii=False).split("\n")
    assert [tuple(r) for r in document_lines(rows.limit(0), [F.col("id")], ["name"]).collect()] == [(1, "[]")]


def test_preview_lists_what_admin_changes_do(spark, scratch):
    """Made-up rooms: one is deleted, one re-keyed, one keeps its students."""
    meta = ["id as upload_seq", "*", "1 as file_pos", "'f' as file_name", "timestamp'2026-01-01' as loaded_at"]
    rooms = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id long, name string")
    rooms.selectExpr(*meta).write.parquet(f"{scratch}/room_uploads.parquet")
    students = [(10, "2001-01-01", 1, "M"), (11, "2002-01-01", 2, "F"), (12, "2003-01-01", 3, "F")]
    students = spark.createDataFrame(students, "id long, birthday string, room long, sex string")
    students.selectExpr(*meta, "'x' as name").write.parquet(f"{scratch}/student_uploads.parquet")
    log = "change_id long, room_id long, action string, new_id long, changed_by string"
    changes = spark.createDataFrame([(1, 1, "delete", None, None), (2, 2, "rekey", 9, None)], log)
    changes.withColumn("changed_at", F.timestamp_seconds("change_id")).write.parquet(f"{scratch}/room_changes.parquet")
    got = {(r.report, r.room_id): (r.change, r.old_num, r.new_num, r.old_rank, r.new_rank) for r in room_changes_preview(spark, scratch).collect()}
    assert got == {
        ("count_stud", 1): ("removed", 1, None, None, None), ("count_stud", 2): ("removed", 1, None, None, None),
        ("count_stud", 9): ("added", None, 0, None, None),
        ("min_avg", 1): ("removed", None, None, 3, None), ("min_avg", 2): ("removed", None, None, 2, None),
        ("max_diff", 1): ("removed", None, None, 1, None), ("max_diff", 2): ("removed", None, None, 2, None),
        ("max_diff", 3): ("changed", None, None, 3, 1),
    }
    none = spark.read.parquet(f"{scratch}/room_changes.parquet").limit(0)
    none.write.parquet(f"{scratch}/none/room_changes.parquet")
    for table in ("room_uploads", "student_uploads"):
        spark.read.parquet(f"{scratch}/{table}.parquet").write.parquet(f"{scratch}/none/{table}.parquet")
    assert room_changes_preview(spark, f"{scratch}/none").count() == 0
