"""File sinks: XML layout, JSON framing and escaping, export by format name."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from roomledger.functions.xml import render_record
from roomledger.plans import exports
from roomledger.sources.files import export, read_export, read_json, read_xml_text, write_json, write_json_document, write_nested_document, write_xml

ROOM_SCHEMA = (
    "id bigint, name string, students array<struct<birthday string, id bigint, name string, "
    "room bigint, sex string>>"
)


def rooms(spark):
    # Made-up rooms: one with two students, one empty, one with markup and non-ASCII in its name.
    return spark.createDataFrame(
        [
            (1, "A-1", [("2001-02-03", 10, "Ann", 1, "F"), (None, 11, "Bo & <Cy>", 1, None)]),
            (2, "Empty", []),
            (3, "Çé<&>", [("1999", 12, "Ño", 3, "m")]),
        ],
        ROOM_SCHEMA,
    )


def test_xml_layout(spark):
    df = rooms(spark)
    got = {r["id"]: r["xml"] for r in df.select("id", render_record(df.schema).alias("xml")).collect()}
    assert got[1] == "\n".join(
        [
            "<id>", "\t1", "</id>", "<name>", "\tA-1", "</name>", "<students>",
            "\t<birthday>", "\t\t2001-02-03", "\t</birthday>", "\t<id>", "\t\t10", "\t</id>",
            "\t<name>", "\t\tAnn", "\t</name>", "\t<room>", "\t\t1", "\t</room>", "\t<sex>", "\t\tF", "\t</sex>",
            "\t<birthday>", "\t\tNone", "\t</birthday>", "\t<id>", "\t\t11", "\t</id>",
            "\t<name>", "\t\tBo &amp; &lt;Cy&gt;", "\t</name>", "\t<room>", "\t\t1", "\t</room>",
            "\t<sex>", "\t\tNone", "\t</sex>",
            "</students>",
        ]
    )
    # An empty list is one empty, unindented line.
    assert "<students>\n\n</students>" in got[2]
    assert got[3].startswith("<id>\n\t3\n</id>\n<name>\n\tÇé&lt;&amp;&gt;\n</name>")


def test_xml_booleans_and_unescaped(spark):
    df = spark.createDataFrame([(True, None, "a<b")], "ok boolean, no boolean, t string")
    text = df.select(render_record(df.schema, escaped=False).alias("x")).first()["x"]
    assert text == "<ok>\n\tTrue\n</ok>\n<no>\n\tNone\n</no>\n<t>\n\ta<b\n</t>"


def test_xml_round_trip(spark, scratch):
    df = rooms(spark).repartition(2)
    write_xml(df, f"{scratch}/x")
    back = sorted(r["xml"] for r in read_xml_text(spark, f"{scratch}/x", "id").collect())
    want = sorted(r["x"] for r in df.select(render_record(df.schema).alias("x")).collect())
    assert back == want


def test_json_files_are_arrays_with_escapes_and_nulls(spark, scratch):
    df = rooms(spark).repartition(3)
    write_json(df, f"{scratch}/j", ascii_only=True)
    parts = [p for p in glob.glob(f"{scratch}/j/part-*") if os.path.getsize(p) > 0]
    seen = []
    for p in parts:
        text = open(p, encoding="utf-8").read()
        assert text.isascii()
        seen += json.loads(text)
    assert sorted(r["id"] for r in seen) == [1, 2, 3]
    by_id = {r["id"]: r for r in seen}
    assert by_id[1]["students"][1] == {"birthday": None, "id": 11, "name": "Bo & <Cy>", "room": 1, "sex": None}
    assert by_id[3]["name"] == "Çé<&>"
    back = read_json(spark, f"{scratch}/j", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("fmt", ["json", "xml"])
def test_export_round_trip(spark, scratch, fmt):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "x & <y>\nz"), (3, "ü")], "id bigint, name string")
    export(df, f"{scratch}/out", fmt)
    export(df.limit(2), f"{scratch}/out", fmt)  # a second export overwrites the first
    got = sorted(json.loads(r["record"])["id"] for r in read_export(spark, f"{scratch}/out", fmt, df.schema).collect())
    assert len(got) == 2
    export(df, f"{scratch}/out", fmt)
    got = [
        tuple(json.loads(r["record"]).values()) for r in read_export(spark, f"{scratch}/out", fmt, df.schema).collect()
    ]
    assert sorted(got, key=repr) == sorted([(1, "a"), (2, None), (3, "x & <y>\nz"), (3, "ü")], key=repr)


@pytest.mark.parametrize("fmt", ["JSON", "Xml", "csv", ""])
def test_unknown_format_writes_nothing(spark, scratch, fmt):
    with pytest.raises(ValueError):
        exports.export_format(spark, data_dir("sf0.001"), fmt, out=f"{scratch}/never")
    with pytest.raises(ValueError):
        exports.merge_export(spark, data_dir("sf0.001"), fmt, out=f"{scratch}/never")
    assert not os.path.exists(f"{scratch}/never")


def test_unknown_report_fails(spark, scratch):
    with pytest.raises(ValueError):
        exports.report_export(spark, data_dir("sf0.001"), "nope", "json", out=scratch)


def test_report_difference_has_four_places(spark, scratch):
    rows = exports.report_export(spark, data_dir("sf0.01"), "max_diff", "json", out=scratch).collect()
    assert len(rows) == 5
    for r in rows:
        d = json.loads(r["record"])["difference"]
        assert d is None or (isinstance(d, str) and len(d.split(".")[1]) == 4)


def test_merge_students_in_upload_order(spark, scratch):
    rows = exports.merge_export(spark, data_dir("odd"), "json", out=f"{scratch}/m").collect()
    ids = [r["room_id"] for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        for s in json.loads(r["students"]):
            assert s["room"] == r["room_id"]


def test_merge_writes_one_json_document(spark, scratch):
    rows = exports.merge_export(spark, data_dir("odd"), "json", out=f"{scratch}/m").collect()
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/m/part-*")))
    assert text.isascii()
    document = json.loads(text)
    assert [r["id"] for r in document] == sorted(r["room_id"] for r in rows)
    assert {r["id"]: r["students"] for r in document} == {r["room_id"]: json.loads(r["students"]) for r in rows}


def test_nested_json_files_are_each_an_array(spark, scratch):
    rows = exports.json_sink_nested(spark, data_dir("odd"), out=f"{scratch}/n").collect()
    texts = [open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/n/part-*") if os.path.getsize(p)]
    records = [room for text in texts for room in json.loads(text)]
    listed = lambda rooms: sorted(json.dumps(r, sort_keys=True) for r in rooms)
    assert texts and all(t.isascii() for t in texts)
    assert listed(records) == listed(json.loads(r.record) for r in rows)
    want = exports.merge_export(spark, data_dir("odd"), out=f"{scratch}/m").collect()
    assert listed(records) == listed({"id": r.room_id, "name": r.name, "students": json.loads(r.students)} for r in want)


def test_json_report_keeps_non_ascii_and_four_decimals(spark, scratch):
    """Made-up rooms: ages 70 days apart, one unknown birthday, two rooms of one name."""
    meta = "1 as file_pos, 'f' as file_name, timestamp'2026-01-01' as loaded_at"
    rooms = spark.createDataFrame([(1, "Çé"), (2, "B"), (3, "B")], "id long, name string")
    rooms.selectExpr("id as upload_seq", "*", *meta.split(", ")).write.parquet(f"{scratch}/room_uploads.parquet")
    students = [(1, "2001-01-01", 1), (2, "2001-03-12", 1), (3, None, 2), (4, "2001-01-01", 3)]
    students = spark.createDataFrame(students, "id long, birthday string, room long")
    students.selectExpr("id as upload_seq", "*", "'M' as sex", "'x' as name", *meta.split(", ")).write.parquet(f"{scratch}/student_uploads.parquet")
    got = {r["rank"]: json.loads(r.record) for r in exports.json_sink_report(spark, scratch, out=f"{scratch}/max_diff").collect()}
    assert got == {
        1: {"name": "Çé", "difference": "0.1916"}, 2: {"name": "B", "difference": "0.0000"}, 3: {"name": "B", "difference": None}
    }
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/max_diff/part-*"))
    assert "Çé" in text and '"difference":null' in text


def test_json_document_of_no_rows(spark, scratch):
    write_json_document(spark.createDataFrame([], "id long"), f"{scratch}/none", "id")
    assert json.loads("".join(open(p).read() for p in sorted(glob.glob(f"{scratch}/none/part-*")))) == []


def test_nested_document_parts_a_parent_over_files(spark, scratch):
    """Made-up rooms: one with most students, one without any, students of no room."""
    parent = spark.createDataFrame([(2, "é}"), (1, None), (3, "c")], "id long, name string")
    child = [(i, None if i % 50 == 0 else 9 if i % 50 == 1 else 3 if i % 50 == 2 else 2, i // 2) for i in range(3000)]
    table = spark.createDataFrame(child, "id long, room long, seq long").repartition(5)
    # So few rows would otherwise be put into one file.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        write_nested_document(parent, table, f"{scratch}/n", "id", "room", ["seq", "id"], ["id", "room"], "students")
    finally:
        spark.conf.unset(merging)
    files = [open(p).read() for p in sorted(glob.glob(f"{scratch}/n/part-*"))]
    of = lambda room: [{"id": i, "room": r} for i, r, _ in child if r == room]
    assert json.loads("".join(files)) == [
        {"id": 1, "name": None, "students": []}, {"id": 2, "name": "é}", "students": of(2)}, {"id": 3, "name": "c", "students": of(3)}
    ]
    assert sum('"room":2' in text for text in files) > 1
    write_nested_document(parent.limit(0), table, f"{scratch}/n", "id", "room", ["seq", "id"], ["id", "room"], "students")
    assert json.loads("".join(open(p).read() for p in sorted(glob.glob(f"{scratch}/n/part-*")))) == []


def test_xml_document_layout_round_trip(spark, scratch):
    import xml.etree.ElementTree as ET

    from roomledger.sources.files import read_xml_document

    df = rooms(spark).repartition(2)
    write_xml(df, f"{scratch}/doc", layout="document", root_tag="rooms", row_tag="room")
    for p in glob.glob(f"{scratch}/doc/part-*"):
        if os.path.getsize(p):
            assert ET.parse(p).getroot().tag == "rooms"
    back = read_xml_document(spark, f"{scratch}/doc", df.schema, "room")
    norm = lambda rows: sorted((r["id"], r["name"], [tuple(s) for s in (r["students"] or [])]) for r in rows)
    assert norm(back.collect()) == norm(df.collect())


def test_batches_become_one_document_each(spark, scratch):
    """Made-up upload files: repeated rooms, numbers spelled two ways, a later file, a batch without students."""
    deep = "[" * 900 + "]" * 900
    rooms_body = '[{"id": 1, "students": 9, "name": "\u00c9<"}, {"id": 1.0}, {"id": "2"}, {"name": null}, {"id": 3}]'
    students_body = (
        '[{"id": 7, "room": 1e0, "x": [1.50, null]}, {"room": 2}, {"room": null}, {"id": ' + "9" * 5000
        + ', "room": 3, "deep": ' + deep + ", \"half\": \"\\ud800\"}]"
    )
    files = [
        ("a", 1, "rooms", 1, '[{"id": 5}]'), ("b", 1, "rooms", 2, rooms_body), ("c", 1, "rooms", 3, "[broken"),
        ("d", 1, "students", 1, students_body), ("d", 1, "students", 1, students_body), ("e", 2, "rooms", 1, "[]"),
        ("f", 2, "students", 1, None), ("g", None, "rooms", 1, "[]"),
    ]
    table = spark.createDataFrame(files, "file_name string, batch_id long, kind string, arrived_at long, body string")
    table.withColumn("arrived_at", F.timestamp_seconds("arrived_at")).write.parquet(f"{scratch}/upload_files.parquet")
    out = f"{scratch}/out"
    [row] = exports.batch_merge_export(spark, scratch, out=out).collect()
    numbers = {"parse_int": str, "parse_float": str}
    rooms = json.loads(rooms_body, **numbers)
    first, unmatched, _, last = json.loads(students_body, **numbers)
    want = [r | {"students": []} for r in rooms]
    want[0]["students"] = want[1]["students"] = [first]
    want[4]["students"] = [last]
    got = json.loads(row.document, **numbers)
    assert row.batch_id == 1 and got == want and unmatched not in [first, last]
    assert list(got[0]) == ["id", "name", "students"]
    assert row.document.isascii() and row.document.startswith('[\n    {\n        "id": 1,\n        "name": "\\u00c9<"')
    [written] = glob.glob(f"{out}/batch_id=1/*.txt")
    assert open(written).read() == row.document + "\n"
    assert [tuple(r) for r in exports.incomplete_batches(spark.read.parquet(f"{scratch}/upload_files.parquet")).collect()] == [
        (2, False, True)
    ]
    [row] = exports.batch_merge_export(spark, scratch, "xml").collect()
    assert row.document.startswith("<id>\n\t1\n</id>\n<name>\n\t\u00c9&lt;\n</name>\n<students>\n\t<id>\n\t\t7\n\t</id>")
    with pytest.raises(ValueError):
        exports.batch_merge_export(spark, scratch, "csv", out=f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")
