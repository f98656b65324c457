"""Room reports, nesting and key changes on a small made-up fixture with known answers."""

from __future__ import annotations

from roomledger.functions.xml import render_record
from roomledger.operators.relations import childless, nest
from roomledger.plans import reports
from roomledger.plans.changes import delete_rooms, rekey_rooms

# Made-up rooms: 4 and 5 share a name, 6 is empty.
ROOMS = [(0, "Room #0"), (1, "Room #1"), (2, "Room #2"), (3, "Room #3"), (4, "Annex"), (5, "Annex"), (6, "Room #6")]
# Made-up students in upload order (the ordinal is the position).
STUDENTS = [
    ("2000-01-01T00:00:00.000000", 1, "Bo", 0, "M"),
    ("1999-12-01", 2, "Zoë & Co", 1, None),
    ("1999-01-01", 0, "Al", 0, "F"),
    ("2001-01-01", 3, "Cy", 2, "M"),
    ("2001-03-12", 4, "Di", 2, "M"),
    (None, 5, "Em", 3, "F"),
    (None, 6, "Fi", 3, None),
    ("1990-05-05", 7, "Gu", 4, "M"),
    ("2004-02-29", 8, "Ha", 4, "F"),
    ("1980-01-01", 9, "Io", 5, "M"),
    ("2002-02-02", 10, "Jo", None, "F"),
]


def tables(spark):
    rooms = spark.createDataFrame(ROOMS, "id bigint, name string")
    students = spark.createDataFrame(
        [(*s, i) for i, s in enumerate(STUDENTS)],
        "birthday string, id bigint, name string, room bigint, sex string, upload_seq bigint",
    )
    return rooms, students


def test_counts_keep_empty_and_same_named_rooms(spark):
    rooms, students = tables(spark)
    got = sorted((r["room_id"], r["name"], r["num"]) for r in reports.room_counts(rooms, students).collect())
    assert got == [(0, "Room #0", 2), (1, "Room #1", 1), (2, "Room #2", 2), (3, "Room #3", 2), (4, "Annex", 2), (5, "Annex", 1), (6, "Room #6", 0)]


def test_youngest_rooms_by_both_means(spark):
    rooms, students = tables(spark)
    typed = reports.typed_students(students)
    by_number = [r["room_id"] for r in reports.youngest_rooms(rooms, typed).orderBy("rank").collect()]
    by_days = [r["room_id"] for r in reports.youngest_rooms(rooms, typed, mode="days").orderBy("rank").collect()]
    assert by_number == [2, 0, 1, 4, 5]
    assert by_days == [2, 1, 0, 4, 5]


def test_widest_age_gap_rounds_once(spark):
    rooms, students = tables(spark)
    got = [
        (r["room_id"], r["difference"])
        for r in reports.widest_age_gap(rooms, reports.typed_students(students)).orderBy("rank").collect()
    ]
    assert got == [(4, 13.8207), (0, 0.9993), (2, 0.1916), (1, 0.0), (5, 0.0)]


def test_mixed_sex_rooms(spark):
    rooms, students = tables(spark)
    got = sorted(r["room_id"] for r in reports.mixed_sex_rooms(rooms, reports.typed_students(students)).collect())
    assert got == [0, 4]


def test_nest_keeps_upload_order_and_empty_rooms(spark):
    rooms, students = tables(spark)
    nested = nest(rooms, students.repartition(5), "id", "room", "upload_seq", ["id"], "students")
    got = {r["id"]: [s["id"] for s in r["students"]] for r in nested.collect()}
    assert got == {0: [1, 0], 1: [2], 2: [3, 4], 3: [5, 6], 4: [7, 8], 5: [9], 6: []}
    assert [r["id"] for r in childless(rooms, students, "id", "room").collect()] == [6]


def test_merge_xml_text(spark):
    rooms, students = tables(spark)
    nested = nest(rooms, students, "id", "room", "upload_seq", ["birthday", "id", "name", "room", "sex"], "students")
    room1 = nested.filter("id = 1")
    text = room1.select(render_record(room1.schema, escaped=False).alias("x")).first()["x"]
    assert text == (
        "<id>\n\t1\n</id>\n<name>\n\tRoom #1\n</name>\n<students>\n"
        "\t<birthday>\n\t\t1999-12-01\n\t</birthday>\n\t<id>\n\t\t2\n\t</id>\n"
        "\t<name>\n\t\tZoë & Co\n\t</name>\n\t<room>\n\t\t1\n\t</room>\n"
        "\t<sex>\n\t\tNone\n\t</sex>\n</students>"
    )


def test_delete_and_rekey(spark):
    rooms, students = tables(spark)
    ids = spark.createDataFrame([(0,)], "id bigint")
    _, after, _ = delete_rooms(rooms, students, ids)
    nulled = sorted(r["id"] for r in after.filter("room is null").collect())
    assert nulled == [0, 1, 10]
    mapping = spark.createDataFrame([(2, 20), (4, 4)], "old_id bigint, new_id bigint")
    rekeyed, moved = rekey_rooms(rooms, students, mapping)
    assert sorted(r["id"] for r in moved.filter("room is null").collect()) == [3, 4, 10]
    assert {r["old_id"]: r["id"] for r in rekeyed.collect()}[2] == 20


def test_reports_run_in_the_jvm(spark):
    rooms, students = tables(spark)
    typed = reports.typed_students(students)
    for df in (
        reports.room_counts(rooms, students),
        reports.youngest_rooms(rooms, typed),
        reports.widest_age_gap(rooms, typed),
        reports.mixed_sex_rooms(rooms, typed),
        nest(rooms, students, "id", "room", "upload_seq", ["id"], "students"),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
