"""Raw upload files: strict validation, record extraction and restart-safe ingest."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roomledger.plans import ingest
from roomledger.plans.ingest import ingest_files, ingest_result, landed_records
from roomledger.sources import json_uploads
from roomledger.sources.json_uploads import inspect_text

# Made-up upload bodies, one for each way a file can be bad.
BODIES = {
    "ok": '[{"id": 1, "name": "A"}, {"name": "B", "id": "2"}]',
    "ok_padded": '  \n[{"id": 3}]\n ',
    "empty": "",
    "blank": " \n\t ",
    "truncated": '[{"id": 1, "name": "A"',
    "junk": '[{"id": 1}] trailing',
    "lines": '{"id": 1}\n{"id": 2}',
    "wrapped": '{"rooms": [{"id": 1}]}',
    "bom": "\ufeff[{\"id\": 1}]",
    "scalar_element": '[{"id": 1}, 2]',
    "nan": '[{"id": NaN}]',
}


@pytest.mark.parametrize(
    "name,reason",
    [
        ("ok", None),
        ("ok_padded", None),
        ("empty", "empty"),
        ("blank", "empty"),
        ("truncated", "not_json"),
        ("junk", "not_json"),
        ("lines", "not_json"),
        ("wrapped", "not_array"),
        ("bom", "not_json"),
        ("scalar_element", "bad_element"),
        ("nan", "not_json"),
    ],
)
def test_reasons(name, reason):
    assert inspect_text(BODIES[name])["reason"] == reason


def test_records_by_key_name():
    recs = inspect_text('[{"sex": "F", "room": "7", "id": 5, "birthday": "2001-01-01"}, {"id": "x1", "room": 2.5}]')["records"]
    assert recs[0] == {"id": 5, "name": None, "birthday": "2001-01-01", "room": 7, "sex": "F", "has_room": True, "id_digits": "5", "room_digits": "7"}
    assert recs[1]["id"] is None and recs[1]["room"] is None and recs[1]["has_room"]


def files_df(spark, rows):
    t0 = dt.datetime(2026, 5, 1)
    return spark.createDataFrame(
        [(n, b, k, t0 + dt.timedelta(minutes=m), body) for n, b, k, m, body in rows],
        "file_name string, batch_id bigint, kind string, arrived_at timestamp, body string",
    )


def test_ingest_loads_each_body_once_and_survives_rerun(spark, scratch):
    first = files_df(
        spark,
        [
            ("r1.json", 1, "rooms", 0, BODIES["ok"]),
            ("r1_again.json", 2, "rooms", 5, BODIES["ok"]),
            ("bad.json", 2, "rooms", 6, BODIES["junk"]),
        ],
    )
    ingest_files(spark, first, scratch, "run1")
    # The same run started again after a stop rewrites its own output.
    ingest_files(spark, first, scratch, "run1")
    later = files_df(
        spark,
        [("r1_third.json", 3, "rooms", 9, BODIES["ok"]), ("r3.json", 3, "rooms", 9, BODIES["ok_padded"])],
    )
    ingest_files(spark, first.unionByName(later), scratch, "run2")
    got = {r["file_name"]: (r["valid"], r["records"], r["loaded"]) for r in ingest_result(spark, scratch).collect()}
    assert got == {
        "r1.json": (True, 2, True),
        "r1_again.json": (True, 2, False),
        "bad.json": (False, None, False),
        "r1_third.json": (True, 2, False),
        "r3.json": (True, 1, True),
    }
    landed = sorted((r["file_name"], r["pos"], r["id"]) for r in landed_records(spark, scratch, "rooms").collect())
    assert landed == [("r1.json", 0, 1), ("r1.json", 1, 2), ("r3.json", 0, 3)]
    quarantined = spark.read.parquet(f"{scratch}/quarantine").select("file_name").collect()
    assert [r[0] for r in quarantined] == ["bad.json"]


def test_dangling_rooms_of_a_batch(spark, scratch):
    """Made-up batches: ids as text, with zeros in front and beyond 64 bits; a batch without rooms."""
    big = "1" + "0" * 20
    bodies = [
        (1, "rooms", f'[{{"id": {big}}}, {{"id": "007"}}, {{"id": -3}}, {{"id": "x"}}]'),
        (1, "students", f'[{{"room": "{big}"}}, {{"room": {big}}}, {{"room": 7}}, {{"room": -3}}, {{"room": null}}, {{}},'
                        f' {{"room": {big}1}}, {{"room": "-3"}}, {{"room": "x"}}, {{"room": 7.0}}]'),
        (2, "students", '[{"room": 1}, {"room": null}]'), (3, "rooms", "[broken"),
    ]
    rows = [(f"f{i}", batch, kind, i, body) for i, (batch, kind, body) in enumerate(bodies)]
    files = spark.createDataFrame(rows, "file_name string, batch_id long, kind string, arrived_at long, body string")
    files.withColumn("arrived_at", F.timestamp_seconds("arrived_at")).write.parquet(f"{scratch}/upload_files.parquet")
    got = sorted(map(tuple, ingest.upload_batch_reconcile(spark, scratch).collect()))
    assert got == [(1, True, True, 10, 4), (2, False, True, 2, 1), (3, False, False, 0, 0)]


def test_folder_reader_keeps_empty_files(spark, scratch):
    from roomledger.plans.ingest import judge_files
    from roomledger.sources.json_uploads import read_upload_folder

    for name, body in [("a.json", BODIES["ok"]), ("b.json", ""), ("c.json", BODIES["bom"]), ("d.txt", "x")]:
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as f:
            f.write(body)
    files = read_upload_folder(spark, scratch, "rooms")
    got = {r["file_name"].rsplit("/", 1)[1]: r["reason"] for r in judge_files(files).collect()}
    assert got == {"a.json": None, "b.json": "empty", "c.json": "not_json"}


def quarantine_by_replay(rooms, students):
    """Per (table, file): records, bad records, null ids, repeated ids and per-rule counts."""
    import datetime as dt
    import re

    def fits(i):
        return i is None or -(2**31) <= i <= 2**31 - 1

    def too_long(name, n):
        return name is not None and len(name.rstrip(" ")) > n

    def bad_date(b):
        if b is None:
            return False
        t = b.strip()
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?", t):
            return True
        try:
            dt.date.fromisoformat(t[:10])
            return False
        except ValueError:
            return True

    def bad_sex(s):
        return s is not None and s.strip().upper() not in ("M", "F")

    good_rooms = {i for f, i, name in rooms if i is not None and fits(i) and not too_long(name, 10)}
    out = []
    for table, recs in (("rooms", rooms), ("students", students)):
        files = sorted({r[0] for r in recs})
        for f in files:
            mine = [r for r in recs if r[0] == f]
            ids = [r[1] for r in mine]
            counts = {"range": 0, "length": 0, "date": 0, "enum": 0, "foreign_key": 0}
            bad = nulls = dups = 0
            for r in mine:
                i = r[1]
                broken = set()
                if not fits(i):
                    broken.add("range")
                if table == "rooms":
                    if too_long(r[2], 10):
                        broken.add("length")
                else:
                    _, _, name, birthday, sex, room = r
                    if too_long(name, 30):
                        broken.add("length")
                    if bad_date(birthday):
                        broken.add("date")
                    if bad_sex(sex):
                        broken.add("enum")
                    if room is not None and room not in good_rooms:
                        broken.add("foreign_key")
                for b in broken:
                    counts[b] += 1
                is_dup = i is not None and ids.count(i) > 1
                nulls += i is None
                dups += is_dup
                bad += bool(broken) or i is None or is_dup
            out.append((table, f, len(mine), bad, nulls, dups, *counts.values()))
    ordered = sorted(out, key=lambda r: (-r[3], r[0], r[1]))
    return [(n + 1, *r) for n, r in enumerate(ordered)]


def test_quarantine_summary_equals_a_record_by_record_replay(spark, scratch):
    from roomledger.plans.uploads import upload_quarantine_summary

    # Made-up uploads: a name too long only before trailing blanks are dropped,
    # an id beyond INT, a repeated id, NULL ids, an impossible date, a lower-case
    # sex, and rooms that break a rule or were never sent.
    rooms = [
        ("r1.json", 1, "A"),
        ("r1.json", 2, "Long name!!"),
        ("r1.json", 3, "Exactly10 "),
        ("r2.json", 2**31, "Huge"),
        ("r2.json", None, "Nil"),
        ("r2.json", 4, "D"),
        ("r2.json", 4, "D again"),
    ]
    students = [
        ("s1.json", 10, "Ann", "2001-01-01", "F", 1),
        ("s1.json", 11, "Bob", "2004-02-30", "m", 2),
        ("s1.json", 11, "Bob", "2001-01-01T10:00", "M", 3),
        ("s1.json", None, "Nobody", None, None, None),
        ("s2.json", 12, "C" * 31, "soon", "X", 9),
        ("s2.json", 13, "Dee   ", " 2000-12-31 ", " f ", 4),
        ("s2.json", 2**33, "Eve", None, "F", 2**31),
    ]
    base = f"{scratch}/tables"
    spark.createDataFrame(
        [(n, *r, 0, None) for n, r in enumerate(rooms)],
        "upload_seq bigint, file_name string, id bigint, name string, file_pos bigint, loaded_at timestamp",
    ).write.parquet(f"{base}/room_uploads.parquet")
    spark.createDataFrame(
        [(n, f, i, name, b, s, room, 0, None) for n, (f, i, name, b, s, room) in enumerate(students)],
        "upload_seq bigint, file_name string, id bigint, name string, birthday string, sex string, "
        "room bigint, file_pos bigint, loaded_at timestamp",
    ).write.parquet(f"{base}/student_uploads.parquet")
    got = sorted(tuple(r) for r in upload_quarantine_summary(spark, base).collect())
    assert got == quarantine_by_replay(rooms, students)


@pytest.mark.parametrize(
    "body, reason, ids",
    [
        ('[{"id": "%s"}]' % ("9" * 5000), None, [None]),
        ("[{\"id\": %s}]" % ("9" * 5000), None, [None]),
        ('[{"id": "0012", "name": "\\ud800x"}]', None, [12]),
        ("[" * 200_000, "not_json", None),
        ('[{"name": %s1%s}]' % ("[" * 100_000, "]" * 100_000), "not_json", None),
    ],
)
def test_odd_bodies_give_one_row(spark, body, reason, ids):
    """The bodies are deliberately odd, made up for the test."""
    from roomledger.sources.json_uploads import inspect_files

    files = spark.createDataFrame([("f", body)], "file_name string, body string")
    row = inspect_files(files).first()
    assert row.reason == reason
    assert (None if row.recs is None else [r.id for r in row.recs]) == ids


def test_ingest_resumes_after_a_stop_before_the_first_ledger_row(spark, scratch):
    import os

    from roomledger.plans.ingest import read_ledger

    os.makedirs(f"{scratch}/ledger/run=1/_temporary")
    assert read_ledger(spark, scratch).count() == 0


def test_few_files_are_held_parsed_at_once():
    # Made-up bodies: 40 of 100,000 characters, an empty one and one of three million.
    body = '[{"id": 1, "name": "' + "x" * 99_970 + '"}]'
    bodies = pd.Series([body] * 40 + [None, '[{"id": 2, "name": "' + "y" * 3_000_000 + '"}]'])
    pieces = list(json_uploads.inspect_body.func(iter([bodies])))
    assert max(map(len, pieces)) <= 11
    found = pd.concat(pieces)
    assert [r and r[0]["id"] for r in found["records"]] == [1] * 40 + [None, 2]
    assert found["reason"].tolist() == [None] * 40 + ["empty", None]


def test_only_ledger_rows_of_the_given_files_are_joined(spark):
    # A made-up ledger of many earlier files; two of the new ones are in it.
    ledger = spark.range(5000).selectExpr("concat('f', id) as file_name", "if(id % 2 = 0, 'rooms', 'students') as kind")
    files = spark.createDataFrame([("f7", "rooms"), ("f8", "rooms"), ("new", "rooms"), (None, None)], "file_name string, kind string")
    assert sorted(r.file_name for r in ingest.listed(ledger, files, "file_name").collect()) == ["f7", "f8"]
    assert [tuple(r) for r in ingest.listed(ledger, files, "kind", "file_name").collect()] == [("rooms", "f8")]


def test_ingest_sends_workers_few_bodies_at_once(spark, scratch, monkeypatch):
    @F.pandas_udf(json_uploads.INSPECT_TYPE)
    def count_bodies(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"reason": [str(len(bodies))] * len(bodies), "records": [None] * len(bodies)})

    monkeypatch.setattr(json_uploads, "inspect_body", count_bodies)
    # Made-up files of a million characters each.
    files = spark.range(30).coalesce(1).selectExpr(
        "concat('f', id) as file_name", "id as batch_id", "'rooms' as kind", "timestamp_seconds(id) as arrived_at",
        "repeat('x', 1000000) as body",
    )
    ledger = ingest_files(spark, files, scratch, "run1")
    assert ledger.count() == 30
    assert ledger.agg(F.max(F.col("reason").cast("int"))).first()[0] <= 5
