"""Rehousing, duplicate people, field profiles and support cutoffs against plain-Python versions.

All names and uploads are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import heapq
import json
import random

from pyspark.sql import functions as F

from conftest import data_dir
from roomledger.plans import students, upload_profile
from roomledger.plans.reports import load_current
from roomledger.plans.students import one_edit_links


def placed_one_by_one(rooms, people):
    """Each student without a room takes the emptiest one, in order of id."""
    counts = dict.fromkeys(rooms, 0)
    for _, room in people:
        if room in counts:
            counts[room] += 1
    heap = [(n, room) for room, n in counts.items()]
    heapq.heapify(heap)
    for student, room in sorted(people):
        if room not in counts:
            if not heap:
                yield student, room, None, None
                continue
            n, new = heap[0]
            heapq.heapreplace(heap, (n + 1, new))
            yield student, room, new, n + 1


def test_rehousing_equals_one_placement_after_another(spark, monkeypatch):
    monkeypatch.setattr(students, "PLACES_AT_ONCE", 3)
    rng = random.Random(1)
    for rooms, n in (([4, 2, 9, 7], 60), ([5], 10), ([], 5), ([1, 2, 3], 0), (list(range(40)), 25)):
        people = [(i, rng.choice([None, 77, *rooms, *rooms[:1] * 5])) for i in range(n)]
        have = students.rehouse(
            spark.createDataFrame([(r, "x") for r in rooms], "id long, name string"),
            spark.createDataFrame(people, "id long, room long"),
        )
        assert sorted(map(tuple, have.collect())) == list(placed_one_by_one(rooms, people))


def test_rehoused_students_are_stored_with_their_rooms(spark, scratch):
    base = data_dir("odd")
    moves = {r.student_id: r.new_room for r in students.students_rehouse(spark, base, f"{scratch}/students").collect()}
    _, before = load_current(spark, base)
    stored = {r.id: r.room for r in spark.read.parquet(f"{scratch}/students").collect()}
    assert moves and stored == {r.id: moves.get(r.id, r.room) for r in before.collect()}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:]


def test_duplicate_people_equal_all_pairs(spark, scratch):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        name = "".join(rng.choices("abé", k=rng.randrange(1, 7)))
        rows.append((i, name, rng.choice(["2001-02-03", "2002-02-03T00:00:00", None])))
    rows += [(900, "  Zoé   Quill ", "2003-01-01"), (901, "ZOÉ QUILL", "2003-01-01"), (902, " ", "2003-01-01"), (903, None, "2003-01-01")]
    table = spark.createDataFrame(rows, "id long, name string, birthday string").select(
        "*", F.lit(None).cast("long").alias("room"), F.lit("F").alias("sex"), F.col("id").alias("upload_seq"))
    table.write.parquet(f"{scratch}/student_uploads.parquet")
    table.select("id", "name", "upload_seq").write.parquet(f"{scratch}/room_uploads.parquet")
    person = {i: i for i, name, born in rows if name and name.strip() and born}
    known = [(i, "zoé quill" if i >= 900 else name, born) for i, name, born in rows if i in person]
    for k, (a, name, born) in enumerate(known):
        for b, other, day in known[:k]:
            if born == day and one_edit(name, other) and person[a] != person[b]:
                low, high = sorted((person[a], person[b]))
                person = {i: low if p == high else p for i, p in person.items()}
    ids = {p: list(person.values()).count(p) for p in person.values()}
    names = {i: name for i, name, _ in rows}
    have = students.student_duplicates(spark, scratch).collect()
    assert sorted(map(tuple, have)) == [(i, p, ids[p], names[i]) for i, p in sorted(person.items()) if ids[p] > 1]


def test_field_profile_counts_every_record_once(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    bodies = [
        (1, "rooms", '[{"id": 1, "name": "a"}, {"id": "2", "id": 2.0}]'), (2, "rooms", '[{"id": 1e2, "x": [1]}]'),
        (3, "rooms", "[]"), (4, "rooms", '[{"id": 1'), (5, "students", json.dumps([{"id": 10**30, "name": None, "ok": True}])),
    ]
    files = spark.createDataFrame([(k, at(d), b) for d, k, b in bodies], "kind string, arrived_at timestamp, body string")
    have = sorted(map(tuple, upload_profile.profile_files(files).collect()))
    assert have == sorted([
        ("rooms", "id", "integer", 1, 1, at(1), at(1)), ("rooms", "id", "number", 2, 2, at(1), at(2)),
        ("rooms", "name", "string", 1, 1, at(1), at(1)), ("rooms", "name", "missing", 2, 2, at(1), at(2)),
        ("rooms", "x", "array", 1, 1, at(2), at(2)), ("rooms", "x", "missing", 2, 1, at(1), at(1)),
        ("students", "id", "integer", 1, 1, at(5), at(5)), ("students", "name", "null", 1, 1, at(5), at(5)),
        ("students", "ok", "boolean", 1, 1, at(5), at(5)),
    ])


def test_names_one_edit_apart_are_linked_without_lists(spark):
    # Made-up names: a replaced, an added and a removed character, and one that is two edits away.
    names = ["anna", "anne", "annaa", "ana", "bob", "boob", "xyz", "zyx"]
    rows = spark.createDataFrame([("2000-01-01", n, i) for i, n in enumerate(names)], "born string, compared string, node long")
    links = one_edit_links(rows)
    people = {i: i for i in range(len(names))}
    for u, v in sorted({(r["u"], r["v"]) for r in links.collect()}):
        a, b = people[u], people[v]
        people = {n: min(a, b) if p in (a, b) else p for n, p in people.items()}
    assert people == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 4, 6: 6, 7: 7}
    # The rows of a group are not gathered into lists, which cost twice the shuffled data.
    assert "collect_set" not in links._jdf.queryExecution().optimizedPlan().toString()
