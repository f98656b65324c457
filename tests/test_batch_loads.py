"""Upload batches are loaded whole or refused whole, as a replay of one batch after the other does it."""

from __future__ import annotations

import json
import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_dir
from roomledger.plans.batch_loads import batches_append, load_batches
from roomledger.sources import json_uploads

COLUMNS = "file_name string, batch_id long, kind string, arrived_at long, body string"


def replay(files):
    """Outcomes and stored ids by loading one batch after the other; names of up to ten letters only."""
    last = {}
    for name, batch, kind, at, body in files:
        try:
            records = json.loads(body)
        except (TypeError, ValueError):
            continue
        if batch is not None:
            last[batch, kind] = max(last.get((batch, kind), (0, "", [])), (at, name, records), key=lambda f: f[:2])
    both = [b for b, kind in last if kind == "rooms" and (b, "students") in last]
    rooms, students, out = set(), set(), {}
    for b in sorted(both, key=lambda b: (max(last[b, "rooms"][0], last[b, "students"][0]), b)):
        r, s = last[b, "rooms"][2], last[b, "students"][2]
        times = [Counter(x.get("id") for x in file) for file in (r, s)]
        own = {x.get("id") for x in r}

        def bad(x, seen, stored):
            i = x.get("id")
            return i is None or abs(i) >= 2**31 or seen[i] > 1 or i in stored

        bad_r = [x for x in r if bad(x, times[0], rooms) or len(x.get("name") or "") > 10]
        bad_s = [
            x for x in s
            if bad(x, times[1], students) or x.get("sex") not in (None, "M", "F")
            or x.get("room") is not None and x["room"] not in own | rooms
        ]
        out[b] = ("refused" if bad_r or bad_s else "loaded", len(r), len(s), len(bad_r), len(bad_s))
        if not bad_r and not bad_s:
            rooms |= own
            students |= {x["id"] for x in s}
    return out, rooms, students


def load(spark, files, out):
    table = spark.createDataFrame(files, COLUMNS).withColumn("arrived_at", F.timestamp_seconds("arrived_at"))
    got = {r.batch_id: tuple(r)[1:] for r in load_batches(spark, table, out).collect()}
    stored = [[r.id for r in spark.read.parquet(f"{out}/{t}").collect()] for t in ("rooms", "students")]
    return got, *stored


def test_batches_as_one_after_the_other(spark, scratch):
    """Made-up batches that compete for ids and lean on each other's rooms."""
    rng = random.Random(5)
    files = []
    for b in range(60):
        rooms = [{"id": i, "name": "r"} for i in rng.sample(range(90), rng.randint(0, 2))]
        students = [
            {"id": i, "room": rng.choice([None, rng.randrange(90), *[r["id"] for r in rooms] * 5])}
            for i in rng.sample(range(200), rng.randint(0, 3))
        ]
        at = rng.randrange(30)
        files += [(f"r{b}", b, "rooms", at, json.dumps(rooms)), (f"s{b}", b, "students", rng.randrange(30), json.dumps(students))]
    want, rooms, students = replay(files)
    assert {o[0] for o in want.values()} == {"loaded", "refused"}
    for _ in range(2):  # a rerun leaves the same tables
        got, stored_r, stored_s = load(spark, files, f"{scratch}/out")
        assert got == want
        assert sorted(stored_r) == sorted(rooms) and sorted(stored_s) == sorted(students)


def test_every_rule_refuses_a_batch(spark, scratch):
    """Made-up files: one rule broken per batch, then batches that lack a valid file."""
    one = '[{"id": 1, "name": "a"}]'
    files = [
        ("a", 1, "rooms", 1, one), ("b", 1, "students", 1, '[{"id": 1, "room": 1, "sex": "M"}]'),
        ("c", 2, "rooms", 2, one), ("d", 2, "students", 2, "[]"),
        ("e", 3, "rooms", 3, '[{"id": null}, {"id": 7}, {"id": 7}, {"id": 3000000000}, {"id": 8, "name": "abcdefghijk"}]'),
        ("f", 3, "students", 3, '[{"id": 5, "room": 7}, {"id": 6, "room": 99}, {"id": 9, "sex": "X"}]'),
        ("g", 4, "rooms", 4, "[]"), ("h", 4, "students", 4, '[{"id": 5, "room": 1}]'),
        ("i", 5, "rooms", 5, "[]"), ("j", 5, "students", 5, "[broken"), ("k", None, "rooms", 5, "[]"),
        ("l", 6, "rooms", 6, "[]"), ("m", 6, "students", 6, "[]"),
    ]
    got, rooms, students = load(spark, files, f"{scratch}/out")
    assert got == replay(files)[0] == {
        1: ("loaded", 1, 1, 0, 0), 2: ("refused", 1, 0, 1, 0), 3: ("refused", 5, 3, 5, 2), 4: ("loaded", 0, 1, 0, 0),
        6: ("loaded", 0, 0, 0, 0),
    }
    assert rooms == [1] and sorted(students) == [1, 5]
    found = {(r.batch_id, r.table, r.rule, r.key) for r in spark.read.parquet(f"{scratch}/out/violations").collect()}
    assert found == {
        (2, "rooms", "stored", 1), (3, "rooms", "null", None), (3, "rooms", "duplicate", 7), (3, "rooms", "range", 3000000000),
        (3, "rooms", "length", 8), (3, "students", "foreign_key", 6), (3, "students", "enum", 9),
    }
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/incomplete").collect()] == [(5, False, True)]


def test_no_files(spark, scratch):
    assert load(spark, [], f"{scratch}/out") == ({}, [], [])


def test_whole_upload_table(spark):
    rows = batches_append(spark, data_dir("sf0.001")).collect()
    assert rows and all((r.outcome == "refused") == (r.bad_rooms + r.bad_students > 0) for r in rows)


def test_workers_are_sent_few_bodies_at_once(spark, scratch, monkeypatch):
    @F.pandas_udf(json_uploads.INSPECT_TYPE)
    def as_many_rooms_as_bodies(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"reason": [None] * len(bodies), "records": [[{"id": None}] * len(bodies)] * len(bodies)})

    monkeypatch.setattr(json_uploads, "inspect_body", as_many_rooms_as_bodies)
    # Made-up files of a million characters each, two for each batch.
    files = spark.range(30).coalesce(1).selectExpr(
        "concat('f', id) as file_name", "id div 2 as batch_id", "if(id % 2 = 0, 'rooms', 'students') as kind",
        "timestamp_seconds(id) as arrived_at", "repeat('x', 1000000) as body",
    )
    found = load_batches(spark, files, scratch).collect()
    assert len(found) == 15
    assert max(r.rooms for r in found) <= 5
