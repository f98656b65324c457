"""Room admin changes: the distributed replay equals a one-change-at-a-time replay."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from roomledger.plans import changes as jobs
from roomledger.plans.changes import apply_changes
from roomledger.operators.changes import change_outcomes, replay as replay_log, resolve_chains


def latest(rows, key="id", seq="upload_seq"):
    best = {}
    for r in rows:
        if r[key] is None:
            continue
        if r[key] not in best or r[seq] > best[r[key]][seq]:
            best[r[key]] = r
    return best


def replay(room_ids, students, changes):
    """Apply the log one change at a time, as the job must behave."""
    rooms = {r: r for r in room_ids}  # current id -> original id
    hops = {r: 0 for r in room_ids}
    deleted = set()
    student_room = dict(students)
    report = {}
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        action = (c["action"] or "").strip().lower()
        x, y = c["room_id"], c["new_id"]
        if x not in rooms or action not in ("delete", "rekey"):
            report[c["change_id"]] = ("rejected", 0)
            continue
        if action == "rekey":
            if y is None or (y != x and y in rooms):
                report[c["change_id"]] = ("rejected", 0)
                continue
            if y == x:
                report[c["change_id"]] = ("noop", 0)
                continue
        hit = [s for s, r in student_room.items() if r == x]
        for s in hit:
            student_room[s] = None
        original = rooms.pop(x)
        if action == "rekey":
            rooms[y] = original
            hops[original] += 1
        else:
            deleted.add(original)
        report[c["change_id"]] = ("applied", len(hit))
    final = {orig: cur for cur, orig in rooms.items()}
    resolved = {
        r: (None if r in deleted else final[r], hops[r], r in deleted) for r in room_ids
    }
    return report, resolved, student_room


def _rows(path):
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_replay_matches_sequential(spark, sf):
    base = data_dir(sf)
    rooms = latest(_rows(f"{base}/room_uploads.parquet"))
    studs = latest(_rows(f"{base}/student_uploads.parquet"))
    log = _rows(f"{base}/room_changes.parquet")
    want_report, want_resolved, want_students = replay(
        list(rooms), {s: r["room"] for s, r in studs.items()}, log
    )
    got = {r["change_id"]: (r["outcome"], r["students_nulled"]) for r in jobs.room_changes_apply(spark, base).collect()}
    assert got == want_report
    resolved = {
        r["original_id"]: (r["final_id"], r["hops"], r["deleted"])
        for r in jobs.room_rekey_resolve(spark, base).collect()
    }
    assert resolved == want_resolved


def _log(spark, rows):
    t0 = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(cid, x, a, y, t0 + dt.timedelta(minutes=m), None) for cid, x, a, y, m in rows],
        "change_id bigint, room_id bigint, action string, new_id bigint, changed_at timestamp, changed_by string",
    )


def test_chains_clashes_and_late_effects(spark):
    rooms = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "id bigint, name string")
    students = spark.createDataFrame(
        [(10, 1), (11, 1), (12, 2), (13, 5), (14, None), (15, 3)], "id bigint, room bigint"
    )
    log = _log(
        spark,
        [
            (1, 1, "REKEY", 5, 0),  # room 1 moves to the free id 5; students 10 and 11 are nulled
            (2, 2, "rekey", 1, 1),  # 2 -> 1, free since change 1
            (3, 1, "rekey", 1, 2),  # noop: id 1 is room 2 now
            (4, 3, "rekey", 1, 3),  # rejected: 1 is taken
            (5, 5, "delete", None, 4),  # deletes room 1, now at 5; nulls student 13, who pointed at 5
            (6, 9, "delete", None, 5),  # rejected: unknown id
            (7, 4, "rekey", None, 6),  # rejected: null new id
            (8, 1, " Rekey ", 7, 6),  # room 2: 1 -> 7
            (9, 7, "rekey", 8, 7),  # room 2: 7 -> 8
            (10, 3, "move", 9, 8),  # rejected: unknown action
        ],
    )
    report, final_rooms, final_students = apply_changes(rooms, students, log)
    got = {r["change_id"]: (r["outcome"], r["students_nulled"]) for r in report.collect()}
    want, resolved, want_students = replay(
        [1, 2, 3, 4], {10: 1, 11: 1, 12: 2, 13: 5, 14: None, 15: 3}, [r.asDict() for r in log.collect()]
    )
    assert got == want
    assert got[1] == ("applied", 2) and got[3] == ("noop", 0) and got[5] == ("applied", 1)
    assert {r["id"]: r["room"] for r in final_students.collect()} == want_students
    assert sorted((r["id"], r["name"]) for r in final_rooms.collect()) == [(3, "c"), (4, "d"), (8, "b")]
    _, events = change_outcomes(log, rooms.select("id"))
    chains = {r["original_id"]: (r["final_id"], r["hops"], r["deleted"]) for r in resolve_chains(events, rooms.select("id")).collect()}
    assert chains == resolved == {1: (None, 1, True), 2: (8, 3, False), 3: (3, 0, False), 4: (4, 0, False)}


@pytest.mark.parametrize("most_in_group", [1_000_000, 50])
def test_long_chains_equal_a_sequential_replay(spark, most_in_group):
    """Made-up log: a room re-keyed 1,000 times, and many short chains that meet, clash and end.

    With a low limit the large group is decided by the fixpoint over its changes.
    """
    rng = random.Random(6)
    n = 1_000 if most_in_group > 50 else 60
    rows = [(i, 10_000 + i, "rekey", 10_001 + i, i) for i in range(n)]
    for i in range(600):
        x = rng.randrange(1, 300)
        rows.append((n + i, x, rng.choice(["rekey", "rekey", "delete"]), rng.choice([None, x, x + rng.randrange(-2, 3)]), rng.randrange(n)))
    # An id beyond 2^53 next to missing ones.
    rows.append((5_000, 2**60 + 1, "rekey", 2**60 + 3, 5))
    rooms = [10_000, 2**60 + 1, *range(1, 300, 2)]
    log = _log(spark, rows)
    report, resolved, _ = replay(rooms, {}, [r.asDict() for r in log.collect()])
    got = replay_log(log, spark.createDataFrame([(r,) for r in rooms], "id long"), most_in_group)
    assert {r.change_id: r.outcome for r in got.outcomes.collect()} == {c: outcome for c, (outcome, _) in report.items()}
    assert {r.original_id: (r.final_id, r.hops, r.deleted) for r in got.parents.collect()} == resolved


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_delete_and_rekey_once(spark, sf):
    base = data_dir(sf)
    rooms = latest(_rows(f"{base}/room_uploads.parquet"))
    studs = latest(_rows(f"{base}/student_uploads.parquet"))
    log = _rows(f"{base}/room_changes.parquet")
    action = lambda c: (c["action"] or "").strip().lower()
    gone = {c["room_id"] for c in log if action(c) == "delete"} & set(rooms)
    got = {r["student_id"]: (r["room"], r["deleted_rooms"]) for r in jobs.on_delete_set_null(spark, base).collect()}
    want = {s: (None if r["room"] in gone else r["room"], len(gone)) for s, r in studs.items()}
    assert got == want

    mapping = {}
    for c in sorted(log, key=lambda c: (c["changed_at"], c["change_id"])):
        if action(c) == "rekey" and c["new_id"] is not None:
            mapping[c["room_id"]] = c["new_id"]
    result = [(mapping.get(r, r), r) for r in rooms]
    holders = {}
    for new, _ in result:
        holders[new] = holders.get(new, 0) + 1
    want = sorted((new, old, holders[new] > 1) for new, old in result)
    got = sorted((r["room_id"], r["old_id"], r["key_clash"]) for r in jobs.on_update_set_null(spark, base).collect())
    assert got == want
