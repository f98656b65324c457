"""Streaming jobs: restarts and replayed batches give the same rows as one batch run."""

from __future__ import annotations

import datetime as dt
import glob
import os

from roomledger.operators.events import unique_events
from roomledger.streaming.checkins import (
    CHECKIN_SCHEMA,
    hourly_counts,
    late_split,
    read_checkin_files,
    run_checkin_stream,
    stored_daily_late,
    stored_events,
    stored_hourly,
    stored_late_events,
)

T0 = dt.datetime(2026, 3, 1, 10, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# Made-up check-ins in arrival order: repeats, an exact copy, a repeat a week
# later, late arrivals, a negative delay and a null student.
ARRIVALS = [
    [
        (1, 7, "desk", "1.0", "ios", at(0), at(1)),
        (2, 8, "desk", "1.0", "ios", at(5), at(6)),
        (2, 8, "desk", "1.0", "ios", at(5), at(6)),
        (3, None, "gym", None, None, at(10), at(9)),
    ],
    [
        (1, 7, "desk", "1.0", "ios", at(0), at(20)),
        (4, 9, "gym", "2.0", "android", at(-300), at(30)),
        (5, 7, "desk", "1.1", "ios", at(25), at(40)),
        (5, 7, "desk", "1.1", "ios", at(25), at(41)),
    ],
    [
        (6, 9, "desk", "1.1", "ios", at(-2000), at(60)),
        (2, 8, "desk", "1.0", "ios", at(5), at(7 * 24 * 60)),
    ],
]


def land(spark, folder, i):
    rows = ARRIVALS[i]
    spark.createDataFrame(rows, CHECKIN_SCHEMA).coalesce(1).write.parquet(f"{folder}/{i:03d}")


def everything(spark):
    return spark.createDataFrame([r for chunk in ARRIVALS for r in chunk], CHECKIN_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_restart_and_replay_match_batch_run(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, landing, 0)
    run_checkin_stream(read_checkin_files(spark, f"{landing}/*", 1), out)
    land(spark, landing, 1)
    run_checkin_stream(read_checkin_files(spark, f"{landing}/*", 1), out)
    # Forget that the last batch finished, as after a crash before its commit.
    commits = sorted(glob.glob(f"{out}/_checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    land(spark, landing, 2)
    run_checkin_stream(read_checkin_files(spark, f"{landing}/*", 1), out)

    want_events = unique_events(everything(spark))
    assert rows(stored_events(spark, out)) == rows(want_events)
    assert stored_events(spark, out).count() == 6
    want_hourly = hourly_counts(want_events).select("app", "hour", "events", "students")
    assert rows(stored_hourly(spark, out)) == rows(want_hourly)
    want_late = late_split(want_events).select("app", "day", "on_time", "late", "max_delay_s")
    assert rows(stored_daily_late(spark, out)) == rows(want_late)
    late_ids = sorted(r["event_id"] for r in stored_late_events(spark, out).collect())
    assert late_ids == [4, 6]


def test_seen_events_are_kept_in_few_parts(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, landing, 0)
    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(4 * cores))
    try:
        run_checkin_stream(read_checkin_files(spark, f"{landing}/*", 1), out)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(4 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(glob.glob(f"{out}/_checkpoint/state/0/[0-9]*")) == cores
    assert stored_events(spark, out).count() == 3


def test_late_split_rules(spark):
    events = unique_events(everything(spark))
    got = {(r["app"], str(r["day"])): (r["on_time"], r["late"], r["max_delay_s"]) for r in late_split(events).collect()}
    # Event 3 arrives a minute early (on time), event 4 five and a half hours late.
    assert got[("gym", "2026-03-01")] == (1, 1, 330 * 60)
    assert got[("desk", "2026-02-28")] == (0, 1, 2060 * 60)
    assert got[("desk", "2026-03-01")] == (3, 0, 15 * 60)
    assert len(got) == 3
