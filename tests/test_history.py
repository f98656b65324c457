"""Room history spans: incremental merges equal one pass over all records."""

from __future__ import annotations

from conftest import data_dir
from roomledger.operators.history import SPAN_COLUMNS, merge_history, spans


def rows(df):
    return sorted(map(tuple, df.select(*SPAN_COLUMNS).collect()), key=repr)


def test_spans_rules(spark):
    # Made-up records: a re-sent record, a move, a move to NULL, two NULLs, a move back.
    recs = spark.createDataFrame(
        [(1, 5, 10), (1, 5, 11), (1, 6, 12), (1, None, 13), (1, None, 14), (1, 5, 15), (2, None, 3), (None, 1, 1)],
        "id bigint, room bigint, upload_seq bigint",
    )
    assert rows(spans(recs)) == sorted(
        [
            (1, 5, 10, 12, False),
            (1, 6, 12, 13, False),
            (1, None, 13, 15, False),
            (1, 5, 15, None, True),
            (2, None, 3, None, True),
        ],
        key=repr,
    )


def test_incremental_merge_is_idempotent(spark, scratch):
    uploads = spark.read.parquet(f"{data_dir('sf0.01')}/student_uploads.parquet").select("id", "room", "upload_seq")
    bounds = uploads.approxQuantile("upload_seq", [1 / 3, 2 / 3], 0.0)
    parts = [
        uploads.filter(f"upload_seq <= {bounds[0]}"),
        uploads.filter(f"upload_seq > {bounds[0]} and upload_seq <= {bounds[1]}"),
        uploads.filter(f"upload_seq > {bounds[1]}"),
    ]
    path = f"{scratch}/history"
    merge_history(spark, path, parts[0])
    merge_history(spark, path, parts[1])
    merge_history(spark, path, parts[1])
    merged = merge_history(spark, path, parts[2])
    again = merge_history(spark, path, uploads)
    want = rows(spans(uploads))
    assert rows(merged) == want
    assert rows(again) == want


def occupancy_by_replay(records):
    """Per (room, day): ids whose latest record loaded by the end of the day names the room."""
    import datetime as dt

    recs = [r for r in records if r[0] is not None]
    days = sorted({r[3].date() for r in recs})
    day, last = days[0], days[-1]
    out = {}
    while day <= last:
        held = {}
        for k, room, seq, ts in recs:
            if ts.date() <= day and (k not in held or seq > held[k][0]):
                held[k] = (seq, room)
        for _, room in held.values():
            if room is not None:
                out[(room, day)] = out.get((room, day), 0) + 1
        day += dt.timedelta(days=1)
    return sorted((room, d, n) for (room, d), n in out.items())


def test_daily_counts_equal_a_day_by_day_replay(spark):
    import datetime as dt

    from roomledger.operators.history import daily_counts

    def at(day, hour=12):
        return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)

    # Made-up records: two moves on one day, a move to NULL and back, a record
    # loaded out of sequence order, a re-sent record, a NULL id, gap days.
    records = [
        (1, 10, 1, at(1)),
        (1, 11, 2, at(1, 13)),
        (1, 10, 3, at(1, 14)),
        (2, 10, 4, at(1)),
        (2, None, 5, at(3)),
        (2, 11, 6, at(6)),
        (3, 11, 9, at(2)),
        (3, 12, 8, at(4)),
        (4, 12, 7, at(2, 23)),
        (4, 12, 10, at(5, 0)),
        (None, 10, 11, at(2)),
        (5, None, 12, at(4)),
    ]
    df = spark.createDataFrame(records, "id bigint, room bigint, upload_seq bigint, loaded_at timestamp")
    got = sorted(tuple(r) for r in daily_counts(df).collect())
    assert got == occupancy_by_replay(records)
    assert (11, dt.date(2026, 1, 4), 1) in got
