"""Stored tables: validation before writing, appends, clustered layout, JDBC round trips."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from roomledger.operators.rules import validate


def small(spark):
    # Made-up rooms and students with one defect of each kind.
    rooms = spark.createDataFrame(
        [(1, "A"), (2, "Name too long"), (3, "Pad       "), (2**31, "Big")], "id bigint, name string"
    )
    students = spark.createDataFrame(
        [
            (10, "2001-02-03", "Ann", 1, "f"),
            (11, "2001-02-30", "Bo", 1, "M"),
            (12, " 2002-01-01T10:00:00 ", "Cy", 3, " m "),
            (13, None, "Di", 2, None),
            (14, "1999", "Ed", None, "X"),
            (15, "2000-01-01", "x" * 31, 9, ""),
            (2**40, None, None, None, None),
        ],
        "id bigint, birthday string, name string, room bigint, sex string",
    )
    return rooms, students


def test_validate_rules(spark):
    rooms, students = small(spark)
    vr, vs, found = validate(rooms, students)
    got = sorted((r["table"], r["rule"], r["column"], r["key"]) for r in found.collect())
    assert got == sorted(
        [
            ("rooms", "length", "name", 2),
            ("rooms", "range", "id", 2**31),
            ("students", "date", "birthday", 11),
            ("students", "foreign_key", "room", 13),
            ("students", "date", "birthday", 14),
            ("students", "enum", "sex", 14),
            ("students", "length", "name", 15),
            ("students", "foreign_key", "room", 15),
            ("students", "enum", "sex", 15),
            ("students", "range", "id", 2**40),
        ]
    )
    assert sorted(r["id"] for r in vr.collect()) == [1, 3]
    stored = {r["id"]: r for r in vs.collect()}
    assert sorted(stored) == [10, 12]
    assert stored[12]["sex"] == "M" and str(stored[12]["birthday"]) == "2002-01-01"


def upload_file(name, batch, kind, minute, body):
    when = dt.datetime(2026, 5, 1, 8, minute, tzinfo=dt.timezone.utc)
    return name, batch, kind, when, body if isinstance(body, str) else json.dumps(body)
