"""Raw JSON upload files: strict validation and record extraction.

Spark's JSON reader is lenient (it accepts an empty file, trailing text and
reads only the first of several JSON Lines records), so each file body is
checked with a strict JSON parser inside an Arrow-batched pandas UDF, which
also returns the typed records. Everything around it (exploding records,
choosing which files load, landing and quarantine) is ordinary Spark work.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

RECORD_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("birthday", T.StringType()),
        T.StructField("room", T.LongType()),
        T.StructField("sex", T.StringType()),
        T.StructField("has_room", T.BooleanType()),
        T.StructField("id_digits", T.StringType()),
        T.StructField("room_digits", T.StringType()),
    ]
)
INSPECT_TYPE = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("records", T.ArrayType(RECORD_TYPE)),
    ]
)

# Why a file is not one JSON array of objects.
EMPTY = "empty"
NOT_JSON = "not_json"
NOT_ARRAY = "not_array"
BAD_ELEMENT = "bad_element"

#: Characters of file bodies that a worker holds parsed at once, or one longer body.
PARSED_AT_ONCE = 1_000_000

#: Bytes of file bodies that a worker is sent at once, or one longer body.
SENT_AT_ONCE = 4_000_000

_DIGITS = re.compile(r"[0-9]+")
_INTEGER = re.compile(r"-?[0-9]+")
_LONG_MAX = 2**63 - 1
_LONG_DIGITS = len(str(_LONG_MAX))


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


class _Long(str):
    """Digits of a JSON whole number too long for 64 bits."""


def _whole_number(digits: str) -> int | _Long:
    """A JSON whole number; one beyond 64 bits stays text, however long it is."""
    return int(digits) if len(digits) <= _LONG_DIGITS + 1 else _Long(digits)


def _digits(value) -> str | None:
    """A JSON integer of any length, or a string of ASCII digits, without leading zeros; else None."""
    if isinstance(value, bool) or not isinstance(value, int | str):
        return None
    found = _INTEGER.fullmatch(str(value)) if isinstance(value, int | _Long) else _DIGITS.fullmatch(value)
    if not found:
        return None
    sign, digits = ("-", found[0][1:]) if found[0][0] == "-" else ("", found[0])
    digits = digits.lstrip("0")
    return sign + digits if digits else "0"


def _integer(value) -> int | None:
    """A JSON integer, or a string of ASCII digits, as an integer; None if it is neither or beyond 64 bits."""
    digits = _digits(value)
    if digits is None or len(digits) > _LONG_DIGITS + 1:
        return None
    n = int(digits)
    return n if -_LONG_MAX - 1 <= n <= _LONG_MAX else None


def _text(value) -> str | None:
    if value is None:
        return None
    if not isinstance(value, str):
        value = json.dumps(value, ensure_ascii=False)
    # Half of a surrogate pair is no character and cannot be stored.
    return value.encode("utf-8", "replace").decode("utf-8")


def inspect_text(body: str | None) -> dict:
    """Validity reason (None when valid) and typed records of one file body.

    A body nested too deeply to be read counts as no JSON.
    """
    try:
        return _inspect(body)
    except RecursionError:
        return {"reason": NOT_JSON, "records": None}


def _inspect(body: str | None) -> dict:
    if body is None or body.strip(" \t\n\r") == "":
        return {"reason": EMPTY, "records": None}
    try:
        value = json.loads(body, parse_constant=_reject_constant, parse_int=_whole_number)
    except ValueError:
        return {"reason": NOT_JSON, "records": None}
    if not isinstance(value, list):
        return {"reason": NOT_ARRAY, "records": None}
    if not all(isinstance(el, dict) for el in value):
        return {"reason": BAD_ELEMENT, "records": None}
    records = [
        {
            "id": _integer(el.get("id")),
            "name": _text(el.get("name")),
            "birthday": _text(el.get("birthday")),
            "room": _integer(el.get("room")),
            "sex": _text(el.get("sex")),
            "has_room": el.get("room") is not None,
            "id_digits": _digits(el.get("id")),
            "room_digits": _digits(el.get("room")),
        }
        for el in value
    ]
    return {"reason": None, "records": records}


# Ship this module's helpers with the UDF, so executors need not have the
# package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pieces(bodies: pd.Series, most: int) -> Iterator[pd.Series]:
    """``bodies`` in runs that end once they have ``most`` characters."""
    start = size = 0
    for end, body in enumerate(bodies, 1):
        size += len(body or "")
        if size >= most or end == len(bodies):
            yield bodies.iloc[start:end]
            start, size = end, 0


@pandas_udf(INSPECT_TYPE)
def inspect_body(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """:func:`inspect_text` over batches of file bodies.

    Parsed records take many times the room of their text, so few files are held parsed at once.
    """
    for bodies in batches:
        for piece in _pieces(bodies, PARSED_AT_ONCE):
            out = [inspect_text(b) for b in piece]
            yield pd.DataFrame({"reason": [o["reason"] for o in out], "records": [o["records"] for o in out]})


@contextmanager
def few_bodies_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside send Python workers few file bodies at a time, whatever the number of files.

    By default Spark sends thousands of rows at once, and here each row is a whole file.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(SENT_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def digest(body: Column) -> Column:
    """Content hash used to recognise a body re-sent under another name."""
    return F.sha2(body, 256)


def inspect_files(files: DataFrame) -> DataFrame:
    """Upload files with ``reason``, ``valid``, ``records`` (count) and the parsed ``recs``."""
    checked = files.withColumn("_inspect", inspect_body(F.col("body")))
    return checked.select(
        *[c for c in files.columns if c != "body"],
        digest(F.col("body")).alias("digest"),
        F.col("_inspect.reason").alias("reason"),
        F.col("_inspect.reason").isNull().alias("valid"),
        F.size(F.col("_inspect.records")).cast("bigint").alias("records"),
        F.col("_inspect.records").alias("recs"),
    ).withColumn("records", F.when(F.col("valid"), F.col("records")))


def explode_records(inspected: DataFrame) -> DataFrame:
    """One row per record of each valid file: ``file_name``, 0-based ``pos`` and the fields."""
    return inspected.filter(F.col("valid")).select(
        "file_name", "kind", F.posexplode("recs").alias("pos", "r")
    ).select("file_name", "kind", F.col("pos").cast("bigint").alias("pos"), "r.*")


ROOM_FIELDS = ["id", "name"]
STUDENT_FIELDS = ["id", "name", "birthday", "room", "sex"]


def records_of_kind(records: DataFrame, kind: str) -> DataFrame:
    """Records shaped by the schema of ``kind``; fields the kind lacks are NULL."""
    if kind not in ("rooms", "students"):
        raise ValueError(f"unknown upload kind {kind!r}")
    keep = ROOM_FIELDS if kind == "rooms" else STUDENT_FIELDS
    return records.filter(F.col("kind") == kind).select(
        "file_name",
        "pos",
        *[
            (F.col(c) if c in keep else F.lit(None).cast(t)).alias(c)
            for c, t in [
                ("id", "bigint"),
                ("name", "string"),
                ("birthday", "string"),
                ("room", "bigint"),
                ("sex", "string"),
            ]
        ],
    )


def _list_files(spark, path: str, pattern: str) -> list[tuple[str, int, int]]:
    """``(path, length, modification ms)`` of the files under ``path`` matching ``pattern``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    glob = jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    found, it = [], fs.listFiles(root, True)
    while it.hasNext():
        status = it.next()
        p = status.getPath()
        if glob.accept(p):
            found.append((str(fs.makeQualified(p).toString()), status.getLen(), status.getModificationTime()))
    return found


def read_upload_folder(spark, path: str, kind: str, pattern: str = "*.json") -> DataFrame:
    """Raw upload files in a folder as rows ``(file_name, batch_id, kind, arrived_at, body)``.

    Bodies are read in parallel by the ``binaryFile`` source and decoded as
    UTF-8. That source skips empty files, so the folder listing supplies
    them with an empty body; they are then judged like any other file.
    ``batch_id`` is NULL and ``arrived_at`` is the file's modification time.
    """
    if kind not in ("rooms", "students"):
        raise ValueError(f"unknown upload kind {kind!r}")
    bodies = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path").alias("_p"), F.decode("content", "UTF-8").alias("body"))
    )
    listed = spark.createDataFrame(
        _list_files(spark, path, pattern), "file_name string, length bigint, mtime bigint"
    )
    joined = listed.join(bodies, F.regexp_replace("file_name", "^file:/+", "/") == F.regexp_replace("_p", "^file:/+", "/"), "left")
    return joined.select(
        "file_name",
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(kind).alias("kind"),
        F.timestamp_millis("mtime").alias("arrived_at"),
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
    )
