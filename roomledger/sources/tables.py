"""Stored Parquet tables of the room service and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns every upload record carries: load sequence, source file and position, load time.
_UPLOAD_META = [
    T.StructField("upload_seq", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_pos", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "room_uploads": T.StructType(
        _UPLOAD_META + [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
    ),
    "student_uploads": T.StructType(
        _UPLOAD_META
        + [
            T.StructField("birthday", T.StringType()),
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("room", T.LongType()),
            T.StructField("sex", T.StringType()),
        ]
    ),
}


def read_table(spark: SparkSession, base: str, name: str, declared: bool = False) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    ``declared=True`` reads it with the schema declared in :data:`SCHEMAS`
    instead of the one stored in the files.
    """
    reader = spark.read
    if declared:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{base.rstrip('/')}/{name}.parquet")
