"""Which fields and JSON types raw upload files send."""

from __future__ import annotations

import json
import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from roomledger.config import run_folder
from roomledger.sources.json_uploads import inspect_text
from roomledger.sources.tables import read_table

#: Type of a field that a record lacks while others of its kind have it.
MISSING = "missing"
_TYPES = {
    str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array",
}
PROFILE_TYPE = T.StructType().add("records", T.LongType()).add("fields", T.ArrayType(
    T.StructType().add("field", T.StringType()).add("type", T.StringType()).add("records", T.LongType())
))

# Ship this module's helpers with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def field_types(body: str | None) -> tuple[int, list[tuple[str, str, int]]]:
    """Number of records of a file, and records by field and type; none if the file is not valid.

    Only fields that some record of the file has are listed.
    """
    if inspect_text(body)["reason"] is not None:
        return 0, []
    # Only the type of a number matters, so whole numbers may be of any length.
    records = json.loads(body, parse_int=lambda digits: 0)
    counts = Counter((name, _TYPES[type(value)]) for record in records for name, value in record.items())
    present = Counter(name for record in records for name in record)
    counts.update({(name, MISSING): len(records) - n for name, n in present.items() if n < len(records)})
    # Half of a surrogate pair is no character and cannot be stored.
    return len(records), [(name.encode("utf-8", "replace").decode(), kind, n) for (name, kind), n in counts.items()]


@pandas_udf(PROFILE_TYPE)
def profile_body(bodies: pd.Series) -> pd.DataFrame:
    """:func:`field_types` of a batch of file bodies."""
    found = [field_types(b) for b in bodies]
    fields = [[{"field": f, "type": t, "records": n} for f, t, n in listed] for _, listed in found]
    return pd.DataFrame({"records": [n for n, _ in found], "fields": fields})


def profile_files(files: DataFrame) -> DataFrame:
    """``kind, field, type, records, files, first_at, last_at`` over all valid ``files``.

    Over its types, a field's records add up to all records of its kind. ``files`` counts the files
    that hold such records; the times are those at which the first and the last of them arrived.
    """
    spark = files.sparkSession
    folder = run_folder(spark, "upload_profile")
    files.select("kind", "arrived_at", profile_body("body").alias("found")).select(
        "kind", "arrived_at", "found.*"
    ).filter("records > 0").write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    # One row per kind with the names of its fields.
    known = files.select("kind", F.explode("fields.field").alias("field")).groupBy("kind").agg(
        F.collect_set("field").alias("known")
    )
    absent = F.transform(
        F.array_except("known", "fields.field"),
        lambda f: F.struct(f.alias("field"), F.lit(MISSING).alias("type"), F.col("records").alias("records")),
    )
    rows = files.join(F.broadcast(known), "kind").select("kind", "arrived_at", F.inline(F.concat("fields", absent)))
    return rows.groupBy("kind", "field", "type").agg(
        F.sum("records").alias("records"), F.count("*").alias("files"),
        F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"),
    )


def upload_schema_profile(spark: SparkSession, base: str) -> DataFrame:
    """Fields and JSON types that the upload files send, how often and since when."""
    return profile_files(read_table(spark, base, "upload_files"))
