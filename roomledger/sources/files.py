"""File sinks: JSON array documents, line-based XML text, and export by format name.

Every writer runs in parallel, one output file per partition, and overwrites
its target folder. A JSON target holds files that are each one JSON array of
record objects: the records are serialised by ``to_json`` on the JVM and each
partition is framed as an array by a small Arrow-batched step that only adds
``[``, ``,`` and ``]`` around the lines, so no partition is ever held as one
value. :func:`write_json_document` and :func:`write_nested_document` write a single array over
all files instead.
XML text needs no framing and goes straight to the text writer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.functions.xml import field_text, render_record

FORMATS = ("json", "xml")

# Ship this module's helpers with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def check_format(fmt: str) -> str:
    """``fmt`` when it is a known format name, spelled in lower case; else ValueError."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; expected one of {FORMATS}")
    return fmt


def stringify(df: DataFrame, decimals: dict[str, int] | None = None) -> DataFrame:
    """Decimals, dates and timestamps as strings; ``decimals`` names columns to fix to n places."""
    decimals = decimals or {}
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in decimals:
            c = c.cast(T.DecimalType(38 - decimals[f.name], decimals[f.name])).cast("string")
        elif isinstance(f.dataType, (T.DecimalType, T.DateType, T.TimestampType)):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def record_json(df: DataFrame, ascii_only: bool) -> Column:
    """Each row of ``df`` as a JSON object text, null fields kept."""
    options = {"ignoreNullFields": "false"}
    if ascii_only:
        options["writeNonAsciiCharacterAsCodePoint"] = "true"
    return F.to_json(F.struct(*df.columns), options)


def json_text(df: DataFrame, ascii_only: bool) -> DataFrame:
    """One ``value`` column: each row as a JSON object text."""
    return df.select(record_json(df, ascii_only).alias("value"))


def _frame_as_array(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Prefix the first line of a partition with ``[``, the others with ``,``; close with ``]``."""
    started = False
    for batch in batches:
        lines = batch["value"]
        if lines.empty:
            continue
        framed = "," + lines
        if not started:
            framed.iloc[0] = "[" + lines.iloc[0]
            started = True
        yield pd.DataFrame({"value": framed})
    if started:
        yield pd.DataFrame({"value": ["]"]})


def write_json(df: DataFrame, path: str, ascii_only: bool = True) -> None:
    """Write ``df`` as JSON array files, one array per partition, overwriting ``path``.

    ``ascii_only`` writes every non-ASCII character as a ``\\u`` escape.
    """
    text = json_text(df, ascii_only)
    text.mapInPandas(_frame_as_array, "value string").write.mode("overwrite").text(path)


def write_json_document(df: DataFrame, path: str, key: str, ascii_only: bool = True) -> None:
    """Write ``df`` as one JSON array in order of the unique ``key``, overwriting ``path``.

    The files, joined in order of their names, form the document, so it is written in
    parallel however large it is.
    """
    least = df.agg(F.min(key)).first()[0]
    comma = F.when(F.col(key) == F.lit(least), "").otherwise(",")
    rows = df.orderBy(key).select(F.concat(comma, record_json(df, ascii_only)).alias("value"))
    _write_array(rows, path)


def _write_array(lines: DataFrame, path: str) -> None:
    """Write the sorted ``value`` lines of an array between its brackets, overwriting ``path``."""
    ends = [lines.sparkSession.createDataFrame([(end,)], "value string").coalesce(1) for end in "[]"]
    ends[0].union(lines).union(ends[1]).write.mode("overwrite").text(path)


def write_nested_document(
    parent: DataFrame, child: DataFrame, path: str, pk: str, fk: str, order_by: list[str], fields: list[str], into: str,
    ascii_only: bool = True,
) -> None:
    """Write parents, each with its children in the field ``into``, as one JSON array, overwriting ``path``.

    Parents go by their unique ``pk``, a parent's children by ``order_by``, which must tell them apart. Each
    is a line of its own, sorted over all files, so a parent may have any number of children. The
    files, joined in order of their names, form the document.
    """
    least = parent.agg(F.min(pk)).first()[0]
    place = F.struct(*order_by)
    first = child.groupBy(F.col(fk).alias("_pk")).agg(F.min(place).alias("_first"))
    known = parent.select(F.col(pk).alias("_pk")).join(first, "_pk")
    line = lambda part, order, text: [F.col("_pk"), F.lit(part).alias("_part"), order.alias("_order"), text.alias("value")]

    opened = F.concat(F.regexp_replace(record_json(parent, ascii_only), r"\}$", ""), F.lit(f',"{into}":['))
    comma = F.when(F.col(pk) == F.lit(least), "").otherwise(",")
    parents = parent.withColumns({"_pk": F.col(pk), "_text": F.concat(comma, opened)})
    children = child.withColumns({"_pk": F.col(fk), "_text": record_json(child.select(*fields), ascii_only), "_at": place})
    children = children.join(known, "_pk")
    none = F.lit(None).cast(children.schema["_at"].dataType)
    comma = F.when(F.col("_at") == F.col("_first"), "").otherwise(",")
    lines = (
        parents.select(*line(0, none, F.col("_text")))
        .union(children.select(*line(1, F.col("_at"), F.concat(comma, "_text"))))
        .union(parents.select(*line(2, none, F.lit("]}"))))
    )
    _write_array(lines.orderBy("_pk", "_part", "_order").select("value"), path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Records of JSON array files, such as :func:`write_json` writes."""
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_xml(
    df: DataFrame,
    path: str,
    escaped: bool = True,
    layout: str = "fragment",
    root_tag: str = "rows",
    row_tag: str = "row",
) -> None:
    """Write every row as XML, overwriting ``path``.

    ``layout="fragment"`` writes the line-based text, records separated by
    newlines, with no root element. ``layout="document"`` writes well-formed
    XML files, each a ``root_tag`` element holding one ``row_tag`` element per
    row, with Spark's XML writer.
    """
    if layout == "document":
        (
            df.write.mode("overwrite")
            .format("xml")
            .option("rootTag", root_tag)
            .option("rowTag", row_tag)
            .save(path)
        )
        return
    if layout != "fragment":
        raise ValueError(f"unknown XML layout {layout!r}; expected 'fragment' or 'document'")
    text = df.select(render_record(df.schema, escaped).alias("value"))
    text.write.mode("overwrite").text(path)


def read_xml_document(
    spark: SparkSession, path: str, schema: T.StructType, row_tag: str = "row"
) -> DataFrame:
    """Rows of XML documents written with ``layout="document"``."""
    return spark.read.format("xml").option("rowTag", row_tag).schema(schema).load(path)


def read_xml_text(spark: SparkSession, path: str, first_field: str) -> DataFrame:
    """One ``xml`` row per record of the XML text files under ``path``.

    A line holding only the tag of ``first_field`` begins a record, so that line
    parts the files' text into records and no file is read as a whole.
    """
    opening = f"<{first_field}>\n"
    parts = spark.read.text(path, lineSep=f"\n{opening}").filter(F.col("value") != "")
    # Only the first record of a file still has its opening, and only the last one its final newline.
    record = F.regexp_replace(F.regexp_replace("value", f"^{opening}", ""), "\n$", "")
    return parts.select(F.concat(F.lit(opening), record).alias("xml"))


def read_xml_flat(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of XML text with flat fields, cast back to ``schema``."""
    records = read_xml_text(spark, path, schema.fields[0].name)
    return records.select(
        *[field_text(F.col("xml"), f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def export(df: DataFrame, path: str, fmt: str, ascii_only: bool = False) -> None:
    """Write ``df`` to ``path`` as ``json`` or ``xml``, overwriting; other names fail first."""
    if check_format(fmt) == "json":
        write_json(df, path, ascii_only)
    else:
        write_xml(df, path)


def read_export(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Records written by :func:`export` with a flat ``schema``, as JSON object text ``record``."""
    if check_format(fmt) == "json":
        rows = read_json(spark, path, schema)
    else:
        rows = read_xml_flat(spark, path, schema)
    return json_text(rows, ascii_only=False).withColumnRenamed("value", "record")
