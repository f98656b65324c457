"""One nested document per upload batch, from the records of its two raw JSON files.

A file is split into records of raw text, each with its position and the key it is matched
by, since records keep every field as sent and so fit no table schema. Spark joins students
to rooms on batch and key and puts the texts together; only the finished document is one value.
"""

from __future__ import annotations

import json
import re
import sys
import uuid
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from roomledger.functions.xml import escape

# Ship this module's helpers with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Number(str):
    """A JSON number as it was spelled."""


def match_key(value: object) -> str | None:
    """Text that is equal for equal JSON values; numbers are equal by value and never equal text. None for null."""
    if value is None:
        return None
    if not isinstance(value, Number):
        return json.dumps(value, sort_keys=True)
    try:
        sign, digits, exponent = Decimal(value).as_tuple()
    except InvalidOperation:
        return f"number {value}"
    shown = "".join(map(str, digits)).lstrip("0")
    kept = shown.rstrip("0")
    return f"{'-' * sign}{kept}e{exponent + len(shown) - len(kept)}" if kept else "0"


def json_text(record: dict) -> str:
    """The record as JSON, four blanks per level, non-ASCII escaped, numbers spelled as sent."""
    mark = uuid.uuid4().hex

    def marked(value: object) -> object:
        if isinstance(value, Number):
            return mark + value
        if isinstance(value, dict):
            return {k: marked(v) for k, v in value.items()}
        return [marked(v) for v in value] if isinstance(value, list) else value

    return re.sub(f'"{mark}([^"]+)"', r"\1", json.dumps(marked(record), indent=4))


def xml_text(record: dict) -> str:
    """The record as line-based text with unescaped values, in the layout of :mod:`roomledger.functions.xml`.

    Tags are marked by a control character in place of ``<`` and ``>``, so that values can be escaped later.
    """
    lines: list[str] = []
    todo: list[tuple[int, object, str | None]] = [(0, record, None)]
    while todo:
        depth, value, line = todo.pop()
        pad = "\t" * depth
        if line is not None:
            lines.append(pad + line)
        elif isinstance(value, dict):
            for name, inner in reversed(value.items()):
                todo += [(depth, None, f"{CLOSE}{name}{END}"), (depth + 1, inner, None), (depth, None, f"{OPEN}{name}{END}")]
        elif isinstance(value, list) and value:
            todo += [(depth, item, None) for item in reversed(value)]
        else:
            lines.append("" if isinstance(value, list) else pad + str(value))
    return "\n".join(lines).encode("utf-8", "replace").decode("utf-8")


# Stand for "<", "</" and ">" of tags until values are escaped.
OPEN, CLOSE, END = "\x01", "\x02", "\x03"


@dataclass(frozen=True)
class Layout:
    """How the texts of records are put together.

    ``indent`` is what one more level adds to a line. A room's list of students stands between ``first`` and
    ``last``, or is ``none``.
    """

    write: object
    indent: str
    between: str
    first: str
    last: str
    none: str
    document: tuple[str, str, str]


LAYOUTS = {
    "json": Layout(
        json_text, "    ", ",\n", '    "students": [\n', "\n    ]\n}", '    "students": []\n}', ("[\n", "\n]", "[]")
    ),
    "xml": Layout(
        xml_text, "\t", "\n", f"{OPEN}students{END}\n", f"\n{CLOSE}students{END}", f"{OPEN}students{END}\n\n{CLOSE}students{END}", ("", "", "")
    ),
}


def _opened(room: dict, fmt: str) -> str:
    """Text of a room up to where its last field, ``students``, begins."""
    room = {k: v for k, v in room.items() if k != "students"}
    text = LAYOUTS[fmt].write(room)
    if fmt == "json":
        return text.removesuffix("\n}") + ",\n" if room else "{\n"
    return text + "\n" if room else ""


def split_records(body: Column, kind: str, fmt: str) -> Column:
    """``array<struct<pos, key, text>>``: the records of a valid file body of ``kind``.

    ``key`` is a room's ``id`` or a student's ``room``. A room's text is open at its end for its students.
    """
    field = "id" if kind == "rooms" else "room"

    def split(text: str) -> list[dict]:
        # Deeply nested values take several calls per level to write.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 50_000))
        records = json.loads(text, parse_int=Number, parse_float=Number)
        write = LAYOUTS[fmt].write if kind == "students" else lambda room: _opened(room, fmt)
        return [{"pos": i, "key": match_key(r.get(field)), "text": write(r)} for i, r in enumerate(records)]

    @pandas_udf("array<struct<pos: long, key: string, text: string>>")
    def records(bodies: pd.Series) -> pd.Series:
        return pd.Series([split(b) for b in bodies], dtype=object)

    return records(body)


def _indented(text: Column, by: str) -> Column:
    """Every line of the text further in; an empty line stays empty."""
    return F.regexp_replace(text, "(?m)^(?=.)", by)


def _joined(between: str) -> Column:
    """The texts of a group in order of position."""
    ordered = F.array_sort(F.collect_list(F.struct("pos", "text")))
    return F.array_join(F.transform(ordered, lambda r: r["text"]), between)


def batch_documents(bodies: DataFrame, fmt: str) -> DataFrame:
    """``(batch_id, document)`` from ``(batch_id, rooms, students)``, the valid file bodies of each batch.

    Rooms stand in file order, each with its students, those whose ``room`` is its ``id``, in file order. A
    missing or null key matches nothing. Rooms that share an id all get its students.
    """
    layout = LAYOUTS[fmt]
    rows = lambda kind: bodies.select("batch_id", F.inline(split_records(F.col(kind), kind, fmt)))
    nested = 2 if fmt == "json" else 1
    students = rows("students").filter("key is not null").withColumn("text", _indented(F.col("text"), layout.indent * nested))
    students = students.groupBy("batch_id", "key").agg(_joined(layout.between).alias("students"))
    rooms = rows("rooms").join(students, ["batch_id", "key"], "left")
    listed = F.concat(F.lit(layout.first), F.col("students"), F.lit(layout.last))
    rooms = rooms.withColumn("text", F.concat("text", F.coalesce(listed, F.lit(layout.none))))
    if fmt == "json":
        rooms = rooms.withColumn("text", _indented(F.col("text"), layout.indent))
    documents = rooms.groupBy("batch_id").agg(_joined(layout.between).alias("text"))
    first, last, none = layout.document
    document = F.coalesce(F.concat(F.lit(first), F.col("text"), F.lit(last)), F.lit(none))
    if fmt == "xml":
        for mark, tag in ((OPEN, "<"), (CLOSE, "</"), (END, ">")):
            document = F.replace(escape(document) if mark == OPEN else document, F.lit(mark), F.lit(tag))
    return bodies.select("batch_id").join(documents, "batch_id", "left").select("batch_id", document.alias("document"))
