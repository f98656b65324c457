"""Line-based XML text of records, built as one Spark expression from the schema.

Layout of a record: each field is ``<tag>`` on its own line, the value on the
next lines indented by one more tab, then ``</tag>``. List items are joined by
newlines with no wrapper element and no extra indent, so an empty list is an
empty line. Scalars are written in their text form (``None`` for null,
``True``/``False`` for booleans), with ``&``, ``<`` and ``>`` escaped. There is
no declaration and no final newline.

Because every ``<`` inside a value is escaped, a line holding only a tag is
always markup, which lets the text be split back into records and fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def escape(text: Column) -> Column:
    """``&``, ``<`` and ``>`` as entities."""
    amp = F.replace(text, F.lit("&"), F.lit("&amp;"))
    return F.replace(F.replace(amp, F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def unescape(text: Column) -> Column:
    lt = F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">"))
    return F.replace(lt, F.lit("&amp;"), F.lit("&"))


def scalar_text(value: Column, dtype: T.DataType) -> Column:
    """A scalar in its plain text form; NULL stays NULL."""
    if isinstance(dtype, T.BooleanType):
        return F.when(value, F.lit("True")).when(~value, F.lit("False"))
    return value.cast("string")


def render(value: Column, dtype: T.DataType, pad: str = "", escaped: bool = True) -> Column:
    """XML text of ``value`` at indent ``pad``; never NULL."""
    none = F.lit(pad + "None")
    if isinstance(dtype, T.StructType):
        if not dtype.fields:
            return F.when(value.isNull(), none).otherwise(F.lit(""))
        parts = []
        for f in dtype.fields:
            parts += [
                F.lit(f"{pad}<{f.name}>\n"),
                render(value[f.name], f.dataType, pad + "\t", escaped),
                F.lit(f"\n{pad}</{f.name}>"),
            ]
        body = F.concat_ws("\n", *[F.concat(*parts[i : i + 3]) for i in range(0, len(parts), 3)])
        return F.when(value.isNull(), none).otherwise(body)
    if isinstance(dtype, T.ArrayType):
        items = F.transform(value, lambda x: render(x, dtype.elementType, pad, escaped))
        return F.when(value.isNull(), none).otherwise(F.array_join(items, "\n"))
    if isinstance(dtype, T.MapType):

        def entry(e: Column) -> Column:
            tag = e["key"].cast("string")
            return F.concat(
                F.lit(f"{pad}<"), tag, F.lit(">\n"),
                render(e["value"], dtype.valueType, pad + "\t", escaped),
                F.lit(f"\n{pad}</"), tag, F.lit(">"),
            )

        entries = F.transform(F.map_entries(value), entry)
        return F.when(value.isNull(), none).otherwise(F.array_join(entries, "\n"))
    text = scalar_text(value, dtype)
    if escaped:
        text = escape(text)
    return F.concat(F.lit(pad), F.coalesce(text, F.lit("None")))


def render_record(schema: T.StructType, escaped: bool = True) -> Column:
    """XML text of each whole row, fields in schema order."""
    return render(F.struct(*[F.col(f.name) for f in schema.fields]), schema, "", escaped)


def field_text(record: Column, name: str) -> Column:
    """Unescaped text of a flat field of one record; ``None`` reads as NULL."""
    raw = F.regexp_extract(record, f"(?s)(?:^|\n)<{name}>\n\t(.*?)\n</{name}>", 1)
    return F.when(raw != "None", unescape(raw))
