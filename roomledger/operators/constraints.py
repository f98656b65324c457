"""Table rules that Spark does not enforce on file tables: types, keys, lengths, enums.

Each check returns the offending rows, so a loader can validate a whole table
before writing any of it and quarantine what fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.dates import parse_birthday
from roomledger.functions.values import char_length_rtrim, normalize_sex, to_int


def bad_columns(pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Names of the columns whose non-null input became NULL after conversion, in order."""
    flags = F.array(*[F.when(src.isNotNull() & out.isNull(), F.lit(name)) for name, src, out in pairs])
    return F.filter(flags, lambda x: x.isNotNull())


def conform_students(df: DataFrame) -> DataFrame:
    """Cast raw student values to the target types and list the values that did not fit.

    ``id`` and ``room`` must fit INT, ``birthday`` must be a valid date and
    ``sex`` M or F in any case with blanks around; ``name`` passes as sent. A
    column is bad when its non-null input converts to NULL; empty text is a
    value, so an empty birthday or sex is bad.
    """
    id_, bday, room, sex = (
        to_int(F.col("id")),
        parse_birthday(F.col("birthday")),
        to_int(F.col("room")),
        normalize_sex(F.col("sex")),
    )
    return df.select(
        *[c for c in df.columns if c not in ("id", "birthday", "name", "room", "sex")],
        id_.alias("id"),
        bday.alias("birthday"),
        F.col("name"),
        room.alias("room"),
        sex.alias("sex"),
        bad_columns(
            [
                ("id", F.col("id"), id_),
                ("birthday", F.col("birthday"), bday),
                ("room", F.col("room"), room),
                ("sex", F.col("sex"), sex),
            ]
        ).alias("bad"),
    )


def key_violations(
    df: DataFrame, key: str, within: Sequence[str] = (), stored: DataFrame | None = None
) -> DataFrame:
    """Primary-key violations of ``key`` per group of ``within`` columns.

    Returns ``(*within, key, rule, count)``: ``null`` for NULL keys,
    ``duplicate`` for a key on more than one row, ``stored`` for a key already
    present in ``stored`` (a one-column DataFrame of keys). ``count`` is the
    number of rows holding that key value.
    """
    counts = df.groupBy(*within, key).count()
    nulls = counts.filter(F.col(key).isNull()).withColumn("rule", F.lit("null"))
    dups = counts.filter(F.col(key).isNotNull() & (F.col("count") > 1)).withColumn(
        "rule", F.lit("duplicate")
    )
    found = nulls.unionByName(dups)
    if stored is not None:
        keys = stored.select(F.col(stored.columns[0]).alias(key)).distinct()
        hits = counts.join(keys, key, "left_semi").withColumn("rule", F.lit("stored"))
        found = found.unionByName(hits)
    return found.select(*within, key, "rule", "count")


def length_violations(df: DataFrame, col: str, limit: int) -> DataFrame:
    """Rows whose ``col``, trailing blanks dropped, is longer than ``limit`` characters."""
    chars = char_length_rtrim(F.col(col))
    return df.withColumn("chars", chars).filter(F.col("chars") > limit)


def enum_violations(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-null ``col`` is, ignoring case, none of ``values``."""
    return df.filter(F.col(col).isNotNull() & ~F.upper(F.col(col)).isin(*values))


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Children whose non-null foreign key matches no parent key (anti-join)."""
    keys = parent.select(F.col(pk).alias("_pk"))
    return child.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == keys["_pk"], "left_anti")
