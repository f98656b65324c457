"""Parent/child operators: joins, nesting, child counts and childless parents.

Parents and children are passed as DataFrames with the names of their key
columns, so the same operators serve rooms/students or any other one-to-many
relation. Children are aggregated by their foreign key *before* they meet the
parent table: the aggregate runs partially on the map side (a hot parent with a
third of all children costs one partial row per map task), and the join then
matches one row per parent on each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_ordered(
    df: DataFrame, key: str, order_by: str, fields: Sequence[str], into: str
) -> DataFrame:
    """One row per ``key`` with ``into``: its rows' ``fields`` as structs ordered by ``order_by``.

    ``collect_list`` gives no order, so each item carries its ordinal and the
    list is sorted on the ordinal alone (records may hold unorderable maps).
    The result therefore does not depend on how the input is partitioned.
    """
    item = F.struct(F.col(order_by).alias("o"), F.struct(*[F.col(c) for c in fields]).alias("r"))
    ordered = F.array_sort(
        F.collect_list(item),
        lambda a, b: F.when(a["o"] < b["o"], -1).when(a["o"] > b["o"], 1).otherwise(0),
    )
    return df.groupBy(key).agg(F.transform(ordered, lambda x: x["r"]).alias(into))


def nest(
    parent: DataFrame,
    child: DataFrame,
    pk: str,
    fk: str,
    order_by: str,
    fields: Sequence[str],
    into: str,
) -> DataFrame:
    """Every parent row with ``into``: its children's ``fields`` ordered by ``order_by``.

    Children group on the foreign key first and are then left-joined to the
    parents, so a parent without children gets an empty list, never NULL, and
    children whose key matches no parent appear nowhere. NULL keys never match.
    """
    groups = collect_ordered(child.filter(F.col(fk).isNotNull()), fk, order_by, fields, into)
    joined = parent.join(groups, parent[pk] == groups[fk], "left").drop(groups[fk])
    empty = F.array().cast(groups.schema[into].dataType)
    return joined.withColumn(into, F.coalesce(F.col(into), empty))


def refers(fk: Column, pk: Column, row: Column) -> Column:
    """Join condition ``fk = pk`` for a left join whose ``fk`` is often NULL.

    A plain condition sends all rows without a key to one task; here they are spread
    by the column ``row``. They still match nothing.
    """
    return (F.coalesce(fk, F.xxhash64(row)) == pk) & (fk == pk)


def childless(parent: DataFrame, child: DataFrame, pk: str, fk: str) -> DataFrame:
    """Parents that no child refers to (anti-join on the key)."""
    keys = child.select(F.col(fk).alias("_fk")).filter(F.col("_fk").isNotNull())
    return parent.join(keys, parent[pk] == keys["_fk"], "left_anti")


def join_children(parent: DataFrame, child: DataFrame, pk: str, fk: str, how: str) -> DataFrame:
    """Equi-join parents to children on ``pk = fk``; ``how`` is ``inner`` or ``left``.

    Spark splits the partition of a parent with very many children in an inner
    join, but not on the right of a left join. So ``left`` is the inner join
    and, beside it, the parents without children.
    """
    pairs = parent.join(child, parent[pk] == child[fk])
    if how == "inner":
        return pairs
    if how != "left":
        raise ValueError(f"unknown join {how!r}; expected 'inner' or 'left'")
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in child.schema.fields]
    return pairs.union(childless(parent, child, pk, fk).select("*", *nothing))


def child_aggregates(
    parent: DataFrame, child: DataFrame, pk: str, fk: str, *aggs: Column, how: str = "inner"
) -> DataFrame:
    """Aggregate children per foreign key, then attach the results to the parents.

    ``how="inner"`` keeps parents with at least one child, ``how="left"`` keeps
    every parent with NULL aggregates when it has none.
    """
    per_key = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_fk")).agg(*aggs)
    return parent.join(per_key, parent[pk] == per_key["_fk"], how).drop("_fk")
