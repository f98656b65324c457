"""Sorts with positions and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.config import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based ``rank_col``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so no full sort or shuffle of the input
    takes place. The rank window then runs over those ``k`` rows only. ``order``
    must be a total order (end it with a unique key) for the result to be stable.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Every row with its 1-based place under the total order ``order``.

    A global ``row_number()`` window would pull all rows into one task. Instead
    the rows are range-sorted across partitions, each row gets its index in its
    partition, and a table of per-partition row counts (one row per partition)
    turns that index into a global place. The sorted rows are checkpointed to
    the shared checkpoint folder so that both passes see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), 33)
    index = F.col("_mid") - F.shiftleft(part, 33)
    counts = tagged.groupBy(part.alias("_part")).count()
    offsets = counts.select(
        "_part",
        (
            F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    )
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.coalesce(F.col("_offset"), F.lit(0)) + index + 1)
        .drop("_mid", "_part", "_offset")
    )
