"""Operators over the check-in event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators.latest import latest_per_key


def unique_events(checkins: DataFrame) -> DataFrame:
    """One row per ``event_id``: its earliest received copy.

    The ``row_number() = 1`` filter is planned with a partial per-key limit
    before the shuffle on ``event_id``, so re-sent copies are dropped map-side
    where they meet in one task.
    """
    w = Window.partitionBy("event_id").orderBy(F.col("received_at").asc())
    return (
        checkins.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str) -> F.Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR)
    )


def latest_checkin(checkins: DataFrame, by: list[str]) -> DataFrame:
    """The latest check-in per ``by`` group: greatest ``checkin_at``, then larger ``event_id``."""
    w = Window.partitionBy(*by).orderBy(F.col("checkin_at").desc(), F.col("event_id").desc())
    return (
        checkins.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


__all__ = ["unique_events", "utc_day", "utc_hour", "latest_checkin", "latest_per_key"]
