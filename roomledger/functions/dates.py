"""Date expressions for birthdays sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A birthday is a calendar date, optionally followed by "T" and a time of day.
BIRTHDAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def parse_birthday(text: Column) -> Column:
    """Date from birthday text, or NULL.

    The trimmed text must be ``yyyy-MM-dd``, alone or followed by ``T`` and a
    time. Impossible dates (``2004-02-30``), bare years and other layouts give
    NULL instead of failing the job.
    """
    t = F.trim(text)
    return F.when(
        t.rlike(BIRTHDAY_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    )


def yyyymmdd(d: Column) -> Column:
    """A date written as the number year*10000 + month*100 + day."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def days_to_years(days: Column) -> Column:
    """Whole days as years to four places, rounded half up.

    The division is done in double precision and rounded once; dividing as
    decimal first would round twice and push some values up a unit.
    """
    return F.round(days.cast("double") / F.lit(365.25), 4)
