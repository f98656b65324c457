"""Value rules of the target tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# The sex column is declared ENUM('M', 'F').
SEX_VALUES = ["M", "F"]


def normalize_sex(sex: Column) -> Column:
    """Trimmed, upper-cased sex when it is M or F, else NULL."""
    s = F.upper(F.trim(sex))
    return F.when(s.isin(*SEX_VALUES), s)


def in_int_range(x: Column) -> Column:
    """Whether a whole number fits a signed 32-bit INT (NULL for NULL)."""
    return x.between(INT_MIN, INT_MAX)


def to_int(x: Column) -> Column:
    """The value as INT when it fits, else NULL."""
    return F.when(in_int_range(x), x.cast("int"))


def char_length_rtrim(s: Column) -> Column:
    """Length in code points with trailing blanks dropped, as VARCHAR checks it."""
    return F.char_length(F.regexp_replace(s, " +$", ""))
