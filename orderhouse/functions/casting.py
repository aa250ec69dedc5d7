"""Typing of wire text: whole numbers, money and day-first dates.

All casts are ``try_`` casts, so bad text becomes NULL under ANSI mode
instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-year after separators are normalised: 1-2 digit day and month,
# 4-digit year, nothing else in the text.
_DAY_FIRST = r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"


def cast_whole_number(text: Column, to: str = "bigint") -> Column:
    """Numeric text to a whole number, truncating toward zero.

    Surrounding spaces are ignored; '1.9' gives 1; junk, NaN and overflow
    give NULL.  The detour through a wide decimal keeps fractions castable
    under ANSI mode, where a direct string-to-int cast of '1.0' fails.
    """
    return F.trim(text).try_cast("decimal(38,18)").try_cast(to)


def cast_money(text: Column, precision: int, scale: int = 2) -> Column:
    """Numeric text to an exact decimal, rounded half up; too large gives NULL."""
    return F.trim(text).try_cast(f"decimal({precision},{scale})")


def parse_day_first_date(text: Column) -> Column:
    """Day-first date text to a date.

    '.' and '/' become '-' first; the whole text must then be d-M-yyyy and a
    real calendar date.  ISO dates, two-digit years, appended times and
    impossible days give NULL.
    """
    normalised = F.translate(text, "./", "--")
    return F.when(normalised.rlike(_DAY_FIRST), F.try_to_date(normalised, "d-M-yyyy"))
