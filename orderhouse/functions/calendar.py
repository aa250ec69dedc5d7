"""Calendar attributes of a date, as stored in the date dimension."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Integer key yyyyMMdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_num(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def weekday_name(d: Column) -> Column:
    """Full English day name, capitalised."""
    return F.date_format(d, "EEEE")


def week_start(d: Column) -> Column:
    """The Monday on or before the date; weeks crossing a year end stay whole."""
    return F.date_sub(d, F.weekday(d))


def calendar_parts(d: Column) -> dict:
    """Named calendar columns of the date dimension, in table order."""
    return {
        "day": F.dayofmonth(d).cast("int"),
        "month": F.month(d).cast("int"),
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "weekday_num": weekday_num(d),
        "weekday_name": weekday_name(d),
    }


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
