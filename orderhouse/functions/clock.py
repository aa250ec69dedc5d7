"""Time-of-day parsing, minute keys and meal timeslots."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:mm or H:mm:ss; hour 0-23 with one or two digits; minute and second 00-59.
_TIME_OF_DAY = r"\A([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?\z"

# Meal timeslots by inclusive hour range; other hours are late night.
TIMESLOTS = (
    ("Breakfast", 5, 10),
    ("Lunch", 11, 15),
    ("Dinner", 16, 21),
)
LATE_NIGHT = "Late-night"


def time_parts(text: Column) -> tuple:
    """(hour, minute, second) ints of a valid time text, all NULL otherwise.

    A missing second counts as 0.
    """
    valid = text.rlike(_TIME_OF_DAY)
    hour = F.when(valid, F.regexp_extract(text, _TIME_OF_DAY, 1).cast("int"))
    minute = F.when(valid, F.regexp_extract(text, _TIME_OF_DAY, 2).cast("int"))
    second_text = F.regexp_extract(text, _TIME_OF_DAY, 3)
    second = F.when(valid, F.when(second_text == "", F.lit(0)).otherwise(second_text.cast("int")))
    return hour, minute, second


def time_key(text: Column) -> Column:
    """Minute-of-day key hour*100 + minute (09:05 is 905); NULL if invalid."""
    # A valid text has the hour before its first colon and then a minute of two digits.
    hour, minute = F.substring_index(text, ":", 1), F.substring_index(F.substring_index(text, ":", 2), ":", -1)
    return F.when(text.rlike(_TIME_OF_DAY), F.concat(hour, minute).cast("int"))


def hour_of_time_key(key: Column) -> Column:
    return F.floor(key / 100).cast("int")


def minute_of_time_key(key: Column) -> Column:
    return (key % 100).cast("int")


def minute_label(key: Column) -> Column:
    """'HH:mm:00' text of a minute key."""
    return F.format_string("%02d:%02d:00", hour_of_time_key(key), minute_of_time_key(key))


def timeslot(hour: Column, slots=TIMESLOTS, otherwise: str = LATE_NIGHT) -> Column:
    """Meal timeslot label of an hour; NULL and unlisted hours get ``otherwise``."""
    expr = None
    for label, first, last in slots:
        cond = hour.between(first, last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))
