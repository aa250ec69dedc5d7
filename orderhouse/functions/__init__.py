"""Column expressions shared by every layer.

Each function takes and returns a pyspark Column, so it runs inside
whole-stage code generation and works on batch and streaming frames alike.
"""

from orderhouse.functions.calendar import (
    calendar_parts,
    date_key,
    utc_date,
    week_start,
    weekday_name,
    weekday_num,
)
from orderhouse.functions.casting import cast_money, cast_whole_number, parse_day_first_date
from orderhouse.functions.clock import (
    hour_of_time_key,
    minute_label,
    minute_of_time_key,
    time_key,
    time_parts,
    timeslot,
)
from orderhouse.functions.ordering import nulls_last_key, unpack_nulls_last_key
from orderhouse.functions.parsing import (
    decode_text,
    is_nan_text,
    json_fields,
    json_types,
    parse_wire_record,
    read_record,
    whole_record,
)
from orderhouse.functions.products import base_sku, surrogate_key

__all__ = [
    "base_sku",
    "calendar_parts",
    "cast_money",
    "cast_whole_number",
    "date_key",
    "decode_text",
    "hour_of_time_key",
    "is_nan_text",
    "json_fields",
    "json_types",
    "minute_label",
    "minute_of_time_key",
    "nulls_last_key",
    "parse_day_first_date",
    "parse_wire_record",
    "read_record",
    "surrogate_key",
    "time_key",
    "time_parts",
    "timeslot",
    "unpack_nulls_last_key",
    "utc_date",
    "week_start",
    "weekday_name",
    "weekday_num",
    "whole_record",
]
