"""Column functions on hand-written edge cases."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from orderhouse.functions import (
    base_sku,
    calendar_parts,
    cast_money,
    cast_whole_number,
    date_key,
    decode_text,
    parse_day_first_date,
    parse_wire_record,
    surrogate_key,
    time_key,
    timeslot,
)
from orderhouse.operators.bronze import decode_records


def test_filters_do_not_parse_a_record_again(spark, capsys):
    records = spark.createDataFrame([(bytearray(b'{"order_id": "1"}'),)], "value binary")
    decode_records(records, F.lit(None).cast("timestamp")).where("order_id IS NOT NULL").explain(extended=False)
    assert capsys.readouterr().out.count("from_json") == 1


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_wire_parsing(spark):
    values = [
        "{bad",
        '{"order_id": "7"}',
        '{"order_id": 1, "extra": true}',
        '{"quantity": 1.0, "unit_price": 13.50, "total_price": NaN, "order_id": 2}',
        "[1, 2]",
        "",
        "heartbeat",
    ]
    rows = one_column(spark, values, lambda c: parse_wire_record(c))
    assert rows[0] is None
    assert rows[1]["order_id"] == "7" and rows[1]["sku"] is None
    assert rows[2]["order_id"] == "1"
    assert rows[3]["quantity"] == "1.0"
    assert rows[3]["unit_price"] == "13.5"
    assert rows[3]["total_price"] == '"NaN"'
    assert rows[4] is None and rows[5] is None and rows[6] is None


def test_day_first_dates(spark):
    good = one_column(spark, ["1/2/2015", "01-02-2015", "1.2.2015"], parse_day_first_date)
    assert good == [datetime.date(2015, 2, 1)] * 3
    bad = one_column(spark, ["31/2/2015", "1/13/2015", "2015-01-13", "1/2/15", "1/2/2015 10:00", " 1/2/2015", None], parse_day_first_date)
    assert bad == [None] * 7


def test_whole_numbers_truncate(spark):
    assert one_column(spark, ["1.0", "1.9", "abc", " 12 ", "-2.7", "NaN", '"NaN"'], lambda c: cast_whole_number(c, "int")) == [
        1, 1, None, 12, -2, None, None,
    ]
    big = one_column(spark, ["9223372036854775807", "99999999999999999999"], lambda c: cast_whole_number(c))
    assert big == [9223372036854775807, None]


def test_money_rounds_half_up(spark):
    assert one_column(spark, ["12.345", "1000000", "NaN", "12.344", " 3 "], lambda c: cast_money(c, 8)) == [
        Decimal("12.35"), None, None, Decimal("12.34"), Decimal("3.00"),
    ]


def test_base_sku(spark):
    values = ["widget_m", "widget_xl", "widget_xxl", "widget_x", "W_M", "side", "widget_s ", "a_l_l"]
    assert one_column(spark, values, base_sku) == ["widget", "widget", "widget", "widget_x", "W_M", "side", "widget_s ", "a_l"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(datetime.date(2016, 1, 3),)], "d date")
    parts = calendar_parts(F.col("d"))
    row = df.select(date_key(F.col("d")).alias("k"), *[c.alias(n) for n, c in parts.items()]).first()
    assert row["k"] == 20160103
    assert (row["year"], row["week_of_year"], row["weekday_num"], row["weekday_name"]) == (2016, 53, 7, "Sunday")
    assert row["quarter"] == 1


def test_time_keys(spark):
    values = ["9:05:07", "11:38", "00:00:00", "25:00:00", "24:15:00", "7:61:00", "noon", "", "11:38:05", "11:38:36", "09:05:60"]
    assert one_column(spark, values, time_key) == [905, 1138, 0, None, None, None, None, None, 1138, 1138, None]


def test_timeslots(spark):
    hours = [4, 5, 10, 11, 15, 16, 21, 22, None]
    got = one_column(spark, hours, timeslot, "int")
    assert got == ["Late-night", "Breakfast", "Breakfast", "Lunch", "Lunch", "Dinner", "Dinner", "Late-night", "Late-night"]


def test_surrogate_key(spark):
    assert one_column(spark, ["123456789", "widget_m"], surrogate_key) == [3421780262, 885928708]
    assert one_column(spark, ["plumless", "buckeroo"], surrogate_key) == [1306201125, 1306201125]


def test_only_one_json_object_is_a_record(spark):
    good = ['{"order_id":"7"}', ' {"order_id":7, "x":[1]} ', '{"order_id":"7","quantity":NaN}']
    bad = ['{"order_id":"7"} xyz', "{'order_id':'7'}", '{"order_id":"7"},{}', '{"order_id":"7"}]', "null", "7", "[]", "", '{"order_id":"7"']
    rows = spark.createDataFrame([(text.encode(),) for text in good + bad] + [(None,)], "value binary")
    found = rows.select(parse_wire_record(decode_text(F.col("value")))["order_id"]).collect()
    assert [row[0] for row in found] == ["7"] * len(good) + [None] * (len(bad) + 1)


def test_invalid_bytes_are_replaced(spark):
    text = spark.range(1).select(decode_text(F.lit(bytearray(b"a\xffb")))).first()[0]
    assert text == "a�b"
