"""Builders of small bronze rows for tests (all values made up)."""

import datetime

from orderhouse.schemas import BRONZE_SCHEMA, WIRE_FIELDS

RUN = datetime.datetime(2026, 1, 1, 0, 0, 0)


def line(**fields):
    base = {
        "line_id": "1",
        "order_id": "1",
        "sku": "widget_m",
        "quantity": "1",
        "order_date": "1/2/2025",
        "order_time": "12:00:00",
        "unit_price": "10.00",
        "total_price": "10.00",
        "size": "M",
        "category": "Garden",
        "ingredients": "Basil",
        "product_name": "Widget",
    }
    base.update(fields)
    return tuple(base[f] for f in WIRE_FIELDS) + (fields.get("ingest_time", RUN),)


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)
