"""Gold layer: date, minute and product dimensions, the fact and its rejects.

All three keys are stateless functions of a line's own values (date, time
text, product id), so the fact gets its keys by expression instead of by
joins, and dimensions and fact built from the same silver table agree by
construction; ``quality.check_foreign_key`` verifies it before a load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import (
    calendar_parts,
    date_key,
    hour_of_time_key,
    minute_label,
    minute_of_time_key,
    surrogate_key,
    time_key,
    timeslot,
)
from orderhouse.schemas import FACT_COLUMNS


def date_rows(days: DataFrame) -> DataFrame:
    """Distinct order days with their key and calendar parts."""
    d = F.col("order_date")
    return days.select(date_key(d).alias("date_id"), d, *[c.alias(n) for n, c in calendar_parts(d).items()])


def time_rows(keys: DataFrame) -> DataFrame:
    """Distinct minute keys with their label, hour, minute and timeslot."""
    k = F.col("time_id")
    return keys.select(
        k,
        minute_label(k).alias("order_time"),
        hour_of_time_key(k).alias("hour"),
        minute_of_time_key(k).alias("minute"),
        timeslot(hour_of_time_key(k)).alias("timeslot"),
    )


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per distinct order day seen, with its key and calendar parts."""
    return date_rows(silver.where(F.col("order_date").isNotNull()).select("order_date").distinct())


def dim_time(silver: DataFrame) -> DataFrame:
    """One row per distinct valid minute of day seen, with hour, minute and timeslot."""
    # There are far fewer different texts than lines.
    keys = silver.select("order_time").distinct().select(time_key(F.col("order_time")).alias("time_id"))
    return time_rows(keys.where(F.col("time_id").isNotNull()).distinct())


def dim_product(catalog: DataFrame, key_method: str = "crc32") -> DataFrame:
    """Catalogue rows plus the stateless surrogate key ``product_sk``."""
    return catalog.select("*", surrogate_key(F.col("sku"), key_method).alias("product_sk"))


def _keys(silver: DataFrame, key_method: str) -> DataFrame:
    return silver.select(
        "*",
        date_key(F.col("order_date")).alias("date_id"),
        time_key(F.col("order_time")).alias("time_id"),
        surrogate_key(F.col("sku"), key_method).alias("product_sk"),
    )


def fact_order_item(silver: DataFrame, key_method: str = "crc32", keep=()) -> DataFrame:
    """Every cleaned line with a date, a valid time and a product id, with its keys.

    Measures are the line's own; totals are not recomputed and NULL
    measures stay NULL.  Columns named in ``keep`` are carried along.
    """
    keyed = _keys(silver, key_method)
    return keyed.where(
        F.col("date_id").isNotNull() & F.col("time_id").isNotNull() & F.col("sku").isNotNull()
    ).select(*FACT_COLUMNS, *keep)


def reject_reason() -> Column:
    """The first reason why a cleaned line cannot enter the fact, NULL for none."""
    return (
        F.when(F.col("order_date").isNull(), F.lit("bad_date"))
        .when(time_key(F.col("order_time")).isNull(), F.lit("bad_time"))
        .when(F.col("sku").isNull(), F.lit("no_product"))
    )


def fact_rejects(silver: DataFrame, keep=()) -> DataFrame:
    """Cleaned lines that cannot enter the fact, with the first reason that applies."""
    return (
        silver.select("order_id", "line_id", "order_time", "sku", "total_price", reject_reason().alias("reason"), *keep)
        .where(F.col("reason").isNotNull())
    )


def date_attributes(fact: DataFrame) -> DataFrame:
    """Fact rows with the date dimension's attributes of their day.

    The attributes are pure functions of the key, so they are computed in
    place: the same values a join to the date dimension returns, without
    the join.
    """
    parts = calendar_parts(F.col("order_date"))
    return fact.select("*", *[c.alias(n) for n, c in parts.items() if n not in fact.columns])


def time_attributes(fact: DataFrame) -> DataFrame:
    """Fact rows with the minute dimension's hour and timeslot, computed from ``time_id``."""
    hour = hour_of_time_key(F.col("time_id"))
    return fact.select("*", hour.alias("hour"), timeslot(hour).alias("timeslot"))


PRODUCT_ATTRIBUTES = ("base_sku", "size", "product_name", "category")


def with_products(lines: DataFrame, dim_product_rows: DataFrame, attributes=PRODUCT_ATTRIBUTES) -> DataFrame:
    """Fact lines joined to their product's attributes by ``sku``.

    The product id and not its surrogate key is compared, since two ids may
    share a key.  A large catalogue gives a sort-merge join, whose hot
    product's partition is split at run time.
    """
    return lines.join(dim_product_rows.select("sku", *attributes), "sku")
