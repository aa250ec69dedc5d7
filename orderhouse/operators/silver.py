"""Silver layer: cleaned, deduplicated, typed order lines and the catalogue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions import (
    base_sku,
    cast_money,
    cast_whole_number,
    nulls_last_key,
    parse_day_first_date,
    unpack_nulls_last_key,
)
from orderhouse.schemas import CATALOG_COLUMNS, ORDER_ITEM_COLUMNS, WIRE_FIELDS

LINE_KEY = ("order_id", "line_id")


def keep_smallest(df: DataFrame, keys, order_columns) -> DataFrame:
    """One row per key: the smallest by ``order_columns``, NULLs last.

    Implemented as a grouped ``min`` over a packed struct, so it gets
    map-side partial aggregation (a hot key is reduced before the shuffle)
    and the result does not depend on input order or partitioning.
    Columns come back in the input's order.
    """
    keys = list(keys)
    order_columns = list(order_columns)
    winner = F.min(nulls_last_key(order_columns)).alias("_winner")
    out = df.groupBy(*keys).agg(winner).select(*keys, *unpack_nulls_last_key(F.col("_winner"), order_columns))
    return out.select(*df.columns)


def dedup_lines(bronze: DataFrame, keys=LINE_KEY) -> DataFrame:
    """One bronze row per (order_id, line_id) text pair, the smallest of the rest.

    Keys compare as raw text, so '1' and '1.0' stay distinct here.  Most lines
    have one copy, for which numbering the copies costs less than
    ``keep_smallest``.  Spark applies the limit before the shuffle too, so a key
    with very many copies doesn't meet in one task.
    """
    copies = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in bronze.columns if c not in keys])
    return bronze.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def type_lines(lines: DataFrame, keep=()) -> DataFrame:
    """Cast ids, quantity and money and parse the day-first date.

    Columns named in ``keep`` are carried along after the typed ones.
    """
    return lines.select(
        cast_whole_number(F.col("line_id"), "bigint").alias("line_id"),
        cast_whole_number(F.col("order_id"), "bigint").alias("order_id"),
        F.col("sku"),
        cast_whole_number(F.col("quantity"), "int").alias("quantity"),
        parse_day_first_date(F.col("order_date")).alias("order_date"),
        F.col("order_time"),
        cast_money(F.col("unit_price"), 8).alias("unit_price"),
        cast_money(F.col("total_price"), 10).alias("total_price"),
        *[F.col(c) for c in WIRE_FIELDS[8:]],
        F.col("ingest_time"),
        *[F.col(c) for c in keep],
    )


def clean_lines(bronze: DataFrame) -> DataFrame:
    """Bronze rows to cleaned silver lines.

    Drops rows without order_id text, keeps one row per line key, types the
    columns, then drops rows whose order id is not a number.  Times are left
    as text and totals are not recomputed.
    """
    present = bronze.where(F.col("order_id").isNotNull())
    return type_lines(dedup_lines(present)).where(F.col("order_id").isNotNull())


def order_items(silver: DataFrame) -> DataFrame:
    """The eight line-item columns of every cleaned line."""
    return silver.select(*ORDER_ITEM_COLUMNS)


def order_timestamps(silver: DataFrame) -> DataFrame:
    """Line id, date and raw time text of every cleaned line, not deduplicated."""
    return silver.select("line_id", "order_date", "order_time")


def product_rows(silver: DataFrame, keep=()) -> DataFrame:
    """Catalogue candidate rows: one per cleaned line with a product id.

    Columns named in ``keep`` are carried along after the catalogue's.
    """
    return silver.where(F.col("sku").isNotNull()).select(
        "sku",
        base_sku(F.col("sku")).alias("base_sku"),
        "size",
        "unit_price",
        "ingredients",
        "product_name",
        "category",
        *keep,
    )


def sold_products(silver: DataFrame, keep=()) -> DataFrame:
    """The distinct product attributes of the lines, which are far fewer than the lines."""
    return silver.select(*(c for c in CATALOG_COLUMNS if c != "base_sku"), *keep).distinct()


def product_catalog(silver: DataFrame) -> DataFrame:
    """One row per product id: the smallest of its attribute rows, NULLs last.

    Prices compare numerically, so a later price rise does not replace an
    earlier price.  Product ids compare exactly (case and spaces matter).
    """
    return keep_smallest(product_rows(sold_products(silver)), ["sku"], CATALOG_COLUMNS[1:])
