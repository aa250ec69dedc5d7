"""Product versions: which list price was valid when."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_prices(silver: DataFrame) -> DataFrame:
    """Each product's price of each day: the one on most of its lines, ties to the lower."""
    priced = silver.where(F.col("sku").isNotNull() & F.col("order_date").isNotNull() & F.col("unit_price").isNotNull())
    counted = priced.groupBy("sku", "order_date", "unit_price").agg(F.count(F.lit(1)).alias("lines"))
    best = F.max(F.struct("lines", (-F.col("unit_price")).alias("lower"), "unit_price"))
    return counted.groupBy("sku", "order_date").agg(best["unit_price"].alias("list_price"))


def product_versions(silver: DataFrame) -> DataFrame:
    """One row per product and price period, numbered from 1, with its first and last valid day.

    A version lasts until the day before the next one starts; the newest has no
    last day.  Products without any price have no version.
    """
    days = Window.partitionBy("sku").orderBy("order_date")
    changed = F.coalesce(F.col("list_price") != F.lag("list_price").over(days), F.lit(True))
    starts = daily_prices(silver).withColumn("changed", changed).where("changed")
    return starts.select(
        "sku",
        F.row_number().over(days).cast("int").alias("version"),
        F.col("order_date").alias("valid_from"),
        F.date_sub(F.lead("order_date").over(days), 1).alias("valid_to"),
        "list_price",
    )


def with_versions(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines with the product version of their day, each line once; version 1 also covers the days before it."""
    versions = versions.withColumnRenamed("sku", "version_sku")
    day = F.col("order_date")
    valid = ((day >= F.col("valid_from")) | (F.col("version") == 1)) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    return lines.join(versions, (F.col("sku") == F.col("version_sku")) & valid, "left").drop("version_sku", "valid_to")
