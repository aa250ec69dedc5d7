"""One clean product for all spellings of its id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("size", "category", "ingredients", "product_name")


def master_sku():
    """The product id without outer spaces and in lower case."""
    return F.lower(F.trim(F.col("sku"))).alias("master_sku")


def sku_map(silver: DataFrame) -> DataFrame:
    """Every product id as sent, with its master."""
    return silver.where(F.col("sku").isNotNull()).select("sku", master_sku()).distinct()


def master_products(silver: DataFrame) -> DataFrame:
    """One row per master product with its most common attributes and its current price.

    Values are counted first and then compared, so a product that is on a third
    of all lines is summed up on every partition before it meets in one task.
    """
    lines = silver.where(F.col("sku").isNotNull()).select("*", master_sku())
    # The current price is the most common one of the latest day that has any.
    none = F.lit(None)
    values = [F.struct(F.lit(a).alias("attribute"), none.cast("date").alias("day"), F.col(a).alias("text"), none.cast("decimal(8,2)").alias("price")) for a in ATTRIBUTES]
    price_day = F.when(F.col("unit_price").isNotNull(), F.col("order_date"))
    values.append(F.struct(F.lit("unit_price").alias("attribute"), price_day.alias("day"), none.cast("string").alias("text"), F.when(price_day.isNotNull(), F.col("unit_price")).alias("price")))
    found = lines.select("master_sku", F.inline(F.array(*values))).where(F.col("text").isNotNull() | F.col("price").isNotNull())
    counted = found.groupBy("master_sku", "attribute", "day", "text", "price").agg(F.count(F.lit(1)).alias("lines"))
    rank = F.struct((-F.unix_date("day")).alias("newest"), (-F.col("lines")).alias("most"), "text", "price")
    best = counted.groupBy("master_sku").agg(*(F.min(F.when(F.col("attribute") == a, rank)).alias(a) for a in (*ATTRIBUTES, "unit_price")))
    products = lines.groupBy("master_sku", "sku").agg(F.count(F.lit(1)).alias("lines"))
    products = products.groupBy("master_sku").agg(F.sort_array(F.collect_list("sku")).alias("skus"), F.sum("lines").alias("lines"))
    return products.join(best, "master_sku", "left").select(
        "master_sku", "skus", *(F.col(a)["text"].alias(a) for a in ATTRIBUTES), F.col("unit_price")["price"].alias("unit_price"), "lines"
    )
