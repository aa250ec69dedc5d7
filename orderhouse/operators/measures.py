"""Sales measures over the star: revenue, orders, lines and units.

revenue is the sum of line totals (NULLs ignored, NULL when all are NULL);
orders counts distinct order ids; lines counts rows; quantity sums units.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def revenue() -> Column:
    return F.sum("total_price").cast("decimal(20,2)").alias("revenue")


def orders() -> Column:
    return F.count_distinct("order_id").alias("orders")


def lines() -> Column:
    return F.count(F.lit(1)).alias("lines")


def quantity() -> Column:
    return F.sum("quantity").cast("bigint").alias("quantity")


MEASURES = {"revenue": revenue, "orders": orders, "lines": lines, "quantity": quantity}


def measure_columns(names) -> list:
    return [MEASURES[n]() for n in names]


def sales_by(star: DataFrame, grain, measures=("revenue", "orders", "lines")) -> DataFrame:
    """One row per value of ``grain`` present, with the requested measures."""
    grain = [grain] if isinstance(grain, str) else list(grain)
    return star.groupBy(*grain).agg(*measure_columns(measures))


def per_order_value(revenue_col: Column, orders_col: Column) -> Column:
    """Revenue per order rounded half up to cents; NULL with no orders."""
    # These types leave the quotient twenty decimals, so that only the last step rounds to cents.
    ratio = F.try_divide(revenue_col.cast("decimal(20,2)"), orders_col.cast("decimal(20,0)"))
    return F.when(orders_col > 0, F.round(ratio, 2).cast("decimal(20,2)"))


def top_k(grouped: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows by ``order`` with a gap-free ``rank`` column.

    ``orderBy(...).limit(k)`` runs as a distributed top-k (each partition
    keeps its best k); numbering happens only on the k survivors.
    """
    best = grouped.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")
