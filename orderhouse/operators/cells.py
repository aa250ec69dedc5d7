"""Sales sums that can be added up again, distinct orders included.

A *cell* holds the sums of one hour, one category and one range of order ids.
Its orders are kept as a bitmap with a bit for each id in the range, so cells of
any set of hours, days and categories give the exact number of distinct orders
without a look at the order lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEYS = ("order_date", "hour", "category", "order_range")


def sales_cells(lines: DataFrame, keep=()) -> DataFrame:
    """Cells of fact lines that have their ``hour`` and ``category``; ``keep`` names further keys."""
    ranged = lines.withColumn("order_range", F.bitmap_bucket_number("order_id"))
    return ranged.groupBy(*CELL_KEYS, *keep).agg(
        F.sum("total_price").cast("decimal(20,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.bitmap_construct_agg(F.bitmap_bit_position("order_id")).alias("orders"),
    )


def add_cells(cells: DataFrame, *grain: str) -> DataFrame:
    """Revenue, quantity, lines and distinct orders of all cells that agree in the columns of ``grain``.

    Bitmaps are joined per range of order ids first, so no task needs more than
    one of fixed size for each.
    """
    ranges = cells.groupBy(*grain, "order_range").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.bitmap_count(F.bitmap_or_agg("orders")).alias("orders"),
        F.sum("lines").alias("lines"),
    )
    return ranges.groupBy(*grain).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        *(F.sum(measure).alias(measure) for measure in ("quantity", "orders", "lines")),
    )
