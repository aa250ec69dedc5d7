"""Order fact rows so that neither a range of days nor a category is spread over the whole table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 10


def _places(lines: DataFrame, column: str) -> DataFrame:
    """Each value's place among all rows sorted by the column, in ``BITS`` bits: equal steps hold equally many rows."""
    values = lines.groupBy(F.col(column).alias(f"_{column}")).agg(F.count(F.lit(1)).alias("rows"))
    # One row a value: the calendar and the categories bound this window.
    before = Window.orderBy(f"_{column}").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    middle = (F.coalesce(F.sum("rows").over(before), F.lit(0)) + F.col("rows") / 2) / F.sum("rows").over(every)
    return values.select(f"_{column}", F.floor(middle * (1 << BITS)).cast("int").alias(f"{column}_place"))


def _interleaved(first: Column, second: Column) -> Column:
    """A number made of the bits of both in turn, so that close numbers are close in both."""
    bit = lambda value, i: F.shiftright(value, i).bitwiseAND(F.lit(1))
    pairs = (F.shiftleft(bit(first, i), 2 * i + 1).bitwiseOR(F.shiftleft(bit(second, i), 2 * i)) for i in range(BITS))
    return reduce(lambda a, b: a.bitwiseOR(b), pairs)


def clustered(lines: DataFrame, first: str = "order_date", second: str = "category", ties=("order_id", "line_id")) -> DataFrame:
    """The rows sorted over all tasks by the interleaved places of their values in two columns.

    ``ties`` spread rows that agree in both over several tasks.
    """
    placed = lines
    for column in (first, second):
        placed = placed.join(_places(lines, column), F.col(column).eqNullSafe(F.col(f"_{column}"))).drop(f"_{column}")
    order = ["_curve", second, first, *ties]
    placed = placed.withColumn("_curve", _interleaved(F.col(f"{first}_place"), F.col(f"{second}_place")))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select(*lines.columns)


def row_group_contents(table: DataFrame, block_rows: int) -> DataFrame:
    """What Parquet records about each row group of a clustered table: its range of days and its categories.

    Row groups hold ``block_rows`` rows each, but for a file's last one.
    """
    block = F.struct(F.col("_metadata.file_path").alias("file"), F.floor(F.col("_metadata.row_index") / block_rows).alias("number"))
    return table.select("*", block.alias("block")).groupBy("block").agg(
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        # A set leaves out nulls, which have a count of their own.
        F.collect_set("category").alias("categories"),
        F.max(F.col("category").isNull()).alias("has_null"),
    )
