"""The fact stored for the dashboard's slicers, and how much of it each of them reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators.clustering import clustered, row_group_contents
from orderhouse.operators.gold import with_products
from orderhouse.plans.gold import build_gold
from orderhouse.schemas import FACT_COLUMNS
from orderhouse.sources.lake import Lake

BLOCK_ROWS = 20_000


def write_clustered(lines: DataFrame, lake: Lake, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Store fact lines with their ``category`` in clustered row groups of at most ``block_rows`` rows.

    Any Parquet reader with a filter on day or category skips row groups by
    their statistics and dictionaries.  Larger row groups suit larger tables.
    """
    writer = clustered(lines).write.mode("overwrite").option("parquet.block.row.count.limit", block_rows)
    writer.parquet(lake.path("gold", "fact_by_slicer"))
    return lake.read("gold", "fact_by_slicer")


def slices(table: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of each month and category, and the row groups that a reader of it must open."""
    blocks = row_group_contents(table, block_rows)
    month = F.date_format("order_date", "yyyy-MM")
    lines = table.groupBy(month.alias("slice")).agg(F.count(F.lit(1)).alias("lines")).select(F.lit("month").alias("slicer"), "*")
    lines = lines.unionByName(table.groupBy(F.col("category").alias("slice")).agg(F.count(F.lit(1)).alias("lines")).select(F.lit("category").alias("slicer"), "*"))
    months = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH"))
    opened = blocks.select(F.lit("month").alias("of"), F.explode(F.transform(months, lambda m: F.date_format(m, "yyyy-MM"))).alias("value"))
    named = F.when(F.col("has_null"), F.concat("categories", F.array(F.lit(None).cast("string")))).otherwise(F.col("categories"))
    opened = opened.unionByName(blocks.select(F.lit("category").alias("of"), F.explode(named).alias("value")))
    opened = opened.groupBy("of", "value").agg(F.count(F.lit(1)).alias("blocks"))
    found = lines.join(opened, (F.col("slicer") == F.col("of")) & F.col("slice").eqNullSafe(F.col("value")))
    return found.select("slicer", "slice", "lines", "blocks", F.lit(blocks.count()).cast("bigint").alias("all_blocks"))


def fact_clustering(spark: SparkSession, folder: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Store the fact clustered by day and category; returns what each slice of it has to read."""
    gold = build_gold(spark, folder)
    lines = with_products(gold.lines, gold.dim_product, ("category",)).select(*FACT_COLUMNS, "category")
    return slices(write_clustered(lines, Lake.for_run(spark, "clustered"), block_rows), block_rows)
