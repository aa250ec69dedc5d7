"""Stored sales summaries that follow the lakehouse block by block.

The summaries of a block of lines are replaced together with the block.  So a
corrected line takes its old share back without any subtraction, a run that is
done again counts once, and a refresh reads only the blocks that it touches.

A line counts for its product's category in the catalogue.  Each block also
keeps the catalogue rows of its own lines, of which the smallest per product make
the catalogue.  If that moves a product to another category, the blocks in which
it was sold are summed up anew.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderhouse.operators import gold as g
from orderhouse.operators import silver as s
from orderhouse.operators.cells import add_cells, sales_cells
from orderhouse.plans.inputs import DEFAULT_RUN_TIME, consumer_offsets, existing_bronze, topic_records
from orderhouse.plans.pipeline import BLOCK, LakehouseRefresh
from orderhouse.schemas import CATALOG_COLUMNS
from orderhouse.sources.lake import Lake


class SummarisedLakehouse(LakehouseRefresh):
    """A lakehouse whose refresh also keeps the sales summaries up to date."""

    def _table_schemas(self) -> dict:
        tables = super()._table_schemas()
        cleaned = self.spark.createDataFrame([], tables["silver_clean"]).drop("run")
        new = {"product_rows": self._product_rows(cleaned), "sales_cells": self._cells(cleaned, cleaned.select("sku", "category"))}
        return {**tables, **{name: StructType([*t.schema.fields, StructField("run", IntegerType())]) for name, t in new.items()}}

    def stages(self) -> dict:
        stages = super().stages()
        warehouse = {"warehouse": stages.pop("warehouse")} if "warehouse" in stages else {}
        return {**stages, "products": self._products, "sales": self._sales, **warehouse}

    @staticmethod
    def _product_rows(cleaned: DataFrame) -> DataFrame:
        """The smallest catalogue row of each product within each block."""
        return s.keep_smallest(s.product_rows(s.sold_products(cleaned, keep=(BLOCK,)), keep=(BLOCK,)), ["sku", BLOCK], CATALOG_COLUMNS[1:])

    @staticmethod
    def _cells(cleaned: DataFrame, categories: DataFrame) -> DataFrame:
        lines = g.time_attributes(g.fact_order_item(cleaned, keep=("sku", BLOCK)))
        return sales_cells(lines.join(categories.select("sku", "category"), "sku"), keep=(BLOCK,))

    def _products(self, run: int) -> None:
        blocks = self._replaced("gold", self.done("products"))
        cleaned = self.current("silver", "silver", "silver_clean", blocks)
        self._write(self._product_rows(cleaned), "gold", "product_rows", run)
        self._commit("products", run, blocks)

    def _sales(self, run: int) -> None:
        done = self.done("sales")
        sold = self.current("products", "gold", "product_rows")
        catalog = s.keep_smallest(sold.drop(BLOCK), ["sku"], CATALOG_COLUMNS[1:])
        categories = self.lake.write(catalog.select("sku", "category"), "gold", f"categories/run={run}")
        blocks = self._replaced("products", done)
        if done >= 0:
            before = self.lake.read("gold", f"categories/run={done}").withColumnRenamed("category", "before")
            moved = categories.join(before, "sku").where(~F.col("category").eqNullSafe(F.col("before")))
            blocks = blocks.unionByName(sold.join(moved, "sku", "left_semi").select(BLOCK)).distinct()
        blocks = self.lake.write(blocks, "meta", f"touched/sales-{run}")
        self._write(self._cells(self.current("silver", "silver", "silver_clean", blocks), categories), "gold", "sales_cells", run)
        self._commit("sales", run, blocks)

    def cells(self, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
        """The stored summaries of all days, or of those from ``first_day`` to ``last_day``."""
        cells = self.current("sales", "gold", "sales_cells").drop(BLOCK)
        if first_day is not None:
            cells = cells.where(F.col("order_date") >= F.lit(first_day))
        if last_day is not None:
            cells = cells.where(F.col("order_date") <= F.lit(last_day))
        return cells


def summary_refresh(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Monthly sales by category from stored summaries, brought up to date with the topic's new records.

    The first refresh covers the existing bronze table alone, the second adds
    the new records, and the third has none and must write nothing.
    """
    lake, records = Lake.for_run(spark, "summaries"), topic_records(spark, folder)
    inputs = consumer_offsets(spark, folder), existing_bronze(spark, folder), None, run_time
    SummarisedLakehouse(lake, records.where("false"), *inputs).run()
    lakehouse = SummarisedLakehouse(lake, records, *inputs)
    lakehouse.run()
    again = lakehouse.run()
    if again:
        raise RuntimeError(f"a refresh without new records wrote {sorted(again)}")
    cells = lakehouse.cells().select("*", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
    return add_cells(cells, "year", "month", "category")
