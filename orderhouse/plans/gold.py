"""Build the silver and gold tables of one run.

Every table is written once, in order: the cleaned lines, the three
dimensions, then the fact and its rejects.  Checks and reports read them back,
so nothing is parsed or keyed again, and since a written table's size is known,
Spark decides by itself which joins to broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderhouse.operators import gold as g
from orderhouse.operators.silver import clean_lines, product_catalog
from orderhouse.plans.inputs import DEFAULT_RUN_TIME, bronze_rows
from orderhouse.schemas import FACT_COLUMNS
from orderhouse.sources.lake import Lake, shared_root
from orderhouse.sources.tables import table_path


@dataclass
class Gold:
    """Written tables.  ``lines`` is the fact with each line's ``sku``, ``set_aside`` the rejects with their day."""

    lake: Lake
    silver: DataFrame
    dim_date: DataFrame
    dim_time: DataFrame
    dim_product: DataFrame
    lines: DataFrame
    set_aside: DataFrame

    @property
    def catalog(self) -> DataFrame:
        return self.dim_product.drop("product_sk")

    @property
    def fact(self) -> DataFrame:
        return self.lines.select(*FACT_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        return self.set_aside.drop("order_date")

    def sales(self) -> DataFrame:
        """Fact lines with their date and minute attributes."""
        return g.time_attributes(g.date_attributes(self.lines))

    def star(self) -> DataFrame:
        """Fact lines with their date, minute and product attributes."""
        return g.with_products(self.sales(), self.dim_product)


def build_from_bronze(spark: SparkSession, bronze: DataFrame, lake: Lake | None = None, key_method: str = "crc32") -> Gold:
    lake = lake or Lake.for_run(spark, "gold")
    # Sorting each task's rows by day keeps row groups date-clustered, so
    # date filters skip row groups by their statistics; one file per task.
    silver = lake.write(clean_lines(bronze).sortWithinPartitions("order_date"), "silver", "silver_clean")
    return Gold(
        lake,
        silver,
        lake.write(g.dim_date(silver), "gold", "dim_date"),
        lake.write(g.dim_time(silver), "gold", "dim_time"),
        lake.write(g.dim_product(product_catalog(silver), key_method), "gold", "dim_product"),
        lake.write(g.fact_order_item(silver, key_method, keep=("sku",)), "gold", "fact_order_item"),
        lake.write(g.fact_rejects(silver, keep=("order_date",)), "gold", "fact_rejects"),
    )


# Gold tables already built in this process, by session and input snapshot.
_built: dict = {}


def input_snapshot(spark: SparkSession, path: str) -> tuple:
    """What changes when files are added to, replaced in or removed from a table."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(jpath)
    return path, size.getLength(), size.getFileCount(), fs.getFileStatus(jpath).getModificationTime()


def build_gold(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME, reuse: bool = True) -> Gold:
    """Silver and gold tables over the existing bronze table plus the topic.

    Reports over the same input snapshot share one build: with ``reuse``, a
    build of this session whose inputs are unchanged and whose last table is
    still there is returned instead of cleaning the inputs again.
    """
    if not reuse:
        return build_from_bronze(spark, bronze_rows(spark, folder, run_time))
    inputs = [input_snapshot(spark, table_path(folder, name)) for name in ("order_messages", "bronze_lines")]
    key = (spark.sparkContext.applicationId, shared_root(spark), str(run_time), *inputs)
    gold = _built.get(key)
    if gold is None or not gold.lake.is_complete("gold", "fact_rejects"):
        gold = _built[key] = build_from_bronze(spark, bronze_rows(spark, folder, run_time))
    return gold
