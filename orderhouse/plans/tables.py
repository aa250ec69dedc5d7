"""Silver and gold tables and their checks, each a job of ``(spark, folder)``.

The cleaned silver table is written once per run; every other table here
is derived from it (see ``plans.gold``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions import date_key, surrogate_key
from orderhouse.operators import quality as q
from orderhouse.operators import silver as s
from orderhouse.operators.arrivals import recovered_rejects
from orderhouse.operators.products import master_products, sku_map
from orderhouse.operators.versions import product_versions, with_versions
from orderhouse.plans.gold import build_from_bronze, build_gold
from orderhouse.plans.inputs import (
    DEFAULT_RUN_TIME,
    backfill_rows,
    bronze_rows,
    existing_bronze,
    ingested_records,
    run_time_column,
)
from orderhouse.schemas import FACT_COLUMNS, WIRE_FIELDS
from orderhouse.sources.lake import Lake


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, deduplicated and typed order lines (written once per run)."""
    return build_gold(spark, folder).silver


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """The eight line-item columns of every cleaned line."""
    gold = build_gold(spark, folder)
    return gold.lake.write_new(s.order_items(gold.silver), "silver", "order_items")


def silver_order_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Line id, order day and raw time text of every cleaned line."""
    gold = build_gold(spark, folder)
    return gold.lake.write_new(s.order_timestamps(gold.silver), "silver", "order_timestamps")


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product id with base id, size, price, ingredients, name and category."""
    return build_gold(spark, folder).catalog


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension of the order days seen."""
    return build_gold(spark, folder).dim_date


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Minute-of-day dimension of the valid times seen."""
    return build_gold(spark, folder).dim_time


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product catalogue with its CRC-32 surrogate key."""
    return build_gold(spark, folder).dim_product


def fact_order_item(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line fact: every line with a date, a valid time and a product id."""
    return build_gold(spark, folder).fact


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines left out of the fact, with the reason."""
    return build_gold(spark, folder).rejects


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or NULL keys of the three dimensions and repeated fact line keys."""
    gold = build_gold(spark, folder)
    return q.check_primary_key(gold.dim_date, gold.dim_time, gold.dim_product, gold.fact)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines and product rows lacking a product id."""
    gold = build_gold(spark, folder)
    return q.check_not_null(gold.silver, gold.dim_product)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose non-NULL key is missing from its dimension."""
    gold = build_gold(spark, folder)
    return q.check_foreign_key(gold.fact, gold.dim_date, gold.dim_time, gold.dim_product)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, order, types and nullability of the four warehouse tables.

    The gold tables are conformed to this layout before every load.  The
    columns and types returned are those that the conformed tables really
    have; that a column may be null is a rule of the warehouse.
    """
    gold = build_gold(spark, folder)
    frames = {
        "dim_date": gold.dim_date,
        "dim_time": gold.dim_time,
        "dim_product": gold.dim_product,
        "fact_order_item": gold.fact,
    }
    return q.warehouse_schema(spark, {table: q.conform(frame, table) for table, frame in frames.items()})


def line_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Line keys sent more than once with different contents."""
    return q.line_key_conflicts(bronze_rows(spark, folder))


def text_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Product, category and size texts differing only by case or spaces."""
    return q.text_variants(build_gold(spark, folder).silver)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's distinct unit prices over time."""
    return q.price_history(build_gold(spark, folder).silver)


def price_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's daily unit sales before and after a price change."""
    return q.price_changes(build_gold(spark, folder).silver)


def fact_price_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact line with the product version, and so the list price, that was valid on its day."""
    gold = build_gold(spark, folder)
    versions = gold.lake.write_new(product_versions(gold.silver), "gold", "dim_product_version")
    return with_versions(gold.lines, versions).select(
        "order_id", "line_id", "sku", "order_date", "version", "valid_from", "list_price", "quantity", "unit_price", "total_price"
    )


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    """One clean product for all ids that differ only by case or outer spaces; the ids' mapping is stored beside it."""
    gold = build_gold(spark, folder)
    gold.lake.write_new(sku_map(gold.silver), "gold", "sku_map")
    return gold.lake.write_new(master_products(gold.silver), "gold", "product_master")


def reject_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line with the day and minute won back from its own text or its order.

    Complete lines are stored in the fact's form, the others stay rejects.
    """
    lake = Lake.for_run(spark, "recovery")
    lines = lake.write(recovered_rejects(bronze_rows(spark, folder)), "silver", "reviewed_rejects")
    keys = {"date_id": date_key(F.col("order_date")), "product_sk": surrogate_key(F.col("sku"))}
    lake.write(lines.where("recovered").withColumns(keys).select(*FACT_COLUMNS), "gold", "fact_recovered")
    lake.write(lines.where("not recovered"), "gold", "fact_rejects")
    return lines.select("order_id", "line_id", "reason", "order_date", "time_id", "total_price", "recovered")


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many values of each bronze field are missing, unusable or distinct, and their range."""
    return q.field_profile(bronze_rows(spark, folder))


def price_mismatch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines whose total differs from unit price times quantity."""
    return q.price_mismatches(build_gold(spark, folder).silver)


def daily_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day, cleaned lines against fact plus rejects, in lines and revenue."""
    gold = build_gold(spark, folder)
    return q.daily_reconciliation(gold.silver, gold.lines, gold.set_aside)


def backfill_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """CSV export rows set aside before publishing: headers and rows without ids."""
    checked = q.csv_quarantine(backfill_rows(spark, folder))
    return Lake.for_run(spark, "quarantine").write(checked.where(F.col("reason").isNotNull()), "bronze", "csv_quarantine")


def history_bronze(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Bronze rows of the whole history: passing CSV rows, existing bronze, topic records."""
    passing = q.csv_quarantine(backfill_rows(spark, folder)).where(F.col("reason").isNull())
    csv_bronze = passing.select(*WIRE_FIELDS, run_time_column(run_time).alias("ingest_time"))
    return csv_bronze.unionByName(existing_bronze(spark, folder)).unionByName(
        ingested_records(spark, folder, run_time)
    )


def history_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, orders and lines over CSV export, bronze table and topic together."""
    gold = build_from_bronze(spark, history_bronze(spark, folder))
    return gold.fact.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum("total_price").cast("decimal(20,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


