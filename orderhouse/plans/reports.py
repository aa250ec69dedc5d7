"""Dashboard reports over the star schema, each a job of ``(spark, folder)``.

Every report reads the stored fact.  Date and minute attributes are computed
from the keys, exactly as the dimensions store them; only reports that show
products join the product dimension.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions import week_start
from orderhouse.operators import measures as m
from orderhouse.plans.gold import build_gold
from orderhouse.sources.tables import read_table


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return build_gold(spark, folder).sales()


def _star(spark: SparkSession, folder: str) -> DataFrame:
    return build_gold(spark, folder).star()


# Time grains of the star: the grouping columns of each.
TIME_GRAINS = {
    "day": ["order_date"],
    "week": ["week_start"],
    "month": ["year", "month"],
    "quarter": ["year", "quarter"],
    "year": ["year"],
    "weekday": ["weekday_num", "weekday_name"],
    "timeslot": ["timeslot"],
    "hour": ["hour"],
}


def revenue_by_time(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Revenue, orders and lines per period of ``grain`` (one of ``TIME_GRAINS``)."""
    sales = _sales(spark, folder)
    if grain == "week":
        sales = sales.withColumn("week_start", week_start(F.col("order_date")))
    return m.sales_by(sales, TIME_GRAINS[grain])


def revenue_by_attribute(spark: SparkSession, folder: str, attribute: str = "category") -> DataFrame:
    """Revenue, quantity, orders and lines per value of a star column (exact text, NULL its own group)."""
    return m.sales_by(_star(spark, folder), attribute, ("quantity", "revenue", "orders", "lines"))


def revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and lines per order day with sales."""
    return revenue_by_time(spark, folder, "day")


def revenue_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and lines per Monday-based calendar week."""
    return revenue_by_time(spark, folder, "week")


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and lines per calendar month."""
    return revenue_by_time(spark, folder, "month")


def revenue_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and lines per calendar quarter."""
    return revenue_by_time(spark, folder, "quarter")


def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and lines per calendar year."""
    return revenue_by_time(spark, folder, "year")


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and lines per day of the week over the whole period."""
    return revenue_by_time(spark, folder, "weekday")


def revenue_by_timeslot(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and lines per meal timeslot."""
    return revenue_by_time(spark, folder, "timeslot")


def revenue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and lines per hour of the day."""
    return revenue_by_time(spark, folder, "hour")


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, quantity, orders and lines per product category text."""
    return revenue_by_attribute(spark, folder, "category")


def revenue_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, quantity, orders and lines per product size text."""
    return revenue_by_attribute(spark, folder, "size")


def revenue_by_base_product(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, quantity, orders and lines per base product, all sizes together."""
    return (
        _star(spark, folder)
        .groupBy("base_sku")
        .agg(F.min("product_name").alias("product_name"), *m.measure_columns(("quantity", "revenue", "orders", "lines")))
    )


def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by quantity, with their revenue."""
    per_product = _star(spark, folder).groupBy("sku").agg(
        F.min("product_name").alias("product_name"), *m.measure_columns(("quantity", "revenue"))
    )
    return m.top_k(per_product, k, [F.col("quantity").desc_nulls_last(), F.col("sku").asc()])


def top_categories(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling categories by quantity, with revenue and orders."""
    per_category = m.sales_by(_star(spark, folder), "category", ("quantity", "revenue", "orders"))
    return m.top_k(per_category, k, [F.col("quantity").desc_nulls_last(), F.col("category").asc_nulls_last()])


def order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and lines in the fact."""
    return _sales(spark, folder).agg(m.orders(), m.lines())


def avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue, distinct orders and revenue per order."""
    totals = _sales(spark, folder).agg(m.revenue(), m.orders())
    return totals.select("revenue", "orders", m.per_order_value(F.col("revenue"), F.col("orders")).alias("avg_order_value"))


def peak_hours(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` hours of the day with the most orders."""
    per_hour = m.sales_by(_sales(spark, folder), "hour", ("orders", "revenue"))
    return m.top_k(per_hour, k, [F.col("orders").desc_nulls_last(), F.col("hour").asc()])


def _headline(star: DataFrame) -> DataFrame:
    totals = star.agg(*m.measure_columns(("revenue", "orders", "lines", "quantity")))
    return totals.select("*", m.per_order_value(F.col("revenue"), F.col("orders")).alias("avg_order_value"))


def slice_sales(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2025, 6, 1),
    last_day: date = date(2025, 8, 31),
    categories=("Garden", "Fiery"),
) -> DataFrame:
    """Headline measures inside a date range and a set of categories (exact text)."""
    star = _star(spark, folder)
    inside = star.where(F.col("order_date").between(F.lit(first_day), F.lit(last_day)) & F.col("category").isin(*categories))
    return _headline(inside)


def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline figures and the period covered."""
    sales = _sales(spark, folder)
    totals = sales.agg(
        *m.measure_columns(("revenue", "orders", "lines", "quantity")),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return totals.select(
        "revenue",
        "orders",
        "lines",
        "quantity",
        m.per_order_value(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        F.when(F.col("orders") > 0, F.col("lines") / F.col("orders")).cast("double").alias("lines_per_order"),
        "first_date",
        "last_date",
    )


def daily_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, quantity and lines per order day and category."""
    return m.sales_by(_star(spark, folder), ["order_date", "category"], ("revenue", "quantity", "lines"))


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per (weekday, hour) cell."""
    return m.sales_by(_sales(spark, folder), ["weekday_num", "hour"], ("orders", "revenue"))


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and their revenue per number of lines in the order."""
    per_order = (
        _sales(spark, folder)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines_per_order"), m.revenue())
    )
    return per_order.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    )


def ingredient_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and lines per order day and ingredient, to plan stock.

    An ingredient is one comma-separated item of the product's ingredient
    list, trimmed and lower-cased; a line counts its quantity for each
    distinct ingredient of its product.  Lines are first summed per (day,
    product), so the fan-out to ingredients is per product, not per line.
    """
    gold = build_gold(spark, folder)
    per_product = gold.lines.groupBy("order_date", "sku").agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    items = F.array_distinct(
        F.filter(F.transform(F.split(F.col("ingredients"), ","), lambda x: F.lower(F.trim(x))), lambda x: x != "")
    )
    # The explode multiplies products by their ingredients; once written, the
    # planner knows the result's size and not just the catalogue's.
    recipes = gold.lake.write_new(
        gold.dim_product.select("sku", F.explode(items).alias("ingredient")), "gold", "recipes"
    )
    return (
        per_product.join(recipes, "sku")
        .groupBy("order_date", "ingredient")
        .agg(F.sum("units").cast("bigint").alias("quantity"), F.sum("lines").cast("bigint").alias("lines"))
    )


def _with_channels(lines: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines with how their order came in; NULL for orders that the front ends don't know."""
    return lines.join(read_table(spark, folder, "order_channels"), "order_id", "left")


def order_channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and lines per order channel and source, texts as recorded."""
    return m.sales_by(_with_channels(build_gold(spark, folder).lines, spark, folder), ["order_channel", "order_source"])


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's measures for every setting of its day, category and source slicers.

    A slicer is set to one value or open; ``all_...`` is true where it is
    open.  The result is a gold table, so the dashboard reads one row for a
    setting instead of the fact.
    """
    gold = build_gold(spark, folder)
    slicers = {"order_date": "all_dates", "category": "all_categories", "order_source": "all_sources"}
    cube = (
        _with_channels(gold.star(), spark, folder)
        .cube(*slicers)
        .agg(
            *[(F.grouping(column) == 1).alias(flag) for column, flag in slicers.items()],
            *m.measure_columns(("revenue", "orders", "lines", "quantity")),
        )
        .where("lines > 0")
    )
    average = m.per_order_value(F.col("revenue"), F.col("orders")).alias("avg_order_value")
    return gold.lake.write_new(cube.select("*", average), "gold", "dashboard_cube")
