"""Trend, share and distribution reports over the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators import measures as m
from orderhouse.operators import timeseries as ts
from orderhouse.operators.arrivals import restated_months
from orderhouse.plans.gold import build_gold
from orderhouse.plans.inputs import existing_bronze, ingested_records


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return build_gold(spark, folder).sales()


def _daily_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_date").agg(m.revenue())


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and its change from the previous month with sales."""
    monthly = _sales(spark, folder).groupBy("year", "month").agg(m.revenue())
    with_prev = ts.previous_value(monthly, ["year", "month"], "revenue", "prev_revenue")
    prev = F.col("prev_revenue")
    growth = F.when(prev != 0, (F.col("revenue") - prev).cast("double") / prev.cast("double"))
    return with_prev.select("year", "month", "revenue", prev.cast("decimal(20,2)").alias("prev_revenue"), growth.alias("growth"))


def running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and cumulative revenue from the first sales day."""
    return ts.running_total(_daily_revenue(_sales(spark, folder)), "order_date", "revenue", "cumulative_revenue")


def rolling_7day_revenue(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Revenue and distinct orders over the ``days`` calendar days ending on each sales day."""
    span = ts.trailing_span(_sales(spark, folder), "order_date", days, "total_price", "order_id")
    return span.select("order_date", F.col("value_span").alias("revenue_7d"), F.col("orders_span").alias("orders_7d"))


def busiest_half_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 minutes of each day in which the kitchen had most to prepare."""
    return ts.busiest_spans(build_gold(spark, folder).fact)


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's revenue grew as its lines arrived, also after the month."""
    sent = ingested_records(spark, folder, keep=("timestamp",)).select("order_id", "line_id", F.col("timestamp").alias("arrived"))
    stored = existing_bronze(spark, folder).select("order_id", "line_id", F.col("ingest_time").alias("arrived"))
    return restated_months(build_gold(spark, folder).fact, sent.unionByName(stored))


def product_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's share of total revenue and of units sold.

    The two totals are scalar subqueries over the products' sums.
    """
    per_product = _sales(spark, folder).groupBy("sku").agg(m.revenue(), m.quantity())
    total_revenue = per_product.select(F.sum("revenue")).scalar()
    total_quantity = per_product.select(F.sum("quantity")).scalar()
    return per_product.select(
        "sku",
        "revenue",
        "quantity",
        F.when(total_revenue != 0, F.col("revenue").cast("double") / total_revenue.cast("double")).alias("revenue_share"),
        F.when(total_quantity != 0, F.col("quantity").cast("double") / total_quantity.cast("double")).alias("quantity_share"),
    )


def top_category_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The category with the greatest revenue in each month.

    Ties go to the smaller category; NULL revenue ranks last and a NULL
    category last among equals.  The choice is a grouped ``min`` over a
    packed sort key, so no window ever holds a month's rows.
    """
    per_category = build_gold(spark, folder).star().groupBy("year", "month", "category").agg(m.revenue())
    key = F.struct(
        F.col("revenue").isNull().alias("a"),
        (-F.col("revenue")).alias("b"),
        F.col("category").isNull().alias("c"),
        F.col("category").alias("d"),
        F.col("revenue").alias("e"),
    )
    best = per_category.groupBy("year", "month").agg(F.min(key).alias("best"))
    return best.select("year", "month", F.col("best.d").alias("category"), F.col("best.e").alias("revenue"))


def revenue_anomaly_days(
    spark: SparkSession, folder: str, window_days: int = 28, min_days: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Sales days whose revenue is more than ``threshold`` standard deviations
    from the mean of the sales days in the preceding ``window_days`` days."""
    daily = _daily_revenue(_sales(spark, folder)).where(F.col("revenue").isNotNull())
    baseline = ts.trailing_baseline(daily, "order_date", "revenue", window_days)
    z = (F.col("revenue").cast("double") - F.col("baseline_mean")) / F.col("baseline_sd")
    return (
        daily.join(baseline, "order_date")
        .where((F.col("baseline_days") >= min_days) & (F.col("baseline_sd") > 0))
        .select("order_date", "revenue", "baseline_mean", "baseline_sd", z.alias("z"))
        .where(F.abs(F.col("z")) > threshold)
    )


def distinct_orders_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders per month (HyperLogLog++, relative error ``rsd``), exact lines."""
    return (
        _sales(spark, folder)
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("order_id", rsd).cast("bigint").alias("orders_estimate"), m.lines())
    )


def order_value_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles, 90th and 99th percentile of order value per month.

    An order's value is the revenue of its lines and it belongs to the month
    of its first day.  ``percentile_approx`` returns actual order values with
    rank error at most 1/``accuracy``.
    """
    per_order = (
        _sales(spark, folder)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("total_price").alias("value"), F.min("order_date").alias("first_date"))
        .where(F.col("value").isNotNull())
    )
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    per_month = per_order.groupBy(F.year("first_date").alias("year"), F.month("first_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.percentile_approx("value", probs, accuracy).alias("p")
    )
    names = ["p25", "p50", "p75", "p90", "p99"]
    return per_month.select(
        "year", "month", "orders", *[F.col("p")[i].cast("decimal(20,2)").alias(n) for i, n in enumerate(names)]
    )
