"""Demand forecasts and product sales-shape clusters for planning.

Forecasts are seasonal means: the expected value for a weekday (and hour)
is the average over all of that weekday's sales days, in which recent days
weigh more, so busy lunch hours on Fridays forecast differently from Monday
nights.
Everything is keyed aggregation plus joins on the weekday key; no
product-by-day grid is materialised.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions import timeslot, weekday_num
from orderhouse.functions.clock import LATE_NIGHT, TIMESLOTS
from orderhouse.plans.gold import build_gold
from orderhouse.sources.lake import Lake

HOURS_PER_WEEK = 168


def slot_label(hour: int) -> str:
    """Timeslot name of an hour, as the minute dimension assigns it."""
    return next((label for label, first, last in TIMESLOTS if first <= hour <= last), LATE_NIGHT)


def _sales_days(sales: DataFrame, last_day, half_life_days: float) -> DataFrame:
    """Every sales day with its weekday and its weight, which halves every ``half_life_days``."""
    age = F.date_diff(last_day, F.col("order_date"))
    return sales.select("order_date").distinct().select(
        "order_date",
        weekday_num(F.col("order_date")).alias("weekday_num"),
        F.pow(F.lit(0.5), age / half_life_days).alias("weight"),
    )


def _weekdays(days: DataFrame) -> DataFrame:
    """Number and total weight of each weekday's sales days."""
    return days.groupBy("weekday_num").agg(F.count("*").alias("days"), F.sum("weight").alias("weight"))


def _future_days(spark: SparkSession, last_day, days: int) -> DataFrame:
    """The ``days`` dates after ``last_day`` (a scalar subquery), with their weekday."""
    seed = spark.range(1).select(F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, days))).alias("day"))
    return seed.select("day", weekday_num(F.col("day")).alias("weekday_num"))


def demand_forecast_hourly(spark: SparkSession, folder: str, half_life_days: float = 28) -> DataFrame:
    """Expected distinct orders for each hour of the seven days after the last sales day."""
    sales = build_gold(spark, folder).sales()
    last_day = sales.select(F.max("order_date")).scalar()
    days = _sales_days(sales, last_day, half_life_days)
    per_hour = (
        sales.where(F.col("order_id").isNotNull())
        .groupBy("order_date", "hour")
        .agg(F.count_distinct("order_id").alias("orders"))
        .join(days, "order_date")
        .groupBy("weekday_num", "hour")
        .agg(F.sum(F.col("orders") * F.col("weight")).alias("weighted_orders"))
    )
    hours = _future_days(spark, last_day, 7).select("day", "weekday_num", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (
        hours.join(F.broadcast(_weekdays(days)), "weekday_num", "left")
        .join(F.broadcast(per_hour), ["weekday_num", "hour"], "left")
        .select(
            F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), F.lit(0), F.lit(0)).alias("hour_start"),
            "weekday_num",
            "hour",
            timeslot(F.col("hour")).alias("timeslot"),
            F.coalesce(F.col("weighted_orders") / F.col("weight"), F.lit(0.0)).alias("orders_forecast"),
            F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("history_days"),
        )
    )


def product_demand_forecast(
    spark: SparkSession, folder: str, horizon_days: int = 14, half_life_days: float = 28
) -> DataFrame:
    """Expected daily quantity per product for the ``horizon_days`` after the last sales day."""
    sales = build_gold(spark, folder).sales()
    last_day = sales.select(F.max("order_date")).scalar()
    days = _sales_days(sales, last_day, half_life_days)
    per_weekday = (
        sales.groupBy("sku", "order_date")
        .agg(F.sum("quantity").alias("quantity"))
        .join(days, "order_date")
        .groupBy("sku", "weekday_num")
        .agg(F.sum(F.col("quantity") * F.col("weight")).alias("weighted_quantity"))
    )
    rates = per_weekday.join(F.broadcast(_weekdays(days)), "weekday_num").select(
        "sku", "weekday_num", (F.col("weighted_quantity") / F.col("weight")).alias("quantity_forecast")
    )
    future = _future_days(spark, last_day, horizon_days)
    # Each product gets all seven weekdays (a bounded expansion, not a join);
    # weekdays without sales forecast zero.
    week = F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday_num")
    filled = (
        sales.select("sku").distinct().select("sku", week)
        .join(rates, ["sku", "weekday_num"], "left")
        .select("sku", "weekday_num", F.coalesce(F.col("quantity_forecast"), F.lit(0.0)).alias("quantity_forecast"))
    )
    return filled.join(F.broadcast(future), "weekday_num").select(
        "sku", F.col("day").alias("forecast_date"), "weekday_num", "quantity_forecast"
    )


def product_hour_profile_clusters(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster products by their share of units sold in each of the 168 hours of the week.

    Each cluster is named by the meal timeslot holding most of its centre's
    share, e.g. lunch items versus late-night items.
    """
    sales = build_gold(spark, folder).sales()
    slot = ((weekday_num(F.col("order_date")) - 1) * 24 + F.col("hour")).alias("slot")
    per_slot = sales.where(F.col("quantity").isNotNull()).groupBy("sku", slot).agg(F.sum("quantity").alias("q"))
    totals = per_slot.groupBy("sku").agg(F.sum("q").alias("units"))
    shares = per_slot.join(totals, "sku").where(F.col("units") > 0).select(
        "sku", "slot", (F.col("q") / F.col("units")).alias("share")
    )
    wide = shares.groupBy("sku").pivot("slot", list(range(HOURS_PER_WEEK))).agg(F.first("share")).na.fill(0.0)
    columns = [str(i) for i in range(HOURS_PER_WEEK)]
    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(wide).select("sku", "features")
    lake = Lake.for_run(spark, "clusters")
    vectors = lake.write(vectors, "gold", "hour_profiles")
    n_products = vectors.count()
    model = KMeans(k=max(1, min(k, n_products)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    assigned = model.transform(vectors)
    # k centres of 168 values each: small, fixed-size model output.
    centres = [list(c) for c in model.clusterCenters()]
    labels = []
    for cluster_id, centre in enumerate(centres):
        by_slot = {}
        for i, value in enumerate(centre):
            name = slot_label(i % 24)
            by_slot[name] = by_slot.get(name, 0.0) + value
        labels.append((cluster_id, max(by_slot, key=by_slot.get)))
    names = spark.createDataFrame(labels, "cluster int, cluster_label string")
    peak = F.array_position(F.col("arr"), F.array_max(F.col("arr"))) - 1
    return (
        assigned.select("sku", F.col("cluster").cast("int"), vector_to_array("features").alias("arr"))
        .select("sku", "cluster", (peak % 24).cast("int").alias("peak_hour"), ((peak / 24).cast("int") + 1).alias("peak_weekday"))
        .join(F.broadcast(names), "cluster")
        .join(totals, "sku")
        .select("sku", "cluster", "cluster_label", "peak_weekday", "peak_hour", F.col("units").cast("bigint"))
    )
