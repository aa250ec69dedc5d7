"""Day- and month-level trends computed without unbounded windows over lines.

Windows that need a global order (running totals, previous month) run only
on day or month aggregates, whose size is bounded by the calendar, not by
the number of lines.  Spans over calendar days are computed by spreading
each day's aggregate to the days whose span contains it, so the work stays
keyed and distributed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spread_forward(df: DataFrame, date_col: str, first: int, last: int, target: str = "target_date") -> DataFrame:
    """Copy each row to the days ``date+first`` .. ``date+last`` (as ``target``)."""
    days = F.sequence(F.date_add(F.col(date_col), first), F.date_add(F.col(date_col), last))
    return df.select(F.explode(days).alias(target), "*")


def running_total(daily: DataFrame, date_col: str, value_col: str, out_col: str) -> DataFrame:
    """Cumulative sum of ``value_col`` in date order (NULL values add nothing)."""
    w = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("*", F.sum(value_col).over(w).cast("decimal(20,2)").alias(out_col))


def previous_value(df: DataFrame, order_cols, value_col: str, out_col: str) -> DataFrame:
    """The value of the nearest earlier row in ``order_cols`` order."""
    return df.select("*", F.lag(value_col).over(Window.orderBy(*order_cols)).alias(out_col))


def trailing_span(rows: DataFrame, date_col: str, days: int, value_col: str, order_col: str) -> DataFrame:
    """Sum of ``value_col`` and distinct ``order_col`` over the ``days`` days ending on each day present.

    One pre-aggregate per (day, order) feeds everything: daily sums, the days
    present and the order spans all reuse its shuffle.  Daily sums and
    (day, order) pairs are then spread to the following ``days - 1`` days,
    so both spans are keyed aggregations with a bounded fan-out.
    """
    pairs = rows.groupBy(date_col, order_col).agg(F.sum(value_col).alias("_v"))
    daily = pairs.groupBy(date_col).agg(F.sum("_v").alias("_v"))
    value_span = (
        spread_forward(daily, date_col, 0, days - 1)
        .groupBy("target_date")
        .agg(F.sum("_v").cast("decimal(20,2)").alias("value_span"))
    )
    order_span = (
        spread_forward(pairs.where(F.col(order_col).isNotNull()).select(date_col, order_col), date_col, 0, days - 1)
        .groupBy("target_date")
        .agg(F.count_distinct(order_col).alias("orders_span"))
    )
    return (
        daily.select(F.col(date_col).alias("target_date"))
        .join(value_span, "target_date", "left")
        .join(order_span, "target_date", "left")
        .select(
            F.col("target_date").alias(date_col),
            "value_span",
            F.coalesce(F.col("orders_span"), F.lit(0)).cast("bigint").alias("orders_span"),
        )
    )


def trailing_baseline(daily: DataFrame, date_col: str, value_col: str, days: int) -> DataFrame:
    """Count, mean and sample standard deviation of the values of the ``days`` days before each day."""
    spread = spread_forward(daily.where(F.col(value_col).isNotNull()), date_col, 1, days)
    return spread.groupBy(F.col("target_date").alias(date_col)).agg(
        F.count(F.lit(1)).alias("baseline_days"),
        F.avg(F.col(value_col).cast("double")).alias("baseline_mean"),
        F.stddev_samp(F.col(value_col).cast("double")).alias("baseline_sd"),
    )


def busiest_spans(fact: DataFrame, minutes: int = 30) -> DataFrame:
    """Per day, the span of ``minutes`` minutes with the largest quantity, ties to the earliest start.

    A span starts at a minute that has lines and may run past midnight.  So each
    day also gets the next day's first minutes, numbered on from its own; then all
    of its spans are found within the day, from sums per minute.
    """
    minute = (F.floor(F.col("time_id") / 100) * 60 + F.col("time_id") % 100).cast("int")
    lines = fact.select("order_date", minute.alias("minute"), "order_id", F.coalesce("quantity", F.lit(0)).alias("quantity"))
    late = lines.where(F.col("minute") < minutes - 1).select(F.date_sub("order_date", 1).alias("order_date"), F.col("minute") + 1440, "order_id", "quantity")
    lines = lines.union(late)
    by_minute = lines.groupBy("order_date", "minute").agg(F.sum("quantity").alias("quantity"))
    span = Window.partitionBy("order_date").orderBy("minute").rangeBetween(0, minutes - 1)
    spans = by_minute.withColumn("quantity", F.sum("quantity").over(span)).where(F.col("minute") < 1440)
    best = spans.groupBy("order_date").agg(F.max(F.struct("quantity", (-F.col("minute")).alias("earliest"))).alias("best"))
    best = best.select("order_date", (-F.col("best.earliest")).alias("start"))
    inside = lines.join(best, "order_date").where(F.col("minute").between(F.col("start"), F.col("start") + minutes - 1))
    return inside.groupBy("order_date", "start").agg(
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")
    ).select("order_date", (F.floor(F.col("start") / 60) * 100 + F.col("start") % 60).cast("int").alias("start_time_id"), "quantity", "lines", "orders")
