"""When records and lines arrived: vanished records, restated months and rejects won back."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions import cast_whole_number, time_key, utc_date
from orderhouse.operators.gold import fact_rejects
from orderhouse.operators.silver import dedup_lines, type_lines

# Offsets of a partition that are looked at together.
STRETCH = 1 << 20
_ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def offset_gaps(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Unbroken ranges of offsets without a record, per topic partition.

    ``positions`` holds ``topic``, ``partition`` and ``committed_offset``.
    Records are compared with their neighbours stretch by stretch, so a busy
    partition is spread over many tasks; only the stretches' last records are
    compared across.
    """
    place = ["topic", "partition", "stretch"]
    record = F.struct("offset", "timestamp")
    records = records.select("topic", "partition", F.floor(F.col("offset") / STRETCH).alias("stretch"), "offset", "timestamp")
    ends = records.groupBy(*place).agg(F.max(record).alias("last"), F.min("offset").alias("first"))
    ends = ends.withColumn("before", F.lag("last").over(Window.partitionBy(*place[:2]).orderBy("stretch")))
    # A stretch's first record follows the last one of the stretch before.
    inner = records.withColumn("previous", F.lag(record).over(Window.partitionBy(*place).orderBy("offset", "timestamp")))
    found = inner.join(ends.select(*place, "before"), place).join(positions, place[:2], "left")
    previous, committed, offset = F.coalesce("previous", "before"), F.col("committed_offset"), F.col("offset")
    first = F.when(previous.isNull(), F.least(committed, offset)).otherwise(previous["offset"] + 1)
    last = offset - 1
    unread = F.when(committed.isNull(), last - first + 1).otherwise(F.greatest(F.lit(0), last - F.greatest(first, committed) + 1))
    return found.where(first <= last).select(
        "topic", "partition", first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("missing"),
        unread.alias("unread"), previous["timestamp"].alias("previous_time"), F.col("timestamp").alias("next_time"),
    )


def restated_months(fact: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each month's revenue by the month in which its lines arrived.

    ``arrivals`` holds ``order_id`` and ``line_id`` as sent, with a time ``arrived``.
    """
    known = (
        arrivals.select(cast_whole_number(F.col("order_id")).alias("_order"), cast_whole_number(F.col("line_id")).alias("_line"), "arrived")
        .where(F.col("_order").isNotNull())
        .groupBy("_order", "_line")
        .agg(F.min("arrived").alias("arrived"))
    )
    lines = fact.join(known, (F.col("order_id") == F.col("_order")) & F.col("line_id").eqNullSafe(F.col("_line")))
    months = lines.groupBy(
        F.trunc("order_date", "month").alias("order_month"), F.trunc(utc_date(F.col("arrived")), "month").alias("arrival_month")
    ).agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    so_far = Window.partitionBy("order_month").orderBy("arrival_month")
    return months.withColumn("known_revenue", F.sum("revenue").over(so_far).cast("decimal(20,2)"))


def _shared(value: str) -> Column:
    """The value that all rows of a group with one agree on, else NULL."""
    return F.when(F.min(value) == F.max(value), F.min(value)).alias(f"order_{value}")


def recovered_rejects(bronze: DataFrame) -> DataFrame:
    """The lines that cannot enter the fact as they are, with a day and minute from elsewhere.

    A line's own day may also be written year first.  What a line lacks is taken
    from its order, if all of the order's lines that have one agree.  Returns the
    product id too, and whether the line is complete now (``recovered``).
    """
    present = dedup_lines(bronze.where(F.col("order_id").isNotNull())).withColumn("sent_day", F.col("order_date"))
    lines = type_lines(present, keep=("sent_day",)).where(F.col("order_id").isNotNull())
    own_day = F.coalesce("order_date", F.when(F.col("sent_day").rlike(_ISO_DAY), F.try_to_date("sent_day", "yyyy-MM-dd")))
    lines = lines.withColumns({"own_day": own_day, "own_minute": time_key(F.col("order_time"))})
    orders = lines.groupBy("order_id").agg(_shared("own_day"), _shared("own_minute"))
    keep = ("own_day", "own_minute", "quantity", "unit_price")
    rejects = fact_rejects(lines, keep=keep).join(orders, "order_id")
    day, minute = F.coalesce("own_day", "order_own_day"), F.coalesce("own_minute", "order_own_minute")
    return rejects.select(
        "order_id", "line_id", "reason", day.alias("order_date"), minute.alias("time_id"), "sku", "quantity", "unit_price", "total_price",
        (day.isNotNull() & minute.isNotNull() & F.col("sku").isNotNull()).alias("recovered"),
    )
