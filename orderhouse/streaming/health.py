"""Hourly health of the order topic, kept current as records are read.

Every batch adds its share to the hours, so they don't depend on how the records
were dealt into batches.  Of equal values the earliest record counts as the
original.  If an earlier one is read later, the batch moves the original to its
hour with a share of minus one and one.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import decode_text
from orderhouse.operators.bronze import decode_records, unusable_reason
from orderhouse.operators.topic_stats import event_time
from orderhouse.sources.lake import Lake
from orderhouse.sources.topic import KafkaTopic, MessageFolder

log = logging.getLogger(__name__)

COUNTS = ("records", "unusable", "originals", "late")
HOUR_MICROS = 3_600_000_000


def hour_start(time):
    """The start of a timestamp's clock hour in UTC, whatever the session's time zone."""
    return F.timestamp_micros((F.floor(F.unix_micros(time) / HOUR_MICROS) * HOUR_MICROS).cast("bigint"))


class IngestHealth:
    """Unusable, repeated and late records per hour of broker time.

    Hours of which more than ``unusable_limit`` is unusable are logged as a
    warning; a record is late if it arrives over ``late_hours`` after its order.
    """

    def __init__(self, lake: Lake, topic: MessageFolder | KafkaTopic, unusable_limit: float = 0.05, late_hours: float = 24.0):
        self.lake = lake
        self.topic = topic
        self.unusable_limit = unusable_limit
        self.late_hours = late_hours

    def run(self) -> None:
        """Read what is new and add it to the stored hours."""
        writer = self.topic.read_stream().writeStream.foreachBatch(self._add_batch).trigger(availableNow=True)
        writer.option("checkpointLocation", self.lake.checkpoint("bronze", "ingest_health")).start().awaitTermination()

    def _add_batch(self, records: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        if self.lake.is_complete("bronze", f"ingest_health/{part}"):
            return  # Written in full before a stop.
        place = ("timestamp", "topic", "partition", "offset")
        lines = decode_records(records, F.lit(None).cast("timestamp"), keep=(*place, "value"))
        delay = F.unix_micros("timestamp") - F.unix_micros(event_time(F.col("order_date"), F.col("order_time")))
        read = lines.select(
            F.struct(*place).alias("place"),
            unusable_reason(decode_text(F.col("value"))).isNotNull().alias("is_unusable"),
            F.sha2("value", 256).alias("content"),
            F.when(delay > self.late_hours * HOUR_MICROS, delay / HOUR_MICROS).alias("delay_hours"),
        )
        read = self.lake.write(read, "bronze", f"health_records/{part}")
        found = read.where(~F.col("is_unusable")).groupBy("content").agg(F.min("place").alias("original"))
        moved = found.withColumn("before", F.lit(None).cast(found.schema["original"].dataType))
        if batch_id:
            known = self.lake.read("bronze", "health_originals").where(F.col("batch") < batch_id)
            known = known.groupBy("content").agg(F.min("original").alias("before"))
            moved = found.join(known, "content", "left").where(F.col("before").isNull() | (F.col("original") < F.col("before")))
        moved = self.lake.write(moved.select("content", "original", "before"), "bronze", f"health_originals/{part}")
        hour = hour_start(F.col("place.timestamp")).alias("hour_start")
        one = lambda condition: F.when(condition, 1).otherwise(0).cast("bigint")
        none = F.lit(0).cast("bigint")
        shares = read.select(
            hour, F.lit(1).cast("bigint").alias("records"), one(F.col("is_unusable")).alias("unusable"), none.alias("originals"),
            one(F.col("delay_hours").isNotNull()).alias("late"), "delay_hours",
        )
        for column, share in (("original", 1), ("before", -1)):
            changed = moved.where(F.col(column).isNotNull()).select(
                hour_start(F.col(f"{column}.timestamp")).alias("hour_start"), F.lit(share).cast("bigint").alias("originals")
            )
            shares = shares.unionByName(changed, allowMissingColumns=True)
        self.lake.write(self._sum(shares), "bronze", f"ingest_health/{part}")
        unusable = self.hours().where(F.col("unusable") > self.unusable_limit * F.col("records"))
        for row in unusable.join(shares.select("hour_start").distinct(), "hour_start", "left_semi").orderBy("hour_start").toLocalIterator():
            log.warning("%s: %d of %d records are unusable", row["hour_start"], row["unusable"], row["records"])

    @staticmethod
    def _sum(shares: DataFrame) -> DataFrame:
        sums = (F.coalesce(F.sum(count), F.lit(0)).alias(count) for count in COUNTS)
        return shares.groupBy("hour_start").agg(*sums, F.max("delay_hours").alias("delay_hours"))

    def hours(self) -> DataFrame:
        """One row per hour that has records, from all batches so far."""
        repeats = F.col("records") - F.col("unusable") - F.col("originals")
        return self._sum(self.lake.read("bronze", "ingest_health")).select(
            "hour_start", "records", "unusable", repeats.alias("repeats"), "late", F.col("delay_hours").alias("max_delay_hours")
        )
