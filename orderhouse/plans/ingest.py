"""Topic-side jobs: ingest, resume, quarantine, publish and topic monitoring."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators import lineage
from orderhouse.operators import topic_stats as t
from orderhouse.operators.arrivals import offset_gaps
from orderhouse.operators.bronze import decode_records, quarantine_records
from orderhouse.operators.quality import csv_quarantine
from orderhouse.plans.inputs import (
    BRONZE_LOADER_GROUP,
    DEFAULT_RUN_TIME,
    ORDER_TOPIC,
    consumer_offsets,
    existing_bronze,
    ingested_records,
    run_time_column,
    topic_records,
)
from orderhouse.sources.csv import read_order_csv
from orderhouse.sources.lake import Lake
from orderhouse.sources.topic import MessageFolder, publish_messages, to_messages

log = logging.getLogger(__name__)


def ingest_topic_stream(stream: DataFrame, lake: Lake, run_time=DEFAULT_RUN_TIME, table: str = "order_lines"):
    """Stream topic records into the bronze table and stop when caught up.

    The table's checkpoint records the files (or offsets) already read, so a
    rerun appends only new records and a rerun without any appends nothing.
    """
    return lake.append_stream(decode_records(stream, run_time_column(run_time)), "bronze", table)


def bronze_ingest(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME, lake: Lake | None = None) -> DataFrame:
    """Every topic record of the folder, as bronze text rows stamped ``run_time``."""
    lake = lake or Lake.for_run(spark, "bronze")
    ingest_topic_stream(MessageFolder.for_table(spark, folder, "order_messages").read_stream(), lake, run_time)
    return lake.read("bronze", "order_lines")


def new_records(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records at or past their partition's committed position (all of a never-committed partition)."""
    positions = t.committed_positions(offsets, BRONZE_LOADER_GROUP, ORDER_TOPIC)
    return t.pending_records(records.where(F.col("topic") == ORDER_TOPIC), positions)


def resume_bronze(records: DataFrame, offsets: DataFrame, lake: Lake, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Append the records past the stored positions to the bronze table.

    ``offsets`` are the positions from before the lake's first run; later
    runs go on from those that the lake has stored.  A run's rows go to their
    own partition of the table, named by the run's number, and the positions
    are stored behind them.  A run that stopped in between is done again
    under the same number and replaces what it had written, so no record
    comes twice.  Returns the rows of this run, none if nothing is new.
    """
    stored = lake.read("bronze", "positions") if lake.is_complete("bronze", "positions") else None
    if stored is not None:
        offsets = offsets.unionByName(stored.drop("run"))
    run = 1 if stored is None else stored.agg(F.max("run")).first()[0] + 1
    rows = decode_records(new_records(records, offsets), run_time_column(run_time), keep=("partition", "offset"))
    if rows.isEmpty():
        return rows
    written = lake.write(rows, "bronze", f"order_lines/run={run}")
    positions = t.next_positions(written, BRONZE_LOADER_GROUP, ORDER_TOPIC, run_time_column(run_time))
    lake.write(positions.select("*", F.lit(run).alias("run")), "bronze", "positions", mode="append")
    return written


def bronze_resume(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Bronze rows of the topic records not yet committed by the bronze loader."""
    lake = Lake.for_run(spark, "resume")
    return resume_bronze(topic_records(spark, folder), consumer_offsets(spark, folder), lake, run_time)


def bronze_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records that are not usable order lines, written to their own table."""
    lake = Lake.for_run(spark, "quarantine")
    kept = lake.write(quarantine_records(topic_records(spark, folder)), "bronze", "quarantine")
    for row in kept.groupBy("reason").count().collect():
        log.info("quarantined %d records: %s", row["count"], row["reason"])
    return kept


def publish_csv(spark: SparkSession, path: str, lake: Lake, topic: str = ORDER_TOPIC) -> DataFrame:
    """Publish every row of the CSV export under ``path``, as it is, as one unkeyed JSON message.

    Offline the topic is a message folder in ``lake``; its records are returned.
    """
    target = MessageFolder(spark, lake.path("topic", topic))
    publish_messages(to_messages(read_order_csv(spark, path)), topic, folder=target)
    return target.read()


def publish_checked_csv(spark: SparkSession, path: str, lake: Lake, topic: str = ORDER_TOPIC) -> DataFrame:
    """Publish the usable rows of the CSV export under ``path``; returns the topic's records.

    Header lines and rows without usable ids go to the table
    ``csv_quarantine`` with their reason.
    """
    checked = csv_quarantine(read_order_csv(spark, path))
    lake.write(checked.where(F.col("reason").isNotNull()), "bronze", "csv_quarantine")
    target = MessageFolder(spark, lake.path("topic", topic))
    publish_messages(to_messages(checked.where(F.col("reason").isNull())), topic, folder=target)
    return target.read()


def topic_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Records, offset range, broker time range and empty values per partition."""
    return t.partition_stats(topic_records(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Records not yet processed by the bronze loader, per partition."""
    positions = t.committed_positions(consumer_offsets(spark, folder), BRONZE_LOADER_GROUP, ORDER_TOPIC)
    return t.consumer_lag(topic_records(spark, folder).where(F.col("topic") == ORDER_TOPIC), positions)


def topic_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of topic records that vanished, and how many of them the bronze loader had not read yet."""
    offsets = consumer_offsets(spark, folder).where(F.col("group_id") == BRONZE_LOADER_GROUP)
    positions = offsets.groupBy("topic", "partition").agg(F.max("committed_offset").alias("committed_offset"))
    return offset_gaps(topic_records(spark, folder), positions)


def _delays(spark: SparkSession, folder: str) -> DataFrame:
    rows = ingested_records(spark, folder, keep=("partition", "offset", "timestamp"))
    return t.delivery_delays(rows)


def late_arrivals(spark: SparkSession, folder: str, max_hours: float = 24.0) -> DataFrame:
    """Records that reached the topic more than ``max_hours`` after the order."""
    delays = _delays(spark, folder).where(F.col("delay_seconds") > max_hours * 3600)
    return delays.select(
        "partition",
        "offset",
        "order_id",
        "line_id",
        "event_time",
        F.col("timestamp").alias("broker_time"),
        (F.col("delay_seconds") / 3600).alias("delay_hours"),
    )


def ingest_latency_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of order-to-topic delay per order day."""
    delays = _delays(spark, folder).select(F.col("event_date").alias("order_date"), "delay_seconds")
    per_day = delays.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("records"), F.percentile_approx("delay_seconds", [0.5, 0.95], accuracy).alias("p")
    )
    return per_day.select("order_date", "records", F.col("p")[0].alias("p50_seconds"), F.col("p")[1].alias("p95_seconds"))


def heavy_hitter_skus(spark: SparkSession, folder: str, share: float = 0.02) -> DataFrame:
    """Product ids on at least ``share`` of the topic records, with their record counts."""
    return t.heavy_hitters(ingested_records(spark, folder).select("sku"), "sku", share)


def line_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines re-sent with another quantity or total, and the change in revenue."""
    return t.line_corrections(topic_records(spark, folder))


def message_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and value type that producers send, to catch departures from the wire schema."""
    return t.message_schema(topic_records(spark, folder))


def record_lineage(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Where every topic record ended: in the fact, rejected, superseded or unusable."""
    traced = lineage.record_lineage(topic_records(spark, folder), existing_bronze(spark, folder), run_time_column(run_time))
    return Lake.for_run(spark, "lineage").write(traced, "gold", "record_lineage")
