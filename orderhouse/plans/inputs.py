"""Raw inputs of a run and the bronze rows derived from them."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators.bronze import decode_records
from orderhouse.schemas import BRONZE_SCHEMA
from orderhouse.sources.tables import read_table

# Stands for the micro-batch time when a job has no clock of its own.
DEFAULT_RUN_TIME = datetime(2026, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
ORDER_TOPIC = "order-lines"
BRONZE_LOADER_GROUP = "lake-bronze-loader"


def run_time_column(run_time: datetime | None) -> Column:
    if run_time is None:
        return F.current_timestamp()
    return F.lit(run_time).cast("timestamp")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_messages")


def ingested_records(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME, keep=()) -> DataFrame:
    """Bronze rows of every topic record, stamped with ``run_time``."""
    return decode_records(topic_records(spark, folder), run_time_column(run_time), keep)


def existing_bronze(spark: SparkSession, folder: str) -> DataFrame:
    bronze = read_table(spark, folder, "bronze_lines")
    return bronze.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE_SCHEMA.fields])


def bronze_rows(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """The existing bronze table plus every topic record ingested at ``run_time``."""
    return existing_bronze(spark, folder).unionByName(ingested_records(spark, folder, run_time))


def backfill_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "backfill_rows")


def consumer_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_offsets")
