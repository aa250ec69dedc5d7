"""Rewrite a bronze table of many small runs into day partitions.

A rewrite is a new, numbered version of the table beside the runs that it is
made of.  Once its content is known to be the same, a *pointer*, written in one
small step, makes readers follow it; until then they see the version before, or
the runs.  So a stop at any point leaves a complete table.

The runs themselves stay where the refresh expects them, which therefore never
takes a rewritten row for a new one.  Those up to the pointer's run can be removed
by a retention job when every stage has absorbed them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions import utc_date
from orderhouse.plans.inputs import DEFAULT_RUN_TIME, consumer_offsets, existing_bronze, topic_records
from orderhouse.plans.pipeline import LakehouseRefresh
from orderhouse.schemas import BRONZE_SCHEMA
from orderhouse.sources.lake import Lake

DAY = "ingest_date"
POINTER = "version int, run int"


class ContentChanged(RuntimeError):
    """A rewritten table does not hold the same rows as often; readers keep the one before."""


def content_sum(rows: DataFrame) -> tuple:
    """Row count and two sums of row hashes: equal for the same rows in any order, repeats counted."""
    columns = [F.col(c) for c in BRONZE_SCHEMA.fieldNames()]
    # A hash skips nulls, so it also gets their places.
    nulls = F.concat(*(F.when(c.isNull(), "1").otherwise("0") for c in columns))
    hashes = F.xxhash64(nulls, *columns), F.xxhash64(F.lit("second"), *reversed(columns), nulls)
    return tuple(rows.agg(F.count(F.lit(1)), *(F.sum(h.cast("decimal(20,0)")) for h in hashes)).first())


class CompactedBronze:
    """The bronze table of a refreshed lakehouse, of which most runs are stored by ingest day."""

    def __init__(self, refresh: LakehouseRefresh):
        self.refresh = refresh
        self.lake = refresh.lake

    def pointer(self) -> tuple[int, int]:
        """The version that readers follow and the last run in it; -1 for none."""
        if not self.lake.is_complete("bronze", "day_pointer"):
            return -1, -1
        last = self.lake.read("bronze", "day_pointer").orderBy(F.desc("version")).first()
        return last["version"], last["run"]

    def by_day(self) -> DataFrame:
        """The rows that are stored by day; a filter on ``ingest_date`` reads only that day's files."""
        return self.lake.read("bronze", f"lines_by_day/version={self.pointer()[0]}")

    def read(self) -> DataFrame:
        """All bronze rows: the stored days and the runs since."""
        version, run = self.pointer()
        rows = self.refresh.bronze_runs(run)
        return rows if version < 0 else self.by_day().select(*rows.columns).unionByName(rows)

    def compact(self) -> None:
        """Write all rows anew by day, check them and let readers follow."""
        version = self.pointer()[0] + 1
        run = self.refresh.last_ingested()
        old, table = self.read(), f"lines_by_day/version={version}"
        # Spark splits a day with many rows over several tasks and files.
        days = old.withColumn(DAY, utc_date(F.col("ingest_time"))).hint("rebalance", DAY)
        days.write.format(self.lake.fmt).mode("overwrite").partitionBy(DAY).save(self.lake.path("bronze", table))
        before, after = content_sum(old), content_sum(self.lake.read("bronze", table))
        if before != after:
            raise ContentChanged(f"version {version} of the bronze table: {after} instead of {before}")
        pointer = self.refresh.spark.createDataFrame([(version, run)], POINTER).coalesce(1)
        self.lake.write(pointer, "bronze", "day_pointer", mode="append")


def day_files(rows: DataFrame) -> DataFrame:
    """Rows, distinct rows and data files of each ingest day."""
    columns = BRONZE_SCHEMA.fieldNames()
    # Repeats are added up first, so that a day's distinct rows need not meet in one task.
    repeats = rows.groupBy(DAY, *columns).agg(F.count(F.lit(1)).alias("rows"))
    counts = repeats.groupBy(DAY).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    files = rows.select(DAY, F.col("_metadata.file_path").alias("file")).distinct().groupBy(DAY).agg(F.count("file").alias("files"))
    return counts.join(files, DAY).select(DAY, "rows", "distinct_rows", "files")


def bronze_compaction(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Store the existing bronze table by ingest day and describe its days."""
    refresh = LakehouseRefresh(
        Lake.for_run(spark, "compaction"),
        topic_records(spark, folder).where("false"),
        consumer_offsets(spark, folder),
        existing_bronze(spark, folder),
        None,
        run_time,
    )
    refresh.ingest()
    bronze = CompactedBronze(refresh)
    bronze.compact()
    return day_files(bronze.by_day())
