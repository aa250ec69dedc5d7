"""One refresh of the whole lakehouse: topic → bronze → silver → gold → warehouse.

Each refresh that finds new topic records is a numbered run.  It writes the
records to their own part of the bronze table and then works on the *blocks* of
line ids that they fall into.  Line ids rise with time, so new records touch the
newest blocks and the few old ones that corrections belong to, and the cost of a
run follows its new records and not the history.

Files are only ever added.  A stage writes its tables under the run's number and
then commits the run in one small write that lists the blocks it replaced.
Readers take each block from its latest committed run.  So a stopped stage
leaves nothing that anyone reads and is done again by the next refresh, and a
block whose last reject has been corrected is simply empty in its newest run.
"""

import logging
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderhouse.functions import cast_whole_number
from orderhouse.operators import gold as g
from orderhouse.operators import silver as s
from orderhouse.operators import topic_stats as t
from orderhouse.operators.bronze import decode_records
from orderhouse.plans.inputs import (
    BRONZE_LOADER_GROUP,
    DEFAULT_RUN_TIME,
    ORDER_TOPIC,
    consumer_offsets,
    existing_bronze,
    run_time_column,
    topic_records,
)
from orderhouse.plans.warehouse import embedded_warehouse, load_tables
from orderhouse.schemas import BRONZE_SCHEMA, FACT_COLUMNS, ORDER_ITEM_COLUMNS
from orderhouse.sources.jdbc import Warehouse
from orderhouse.sources.lake import Lake

log = logging.getLogger(__name__)

STAGES = ("silver", "gold", "warehouse")
BLOCK = "line_block"
COMMIT = "stage string, run int, line_block bigint"


def line_block(block_lines: int) -> Column:
    """The block of a raw line id; lines without a numeric id share block -1."""
    return F.coalesce(F.floor(cast_whole_number(F.col("line_id"), "bigint") / block_lines), F.lit(-1)).cast("bigint")


class LakehouseRefresh:
    """A lakehouse in ``lake`` that follows the topic ``records``.

    ``initial_offsets`` and ``seed_bronze`` are the positions and the bronze
    rows that an earlier loader has left.  ``block_lines`` is fixed for the
    lake's life; choose it so that a block's rows make files of good size.
    Without a ``warehouse`` the refresh ends with the gold tables.
    """

    def __init__(
        self,
        lake: Lake,
        records: DataFrame,
        initial_offsets: DataFrame,
        seed_bronze: DataFrame,
        warehouse: Warehouse | None,
        run_time=DEFAULT_RUN_TIME,
        block_lines: int = 1_000_000,
    ):
        self.lake = lake
        self.spark = lake.spark
        self.records = records
        self.initial_offsets = initial_offsets
        self.seed_bronze = seed_bronze
        self.warehouse = warehouse
        self.run_time = run_time
        self.block_lines = block_lines
        self.schemas = self._table_schemas()

    def _table_schemas(self) -> dict:
        """The schema of every table by run, so that one without rows can be read as well."""
        lines = self.spark.createDataFrame([], BRONZE_SCHEMA).select("*", F.lit(0).cast("bigint").alias(BLOCK))
        cleaned = s.type_lines(lines, keep=(BLOCK,))
        catalog = s.product_catalog(cleaned)
        tables = {
            "order_lines": lines.drop(BLOCK),
            "line_winners": lines,
            "silver_clean": cleaned,
            "product_catalog": catalog,
            "dim_date": g.dim_date(cleaned),
            "dim_time": g.dim_time(cleaned),
            "dim_product": g.dim_product(catalog),
            "fact_order_item": g.fact_order_item(cleaned, keep=(BLOCK,)),
            "fact_rejects": g.fact_rejects(cleaned, keep=(BLOCK,)),
        }
        return {name: StructType([*table.schema.fields, StructField("run", IntegerType())]) for name, table in tables.items()}

    def _read(self, layer: str, table: str) -> DataFrame:
        return self.lake.read(layer, table, self.schemas[table])

    # -- commits ---------------------------------------------------------
    def _commits(self, stage: str) -> DataFrame:
        """The committed runs of a stage with the blocks that each has replaced."""
        if not self.lake.is_complete("meta", "commits"):
            return self.spark.createDataFrame([], COMMIT)
        return self.lake.read("meta", "commits").where(F.col("stage") == stage)

    def done(self, stage: str) -> int:
        """Last run that a stage has committed, -1 for none."""
        last = self._commits(stage).agg(F.max("run")).first()[0]
        return -1 if last is None else last

    def _commit(self, stage: str, run: int, blocks: DataFrame) -> None:
        # The row without a block marks the run as done if it has replaced nothing.
        blocks = blocks.select(BLOCK).unionByName(self.spark.range(1).select(F.lit(None).cast("bigint").alias(BLOCK)))
        rows = blocks.distinct().select(F.lit(stage).alias("stage"), F.lit(run).alias("run"), BLOCK)
        self.lake.write(rows.coalesce(1), "meta", "commits", mode="append")
        log.info("%s has absorbed bronze run %d", stage, run)

    def _write(self, df: DataFrame, layer: str, table: str, run: int) -> None:
        """Write a table's blocks under the run's number, in place of what a stopped attempt has left."""
        df.hint("rebalance", BLOCK).write.format(self.lake.fmt).mode("overwrite").partitionBy(BLOCK).save(
            self.lake.path(layer, f"{table}/run={run}")
        )

    def _replaced(self, stage: str, after_run: int) -> DataFrame:
        """The blocks that a stage has replaced since a run."""
        return self._commits(stage).where((F.col("run") > after_run) & F.col(BLOCK).isNotNull()).select(BLOCK).distinct()

    def current(self, stage: str, layer: str, table: str, blocks: DataFrame | None = None) -> DataFrame:
        """A table's rows, each block from its latest committed run.

        With ``blocks``, only these are read: the plan names their folders, so
        the cost follows the blocks asked for and not the table's size.
        """
        latest = self._commits(stage).groupBy(BLOCK).agg(F.max("run").alias("run"))
        rows = self._read(layer, table)
        if blocks is None:
            return rows.join(latest, ["run", BLOCK], "left_semi").drop("run")
        folders = latest.join(blocks, BLOCK, "left_semi").groupBy("run").agg(F.collect_list(BLOCK).alias("blocks")).collect()
        wanted = ((F.col("run") == row["run"]) & F.col(BLOCK).isin(row["blocks"]) for row in folders)
        return rows.where(reduce(or_, wanted, F.lit(False))).drop("run")

    # -- bronze ----------------------------------------------------------
    def ingest(self) -> int:
        """Append new topic records to bronze; returns the latest run, 0 for the rows that were there before."""
        if not self.lake.is_complete("bronze", "order_lines/run=0"):
            self.lake.write(self.seed_bronze, "bronze", "order_lines/run=0")
        latest = self.last_ingested()
        offsets = self.initial_offsets
        if latest:
            offsets = offsets.unionByName(self.lake.read("bronze", "positions").drop("run"))
        positions = t.committed_positions(offsets, BRONZE_LOADER_GROUP, ORDER_TOPIC)
        fresh = t.pending_records(self.records.where(F.col("topic") == ORDER_TOPIC), positions)
        if fresh.isEmpty():
            return latest
        run = latest + 1
        rows = decode_records(fresh, run_time_column(self.run_time), keep=("partition", "offset"))
        written = self.lake.write(rows, "bronze", f"order_lines/run={run}")
        commit = t.next_positions(written, BRONZE_LOADER_GROUP, ORDER_TOPIC, run_time_column(self.run_time))
        self.lake.write(commit.select("*", F.lit(run).alias("run")), "bronze", "positions", mode="append")
        return run

    def last_ingested(self) -> int:
        """The latest run that bronze has in full, 0 for the rows that were there before."""
        if not self.lake.is_complete("bronze", "positions"):
            return 0
        return self.lake.read("bronze", "positions").agg(F.max("run")).first()[0]

    def bronze_runs(self, after_run: int) -> DataFrame:
        """Bronze rows of the complete runs behind ``after_run``."""
        runs = (F.col("run") > after_run) & (F.col("run") <= self.last_ingested())
        return self._read("bronze", "order_lines").where(runs).select(*BRONZE_SCHEMA.fieldNames())

    # -- stages ----------------------------------------------------------
    def _silver(self, run: int) -> None:
        """Clean the touched blocks: the smallest copy of each line among the stored and the new ones."""
        done = self.done("silver")
        copies = self.bronze_runs(done).withColumn(BLOCK, line_block(self.block_lines))
        blocks = self.lake.write(copies.select(BLOCK).distinct(), "meta", f"touched/silver-{run}")
        copies = copies.where(F.col("order_id").isNotNull())
        if done >= 0:
            stored = self.current("silver", "silver", "line_winners", blocks)
            copies = copies.unionByName(stored.select(*copies.columns))
        self._write(s.dedup_lines(copies, ["order_id", "line_id", BLOCK]), "silver", "line_winners", run)
        winners = self._read("silver", "line_winners").where(F.col("run") == run)
        self._write(s.type_lines(winners, keep=(BLOCK,)).where(F.col("order_id").isNotNull()), "silver", "silver_clean", run)
        cleaned = self._read("silver", "silver_clean").where(F.col("run") == run)
        self._write(cleaned.select(*ORDER_ITEM_COLUMNS, BLOCK), "silver", "order_items", run)
        self._write(cleaned.select("line_id", "order_date", "order_time", BLOCK), "silver", "order_timestamps", run)
        self._append_new(s.product_catalog(cleaned), "silver", "product_catalog", "sku", run)
        self._commit("silver", run, blocks)

    def _gold(self, run: int) -> None:
        """Dimensions first, then the fact and the rejects of the blocks that silver has replaced."""
        blocks = self._replaced("silver", self.done("gold"))
        cleaned = self.current("silver", "silver", "silver_clean", blocks)
        self._append_new(g.dim_date(cleaned), "gold", "dim_date", "date_id", run)
        self._append_new(g.dim_time(cleaned), "gold", "dim_time", "time_id", run)
        self._append_new(g.dim_product(self.appended("silver", "product_catalog", run)), "gold", "dim_product", "sku", run)
        self._write(g.fact_order_item(cleaned, keep=(BLOCK,)), "gold", "fact_order_item", run)
        self._write(g.fact_rejects(cleaned, keep=(BLOCK,)), "gold", "fact_rejects", run)
        self._commit("gold", run, blocks)

    def _warehouse(self, run: int) -> None:
        """Only lines in blocks that gold has replaced since the last load can be missing."""
        blocks = self._replaced("gold", self.done("warehouse"))
        frames = {table: self.appended("gold", table, run) for table in ("dim_date", "dim_time", "dim_product")}
        frames["fact_order_item"] = self.current("gold", "gold", "fact_order_item", blocks).drop(BLOCK)
        silver = self.current("silver", "silver", "silver_clean", blocks)
        load_tables(frames, silver, self.lake, self.warehouse)
        self._commit("warehouse", run, blocks)

    def appended(self, layer: str, table: str, upto_run: int) -> DataFrame:
        """Rows that a table of unchanging rows has gained up to a run."""
        return self._read(layer, table).where(F.col("run") <= upto_run).drop("run")

    def _append_new(self, df: DataFrame, layer: str, table: str, key: str, run: int) -> None:
        """Add the rows whose key no earlier run has written."""
        if self.lake.exists(layer, table):
            earlier = self._read(layer, table).where(F.col("run") < run)
            df = df.join(earlier.select(key), key, "left_anti").select(*df.columns)
        self.lake.write(df, layer, f"{table}/run={run}")

    def stages(self) -> dict[str, Callable[[int], None]]:
        """The stages behind bronze in their order, each as what brings it up to a run."""
        stages = {"silver": self._silver, "gold": self._gold}
        return {**stages, "warehouse": self._warehouse} if self.warehouse else stages

    def run(self) -> dict:
        """Carry new records through every layer; returns the stages that had to write."""
        latest = self.ingest()
        written = {}
        for stage, write in self.stages().items():
            if self.done(stage) < latest:
                write(latest)
                written[stage] = latest
        return written

    def fact(self) -> DataFrame:
        return self.current("gold", "gold", "fact_order_item").select(*FACT_COLUMNS)

    def rejects(self) -> DataFrame:
        return self.current("gold", "gold", "fact_rejects").drop(BLOCK)


def lakehouse_refresh(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Refresh a new lakehouse from the folder's bronze table, topic and positions.

    Runs twice: the second run has no new records and must write nothing.
    Returns the final fact table.
    """
    refresh = LakehouseRefresh(
        Lake.for_run(spark, "lakehouse"),
        topic_records(spark, folder),
        consumer_offsets(spark, folder),
        existing_bronze(spark, folder),
        embedded_warehouse(spark),
        run_time,
    )
    refresh.run()
    again = refresh.run()
    if again:
        raise RuntimeError(f"a refresh without new records wrote {sorted(again)}")
    return refresh.fact()
