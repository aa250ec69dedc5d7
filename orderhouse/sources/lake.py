"""Path-addressed lake tables, as batch snapshots and as append streams.

A table lives at ``<root>/<layer>/<table>`` and, when written by a stream,
owns the checkpoint ``<root>/_checkpoints/<layer>/<table>``.  One writer per
table: a streaming sink's log hides files that any other writer adds.
The format is a parameter (``parquet`` here, ``delta`` where the Delta
connector is installed).
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lake tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh
    temporary folder, which is then recorded as its checkpoint directory; a
    cluster session without a shared folder is an error, since executors
    cannot share a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="orderhouse-")
    spark.sparkContext.setCheckpointDir(root)
    return root


class Lake:
    # What a finished write leaves in a table's folder.
    COMMITTED = {"parquet": "_SUCCESS", "delta": "_delta_log"}

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @classmethod
    def for_run(cls, spark: SparkSession, name: str = "run", fmt: str = "parquet") -> "Lake":
        """A new, empty lake under the shared folder, unique to this run."""
        return cls(spark, f"{shared_root(spark)}/orderhouse/{name}-{uuid.uuid4().hex}", fmt)

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def checkpoint(self, layer: str, table: str) -> str:
        return f"{self.root}/_checkpoints/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(layer, table))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def is_complete(self, layer: str, table: str) -> bool:
        """True once a batch write of the table has finished.

        A stopped first write leaves a folder without the marker that Spark
        puts there at the end.
        """
        return self.exists(layer, table) and self.exists(layer, f"{table}/{self.COMMITTED[self.fmt]}")

    def read(self, layer: str, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(layer, table))

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        mode: str = "overwrite",
    ) -> DataFrame:
        """Write a batch table and return it read back from storage."""
        df.write.format(self.fmt).mode(mode).save(self.path(layer, table))
        return self.read(layer, table)

    def write_new(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Write a batch table under a name unique to this call and return it read back.

        For intermediate tables in a lake shared by several jobs: a later
        call never overwrites files that an earlier call's DataFrame reads.
        """
        return self.write(df, layer, f"{table}-{uuid.uuid4().hex}")

    def read_stream(self, layer: str, table: str, schema: StructType) -> DataFrame:
        """Rows appended to a table since this stream's checkpoint last saw it."""
        return self.spark.readStream.format(self.fmt).schema(schema).load(self.path(layer, table))

    def append_stream(self, df: DataFrame, layer: str, table: str):
        """Append a stream to a table: process what is available, then stop.

        The checkpoint makes a rerun pick up only input it has not seen, with
        exactly-once output; a rerun without new input writes nothing.
        """
        writer = (
            df.writeStream.format(self.fmt)
            .outputMode("append")
            .option("checkpointLocation", self.checkpoint(layer, table))
            .trigger(availableNow=True)
        )
        query = writer.start(self.path(layer, table))
        query.awaitTermination()
        return query
