"""The historical CSV export of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.schemas import WIRE_SCHEMA


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files with every one of the twelve fields as text.

    No type inference: a cell is kept byte for byte (spaces included) and an
    empty cell is NULL, so typing and validation stay in the silver layer.
    Quotes inside a cell are doubled, and a cell may hold line breaks, so one
    file is read by one task: export many files rather than a large one.
    """
    rows = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .schema(WIRE_SCHEMA)
        .csv(path)
    )
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in WIRE_SCHEMA.fields])
