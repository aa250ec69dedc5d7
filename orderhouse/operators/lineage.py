"""What became of each topic record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import decode_text, nulls_last_key, parse_wire_record
from orderhouse.operators.gold import reject_reason
from orderhouse.operators.silver import LINE_KEY, type_lines
from orderhouse.schemas import BRONZE_SCHEMA, WIRE_FIELDS

POSITION = ("timestamp", "topic", "partition", "offset")


def record_lineage(records: DataFrame, existing_bronze: DataFrame, ingest_time: Column) -> DataFrame:
    """One row per topic record with its ids and its ``outcome``.

    'unparseable' and 'no_order_id' never reach the cleaned lines;
    'superseded' lost to another copy of its line; 'bad_date', 'bad_time' and
    'no_product' were rejected; the rest is 'in_fact'.  Of copies that are
    equal in every column, a row of the existing bronze table counts as the
    one kept, else the earliest record.
    """
    line = F.col("line")
    rows = records.select(*POSITION, parse_wire_record(decode_text(F.col("value"))).alias("line")).select(
        *POSITION,
        line.isNull().alias("unparseable"),
        *[line[name].alias(name) for name in WIRE_FIELDS],
        ingest_time.alias("ingest_time"),
    )
    payload = nulls_last_key([name for name in BRONZE_SCHEMA.fieldNames() if name not in LINE_KEY]).alias("payload")
    place = F.struct(F.lit(1).alias("from_topic"), *POSITION)
    types = dict(records.dtypes)
    no_place = F.struct(F.lit(0).alias("from_topic"), *[F.lit(None).cast(types[name]).alias(name) for name in POSITION])
    copies = rows.select(*LINE_KEY, F.struct(payload, place.alias("place")).alias("copy")).unionByName(
        existing_bronze.select(*LINE_KEY, F.struct(payload, no_place.alias("place")).alias("copy"))
    )
    kept = (
        copies.where(F.col("order_id").isNotNull())
        .groupBy(*[F.col(name).alias(f"kept_{name}") for name in LINE_KEY])
        .agg(F.min("copy")["place"].alias("kept"))
    )
    same_line = (F.col("order_id") == F.col("kept_order_id")) & F.col("line_id").eqNullSafe(F.col("kept_line_id"))
    placed = rows.join(kept, same_line, "left").withColumn("is_kept", place == F.col("kept"))
    outcome = (
        F.when(F.col("unparseable"), "unparseable")
        .when(F.col("order_id").isNull(), "no_order_id")
        .when(~F.col("is_kept"), "superseded")
        .otherwise(F.coalesce(reject_reason(), F.lit("in_fact")))
    )
    typed = type_lines(placed, keep=("topic", "partition", "offset", "unparseable", "is_kept"))
    return typed.select("topic", "partition", "offset", "order_id", "line_id", outcome.alias("outcome"))
