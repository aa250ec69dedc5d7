"""Bronze layer: topic records to raw text rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import decode_text, is_nan_text, parse_wire_record, read_record, whole_record
from orderhouse.schemas import WIRE_FIELDS


def decode_records(records: DataFrame, ingest_time: Column, keep=()) -> DataFrame:
    """Topic records to bronze rows: twelve text fields plus ``ingest_time``.

    The value is decoded as UTF-8 and parsed as one JSON object; malformed
    values give twelve NULLs.  Topic, partition, offset and broker time are
    dropped unless named in ``keep``.  Works on streams as well as batches.
    """
    # Exploding the one result keeps later filters behind it, which would otherwise parse each record again.
    once = F.explode(F.array(read_record(decode_text(F.col("value"))))).alias("_parsed")
    record = whole_record(F.col("_parsed"))
    return records.select(once, ingest_time.alias("ingest_time"), *keep).select(
        *[record.getField(name).alias(name) for name in WIRE_FIELDS],
        "ingest_time",
        *keep,
    )


def unusable_reason(text: Column) -> Column:
    """Why a record is not a usable order line, NULL if it is one.

    'unparseable' when the value is not a JSON object, else 'no_order_id'
    when its order_id is missing, null or NaN.
    """
    parsed = parse_wire_record(text)
    parsed_id = parsed.getField("order_id")
    missing = parsed_id.isNull() | is_nan_text(parsed_id) | is_nan_text(F.get_json_object(text, "$.order_id"))
    return F.when(parsed.isNull(), F.lit("unparseable")).when(missing, F.lit("no_order_id"))


def quarantine_records(records: DataFrame) -> DataFrame:
    """Topic records that are not usable order lines, with the reason."""
    text = decode_text(F.col("value"))
    return (
        records.select("partition", "offset", "timestamp", text.alias("value_text"), unusable_reason(text).alias("reason"))
        .where(F.col("reason").isNotNull())
    )
