"""Deterministic 'smallest row' selection for keyed deduplication.

``min`` over a struct compares fields left to right.  Pairing each column
with its NULL flag first makes non-NULL values sort before NULLs, so the
minimum of ``nulls_last_key(cols)`` is the row that is smallest column by
column with NULLs last.  Strings compare by UTF-8 bytes, which is code point
order.  As an aggregate this runs with map-side partial aggregation, so a hot
key is reduced on every partition before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(columns) -> Column:
    fields = []
    for i, name in enumerate(columns):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(f"v{i}"))
    return F.struct(*fields)


def unpack_nulls_last_key(packed: Column, columns) -> list:
    return [packed.getField(f"v{i}").alias(name) for i, name in enumerate(columns)]
