"""Helpers shared by the text operators."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.sources.lake import Lake

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a read and not a recomputation.
    """
    return Lake.for_run(df.sparkSession, "llm").write_new(df, "work", name)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of white-space separated words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(
    df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str | Column], value: str, into: str
) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``bucket`` and then ``order``.  Sums per bucket are
    accumulated first, so a group that holds a third of all rows is sorted
    bucket by bucket in many tasks and not in one.
    """
    keys = [*group, bucket]
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(*(F.col(key).alias(f"key_{i}") for i, key in enumerate(keys)))
        .agg(F.sum(value).alias("bucket_sum"))
        .withColumnsRenamed({f"key_{i}": key for i, key in enumerate(keys)})
        .withColumn("bucket_start", F.coalesce(F.sum("bucket_sum").over(before), F.lit(0)))
        .select(F.col("bucket_start"), *(F.col(key).alias(f"key_{i}") for i, key in enumerate(keys)))
    )
    same = reduce(and_, (df[key].eqNullSafe(offsets[f"key_{i}"]) for i, key in enumerate(keys)))
    total = F.col("bucket_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return df.join(offsets, same).withColumn(into, total).drop("bucket_start", *(f"key_{i}" for i in range(len(keys))))
