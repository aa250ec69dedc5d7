"""Warehouse constraints and data-quality reports as DataFrames of violations.

Each check returns the offending keys or rows; an empty result means the
rule holds.  They run in Spark before a load, so a bad key stops the load
instead of failing halfway through it.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions import cast_money, cast_whole_number, parse_day_first_date, time_key
from orderhouse.schemas import WAREHOUSE_TABLES, WIRE_FIELDS


def key_violations(df: DataFrame, table_name: str, key) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts."""
    counted = df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"), "key_value", "rows"
    )


def check_primary_key(dim_date: DataFrame, dim_time: DataFrame, dim_product: DataFrame, fact: DataFrame) -> DataFrame:
    """Primary-key violations of the four warehouse tables."""
    fact_key = F.when(
        F.col("order_id").isNotNull() & F.col("line_id").isNotNull(),
        F.concat_ws("/", F.col("order_id").cast("string"), F.col("line_id").cast("string")),
    )
    parts = [
        key_violations(dim_date, "dim_date", F.col("date_id").cast("string")),
        key_violations(dim_time, "dim_time", F.col("time_id").cast("string")),
        key_violations(dim_product, "dim_product", F.col("product_sk").cast("string")),
        key_violations(fact, "fact_order_item", fact_key),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_not_null(silver: DataFrame, dim_product: DataFrame, column: str = "sku") -> DataFrame:
    """Rows lacking the product id in the cleaned lines and in the product dimension."""
    def nulls(df, name):
        return df.agg(F.count_if(F.col(column).isNull()).alias("null_rows")).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.col("null_rows").cast("bigint")
        )

    return nulls(silver, "silver_clean").unionByName(nulls(dim_product, "dim_product"))


def check_foreign_key(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_time: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Fact rows whose non-NULL key has no row in its dimension.

    One scan of the fact: it is left-joined to the distinct keys of each
    dimension with a presence flag, and every key whose flag is missing
    becomes one violation row.  The minute dimension has at most 1,440 keys
    and the date dimension one per calendar day, so both are broadcast; the
    join to the products is left to the planner.
    """
    checks = [
        ("date_id", F.broadcast(dim_date.select("date_id").distinct())),
        ("time_id", F.broadcast(dim_time.select("time_id").distinct())),
        ("product_sk", dim_product.select("product_sk").distinct()),
    ]
    flagged = fact.select("order_id", "line_id", *[column for column, _ in checks])
    for column, keys in checks:
        flagged = flagged.join(keys.select(column, F.lit(True).alias(f"_has_{column}")), column, "left")
    missing = F.array(*[
        F.when(
            F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(),
            F.struct(F.lit(column).alias("key_column"), F.col(column).cast("bigint").alias("key_value")),
        )
        for column, _ in checks
    ])
    found = flagged.select("order_id", "line_id", F.explode(F.filter(missing, lambda m: m.isNotNull())).alias("m"))
    return found.select("order_id", "line_id", "m.key_column", "m.key_value")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of a gold table in warehouse order and types.

    The fact's and the date dimension's day becomes a midnight timestamp.
    """
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype, _ in WAREHOUSE_TABLES[table]])


def warehouse_schema(spark, conformed: dict) -> DataFrame:
    """One row per column of the conformed tables: table, position, name, type and nullability."""
    rows = []
    for table, frame in conformed.items():
        nullable = {name: may_be_null for name, _, may_be_null in WAREHOUSE_TABLES[table]}
        for position, (name, dtype) in enumerate(frame.dtypes, start=1):
            rows.append((table, position, name, dtype, nullable[name]))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )


def line_key_conflicts(bronze: DataFrame) -> DataFrame:
    """Line keys sent with more than one distinct payload (text exact, NULLs equal)."""
    payload = F.struct(*[F.col(c) for c in WIRE_FIELDS if c not in ("order_id", "line_id")])
    return (
        bronze.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "line_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(payload).alias("payloads"))
        .where(F.col("payloads") > 1)
    )


def text_variants(silver: DataFrame, columns=("sku", "category", "size")) -> DataFrame:
    """Texts that differ only by case or surrounding spaces, per column."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])
    )
    long = silver.select(pairs.alias("p")).select("p.*").where(F.col("raw").isNotNull())
    per_raw = long.groupBy("column_name", F.lower(F.trim(F.col("raw"))).alias("normalised"), "raw").agg(
        F.count(F.lit(1)).alias("lines")
    )
    most = F.min(F.struct((-F.col("lines")).alias("l"), F.col("raw").alias("r")))
    return (
        per_raw.groupBy("column_name", "normalised")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("lines").cast("bigint").alias("lines"), most.alias("m"))
        .where(F.col("variants") > 1)
        .select("column_name", "normalised", "variants", "lines", F.col("m.r").alias("most_common"))
    )


def price_history(silver: DataFrame) -> DataFrame:
    """Each product's distinct unit prices with the first and last day seen."""
    return (
        silver.where(F.col("sku").isNotNull() & F.col("unit_price").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("sku", "unit_price")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def price_mismatches(silver: DataFrame) -> DataFrame:
    """Lines whose total differs from unit price times quantity, exactly."""
    expected = (F.col("unit_price") * F.col("quantity")).cast("decimal(19,2)")
    return (
        silver.where(F.col("unit_price").isNotNull() & F.col("quantity").isNotNull() & F.col("total_price").isNotNull())
        .select("order_id", "line_id", "sku", "quantity", "unit_price", "total_price", expected.alias("expected"))
        .where(F.col("total_price") != F.col("expected"))
        .select("*", (F.col("total_price") - F.col("expected")).cast("decimal(20,2)").alias("difference"))
    )


def daily_reconciliation(silver: DataFrame, fact: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per order day: cleaned lines against the fact's lines plus the rejected lines.

    The three tables are summed by day, each on its own, so a line that one of
    them lacks or has twice shows as ``balanced = false``.
    """
    tables = {"cleaned": silver, "fact": fact, "rejected": rejects}
    rows = reduce(
        DataFrame.unionByName,
        (table.select("order_date", "total_price", F.lit(name).alias("origin")) for name, table in tables.items()),
    )

    def lines(name):
        return F.count_if(F.col("origin") == name)

    def money(name):
        return F.coalesce(F.sum(F.when(F.col("origin") == name, F.col("total_price"))), F.lit(0)).cast("decimal(20,2)")

    per_day = rows.groupBy("order_date").agg(
        *[lines(name).alias(f"{name}_lines") for name in tables], *[money(name).alias(f"{name}_revenue") for name in tables]
    )
    balanced = (F.col("cleaned_lines") == F.col("fact_lines") + F.col("rejected_lines")) & (
        F.col("cleaned_revenue") == F.col("fact_revenue") + F.col("rejected_revenue")
    )
    return per_day.select("*", balanced.alias("balanced"))


def csv_quarantine(rows: DataFrame) -> DataFrame:
    """CSV export rows to set aside: header lines and rows without usable ids."""
    header = reduce(lambda a, b: a & b, [F.col(c) == F.lit(c) for c in WIRE_FIELDS])
    reason = (
        F.when(header, F.lit("header"))
        .when(cast_whole_number(F.col("order_id")).isNull(), F.lit("no_order_id"))
        .when(cast_whole_number(F.col("line_id")).isNull(), F.lit("no_line_id"))
    )
    return rows.select(*WIRE_FIELDS, reason.alias("reason"))


def price_changes(silver: DataFrame) -> DataFrame:
    """Each product's daily units under a price and under the price before it.

    A price's days run from its first to its last sale, both included.
    """
    per_price = (
        silver.where(F.col("sku").isNotNull() & F.col("unit_price").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("sku", F.col("unit_price").alias("new_price"))
        .agg(
            F.min("order_date").alias("changed_on"),
            F.date_diff(F.max("order_date"), F.min("order_date")).alias("days"),
            F.sum(F.coalesce("quantity", F.lit(0))).alias("units"),
        )
        .withColumn("new_daily_units", F.col("units") / (F.col("days") + 1))
    )
    in_order = Window.partitionBy("sku").orderBy("changed_on", "new_price")
    change = F.when(F.col("old_daily_units") != 0, F.col("new_daily_units") / F.col("old_daily_units") - 1)
    return (
        per_price.withColumn("old_price", F.lag("new_price").over(in_order))
        .withColumn("old_daily_units", F.lag("new_daily_units").over(in_order))
        .where(F.col("old_price").isNotNull())
        .select("sku", "old_price", "new_price", "changed_on", "old_daily_units", "new_daily_units", change.alias("change"))
    )


def field_profile(bronze: DataFrame) -> DataFrame:
    """Per wire field: missing, unusable and distinct values, and their range.

    A value is usable if the cleaning step's cast accepts it.  Values are
    counted per field and text first, so that a frequent one is summed up
    before it is shuffled.
    """
    number = {
        **{name: cast_whole_number(F.col(name), "bigint") for name in ("line_id", "order_id")},
        "quantity": cast_whole_number(F.col("quantity"), "int"),
        "unit_price": cast_money(F.col("unit_price"), 8),
        "total_price": cast_money(F.col("total_price"), 10),
    }
    text = {
        "order_date": parse_day_first_date(F.col("order_date")).cast("string"),
        "order_time": F.when(time_key(F.col("order_time")).isNotNull(), F.col("order_time")),
    }
    entries = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).isNull().alias("missing"),
            number.get(name, F.lit(None)).cast("decimal(38,2)").alias("number"),
            (number[name].cast("string") if name in number else text.get(name, F.col(name))).alias("value"),
        )
        for name in WIRE_FIELDS
    ]
    counted = (
        bronze.select(F.explode(F.array(*entries)).alias("e"))
        .groupBy("e.field", "e.missing", "e.number", "e.value")
        .agg(F.count("*").alias("n"))
    )
    usable = F.when(F.col("value").isNotNull(), F.struct("number", "value"))
    return counted.groupBy("field").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("missing"), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(~F.col("missing") & F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("invalid"),
        F.count("value").alias("distinct_values"),
        F.min(usable)["value"].alias("min_value"),
        F.max(usable)["value"].alias("max_value"),
    )
