"""Column names and types of every table the library reads or writes."""

from pyspark.sql import types as T

# The twelve fields of one order-line record, in wire order.
WIRE_FIELDS = (
    "line_id",
    "order_id",
    "sku",
    "quantity",
    "order_date",
    "order_time",
    "unit_price",
    "total_price",
    "size",
    "category",
    "ingredients",
    "product_name",
)

# Every wire field is read as text; typing happens in silver.
WIRE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in WIRE_FIELDS])

BRONZE_SCHEMA = T.StructType(
    list(WIRE_SCHEMA.fields) + [T.StructField("ingest_time", T.TimestampType(), True)]
)

# Records as a streaming reader receives them from the message broker.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

UNIT_PRICE = T.DecimalType(8, 2)
TOTAL_PRICE = T.DecimalType(10, 2)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("order_id", T.LongType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("order_time", T.StringType(), True),
        T.StructField("unit_price", UNIT_PRICE, True),
        T.StructField("total_price", TOTAL_PRICE, True),
        T.StructField("size", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("ingredients", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("ingest_time", T.TimestampType(), True),
    ]
)

ORDER_ITEM_COLUMNS = (
    "line_id",
    "order_id",
    "sku",
    "quantity",
    "order_date",
    "order_time",
    "unit_price",
    "total_price",
)

CATALOG_COLUMNS = (
    "sku",
    "base_sku",
    "size",
    "unit_price",
    "ingredients",
    "product_name",
    "category",
)

FACT_COLUMNS = (
    "order_id",
    "line_id",
    "order_date",
    "date_id",
    "time_id",
    "product_sk",
    "quantity",
    "unit_price",
    "total_price",
)

# Warehouse tables: (column, Spark SQL type, nullable), in load order.
WAREHOUSE_TABLES = {
    "dim_date": [
        ("date_id", "int", False),
        ("order_date", "timestamp", True),
        ("day", "int", True),
        ("month", "int", True),
        ("year", "int", True),
        ("quarter", "int", True),
        ("week_of_year", "int", True),
        ("weekday_num", "int", True),
        ("weekday_name", "string", True),
    ],
    "dim_time": [
        ("time_id", "int", False),
        ("order_time", "string", True),
        ("hour", "int", True),
        ("minute", "int", True),
        ("timeslot", "string", True),
    ],
    "dim_product": [
        ("sku", "string", False),
        ("base_sku", "string", True),
        ("size", "string", True),
        ("unit_price", "decimal(8,2)", True),
        ("ingredients", "string", True),
        ("product_name", "string", True),
        ("category", "string", True),
        ("product_sk", "bigint", False),
    ],
    "fact_order_item": [
        ("order_date", "timestamp", True),
        ("date_id", "int", True),
        ("time_id", "int", True),
        ("product_sk", "bigint", True),
        ("quantity", "int", True),
        ("unit_price", "decimal(8,2)", True),
        ("total_price", "decimal(10,2)", True),
        ("order_id", "bigint", False),
        ("line_id", "bigint", False),
    ],
}

# Natural keys used to append only unseen rows to the warehouse.
WAREHOUSE_KEYS = {
    "dim_date": ("date_id",),
    "dim_time": ("time_id",),
    "dim_product": ("sku",),
    "fact_order_item": ("order_id", "line_id"),
}

# Keys that the warehouse enforces: each dimension's primary key, which is also the fact's column that refers to it.
PRIMARY_KEYS = {"dim_date": "date_id", "dim_time": "time_id", "dim_product": "product_sk"}
