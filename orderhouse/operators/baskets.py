"""Market-basket analysis of orders: pairs, frequent itemsets and rules.

A basket is the set of distinct base products of one order.  Baskets are
built by a keyed aggregation over distinct (order, product) rows, so an
order contributes at most one row per product however many lines it has.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_products(star: DataFrame, item_col: str = "base_sku") -> DataFrame:
    """Distinct (order_id, item) pairs of orders with an id."""
    return star.where(F.col("order_id").isNotNull() & F.col(item_col).isNotNull()).select(
        "order_id", F.col(item_col).alias("item")
    ).distinct()


def baskets(pairs: DataFrame) -> DataFrame:
    """One row per order with its sorted item array."""
    return pairs.groupBy("order_id").agg(F.array_sort(F.collect_set("item")).alias("items"))


def frequent_pairs(pairs: DataFrame, min_orders: int, total_orders) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    Items below ``min_orders`` on their own cannot be in such a pair, so they
    are dropped before the self-join (a-priori pruning).  The self-join runs
    on distinct (order, item) rows, so an order yields at most n(n-1)/2 pairs
    for its n frequent distinct products, whatever its line count.
    """
    frequent_items = (
        pairs.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders).select("item")
    )
    kept = pairs.join(frequent_items, "item", "left_semi")
    a = kept.select("order_id", F.col("item").alias("product_a"))
    b = kept.select("order_id", F.col("item").alias("product_b"))
    together = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counted = together.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counted.where(F.col("orders") >= min_orders).select(
        "product_a", "product_b", "orders", (F.col("orders").cast("double") / total_orders.cast("double")).alias("support")
    )


def fp_growth(basket_rows: DataFrame, min_support: float, min_confidence: float, partitions: int | None = None):
    """Fit Spark's parallel FP-growth on the baskets; exact, no sampling."""
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    return fp.fit(basket_rows)


def itemsets(model, total_orders) -> DataFrame:
    """Frequent itemsets with sorted items, size, order count and support."""
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").alias("orders"),
        (F.col("freq").cast("double") / total_orders.cast("double")).alias("support"),
    )


def rules(model) -> DataFrame:
    """Association rules with one consequent: confidence, lift and the rule's support."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
        F.col("support").cast("double").alias("support"),
    )
