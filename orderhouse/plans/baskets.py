"""Basket reports: product pairs, frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession

from orderhouse.operators import baskets as b
from orderhouse.plans.gold import build_gold


def _order_products(spark: SparkSession, folder: str):
    gold = build_gold(spark, folder)
    pairs = gold.lake.write_new(b.order_products(gold.star()), "gold", "order_products")
    total_orders = pairs.select("order_id").distinct().groupBy().count().scalar()
    return gold.lake, pairs, total_orders


def basket_pairs(spark: SparkSession, folder: str, min_orders: int = 20) -> DataFrame:
    """Pairs of different base products ordered together in at least ``min_orders`` orders."""
    _, pairs, total = _order_products(spark, folder)
    return b.frequent_pairs(pairs, min_orders, total)


def _model(spark: SparkSession, folder: str, min_support: float, min_confidence: float):
    lake, pairs, total = _order_products(spark, folder)
    basket_rows = lake.write_new(b.baskets(pairs), "gold", "baskets")
    return b.fp_growth(basket_rows, min_support, min_confidence), total, lake


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """All sets of base products in at least ``min_support`` of orders, any size."""
    model, total, lake = _model(spark, folder, min_support, 0.2)
    return lake.write_new(b.itemsets(model, total), "gold", "frequent_itemsets")


def association_rules(
    spark: SparkSession, folder: str, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    """Rules 'orders with these products also contain that product' above ``min_confidence``."""
    model, _, lake = _model(spark, folder, min_support, min_confidence)
    return lake.write_new(b.rules(model), "gold", "association_rules")

