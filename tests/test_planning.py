"""Forecasts, clusters, latencies and change reports against plain Python."""

import datetime
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from orderhouse.functions import cast_money, cast_whole_number, time_key
from orderhouse.operators import quality
from orderhouse.operators.measures import per_order_value
from orderhouse.plans import forecast, ingest, tables
from orderhouse.plans.gold import build_gold
from orderhouse.plans.inputs import bronze_rows, topic_records
from orderhouse.schemas import WIRE_FIELDS
from tests.rows import bronze, line


def weights(days):
    last = max(days)
    return {day: 0.5 ** ((last - day).days / 28) for day in days}


def test_hourly_forecast_is_the_weighted_mean_of_all_days(spark, tiny_folder):
    orders = defaultdict(set)
    for row in build_gold(spark, tiny_folder).sales().select("order_date", "hour", "order_id").collect():
        orders[row["order_date"], row["hour"]].add(row["order_id"])
    weight = weights({day for day, _ in orders})
    found = forecast.demand_forecast_hourly(spark, tiny_folder).collect()
    assert len(found) == 7 * 24
    for row in found:
        days = [day for day in weight if day.isoweekday() == row["weekday_num"]]
        expected = sum(weight[d] * len(orders[d, row["hour"]]) for d in days) / sum(weight[d] for d in days)
        assert abs(row["orders_forecast"] - expected) < 1e-9 and row["history_days"] == len(days)


def test_product_forecast_is_the_weighted_mean_of_all_days(spark, tiny_folder):
    units = defaultdict(int)
    for row in build_gold(spark, tiny_folder).sales().select("order_date", "sku", "quantity").collect():
        units[row["order_date"], row["sku"]] += row["quantity"] or 0
    weight = weights({day for day, _ in units})
    found = forecast.product_demand_forecast(spark, tiny_folder).collect()
    assert len(found) == 14 * len({sku for _, sku in units})
    for row in found[::7]:
        days = [day for day in weight if day.isoweekday() == row["weekday_num"]]
        expected = sum(weight[d] * units.get((d, row["sku"]), 0) for d in days) / sum(weight[d] for d in days)
        assert abs(row["quantity_forecast"] - expected) < 1e-9


def test_every_sold_product_has_one_cluster(spark, tiny_folder):
    sold = build_gold(spark, tiny_folder).sales().groupBy("sku").agg(F.sum("quantity").alias("units")).where("units > 0")
    found = forecast.product_hour_profile_clusters(spark, tiny_folder)
    assert sorted(found.select("sku", "units").collect()) == sorted(sold.collect())
    assert found.select("cluster").distinct().count() <= 4


def test_latency_percentiles_are_delays_of_the_middle_and_the_end(spark, small_folder):
    delays = defaultdict(list)
    for row in ingest._delays(spark, small_folder).select("event_date", "delay_seconds").collect():
        delays[row["event_date"]].append(row["delay_seconds"])
    for row in ingest.ingest_latency_percentiles(spark, small_folder).collect():
        day = sorted(delays[row["order_date"]])
        assert row["records"] == len(day)
        assert day[0] <= row["p50_seconds"] <= row["p95_seconds"] <= day[-1]
        assert abs(row["p50_seconds"] - statistics.median_low(day)) <= max(b - a for a, b in zip(day, [*day[1:], day[-1]]))


def test_missing_fact_line_unbalances_its_day(spark, tiny_folder):
    gold = build_gold(spark, tiny_folder)
    assert quality.daily_reconciliation(gold.silver, gold.lines, gold.set_aside).where("not balanced").count() == 0
    lost = gold.lines.where("line_id is not null").orderBy("line_id").first()
    short = gold.lines.where((F.col("line_id") != lost["line_id"]) | F.col("line_id").isNull())
    found = quality.daily_reconciliation(gold.silver, short, gold.set_aside).where("not balanced").collect()
    assert [row["order_date"] for row in found] == [lost["order_date"]]


def test_two_products_with_one_key_count_once(spark, scratch):
    from orderhouse.plans.gold import build_from_bronze

    # "plumless" and "buckeroo" share their CRC-32.
    gold = build_from_bronze(spark, bronze(spark, [line(sku="plumless"), line(sku="buckeroo", line_id="2")]))
    assert gold.dim_product.select("product_sk").distinct().count() == 1
    assert gold.sales().count() == gold.star().count() == 2


def test_average_is_rounded_once(spark):
    value = per_order_value(F.lit("1099.99").cast("decimal(20,2)"), F.lit(20_000))
    assert str(spark.range(1).select(value).first()[0]) == "0.05"


def test_price_change_effect(spark):
    day = datetime.date
    rows = [("a", 1, day(2025, 1, 1), 4), ("a", 1, day(2025, 1, 2), None), ("a", 2, day(2025, 2, 1), 3), ("b", 5, day(2025, 1, 1), 1)]
    silver = spark.createDataFrame(rows, "sku string, unit_price int, order_date date, quantity int")
    (found,) = quality.price_changes(silver).collect()
    assert tuple(found) == ("a", 1, 2, day(2025, 2, 1), 2.0, 3.0, 0.5)


def test_profile_counts_every_value(spark, tiny_folder):
    rows = bronze_rows(spark, tiny_folder)
    total = rows.count()
    found = {row["field"]: row for row in tables.bronze_profile(spark, tiny_folder).collect()}
    assert found.keys() == set(WIRE_FIELDS)
    usable = {
        "quantity": cast_whole_number(F.col("quantity"), "int"),
        "total_price": cast_money(F.col("total_price"), 10),
        "order_time": F.when(time_key(F.col("order_time")).isNotNull(), F.col("order_time")),
        "category": F.col("category"),
    }
    for name, column in usable.items():
        values = [row[0] for row in rows.select(column).collect()]
        known = {value for value in values if value is not None}
        row = found[name]
        assert row["rows"] == total and row["nulls"] == rows.where(F.col(name).isNull()).count()
        assert row["nulls"] + row["invalid"] + sum(v is not None for v in values) == total
        assert (row["distinct_values"], row["min_value"], row["max_value"]) == (len(known), str(min(known)), str(max(known)))


def test_every_record_has_one_outcome(spark, small_folder):
    from orderhouse.plans.gold import build_from_bronze
    from orderhouse.plans.inputs import existing_bronze, ingested_records

    records = topic_records(spark, small_folder)
    traced = ingest.record_lineage(spark, small_folder)
    assert traced.count() == records.count() == traced.select("topic", "partition", "offset").distinct().count()
    outcomes = {row["outcome"]: row["count"] for row in traced.groupBy("outcome").count().collect()}
    fact = build_gold(spark, small_folder).fact
    keys = lambda table: table.select("order_id", F.coalesce("line_id", F.lit(-1)).alias("line_id"))
    lines = keys(fact).join(keys(traced.where("outcome = 'in_fact'")), ["order_id", "line_id"], "left_semi")
    assert outcomes["in_fact"] == lines.count()
    # The sources' ids don't overlap, so the other fact lines come from the existing bronze table.
    assert fact.count() - outcomes["in_fact"] == build_from_bronze(spark, existing_bronze(spark, small_folder)).fact.count()
    unusable = ingested_records(spark, small_folder).where("order_id is null").count()
    assert outcomes["unparseable"] + outcomes["no_order_id"] >= unusable > 0 and outcomes["superseded"] > 0
