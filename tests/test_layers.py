"""Silver and gold operators on small hand-made bronze rows."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from orderhouse.operators import gold as g
from orderhouse.operators import quality as q
from orderhouse.operators import silver as s
from orderhouse.operators.measures import per_order_value, revenue, orders
from tests.rows import bronze, line


def test_dedup_keeps_smallest_whatever_the_order(spark):
    a = line(quantity="2", total_price="20.00")
    b = line(quantity="1", total_price=None)
    c = line(quantity=None)
    for rows in ([a, b, c], [c, b, a], [b, c, a]):
        got = s.clean_lines(bronze(spark, rows).repartition(3)).collect()
        assert len(got) == 1
        assert got[0]["quantity"] == 1 and got[0]["total_price"] is None


def test_text_keys_differ_before_casting(spark):
    rows = [line(line_id="1"), line(line_id="1.0"), line(order_id=None), line(order_id="NaN", line_id="5")]
    got = s.clean_lines(bronze(spark, rows)).collect()
    assert sorted(r["line_id"] for r in got) == [1, 1]


def test_catalog_keeps_lowest_price(spark):
    rows = [
        line(line_id="1", sku="pie_l", unit_price="21.00", order_date="1/2/2025"),
        line(line_id="2", sku="pie_l", unit_price="19.50", order_date="1/3/2025"),
        line(line_id="3", sku="PIE_L", unit_price="22.00"),
        line(line_id="4", sku=None),
    ]
    silver = s.clean_lines(bronze(spark, rows))
    catalog = {r["sku"]: r for r in s.product_catalog(silver).collect()}
    assert set(catalog) == {"pie_l", "PIE_L"}
    assert catalog["pie_l"]["unit_price"] == Decimal("19.50")
    assert catalog["pie_l"]["base_sku"] == "pie"
    assert catalog["PIE_L"]["base_sku"] == "PIE_L"


def test_fact_and_rejects_conserve_lines_and_revenue(spark):
    rows = [
        line(line_id="1", order_time="11:38:05"),
        line(line_id="2", order_time="11:38:36"),
        line(line_id="3", order_date="31/2/2025"),
        line(line_id="4", order_time="noon"),
        line(line_id="5", sku=None),
        line(line_id="6", order_date="2025-02-01", order_time="99:00"),
    ]
    silver = s.clean_lines(bronze(spark, rows))
    fact = g.fact_order_item(silver)
    rejects = g.fact_rejects(silver)
    assert sorted(r["time_id"] for r in fact.collect()) == [1138, 1138]
    reasons = {r["line_id"]: r["reason"] for r in rejects.collect()}
    assert reasons == {3: "bad_date", 4: "bad_time", 5: "no_product", 6: "bad_date"}
    total = silver.agg(F.sum("total_price")).first()[0]
    split = fact.agg(F.sum("total_price")).first()[0] + rejects.agg(F.sum("total_price")).first()[0]
    assert total == split and silver.count() == fact.count() + rejects.count()


def test_key_checks_report_collisions_and_unknown_keys(spark):
    rows = [line(line_id="1", sku="plumless"), line(line_id="2", sku="buckeroo"), line(line_id=None, sku="plumless")]
    silver = s.clean_lines(bronze(spark, rows))
    dim_product = g.dim_product(s.product_catalog(silver))
    fact = g.fact_order_item(silver)
    pk = q.check_primary_key(g.dim_date(silver), g.dim_time(silver), dim_product, fact).collect()
    assert {(r["table_name"], r["key_value"], r["rows"]) for r in pk} == {
        ("dim_product", "1306201125", 2),
        ("fact_order_item", None, 1),
    }
    extra = spark.createDataFrame(
        [(9, 9, datetime.date(2025, 2, 1), 20250201, 1200, 42, 1, Decimal("1.00"), Decimal("1.00")),
         (9, 10, datetime.date(2025, 2, 1), 20250201, 1200, None, 1, Decimal("1.00"), Decimal("1.00"))],
        fact.schema,
    )
    fk = q.check_foreign_key(fact.unionByName(extra), g.dim_date(silver), g.dim_time(silver), dim_product).collect()
    assert [(r["line_id"], r["key_column"], r["key_value"]) for r in fk] == [(9, "product_sk", 42)]


def test_empty_slice_has_null_order_value(spark):
    rows = [line()]
    silver = s.clean_lines(bronze(spark, rows))
    empty = g.fact_order_item(silver).where(F.col("order_date") < F.lit(datetime.date(2000, 1, 1)))
    out = empty.agg(revenue(), orders()).select(per_order_value(F.col("revenue"), F.col("orders")).alias("v")).first()
    assert out["v"] is None


def test_dimensions_from_lines(spark):
    rows = [line(line_id="1", order_date="3/1/2016", order_time="9:05:07"), line(line_id="2", order_date="03-01-2016", order_time="09:05")]
    silver = s.clean_lines(bronze(spark, rows))
    dates = g.dim_date(silver).collect()
    assert len(dates) == 1 and dates[0]["date_id"] == 20160103 and dates[0]["week_of_year"] == 53
    times = g.dim_time(silver).collect()
    assert [(r["time_id"], r["order_time"], r["hour"], r["minute"], r["timeslot"]) for r in times] == [
        (905, "09:05:00", 9, 5, "Breakfast")
    ]
