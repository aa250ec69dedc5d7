"""Stored sales summaries under corrections, moved products and stops."""

import datetime
import json
import pathlib

import pytest
from pyspark.sql import functions as F

from orderhouse.operators.cells import add_cells, sales_cells
from orderhouse.plans.gold import build_gold
from orderhouse.plans.inputs import consumer_offsets, existing_bronze
from orderhouse.plans.pipeline import LakehouseRefresh
from orderhouse.plans.summaries import SummarisedLakehouse
from orderhouse.schemas import TOPIC_SCHEMA
from orderhouse.sources.lake import Lake


def message(offset, line, order, day="1/5/2025", category="Pies", total="10.00", sku="pie_m"):
    # Made-up order line for the test.
    value = {
        "line_id": str(line), "order_id": str(order), "sku": sku, "quantity": "2", "order_date": day,
        "order_time": "12:00:00", "total_price": total, "category": category,
    }
    return (None, json.dumps(value).encode(), "order-lines", 0, offset, datetime.datetime(2025, 5, 1, 12), 0)


def lakehouse(spark, lake, messages, tiny_folder):
    return SummarisedLakehouse(
        lake,
        spark.createDataFrame(messages, TOPIC_SCHEMA),
        consumer_offsets(spark, tiny_folder).where("false"),
        existing_bronze(spark, tiny_folder).where("false"),
        None,
        block_lines=10,
    )


def totals(refresh, *grain):
    rows = add_cells(refresh.cells(), *grain).collect()
    return {tuple(row[: len(grain)]): (int(row["revenue"]), row["orders"], row["lines"]) for row in rows}


@pytest.mark.parametrize("stage", [None, "products", "sales"])
def test_summaries_follow_corrections_and_moved_products(spark, tiny_folder, monkeypatch, stage):
    lake = Lake.for_run(spark, "test-summaries")
    # Orders of three lines, the middle one over the border between two blocks.
    first = [message(i, line=i, order=i // 3, sku="pie_m" if i < 20 else "tart_m") for i in range(30)]
    lakehouse(spark, lake, first, tiny_folder).run()
    assert totals(lakehouse(spark, lake, first, tiny_folder), "category") == {("Pies",): (300, 10, 30)}
    # The line's smaller day and total displace its first copy; the tart's smaller category moves all tarts.
    later = [*first, message(30, 4, 1, day="1/4/2025", total="1.00"), message(31, 29, 9, sku="tart_m", category="Baked")]
    commit = LakehouseRefresh._commit

    def stop(self, name, *rest):
        if name == stage:
            raise RuntimeError("stopped")
        commit(self, name, *rest)

    if stage:
        with monkeypatch.context() as stopped:
            # Made-up failure behind the stage's writes.
            stopped.setattr(LakehouseRefresh, "_commit", stop)
            with pytest.raises(RuntimeError):
                lakehouse(spark, lake, later, tiny_folder).run()
    refresh = lakehouse(spark, lake, later, tiny_folder)
    refresh.run()
    assert refresh.run() == {}
    april, may = datetime.date(2025, 4, 1), datetime.date(2025, 5, 1)
    assert totals(refresh, "order_date", "category") == {
        (april, "Pies"): (1, 1, 1), (may, "Pies"): (190, 7, 19), (may, "Baked"): (100, 4, 10),
    }
    assert totals(refresh) == {(): (291, 10, 30)}


def test_a_refresh_reads_touched_blocks_only(spark, tiny_folder):
    lake = Lake.for_run(spark, "test-touched")
    first = [message(i, line=i, order=i) for i in range(40)]
    lakehouse(spark, lake, first, tiny_folder).run()
    # Deliberately broken files: reading any block but the second of four would fail.
    for table in ("silver/line_winners", "silver/silver_clean", "gold/fact_order_item", "gold/sales_cells"):
        for path in pathlib.Path(f"{lake.root}/{table}").rglob("line_block=*/*.parquet"):
            if path.parent.name != "line_block=1":
                path.write_bytes(b"not to be read")
                path.with_name(f".{path.name}.crc").unlink()
    refresh = lakehouse(spark, lake, [*first, message(40, 15, 15, total="1.00")], tiny_folder)
    assert list(refresh.run()) == ["silver", "gold", "products", "sales"]
    blocks = spark.createDataFrame([(1,)], "line_block bigint")
    assert refresh.current("sales", "gold", "sales_cells", blocks).agg(F.sum("revenue")).first()[0] == 91


def test_a_lakehouse_without_rows(spark, tiny_folder):
    lake = Lake.for_run(spark, "test-empty")
    refresh = lakehouse(spark, lake, [], tiny_folder)
    assert set(refresh.run()) == {"silver", "gold", "products", "sales"} and refresh.run() == {}
    assert add_cells(refresh.cells(), "category").count() == refresh.fact().count() == 0
    later = lakehouse(spark, lake, [message(0, line=1, order=1)], tiny_folder)
    later.run()
    assert totals(later, "category") == {("Pies",): (10, 1, 1)}


def test_orders_of_any_days_come_from_the_cells(spark, small_folder):
    star = build_gold(spark, small_folder).star()
    cells = sales_cells(star)
    for first, last in (("2024-07-01", "2024-07-01"), ("2024-12-20", "2025-02-03"), ("2024-01-01", "2025-12-31")):
        days = F.col("order_date").between(first, last)
        for grain in ([], ["hour"], ["category"]):
            exact = star.where(days).groupBy(*grain).agg(F.count_distinct("order_id").alias("orders"), F.sum("total_price").alias("r"))
            stored = add_cells(cells.where(days), *grain).select(*grain, "orders", F.col("revenue").alias("r"))
            assert sorted(map(str, stored.collect())) == sorted(map(str, exact.collect()))


