"""Jobs over the sample tables, checked against laws and brute force."""

import datetime
import itertools
import json
import pathlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderhouse.functions import decode_text, parse_wire_record
from orderhouse.plans import baskets, ingest, pipeline, reports, trends
from orderhouse.plans.gold import build_gold
from orderhouse.plans.inputs import consumer_offsets, existing_bronze, topic_records
from orderhouse.schemas import TOPIC_SCHEMA, WIRE_FIELDS, WIRE_SCHEMA
from orderhouse.sources.lake import Lake

CSV_CELLS_UNCHANGED = {
    "header": True, "quoteAll": True, "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def test_resume_reads_only_uncommitted_records(spark, tiny_folder):
    resumed = ingest.bronze_resume(spark, tiny_folder)
    records = topic_records(spark, tiny_folder)
    commits = {r["partition"]: r["committed_offset"] for r in consumer_offsets(spark, tiny_folder).collect()}
    expected = {
        (r["partition"], r["offset"])
        for r in records.select("partition", "offset").collect()
        if r["partition"] not in commits or r["offset"] >= commits[r["partition"]]
    }
    got = [(r["partition"], r["offset"]) for r in resumed.select("partition", "offset").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_resumed_runs_repeat_nothing(spark, tiny_folder, monkeypatch):
    records, offsets = topic_records(spark, tiny_folder), consumer_offsets(spark, tiny_folder)
    lake = Lake.for_run(spark, "test-resume")
    half = records.where("offset % 50 < 25 or offset < 60")
    first = ingest.resume_bronze(half.where("offset < 60"), offsets, lake).count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        # Made-up failure between writing the rows and storing the positions.
        stopped.setattr(ingest.t, "next_positions", stop)
        with pytest.raises(RuntimeError):
            ingest.resume_bronze(records, offsets, lake)
    second = ingest.resume_bronze(records, offsets, lake).count()
    assert ingest.resume_bronze(records, offsets, lake).count() == 0
    stored = lake.read("bronze", "order_lines")
    assert stored.count() == first + second == stored.select("partition", "offset").distinct().count()


def test_csv_round_trip(spark, scratch):
    # Made-up cells that CSV has to quote.
    cells = ['The ""Big"" One, hot'.replace('""', '"'), " padded ", "two\nlines", "back\\slash\\", "é漢", 'ends with "', None, "x\r\ny"]
    rows = [(str(i), str(i), *[cells[(i + j) % len(cells)] for j in range(10)]) for i in range(len(cells))]
    rows += [WIRE_FIELDS, ("9", None, *["x"] * 10), ("word", "9", *["x"] * 10)]
    original = spark.createDataFrame(rows, WIRE_SCHEMA)
    original.repartition(3).write.options(**CSV_CELLS_UNCHANGED).csv(f"{scratch}/csv")
    read_back = lambda topic: topic.select(parse_wire_record(decode_text(F.col("value"))).alias("r")).select("r.*")
    lake = Lake(spark, f"{scratch}/all")
    published = ingest.publish_csv(spark, f"{scratch}/csv", lake)
    assert published.where(F.col("key").isNotNull()).count() == 0
    assert sorted(map(str, read_back(published).collect())) == sorted(map(str, original.collect()))
    lake = Lake(spark, f"{scratch}/checked")
    checked = read_back(ingest.publish_checked_csv(spark, f"{scratch}/csv", lake))
    assert sorted(map(str, checked.collect())) == sorted(map(str, original.limit(len(cells)).collect()))
    assert sorted(r["reason"] for r in lake.read("bronze", "csv_quarantine").collect()) == ["header", "no_line_id", "no_order_id"]


def test_approximate_distinct_orders_within_bound(spark, small_folder):
    approx = {(r["year"], r["month"]): r["orders_estimate"] for r in trends.distinct_orders_approx(spark, small_folder).collect()}
    exact = {(r["year"], r["month"]): r["orders"] for r in reports.revenue_by_month(spark, small_folder).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.06 * v


def test_order_value_percentiles_are_close_in_rank(spark, small_folder):
    got = trends.order_value_percentiles(spark, small_folder).collect()
    star = build_gold(spark, small_folder).star()
    per_order = (
        star.where(F.col("order_id").isNotNull()).groupBy("order_id")
        .agg(F.sum("total_price").alias("v"), F.min("order_date").alias("d"))
        .where(F.col("v").isNotNull())
        .select(F.year("d").alias("y"), F.month("d").alias("m"), "v")
        .collect()
    )
    values = {}
    for r in per_order:
        values.setdefault((r["y"], r["m"]), []).append(r["v"])
    for row in got:
        month = sorted(values[(row["year"], row["month"])])
        n = len(month)
        assert row["orders"] == n
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")]:
            v = row[col]
            assert v in month
            lo = month.index(v) + 1
            hi = n - month[::-1].index(v)
            target = max(1, min(n, int(-(-p * n // 1))))
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack, (row["year"], row["month"], col)


def _baskets(spark, folder):
    star = build_gold(spark, folder).star()
    rows = star.where(F.col("order_id").isNotNull()).select("order_id", "base_sku").distinct().collect()
    out = {}
    for r in rows:
        out.setdefault(r["order_id"], set()).add(r["base_sku"])
    return list(out.values())


def test_basket_pairs_match_brute_force(spark, small_folder):
    got = {(r["product_a"], r["product_b"]): (r["orders"], r["support"]) for r in baskets.basket_pairs(spark, small_folder).collect()}
    sets = _baskets(spark, small_folder)
    counts = Counter(p for items in sets for p in itertools.combinations(sorted(items), 2))
    expected = {p: n for p, n in counts.items() if n >= 20}
    assert {p: v[0] for p, v in got.items()} == expected
    for p, (n, support) in got.items():
        assert abs(support - n / len(sets)) < 1e-12


def test_frequent_itemsets_and_rules_match_brute_force(spark, small_folder):
    sets = _baskets(spark, small_folder)
    total = len(sets)
    need = 0.01 * total
    expected = {}
    level = [frozenset([i]) for i in {i for s in sets for i in s}]
    while level:
        counted = {c: sum(1 for s in sets if c <= s) for c in level}
        frequent = {c: n for c, n in counted.items() if n >= need}
        expected.update(frequent)
        keys = list(frequent)
        level = list({a | b for a in keys for b in keys if len(a | b) == len(a) + 1})
    got = {tuple(r["items"]): r["orders"] for r in baskets.frequent_itemsets(spark, small_folder).collect()}
    assert got == {tuple(sorted(k)): v for k, v in expected.items()}
    rules = baskets.association_rules(spark, small_folder).collect()
    for r in rules:
        both = frozenset(r["antecedent"]) | {r["consequent"]}
        confidence = expected[both] / expected[frozenset(r["antecedent"])]
        assert abs(r["confidence"] - confidence) < 1e-9 and confidence >= 0.2
        assert abs(r["lift"] - confidence / (expected[frozenset([r["consequent"]])] / total)) < 1e-9
    expected_rules = {
        (tuple(sorted(k - {c})), c)
        for k in expected if len(k) >= 2 for c in k
        if expected[k] / expected[k - {c}] >= 0.2
    }
    assert {(tuple(r["antecedent"]), r["consequent"]) for r in rules} == expected_rules


def test_heavy_hitters_and_late_arrivals(spark, small_folder):
    hitters = {r["sku"]: r["records_estimate"] for r in ingest.heavy_hitter_skus(spark, small_folder).collect()}
    bronze = ingest.bronze_ingest(spark, small_folder)
    counts = {r["sku"]: r["count"] for r in bronze.where(F.col("sku").isNotNull()).groupBy("sku").count().collect()}
    total = sum(counts.values())
    assert hitters == {k: v for k, v in counts.items() if v >= 0.02 * total}
    late = ingest.late_arrivals(spark, small_folder)
    assert late.where(F.col("delay_hours") <= 24).count() == 0
    assert late.select("partition", "offset").distinct().count() == late.count()


def test_quarantine_reasons(spark, tiny_folder):
    rows = ingest.bronze_quarantine(spark, tiny_folder).collect()
    for r in rows:
        text = r["value_text"]
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            assert r["reason"] == "no_order_id"
            value = obj.get("order_id")
            assert value is None or value != value or value == "NaN"
        else:
            assert r["reason"] == "unparseable"


def order_message(line, order_time, offset):
    # Made-up order line for the test.
    value = {"line_id": str(line), "order_id": "1", "sku": "pie_m", "quantity": "1", "order_date": "1/5/2025", "order_time": order_time}
    sent = datetime.datetime(2025, 5, 1, 12, 0, 0)
    return (None, json.dumps(value).encode(), "order-lines", 0, offset, sent, 0)


def refresh_of(spark, lake, store, messages, tiny_folder):
    return pipeline.LakehouseRefresh(
        lake,
        spark.createDataFrame(messages, TOPIC_SCHEMA),
        consumer_offsets(spark, tiny_folder).where("false"),
        existing_bronze(spark, tiny_folder).where("false"),
        store,
        block_lines=10,
    )


def test_earlier_results_survive_later_jobs_in_one_session(spark, tiny_folder):
    pairs = baskets.basket_pairs(spark, tiny_folder, min_orders=2)
    usage = reports.ingredient_usage(spark, tiny_folder)
    before = (sorted(map(tuple, pairs.collect())), usage.count())
    baskets.frequent_itemsets(spark, tiny_folder).collect()
    baskets.basket_pairs(spark, tiny_folder, min_orders=3).collect()
    reports.ingredient_usage(spark, tiny_folder).collect()
    assert (sorted(map(tuple, pairs.collect())), usage.count()) == before
