"""The bronze table keeps its content through rewrites, stops and later refreshes."""

import datetime

import pytest
from pyspark.sql import functions as F

from orderhouse.plans import compaction
from orderhouse.plans.compaction import CompactedBronze, ContentChanged, content_sum
from orderhouse.plans.inputs import consumer_offsets
from orderhouse.plans.pipeline import LakehouseRefresh
from orderhouse.schemas import TOPIC_SCHEMA, WIRE_FIELDS
from orderhouse.sources.lake import Lake
from tests.rows import bronze, line

SEED = [
    line(line_id="1", ingest_time=datetime.datetime(2025, 1, 1, 23, 59)),
    line(line_id="1", ingest_time=datetime.datetime(2025, 1, 1, 23, 59)),
    line(**dict.fromkeys(WIRE_FIELDS), ingest_time=datetime.datetime(2025, 1, 2)),
    line(line_id="2", sku=" é\n", ingest_time=datetime.datetime(2025, 1, 2, 8)),
]


def message(offset):
    # Made-up order line for the test.
    return (None, b'{"line_id": "%d", "order_id": "7"}' % offset, "order-lines", 0, offset, datetime.datetime(2025, 5, 1), 0)


def refreshed(spark, lake, offsets, folder):
    messages = spark.createDataFrame([message(i) for i in range(offsets)], TOPIC_SCHEMA)
    refresh = LakehouseRefresh(lake, messages, consumer_offsets(spark, folder).where("false"), bronze(spark, SEED), None)
    return refresh, refresh.run()


def test_stops_and_later_runs_leave_one_whole_table(spark, tiny_folder, monkeypatch):
    lake = Lake.for_run(spark, "test-compaction")
    refresh, _ = refreshed(spark, lake, 2, tiny_folder)
    table = CompactedBronze(refresh)
    whole = content_sum(table.read())
    assert whole[0] == 6
    for version in range(2):
        with monkeypatch.context() as stopped:
            # Made-up failure: the rewritten table lost a row, so that readers must not follow it.
            stopped.setattr(compaction, "content_sum", lambda rows: content_sum(rows.where("sku is null")) if "ingest_date" in rows.columns else content_sum(rows))
            with pytest.raises(ContentChanged):
                table.compact()
        assert table.pointer()[0] == version - 1 and content_sum(table.read()) == whole
        table.compact()
        assert table.pointer() == (version, 1) and content_sum(table.read()) == whole
    days = {str(r[0]): r[1:] for r in compaction.day_files(table.by_day()).collect()}
    assert days["2025-01-01"][:2] == (2, 1) and days["2025-01-02"][:2] == (2, 2) and len(days) == 3
    refresh, written = refreshed(spark, lake, 2, tiny_folder)
    assert written == {}
    refresh, written = refreshed(spark, lake, 5, tiny_folder)
    assert set(written) == {"silver", "gold"} and CompactedBronze(refresh).read().count() == 9
    assert refresh.current("silver", "silver", "silver_clean").count() == 7


def test_content_sums_tell_tables_apart(spark):
    rows = bronze(spark, SEED)
    same = bronze(spark, SEED[::-1]).repartition(3)
    assert content_sum(rows) == content_sum(same) != content_sum(rows.distinct())
    # The same values with a null in another place.
    first = rows.withColumn("order_id", F.lit(None).cast("string"))
    second = rows.withColumn("order_id", F.col("line_id")).withColumn("line_id", F.lit(None).cast("string"))
    assert content_sum(first) != content_sum(second)
