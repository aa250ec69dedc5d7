"""The clustered fact holds the same rows and lets readers skip most of them."""

import pathlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderhouse.operators.gold import with_products
from orderhouse.plans.clustering import slices, write_clustered
from orderhouse.plans.gold import build_gold
from orderhouse.sources.lake import Lake


def test_slices_open_few_row_groups(spark, small_folder):
    gold = build_gold(spark, small_folder)
    lines = with_products(gold.lines, gold.dim_product, ("category",))
    lines = lines.withColumn("category", F.when(F.col("line_id") % 50 > 0, F.col("category")))
    lake = Lake.for_run(spark, "test-clustered")
    table = write_clustered(lines, lake, block_rows=100)
    assert table.exceptAll(lines).count() == lines.exceptAll(table).count() == 0
    groups = []
    for file in pathlib.Path(lake.path("gold", "fact_by_slicer")).glob("*.parquet"):
        footer = pq.ParquetFile(file).metadata
        groups += [footer.row_group(i).num_rows for i in range(footer.num_row_groups)]
    found = slices(table, 100).collect()
    assert max(groups) <= 100 and {row["all_blocks"] for row in found} == {len(groups)} and len(groups) > 50
    for slicer in ("month", "category"):
        assert sum(row["lines"] for row in found if row["slicer"] == slicer) == lines.count()
    assert any(row["slice"] is None for row in found)
    for row in found:
        if row["lines"] <= lines.count() / 4:
            assert row["blocks"] <= len(groups) / 2, row
