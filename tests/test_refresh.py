"""A full refresh that fails: it stops at the table, names it, and a rerun mends everything."""

from __future__ import annotations

import os
import shutil

import pytest
from builders import item, order, silver
from compare import diff

from feira.operators import accounting
from feira.plans import zones


def test_failed_refresh_stops_and_a_rerun_completes(spark, data_dir, scratch):
    raw, lake = f"{scratch}/raw", f"{scratch}/lake"
    os.mkdir(raw)
    for table in (data_dir / "sf0.001").glob("*.parquet"):
        shutil.copyfile(table, f"{raw}/{table.name}")  # contents alone: the tables may be read-only
    good = (data_dir / "sf0.001" / "products.parquet").read_bytes()
    with open(f"{raw}/products.parquet", "wb") as f:
        f.write(b"deliberately corrupted for this test")
    with pytest.raises(zones.StepFailed, match="bronze: writing products failed"):
        zones.refresh(spark, raw, lake)
    with pytest.raises(Exception):
        spark.read.parquet(f"{lake}/silver/orders")
    with open(f"{raw}/products.parquet", "wb") as f:
        f.write(good)
    again = {tuple(r) for r in zones.refresh(spark, raw, lake).collect()}
    clean = {tuple(r) for r in zones.refresh(spark, str(data_dir / "sf0.001"), f"{scratch}/clean").collect()}
    assert again == clean and len(clean) == 44


def test_revenue_lines_have_a_folder_for_each_segment(spark, data_dir, scratch):
    raw, silver, gold = str(data_dir / "sf0.001"), f"{scratch}/silver", f"{scratch}/gold"
    zones.build_bronze(spark, raw, f"{scratch}/bronze")
    zones.build_silver(spark, f"{scratch}/bronze", silver)
    counts = {r.table_name: r.row_count for r in zones.build_gold_accounting(spark, silver, gold).collect()}
    tables = zones.read_silver(spark, silver)
    expected = accounting.revenue_lines(tables.items, tables.orders)
    for name, segment in zones.REVENUE.items():
        lines = expected.where(expected.segment == segment).drop("segment")
        got = spark.read.parquet(f"{gold}/revenue_lines/segment={segment}")
        assert counts[name] == got.count() > 0
        assert got.columns == lines.columns and not diff(got.collect(), lines.collect(), got.columns)


def test_segments_without_rows_are_tables(spark, scratch):
    tables = silver(spark, orders=[order("o1")], items=[item("o1", 1, 10.0)])
    counts = zones._gold_accounting(spark, tables, scratch)
    assert [counts[n] for n in zones.REVENUE] == [1, 0, 0]
    empty, full = zones.read_gold(spark, scratch, "revenue_excluded"), zones.read_gold(spark, scratch, "revenue_delivered")
    assert (empty.count(), full.count()) == (0, 1) and empty.columns == full.columns
