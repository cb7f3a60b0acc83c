"""Loads applied one after another give what a full refresh gives from all rows."""

from __future__ import annotations

import pytest
from compare import diff

from feira.operators import accounting as ac
from feira.operators import marketing as mk
from feira.plans import loads, zones
from feira.sources import schemas
from feira.sources.tables import Buckets, read_raw


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return {name: read_raw(spark, str(data_dir / "odd"), name).limit(400).cache() for name in schemas.RAW}


@pytest.fixture(scope="module")
def full(spark, raw, tmp_path_factory):
    """All rows refreshed at once."""
    root = str(tmp_path_factory.mktemp("full"))
    for name, df in raw.items():
        df.write.parquet(f"{root}/raw/{name}.parquet")
    counts = {tuple(r) for r in zones.refresh(spark, f"{root}/raw", f"{root}/lake").collect()}
    return f"{root}/lake", counts


def assert_same(spark, lake: loads.Lake, full_root: str):
    expected = {(f"bronze/{t}", ""): lake.bronze(t) for t in zones.BRONZE}
    expected |= {(f"silver/{t}", ""): lake.silver_table(t) for t in zones.SILVER}
    expected |= {(f"gold/{mart}", t): lake.gold(mart, t) for mart, tables in loads.MARTS.items() for t in tables}
    assert len(expected) == 44
    for (folder, table), got in expected.items():
        path = f"{full_root}/{folder}"
        want = zones.read_gold(spark, path, table) if table else spark.read.parquet(path)
        assert got.columns == want.columns
        assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns), (folder, table)


def split(raw, seed: int, parts: int) -> list[dict]:
    """The rows dealt at random over a few loads."""
    dealt = {name: df.randomSplit([1.0] * parts, seed + k) for k, (name, df) in enumerate(raw.items())}
    return [{name: dfs[k] for name, dfs in dealt.items()} for k in range(parts)]


def test_random_split_with_a_repeated_load(spark, raw, full, scratch):
    parts = split(raw, 3, 3)
    for k, part in enumerate(parts):
        counts = loads.apply_load(spark, scratch, f"load {k}", part)
        again = loads.apply_load(spark, scratch, "load 0", parts[0])
        assert {tuple(r) for r in counts.collect()} == {tuple(r) for r in again.collect()}
    assert {tuple(r) for r in counts.collect()} == full[1]
    assert_same(spark, loads.open_lake(spark, scratch), full[0])


def test_table_by_table_with_a_stop(spark, raw, full, scratch, monkeypatch):
    """Facts come before the tables they refer to, and the second load stops before it is complete."""
    late = ["shop_orders", "category_translation", "products", "customers", "sellers"]
    first = {name: df for name, df in raw.items() if name not in late}
    second = {name: raw[name] for name in late}
    loads.apply_load(spark, scratch, "facts", first)

    def stop(*_):
        raise zones.StepFailed("stopped for this test")

    with monkeypatch.context() as patched:
        patched.setattr(zones, "_gold_marketing", stop)
        with pytest.raises(zones.StepFailed):
            loads.apply_load(spark, scratch, "dimensions", second)
    assert loads.open_lake(spark, scratch).loads == 1
    loads.apply_load(spark, scratch, "dimensions", second)
    assert_same(spark, loads.open_lake(spark, scratch), full[0])


def test_stored_orders_join_without_moving_rows(spark, raw, scratch):
    """Joins and groupings by order, which all marts are made of, find their rows in the same bucket."""
    for k, part in enumerate(split(raw, 5, 2)):
        loads.apply_load(spark, scratch, f"load {k}", part, buckets=4)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    tables = {t.name for t in spark.catalog.listTables()}
    spark.conf.set(threshold, "-1")
    try:
        with Buckets(spark, "order_id", 4) as by_order:
            lake = loads.Lake(spark, scratch, 2, by_order)
            s = lake.silver_with(*loads.JOINED)
            touched = loads.touched_orders([s.orders, s.payments], [lake.joined(name) for name in loads.JOINED])
            for df in (mk.order_lines_base(s), mk.orders_base(s), ac.revenue_lines(lake.silver.items, s.orders), touched):
                plan = df._jdf.queryExecution().executedPlan().toString()
                assert "Join" in plan or "Union" in plan
                assert "Exchange hashpartitioning" not in plan
            assert touched.count() == touched.distinct().count() == s.orders.select("order_id").union(
                s.payments.select("order_id")).union(lake.joined("order_items").where("changed").select("order_id")).union(
                lake.joined("customers").where("changed").select("order_id")).toPandas()["order_id"].nunique(dropna=False)
    finally:
        spark.conf.set(threshold, before)
    assert {t.name for t in spark.catalog.listTables()} == tables
