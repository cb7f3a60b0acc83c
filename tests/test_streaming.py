"""Streaming jobs: exactly once across restarts, any arrival order, idempotent replays."""

from __future__ import annotations

from pathlib import Path

import pytest
from compare import diff
from feira.operators import accounting as ac
from feira.operators import marketing as mk
from feira.plans.inputs import raw, silver
from feira.streaming import jobs


def arrive(df, folder):
    df.repartition(3).write.mode("append").parquet(folder)


def waves(df, n=3, seed=11):
    return df.randomSplit([1.0] * n, seed=seed)


def test_ingest_keeps_every_row_once_across_restarts(spark, data_dir, scratch):
    orders = raw(spark, str(data_dir / "odd")).orders
    for w in waves(orders):
        arrive(w, f"{scratch}/in")
        out = jobs.ingest_orders(spark, f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/ck", 1)
    # A rerun with nothing new adds nothing.
    out = jobs.ingest_orders(spark, f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/ck", 1)
    assert not diff(out.collect(), orders.collect(), orders.columns)


@pytest.mark.parametrize("merge_every", [50, 2])
def test_upsert_equals_silver_orders_for_any_split(spark, data_dir, scratch, merge_every):
    root = str(data_dir / "odd")
    orders = raw(spark, root).orders
    expected = silver(spark, root).orders.collect()

    def upsert():
        return jobs.upsert_orders(
            spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck", 1, merge_every=merge_every
        )

    for w in reversed(waves(orders)):
        arrive(w, f"{scratch}/in")
        got = upsert()
    assert not diff(got.collect(), expected, got.columns)
    # The same rows arriving again, in many batches of one run, change nothing.
    before = len(list(Path(f"{scratch}/table").glob("*=*")))
    for _ in range(3):
        arrive(orders, f"{scratch}/in")
    again = upsert()
    assert not diff(again.collect(), expected, got.columns)
    assert len(jobs.table_parts(spark, f"{scratch}/table")) <= merge_every
    # Nine more batches; whole versions let the run delete the first of its own.
    added = len(list(Path(f"{scratch}/table").glob("*=*"))) - before
    assert added == 9 if merge_every == 50 else added <= 4


def test_upsert_batch_writes_its_own_orders_and_replays(spark, data_dir, scratch):
    orders = raw(spark, str(data_dir / "odd")).orders
    table = f"{scratch}/table"
    for w in waves(orders, 2):
        arrive(w.coalesce(1), f"{scratch}/in")
        jobs.upsert_orders(spark, f"{scratch}/in", table, f"{scratch}/ck")
    first, second = jobs.table_parts(spark, table)
    arrived = waves(orders, 2)[1].dropna(subset=["order_id", "customer_id"]).select("order_id").distinct().count()
    assert spark.read.parquet(second).count() == arrived
    # A stop before the last batch was committed: it runs again and writes the same folder.
    expected = jobs.read_upserted(spark, table).collect()
    Path(f"{scratch}/ck/commits/1").unlink()
    Path(f"{scratch}/ck/commits/.1.crc").unlink(missing_ok=True)
    got = jobs.upsert_orders(spark, f"{scratch}/in", table, f"{scratch}/ck")
    assert jobs.table_parts(spark, table) == [first, second]
    assert not diff(got.collect(), expected, got.columns)


def test_monthly_revenue_stream_with_items_before_orders(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    r = raw(spark, root)
    s = silver(spark, root)
    expected = ac.monthly_revenue_from_orders(s.items, s.orders).collect()
    item_waves, order_waves = waves(r.items, 2), waves(r.orders, 2)
    arrive(item_waves[0], f"{scratch}/items")
    arrive(item_waves[1], f"{scratch}/items")
    jobs.stream_monthly_revenue(spark, f"{scratch}/orders", f"{scratch}/items", f"{scratch}/out", f"{scratch}/ck", 1)
    for w in order_waves:
        arrive(w, f"{scratch}/orders")
        got = jobs.stream_monthly_revenue(
            spark, f"{scratch}/orders", f"{scratch}/items", f"{scratch}/out", f"{scratch}/ck", 1
        )
    assert not diff(got.collect(), expected, got.columns)


def test_satisfaction_stream(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    r = raw(spark, root)
    s = silver(spark, root)
    expected = mk.satisfaction_overall(s.reviews, s.orders).collect()
    for o, v in zip(waves(r.orders, 2), waves(r.reviews, 2, seed=3)):
        arrive(v, f"{scratch}/reviews")
        arrive(o, f"{scratch}/orders")
        got = jobs.stream_satisfaction(
            spark, f"{scratch}/orders", f"{scratch}/reviews", f"{scratch}/out", f"{scratch}/ck", 1
        )
    assert not diff(got.collect(), expected, got.columns)


def test_jobs_started_before_any_file_arrives(spark, scratch):
    assert jobs.ingest_orders(spark, f"{scratch}/o", f"{scratch}/bronze", f"{scratch}/ck1").count() == 0
    assert jobs.upsert_orders(spark, f"{scratch}/o", f"{scratch}/table", f"{scratch}/ck2").count() == 0
    revenue = jobs.stream_monthly_revenue(spark, f"{scratch}/o", f"{scratch}/i", f"{scratch}/m", f"{scratch}/ck3")
    assert revenue.count() == 0 and revenue.columns[0] == "month"
    sat = jobs.stream_satisfaction(spark, f"{scratch}/o", f"{scratch}/r", f"{scratch}/s", f"{scratch}/ck4").collect()
    assert [(r["avg_score"], r["review_count"]) for r in sat] == [(None, 0)]
