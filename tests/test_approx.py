"""Approximate jobs against exact brute-force answers, and the scorecard against its marts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feira.functions import dates
from feira.operators import marketing as mk
from feira.plans import marketing, quality
from feira.plans.inputs import silver


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def test_buyers_within_five_percent(spark, root):
    s = silver(spark, root)
    exact = (
        s.orders.where(F.col("order_status") == "delivered")
        .join(s.customers, "customer_id")
        .groupBy(dates.month_label(dates.PURCHASED).alias("month"))
        .agg(F.count_distinct("customer_unique_id").alias("n"), F.count(F.lit(1)).alias("orders"))
    )
    got = {r["month"]: (r["buyers"], r["exact_orders"]) for r in quality.approx_monthly_buyers(spark, root).collect()}
    want = {r["month"]: (r["n"], r["orders"]) for r in exact.collect()}
    assert set(got) == set(want)
    for m, (buyers, orders) in got.items():
        assert orders == want[m][1]
        assert abs(buyers - want[m][0]) <= 0.05 * want[m][0]


def test_price_trim_cut_within_rank_error(spark, root):
    items = silver(spark, root).items
    prices = sorted(r["price"] for r in items.select("price").collect())
    n = len(prices)
    r = math.ceil(0.99 * n)
    lo = prices[max(0, math.floor(r - 0.001 * n) - 1)]
    hi = prices[min(n - 1, math.ceil(r + 0.001 * n) - 1)]
    kept = [x["price"] for x in quality.approx_price_trim(spark, root).select("price").collect()]
    assert all(p <= hi for p in kept)
    assert sum(p <= lo for p in kept) == sum(p <= lo for p in prices)


def test_exact_trim_uses_nearest_rank(spark, root):
    prices = sorted(r["price"] for r in silver(spark, root).items.select("price").collect())
    cut = prices[math.ceil(0.99 * len(prices)) - 1]
    kept = quality.price_outlier_trim(spark, root).count()
    assert kept == sum(p <= cut for p in prices)


def test_scorecard_agrees_with_its_marts(spark, data_dir):
    root = str(data_dir / "sf0.01")
    card = {(r["section"], r["indicator"]): (r["value"], r["text"]) for r in marketing.kpi_scorecard(spark, root).collect()}
    top = marketing.top_categories(spark, root).collect()
    assert card[("revenue", "total_revenue")][0] == pytest.approx(sum(r["revenue"] for r in top))
    assert card[("revenue", "top_category")][1] == top[0]["category"]
    sat = marketing.satisfaction_overall(spark, root).collect()[0]
    assert card[("satisfaction", "avg_score")][0] == sat["avg_score"]
    rep = marketing.repeat_rate(spark, root).collect()[0]
    assert card[("customers", "repeat_customers")][0] == rep["repeat_customers"]
    base = mk.order_lines_base(silver(spark, root))
    late = {r["delivery_status"]: r["avg_score"] for r in mk.satisfaction_by_lateness(base).collect()}
    gap = late[mk.ON_TIME_LABEL] - late[mk.LATE_LABEL]
    assert card[("satisfaction", "on_time_minus_late_score")][0] == pytest.approx(gap)
    assert len(card) >= 20
