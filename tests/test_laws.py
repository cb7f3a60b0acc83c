"""Laws the marts obey on the test tables: sums add up, results ignore partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff
from feira.operators import accounting as ac
from feira.operators import cleaning as cl
from feira.operators import marketing as mk
from feira.plans import accounting, marketing
from feira.plans.inputs import raw, silver


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


def test_segments_add_up_to_all_segmented_lines(spark, root):
    s = silver(spark, root)
    lines = ac.revenue_lines(s.items, s.orders)
    per_segment = ac.segment_revenue(s.items, s.orders).agg(F.sum("product_revenue")).collect()[0][0]
    total = lines.agg(F.sum("price")).collect()[0][0]
    assert per_segment == pytest.approx(total, rel=1e-12)


def test_regions_add_up_to_states(spark, root):
    states = accounting.payments_by_customer_state(spark, root)
    regions = ac.payments_by_customer_region(states)
    assert regions.agg(F.sum("order_count")).collect()[0][0] == states.agg(F.sum("order_count")).collect()[0][0]


def test_state_shares_stay_under_one_hundred(spark, root):
    shares = accounting.payments_by_customer_state(spark, root).agg(F.sum("value_share_pct")).collect()[0][0]
    assert 0 < shares <= 100.05


def test_cleaning_is_idempotent(spark, root):
    s = silver(spark, root)
    again = cl.silver_orders(s.orders.drop("days_past_estimate", "is_late", "transit_days"))
    assert not diff(again.collect(), s.orders.collect(), s.orders.columns)
    products = cl.silver_products(s.products)
    assert not diff(products.collect(), s.products.collect(), s.products.columns)


def test_results_ignore_partitioning(spark, root):
    r = raw(spark, root)

    class Shuffled:
        def __getattr__(self, name):
            return getattr(r, name).repartition(7)

    a = mk.top_categories(mk.order_lines_base(cl.Silver.from_raw(Shuffled())))
    b = marketing.top_categories(spark, root)
    assert not diff(a.collect(), b.collect(), a.columns)


def test_weighted_base_counts_the_plain_join(spark, root):
    s = silver(spark, root)
    plain = mk.order_facts(s).count()
    weighted = mk.order_lines_base(s).agg(F.sum("w")).collect()[0][0]
    assert plain == weighted


def test_order_grain_revenue_equals_recognised_revenue(spark, root):
    s = silver(spark, root)
    base = mk.order_lines_base(s)
    # With every weight set to one, the base counts each line once: its revenue
    # is the recognised (delivered) product revenue.
    once = base.withColumn("w", F.lit(1).cast("bigint"))
    by_month = mk.monthly_trend(once).agg(F.sum("revenue")).collect()[0][0]
    recognised = ac.monthly_revenue_from_orders(s.items, s.orders).agg(F.sum("product_revenue")).collect()[0][0]
    assert by_month == pytest.approx(recognised, rel=1e-12)
