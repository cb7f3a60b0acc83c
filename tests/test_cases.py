"""Hand-made cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import customer, item, order, payment, product, review, seller, silver, translation
from feira.operators import accounting as ac
from feira.operators import audits as au
from feira.operators import logistics as lg
from feira.operators import marketing as mk
from feira.sources.tables import read_csv
from feira.sources import schemas


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_csv_with_bom_quotes_commas_and_line_breaks(spark, scratch):
    path = f"{scratch}/order_reviews.csv"
    # A made-up review export: byte-order mark, CRLF, a quoted message holding a
    # comma, doubled quotes and a line break.
    text = (
        "﻿review_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp\r\n"
        'r1,o1,5,,"bom, muito ""bom""\r\nrecomendo",2022-01-11 00:00:00,2022-01-12 00:00:00\r\n'
    )
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    got = read_csv(spark, path, schemas.ORDER_REVIEWS, line_sep="\r\n").collect()
    assert len(got) == 1
    assert got[0]["review_id"] == "r1" and got[0]["order_id"] == "o1" and got[0]["review_score"] == "5"
    assert got[0]["review_comment_message"] == 'bom, muito "bom"\r\nrecomendo'
    assert got[0]["review_creation_date"].year == 2022
    detected = read_csv(spark, path, schemas.ORDER_REVIEWS).collect()
    assert len(detected) == 1 and detected[0]["review_comment_message"] == 'bom, muito "bom"\nrecomendo'


def test_payment_mix_is_sorted_whatever_the_order_of_payment(spark):
    s = silver(
        spark,
        payments=[
            payment("o1", 1, "voucher", 10.0),
            payment("o1", 2, "credit_card", 5.0),
            payment("o2", 1, "credit_card", 5.0),
            payment("o2", 2, "voucher", 1.0),
        ],
    )
    mixes = {r["payment_types"] for r in ac.order_payment_summary(s.payments).collect()}
    assert mixes == {"credit_card,voucher"}


def test_days_past_estimate_and_transit_days(spark):
    s = silver(spark, orders=[order("o1", bought="2022-01-01 10:00:00", delivered="2022-01-08 09:00:00")])
    r = s.orders.collect()[0]
    assert (r["days_past_estimate"], r["transit_days"], r["is_late"]) == (-2, 7, 0)


def test_same_day_delivery_after_midnight_estimate(spark):
    s = silver(spark, orders=[order("o1", delivered="2022-01-10 15:00:00", estimated="2022-01-10 00:00:00")])
    assert s.orders.collect()[0]["is_late"] == 0
    assert lg.on_time_rate(s.orders).collect()[0][0] == 0.0
    assert lg.late_rate(s.orders).collect()[0][0] == 100.0
    assert rows(lg.late_distribution(s.orders), "delay_days", "order_count") == [(0, 1)]


def test_delivered_without_date(spark):
    s = silver(
        spark, orders=[order("o1", delivered=None)], customers=[customer("c1", "u1")]
    )
    assert s.orders.collect()[0]["is_late"] == 0
    assert lg.on_time_rate(s.orders).collect()[0][0] == 0.0
    assert lg.late_rate(s.orders).collect()[0][0] == 0.0
    st = lg.performance_by_state(s.orders, s.customers).collect()[0]
    assert (st["total_orders"], st["late_orders"], st["avg_transit_days"]) == (1, 1, None)


def fan_out_case(spark):
    return silver(
        spark,
        orders=[order("o1")],
        customers=[customer("c1", "u1")],
        items=[item("o1", 1, 10.0, product="p1"), item("o1", 2, 20.0, product="p1")],
        payments=[payment("o1", i, "voucher", 10.0) for i in (1, 2, 3)],
        reviews=[review("r1", "o1", "5"), review("r2", "o1", "1")],
        products=[product("p1", "beleza")],
        translation=[translation("beleza", "health_beauty")],
    )


def test_weighted_base_matches_fan_out(spark):
    s = fan_out_case(spark)
    plain = mk.order_facts(s)
    assert plain.count() == 12
    base = mk.order_lines_base(s)
    top = mk.top_categories(base).collect()[0]
    assert (top["order_rows"], top["revenue"], top["avg_score"]) == (12, 180.0, 3.0)
    assert rows(mk.loyalty_by_person(base), "order_count", "customer_count") == [(12, 1)]
    plain_rev = plain.agg(F.sum("price")).collect()[0][0]
    assert plain_rev == 180.0


def test_seller_lines_count_as_orders(spark):
    s = silver(
        spark,
        orders=[order("o1")],
        items=[item("o1", 1, 10.0, seller="s1"), item("o1", 2, 20.0, seller="s1")],
        sellers=[seller("s1")],
    )
    r = lg.seller_performance(s.orders, s.items, s.sellers).collect()[0]
    assert (r["total_orders"], r["distinct_orders"]) == (2, 1)


def test_share_counts_lines_of_missing_sellers(spark):
    s = silver(
        spark,
        items=[item("o1", 1, 75.0, seller="s1"), item("o2", 1, 25.0, seller="gone")],
        sellers=[seller("s1")],
    )
    got = rows(ac.revenue_by_seller_state(s.items, s.sellers), "seller_state", "total_value", "value_share_pct")
    assert got == [("SP", 75.0, 75.0)]


def test_missing_category_is_unknown_in_accounting_and_absent_in_marketing(spark):
    s = silver(
        spark,
        orders=[order("o1")],
        items=[item("o1", 1, 10.0, product="p1"), item("o1", 2, 5.0, product="p2")],
        products=[product("p1", None), product("p2", "beleza")],
        translation=[translation("beleza", "health_beauty")],
    )
    cats = {r["category"] for r in ac.revenue_by_category(s.items, s.products, s.translation).collect()}
    assert cats == {"unknown", "health_beauty"}
    top = {r["category"] for r in mk.top_categories(mk.order_lines_base(s)).collect()}
    assert top == {"health_beauty"}


def test_row_steps_for_moving_average_and_change(spark):
    acq = spark.createDataFrame(
        [("2022-01", 1), ("2022-02", 2), ("2022-04", 6), ("2022-05", 3)], "month string, new_customers bigint"
    )
    ma = [r["moving_avg"] for r in mk.acquisition_moving_average(acq).orderBy("month").collect()]
    assert ma[0] is None and ma[3] is None
    assert ma[1] == pytest.approx(3.0) and ma[2] == pytest.approx(11 / 3)
    ch = [r["change_pct"] for r in mk.acquisition_change(acq).orderBy("month").collect()]
    assert ch[0] is None and ch[1:] == pytest.approx([100.0, 200.0, -50.0])


@pytest.mark.parametrize(
    "text,expected", [("abc", None), (" 4", 4), ("5.0", None), ("9", 9), ("", None), (None, None), ("-1", -1)]
)
def test_score_parsing(spark, text, expected):
    s = silver(spark, reviews=[review("r1", "o1", text)])
    assert s.reviews.collect()[0]["review_score"] == expected


def nps_case(spark, ones):
    scores = ["5"] * 30 + ["3"] * 10 + ["1"] * ones
    return silver(
        spark,
        orders=[order(f"o{i}") for i in range(len(scores))],
        items=[item(f"o{i}", 1, 10.0) for i in range(len(scores))],
        reviews=[review(f"r{i}", f"o{i}", s) for i, s in enumerate(scores)],
        products=[product("p1", "beleza")],
        translation=[translation("beleza", "health_beauty")],
    )


def test_nps_and_its_review_floor(spark):
    got = mk.nps_by_category(mk.order_lines_base(nps_case(spark, 10))).collect()
    assert [(r["review_rows"], r["nps"]) for r in got] == [(50, 40.0)]
    assert mk.nps_by_category(mk.order_lines_base(nps_case(spark, 9))).count() == 0


def test_nps_bands_put_fifty_in_excellent_but_not_in_the_summary(spark):
    nps = spark.createDataFrame([("a", 4.5, 50.0), ("b", 2.0, -1.0)], "category string, avg_score double, nps double")
    bands = {r["category"]: (r["score_band"], r["nps_band"]) for r in mk.rating_bands(nps).collect()}
    assert bands == {"a": ("good", "excellent"), "b": ("poor", "critical")}
    summary = mk.nps_summary(nps).collect()[0]
    assert (summary["excellent_categories"], summary["critical_categories"]) == (0, 1)


def affinity_case(spark):
    return silver(
        spark,
        items=[
            item("o1", 1, 1.0, product="pa"),
            item("o1", 2, 1.0, product="pa"),
            item("o1", 3, 1.0, product="pb"),
            item("o2", 1, 1.0, product="pa"),
            item("o2", 2, 1.0, product="pb"),
            item("o2", 3, 1.0, product="pc"),
        ],
        products=[product("pa", "a"), product("pb", "b"), product("pc", "c")],
        translation=[translation("a", "a"), translation("b", "b"), translation("c", "c")],
    )


def test_category_pairs(spark):
    s = affinity_case(spark)
    got = rows(mk.category_affinity(s.items, s.products, s.translation), "category_1", "category_2", "orders_together")
    assert sorted(got) == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]


def test_histogram_of_pairs(spark):
    s = affinity_case(spark)
    h = mk.affinity_histogram(mk.category_affinity(s.items, s.products, s.translation)).collect()
    assert len(h) == 30 and sum(r["pair_count"] for r in h) == 3
    assert h[0]["pair_count"] == 2 and h[29]["pair_count"] == 1
    assert h[0]["lower_edge"] == 1.0 and h[29]["upper_edge"] == 2.0
    assert h[0]["top15_mean"] == pytest.approx(4 / 3)
    one = spark.createDataFrame([("a", "b", 5)], "category_1 string, category_2 string, orders_together bigint")
    h1 = mk.affinity_histogram(one).collect()
    assert [r["bin"] for r in h1 if r["pair_count"]] == [16]
    assert h1[0]["lower_edge"] == 4.5 and h1[29]["upper_edge"] == 5.5
    empty = one.where("false")
    assert mk.affinity_histogram(empty).count() == 0


def test_stale_shipped_copy_loses_to_delivered(spark):
    s = silver(
        spark,
        orders=[order("o1", status="shipped", delivered=None), order("o1"), order("o1"), order("o2", cust=None)],
    )
    assert rows(s.orders, "order_id", "order_status") == [("o1", "delivered")]


def test_most_split_order_breaks_ties_by_smallest_id(spark):
    rows_in = [
        payment("b", 1, "voucher", 1.0),
        payment("a", 2, "voucher", 1.0),
        payment("a", 1, "voucher", 1.0),
        payment("b", 2, "boleto", 1.0),
    ]
    s = silver(spark, payments=rows_in)
    assert rows(au.most_split_order(s.payments), "order_id", "payment_sequential") == [("a", 1), ("a", 2)]


def test_half_up_rounding_of_means(spark):
    s = silver(spark, items=[item("o1", 1, 0.01, freight=0.0), item("o1", 2, 0.02, freight=0.01)])
    r = lg.freight_costs(s.items).collect()[0]
    assert r["avg_freight_per_item"] == 0.01
    seller_rows = ac.revenue_by_seller_state(s.items, silver(spark, sellers=[seller("s1")]).sellers).collect()
    assert seller_rows[0]["avg_price"] == 0.02


def test_loyalty_at_order_grain_counts_orders(spark):
    base = mk.order_lines_base(fan_out_case(spark))
    assert rows(mk.loyalty_by_person(base, grain="order"), "order_count", "customer_count") == [(1, 1)]
    with pytest.raises(ValueError):
        mk.loyalty_by_person(base, grain="line")
