"""Column profiles, quarantined rows, large baskets and CSV text, on whole tables and small made-up ones."""

from __future__ import annotations

import statistics
from itertools import combinations

import pytest
from builders import frame, item
from compare import diff

from feira.operators import audits, baskets
from feira.operators.cleaning import silver_items
from feira.plans import zones
from feira.sources import schemas
from feira.sources.tables import RawTables


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return RawTables(spark, str(data_dir / "odd"))


def test_profile_of_every_column(odd):
    found = {(r.table_name, r.column_name): r for r in audits.table_profile(odd.all()).collect()}
    assert len(found) == sum(len(s) for s in schemas.RAW.values())
    for table, df in odd.all().items():
        rows = df.collect()
        for k, name in enumerate(df.columns):
            values, got = [r[k] for r in rows if r[k] is not None], found[table, name]
            assert got["count"] == len(values)
            measures = {m: got[m] for m in audits.PROFILE if got[m] is not None}
            if isinstance(values[0], (int, float)):
                expected = {
                    "mean": statistics.fmean(values), "stddev": statistics.stdev(values), "min_number": min(values), "max_number": max(values)
                }
                assert measures == pytest.approx(expected)
            elif isinstance(values[0], str):
                assert measures == {"min_text": min(values, key=str.encode), "max_text": max(values, key=str.encode)}
            else:
                assert measures == {"min_time": min(values), "max_time": max(values)}


def test_profile_of_empty_and_single_rows(spark):
    empty = audits.table_profile({"a": spark.createDataFrame([], "x int, y string, z timestamp_ntz")}).collect()
    assert [tuple(r) for r in empty] == [("a", c, 0, *[None] * 8) for c in "xyz"]
    (one,) = audits.table_profile({"a": spark.createDataFrame([(3,), (None,)], "x int")}).collect()
    assert (one["count"], one["mean"], one["stddev"]) == (1, 3.0, None)


def test_valid_and_quarantined_rows_make_up_each_table(spark, odd, scratch):
    listed = zones.quarantine(spark, odd.all(), scratch)
    total = 0
    for name in (t for t in schemas.RAW if t != "category_translation"):
        valid, bad = zones.read_valid(spark, scratch, name), zones.read_quarantined(spark, scratch, name)
        total += bad.count()
        assert valid.columns == odd.table(name).columns
        together = valid.unionByName(bad.drop("broken_columns"))
        assert not diff([tuple(r) for r in together.collect()], [tuple(r) for r in odd.table(name).collect()], valid.columns)
    assert listed.count() == total > 0


@pytest.mark.parametrize("block", [2, 3, 50])
def test_large_baskets_are_cut_without_losing_pairs(spark, block):
    orders = {"o1": "abcdefg", "o2": "bdf", "o3": "gg", "o4": "a", "o5": "abcdefgh"}
    lines = [item(o, k, 1.0, product=p) for o, products in orders.items() for k, p in enumerate(products)]
    items = silver_items(frame(spark, "order_items", lines))
    found = {(r.product_id, r.rank): (r.recommended_product_id, r.orders_together) for r in baskets.product_recommendations(items, 3, block).collect()}
    counts = {}
    for products in orders.values():
        for a, b in combinations(sorted(set(products)), 2):
            counts[a, b] = counts[b, a] = counts.get((a, b), 0) + 1
    expected = {}
    for product in "abcdefgh":
        best = sorted((-n, b) for (a, b), n in counts.items() if a == product)[:3]
        expected |= {(product, k): (b, -n) for k, (n, b) in enumerate(best, 1)}
    assert found == expected


#: Review texts made up for the test: everything that can shift the columns of a CSV file.
AWKWARD = [
    None, "", " ", ",", '"', '""', '"a","b"', "\\", '\\"', "a\r\nb", "\n", "\r\n", "\rx", "x\n\ny", "n/a", "NULL", "null", " padded ", "\tx\t", "é😀", "'", "#", '",\n"',
]


def test_reviews_survive_csv(spark, scratch):
    rows = [{"review_id": f"r{k}", "order_id": f"o{k}", "review_score": t, "review_comment_title": t, "review_comment_message": u}
            for k, (t, u) in enumerate((t, u) for t in AWKWARD for u in AWKWARD)]
    reviews = frame(spark, "order_reviews", rows)
    zones.write_reviews_csv(reviews, f"{scratch}/csv")
    back = zones.ingest_reviews_csv(spark, f"{scratch}/csv", f"{scratch}/bronze")
    key = repr
    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, reviews.collect()), key=key)
