"""How filters interact: all orders replayed document by document."""

from __future__ import annotations

import brute
import pytest

from feira.llm.filter_audit import filter_interactions

VARIED = " ".join(f"word{k}" for k in range(120))
#: Texts made up for the test, at and beside the limit of each filter.
TEXTS = [
    VARIED,
    VARIED,
    VARIED.rsplit(" ", 21)[0],  # 99 words
    VARIED.rsplit(" ", 20)[0],  # 100 words
    " ".join(f"w{k % 80}" for k in range(100)),
    " ".join(f"w{k % 79}" for k in range(100)),
    "ABCDEFGHIJ" + "é" * 90,
    "ABCDEFGHIJK" + "é" * 90,
    VARIED + " 5%",
    "\x0b\x0c \r\n\t",
    "\x85\xa0  ",  # white space beyond ASCII counts as words
    "",
    None,
    None,
    "SALE $$$ " * 3000,
    "SALE $$$ " * 3000,
]


def measured(docs, marks):
    return [tuple(r) for r in filter_interactions(docs, marks).collect()]


def test_all_orders_match_a_replay(spark):
    rows = [(k, t, [None, "", "en", "pt"][k % 4]) for k, t in enumerate(TEXTS * 2)]
    marks = [(k, [1, 0, None][k % 3], [0, None, 1, 1][k % 4]) for k in range(0, 40, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)
    # Columns named like those used inside.
    docs = docs.selectExpr("*", "1 AS id", "2 AS part", "3 AS words", "4 AS own", "5 AS n", "6 AS good", "7 AS failed")
    found = measured(docs, spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int"))
    assert len(found) == 3 * 600
    assert set(found) == brute.filter_audit(rows, marks)


def test_odd_rows(spark):
    """Repeated rows and documents without an id are no copies; repeated marks count once."""
    rows = [(1, "a b", "en")] * 3 + [(2, "a b", "en"), (None, "a b", "en"), (None, "a b", "en")]
    marks = [(1, 1, None), (1, 1, 0), (1, 0, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    table = spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")
    assert set(measured(docs, table)) == brute.filter_audit(rows, marks)
    copies = [r for r in measured(docs, table) if r[1] == "EABCD" and r[2] == 1]
    assert copies == [("en", "EABCD", 1, 5, 1, 0, 0, 0, 0, pytest.approx(60))]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id bigint, text string, lang string")
    marks = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert measured(docs.limit(0), marks) == []
    assert set(measured(docs, marks)) == brute.filter_audit([(1, "a", None)], [])
