"""Data-quality checks with documented limits: completeness, validity, integrity, uniqueness.

All checks run on raw tables and return one row per checked column, rule,
relation or key. Rates are computed from exact counts; ``passed`` compares the
unrounded rate with the limit using integer arithmetic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.money import pct_2dp_sql
from feira.functions.vocab import ORDER_STATUSES, PAYMENT_TYPES, STATES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# (table, column, limit in percent) for the NULL-rate check.
COMPLETENESS_LIMITS = [
    ("shop_orders", "order_id", 0),
    ("order_items", "order_id", 0),
    ("order_payments", "order_id", 0),
    ("order_reviews", "order_id", 0),
    ("shop_orders", "customer_id", 0),
    ("customers", "customer_id", 0),
    ("products", "product_id", 0),
    ("order_items", "product_id", 0),
    ("sellers", "seller_id", 0),
    ("order_items", "seller_id", 0),
    ("shop_orders", "order_purchase_timestamp", 0),
    ("order_items", "price", 0),
    ("order_reviews", "review_score", 5),
    ("products", "product_weight_g", 20),
]


def _in(column: str, values) -> str:
    return f"{column} IN ({', '.join(repr(v) for v in values)})"


def validity_rules() -> list[tuple[str, str, str]]:
    """(table, column, SQL predicate) for each documented validity rule."""
    return [
        ("shop_orders", "order_status", _in("order_status", ORDER_STATUSES)),
        ("order_payments", "payment_type", _in("payment_type", PAYMENT_TYPES)),
        ("customers", "customer_state", _in("customer_state", STATES)),
        ("sellers", "seller_state", _in("seller_state", STATES)),
        ("geolocation", "geolocation_state", _in("geolocation_state", STATES)),
        ("customers", "customer_zip_code_prefix", "customer_zip_code_prefix BETWEEN 1 AND 99999"),
        ("sellers", "seller_zip_code_prefix", "seller_zip_code_prefix BETWEEN 1 AND 99999"),
        ("geolocation", "geolocation_zip_code_prefix", "geolocation_zip_code_prefix BETWEEN 1 AND 99999"),
        ("order_items", "price", "price > 0 AND price < 10000"),
        ("order_items", "freight_value", "freight_value >= 0 AND freight_value < 500"),
        ("products", "product_weight_g", "product_weight_g > 0 AND product_weight_g < 150000"),
        ("order_payments", "payment_value", "payment_value > 0"),
        ("order_reviews", "review_score", _in("review_score", ["1", "2", "3", "4", "5"])),
        ("geolocation", "geolocation_lat", "geolocation_lat BETWEEN -33.7D AND 5.2D"),
        ("geolocation", "geolocation_lng", "geolocation_lng BETWEEN -73.9D AND -34.8D"),
    ]


def table_stats(tables: dict[str, DataFrame], limits=COMPLETENESS_LIMITS, rules=None) -> dict[str, DataFrame]:
    """One aggregate row per table with every count the completeness and validity checks need.

    Each table is scanned once: row count, NULLs of the completeness columns,
    and non-NULL and valid values of the validity columns.
    """
    rules = validity_rules() if rules is None else rules
    aggs: dict[str, list[str]] = {}
    for t, c, _ in limits:
        aggs.setdefault(t, []).append(f"count_if({c} IS NULL) AS {c}__nulls")
    for t, c, pred in rules:
        aggs.setdefault(t, []).extend([f"count({c}) AS {c}__n", f"count_if({c} IS NOT NULL AND ({pred})) AS {c}__ok"])
    return {t: tables[t].selectExpr("count(1) AS _rows", *cols) for t, cols in aggs.items()}


def _rows_per_table(stats: dict[str, DataFrame], specs: list[tuple[str, str]], row) -> DataFrame:
    """One output row per (table, column) spec, built from the table's one-row stats.

    All rows of a table come from a single projection of its stats row.
    """
    by_table: dict[str, list[str]] = {}
    for t, c in specs:
        by_table.setdefault(t, []).append(c)
    frames = [
        stats[t].selectExpr(f"inline(array({', '.join(row(t, c) for c in cols)}))") for t, cols in by_table.items()
    ]
    return _union(frames)


def completeness_check(tables: dict[str, DataFrame], limits=COMPLETENESS_LIMITS, stats=None) -> DataFrame:
    """NULL percent of each checked column against its limit (one scan per table)."""
    stats = table_stats(tables, limits, rules=[]) if stats is None else stats
    limit_of = {(t, c): lim for t, c, lim in limits}

    def row(t: str, c: str) -> str:
        lim = limit_of[(t, c)]
        passed = f"{c}__nulls = 0" if lim == 0 else f"{c}__nulls * 100 < {lim} * _rows"
        return (
            f"named_struct('table_name', '{t}', 'column_name', '{c}', "
            f"'null_pct', {pct_2dp_sql(f'{c}__nulls', '_rows')}, "
            f"'limit_pct', CAST({lim} AS DOUBLE), 'passed', {passed})"
        )

    return _rows_per_table(stats, [(t, c) for t, c, _ in limits], row)


def validity_check(tables: dict[str, DataFrame], rules=None, stats=None) -> DataFrame:
    """Percent of non-NULL values passing each rule (one scan per table)."""
    rules = validity_rules() if rules is None else rules
    stats = table_stats(tables, limits=[], rules=rules) if stats is None else stats

    def row(t: str, c: str) -> str:
        return (
            f"named_struct('table_name', '{t}', 'column_name', '{c}', 'checked_rows', {c}__n, "
            f"'valid_rows', {c}__ok, 'valid_pct', {pct_2dp_sql(f'{c}__ok', f'{c}__n')})"
        )

    return _rows_per_table(stats, [(t, c) for t, c, _ in rules], row)


# (child table, child column, parent table, parent column, limit percent or None).
RELATIONS = [
    ("order_items", "product_id", "products", "product_id", 99),
    ("order_items", "seller_id", "sellers", "seller_id", 99),
    ("shop_orders", "customer_id", "customers", "customer_id", 100),
    ("order_payments", "order_id", "shop_orders", "order_id", 100),
    ("products", "product_category_name", "category_translation", "product_category_name", None),
]


def referential_integrity(tables: dict[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Share of child rows with a non-NULL key whose key exists in the parent.

    Child rows are counted per key first, so a hot key is one row when it meets
    the parent's distinct keys.
    """
    frames = []
    for child, ck, parent, pk, lim in relations:
        per_key = tables[child].where(f"{ck} IS NOT NULL").groupBy(F.col(ck).alias("_k")).agg(F.expr("count(1) AS _c"))
        keys = tables[parent].selectExpr(f"{pk} AS _k").distinct().selectExpr("_k", "1 AS _hit")
        if lim is None:
            passed = "CAST(NULL AS BOOLEAN)"
        elif lim >= 100:
            passed = "matched_rows >= child_rows"
        else:
            passed = f"matched_rows * 100 > {lim} * child_rows"
        frames.append(
            per_key.join(keys, "_k", "left")
            .selectExpr(
                "CAST(coalesce(sum(_c), 0) AS BIGINT) AS child_rows",
                "CAST(coalesce(sum(CASE WHEN _hit = 1 THEN _c END), 0) AS BIGINT) AS matched_rows",
            )
            .selectExpr(
                f"'{child}.{ck}>{parent}' AS relation",
                "child_rows",
                "matched_rows",
                f"{pct_2dp_sql('matched_rows', 'child_rows')} AS match_pct",
                f"CAST({'NULL' if lim is None else lim} AS DOUBLE) AS limit_pct",
                f"{passed} AS passed",
            )
        )
    return _union(frames)


# (table, key columns) checked for duplicate keys.
KEYS = [
    ("shop_orders", ["order_id"]),
    ("customers", ["customer_id"]),
    ("products", ["product_id"]),
    ("sellers", ["seller_id"]),
    ("order_items", ["order_id", "order_item_id"]),
    ("order_payments", ["order_id", "payment_sequential"]),
    ("order_reviews", ["review_id"]),
    ("order_reviews", ["order_id"]),
]


def key_uniqueness(tables: dict[str, DataFrame], keys=KEYS) -> DataFrame:
    """Rows, distinct keys, keys held by several rows and surplus rows per checked key."""
    frames = []
    for t, cols in keys:
        nonnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        per = tables[t].where(nonnull).groupBy(*cols).agg(F.expr("count(1) AS _c"))
        frames.append(
            per.selectExpr(
                "CAST(coalesce(sum(_c), 0) AS BIGINT) AS rows",
                "count(1) AS distinct_keys",
                "count_if(_c > 1) AS duplicated_keys",
            ).selectExpr(
                f"'{t}' AS table_name",
                f"'{','.join(cols)}' AS key_name",
                "rows",
                "distinct_keys",
                "duplicated_keys",
                "rows - distinct_keys AS surplus_rows",
            )
        )
    return _union(frames)


def item_sequence_check(items: DataFrame) -> DataFrame:
    """Orders whose item numbers are not exactly 1..n, each once (copies make an order fail)."""
    g = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.min("order_item_id").alias("min_item"),
        F.max("order_item_id").alias("max_item"),
        F.count_distinct("order_item_id").alias("distinct_items"),
    )
    ok = (F.col("min_item") == 1) & (F.col("max_item") == F.col("item_rows")) & (
        F.col("distinct_items") == F.col("item_rows")
    )
    return g.where(~F.coalesce(ok, F.lit(False)))


def quality_report(
    completeness: DataFrame, validity: DataFrame, integrity: DataFrame, uniqueness: DataFrame
) -> DataFrame:
    """The four quality results as one table with a metric and pass/fail."""
    return (
        completeness.selectExpr(
            "'completeness' AS `check`", "table_name", "column_name", "null_pct AS metric_pct", "passed"
        )
        .unionByName(
            validity.selectExpr(
                "'validity' AS `check`", "table_name", "column_name", "valid_pct AS metric_pct",
                "CAST(NULL AS BOOLEAN) AS passed",
            )
        )
        .unionByName(
            integrity.selectExpr(
                "'integrity' AS `check`",
                "substring_index(substring_index(relation, '>', 1), '.', 1) AS table_name",
                "relation AS column_name",
                "match_pct AS metric_pct",
                "passed",
            )
        )
        .unionByName(
            uniqueness.selectExpr(
                "'uniqueness' AS `check`",
                "table_name",
                "key_name AS column_name",
                f"{pct_2dp_sql('surplus_rows', 'rows')} AS metric_pct",
                "surplus_rows = 0 AS passed",
            )
        )
    )


#: Column that identifies a row of each table in reports on single rows.
ROW_IDS = {
    "shop_orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "review_id",
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
    "geolocation": "geolocation_zip_code_prefix",
}


def with_broken_columns(df: DataFrame, table: str, rules=None) -> DataFrame:
    """Add ``broken_columns``: names of the columns that fail a validity rule, comma-joined; NULL for valid rows.

    A NULL value breaks no rule. All rows stay as they are.
    """
    rules = sorted((c, pred) for t, c, pred in (validity_rules() if rules is None else rules) if t == table)
    broken = ", ".join(f"IF({c} IS NOT NULL AND NOT ({pred}), '{c}', NULL)" for c, pred in rules)
    return df.withColumn("broken_columns", F.expr(f"nullif(concat_ws(',', {broken}), '')" if rules else "CAST(NULL AS STRING)"))
