"""Profiling and audits of raw and silver tables, returned as DataFrames.

Each audit is one aggregate per table (one scan), unpivoted into rows where the
result is per column. Key-based checks first count rows per key, so a hot key
is one row before it meets the parent table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.functions.money import cents, exact_sample_stddev, ratio, square


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_profile(items: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of order_item_id, price and freight_value.

    NULLs are ignored. Amounts are profiled in exact cents, so the figures do
    not depend on summation order.
    """
    specs = [
        ("order_item_id", F.col("order_item_id").cast("bigint"), 1),
        ("price", cents("price"), 100),
        ("freight_value", cents("freight_value"), 100),
    ]
    aggs = []
    for name, v, _ in specs:
        aggs += [
            F.count(v).alias(f"{name}__n"),
            F.sum(v).alias(f"{name}__s"),
            F.sum(square(v)).alias(f"{name}__q"),
            F.min(v).alias(f"{name}__lo"),
            F.max(v).alias(f"{name}__hi"),
        ]
    one = items.agg(*aggs)
    rows = []
    for name, _, unit in specs:
        n, s, q = F.col(f"{name}__n"), F.col(f"{name}__s"), F.col(f"{name}__q")
        rows.append(
            one.select(
                F.lit(name).alias("column_name"),
                n.alias("count"),
                ratio(s, n * unit).alias("mean"),
                exact_sample_stddev(n, s, q, divisor=unit).alias("stddev"),
                (F.col(f"{name}__lo") / F.lit(float(unit))).alias("min"),
                (F.col(f"{name}__hi") / F.lit(float(unit))).alias("max"),
            )
        )
    return _union(rows)


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per column of every table, with the table's rows and column count (one scan per table)."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        counts = [f"count_if(`{c}` IS NULL) AS `{c}`" for c in cols]
        one = df.selectExpr("count(1) AS _rows", *counts)
        frames.append(
            one.unpivot(["_rows"], cols, "column_name", "null_count").selectExpr(
                f"'{name}' AS table_name",
                "column_name",
                "CAST(null_count AS BIGINT) AS null_count",
                "_rows AS total_rows",
                f"CAST({len(cols)} AS BIGINT) AS column_count",
            )
        )
    return _union(frames)


def duplicate_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct whole rows and their difference per table (NULL equals NULL)."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.expr("count(1) AS _c"))
        frames.append(
            groups.selectExpr(
                "CAST(coalesce(sum(_c), 0) AS BIGINT) AS total_rows", "count(1) AS distinct_rows"
            ).selectExpr(
                f"'{name}' AS table_name",
                "total_rows",
                "distinct_rows",
                "total_rows - distinct_rows AS duplicate_rows",
            )
        )
    return _union(frames)


KEY_CARDINALITY = [
    ("order_id", "shop_orders"),
    ("order_id", "order_items"),
    ("order_id", "order_payments"),
    ("order_id", "order_reviews"),
    ("product_id", "products"),
    ("product_id", "order_items"),
    ("seller_id", "sellers"),
    ("seller_id", "order_items"),
    ("customer_id", "customers"),
    ("customer_id", "shop_orders"),
]


def key_cardinality(tables: dict[str, DataFrame], pairs=KEY_CARDINALITY) -> DataFrame:
    """Exact distinct non-NULL key counts per (key, table)."""
    return _union(
        [
            tables[t]
            .agg(F.count_distinct(k).alias("distinct_count"))
            .select(F.lit(k).alias("key_name"), F.lit(t).alias("table_name"), "distinct_count")
            for k, t in pairs
        ]
    )


def shared_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Which tables carry each column name (columns only; no rows are read)."""
    meta = [(c, t) for t, df in tables.items() for c in df.columns]
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("table", T.StringType())])
    names = spark.createDataFrame(meta, schema)
    return (
        names.groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("table_count"), F.array_sort(F.collect_set("table")).alias("tables"))
        .orderBy("column_name")
    )


def _orphan_count(child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    missing = per_key.join(parent.select(key).distinct(), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("orphan_lines"))


def orphan_items(items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Raw lines whose order, product or seller does not exist (a NULL key is an orphan)."""
    checks = [("order", "order_id", orders), ("product", "product_id", products), ("seller", "seller_id", sellers)]
    return _union(
        [_orphan_count(items, k, p).select(F.lit(c).alias("check"), "orphan_lines") for c, k, p in checks]
    )


def temporal_violations(orders: DataFrame) -> DataFrame:
    """Clean orders delivered before purchase, and approved before purchase."""
    p = F.col("order_purchase_timestamp")
    return orders.agg(
        F.count_if(F.col("order_delivered_customer_date") < p).alias("delivered_before_purchase"),
        F.count_if(F.col("order_approved_at") < p).alias("approved_before_purchase"),
    )


def range_violations(items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Non-positive prices, negative payments and scores outside 1-5 (NULL passes)."""
    a = items.agg(F.count_if(F.col("price") <= 0).alias("non_positive_prices"))
    b = payments.agg(F.count_if(F.col("payment_value") < 0).alias("negative_payments"))
    s = F.col("review_score")
    c = reviews.agg(F.count_if((s < 1) | (s > 5)).alias("scores_out_of_range"))
    return a.crossJoin(b).crossJoin(c)


def status_distribution(orders: DataFrame) -> DataFrame:
    """Clean orders per exact status text (NULL is its own row)."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count")).orderBy("order_status")


def payments_per_order_histogram(payments: DataFrame) -> DataFrame:
    """How many orders have 1, 2, ... payment rows."""
    per = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payment_rows"))
    return per.groupBy("payment_rows").agg(F.count(F.lit(1)).alias("order_count")).orderBy("payment_rows")


PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]


def most_split_order(payments: DataFrame) -> DataFrame:
    """All payment rows of the order with most payment rows (ties: smallest order_id)."""
    per = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_c"))
    top = per.orderBy(F.desc("_c"), F.asc_nulls_last("order_id")).limit(1).select("order_id")
    return payments.join(F.broadcast(top), "order_id", "left_semi").select(*PAYMENT_COLUMNS).orderBy(
        "payment_sequential"
    )


def zero_value_vouchers(payments: DataFrame) -> DataFrame:
    """Voucher payment rows of value zero."""
    return payments.agg(
        F.count_if((F.col("payment_type") == "voucher") & (F.col("payment_value") == 0)).alias("zero_value_vouchers")
    )


def sellers_per_order_histogram(items: DataFrame) -> DataFrame:
    """How many orders have 0, 1, 2, ... distinct non-NULL sellers in their clean lines."""
    per = items.groupBy("order_id").agg(F.count_distinct("seller_id").alias("seller_count"))
    return per.groupBy("seller_count").agg(F.count(F.lit(1)).alias("order_count")).orderBy("seller_count")


PROFILE = {
    "mean": ("number", "avg({0})"),
    "stddev": ("number", "stddev_samp({0})"),
    "min_number": ("number", "CAST(min({0}) AS DOUBLE)"),
    "max_number": ("number", "CAST(max({0}) AS DOUBLE)"),
    "min_text": ("text", "min({0})"),
    "max_text": ("text", "max({0})"),
    "min_time": ("time", "min({0})"),
    "max_time": ("time", "max({0})"),
}
_PROFILE_TYPES = {"number": "DOUBLE", "text": "STRING", "time": "TIMESTAMP_NTZ"}


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, T.NumericType):
        return "number"
    return "time" if isinstance(data_type, (T.TimestampNTZType, T.TimestampType, T.DateType)) else "text"


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table, with the measures that suit its type and NULL for the others.

    ``count`` counts non-NULL values. Texts compare byte by byte. A table is read once,
    for all measures of all its columns.
    """
    frames = []
    for table, df in tables.items():
        fields = [(f"`{f.name}`", f.name, _kind(f.dataType)) for f in df.schema]
        measures = {
            (name, m): sql.format(column)
            for column, name, kind in fields
            for m, (of, sql) in {"count": (kind, "count({0})"), **PROFILE}.items()
            if of == kind
        }
        one = df.selectExpr(*[f"{sql} AS `{name}__{m}`" for (name, m), sql in measures.items()])
        rows = []
        for _, name, _ in fields:
            values = {
                m: f"`{name}__{m}`" if (name, m) in measures else f"CAST(NULL AS {_PROFILE_TYPES[kind]})" for m, (kind, _) in PROFILE.items()
            }
            parts = [f"'table_name', '{table}', 'column_name', '{name}', 'count', `{name}__count`"]
            rows.append(f"named_struct({', '.join(parts + [f"'{m}', {v}" for m, v in values.items()])})")
        frames.append(one.selectExpr(f"inline(array({', '.join(rows)}))"))
    return _union(frames)
