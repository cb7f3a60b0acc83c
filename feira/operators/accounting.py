"""Accounting mart: revenue by segment, month, payment type, place, seller and category.

Inputs are silver tables. Amounts are summed as integer cents (see
:mod:`feira.functions.money`). Fact rows are aggregated on the join key before
they meet a dimension, so a hot seller or product is collapsed by map-side
partial aggregation instead of landing in one join task. Shares whose total
must be taken *before* an inner join to a dimension are computed with a left
join that keeps unmatched facts as their own group, and the total is a window
over the (small) grouped result: one pass, no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions import dates
from feira.functions.money import cents, from_cents, mean_cents_2dp, pct_2dp, round_ratio
from feira.functions.vocab import EXCLUDED_STATUSES, region_of, segment_of
from feira.operators.cleaning import with_customers

ITEM_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
]


def _whole() -> Window:
    """A window over all rows; used only over small grouped results."""
    return Window.partitionBy()


def order_segments(orders: DataFrame) -> DataFrame:
    """Each clean order with its revenue segment (delivered, in_transit, excluded or NULL)."""
    return orders.select("order_id", "order_status", segment_of(F.col("order_status")).alias("segment"))


def revenue_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean lines of segmented orders with the order's customer and purchase time.

    Grain: one row per clean item row (copies kept); lines of missing or
    unsegmented orders are dropped.
    """
    heads = orders.select("order_id", "customer_id", dates.PURCHASED, segment_of(F.col("order_status")).alias("segment"))
    return items.join(heads.where(F.col("segment").isNotNull()), "order_id").select(
        "segment", *ITEM_COLUMNS, "customer_id", dates.PURCHASED
    )


def _revenue_sums(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.expr("sum(CAST(round(price * 100) AS BIGINT)) AS _p"),
        F.expr("sum(CAST(round(freight_value * 100) AS BIGINT)) AS _f"),
    )


def _revenue_columns():
    return [
        from_cents("_p").alias("product_revenue"),
        from_cents("_f").alias("freight_total"),
        from_cents(F.col("_p") + F.col("_f")).alias("total_revenue"),
    ]


def segment_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Product revenue, freight and total per segment; items are summed per order first."""
    segments = order_segments(orders).where(F.col("segment").isNotNull()).select("order_id", "segment")
    joined = _revenue_sums(items, "order_id").join(segments, "order_id")
    by_segment = joined.groupBy("segment").agg(F.sum("_p").alias("_p"), F.sum("_f").alias("_f"))
    return by_segment.select("segment", *_revenue_columns())


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Recognised revenue per purchase month (delivered segment), ascending month."""
    delivered = lines.where(F.col("segment") == "delivered")
    by_month = _revenue_sums(delivered.withColumn("month", dates.month_label(dates.PURCHASED)), "month")
    return by_month.select("month", *_revenue_columns()).orderBy("month")


def monthly_revenue_from_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """monthly_revenue computed without materialising lines.

    Items are summed per order first; that aggregate and the deduplicated orders
    are both hash-partitioned on order_id, so the join adds no shuffle.
    """
    per_order = _revenue_sums(items, "order_id")
    delivered = orders.where(F.col("order_status") == "delivered").select(
        "order_id", dates.month_label(dates.PURCHASED).alias("month")
    )
    joined = per_order.join(delivered, "order_id")
    by_month = joined.groupBy("month").agg(F.sum("_p").alias("_p"), F.sum("_f").alias("_f"))
    return by_month.select("month", *_revenue_columns()).orderBy("month")


def monthly_revenue_summary(monthly: DataFrame) -> DataFrame:
    """Mean of the monthly product revenue (rounded values) and the number of months."""
    return monthly.agg(
        mean_cents_2dp(F.sum(cents("product_revenue")), F.count(F.lit(1))).alias("mean_monthly_revenue"),
        F.count(F.lit(1)).alias("month_count"),
    )


def payment_breakdown(payments: DataFrame) -> DataFrame:
    """Value, count, mean and share of value per payment type, over all payment rows."""
    g = payments.groupBy("payment_type").agg(
        F.expr("sum(CAST(round(payment_value * 100) AS BIGINT)) AS _v"), F.expr("count(1) AS _n")
    )
    return g.select(
        "payment_type",
        from_cents("_v").alias("total_value"),
        F.col("_n").alias("transaction_count"),
        mean_cents_2dp("_v", "_n").alias("mean_value"),
        pct_2dp(F.col("_v"), F.sum("_v").over(_whole())).alias("value_share_pct"),
    ).orderBy(F.desc("total_value"))


def installments_by_type(payments: DataFrame) -> DataFrame:
    """Mean installments and transaction count per payment type."""
    g = payments.groupBy("payment_type").agg(
        F.sum("payment_installments").alias("_i"),
        F.count("payment_installments").alias("_k"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    return g.select(
        "payment_type",
        round_ratio("_i", "_k").alias("mean_installments"),
        "transaction_count",
    ).orderBy(F.desc("transaction_count"))


def _order_payments(payments: DataFrame) -> DataFrame:
    """Per order: paid cents, most installments and sorted comma-joined payment types."""
    return payments.groupBy("order_id").agg(
        F.expr("sum(CAST(round(payment_value * 100) AS BIGINT)) AS _paid"),
        F.max("payment_installments").alias("max_installments"),
        F.concat_ws(",", F.array_sort(F.collect_set("payment_type"))).alias("payment_types"),
    )


def order_payment_summary(payments: DataFrame) -> DataFrame:
    """One row per order in payments: total paid, most installments, set of types."""
    return _order_payments(payments).select(
        "order_id", from_cents("_paid").alias("total_paid"), "max_installments", "payment_types"
    )


def _basket_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    kept = orders.where(
        F.col("order_status").isNotNull() & ~F.col("order_status").isin(*EXCLUDED_STATUSES)
    ).select("order_id")
    return _order_payments(payments).join(kept, "order_id")


def average_basket(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean paid per order over orders neither canceled nor unavailable (NULL status out)."""
    return _basket_orders(payments, orders).agg(
        mean_cents_2dp(F.sum("_paid"), F.count(F.lit(1))).alias("avg_basket")
    )


def basket_by_payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count and mean basket per combination of payment types."""
    g = _basket_orders(payments, orders).groupBy("payment_types").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("_paid").alias("_v")
    )
    return g.select(
        "payment_types", "order_count", mean_cents_2dp("_v", "order_count").alias("avg_basket")
    ).orderBy(F.desc("order_count"))


def payments_by_customer_state(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Paid value, orders, mean basket and share per customer state, all statuses.

    The share's total is taken over paid orders before the customer join, so
    orders of missing customers keep the shares under 100.
    """
    paid = _order_payments(payments).join(orders.select("order_id", "customer_id"), "order_id")
    g = (
        with_customers(paid, customers)
        .groupBy("customer_known", "customer_state")
        .agg(F.sum("_paid").alias("_v"), F.expr("count(1) AS _n"))
    )
    g = g.withColumn("_t", F.sum("_v").over(_whole())).where("customer_known")
    return g.select(
        "customer_state",
        from_cents("_v").alias("total_value"),
        F.col("_n").alias("order_count"),
        mean_cents_2dp("_v", "_n").alias("avg_basket"),
        pct_2dp("_v", "_t").alias("value_share_pct"),
    ).orderBy(F.desc("total_value"))


def payments_by_customer_region(by_state: DataFrame) -> DataFrame:
    """Region totals from the state figures; unknown state codes give a NULL region."""
    g = by_state.groupBy(region_of(F.col("customer_state")).alias("region")).agg(
        F.expr("sum(CAST(round(total_value * 100) AS BIGINT)) AS _v"), F.sum("order_count").alias("order_count")
    )
    return g.select("region", from_cents("_v").alias("total_value"), "order_count").orderBy(
        F.desc("total_value")
    )


def revenue_by_seller_state(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item revenue, count, mean price and share per seller state, all statuses.

    Lines are summed per seller_id before the seller join; the share's total is
    over all clean lines, including those of missing sellers.
    """
    per_seller = items.groupBy("seller_id").agg(
        F.expr("sum(CAST(round(price * 100) AS BIGINT)) AS _v"), F.expr("count(1) AS _n")
    )
    sel = sellers.select("seller_id", "seller_state", F.lit(True).alias("_m"))
    g = (
        per_seller.join(sel, "seller_id", "left")
        .groupBy("_m", "seller_state")
        .agg(F.sum("_v").alias("_v"), F.sum("_n").alias("_n"))
    )
    g = g.withColumn("_t", F.sum("_v").over(_whole())).where(F.col("_m"))
    return g.select(
        "seller_state",
        from_cents("_v").alias("total_value"),
        F.col("_n").alias("item_count"),
        mean_cents_2dp("_v", "_n").alias("avg_price"),
        pct_2dp("_v", "_t").alias("value_share_pct"),
    ).orderBy(F.desc("total_value"))


def top_sellers(items: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Recognised revenue, items sold and mean price for every seller, by revenue."""
    delivered = orders.where(F.col("order_status") == "delivered").select("order_id")
    per_seller = (
        items.join(delivered, "order_id", "left_semi")
        .groupBy("seller_id")
        .agg(F.expr("sum(CAST(round(price * 100) AS BIGINT)) AS _v"), F.expr("count(1) AS _n"))
    )
    return (
        per_seller.join(sellers.select("seller_id", "seller_city", "seller_state"), "seller_id")
        .select(
            "seller_id",
            "seller_city",
            "seller_state",
            from_cents("_v").alias("revenue"),
            F.col("_n").alias("items_sold"),
            mean_cents_2dp("_v", "_n").alias("avg_price"),
        )
        .orderBy(F.desc("revenue"))
    )


def revenue_by_category(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Item revenue, count, mean price and share per category, all statuses.

    The category is the English name when one exists, else the product's own
    category text; lines of missing products get a NULL category.
    """
    per_product = items.groupBy("product_id").agg(
        F.expr("sum(CAST(round(price * 100) AS BIGINT)) AS _v"), F.expr("count(1) AS _n")
    )
    named = per_product.join(products.select("product_id", "product_category_name"), "product_id", "left").join(
        F.broadcast(translation), "product_category_name", "left"
    )
    g = named.groupBy(
        F.coalesce("product_category_name_english", "product_category_name").alias("category")
    ).agg(F.sum("_v").alias("_v"), F.sum("_n").alias("_n"))
    return g.select(
        "category",
        from_cents("_v").alias("total_value"),
        F.col("_n").alias("item_count"),
        mean_cents_2dp("_v", "_n").alias("avg_price"),
        pct_2dp(F.col("_v"), F.sum("_v").over(_whole())).alias("value_share_pct"),
    ).orderBy(F.desc("total_value"))


def monthly_payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid value and number of orders per purchase month and payment type, over orders of all statuses.

    An order counts once under each type that it pays with.
    """
    paid = payments.groupBy("order_id", "payment_type").agg(F.sum(cents("payment_value")).alias("_v"))
    months = orders.select("order_id", dates.month_label(dates.PURCHASED).alias("month"))
    g = paid.join(months, "order_id").groupBy("month", "payment_type").agg(
        F.sum("_v").alias("_v"), F.count(F.lit(1)).alias("order_count")
    )
    return g.select("month", "payment_type", from_cents("_v").alias("paid_value"), "order_count")
