"""Logistics mart: transit times, punctuality, lateness and freight.

Inputs are silver tables. Most measures use delivered orders only (status
exactly 'delivered'). The three lateness rules of :mod:`feira.functions.dates`
are kept apart on purpose: they disagree on same-day and NULL deliveries.
Means and rates are rounded with exact integer arithmetic; spreads use the
exact sum-of-squares form, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions import dates
from feira.functions.money import (
    cents,
    exact_sample_stddev,
    from_cents,
    mean_cents_2dp,
    pct_2dp,
    ratio,
    round_ratio,
    square,
)
from feira.operators.cleaning import with_customers


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Clean orders whose status is exactly 'delivered'."""
    return orders.where(F.col("order_status") == "delivered")


def delivery_delays(orders: DataFrame) -> DataFrame:
    """Transit calendar days from purchase to delivery, per delivered order."""
    return delivered_orders(orders).select("order_id", dates.transit_days().alias("transit_days"))


def delivery_time_stats(delays: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min, max and rounded mean of non-NULL transit days."""
    d = F.col("transit_days")
    g = delays.agg(
        F.count(d).alias("count"),
        F.sum(d).alias("_s"),
        F.sum(square(d)).alias("_q"),
        F.min(d).alias("min_days"),
        F.max(d).alias("max_days"),
    )
    return g.select(
        "count",
        ratio(F.col("_s"), F.col("count")).alias("mean_days"),
        exact_sample_stddev(F.col("count"), F.col("_s"), F.col("_q")).alias("stddev_days"),
        "min_days",
        "max_days",
        round_ratio("_s", "count").alias("avg_transit_days"),
    )


def on_time_rate(orders: DataFrame) -> DataFrame:
    """Percent of delivered orders delivered no later than the estimate timestamp."""
    return delivered_orders(orders).agg(
        pct_2dp(F.sum(dates.on_time_flag()), F.count(F.lit(1))).alias("on_time_rate_pct")
    )


def delay_vs_estimate(orders: DataFrame) -> DataFrame:
    """Unrounded mean calendar days past the estimate; counts after and not after it."""
    d = dates.days_past_estimate()
    return delivered_orders(orders).agg(
        F.avg(d).alias("avg_delay_days"),
        F.count_if(d > 0).alias("late_deliveries"),
        F.count_if(d <= 0).alias("on_time_deliveries"),
    )


def performance_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, mean transit days, on-time percent and late orders per customer state.

    A NULL delivery counts as not on time and therefore as a late order.
    """
    d = delivered_orders(orders).select(
        "order_id", "customer_id", dates.transit_days().alias("t"), dates.on_time_flag().alias("on_time")
    )
    g = with_customers(d, customers).where("customer_known").groupBy("customer_state").agg(
        F.expr("count(1) AS total_orders"),
        F.sum("t").alias("_s"),
        F.count("t").alias("_k"),
        F.sum("on_time").alias("_o"),
    )
    return g.select(
        "customer_state",
        "total_orders",
        round_ratio("_s", "_k").alias("avg_transit_days"),
        pct_2dp("_o", "total_orders").alias("on_time_rate_pct"),
        (F.col("total_orders") - F.col("_o")).alias("late_orders"),
    ).orderBy("avg_transit_days")


def _freight_per_order(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.expr("sum(CAST(round(freight_value * 100) AS BIGINT)) AS _f"), F.count(F.lit(1)).alias("item_count")
    )


def freight_costs(items: DataFrame) -> DataFrame:
    """Freight total, line count and mean freight per line for every order in the items."""
    g = _freight_per_order(items)
    return g.select(
        "order_id",
        from_cents("_f").alias("total_freight"),
        "item_count",
        mean_cents_2dp("_f", "item_count").alias("avg_freight_per_item"),
    )


def freight_stats(costs: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of the rounded freight per order."""
    c = cents("total_freight")
    g = costs.agg(
        F.count(c).alias("count"),
        F.sum(c).alias("_s"),
        F.sum(square(c)).alias("_q"),
        F.min("total_freight").alias("min_freight"),
        F.max("total_freight").alias("max_freight"),
    )
    return g.select(
        "count",
        (F.col("_s") / (F.col("count").cast("double") * F.lit(100.0))).alias("mean_freight"),
        exact_sample_stddev(F.col("count"), F.col("_s"), F.col("_q"), divisor=100).alias("stddev_freight"),
        "min_freight",
        "max_freight",
        mean_cents_2dp("_s", "count").alias("avg_freight_cost"),
    )


def late_rate(orders: DataFrame) -> DataFrame:
    """Percent of delivered orders delivered after the estimate timestamp (NULL is not late)."""
    return delivered_orders(orders).agg(
        pct_2dp(F.sum(dates.late_flag()), F.count(F.lit(1))).alias("late_rate_pct")
    )


def late_summary(orders: DataFrame) -> DataFrame:
    """Delivered, late and on-time counts; mean (all and late-only) and worst days past estimate.

    ``avg_delay_days`` averages every order with a delivery date, early ones
    included; ``avg_delay_days_late_only`` averages the late ones.
    """
    d = dates.days_past_estimate()
    late = dates.late_flag()
    g = delivered_orders(orders).agg(
        F.count(F.lit(1)).alias("total_delivered"),
        F.sum(late).alias("late_count"),
        F.sum(d).alias("_s"),
        F.count(d).alias("_k"),
        F.sum(F.when(late == 1, d)).alias("_ls"),
        F.count(F.when(late == 1, d)).alias("_lk"),
        F.max(d).alias("max_delay_days"),
    )
    return g.select(
        "total_delivered",
        F.coalesce(F.col("late_count"), F.lit(0)).cast("bigint").alias("late_count"),
        (F.col("total_delivered") - F.coalesce(F.col("late_count"), F.lit(0))).alias("on_time_count"),
        round_ratio("_s", "_k").alias("avg_delay_days"),
        round_ratio("_ls", "_lk").alias("avg_delay_days_late_only"),
        "max_delay_days",
    )


def late_distribution(orders: DataFrame) -> DataFrame:
    """Late deliveries (by timestamp) per number of calendar days past the estimate."""
    late = delivered_orders(orders).where(dates.late_flag() == 1)
    return (
        late.groupBy(dates.days_past_estimate().alias("delay_days"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("delay_days")
    )


def seller_performance(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller at line grain: lines, distinct orders, transit, on-time, late lines, freight.

    ``total_orders`` counts delivered lines (a two-line order counts twice);
    ``distinct_orders`` counts orders. Lines are aggregated per seller before the
    seller join; the distinct count is planned by Spark as a two-level
    aggregate on (seller, order), so a hot seller is split across tasks.
    """
    d = delivered_orders(orders).select(
        "order_id", dates.transit_days().alias("t"), dates.on_time_flag().alias("on_time")
    )
    lines = items.select("order_id", "seller_id", "freight_value").join(d, "order_id")
    g = lines.groupBy("seller_id").agg(
        F.expr("count(1) AS total_orders"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("t").alias("_s"),
        F.count("t").alias("_k"),
        F.sum("on_time").alias("_o"),
        F.expr("sum(CAST(round(freight_value * 100) AS BIGINT)) AS _f"),
    )
    joined = g.join(sellers.select("seller_id", "seller_city", "seller_state"), "seller_id")
    return joined.select(
        "seller_id",
        "seller_city",
        "seller_state",
        "total_orders",
        "distinct_orders",
        round_ratio("_s", "_k").alias("avg_transit_days"),
        pct_2dp("_o", "total_orders").alias("on_time_rate_pct"),
        (F.col("total_orders") - F.col("_o")).alias("late_orders"),
        from_cents("_f").alias("total_freight"),
        mean_cents_2dp("_f", "total_orders").alias("avg_freight"),
    ).orderBy(F.desc("total_orders"))


EARTH_RADIUS_KM = 6371


def _distance_km(a: str, b: str) -> str:
    """Great-circle distance between two places, columns ``<name>_lat`` and ``<name>_lng`` in degrees."""
    half = "power(sin(radians({0}_{2} - {1}_{2}) / 2), 2)".format
    chord = f"{half(a, b, 'lat')} + cos(radians({a}_lat)) * cos(radians({b}_lat)) * {half(a, b, 'lng')}"
    return f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0D, {chord})))"


def _delivered_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered lines summed per order and seller: lines, freight, and the order's punctuality and transit time."""
    per_seller = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(cents("freight_value")).alias("freight")
    )
    heads = delivered_orders(orders).select(
        "order_id", "customer_id", dates.on_time_flag().alias("on_time"), dates.transit_days().alias("days")
    )
    return per_seller.join(heads, "order_id").selectExpr(
        "seller_id",
        "customer_id",
        "lines",
        "freight",
        "lines * on_time AS on_time",
        "lines * days AS days",
        "IF(days IS NULL, 0, lines) AS timed",
    )


LINE_SUMS = ["lines", "freight", "on_time", "days", "timed"]


def _summed(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in LINE_SUMS])


def freight_by_distance(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, centroids: DataFrame, band_km: int = 500
) -> DataFrame:
    """Freight, transit time and punctuality of delivered lines by the distance they travel.

    ``centroids`` has the place of each zip prefix (``_zip``, ``lat``, ``lng``). A band
    includes its start; lines without a known seller, customer or place have none.
    Lines are summed per seller and zip prefix before they meet sellers, and per pair
    of zip prefixes before distances are taken.
    """
    to = customers.selectExpr("customer_id", "customer_zip_code_prefix AS to_zip")
    by_seller = _summed(_delivered_lines(items, orders).join(to, "customer_id", "left"), "seller_id", "to_zip")
    from_ = sellers.selectExpr("seller_id", "seller_zip_code_prefix AS from_zip")
    routes = _summed(by_seller.join(from_, "seller_id", "left"), "from_zip", "to_zip")
    for end in ("from", "to"):
        place = centroids.selectExpr(f"_zip AS {end}_zip", f"lat AS {end}_lat", f"lng AS {end}_lng")
        routes = routes.join(place, f"{end}_zip", "left")
    band = f"CAST(floor(({_distance_km('from', 'to')}) / {band_km}) * {band_km} AS INT) AS band_start_km"
    return _summed(routes.selectExpr(band, *LINE_SUMS), "band_start_km").select(
        "band_start_km",
        F.col("lines").alias("line_count"),
        mean_cents_2dp("freight", "lines").alias("avg_freight"),
        round_ratio("days", "timed").alias("avg_transit_days"),
        pct_2dp("on_time", "lines").alias("on_time_rate_pct"),
    )


def seller_route_lateness(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivered lines, punctuality and transit time from each seller state to each customer state.

    Lines of unknown sellers or customers are left out; an unknown state is a value.
    """
    to = customers.select("customer_id", "customer_state")
    by_seller = _summed(_delivered_lines(items, orders).join(to, "customer_id"), "seller_id", "customer_state")
    routes = _summed(by_seller.join(sellers.select("seller_id", "seller_state"), "seller_id"), "seller_state", "customer_state")
    return routes.select(
        "seller_state",
        "customer_state",
        F.col("lines").alias("delivered_lines"),
        pct_2dp("on_time", "lines").alias("on_time_rate_pct"),
        round_ratio("days", "timed").alias("avg_transit_days"),
    )
