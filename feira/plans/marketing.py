"""Marketing jobs: each reads the raw tables of ``root`` and returns one mart result.

Measures over the joined base use the weighted line-grain base
(:func:`feira.operators.marketing.order_lines_base`), which equals the plain
fan-out join in every count, sum and mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.operators import baskets
from feira.operators import marketing as mk
from feira.plans.inputs import silver
from feira.sources.tables import shared_dir


def _base(spark: SparkSession, root: str) -> DataFrame:
    return mk.order_lines_base(silver(spark, root))


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return mk.orders_base(silver(spark, root))


def _summary(spark: SparkSession, root: str) -> DataFrame:
    """The small summary of the base, computed once and kept in the shared folder for several uses."""
    shared_dir(spark)
    return mk.base_summary(_base(spark, root)).checkpoint()


def _heads(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders with their person: enough for measures that ignore fan-out."""
    s = silver(spark, root)
    return mk.delivered_heads(s.orders, s.customers)


def order_facts(spark: SparkSession, root: str) -> DataFrame:
    """The joined base rows themselves (line x payment row x review row per delivered order)."""
    return mk.order_facts(silver(spark, root))


def satisfaction_overall(spark: SparkSession, root: str) -> DataFrame:
    """Mean score and review count over reviews of delivered orders."""
    s = silver(spark, root)
    return mk.satisfaction_overall(s.reviews, s.orders)


def satisfaction_by_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mean score and base rows, late against on time."""
    return mk.satisfaction_by_lateness(_orders(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Base rows, revenue and mean score per English category."""
    return mk.top_categories(_base(spark, root))


def geo_clients(spark: SparkSession, root: str) -> DataFrame:
    """Base rows, revenue and mean score per customer state."""
    return mk.geo_clients(_orders(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Base rows, revenue and mean score per purchase month."""
    return mk.monthly_trend(_orders(spark, root))


def loyalty_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of delivered orders per customer account."""
    return mk.loyalty_by_account(silver(spark, root).orders)


def loyalty_by_person(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of base rows per person."""
    return mk.loyalty_by_person(_orders(spark, root))


def loyalty_segments(spark: SparkSession, root: str) -> DataFrame:
    """People with 1, 2-3 and 4+ purchases."""
    return mk.loyalty_segments(loyalty_by_person(spark, root))


def repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """One-time against repeat people."""
    return mk.repeat_rate(loyalty_by_person(spark, root))


def monthly_acquisition(spark: SparkSession, root: str) -> DataFrame:
    """New people per month of first delivered purchase (fan-out does not change a minimum)."""
    return mk.monthly_acquisition(_heads(spark, root))


def acquisition_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Centred three-row moving average of monthly new people."""
    return mk.acquisition_moving_average(monthly_acquisition(spark, root))


def acquisition_change(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of monthly new people against the previous row."""
    return mk.acquisition_change(monthly_acquisition(spark, root))


def nps_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Net promoter score per English category with at least 50 scored rows."""
    return mk.nps_by_category(_base(spark, root))


def nps_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Ten best and ten worst categories by NPS."""
    return mk.nps_extremes(nps_by_category(spark, root))


def nps_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean NPS and counts of excellent and critical categories."""
    return mk.nps_summary(nps_by_category(spark, root))


def category_rating_bands(spark: SparkSession, root: str) -> DataFrame:
    """Score and NPS bands per category."""
    return mk.rating_bands(nps_by_category(spark, root))


def order_lines_base(spark: SparkSession, root: str) -> DataFrame:
    """The joined base at line grain, with its fan-out carried as weights."""
    return _base(spark, root)


def category_score_bands(spark: SparkSession, root: str) -> DataFrame:
    """Score band of each English category of top_categories."""
    return mk.score_bands(top_categories(spark, root), "category")


def state_score_bands(spark: SparkSession, root: str) -> DataFrame:
    """Score band of each customer state of geo_clients."""
    return mk.score_bands(geo_clients(spark, root), "customer_state")


def category_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Base rows per English category and month of year."""
    return mk.category_seasonality(_base(spark, root))


def top_category_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Seasonality of the five categories with most base rows."""
    base = _summary(spark, root)
    return mk.top_category_seasonality(base, mk.category_seasonality(base))


def category_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Share of each English category in its customer state's base rows."""
    return mk.category_penetration(_base(spark, root))


def top_categories_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest categories in each of the eight states with most revenue."""
    base = _summary(spark, root)
    return mk.top_categories_by_state(mk.geo_clients(base), mk.category_penetration(base))


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of English categories bought in the same order."""
    s = silver(spark, root)
    return mk.category_affinity(s.items, s.products, s.translation)


def affinity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-bin histogram of category pair counts."""
    return mk.affinity_histogram(category_affinity(spark, root))


def latest_period(spark: SparkSession, root: str) -> DataFrame:
    """Last month's figures and the mean monthly acquisition."""
    return mk.latest_period(monthly_trend(spark, root), monthly_acquisition(spark, root))


def kpi_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The marketing scorecard.

    Eight marts feed it. Those over the joined base share its small summary, and
    loyalty is counted at order grain.
    """
    s = silver(spark, root)
    base = _summary(spark, root)
    loyalty = mk.loyalty_by_person(mk.orders_base(s))
    nps = mk.nps_by_category(base)
    heads = mk.delivered_heads(s.orders, s.customers)
    return mk.kpi_scorecard(
        satisfaction=mk.satisfaction_overall(s.reviews, s.orders),
        lateness=mk.satisfaction_by_lateness(base),
        categories=mk.top_categories(base),
        geo=mk.geo_clients(base),
        repeat=mk.repeat_rate(loyalty),
        latest=mk.latest_period(mk.monthly_trend(base), mk.monthly_acquisition(heads)),
        nps_sum=mk.nps_summary(nps),
        affinity=mk.category_affinity(s.items, s.products, s.translation),
    )


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten products most often bought with it."""
    return baskets.product_recommendations(silver(spark, root).items)


def performance_at_order_grain(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and score per category, state and month, each order counted once."""
    return mk.performance_at_order_grain(silver(spark, root))


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Days that reviews wait for an answer, per month."""
    return mk.review_response_time(silver(spark, root).reviews)
