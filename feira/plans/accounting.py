"""Accounting jobs: each reads the raw tables of ``root`` and returns one mart result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.operators import accounting as ac
from feira.plans.inputs import silver


def order_segments(spark: SparkSession, root: str) -> DataFrame:
    """Revenue segment of every clean order."""
    return ac.order_segments(silver(spark, root).orders)


def revenue_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines of segmented orders, with segment, customer and purchase time."""
    s = silver(spark, root)
    return ac.revenue_lines(s.items, s.orders)


def segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Product revenue, freight and total per order segment."""
    s = silver(spark, root)
    return ac.segment_revenue(s.items, s.orders)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Recognised (delivered) revenue per purchase month."""
    s = silver(spark, root)
    return ac.monthly_revenue_from_orders(s.items, s.orders)


def monthly_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly recognised product revenue and number of months."""
    return ac.monthly_revenue_summary(monthly_revenue(spark, root))


def payment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Value, count, mean and share per payment type."""
    return ac.payment_breakdown(silver(spark, root).payments)


def installments_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean installments and transactions per payment type."""
    return ac.installments_by_type(silver(spark, root).payments)


def order_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per order: total paid, most installments and payment type set."""
    return ac.order_payment_summary(silver(spark, root).payments)


def average_basket(spark: SparkSession, root: str) -> DataFrame:
    """Mean paid per order, canceled and unavailable orders left out."""
    s = silver(spark, root)
    return ac.average_basket(s.payments, s.orders)


def basket_by_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Orders and mean basket per combination of payment types."""
    s = silver(spark, root)
    return ac.basket_by_payment_mix(s.payments, s.orders)


def payments_by_customer_state(spark: SparkSession, root: str) -> DataFrame:
    """Paid value, orders, mean basket and share per customer state."""
    s = silver(spark, root)
    return ac.payments_by_customer_state(s.payments, s.orders, s.customers)


def payments_by_customer_region(spark: SparkSession, root: str) -> DataFrame:
    """Paid value and orders per Brazilian region."""
    return ac.payments_by_customer_region(payments_by_customer_state(spark, root))


def revenue_by_seller_state(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue, count, mean price and share per seller state."""
    s = silver(spark, root)
    return ac.revenue_by_seller_state(s.items, s.sellers)


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Every seller ranked by recognised revenue."""
    s = silver(spark, root)
    return ac.top_sellers(s.items, s.orders, s.sellers)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue, count, mean price and share per product category."""
    s = silver(spark, root)
    return ac.revenue_by_category(s.items, s.products, s.translation)


def monthly_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Paid value and orders per purchase month and payment type."""
    s = silver(spark, root)
    return ac.monthly_payment_mix(s.payments, s.orders)
