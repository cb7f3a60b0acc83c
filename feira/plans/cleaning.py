"""Silver table jobs: each returns one clean table built from the raw tables of ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.plans.inputs import silver


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders with delivery columns."""
    return silver(spark, root).orders


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Clean customers."""
    return silver(spark, root).customers


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Clean order items."""
    return silver(spark, root).items


def silver_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Clean reviews."""
    return silver(spark, root).reviews


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Clean products."""
    return silver(spark, root).products


def silver_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Clean sellers."""
    return silver(spark, root).sellers


def silver_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """One geolocation point per zip prefix."""
    return silver(spark, root).geolocation
