"""Audit and profiling jobs over the raw tables of ``root`` (and their silver forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.operators import audits as au
from feira.plans.inputs import raw, silver
from feira.sources import schemas


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Numeric profile of raw order items."""
    return au.column_profile(raw(spark, root).items)


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per column of every raw table."""
    return au.null_audit(raw(spark, root).all())


def duplicate_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row duplicates per raw table."""
    return au.duplicate_row_audit(raw(spark, root).all())


def key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct keys per raw table."""
    return au.key_cardinality(raw(spark, root).all())


def shared_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables carrying each column name, as their files have it."""
    return au.shared_columns(spark, {name: spark.read.parquet(f"{root}/{name}.parquet") for name in schemas.RAW})


def orphan_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines whose order, product or seller does not exist."""
    r = raw(spark, root)
    return au.orphan_items(r.items, r.orders, r.products, r.sellers)


def temporal_violations(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders delivered or approved before purchase."""
    return au.temporal_violations(silver(spark, root).orders)


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-range prices, payments and scores in silver tables."""
    s = silver(spark, root)
    return au.range_violations(s.items, s.payments, s.reviews)


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders per status."""
    return au.status_distribution(silver(spark, root).orders)


def payments_per_order_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of payment rows per order."""
    return au.payments_per_order_histogram(silver(spark, root).payments)


def most_split_order(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows of the order with most payment rows."""
    return au.most_split_order(silver(spark, root).payments)


def zero_value_vouchers(spark: SparkSession, root: str) -> DataFrame:
    """Voucher payments of value zero."""
    return au.zero_value_vouchers(silver(spark, root).payments)


def sellers_per_order_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of distinct sellers per order."""
    return au.sellers_per_order_histogram(silver(spark, root).items)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of every raw table."""
    return au.table_profile(raw(spark, root).all())
