"""Data-quality and enrichment jobs over the raw tables of ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.operators import enrichment as en
from feira.operators import quality as dq
from feira.plans import zones
from feira.plans.inputs import raw, silver
from feira.sources.tables import run_dir, write_table


def completeness_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL rates of key and required columns against their limits."""
    return dq.completeness_check(raw(spark, root).all())


def validity_check(spark: SparkSession, root: str) -> DataFrame:
    """Percent of values passing each documented validity rule."""
    return dq.validity_check(raw(spark, root).all())


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Match rate of each documented reference between raw tables."""
    return dq.referential_integrity(raw(spark, root).all())


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate keys per raw table."""
    return dq.key_uniqueness(raw(spark, root).all())


def item_sequence_check(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose item numbers are not exactly 1 to n."""
    return dq.item_sequence_check(raw(spark, root).items)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Completeness, validity, integrity and uniqueness in one table, stored in a folder of this run."""
    t = raw(spark, root).all()
    stats = dq.table_stats(t)
    report = dq.quality_report(
        dq.completeness_check(t, stats=stats),
        dq.validity_check(t, stats=stats),
        dq.referential_integrity(t),
        dq.key_uniqueness(t),
    )
    path = f"{run_dir(spark, 'quality')}/quality_report"
    write_table(report, path)
    return spark.read.schema(report.schema).parquet(path)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments differ from price plus freight by more than one cent."""
    s = silver(spark, root)
    return en.payment_reconciliation(s.items, s.payments)


def anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Documented anomaly flags per clean order."""
    s = silver(spark, root)
    return en.anomaly_flags(s.orders, s.items, s.products, s.reviews)


def normalize_places(spark: SparkSession, root: str) -> DataFrame:
    """Normalised zip, city and state of raw customers and sellers."""
    r = raw(spark, root)
    return en.normalize_places(r.customers, r.sellers)


def geo_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Clean customers with their zip prefix's mean coordinates."""
    s = silver(spark, root)
    return en.geo_enrich(s.customers, raw(spark, root).geolocation)


def seller_geo_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Clean sellers with their zip prefix's mean coordinates."""
    s = silver(spark, root)
    return en.seller_geo_enrich(s.sellers, raw(spark, root).geolocation)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders with their item totals."""
    s = silver(spark, root)
    return en.order_totals(s.orders, s.items)


def price_outlier_trim(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines without the top 1% of prices (exact nearest rank)."""
    return en.price_outlier_trim(silver(spark, root).items)


def approx_price_trim(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines without roughly the top 1% of prices."""
    return en.approx_price_trim(silver(spark, root).items)


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    """Recognised revenue, orders and mean order value per person."""
    s = silver(spark, root)
    return en.customer_value(s.orders, s.customers, s.items)


def city_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Recognised revenue, orders and mean order value per customer state and city."""
    s = silver(spark, root)
    return en.city_revenue(s.orders, s.customers, s.items)


def cohort_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Cohort size, second-purchase rate and lifetime revenue per acquisition month."""
    s = silver(spark, root)
    return en.cohort_metrics(s.orders, s.customers, s.items)


def approx_monthly_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per purchase month."""
    s = silver(spark, root)
    return en.approx_monthly_buyers(s.orders, s.customers)


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split the raw tables into valid and quarantined rows, and list the quarantined ones."""
    return zones.quarantine(spark, raw(spark, root).all(), f"{run_dir(spark, 'quarantine')}/tables")
