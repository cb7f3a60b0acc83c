"""Input wiring shared by the jobs: raw tables of a folder and the silver tables built from them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from feira.operators.cleaning import Silver
from feira.sources.tables import RawTables


def raw(spark: SparkSession, root: str, fmt: str = "parquet") -> RawTables:
    """The nine raw tables of ``root``, read lazily under declared schemas."""
    return RawTables(spark, root, fmt)


def silver(spark: SparkSession, root: str, fmt: str = "parquet") -> Silver:
    """Silver tables derived lazily from the raw tables of ``root``."""
    return Silver.from_raw(raw(spark, root, fmt))
