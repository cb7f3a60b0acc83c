"""Edge inputs: empty tables for every job, and raw CSV exports through the zones."""

from __future__ import annotations

import pytest

from feira.plans.catalog import jobs
from feira.plans.zones import refresh
from feira.sources import schemas

ZONE_JOBS = {"bronze_ingest", "silver_build", "gold_accounting_build", "gold_logistics_build", "gold_marketing_build"}
BATCH = {n: f for n, f in jobs().items() if n not in ZONE_JOBS and n != "full_refresh"}


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in schemas.RAW.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", sorted(BATCH))
def test_every_job_runs_on_empty_tables(spark, empty_root, name):
    rows = BATCH[name](spark, empty_root).collect()
    if name in {"affinity_histogram", "category_affinity", "order_facts", "monthly_revenue", "top_sellers"}:
        assert rows == []


def test_refresh_from_csv_exports(spark, data_dir, scratch):
    src = str(data_dir / "sf0.001")
    csv_root = f"{scratch}/raw"
    for name, schema in schemas.RAW.items():
        (
            spark.read.schema(schema)
            .parquet(f"{src}/{name}.parquet")
            .write.option("header", "true")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(f"{csv_root}/{name}.csv")
        )

    def counts(df):
        return {(r["zone"], r["table_name"]): r["row_count"] for r in df.collect()}

    from_csv = counts(refresh(spark, csv_root, f"{scratch}/a", fmt="csv"))
    from_parquet = counts(refresh(spark, src, f"{scratch}/b"))
    assert len(from_csv) == 44
    assert from_csv == from_parquet
    a = spark.read.parquet(f"{scratch}/a/gold/accounting/monthly_revenue").orderBy("month").collect()
    b = spark.read.parquet(f"{scratch}/b/gold/accounting/monthly_revenue").orderBy("month").collect()
    assert a == b


def test_rerun_gives_identical_tables(spark, data_dir, scratch):
    src = str(data_dir / "sf0.001")
    out = f"{scratch}/lake"
    first = refresh(spark, src, out).collect()
    tables = {t: sorted(spark.read.parquet(f"{out}/silver/{t}").collect()) for t in ("orders", "customers", "products")}
    second = refresh(spark, src, out).collect()
    assert sorted(first) == sorted(second)
    for t, rows in tables.items():
        assert sorted(spark.read.parquet(f"{out}/silver/{t}").collect()) == rows
