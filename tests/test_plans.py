"""Plan shape: no Python in the jobs, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from feira.plans.catalog import jobs

BATCH = {n: f for n, f in jobs().items() if not n.endswith(("_build", "_ingest", "_refresh"))}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", sorted(BATCH))
def test_no_python_and_no_cartesian_product(spark, root, name):
    text = plan_text(BATCH[name](spark, root))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "CartesianProduct" not in text


def test_scan_reads_only_needed_columns(spark, root):
    text = plan_text(BATCH["payment_breakdown"](spark, root))
    assert "ReadSchema: struct<payment_type:string,payment_value:double>" in text


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize(
    "name,join_key",
    [("revenue_by_seller_state", "seller_id"), ("top_sellers", "seller_id"), ("revenue_by_category", "product_id")],
)
def test_lines_are_aggregated_before_meeting_the_dimension(spark, root, no_broadcast, name, join_key):
    text = BATCH[name](spark, root)._jdf.queryExecution().executedPlan().toString()
    join_line = next(line for line in text.split("\n") if "Join" in line and f"[{join_key}" in line)
    below = text.split(join_line, 1)[1]
    partial = f"HashAggregate(keys=[{join_key}"
    assert partial in below, f"{name}: lines reach the {join_key} join without being aggregated"
