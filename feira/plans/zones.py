"""Zone jobs: raw -> bronze -> silver -> gold marts, each a sequence of full-overwrite writes.

Each zone reads only what the zone before it wrote. Every job returns a small
DataFrame with one row per written table and its row count, observed while the
table was written. Independent tables of a step are written by a few concurrent
Spark jobs. The revenue lines of the three segments come from one write, with a
folder for each segment; the marketing tables share a small summary of their base.
"""

from __future__ import annotations

from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feira.operators import accounting as ac
from feira.operators import logistics as lg
from feira.operators import marketing as mk
from feira.operators import quality as dq
from feira.operators.cleaning import Silver
from feira.sources import schemas
from feira.sources.tables import COMPRESSION, CSV_OPTIONS, RawTables, read_csv, read_zone, run_dir, shared_dir, write_table

BRONZE = list(schemas.BRONZE_NAMES.values())
SILVER = list(Silver.NAMES)
#: Tables of revenue lines, each the folder of one segment inside ``revenue_lines``.
REVENUE = {"revenue_delivered": "delivered", "revenue_in_transit": "in_transit", "revenue_excluded": "excluded"}
ACCOUNTING = [
    *REVENUE,
    "monthly_revenue",
    "payment_breakdown",
    "installments_by_type",
    "payments_by_customer_state",
    "payments_by_customer_region",
    "revenue_by_seller_state",
    "top_sellers",
    "revenue_by_category",
]
LOGISTICS = ["delivery_delays", "performance_by_state", "freight_costs", "seller_performance"]
MARKETING = [
    "satisfaction_overall",
    "satisfaction_by_lateness",
    "top_categories",
    "geo_clients",
    "monthly_trend",
    "loyalty_by_person",
    "monthly_acquisition",
    "nps_by_category",
    "category_seasonality",
    "category_penetration",
    "category_affinity",
]


class StepFailed(RuntimeError):
    """A zone step failed; the message names the step and the table."""


WRITERS = 4


def _report(spark: SparkSession, counts: dict[str, int], zone: str | None = None) -> DataFrame:
    """One row per written table with the row count observed while writing it."""
    rows = [((zone,) if zone else ()) + (name, int(n)) for name, n in counts.items()]
    schema = ("zone string, " if zone else "") + "table_name string, row_count bigint"
    return spark.createDataFrame(rows, schema)


def _write_one(name: str, df: DataFrame, root: str, step: str, write=write_table) -> int:
    seen = Observation(f"{step}-{name}")
    try:
        write(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{root}/{name}")
    except Exception as e:
        raise StepFailed(f"{step}: writing {name} failed: {e}") from e
    return seen.get["rows"]


def _write_all(tables: dict[str, DataFrame], root: str, step: str, writers: int = WRITERS, write=write_table) -> dict[str, int]:
    """Write independent tables, up to ``writers`` Spark jobs at a time; return their row counts.

    Small writes are dominated by scheduling latency, so running a few
    concurrently keeps the cluster busy; each write is still one ordinary job.
    """
    with ThreadPoolExecutor(max_workers=max(1, writers)) as pool:
        futures = {name: pool.submit(_write_one, name, df, root, step, write) for name, df in tables.items()}
        done, waiting = wait(futures.values(), return_when=FIRST_EXCEPTION)
        for f in waiting:  # a table failed: those not begun yet stay unwritten
            f.cancel()
        for f in done:
            f.result()
        return {name: f.result() for name, f in futures.items()}


class _Bronze:
    """Written bronze tables exposed under the raw attribute names, read on first use."""

    ATTRS = {
        "orders": "orders",
        "customers": "customers",
        "items": "order_items",
        "payments": "order_payments",
        "reviews": "order_reviews",
        "products": "products",
        "sellers": "sellers",
        "geolocation": "geolocation",
        "translation": "product_category_name_translation",
    }

    def __init__(self, spark: SparkSession, root: str):
        self._zone = read_zone(spark, root, BRONZE)

    def __getattr__(self, attr: str) -> DataFrame:
        if attr not in self.ATTRS:
            raise AttributeError(attr)
        return self._zone[self.ATTRS[attr]]


def _read_bronze(spark: SparkSession, bronze_root: str) -> _Bronze:
    return _Bronze(spark, bronze_root)


def _bronze(spark: SparkSession, raw_root: str, bronze_root: str, fmt: str = "parquet") -> dict[str, int]:
    raw = RawTables(spark, raw_root, fmt)
    return _write_all({schemas.BRONZE_NAMES[n]: raw.table(n) for n in schemas.RAW}, bronze_root, "bronze")


def _silver(spark: SparkSession, bronze_root: str, silver_root: str) -> dict[str, int]:
    return _write_all(Silver.from_raw(_read_bronze(spark, bronze_root)).tables(), silver_root, "silver")


def read_silver(spark: SparkSession, silver_root: str) -> Silver:
    """The written silver tables of a folder."""
    return Silver.from_tables(read_zone(spark, silver_root, SILVER))


def _write_revenue(lines: DataFrame, gold_root: str) -> dict[str, int]:
    """Write the revenue lines once, split by segment; return the row count of each segment's table."""
    seen = Observation("gold_accounting-revenue_lines")
    counts = [F.count_if(F.col("segment") == segment).alias(name) for name, segment in REVENUE.items()]
    try:
        lines.observe(seen, *counts).write.mode("overwrite").partitionBy("segment").parquet(
            f"{gold_root}/revenue_lines", compression=COMPRESSION
        )
        counted = {name: seen.get[name] for name in REVENUE}
        for name in (n for n in REVENUE if not counted[n]):  # a segment without rows is a table too
            write_table(lines.drop("segment").limit(0), _revenue_path(gold_root, name))
    except Exception as e:
        raise StepFailed(f"gold_accounting: writing revenue_lines failed: {e}") from e
    return counted


def _revenue_path(gold_root: str, name: str) -> str:
    return f"{gold_root}/revenue_lines/segment={REVENUE[name]}"


def read_gold(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    """One written table of a mart by its name, those of revenue lines included."""
    return spark.read.parquet(_revenue_path(gold_root, name) if name in REVENUE else f"{gold_root}/{name}")


def _gold_accounting(spark: SparkSession, s: Silver, gold_root: str) -> dict[str, int]:
    lines = ac.revenue_lines(s.items, s.orders)
    counts = _write_revenue(lines, gold_root)
    delivered = spark.read.schema(lines.schema).parquet(f"{gold_root}/revenue_lines").where("segment = 'delivered'")
    counts.update(
        _write_all(
            {
                "monthly_revenue": ac.monthly_revenue(delivered),
                "payment_breakdown": ac.payment_breakdown(s.payments),
                "installments_by_type": ac.installments_by_type(s.payments),
                "payments_by_customer_state": ac.payments_by_customer_state(s.payments, s.orders, s.customers),
                "revenue_by_seller_state": ac.revenue_by_seller_state(s.items, s.sellers),
                "top_sellers": ac.top_sellers(s.items, s.orders, s.sellers),
                "revenue_by_category": ac.revenue_by_category(s.items, s.products, s.translation),
            },
            gold_root,
            "gold_accounting",
        )
    )
    by_state = spark.read.parquet(f"{gold_root}/payments_by_customer_state")
    counts.update(
        _write_all(
            {"payments_by_customer_region": ac.payments_by_customer_region(by_state)}, gold_root, "gold_accounting"
        )
    )
    return {n: counts[n] for n in ACCOUNTING}


def _gold_logistics(spark: SparkSession, s: Silver, gold_root: str) -> dict[str, int]:
    return _write_all(
        {
            "delivery_delays": lg.delivery_delays(s.orders),
            "performance_by_state": lg.performance_by_state(s.orders, s.customers),
            "freight_costs": lg.freight_costs(s.items),
            "seller_performance": lg.seller_performance(s.orders, s.items, s.sellers),
        },
        gold_root,
        "gold_logistics",
    )


def _gold_marketing(spark: SparkSession, s: Silver, gold_root: str, base: DataFrame | None = None) -> dict[str, int]:
    if base is None:
        shared_dir(spark)
        base = mk.base_summary(mk.order_lines_base(s)).checkpoint()
    return _write_all(
        {
            "satisfaction_overall": mk.satisfaction_overall(s.reviews, s.orders),
            "satisfaction_by_lateness": mk.satisfaction_by_lateness(base),
            "top_categories": mk.top_categories(base),
            "geo_clients": mk.geo_clients(base),
            "monthly_trend": mk.monthly_trend(base),
            "loyalty_by_person": mk.loyalty_by_person(mk.orders_base(s)),
            "monthly_acquisition": mk.monthly_acquisition(mk.delivered_heads(s.orders, s.customers)),
            "nps_by_category": mk.nps_by_category(base),
            "category_seasonality": mk.category_seasonality(base),
            "category_penetration": mk.category_penetration(base),
            "category_affinity": mk.category_affinity(s.items, s.products, s.translation),
        },
        gold_root,
        "gold_marketing",
    )


def build_bronze(spark: SparkSession, raw_root: str, bronze_root: str, fmt: str = "parquet") -> DataFrame:
    """Store the nine raw tables unchanged as bronze Parquet tables (full overwrite)."""
    return _report(spark, _bronze(spark, raw_root, bronze_root, fmt))


def build_silver(spark: SparkSession, bronze_root: str, silver_root: str) -> DataFrame:
    """Clean the bronze tables into the nine silver tables (full overwrite)."""
    return _report(spark, _silver(spark, bronze_root, silver_root))


def build_gold_accounting(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Write the eleven accounting tables from written silver tables.

    The three tables of revenue lines are the folders ``revenue_lines/segment=...``
    of one write. Monthly revenue is computed from the written delivered lines and
    the regions from the written state table.
    """
    return _report(spark, _gold_accounting(spark, read_silver(spark, silver_root), gold_root))


def build_gold_logistics(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Write the four logistics tables from written silver tables."""
    return _report(spark, _gold_logistics(spark, read_silver(spark, silver_root), gold_root))


def build_gold_marketing(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Write the eleven marketing tables; a small summary of the joined base is built once and shared."""
    return _report(spark, _gold_marketing(spark, read_silver(spark, silver_root), gold_root))


def refresh(spark: SparkSession, raw_root: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Run bronze, silver and the three gold marts in order; report every table written.

    Stops at the first failing step and raises :class:`StepFailed` naming it.
    A rerun overwrites every table, so it gives the same tables as a clean run.
    """
    bronze, silver, gold = f"{out_root}/bronze", f"{out_root}/silver", f"{out_root}/gold"
    steps = [
        ("bronze", lambda: _bronze(spark, raw_root, bronze, fmt)),
        ("silver", lambda: _silver(spark, bronze, silver)),
        ("gold_accounting", lambda: _gold_accounting(spark, read_silver(spark, silver), f"{gold}/accounting")),
        ("gold_logistics", lambda: _gold_logistics(spark, read_silver(spark, silver), f"{gold}/logistics")),
        ("gold_marketing", lambda: _gold_marketing(spark, read_silver(spark, silver), f"{gold}/marketing")),
    ]
    rows = []
    for zone, run in steps:
        try:
            counts = run()
        except StepFailed:
            raise
        except Exception as e:
            raise StepFailed(f"{zone} failed: {e}") from e
        rows += [(zone, name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "zone string, table_name string, row_count bigint")


# --- valid and quarantined rows, and loads from CSV ------------------------------


def quarantine(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each table split into valid and quarantined rows; return one row per quarantined row.

    One pass over a table writes both. Rows stand in folders by the columns that break
    a rule, so files hold the table's own columns alone; see :func:`read_valid` and
    :func:`read_quarantined`. Tables without an identifying column are left out.
    """
    judged = {name: dq.with_broken_columns(tables[name], name) for name in dq.ROW_IDS if name in tables}
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        list(pool.map(lambda t: judged[t].write.partitionBy("broken_columns").parquet(f"{out_root}/{t}"), judged))
    found = [
        read_quarantined(spark, out_root, name, df.schema).select(
            F.lit(name).alias("table_name"), F.col(dq.ROW_IDS[name]).cast("string").alias("row_id"), "broken_columns"
        )
        for name, df in judged.items()
    ]
    return reduce(DataFrame.unionByName, found)


def _split_rows(spark: SparkSession, out_root: str, name: str, schema) -> DataFrame:
    schema = schema or dq.with_broken_columns(spark.createDataFrame([], schemas.RAW[name]), name).schema
    return spark.read.schema(schema).parquet(f"{out_root}/{name}")


def read_valid(spark: SparkSession, out_root: str, name: str, schema=None) -> DataFrame:
    """Rows of a split table that break no rule, with the columns of the raw table."""
    return _split_rows(spark, out_root, name, schema).where("broken_columns IS NULL").drop("broken_columns")


def read_quarantined(spark: SparkSession, out_root: str, name: str, schema=None) -> DataFrame:
    """Rows of a split table that break a rule, with ``broken_columns``. Only their folders are read."""
    return _split_rows(spark, out_root, name, schema).where("broken_columns IS NOT NULL")


def write_reviews_csv(reviews: DataFrame, path: str) -> None:
    """Export reviews as CSV files that :func:`ingest_reviews_csv` reads back unchanged."""
    options = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""', "lineSep": "\n", "header": "true"}
    spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    reviews.write.options(**options, **spaces, timestampNTZFormat=CSV_OPTIONS["timestampNTZFormat"]).csv(path)


def ingest_reviews_csv(spark: SparkSession, source: str, bronze_path: str) -> DataFrame:
    """Load review exports from CSV into the bronze reviews table, which is returned.

    Records end with a line feed. Commas, doubled quotes and line breaks of any kind
    inside quotes stay part of the text; an empty field is NULL and a quoted empty one
    is empty text.
    """
    write_table(read_csv(spark, source, schemas.ORDER_REVIEWS, line_sep="\n", keep_empty=True), bronze_path)
    return spark.read.schema(schemas.ORDER_REVIEWS).parquet(bronze_path)


# --- jobs over a folder of raw tables --------------------------------------------


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables of ``root`` to bronze; one row per bronze table with its row count."""
    return build_bronze(spark, root, f"{run_dir(spark, 'bronze')}/bronze")


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables of ``root`` through bronze to silver; one row per silver table."""
    out = run_dir(spark, "silver")
    build_bronze(spark, root, f"{out}/bronze")
    return build_silver(spark, f"{out}/bronze", f"{out}/silver")


def _through_silver(spark: SparkSession, root: str, job: str) -> str:
    out = run_dir(spark, job)
    build_bronze(spark, root, f"{out}/bronze")
    build_silver(spark, f"{out}/bronze", f"{out}/silver")
    return out


def gold_accounting_build(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables of ``root`` to silver, then the accounting mart; one row per gold table."""
    out = _through_silver(spark, root, "accounting")
    return build_gold_accounting(spark, f"{out}/silver", f"{out}/gold")


def gold_logistics_build(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables of ``root`` to silver, then the logistics mart; one row per gold table."""
    out = _through_silver(spark, root, "logistics")
    return build_gold_logistics(spark, f"{out}/silver", f"{out}/gold")


def gold_marketing_build(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables of ``root`` to silver, then the marketing mart; one row per gold table."""
    out = _through_silver(spark, root, "marketing")
    return build_gold_marketing(spark, f"{out}/silver", f"{out}/gold")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """All zones from the raw tables of ``root``; one row per written table (44 rows)."""
    return refresh(spark, root, run_dir(spark, "refresh"))
