"""Incremental refresh: bring all zones up to date from newly arrived exports.

A load holds rows of any of the nine raw tables. Applying it never reads earlier
exports again:

* bronze, and the clean tables that keep every row, get a folder for each load;
* clean tables with one row per key are merged from their last version and the new
  rows, since the surviving row is the greatest, whatever arrived first;
* orders' customers and lines' categories are joined once and stored for all marts;
* the marketing summary, which joins six tables, is corrected by the difference that
  touched orders make; all marts are then written from stored tables.

Clean tables with rows of orders, and those joins, are stored in buckets by order: the
many joins and groupings by order then move no rows between tasks.

The ledger names the loads applied. Its entry is written last, in one file, so a load
that stopped half-way doesn't count: the same load applied again writes the same
folders anew. Readers keep the last complete version all the while.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.operators import marketing as mk
from feira.operators.cleaning import Silver
from feira.plans import zones
from feira.sources import schemas
from feira.sources.tables import Buckets, exists, write_table

LEDGER = "load int, load_id string, zone string, table_name string, row_count bigint, buckets int"
#: Clean tables with one row per key; the others keep every row.
KEYED = ("orders", "customers", "products", "sellers", "geolocation")
#: Clean tables stored in buckets by order.
BY_ORDER = ("orders", "order_items", "payments", "reviews")
#: The customer of each order that has one, and all lines with their category. ``changed`` marks rows whose
#: customer, product or category name came with the last load.
JOINED = {
    "customers": "order_id string, customer_unique_id string, customer_state string, changed boolean",
    "order_items": "order_id string, order_item_id int, product_id string, price double, product_category_name string, changed boolean",
}
MARTS = {"accounting": zones.ACCOUNTING, "logistics": zones.LOGISTICS, "marketing": zones.MARKETING}
SUMMARY_KEYS = ["customer_state", "category_english", "is_late", "order_purchase_timestamp"]

_RAW_OF = {bronze: raw for raw, bronze in schemas.BRONZE_NAMES.items()}
#: Clean table -> bronze table of the same rows.
_BRONZE_OF = {name: zones._Bronze.ATTRS[attr] for name, attr in Silver.NAMES.items()}


@dataclass(frozen=True)
class Lake:
    """The stored tables of a folder after a number of loads (0: none yet)."""

    spark: SparkSession
    root: str
    loads: int
    buckets: Buckets | None = None  # given while a load is applied; tables are read without their buckets otherwise

    def bronze(self, name: str) -> DataFrame:
        """Raw rows of all loads."""
        return self._all_loads(f"bronze/{name}", schemas.RAW[_RAW_OF[name]])

    def silver_table(self, name: str) -> DataFrame:
        raw = _RAW_OF[_BRONZE_OF[name]]
        build = Silver.BUILDERS[Silver.NAMES[name]]
        schema = build(self.spark.createDataFrame([], schemas.RAW[raw])).schema
        if self.buckets and self.loads and name in BY_ORDER:
            if name in KEYED:
                return self.buckets.read(f"{self.root}/silver/{name}/version={self.loads}", schema)
            return self.buckets.read_parts(f"{self.root}/silver/{name}", schema, "load", list(range(1, self.loads + 1)))
        if name not in KEYED:
            return self._all_loads(f"silver/{name}", schema)
        return self._read([f"silver/{name}/version={self.loads}"] if self.loads else [], schema)

    @cached_property
    def silver(self) -> Silver:
        """The clean tables."""
        return Silver.from_tables({name: self.silver_table(name) for name in Silver.NAMES})

    def joined(self, name: str) -> DataFrame:
        """A table of :data:`JOINED`."""
        return self.buckets.read(f"{self.root}/joined/{name}/version={self.loads}", T.StructType.fromDDL(JOINED[name]))

    def silver_with(self, *joined: str) -> Silver:
        """The clean tables, those named taken from the stored joins."""
        tables = {name: self.silver._get(attr) for name, attr in Silver.NAMES.items()}
        return Silver.from_tables(tables | {name: self.joined(name) for name in joined})

    def gold(self, mart: str, name: str) -> DataFrame:
        """A table of a mart (accounting, logistics or marketing)."""
        return zones.read_gold(self.spark, f"{self.root}/gold/version={self.loads}/{mart}", name)

    def summary(self) -> DataFrame:
        """The marketing summary; see :func:`feira.operators.marketing.base_summary`."""
        return self.spark.read.parquet(f"{self.root}/summary/version={self.loads}")

    def _all_loads(self, table: str, schema) -> DataFrame:
        return self._read([f"{table}/load={k}" for k in range(1, self.loads + 1)], schema)

    def _read(self, folders: list[str], schema) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Loads applied so far, each with the number of rows in every table after it."""
    path = f"{root}/ledger"
    return spark.read.schema(LEDGER).parquet(path) if exists(spark, path) else spark.createDataFrame([], LEDGER)


def open_lake(spark: SparkSession, root: str) -> Lake:
    """The tables as the last complete load left them."""
    return Lake(spark, root, ledger(spark, root).agg(F.coalesce(F.max("load"), F.lit(0))).first()[0])


def customers_by_order(orders: DataFrame, customers: DataFrame, new: DataFrame) -> DataFrame:
    """The customer of each order that has one; ``new`` has the customers of the load."""
    changed = new.select("customer_id").distinct().withColumn("_new", F.lit(True))
    known = orders.select("order_id", "customer_id").join(customers, "customer_id").join(changed, "customer_id", "left")
    return known.selectExpr("order_id", "customer_unique_id", "customer_state", "_new IS NOT NULL AS changed")


def lines_with_category(items: DataFrame, products: DataFrame, new: dict[str, DataFrame]) -> DataFrame:
    """All lines with the category of their product; ``new`` has the load's rows by clean table name."""
    changed = new["products"].select("product_id").distinct().withColumn("_new", F.lit(True))
    renames = new["product_category_name_translation"].select("product_category_name").distinct()
    renamed = renames.withColumn("_renamed", F.lit(True))
    named = products.join(changed, "product_id", "left").join(F.broadcast(renamed), "product_category_name", "left")
    p = named.selectExpr("product_id", "product_category_name", "_new IS NOT NULL OR _renamed IS NOT NULL AS changed")
    lines = items.select("order_id", "order_item_id", "product_id", "price").join(p, "product_id", "left")
    return lines.select("order_id", "order_item_id", "product_id", "price", "product_category_name", "changed")


def touched_orders(new: list[DataFrame], joined: list[DataFrame]) -> DataFrame:
    """Orders whose joined base may differ after a load: any row of theirs, their customer or a product is new.

    ``new`` has the load's rows of orders, and ``joined`` the tables of :data:`JOINED` after it.
    NULL stays in, as it matches no order: with a filter on the union, Spark would deal its rows anew.
    """
    parts = [df.select("order_id") for df in [*new, *(df.where("changed") for df in joined)]]
    return reduce(DataFrame.union, parts).distinct()


def _summary_of(tables: Silver, touched: DataFrame, sign: int) -> DataFrame:
    """The summary of the touched orders alone, each sum times ``sign``."""
    facts = {name: tables._get(attr) for name, attr in Silver.NAMES.items()}
    for name in ("orders", "order_items", "payments", "reviews"):
        facts[name] = facts[name].join(touched, "order_id", "left_semi")
    part = mk.base_summary(mk.order_lines_base(Silver.from_tables(facts)))
    return part.selectExpr(*SUMMARY_KEYS, *[f"{sign} * {c} AS {c}" for c in part.columns if c not in SUMMARY_KEYS])


def corrected_summary(before: Lake, after: Lake, touched: DataFrame) -> DataFrame:
    """The stored summary, less what touched orders gave before, plus what they give now."""
    now = _summary_of(after.silver_with(*JOINED), touched, 1)
    if not before.loads:
        return now
    parts = before.summary().unionByName(_summary_of(before.silver_with(*JOINED), touched, -1)).unionByName(now)
    sums = [F.sum(c).alias(c) for c in now.columns if c not in SUMMARY_KEYS]
    return parts.groupBy(*SUMMARY_KEYS).agg(*sums).where("w <> 0")  # every order has a weight: none is left there


def apply_load(spark: SparkSession, root: str, load_id: str, tables: dict[str, DataFrame], buckets: int = 24) -> DataFrame:
    """Apply one load to the tables in ``root``; return every table with its number of rows.

    ``tables`` has the load's rows by raw table name; tables left out have none. Any
    split of the rows into loads, in any order, gives the same tables as a full
    refresh from all of them. Equal rows are copies and all count. A load whose id
    stands in the ledger is skipped. One load is applied at a time.

    ``buckets`` is the number of parts that the first load deals orders over; later
    loads keep it. A task takes one part, so choose more for a shop of many gigabytes.
    """
    applied = ledger(spark, root)
    loads = open_lake(spark, root).loads
    if not applied.where(F.col("load_id") == load_id).isEmpty():
        return _row_counts(applied, loads)
    if loads:
        buckets = applied.agg(F.min("buckets")).first()[0]
        if buckets is None:
            raise ValueError(f"the tables in {root} are not stored by order: apply their loads to a new folder")
    with Buckets(spark, "order_id", buckets) as by_order:
        _apply(Lake(spark, root, loads, by_order), load_id, tables, applied)
    return _row_counts(ledger(spark, root), loads + 1)


def _apply(before: Lake, load_id: str, tables: dict[str, DataFrame], applied: DataFrame) -> None:
    spark, root, by_order, n = before.spark, before.root, before.buckets, before.loads + 1
    after = Lake(spark, root, n, by_order)
    counts = {(r.zone, r.table_name): r.row_count for r in _row_counts(applied, before.loads).collect()}

    def written(zone: str, tables: dict[str, DataFrame], folder: str, write=write_table) -> dict[str, int]:
        placed = {f"{name}/{folder}={n}": df for name, df in tables.items()}
        found = zones._write_all(placed, f"{root}/{zone}", f"load {load_id}, {zone}", write=write)
        return dict(zip(tables, found.values()))

    def add(zone: str, new: dict[str, int], before: bool) -> None:
        counts.update({(zone, t): rows + (counts.get((zone, t), 0) if before else 0) for t, rows in new.items()})

    bronze = {
        name: tables[raw].select(*schemas.RAW[raw].names) if raw in tables else spark.createDataFrame([], schemas.RAW[raw])
        for raw, name in schemas.BRONZE_NAMES.items()
    }
    add("bronze", written("bronze", bronze, "load"), before=True)
    new = {
        name: spark.read.schema(schemas.RAW[_RAW_OF[b]]).parquet(f"{root}/bronze/{b}/load={n}") for name, b in _BRONZE_OF.items()
    }
    new["orders"] = by_order.deal(new["orders"])
    clean = {name: Silver.BUILDERS[Silver.NAMES[name]](new[name]) for name in Silver.NAMES if name not in KEYED}
    merged = {}
    for name in KEYED:
        rows = before.silver_table(name).select(*new[name].columns).unionByName(new[name]) if before.loads else new[name]
        build = Silver.BUILDERS[Silver.NAMES[name]]
        merged[name] = build(rows) if name == "geolocation" else build(rows, whole=True)
    for made, folder in ((clean, "load"), (merged, "version")):
        plain = {name: df for name, df in made.items() if name not in BY_ORDER}
        dealt = {name: df if name == "orders" else by_order.deal(df) for name, df in made.items() if name in BY_ORDER}
        add("silver", written("silver", plain, folder), before=folder == "load")
        add("silver", written("silver", dealt, folder, by_order.write), before=folder == "load")

    s = after.silver
    joined = {
        "customers": customers_by_order(s.orders, s.customers, new["customers"]),
        "order_items": lines_with_category(s.items, s.products, new),
    }
    written("joined", {name: by_order.deal(df) for name, df in joined.items()}, "version", by_order.write)

    # Written as well, since two summaries and their difference are made from it.
    facts = [by_order.read(f"{root}/silver/{name}/load={n}", clean[name].schema) for name in BY_ORDER if name not in KEYED]
    by_order.write(touched_orders([new["orders"], *facts], [after.joined(name) for name in JOINED]), f"{root}/touched/load={n}")
    touched = by_order.read(f"{root}/touched/load={n}", T.StructType.fromDDL("order_id string"))
    write_table(corrected_summary(before, after, touched), f"{root}/summary/version={n}")
    gold, by_customer = f"{root}/gold/version={n}", after.silver_with("customers")
    add("gold_accounting", zones._gold_accounting(spark, by_customer, f"{gold}/accounting"), before=False)
    add("gold_logistics", zones._gold_logistics(spark, by_customer, f"{gold}/logistics"), before=False)
    marketing = zones._gold_marketing(spark, after.silver_with(*JOINED), f"{gold}/marketing", after.summary())
    add("gold_marketing", marketing, before=False)

    rows = [(n, load_id, zone, table, count, by_order.count) for (zone, table), count in counts.items()]
    spark.createDataFrame(rows, LEDGER).coalesce(1).write.mode("append").parquet(f"{root}/ledger")


def _row_counts(applied: DataFrame, load: int) -> DataFrame:
    return applied.where(F.col("load") == load).select("zone", "table_name", "row_count")
