"""Structured Streaming jobs over folders of arriving export files.

* :func:`ingest_orders` appends arriving order files to the bronze orders table
  through Spark's file sink, whose commit log makes every file count exactly once
  across restarts.
* :func:`upsert_orders` merges each micro-batch into the silver orders table
  by order_id with the survivor rule of silver orders; a batch writes its own
  orders alone, and reading resolves them.
* :func:`stream_monthly_revenue` and :func:`stream_satisfaction` keep a mart
  current while two streams arrive in any order: the streams are unioned and
  aggregated per order in the state store (late rows are never dropped, since no
  watermark is set), and each trigger recomputes the small mart from that state.

All jobs take their checkpoint folder as an argument; reusing it on a rerun
resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import dates
from feira.functions.money import cents, from_cents, round_ratio
from feira.functions.text import parse_score
from feira.operators.cleaning import LATEST_DELIVERY, delivery_features, keep_one_per_key
from feira.sources import schemas

RAW_ORDER_COLUMNS = [f.name for f in schemas.ORDERS.fields]
MONTHLY_REVENUE = "month string, product_revenue double, freight_total double, total_revenue double"
SATISFACTION = "avg_score double, review_count bigint"


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files arriving in ``source``, under a declared schema.

    The folder is created when it does not exist yet, so a job can start before
    the first file of one of its inputs has arrived.
    """
    fs, path = _hadoop_fs(spark, source)
    if not fs.exists(path):
        fs.mkdirs(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _read_or(spark: SparkSession, path: str, schema, empty_rows=()) -> DataFrame:
    """The Parquet table at ``path``, or ``empty_rows`` under ``schema`` before its first write."""
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame(list(empty_rows), schema)


def _run(writer, once: bool) -> None:
    q = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        q.awaitTermination()


def ingest_orders(
    spark: SparkSession,
    source: str,
    bronze_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Append arriving order files to the bronze orders table, values untouched.

    With ``once`` the job processes what has arrived and stops; otherwise it keeps
    running. Returns the bronze table as committed so far.
    """
    stream = read_stream(spark, source, schemas.ORDERS, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    _run(writer, once)
    return _read_or(spark, bronze_path, schemas.ORDERS)


# --- keyed upsert into silver orders -------------------------------------------


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _part(table_root: str, kind: str, batch_id: int) -> str:
    return f"{table_root}/{kind}={batch_id:020d}"


def table_parts(spark: SparkSession, table_root: str, before: int | None = None) -> list[str]:
    """Folders that make up an upserted table: its latest whole version and all batches after that.

    Only finished writes count (they hold a _SUCCESS marker). ``before`` leaves out
    that batch and all later ones.
    """
    fs, root = _hadoop_fs(spark, table_root)
    found = []
    for status in fs.listStatus(root) if fs.exists(root) else []:
        kind, _, number = status.getPath().getName().partition("=")
        if kind in ("batch", "whole") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append((int(number), kind))
    found = sorted(x for x in found if before is None or x[0] < before)
    first = max((x for x in found if x[1] == "whole"), default=(-1, ""))
    return [_part(table_root, kind, n) for n, kind in found if (n, kind) >= first]


def latest_orders(rows: DataFrame) -> DataFrame:
    """The surviving raw row of each order.

    The survivor is the greatest row under the silver ordering, so merging is
    associative, commutative and idempotent: any batch split, any arrival order
    and any replay give the same table.
    """
    clean = rows.select(*RAW_ORDER_COLUMNS).dropna(subset=["order_id", "customer_id"])
    return keep_one_per_key(clean, ["order_id"], LATEST_DELIVERY, whole=True)


def _stored_orders(spark: SparkSession, table_root: str, before: int | None = None) -> DataFrame:
    parts = table_parts(spark, table_root, before)
    if not parts:
        return spark.createDataFrame([], schemas.ORDERS)
    return spark.read.schema(schemas.ORDERS).parquet(*parts)


def read_upserted(spark: SparkSession, table_root: str) -> DataFrame:
    """Silver orders as upserted so far: the survivors of the whole version and the batches after it."""
    return delivery_features(latest_orders(_stored_orders(spark, table_root)))


def upsert_orders(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    merge_every: int = 50,
) -> DataFrame:
    """Merge arriving raw order files, batch by batch, into the silver orders table.

    A micro-batch writes only its own survivors, under its number, so its work
    follows what arrived; a replay after a failure overwrites the same folder with
    the same rows. Reading resolves the survivors among all batches. Every
    ``merge_every`` batches one writes the whole table, which bounds what a read
    has to merge. Of the folders this run wrote, those older than the whole
    version before the latest are then deleted; readers may still use that one.
    Returns the table as merged so far.
    """
    written: dict[int, str] = {}

    def merge(batch: DataFrame, batch_id: int) -> None:
        whole = batch_id > 0 and batch_id % merge_every == 0
        rows = batch.select(*RAW_ORDER_COLUMNS)
        if whole:
            rows = rows.unionByName(_stored_orders(spark, table_root, before=batch_id))
        written[batch_id] = _part(table_root, "whole" if whole else "batch", batch_id)
        latest_orders(rows).write.mode("overwrite").parquet(written[batch_id])
        if whole:
            for old in [n for n in written if n < batch_id - merge_every]:
                fs, folder = _hadoop_fs(spark, written.pop(old))
                fs.delete(folder, True)

    stream = read_stream(spark, source, schemas.ORDERS, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), once)
    return read_upserted(spark, table_root)


# --- marts kept current from two streams ---------------------------------------


def _order_state_row() -> Column:
    """The raw order as a struct ordered like the silver survivor rule."""
    others = [c for c in RAW_ORDER_COLUMNS if c != "order_id"]
    return F.struct(*LATEST_DELIVERY, *[c for c in others if c not in LATEST_DELIVERY])


def _orders_part(orders: DataFrame, extra: dict[str, Column]) -> DataFrame:
    clean = orders.dropna(subset=["order_id", "customer_id"])
    return clean.select("order_id", _order_state_row().alias("o"), *[v.alias(k) for k, v in extra.items()])


def _overwrite_each_trigger(view, out_path: str):
    def sink(snapshot: DataFrame, batch_id: int) -> None:
        view(snapshot).write.mode("overwrite").parquet(out_path)

    return sink


def monthly_revenue_view(per_order: DataFrame) -> DataFrame:
    """Monthly recognised revenue from per-order state (survivor row and line sums)."""
    delivered = per_order.where((F.col("o.order_status") == "delivered") & (F.col("lines") > 0))
    g = delivered.groupBy(dates.month_label(F.col("o.order_purchase_timestamp")).alias("month")).agg(
        F.sum("p").alias("_p"), F.sum("f").alias("_f")
    )
    return g.select(
        "month",
        from_cents("_p").alias("product_revenue"),
        from_cents("_f").alias("freight_total"),
        from_cents(F.col("_p") + F.col("_f")).alias("total_revenue"),
    ).orderBy("month")


def stream_monthly_revenue(
    spark: SparkSession,
    orders_source: str,
    items_source: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Keep delivered revenue per purchase month current as order and item files arrive.

    An order's lines may arrive before or after the order, and late rows count in
    their own month. The state holds one row per order: its survivor row and its
    line sums in cents.
    """
    zero = F.lit(0).cast("bigint")
    orders = _orders_part(
        read_stream(spark, orders_source, schemas.ORDERS, max_files_per_trigger),
        {"p": zero, "f": zero, "lines": zero},
    )
    items = read_stream(spark, items_source, schemas.ORDER_ITEMS, max_files_per_trigger).dropna(
        subset=["order_id", "product_id"]
    )
    lines = items.select(
        "order_id",
        F.lit(None).cast(orders.schema["o"].dataType).alias("o"),
        cents("price").alias("p"),
        F.coalesce(cents("freight_value"), zero).alias("f"),
        F.lit(1).cast("bigint").alias("lines"),
    )
    per_order = orders.unionByName(lines).groupBy("order_id").agg(
        F.max("o").alias("o"), F.sum("p").alias("p"), F.sum("f").alias("f"), F.sum("lines").alias("lines")
    )
    writer = (
        per_order.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_trigger(monthly_revenue_view, out_path))
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, once)
    return _read_or(spark, out_path, MONTHLY_REVENUE)


def satisfaction_view(per_order: DataFrame) -> DataFrame:
    """Mean score and review count over reviews of delivered orders, from per-order state."""
    delivered = per_order.where(F.col("o.order_status") == "delivered")
    return delivered.agg(
        round_ratio(F.sum("ss"), F.sum("sn")).alias("avg_score"),
        F.coalesce(F.sum("ids"), F.lit(0)).cast("bigint").alias("review_count"),
    )


def stream_satisfaction(
    spark: SparkSession,
    orders_source: str,
    reviews_source: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Keep the delivered-order satisfaction figures current as review and order files arrive."""
    zero = F.lit(0).cast("bigint")
    orders = _orders_part(
        read_stream(spark, orders_source, schemas.ORDERS, max_files_per_trigger),
        {"ss": zero, "sn": zero, "ids": zero},
    )
    reviews = read_stream(spark, reviews_source, schemas.ORDER_REVIEWS, max_files_per_trigger).where(
        F.col("order_id").isNotNull()
    )
    score = parse_score(F.col("review_score"))
    rows = reviews.select(
        "order_id",
        F.lit(None).cast(orders.schema["o"].dataType).alias("o"),
        F.coalesce(score.cast("bigint"), zero).alias("ss"),
        F.when(score.isNotNull(), 1).otherwise(0).cast("bigint").alias("sn"),
        F.when(F.col("review_id").isNotNull(), 1).otherwise(0).cast("bigint").alias("ids"),
    )
    per_order = orders.unionByName(rows).groupBy("order_id").agg(
        F.max("o").alias("o"), F.sum("ss").alias("ss"), F.sum("sn").alias("sn"), F.sum("ids").alias("ids")
    )
    writer = (
        per_order.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_trigger(satisfaction_view, out_path))
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, once)
    return _read_or(spark, out_path, SATISFACTION, [(None, 0)])
