"""Readers and writers for the raw, bronze, silver and gold zones.

A zone is a folder holding one table per sub-path. Raw tables may be Parquet
exports (``<root>/<name>.parquet``) or CSV files (``<root>/<name>.csv``); both
are read under the declared schemas of :mod:`feira.sources.schemas`. The other
zones are Parquet folders written with a full overwrite.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feira.sources import schemas

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

#: What an empty field without quotes reads as on its way to NULL; no text is equal to it. With the reader's own
#: default, the empty string, quoted empty text would turn into NULL as well.
NO_VALUE = "\0no value\0"

# Raw exports whose text fields may hold line breaks. A multi-line CSV file is read
# by one task, so the other exports are read line by line, which Spark splits.
MULTILINE_TABLES = {"order_reviews"}


def read_csv(
    spark: SparkSession, path: str, schema=None, line_sep: str | None = None, multiline: bool = True, keep_empty: bool = False
) -> DataFrame:
    """Read a CSV export: header row, comma, ``"`` as quote and escape, multi-line fields.

    With ``schema`` the columns are typed by declaration; without it they are
    inferred (one more pass over the file). A leading byte-order mark is
    skipped. ``multiline`` allows quoted fields to span lines, at the price of
    reading each file in one task. By default line ends are detected, and a CR LF inside a quoted
    field reads as LF; give ``line_sep="\r\n"`` for CR LF exports to keep such
    fields byte for byte. An empty field is NULL; with ``keep_empty``, a quoted one is
    empty text.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, "multiLine": str(multiline).lower()})
    if keep_empty:
        reader = reader.option("nullValue", NO_VALUE)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet", line_sep: str | None = None) -> DataFrame:
    """One raw table under its declared schema (``fmt`` is "parquet" or "csv")."""
    schema = schemas.RAW[name]
    if fmt == "csv":
        return read_csv(spark, f"{root}/{name}.csv", schema, line_sep, multiline=name in MULTILINE_TABLES)
    return spark.read.schema(schema).parquet(f"{root}/{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


#: Ids are random text, which Spark's default codec hardly makes smaller.
COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet, replacing whatever the path held."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)


class Buckets:
    """Parquet tables with their rows dealt by ``key`` over a fixed number of buckets.

    Joins and groupings of these tables by the key move no rows between tasks. Spark
    knows of buckets only from its catalog, so the tables are registered there until
    the ``with`` block ends. They are external tables: dropping them leaves their files.
    """

    def __init__(self, spark: SparkSession, key: str, count: int):
        self.spark, self.key, self.count = spark, key, count
        self._names: list[str] = []

    def __enter__(self) -> "Buckets":
        return self

    def __exit__(self, *_) -> None:
        for name in self._names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def deal(self, df: DataFrame) -> DataFrame:
        """The rows in one partition for each bucket, as :meth:`write` takes them best."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write a table, replacing whatever the path held."""
        df.write.insertInto(self._register(path, df.schema), overwrite=True)

    def read(self, path: str, schema: T.StructType) -> DataFrame:
        """A table written to ``path``."""
        return self.spark.table(self._register(path, schema))

    def read_parts(self, path: str, schema: T.StructType, part: str, numbers: list[int]) -> DataFrame:
        """The rows of the tables written to the folders ``<part>=<number>`` of ``path``."""
        name = self._register(path, schema, f"PARTITIONED BY ({part})", f", {part} INT")
        self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(f'PARTITION ({part} = {k})' for k in numbers)}")
        return self.spark.table(name).drop(part)

    def _register(self, path: str, schema: T.StructType, parts: str = "", part_columns: str = "") -> str:
        name = f"spark_catalog.default.buckets_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}{part_columns}) USING parquet OPTIONS (compression '{COMPRESSION}') {parts} "
            f"CLUSTERED BY (`{self.key}`) INTO {self.count} BUCKETS LOCATION '{place}'"
        )
        self._names.append(name)
        return name


class Zone(dict):
    """The Parquet tables of a zone folder, each read on first access."""

    def __init__(self, spark: SparkSession, root: str, names):
        super().__init__()
        self.spark, self.root, self.names = spark, root, list(names)

    def __missing__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise KeyError(name)
        df = self.spark.read.parquet(f"{self.root}/{name}")
        self[name] = df
        return df


def read_zone(spark: SparkSession, root: str, names) -> Zone:
    """The named Parquet tables of a zone folder (read lazily)."""
    return Zone(spark, root, names)


@dataclass
class RawTables:
    """The nine raw tables of one export folder, read lazily under declared schemas."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.root, name, self.fmt)
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @property
    def translation(self) -> DataFrame:
        return self.table("category_translation")

    def all(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in schemas.RAW}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data.

    The session's checkpoint folder (``spark.checkpoint.dir``); where none is
    configured, a folder inside the warehouse, which every executor reaches too.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return context.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder of its own for one run of ``job``, inside the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:16]}"
