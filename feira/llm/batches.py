"""Per-document Python work inside Spark tasks, in batches of bounded bytes, and stored results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from feira.sources.tables import run_dir

#: Bytes of text that one call of a per-document function gets at most (one document may be larger).
BATCH_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows whose ``column`` holds about ``limit`` bytes."""
    sizes = pc.binary_length(batch.column(column).cast(pa.large_binary())).fill_null(0).to_pylist()
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if total and total + n > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield batch.slice(start)


def annotate(
    df: DataFrame,
    text_col: str,
    keep: list[str],
    added: list[StructField],
    make: Callable[[], Callable[[list], list]],
) -> DataFrame:
    """Add columns computed in Python from the UTF-8 bytes of ``text_col``.

    ``make()`` runs once per task and returns a function from a list of texts
    (``bytes`` or None) to one list or Arrow array per added column. The result
    has the columns ``keep`` of ``df``, then the added ones. Rows are neither
    moved nor dropped.
    """
    schema = StructType([df.schema[c] for c in keep] + added)
    names = schema.names
    source = df.select(*dict.fromkeys([*keep, text_col]))

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added]
        work = make()
        for batch in batches:
            for part in pieces(batch, text_col):
                texts = part.column(text_col).cast(pa.binary()).to_pylist()
                new = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(work(texts), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *new], names=names)

    return source.mapInArrow(run, schema)


#: Row groups of stored tables: a task that writes or reads whole texts holds one at a time.
ROW_GROUP_BYTES = 32 << 20


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with a number after it where ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in (name, *(f"{name}{k}" for k in range(len(taken) + 1))) if n.lower() not in taken)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder shared by the cluster and read it back.

    This cuts the lineage: a lost executor repeats no work from before the write.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("parquet.block.size", str(ROW_GROUP_BYTES)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
