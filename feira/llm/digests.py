"""Quartile bucket digests: short fingerprints whose difference tells how alike two texts are.

Byte triplets are hashed into buckets and counted. The digest holds, per bucket,
the quartile its count falls in, and the text's length on a logarithmic scale.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feira.llm.batches import pieces, stored

BUCKETS = 256
#: Offsets of the triplets taken at each byte of a text.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
#: Difference score at which two texts count as wholly unlike.
MOST = 320


def digest(text: bytes) -> bytes:
    """One byte for the length, then two bits a bucket: the quartile of its triplet count.

    Equal texts have equal digests. Texts of under five bytes are padded with
    zero bytes, so the empty text has a digest too.
    """
    data = np.frombuffer(text.ljust(5, b"\0"), np.uint8).astype(np.uint32)
    n = len(data) - 4
    counts = np.zeros(BUCKETS, np.int64)
    for salt, (a, b, c) in enumerate(TRIPLETS, 1):
        mixed = data[a : a + n] * np.uint32(0x9E3779B1) ^ data[b : b + n] * np.uint32(0x85EBCA77)
        mixed ^= data[c : c + n] * np.uint32(0xC2B2AE3D) + np.uint32(salt)
        mixed *= np.uint32(0x27D4EB2F)
        counts += np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(quartiles, counts, "left").astype(np.uint8).reshape(-1, 4)
    packed = codes @ np.array([64, 16, 4, 1], np.uint8)
    return bytes([min(255, round(8 * np.log2(len(text) + 1)))]) + packed.astype(np.uint8).tobytes()


def _code_differences() -> np.ndarray:
    """Score between any two packed bytes: per code 1, 2 or, from first to last quartile, 6."""
    codes = np.arange(256)[:, None] >> np.array([6, 4, 2, 0]) & 3
    apart = np.abs(codes[:, None] - codes[None]).astype(np.int64)
    return np.where(apart == 3, 6, apart).sum(axis=2)


_DIFFERENCES = _code_differences()


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, falling with the difference score to 0 at ``MOST``."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    score = _DIFFERENCES[x[1:], y[1:]].sum() + abs(int(x[0]) - int(y[0]))
    return 1 - min(int(score), MOST) / MOST


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of the following one."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


_RESULT = (
    "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(text: str, own: bytes, following: str, next_digest: bytes) -> tuple:
    changed = edited(text, following).encode()
    changed_digest = digest(changed)
    return (
        len(text),
        hashlib.sha256(changed).hexdigest(),
        own.hex(),
        changed_digest.hex(),
        likeness(own, changed_digest),
        likeness(own, next_digest),
    )


def neighbour_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digest of each document, of its edited text, and their likeness to it and to the next document.

    The next document is the one with the next higher id (after the last, the
    first); the edited text ends in that document's start. Null texts count as
    empty. Null ids come first; rows with the same id follow each other in the
    order of their texts. A single document is its own next one.

    Documents are sorted by range, so a partition holds neighbours. Only the
    first and last document of each partition meet again in a second, small step.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    done = StructType.fromDDL(f"id {id_type}, {_RESULT}")
    schema = StructType.fromDDL(f"id {id_type}, {_RESULT}, part int, first string, last string")

    def within(batches):
        import pyarrow as pa
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, part = to_arrow_schema(schema), TaskContext.get().partitionId()
        before = first = None
        for batch in batches:
            for piece in pieces(batch, "text"):
                out = []
                for key, text in zip(piece.column("id").to_pylist(), piece.column("text").to_pylist(), strict=True):
                    now = (key, text, digest(text.encode()))
                    if before:
                        out.append((before[0], *_compare(*before[1:], text, now[2]), None, None, None))
                    else:
                        first = text
                    before = now
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema=arrow)
        if before:
            row = (before[0], *[None] * 6, part, first, before[1])
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema=arrow)

    found = stored(
        rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(within, schema), "digests"
    )
    ends = found.where("part is not null").select("id", "part", "first", "last")
    # One short row for each partition decides which partition comes next; the texts join by its number.
    order = ends.select("part").selectExpr(
        "part as before", "coalesce(lead(part) over (order by part), min(part) over ()) as part"
    )
    following = order.join(ends.select("part", F.col("first").alias("following")), "part").select("before", "following")

    def between(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text, after = row["last"], row["following"]
                values = _compare(text, digest(text.encode()), after, digest(after.encode()))
                out.append(dict(zip(done.names, (row["id"], *values))))
            yield pa.RecordBatch.from_pylist(out, schema=to_arrow_schema(done))

    joined = ends.join(following, F.col("part") == F.col("before")).select("id", "last", "following")
    result = found.where("part is null").select(*done.names).unionByName(joined.mapInArrow(between, done))
    return result.withColumnRenamed("id", id_col)
