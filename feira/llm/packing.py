"""Pack token pieces into sequences of fixed capacity by patterns of few pieces.

Only the number of pieces of each length matters for the plan. So the plan is
made from that histogram, whose size doesn't depend on the corpus, and Spark
applies it to every piece: the piece's rank among those of its length tells its
sequence and place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from feira.llm.batches import pieces as cut
from feira.llm.batches import stored
from feira.llm.tokens import ENCODED_BYTES, encoder


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Every choice of two or three of the lengths that fills a sequence; two have a 0 in front."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    first = np.append(0, lengths)
    found = []
    for a in first.tolist():
        b = lengths[(lengths >= a) & (2 * lengths <= capacity - a)]
        b = b[there[capacity - a - b]]
        found.append(np.stack([np.full(len(b), a), b, capacity - a - b], axis=1))
    return np.concatenate(found)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern that best add up to the histogram.

    Multiplicative updates keep every count non-negative and never raise the
    squared error.
    """
    there = patterns > 0
    target = np.where(there, histogram[patterns], 0).sum(axis=1).astype(float)
    counts = np.full(len(patterns), histogram.sum() / max(1, 3 * len(patterns)))
    for _ in range(rounds if len(patterns) else 0):
        made = np.bincount(patterns.ravel(), np.repeat(counts, 3), minlength=len(histogram))
        counts *= target / np.maximum(np.where(there, made[patterns], 0).sum(axis=1), 1e-12)
    return counts


def best_fit(histogram: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Best-fit decreasing over a histogram: (number of sequences, their lengths).

    Sequences with the same content are one group, so the work depends on the
    number of different lengths and not of pieces.
    """
    groups: dict[int, list[tuple[int, list[int]]]] = {capacity: []}
    free: list[int] = []

    def put(room: int, n: int, content: list[int]) -> None:
        if not groups.setdefault(room, []) and room < capacity:
            insort(free, room)
        groups[room].append((n, content))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        while left:
            k = bisect_left(free, length)
            room = free[k] if k < len(free) else capacity
            n, content = groups[room].pop() if room < capacity else (left, [])
            if room < capacity and not groups[room]:
                free.pop(k)
            each = min(room // length, left)
            used = min(n, left // each)
            put(room - each * length, used, content + [length] * each)
            left -= used * each
            if n > used and room < capacity:
                put(room, n - used, content)
    return [g for same in groups.values() for g in same]


def plan(histogram: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences for a histogram of piece lengths, as (number of sequences, their lengths).

    Patterns that fill a sequence are repeated as the least-squares fit says,
    rounded so that the fractions carry over from pattern to pattern. Best fit
    packs what is left. Where best fit alone needs fewer sequences, it is taken.
    """
    lengths = np.flatnonzero(histogram)
    patterns = full_patterns(lengths[lengths < capacity], capacity)
    counts = repeat_counts(patterns, histogram)
    order = np.argsort(-counts, kind="stable")
    whole = np.diff(np.floor(np.cumsum(counts[order]) + 0.5), prepend=0).astype(np.int64)
    left, out = histogram.copy(), []
    for pattern, n in zip(patterns[order[whole > 0]].tolist(), whole[whole > 0].tolist()):
        content = [x for x in pattern if x]
        n = min(n, *(int(left[x]) // content.count(x) for x in content))
        if n:
            out.append((n, content))
            for x in content:
                left[x] -= n
    out += best_fit(left, capacity)
    alone = best_fit(histogram, capacity)
    return min(out, alone, key=lambda groups: sum(n for n, _ in groups))


class Places:
    """Where each piece goes: by its length and its rank among the pieces of that length."""

    STEP = 1 << 48

    def __init__(self, groups: list[tuple[int, list[int]]]):
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for n, content in groups:
            offset = 0
            for length in content:
                first = taken.get(length, 0)
                rows.append((length * self.STEP + first, sequence - first, offset))
                taken[length] = first + n
                offset += length
            sequence += n
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        self.first, self.shift, self.offset = table.T.copy()

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        at = np.searchsorted(self.first, length * self.STEP + rank, "right") - 1
        return self.shift[at] + rank, self.offset[at]


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end: int = 0,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents as token pieces: ids and ``end``, cut only where longer than ``capacity``.

    Null texts count as empty and give one piece that holds just ``end``. Also
    returns ``part`` and ``rank``, the piece's number among those of its length in
    its part.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    ddl = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, rank bigint"
    schema = StructType.fromDDL(ddl + (", ids array<int>" if with_ids else ""))

    def run(batches):
        from pyspark import TaskContext

        words, seen, part = encoder(tokenizer), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for rows in cut(batch, "text", ENCODED_BYTES):
                ids, bounds = words.encode(rows.column("text"), end)
                sizes = np.diff(bounds)
                n = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                length = np.minimum(capacity, sizes[doc] - start)
                order = np.argsort(length, kind="stable")
                group = np.searchsorted(length[order], length[order], "left")
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - group + seen[length[order]]
                seen += np.bincount(length, minlength=capacity + 1)
                first = bounds[doc] + start
                data = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
                columns = [
                    rows.column("doc_id").take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(sums, pa.int64()),
                    pa.array(np.full(len(doc), part, np.int32)),
                    pa.array(rank),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)).astype(np.int32)), pa.array(ids)))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``length``, ``part`` and ``rank`` as :func:`token_pieces`
    returns them, and must read the same each time, as a stored table does. An
    empty table gives an empty result. Equal lengths are interchangeable, so a
    length that a third of all pieces have is no hot spot: ranks come from counts
    per part. These are sent to every executor, some 20 KB for each part, so that the
    pieces stay where they are and their ids are neither shuffled nor sorted.
    """
    counts = pieces.groupBy("length", "part").count()
    before = counts.selectExpr(
        "length",
        "part",
        "coalesce(sum(count) over (partition by length order by part rows between unbounded preceding and 1 preceding), 0) as before",
    )
    by_part = before.groupBy("part").agg(F.expr("map_from_entries(collect_list(struct(length, before))) AS before"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).toLocalIterator():  # at most `capacity` rows
        histogram[length] = n
    places = pieces.sparkSession.sparkContext.broadcast(Places(plan(histogram, capacity)))
    kept = [c for c in pieces.columns if c not in ("part", "rank")]
    schema = StructType([pieces.schema[c] for c in kept]).add("sequence_id", LongType()).add("offset", LongType())

    def place(batches):
        for batch in batches:
            length, rank, earlier = (batch.column(c).to_numpy() for c in ("length", "rank", "before"))
            sequence, offset = places.value.of(length, rank + earlier)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], names=schema.names
            )

    ranked = pieces.join(F.broadcast(by_part), "part").select(*kept, "rank", F.expr("before[length] AS before"))
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, **options) -> DataFrame:
    """Encode, cut and pack whole documents; see :func:`token_pieces` and :func:`pack`."""
    return pack(stored(token_pieces(docs, tokenizer, capacity, **options), "pieces"), capacity)
