"""Substring deduplication: remove every passage that already stands earlier in the corpus.

The corpus is its own reference, too large to broadcast. So its passages are dealt
into shards in such a way that equal windows of words always meet in one shard:

1. Each window goes by its anchor, the run of a few words in it with the least
   hash. Neighbouring windows with the same anchor stay together as one passage.
2. A passage equal to an earlier one is repeated as a whole. Only passages that
   share an anchor without being equal have to be compared word by word.
3. These make the shards. A shard's suffix automaton takes its passages in corpus
   order; each one first streams through it, and where the match reaches the
   window's length, its words are repeated.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from feira.llm.batches import pieces, stored

#: Bytes of text hashed at once.
HASHED_BYTES = 1 << 20
#: Passages of one anchor from which it is dealt out anew, by whole windows.
LARGE_SHARD = 2000
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHashes:
    """Hashes of any runs of a sequence, from one running sum of its weighted values (mod 2**64)."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(self._powers) <= len(values):
            size = 2 * len(values) + 1
            for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(RunHashes, name, np.cumprod(factors, dtype=np.uint64))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self._inverses[start])


def passages(texts: list[bytes | None], window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Cut texts into passages of windows with a common anchor.

    Returns arrays: text, first word, number of words, anchor's hash, passage's hash.
    """
    data = np.frombuffer(b" ".join([*(t or b"" for t in texts), b""]), np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    first, last = edges[::2], edges[1::2]
    words = RunHashes(data + np.uint64(1)).of(first, last)
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    text = np.searchsorted(ends, first, "right")
    begins = np.searchsorted(text, np.arange(len(texts)))
    runs, n = RunHashes(words), len(words) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(words) - anchor + 1)
    grams, choices = runs.of(at, at + anchor), window - anchor + 1
    least = grams[:n].copy()
    for k in range(1, choices):
        np.minimum(least, grams[k : k + n], out=least)
    place = np.zeros(n, np.int64)
    for k in range(choices - 1, -1, -1):  # of equal ones the first
        place[grams[k : k + n] == least] = k
    place += np.arange(n)
    start = np.flatnonzero(text[:n] == text[window - 1 :])  # windows within one text
    if not len(start):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    new = np.ones(len(start), bool)
    new[1:] = (place[start[1:]] != place[start[:-1]]) | (np.diff(start) != 1)
    head = np.flatnonzero(new)
    tail = start[np.append(head[1:], len(start)) - 1] + window
    head = start[head]
    return text[head], head - begins[text[head]], tail - head, least[head], runs.of(head, tail)


class SuffixAutomaton:
    """Suffix automaton of several word sequences, built one sequence after another."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, before: int, word, state: int) -> int:
        """The state for ``before``'s longest string and ``word``, parted from ``state`` if that holds longer ones."""
        if self.length[state] == self.length[before] + 1:
            return state
        part = self._state(self.length[before] + 1, self.link[state], self.next[state].copy())
        self.link[state] = part
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def add(self, words: list) -> None:
        last = 0
        for word in words:
            before = last
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            last = self._state(self.length[last] + 1, 0, {})
            while before >= 0 and word not in self.next[before]:
                self.next[before][word] = last
                before = self.link[before]
            if before >= 0:
                self.link[last] = self._split(before, word, self.next[before][word])

    def matches(self, words: list) -> list[int]:
        """Matching statistics: for each word, how many words up to it also stand together in the automaton."""
        state, size, out = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            out.append(size)
        return out


def repeated_spans(statistics: list[int], window: int) -> list[tuple[int, int]]:
    """Maximal runs of words that lie in a match of ``window`` words or more."""
    spans: list[tuple[int, int]] = []
    for end, size in enumerate(statistics, 1):
        if size >= window:
            start = end - size
            if spans and start <= spans[-1][1]:
                spans[-1] = (min(spans[-1][0], start), end)
            else:
                spans.append((start, end))
    return spans


def _numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, number, text): numbers are unique and ascend with the ids.

    Unique integer ids serve as numbers. Otherwise rows are sorted by id and text and
    numbered anew; null ids come last.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if isinstance(rows.schema["id"].dataType, IntegralType):
        total, distinct = rows.agg(F.count("*"), F.count_distinct("id")).first()
        if total == distinct:
            return rows.withColumn("number", F.col("id").cast("bigint"))
    order = [F.col("id").asc_nulls_last(), F.col("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.withColumn("number", F.monotonically_increasing_id()), "numbered")


def _compare_passages(rows: DataFrame) -> DataFrame:
    """Split passages (sorted by anchor, passage, number, start) into repeated ones and those still to compare.

    ``state`` is 1 where the passage as a whole stands earlier, 2 where another
    passage has the same anchor. All others repeat nothing and are left out.
    """
    schema = StructType.fromDDL("number bigint, start int, size int, anchor bigint, state int")

    def compare(batches):
        # Whether an anchor recurs may show only in the next batch. So its last group leaves one
        # row behind: its first while no other passage is known, else one that is `done`.
        left, done = None, False
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("number", "start", "size", "anchor", "passage", "decided")]
            if not len(batch):
                continue
            if left:
                columns = [np.concatenate(c) for c in zip(left, columns)]
            number, start, size, anchor, passage, decided = columns
            open_ = decided == 0
            same_anchor = np.append(False, (anchor[1:] == anchor[:-1]) & open_[1:] & open_[:-1])
            same = same_anchor & np.append(False, passage[1:] == passage[:-1])
            group = np.cumsum(~same_anchor) - 1
            shared = np.bincount(group, same_anchor & ~same) > 0
            shared[0] |= done
            state = np.where(same | ~open_, 1, np.where(shared[group], 2, 0)).astype(np.int32)
            told = state > 0
            told[0] &= not done
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[told]) for x in (number, start, size, anchor, state)], names=schema.names
            )
            done = bool(shared[-1] or not open_[-1])
            row = len(group) - 1 if done else np.searchsorted(group, group[-1])
            left = [c[row : row + 1] for c in columns]

    return rows.mapInArrow(compare, schema)


def repeated_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, anchor: int = 10
) -> tuple[DataFrame, DataFrame]:
    """The numbered documents, and (number, start, end) of words that repeat an earlier window."""
    rows = _numbered(docs, id_col, text_col)
    ddl = "number bigint, start int, size int, anchor bigint, passage bigint, decided int, route bigint"
    schema = StructType.fromDDL(ddl)

    def deal(batches):
        for batch in batches:
            for piece in pieces(batch, "text", HASHED_BYTES):
                texts = piece.column("text").cast(pa.binary()).to_pylist()
                numbers = piece.column("number").to_numpy()
                text, start, size, least, whole = passages(texts, window, anchor)
                number, least, whole = numbers[text], least.view(np.int64), whole.view(np.int64)
                # Copies within this batch are decided here, so a passage that many documents
                # share goes to its shard once for each batch.
                order = np.lexsort((start, number, whole, least))
                decided = np.zeros(len(order), np.int32)
                decided[order[1:]] = (least[order[1:]] == least[order[:-1]]) & (whole[order[1:]] == whole[order[:-1]])
                route = np.where(decided == 1, number, least)
                columns = (number, start.astype(np.int32), size.astype(np.int32), least, whole, decided, route)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=schema.names)

    dealt = rows.select("number", "text").mapInArrow(deal, schema)
    keys = ["route", "decided", "passage", "number", "start"]
    found = stored(_compare_passages(dealt.repartition("route").sortWithinPartitions(*keys)), "passages")

    # Passages that share an anchor: fetch their words and compare them in shards.
    open_ = found.where("state = 2")
    large = open_.groupBy("anchor").count().where(F.col("count") > LARGE_SHARD).select("anchor", F.lit(True).alias("large"))
    asked = (
        open_.join(large, "anchor", "left")
        .groupBy("number")
        .agg(F.collect_list(F.struct("start", "size", "anchor", F.coalesce("large", F.lit(False)).alias("large"))).alias("asked"))
    )
    text_schema = StructType.fromDDL("shard bigint, number bigint, start int, words binary")

    def fetch(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                words = row["text"].encode().split()
                for a in row["asked"]:
                    first, last = a["start"], a["start"] + a["size"]
                    if not a["large"]:
                        out.append((a["anchor"], row["number"], first, b" ".join(words[first:last])))
                        continue
                    for k in range(first, last - window + 1):  # equal windows still meet
                        text = b" ".join(words[k : k + window])
                        shard = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)
                        out.append((shard, row["number"], k, text))
            columns = zip(*out) if out else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=text_schema.names)

    span_schema = StructType.fromDDL("number bigint, start int, end int")

    def stream(batches):
        shard = automaton = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, automaton = row["shard"], SuffixAutomaton()
                words = row["words"].split(b" ")
                statistics = automaton.matches(words)
                spans = repeated_spans(statistics, window)
                out += [(row["number"], row["start"] + a, row["start"] + b) for a, b in spans]
                # Spans of several matches can cover a passage that still has new windows.
                if min(statistics[window - 1 :]) < window:
                    automaton.add(words)
            columns = zip(*out) if out else [[]] * 3
            types = (pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=span_schema.names)

    shards = rows.join(asked, "number").select("number", "text", "asked").mapInArrow(fetch, text_schema)
    compared = shards.repartition("shard").sortWithinPartitions("shard", "number", "start").mapInArrow(stream, span_schema)
    copies = found.where("state = 1").selectExpr("number", "start", "start + size as end")
    return rows, copies.unionByName(compared)


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, with_text: bool = True
) -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, ``kept_sha256`` and, if asked for, ``kept``.

    A word is removed if it lies in a window of ``window`` words that also starts
    earlier: in a document with a smaller id, or before in the same one. Windows
    are judged on the texts as given. ``kept`` joins the other words by one space.
    Words are what white space (space and control characters 9 to 13) separates.
    Null and empty texts have none. Rows that share an id count as documents of
    their own, in the order of their texts; null ids come last.
    """
    rows, spans = repeated_words(docs, id_col, text_col, window)
    spans = spans.groupBy("number").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    id_type = docs.schema[id_col].dataType.simpleString()
    ddl = f"id {id_type}, n_words bigint, n_removed bigint, kept_sha256 string" + (", kept string" if with_text else "")
    schema = StructType.fromDDL(ddl)

    def remove(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                out = []
                for text, found in zip(piece.column("text").cast(pa.binary()).to_pylist(), piece.column("spans").to_pylist()):
                    words, kept, at = (text or b"").split(), [], 0
                    for start, end in sorted((s["start"], s["end"]) for s in found or []):
                        kept += words[at:start]
                        at = max(at, end)
                    kept += words[at:]
                    left = b" ".join(kept)
                    out.append((len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left.decode()))
                columns = [pa.array(c) for c in zip(*out)][: len(schema) - 1]
                yield pa.RecordBatch.from_arrays([piece.column("id"), *columns], names=schema.names)

    result = rows.join(spans, "number", "left").select("id", "text", "spans").mapInArrow(remove, schema)
    return result.withColumnRenamed("id", id_col)
