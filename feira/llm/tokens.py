"""Token ids: a fast encoder for whole documents, and token files that allow selective reads."""

from __future__ import annotations

import unicodedata
import zlib
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from feira.llm.batches import pieces
from feira.sources.tables import run_dir

#: Distinct words whose ids a Python worker remembers, and how many of them, the first it met and so mostly the
#: common ones, it keeps when there are more.
CACHED_WORDS, KEPT_WORDS = 400_000, 250_000
#: Bytes of text encoded at once.
ENCODED_BYTES = 2 << 20


def _printable_bytes() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a visible character: itself, or the next unused one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_PRINTABLE = _printable_bytes()


class Encoder(dict):
    """Encodes texts as a word-level tokenizer does, once for each distinct word.

    It serves tokenizers that drop white space and never join what white space
    separates. It maps each word (bytes between white space) to a number;
    ``starts`` and ``sizes`` tell where the word's ids stand in ``ids``. Words of
    letters, with a full stop or comma after them or not, go straight to the
    vocabulary's merges; all others go through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.new: list[bytes] = []
        self[b""] = 0  # what stands before white space at the start of a text, and after it at the end
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def forget(self, kept: int) -> None:
        """Forget all but the first ``kept`` words."""
        for word in list(islice(self, kept, None)):
            del self[word]
        self.starts, self.sizes = self.starts[:kept].copy(), self.sizes[:kept].copy()
        self.ids = self.ids[: self.sizes.sum()].copy()

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def _merged(self, word: str) -> tuple[int, ...]:
        """Ids of a lower-case word of letters, or of a single mark."""
        written = word if word.isascii() else word.encode().decode("latin-1").translate(_PRINTABLE)
        return tuple([t.id for t in self.merges.tokenize(written)])

    def _learn(self) -> None:
        plain = unicodedata.normalize("NFC", b" ".join(self.new).decode()).lower().split(" ")
        letters, found, rest = {}, [], []
        marks = {".": self._merged("."), ",": self._merged(",")}
        for k, word in enumerate(plain):
            mark = word[-1] if word[-1] in ".," else ""
            core = word[:-1] if mark else word
            ids = letters.get(core)
            if ids is None:
                if not core.isalpha() or "ς" in core:  # a capital sigma's lower case depends on its place
                    rest.append(k)
                    found.append(())
                    continue
                ids = letters[core] = self._merged(core)
            found.append(ids + marks[mark] if mark else ids)
        for k in rest:  # one by one: a batch takes threads, each with memory of its own
            found[k] = self.tokenizer.encode(self.new[k].decode(), add_special_tokens=False).ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))])
        self.new.clear()

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, each text followed by ``end``; and the bounds of each text.

        Each distinct word of the texts is looked up once. Above ``CACHED_WORDS`` words the
        rarer ones are forgotten first.
        """
        if len(self) > CACHED_WORDS:
            self.forget(KEPT_WORDS)
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        found = split.flatten().dictionary_encode()
        distinct = found.dictionary.view(pa.binary()).to_pylist()
        numbers = np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))
        if self.new:
            self._learn()
        words = numbers[found.indices.to_numpy()]
        sizes = self.sizes[words]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        bounds = ends[split.offsets.to_numpy()]
        source = np.repeat(self.starts[words] - ends[:-1], sizes) + np.arange(ends[-1])
        out = np.insert(self.ids[source], bounds[1:], end)
        return out, bounds + np.arange(len(bounds))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This Python worker's encoder for a tokenizer file, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


# --- token files -------------------------------------------------------------------

#: Parquet settings of a token file. Ids are a list column with dictionary encoding;
#: metadata columns use delta encoding. Small pages with an index and row groups of
#: bounded size let a reader fetch single documents or single columns.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(1 << 18),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def write_tokens(
    docs: DataFrame, tokenizer: str, path: str | None = None, end: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> str:
    """Encode every document, append the id ``end`` to each, and write token files in ascending order of ids.

    Returns the folder. A row holds ``doc_id``, ``part`` (number of its file, in
    order), ``start_in_part`` (ids before it in that file), ``n_tokens`` and
    ``ids``. Null texts count as empty and hold just ``end``. Null document ids
    come first; rows with the same id stay next to each other, ordered by text.
    """
    path = path or run_dir(docs.sparkSession, "tokens")
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = StructType.fromDDL(f"doc_id {id_type}, part int, start_in_part bigint, n_tokens int, ids array<int>")

    def encode(batches):
        from pyspark import TaskContext

        part, total, words = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        for batch in batches:
            for piece in pieces(batch, "text", ENCODED_BYTES):
                ids, bounds = words.encode(piece.column("text"), end)
                columns = [
                    piece.column("doc_id"),
                    pa.array(np.full(len(piece), part, np.int32)),
                    pa.array(total + bounds[:-1]),
                    pa.array(np.diff(bounds).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                ]
                total += len(ids)
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, schema).write.options(**LAYOUT).parquet(path)
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder with ``start``, the number of ids in all documents before each.

    Spark reads only the columns and row groups that a query asks for.
    """
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row for each file: a running total over them is small at any size of corpus.
    before = parts.selectExpr("part", "coalesce(sum(n) over (order by part rows between unbounded preceding and 1 preceding), 0) as before")
    return rows.join(F.broadcast(before), "part").selectExpr(
        "doc_id", "before + start_in_part as start", "cast(n_tokens as bigint) as n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in tokens.columns if c != "ids"]
    schema = StructType([tokens.schema[c] for c in kept]).add("ids_crc32", LongType())

    def sums(batches):
        for batch in batches:
            lists = batch.column("ids")
            bounds = lists.offsets.to_numpy().tolist()
            data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(crc, pa.int64())], names=schema.names)

    return tokens.mapInArrow(sums, schema)
