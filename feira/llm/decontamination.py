"""Benchmark decontamination: find benchmark passages in documents with suffix arrays.

Each task turns a few megabytes of its documents into a shard, sorts the shard's
suffixes and binary-searches every suffix of the benchmark in it. A benchmark
holds few texts, so it travels to the documents; documents never move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, StringType

from feira.llm.batches import annotate, free_name, stored

#: Words of benchmark text that one pass over the documents looks for; a larger benchmark takes more passes.
PASS_WORDS = 500_000
#: Distinct words of one pass: word ids are unsigned 16-bit integers and 0 stands for every other word.
#: Benchmark texts of more words are looked for in parts.
PASS_VOCABULARY = 65_000

#: Lower-cases A-Z, keeps digits, letters and all bytes of non-ASCII characters, and makes the rest a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

MATCHES = ArrayType(
    StructType([StructField("item_id", StringType()), StructField("start", LongType()), StructField("length", LongType())])
)


def words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split() if text else []


class Probes:
    """Benchmark texts of one pass: their vocabulary and the distinct windows to look for.

    A window is ``length`` consecutive words of a text, or the whole text where it
    has fewer. ``group`` numbers the texts that hold a window: windows of one group
    have the same texts, listed in ``texts``, and the same number of words.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], length: int):
        self.names = [name for name, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        self.length = length
        keys, item, size = [], [], []
        for k, (_, text) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text]
            n = min(length, len(ids))
            for i in range(len(ids) - n + 1):
                window = np.zeros(length, np.uint16)
                window[:n] = ids[i : i + n]
                keys.append(window)
                item.append(k)
                size.append(n)
        windows = np.array(keys, np.uint16).reshape(-1, length)
        _, first, same = np.unique(suffix_keys(windows), return_index=True, return_inverse=True)
        windows, self.size = windows[first], np.array(size, np.int64)[first]
        owners = np.unique(np.stack([same, np.array(item, np.int64)]), axis=1)
        holders = np.split(owners[1], np.flatnonzero(np.diff(owners[0])) + 1) if len(first) else []
        groups: dict[tuple, int] = {}
        self.group = np.array(
            [groups.setdefault((n, *texts.tolist()), len(groups)) for n, texts in zip(self.size.tolist(), holders)], np.int64
        )
        self.texts = [np.array(texts, np.int64) for _, *texts in groups]
        above = np.where(np.arange(length) < self.size[:, None], windows, 0xFFFF).astype(np.uint16)
        self.low, self.high = suffix_keys(windows), suffix_keys(above)
        #: First words of the windows, up to four, by their number: suffixes that start otherwise match nothing.
        self.stems = {
            n: np.unique(stem_codes(windows[np.minimum(self.size, 4) == n].T, n)) for n in set(np.minimum(self.size, 4))
        }


def suffix_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word ids as byte strings that sort in the order of the words."""
    width = rows.shape[1] if rows.ndim == 2 else 1
    return np.ascontiguousarray(rows.astype(">u2")).view(f"S{2 * width}").reshape(-1)


def stem_codes(columns, n: int) -> np.ndarray:
    """The first ``n`` (at most four) word ids of each suffix in one 64-bit integer."""
    code = np.zeros(len(columns[0]), np.uint64)
    for k in range(n):
        code = (code << np.uint64(16)) | columns[k].astype(np.uint64)
    return code


def find(documents: list[list[bytes]], probes: Probes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Longest verbatim matches between a shard of documents and the benchmark.

    Returns arrays (document, start, length, item), in words. Binary search finds
    every place of every benchmark window. Places that follow each other and share
    an item are one longer match, so that a match never costs more than the words
    it covers, however often they repeat.
    """
    span = probes.length
    sizes = np.fromiter(map(len, documents), np.int64, len(documents))
    firsts = np.concatenate([[0], np.cumsum(sizes + 1)])  # each document ends with a 0, which matches nothing
    ids = np.zeros(firsts[-1] + span, np.uint16)
    look_up = probes.vocabulary.get
    for start, text in zip(firsts.tolist(), documents):
        ids[start : start + len(text)] = np.fromiter(map(look_up, text, repeat(0)), np.uint16, len(text))
    candidates = []
    for n, stems in probes.stems.items():
        at = np.flatnonzero(ids[: len(ids) - span])
        for k in range(1, n):
            at = at[ids[at + k] != 0]
        codes = stem_codes([ids[at + k] for k in range(n)], n)
        found = np.minimum(np.searchsorted(stems, codes), len(stems) - 1)
        candidates.append(at[stems[found] == codes])
    suffixes = np.unique(np.concatenate(candidates)) if candidates else np.zeros(0, np.int64)
    if not len(suffixes):
        return (np.zeros(0, np.int64),) * 4
    keys = suffix_keys(np.lib.stride_tricks.sliding_window_view(ids, span)[suffixes])
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]  # the shard's suffix array
    low, high = np.searchsorted(keys, probes.low, "left"), np.searchsorted(keys, probes.high, "right")
    counts = high - low
    window = np.repeat(np.arange(len(counts)), counts)
    place = suffixes[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    # Runs of places first, for all items of a group at once; then each item's runs that touch.
    group, size = probes.group[window], probes.size[window]
    order = np.lexsort((place, group))
    place, group, size = place[order], group[order], size[order]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(group) != 0) | (np.diff(place) != 1)
    begin = np.flatnonzero(new)
    if not len(begin):
        return (np.zeros(0, np.int64),) * 4
    first, last, size, texts = place[begin], place[np.append(begin[1:], len(place)) - 1], size[begin], group[begin]
    held = [probes.texts[g] for g in texts.tolist()]
    run = np.repeat(np.arange(len(held)), np.fromiter(map(len, held), np.int64, len(held)))
    item = np.concatenate(held)
    order = np.lexsort((first[run], item))
    run, item = run[order], item[order]
    new = np.ones(len(run), bool)
    new[1:] = (np.diff(item) != 0) | (first[run[1:]] != last[run[:-1]] + 1)
    begin = np.flatnonzero(new)
    start, end = first[run[begin]], last[run[np.append(begin[1:], len(run)) - 1]] + size[run[begin]]
    document = np.searchsorted(firsts, start, "right") - 1
    return document, start - firsts[document], end - start, item[begin]


def parts(text: list[bytes], length: int) -> Iterator[list[bytes]]:
    """The text in parts of at most ``PASS_VOCABULARY`` words that hold each window of ``length`` words once."""
    for start in range(0, max(1, len(text) - length + 1), PASS_VOCABULARY - length + 1):
        yield text[start : start + PASS_VOCABULARY]


def passes(items: Iterable[tuple[str, list[bytes]]], length: int) -> Iterator[Probes]:
    """The benchmark in groups of texts that one pass can look for."""
    group, total, vocabulary = [], 0, set()
    for name, text in ((name, part) for name, text in items for part in parts(text, length)):
        if group and (total + len(text) > PASS_WORDS or len(vocabulary | set(text)) > PASS_VOCABULARY):
            yield Probes(group, length)
            group, total, vocabulary = [], 0, set()
        group.append((name, text))
        total += len(text)
        vocabulary |= set(text)
    yield Probes(group, length)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``bench_words`` and ``bench_matches`` to each document (columns of ``docs`` with these names are replaced).

    ``bench_words`` is the document's number of words; ``bench_matches`` lists the
    longest verbatim matches with benchmark texts of at least ``window`` words (or
    of the whole text where it is shorter), as item, first word and length in
    words. Null texts have no words and no matches, nor have null or empty
    benchmark texts; repeated documents each get their own matches. Items without an
    id are listed as one item with an empty id. Benchmark texts
    of over ``PASS_VOCABULARY`` words are cut into overlapping parts, and a match
    across a cut is listed for both. ``keep`` names the columns of ``docs`` to
    return (all by default).

    The benchmark is read in groups of bounded size. Each group is one pass over
    the documents, which then store what they have found so far.
    """
    added = ["bench_words", "bench_matches"]
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in added]
    before = free_name(docs, "bench_before")
    rows = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.col(item_text_col).cast("binary"))
    items = ((name, words(bytes(text) if text else None)) for name, text in rows.toLocalIterator())
    out, found = docs, False
    for probes in passes(((n, t) for n, t in items if t), window):
        sent = docs.sparkSession.sparkContext.broadcast(probes)
        if found:
            out = stored(out, "benchmark-pass").withColumnRenamed("bench_matches", before)

        def make(sent=sent):
            def match(texts):
                split, probes = [words(t) for t in texts], sent.value
                matches = [[] for _ in texts]
                for d, start, length, item in zip(*(x.tolist() for x in find(split, probes))):
                    matches[d].append({"item_id": probes.names[item], "start": start, "length": length})
                return [list(map(len, split)), matches]

            return match

        new = [StructField("bench_words", LongType()), StructField("bench_matches", MATCHES)]
        out = annotate(out, text_col, [*dict.fromkeys([*keep, text_col]), *([before] if found else [])], new, make)
        if found:
            out = out.withColumn("bench_matches", F.concat(before, "bench_matches")).drop(before)
        found = True
    return out.select(*keep, *added)


def hit_words(matches: str = "bench_matches") -> Column:
    """Number of document words inside any match (matches may overlap)."""
    return F.expr(
        f"""aggregate(array_sort(transform({matches}, m -> struct(m.start as a, m.start + m.length as b))),
              struct(0L as n, 0L as upto),
              (s, m) -> struct(s.n + greatest(0L, m.b - greatest(m.a, s.upto)) as n, greatest(s.upto, m.b) as upto),
              s -> s.n)"""
    )


def contaminated(share: int = 20) -> Column:
    """True where matches cover at least one word in ``share``."""
    hit = hit_words()
    return (hit > 0) & (hit * share >= F.col("bench_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    taken = [c for c in docs.columns if c.lower() in ("bench_words", "bench_matches")]
    own = docs.withColumnsRenamed({c: free_name(docs, f"own_{c}") for c in taken})
    clean = benchmark_matches(own, benchmark, **options).where(~contaminated())
    return clean.select(*own.columns).toDF(*docs.columns)
