"""SimHash near-duplicates: fingerprints within a few bits, joined through binary tries.

Fingerprints are first cut into blocks. Two of them within ``bits`` differing bits
agree in at least one of ``bits + 1`` blocks, so each block value is the root of a
trie of its own, and one task joins a trie with itself. The links become groups by
star contraction, in Spark tables from start to end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feira.llm.batches import annotate, free_name, stored

SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Pairs of trie nodes that are followed at once.
FRONTIER = 1 << 19
#: Fingerprints under one root from which the root is split into pairs of its children.
LARGE_ROOT = 20_000


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer; 0 without words.

    A bit is set if over half of the shingles' hashes have it. A text of fewer
    words than a shingle is one shingle.
    """
    words = text.translate(_LOWER).split() if text else []
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), (ends[size - 1 :] - 1).tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a`` and ``b``; a group's label is its smallest member."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (up := labels[labels])).any():
            labels = up


def trie_groups(root: np.ndarray, prints: np.ndarray, side: np.ndarray, bits: int) -> np.ndarray:
    """Join tries with themselves: for each fingerprint, the index of its group's first member.

    ``root`` numbers the trie of each fingerprint; rows are sorted by root, side and
    fingerprint. Where a root has two sides, only pairs across them are looked
    for. A node is a range of rows with the same leading bits. Pairs of nodes go
    down together; a pair ends when its prefixes differ in over ``bits`` bits, or
    when all its fingerprints are in one group already.
    """
    n = len(prints)
    labels = np.arange(n)
    new = np.flatnonzero(np.diff(root, prepend=root[:1] - 1) != 0)
    ends = np.append(new[1:], n)
    ones_before = np.concatenate([[0], np.cumsum(side)])
    middle = ends - (ones_before[ends] - ones_before[new])
    split = (middle > new) & (middle < ends)
    pairs = np.stack([new, np.where(split, middle, ends), np.where(split, middle, new), ends, 0 * new])
    stack = [(0, pairs)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            stack += [(depth, part) for part in np.array_split(pairs, pairs.shape[1] // FRONTIER + 1, axis=1)]
            continue
        a, a_end, b, b_end, wrong = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = np.bitwise_count(prints[x] ^ prints[y]) <= bits
        if near.any():
            labels = merged(labels, x[near], y[near])
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        joined = (changes[a_end - 1] == changes[a]) & (changes[b_end - 1] == changes[b]) & (labels[a] == labels[b])
        a, a_end, b, b_end, wrong = pairs[:, ~(single | joined)]
        if not len(a):
            continue
        bit = (prints >> np.uint64(63 - depth)) & np.uint64(1)
        ones_before = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        a_mid = a_end - (ones_before[a_end] - ones_before[a])
        b_mid = b_end - (ones_before[b_end] - ones_before[b])
        other = a != b
        below = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, wrong]),
                np.stack([a_mid, a_end, b_mid, b_end, wrong]),
                np.stack([a, a_mid, b_mid, b_end, wrong + 1]),
                np.stack([a_mid, a_end, b, b_mid, wrong + 1])[:, other],
            ],
            axis=1,
        )
        a, a_end, b, b_end, wrong = below
        alive = (a < a_end) & (b < b_end) & (wrong <= bits) & ~((a == b) & (a_end - a == 1))
        stack.append((depth + 1, below[:, alive]))
    return labels


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect fingerprints within ``bits`` differing bits.

    ``prints`` has distinct values of ``print``. Not every near pair is listed: the
    links form the same groups as all near pairs, with at most one link for each
    fingerprint and block.
    """
    blocks = bits + 1
    width = -(-64 // blocks)
    rows = prints.selectExpr("print", f"explode(sequence(0, {blocks - 1})) as block").selectExpr(
        "print",
        "block",
        f"shiftrightunsigned(shiftleft(print, block * {width}), {64 - width}) as value",
        # The next four bits after the block: the children at which large roots are split.
        f"cast(shiftrightunsigned(print, case when block = {blocks - 1} then 60 else greatest(60 - (block + 1) * {width}, 0) end) & 15 as int) as child",
    )
    large = rows.groupBy("block", "value").count().where(F.col("count") > LARGE_ROOT).select("block", "value", F.lit(True).alias("large"))
    # Within `bits` differing bits, the children of a near pair differ in as few: each fingerprint meets those only.
    others = f"filter(sequence(0, 15), c -> bit_count(c ^ child) <= {bits})"
    tries = (
        rows.join(large, ["block", "value"], "left")
        .withColumn("other", F.expr(f"explode(if(large, {others}, array(child)))"))
        .selectExpr(
            "xxhash64(block, value, if(large, least(child, other), -1), if(large, greatest(child, other), -1)) as root",
            "if(large and child > other, 1, 0) as side",
            "print",
        )
    )

    def join(batches):
        carry, previous = [], None

        def links(columns):
            root, side, value = columns
            order = np.lexsort((value, side, root))
            root, side, value = root[order], side[order], value[order]
            group = trie_groups(root, value, side, bits)
            linked = group != np.arange(len(group))
            a, b = value[linked].view(np.int64), value[group[linked]].view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        # Rows come sorted by root: work on whole tries as soon as enough of them are there.
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("root", "side", "print")]
            columns[2] = columns[2].view(np.uint64)
            carry.append(columns)
            roots = columns[0]
            if sum(len(c[0]) for c in carry) >= 50_000 and len(roots) and roots[0] != roots[-1]:
                whole = [np.concatenate(x) for x in zip(*carry)]
                cut = np.searchsorted(whole[0], whole[0][-1], "left")
                yield links([x[:cut] for x in whole])
                carry = [[x[cut:] for x in whole]]
        if carry:
            yield links([np.concatenate(x) for x in zip(*carry)])

    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])
    return tries.repartition("root").sortWithinPartitions("root").mapInArrow(join, schema)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, with the smallest node that links lead to.

    Alternates the two steps of star contraction until nothing changes. Each step is
    a grouped minimum and a join, written to the shared folder.
    """
    edges = stored(links.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "links")
    def summary() -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    state = summary()
    while True:
        both = edges.unionByName(edges.selectExpr("b as a", "a as b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) as m")
        large = both.join(least, "a").where("b > a").selectExpr("b as a", "m as b").where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").selectExpr("b as a", "m as b")
        edges = stored(small.unionByName(least.selectExpr("a", "m as b")).distinct(), "links")
        now = summary()
        if now == state:
            return edges.selectExpr("a as node", "b as root")
        state = now


def near_groups(prints: DataFrame, bits: int) -> DataFrame:
    """(print, group) for all distinct values of ``print``: the smallest value that near ones lead to."""
    distinct = stored(prints.select("print").distinct(), "prints")
    roots = smallest_reachable(near_links(distinct, bits))
    return distinct.join(roots, F.col("print") == F.col("node"), "left").selectExpr(
        "print", "coalesce(root, print) as group"
    )


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """Per document: its ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints link at ``bits`` or fewer differing bits; ``component_id`` is the
    smallest document id that links lead to, the document itself included. Texts
    that are null or hold no words have fingerprint zero and link like any
    other. Rows with null ids take part, but give no component id; repeated rows
    come back repeated.
    """

    def make():
        return lambda texts: [[fingerprint(t, shingle) for t in texts]]

    rows = stored(annotate(docs, text_col, [id_col], [StructField("print", LongType())], make), "fingerprints")
    groups = near_groups(rows, bits)
    first = rows.groupBy("print").agg(F.min(id_col).alias("first")).join(groups, "print")
    component = first.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = first.join(component, "group").select("print", "component_id")
    return rows.join(labels, "print").select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id stays.

    Columns are unchanged. Of repeated rows with the same id and fingerprint one
    stays; a group whose ids are all null keeps one document.
    """

    def make():
        return lambda texts: [[fingerprint(t, shingle) for t in texts]]

    columns = docs.columns
    own = free_name(docs, "print")
    rows = stored(annotate(docs, text_col, columns, [StructField(own, LongType())], make), "fingerprints")
    prints = rows.select(F.col(own).alias("print"), F.col(id_col).alias("id"))
    first = prints.groupBy("print").agg(F.min("id").alias("id")).join(near_groups(prints, bits), "print")
    # One row for each group: its smallest id (null last) and that document's fingerprint.
    winner = first.groupBy("group").agg(F.min(F.struct(F.isnull("id").alias("none"), "id", "print")).alias("w"))
    value, key = free_name(rows, "kept_print"), free_name(rows, "kept_id")
    keys = winner.selectExpr(f"w.print as {value}", f"coalesce(cast(w.id as string), '') as {key}")
    chosen = rows.join(keys, (F.col(own) == F.col(value)) & (F.coalesce(F.col(id_col).cast("string"), F.lit("")) == F.col(key)))
    return chosen.dropDuplicates([value, key]).select(*columns)
