"""Hard negatives: for each anchor and positive, the most alike vectors of other labels that aren't too alike.

Anchors are clustered by direction. All members of a cluster share one list of
candidates, sorted by the highest score that any member could reach with them.
Each member walks the list from the top and leaves it once nothing further on can
enter its results. Results are exact, whatever the clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feira.llm.batches import stored

#: Candidates in one shard, which a task holds at once; and anchors that walk its lists together.
SHARD_ROWS = 8192
MEMBERS = 512
#: Anchors that the cluster centres are fitted on (any centres give the same results).
SAMPLE = 20_000
SCALE = 256

SLOTS = "array<struct<slot: bigint, lowest: bigint, highest: bigint>>"
FOUND = "anchor_id bigint, slot bigint, id bigint, score bigint"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, ``floor(256 * x)``, with zeros after shorter ones.

    Components are held within the range in which scores are exact.
    """
    sizes = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy().astype(float))
    limit = np.floor(np.sqrt(2.0**53 / max(width, 1)))
    return out.clip(-limit, limit)


def directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length 1 (zero rows stay), and their lengths."""
    lengths = np.linalg.norm(rows, axis=1)
    return rows / np.maximum(lengths, 1e-300)[:, None], lengths


def centres(rows: np.ndarray, number: int, turns: int = 8) -> np.ndarray:
    """Directions of cluster centres by spherical k-means, from evenly spaced rows."""
    units, _ = directions(rows)
    found = units[np.linspace(0, len(units) - 1, number).astype(int)]
    for _ in range(turns):
        nearest = np.argmax(units @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, units)
        found = directions(np.where(sums.any(1)[:, None], sums, found))[0]
    return found


class Shard:
    """Candidates of one shard, and their order for one cluster of anchors."""

    def __init__(self, table: pa.Table, width: int):
        self.ids, self.labels = (table.column(c).to_numpy() for c in ("id", "label"))
        self.vectors = matrix(table.column("vector").combine_chunks(), width)
        self.units, self.lengths = directions(self.vectors)

    def sort_for(self, centre: np.ndarray, widest: float) -> None:
        """Order candidates by ``reach``, their highest possible score with a vector of length 1 in the cluster.

        Such a vector is at most ``widest`` (an angle) from the centre, so at least the
        rest of the candidate's own angle lies between the two.
        """
        angles = np.arccos((self.units @ centre).clip(-1, 1))
        reach = self.lengths * (np.cos(np.maximum(0, angles - widest)) + 1e-6)  # more than any rounding error
        self.order = np.lexsort((self.ids, -reach))
        self.reach = reach[self.order]

    def walk(self, members: pa.Table, width: int, wanted: int, same_label: bool) -> dict[str, np.ndarray]:
        """The first ``wanted`` candidates for each slot of each member: highest score first, then smallest id."""
        ids, labels = (members.column(c).to_numpy() for c in ("id", "label"))
        vectors = matrix(members.column("vector").combine_chunks(), width)
        slots = members.column("slots").combine_chunks()
        owner = np.repeat(np.arange(len(ids)), np.asarray(slots.value_lengths()))
        slot, lowest, highest = (slots.flatten().field(k).to_numpy() for k in ("slot", "lowest", "highest"))
        length = np.linalg.norm(vectors, axis=1)[owner]
        # The best so far, sorted by slot; and the last place of each slot, once it is taken.
        who, score, what = np.zeros(0, int), np.zeros(0), np.zeros(0, int)
        last_score, last_id = np.full(len(owner), -np.inf), np.full(len(owner), np.iinfo(np.int64).max)
        active, at, step = np.flatnonzero(lowest <= highest), 0, 128
        while at < len(self.order):
            ahead = self.reach[at] * length[active]
            active = active[ahead >= np.maximum(last_score, lowest)[active]]
            if not len(active):
                break
            block = self.order[at : at + step]
            rows, of_row = np.unique(owner[active], return_inverse=True)
            scores = vectors[rows] @ self.vectors[block].T
            allowed = (labels[rows, None] == self.labels[block]) == same_label
            scores[~allowed | (ids[rows, None] == self.ids[block])] = -np.inf
            scores = scores[of_row]
            last = last_score[active, None]
            enters = (scores > last) | ((scores == last) & (self.ids[block] < last_id[active, None]))
            enters &= (scores >= lowest[active, None]) & (scores <= highest[active, None]) & np.isfinite(scores)
            new, place = np.nonzero(enters)
            if len(new):
                who, what = np.append(who, active[new]), np.append(what, self.ids[block[place]])
                score = np.append(score, scores[new, place])
                order = np.lexsort((what, -score, who))
                rank = np.arange(len(who)) - np.searchsorted(who[order], who[order])
                kept = order[rank < wanted]
                who, score, what = who[kept], score[kept], what[kept]
                full = rank[rank < wanted] == wanted - 1
                last_score[who[full]], last_id[who[full]] = score[full], what[full]
            at += step
            step = min(2 * step, 512)
        return {"anchor_id": ids[owner[who]], "slot": slot[who], "id": what, "score": score.astype(np.int64)}


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Table]]:
    """Rows in turn that share a shard and a cluster; clusters in parts of about ``MEMBERS`` rows."""
    held, key = [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("shard", "cluster")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
            if start == end:
                continue
            new = tuple(keys[start].tolist())
            if held and (new != key or (key[1] >= 0 and sum(map(len, held)) >= MEMBERS)):
                yield *key, pa.Table.from_batches(held)
                held = []
            key = new
            held.append(batch.slice(start, end - start))
    if held:
        yield *key, pa.Table.from_batches(held)


def _with_cluster(anchors: DataFrame, middle: np.ndarray, width: int) -> DataFrame:
    """Add the nearest of the centres, and the angle to it."""

    def assign(batches):
        for batch in batches:
            units, lengths = directions(matrix(batch.column("vector"), width))
            cosines = units @ middle.T
            cluster = np.argmax(cosines, axis=1).astype(np.int32)
            angle = np.where(lengths > 0, np.arccos(cosines.max(axis=1).clip(-1, 1)), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cluster), pa.array(angle)], names=[*batch.schema.names, "cluster", "angle"]
            )

    return anchors.mapInArrow(assign, StructType([*anchors.schema]).add("cluster", "integer").add("angle", "double"))


def _first(
    rows: DataFrame, anchors: DataFrame, shards: int, width: int, clusters: list, wanted: int, same_label: bool
) -> DataFrame:
    """The first ``wanted`` rows of the same or of other labels for each slot of each anchor.

    Anchors travel to the shards of candidates. A task holds one shard and reads the
    clusters one after another.
    """
    columns = ["shard", "cluster", "id", "label", "vector", "slots"]
    # Dealt in turn, so that no id, label or vector makes a shard larger.
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")
    candidates = rows.select(
        shard.alias("shard"), F.lit(-1).alias("cluster"), "id", "label", "vector", F.lit(None).cast(SLOTS).alias("slots")
    )
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    dealt = candidates.unionByName(anchors.select(everywhere, *columns[1:])).repartitionById(shards, F.col("shard"))

    def search(batches):
        shard, sorted_for = None, None
        for number, cluster, table in runs(batches):
            if cluster < 0:
                shard, sorted_for = Shard(table, width), None
            elif shard:
                if cluster != sorted_for:
                    shard.sort_for(*clusters[cluster])
                    sorted_for = cluster
                found = shard.walk(table, width, wanted, same_label)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found.values())), names=list(found))

    found = dealt.sortWithinPartitions("shard", "cluster").mapInArrow(search, FOUND)
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the first rows of other labels with a fitting score.

    A score is the inner product of two vectors, each component ``x`` as
    ``floor(256 * x)``. Higher scores come first, then smaller ids. An anchor's
    positives are the first other rows of its label. A negative's score lies between
    ``low`` and ``high`` percent of the positive's, which rules out easy rows and likely
    mislabelled ones; a positive with a negative score therefore has none.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Ids and labels are whole numbers. Rows with a null id, label,
    vector or component, or with a component that isn't finite, take no part. Shorter
    vectors count as ending in zeros. Rows that repeat an id are candidates each, but
    never for an anchor of that id; of repeated anchors the smallest label and vector
    counts. Without anchors the result is empty.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).alias("vector"),
        is_anchor.alias("anchor"),
    ).where(
        "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
        " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    )
    total, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shards = max(1, -(-total // SHARD_ROWS))
    chosen = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = chosen.select("id", "row.label", "row.vector")

    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    if not len(sample):
        sample = pa.table({"vector": [[0.0]]})
        width = max(width, 1)
    known = matrix(sample.column("vector").combine_chunks(), width)
    middle = centres(known, int(np.ceil(np.sqrt(len(known)))))

    anchors = stored(_with_cluster(anchors, middle, width), "anchors")
    widest = dict(anchors.groupBy("cluster").agg(F.max("angle")).collect())
    clusters = [(centre, widest.get(k, 0.0)) for k, centre in enumerate(middle)]

    anything = F.expr(f"CAST(array(struct(0, {-(2**62)}, {2**62})) AS {SLOTS})")
    same = stored(
        _first(rows, anchors.withColumn("slots", anything), shards, width, clusters, positives, True), "positives"
    )
    limits = F.expr(
        f"""CAST(transform(collect_set(score),
                 p -> struct(p, ceil({low} * p / 100BD), floor({high} * p / 100BD))) AS {SLOTS})"""
    )
    ranges = same.groupBy(F.col("anchor_id").alias("id")).agg(limits.alias("slots"))
    other = _first(rows, anchors.join(ranges, "id"), shards, width, clusters, negatives, False)
    pairs = same.selectExpr("anchor_id", "id AS positive_id", "score AS slot")
    return pairs.join(other, ["anchor_id", "slot"]).selectExpr(
        "anchor_id", "positive_id", "rank", "id AS negative_id", "slot AS positive_score", "score AS negative_score"
    )
