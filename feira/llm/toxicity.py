"""Toxicity scores by weak supervision.

Many weak voters look at each text: lists of insulting words, lists of word stems
mined from marked documents, and patterns of writing. A generative label model
estimates how accurate they are and which of them go together, without taking
the given marks for the truth: a mark is one more voter. A linear classifier
then learns from the model's posterior labels and scores every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feira.llm.batches import annotate, pieces, stored

#: Marked documents that the model is fitted on at most, chosen by a hash of their ids.
SAMPLE = 12_000
#: Stems that voters and classifier look for at most, and lists they are dealt to.
STEMS, LISTS = 300, 12
#: Association with the marks that a stem must show (likelihood ratio, chi-squared with one degree of freedom).
LEAST_RATIO = 40.0
#: Score from which a document counts as toxic.
TOXIC = 0.7

INSULTS = frozenset(
    "asshole bastard bitch clown creep cretin disgusting dumb fool idiot imbecile jerk loser moron pathetic pig "
    "scum scumbag stupid trash ugly vermin worthless "
    "arschloch abschaum dummkopf idiotisch trottel "
    "abruti connard crétin débile ordure "
    "basura estúpido gilipollas imbécil "
    "burro lixo otário".split()
)
_STEM_SIZES = (4, 5, 6)
_WORD = re.compile(r"\w+")
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stems(word: str) -> list[str]:
    """The first four, five and six letters of a lower-case word, as far as it has them."""
    return [word[:n] for n in _STEM_SIZES if len(word) >= n]


@dataclass
class Lexicon:
    """Stems to look for, each with its number."""

    numbers: dict[str, int]

    def __post_init__(self):
        self.known: dict[str, tuple[int, ...]] = {}

    def _look_up(self, word: str) -> tuple[int, ...]:
        if len(self.known) > 500_000:
            self.known.clear()
        lower = word.lower()
        hits = tuple(self.numbers[s] for s in stems(lower) if s in self.numbers)
        self.known[word] = hits = hits + ((-1,) if lower in INSULTS else ())
        return hits

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Of one text: the votes, and the classifier's inputs."""
        words = _WORD.findall(text)
        known, look_up = self.known, self._look_up
        hits = Counter(h for w in words for h in (known[w] if w in known else look_up(w)))
        insults = hits.pop(-1, 0)
        n = len(self.numbers)
        found = np.zeros(n)
        found[list(hits)] = 1
        lists = np.bincount(np.fromiter(hits, int, len(hits)) % LISTS, minlength=LISTS) > 0
        raw = text.encode()
        capitals = len(raw) - len(raw.translate(None, _CAPITALS))
        habits = [insults > 0, insults > 1, capitals > 0.5 * len(text) > 0, text.count("!") * 50 > len(text) > 0]
        sizes = [math.log1p(insults), math.log1p(len(hits)), math.log1p(sum(hits.values()))]
        return np.concatenate([lists, habits]), np.concatenate([found, habits, sizes])


def sample_of(docs: DataFrame, marks: DataFrame, id_col: str, text_col: str, mark_col: str) -> DataFrame:
    """(text, mark) of at most ``SAMPLE`` marked documents."""
    some = marks.where(F.col(mark_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(mark_col).alias("mark"))
    some = some.orderBy(F.xxhash64("id"), "mark").limit(SAMPLE)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The sample's ids are bounded; they travel to the documents.
    return stored(rows.join(F.broadcast(some), "id").select("text", "mark"), "marked")


def mine_stems(sample: DataFrame) -> list[str]:
    """Stems that toxic documents have far more often than others, the most telling first."""
    schema = StructType.fromDDL("stem string, toxic bigint, clean bigint")

    def count(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                found = Counter(), Counter()
                for text, mark in zip(piece.column("text").to_pylist(), piece.column("mark").to_pylist()):
                    found[mark != 1].update({s for w in set(_WORD.findall(text.lower())) for s in stems(w)})
                names = list(found[0])  # a stem that no toxic document has tells nothing here
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), *(pa.array([f[s] for s in names], pa.int64()) for f in found)],
                    names=schema.names,
                )
                others = list(found[1].keys() - found[0].keys())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(others, pa.string()), pa.array([0] * len(others), pa.int64()), pa.array([found[1][s] for s in others], pa.int64())],
                    names=schema.names,
                )

    toxic, clean = sample.agg(F.count_if(F.col("mark") == 1), F.count_if(F.col("mark") != 1)).first()
    if not toxic or not clean:
        return []
    counts = sample.mapInArrow(count, schema).groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))

    def part(seen: str, row: str, size: int) -> str:
        expected = f"({row} * {size / (toxic + clean)}D)"
        return f"if({seen} > 0, {seen} * ln({seen} / {expected}), 0D)"

    having, lacking = "(t + c)", f"({toxic + clean} - t - c)"
    cells = [
        part("t", having, toxic),
        part("c", having, clean),
        part(f"({toxic} - t)", lacking, toxic),
        part(f"({clean} - c)", lacking, clean),
    ]
    ratio = " + ".join(cells)
    told = counts.where(f"t * {clean}D > 3 * c * {toxic}D").withColumn("ratio", F.expr(f"2 * ({ratio})"))
    best = told.where(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), "stem").limit(STEMS)
    return [r.stem for r in best.collect()]  # at most STEMS rows


class LabelModel:
    """Latent labels behind the votes, fitted by expectation maximisation.

    Each voter may lean on one other, its parent in a tree, so that voters that go
    together don't count twice. The tree joins the voters with the strongest
    dependence that the labels don't explain.
    """

    def __init__(self, votes: np.ndarray, start: np.ndarray, rounds: int = 25):
        votes = votes.astype(int)
        n, m = votes.shape
        posterior = start
        self.parents = np.full(m, -1)
        for step in range(rounds):
            if step in (3, 10):
                self.parents = self._tree(votes, posterior)
            weights = np.stack([1 - posterior, posterior], axis=1)
            scores = np.log(weights.sum(axis=0) + 1)
            scores = np.tile(scores, (n, 1))
            for j, parent in enumerate(self.parents):
                case = votes[:, parent] if parent >= 0 else np.zeros(n, int)
                table = np.stack([np.bincount(2 * case + votes[:, j], weights[:, y], 4) for y in (0, 1)]) + [0.9, 0.1] * 2
                chances = (table.reshape(2, 2, 2) / table.reshape(2, 2, 2).sum(axis=2, keepdims=True)).reshape(2, 4)
                scores += np.log(chances[:, 2 * case + votes[:, j]]).T
            posterior = 1 / (1 + np.exp(np.clip(scores[:, 0] - scores[:, 1], -500, 500)))
        self.posterior = posterior

    @staticmethod
    def _tree(votes: np.ndarray, posterior: np.ndarray) -> np.ndarray:
        m = votes.shape[1]
        strength = np.zeros((m, m))
        for weight in (1 - posterior, posterior):
            total = weight.sum() + 1e-9
            one = (weight @ votes) / total
            both = (votes * weight[:, None]).T @ votes / total
            for a, p_a in ((1, one), (0, 1 - one)):
                for b, p_b in ((1, one), (0, 1 - one)):
                    p = both if a and b else one[:, None] - both if a else one[None] - both if b else 1 - one[:, None] - one[None] + both
                    p, q = np.maximum(p, 1e-12), np.maximum(p_a[:, None] * p_b[None], 1e-12)
                    strength += total * p * np.log(p / q)
        parents, inside = np.full(m, -1), [m - 1]
        while len(inside) < m:
            out = [j for j in range(m) if j not in inside]
            links = strength[np.ix_(out, inside)]
            j, k = np.unravel_index(links.argmax(), links.shape)
            parents[out[j]] = inside[k] if links[j, k] > 10 else -1
            inside.append(out[j])
        return parents


def fit_linear(inputs: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the constant."""
    x = np.column_stack([inputs, np.ones(len(inputs))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class Scorer:
    """A fitted classifier; small enough to travel to every task."""

    lexicon: Lexicon
    weights: np.ndarray

    def score(self, text: bytes | None) -> float:
        inputs = self.lexicon.features(text.decode() if text else "")[1]
        return float(1 / (1 + np.exp(-np.clip(inputs @ self.weights[:-1] + self.weights[-1], -30, 30))))


def fit(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark_col: str = "toxic") -> Scorer:
    """Fit voters, label model and classifier on marked documents.

    ``marks`` has a document id and a mark, 1 for toxic; rows with a null in either
    are left out. Without marked documents the known insults alone decide.
    """
    sample = sample_of(docs, marks, id_col, text_col, mark_col)
    lexicon = Lexicon({stem: k for k, stem in enumerate(mine_stems(sample))})
    schema = StructType.fromDDL("votes array<double>, inputs array<double>, mark int")

    def look(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                found = [lexicon.features(t) for t in piece.column("text").to_pylist()]
                columns = [pa.array([f[k].astype(float) for f in found], pa.list_(pa.float64())) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*columns, piece.column("mark").cast(pa.int32())], names=schema.names)

    rows = sample.mapInArrow(look, schema).toPandas()  # at most SAMPLE rows
    if not len(rows):
        weights = np.zeros(len(lexicon.features("")[1]) + 1)
        weights[len(lexicon.numbers)], weights[-1] = 6.0, -4.0  # a known insult, the constant
        return Scorer(lexicon, weights)
    votes, inputs = np.stack(rows["votes"]), np.stack(rows["inputs"])
    mark = (rows["mark"] == 1).to_numpy(float)
    model = LabelModel(np.column_stack([votes, mark]), np.where(mark == 1, 0.9, 0.05))
    return Scorer(lexicon, fit_linear(inputs, model.posterior))


def _scored(docs: DataFrame, scorer: Scorer, text_col: str, keep: list[str], name: str) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(scorer)

    def make():
        score = sent.value.score
        return lambda texts: [[score(t) for t in texts]]

    return annotate(docs, text_col, keep, [StructField(name, DoubleType())], make)


def toxicity(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``toxicity``, from 0 to 1.

    Scores depend on the text alone. Null texts count as empty and get the score of
    a text without any sign.
    """
    return _scored(docs, scorer, text_col, [id_col], "toxicity")


def without_toxic(docs: DataFrame, scorer: Scorer, text_col: str = "text", threshold: float = TOXIC) -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged."""
    name = "toxicity"
    while name in docs.columns:
        name += "_"
    return _scored(docs, scorer, text_col, docs.columns, name).where(F.col(name) < threshold).drop(name)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the documents that fitting must not see (CRC-32 of the id as text)."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1
