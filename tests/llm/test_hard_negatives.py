"""Hard negatives: the same as from comparing each anchor with all rows."""

from __future__ import annotations

import brute
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feira.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def found(spark, rows, every, schema=SCHEMA):
    table = spark.createDataFrame(rows, schema).repartition(3)
    return sorted(tuple(r) for r in hn.hard_negatives(table, F.expr(f"vec_id % {every} = 0")).collect())


def vectors(n, seed=1, width=12):
    """Made-up vectors around a few directions, half of them one and the same vector."""
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(5, width))
    rows = middle[rng.integers(0, 5, n)] + 0.4 * rng.normal(size=(n, width))
    rows[rng.random(n) < 0.5] = middle[0]
    return rows.astype(np.float32).astype(float).tolist()


@pytest.mark.parametrize("shard", [50, 10_000])
def test_matches_a_full_comparison(spark, monkeypatch, shard):
    monkeypatch.setattr(hn, "SHARD_ROWS", shard)
    monkeypatch.setattr(hn, "MEMBERS", 7)
    rows = [(k, v, k % 3) for k, v in enumerate(vectors(600))]
    expected = brute.hard_negatives(rows, 20)
    assert len(expected) > 500 and found(spark, rows, 20) == sorted(expected)


def test_odd_rows(spark):
    """Nulls and infinite components take no part; zero vectors do; few rows give few pairs."""
    rows = [(k, v, k % 2) for k, v in enumerate(vectors(40))]
    rows[3] = (3, None, 1)
    rows[4] = (4, rows[4][1], None)
    rows[5] = (5, [None, *rows[5][1][1:]], 1)
    rows[6] = (6, [float("nan")] * 12, 0)
    rows[7] = (7, [float("-inf")] * 12, 1)
    rows[8] = rows[9] = (8, [0.0] * 12, 0)
    rows[9] = (9, [0.0] * 12, 1)
    rows.append((None, rows[1][1], 0))
    assert found(spark, rows, 4) == sorted(brute.hard_negatives(rows, 4))


def test_repeated_ids_short_vectors_and_huge_components(spark):
    rows = [(0, [1.0, 1.0], 1), (0, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [0.8], 2), (2, [0.8], 2), (3, [3e38, 0.0], 2), (4, [], 2)]
    assert found(spark, rows, 100) == [(0, 1, 1, 2, 131072, 52224), (0, 1, 2, 2, 131072, 52224)]


def test_without_rows_or_anchors(spark):
    assert found(spark, [], 1) == []
    assert found(spark, [(1, [1.0], 1), (3, [1.0], 2)], 2) == []


def test_walks_end_early():
    """A member leaves the list once no further candidate can enter its results."""
    angles = np.linspace(0, np.pi, 4000)
    table = pa.table({"id": range(4000), "label": [1] * 4000, "vector": [[np.cos(a), np.sin(a)] for a in angles]})
    shard = hn.Shard(table, 2)
    shard.sort_for(np.array([1.0, 0.0]), 0.0)
    shard.vectors[shard.order[1000:]] = 1e6  # would come first if looked at
    slots = pa.array([[{"slot": 0, "lowest": -(2**62), "highest": 2**62}]])
    member = pa.table({"id": [-1], "label": [1], "vector": [[1.0, 0.0]], "slots": slots})
    assert shard.walk(member, 2, 5, True)["id"].tolist() == [0, 1, 2, 3, 4]
