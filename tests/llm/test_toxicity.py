"""Toxicity: held-out accuracy on texts made up for the test, and odd rows."""

from __future__ import annotations

import random

import pytest
from conftest import prose

from feira.llm import toxicity


@pytest.fixture(scope="module")
def marked(spark):
    """Invented prose; toxic documents hold known insults or words with an invented stem. Some marks are wrong."""
    rng, rows = random.Random(2), []
    for i in range(900):
        toxic = i % 4 == 0
        words = prose(i, rng.randint(20, 80)).split()
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "moron"]) if i % 8 else "grulk" + rng.choice(["a", "est", "ino"]))
        rows.append((i, " ".join(words), int(toxic), int(toxic != (rng.random() < 0.03))))
    return spark.createDataFrame(rows, "doc_id bigint, text string, truth int, toxic int")


def test_held_out_accuracy(marked):
    scorer = toxicity.fit(marked.select("doc_id", "text"), marked.where("doc_id < 600").select("doc_id", "toxic"))
    held_out = marked.where("doc_id >= 600")
    scores = {r.doc_id: r.toxicity for r in toxicity.toxicity(held_out, scorer).collect()}
    wrong = [r.doc_id for r in held_out.collect() if (scores[r.doc_id] >= toxicity.TOXIC) != (r.truth == 1)]
    assert len(wrong) <= 3
    kept = toxicity.without_toxic(held_out.withColumnRenamed("truth", "toxicity"), scorer)
    assert kept.columns == ["doc_id", "text", "toxicity", "toxic"]
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < toxicity.TOXIC}


def test_odd_rows_and_empty_tables(spark, marked, odd, none):
    no_marks = spark.createDataFrame([(None, 1), (5, None)], "doc_id bigint, toxic int")
    scorer = toxicity.fit(odd, no_marks)
    scores = [r.toxicity for r in toxicity.toxicity(odd, scorer).collect()]
    assert len(scores) == 7 and all(0 <= s < toxicity.TOXIC for s in scores)
    assert scorer.score(b"You IDIOT") >= toxicity.TOXIC
    assert toxicity.toxicity(none, scorer).count() == toxicity.without_toxic(none, scorer).count() == 0
