"""Rows that the corpus tests build: invented prose with copies, shared passages and odd cases."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

#: A column of each name that operators add or use inside; they must not mind.
CLASHING = ["print", "toxicity", "part", "rank", "start", "number", "spans", "ID", "same"]
CLASHING += ["bench_words", "bench_matches", "bench_before", "kept_print", "kept_id", "found_in", "rules"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mi", "ter", "su") for b in ("n", "rra", "vel", "dor", "pi", "")]
    return " ".join(rng.choice(words) for _ in range(n))


def texts() -> list[str | None]:
    """Documents made up for the tests, in the order of their ids."""
    shared = prose(1, 40)
    out = [prose(k, 10 + 7 * k) for k in range(30)]
    out += [f"{prose(100 + k, 25)} {shared} {prose(200 + k, 25)}" for k in range(12)]
    out += [out[3], out[3], out[20], None, "", " \t\n", "one", "two words", "la " * 60]
    near = prose(7, 400).split()
    for k in range(6):
        out.append(" ".join(near[: 50 * k] + ["changed"] + near[50 * k :]))
    out += [prose(300, 6000), "É ñ " * 30, "x" * 50_000, shared]
    return out


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None]]:
    return list(enumerate(texts()))


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as a table in several partitions, with extra columns of clashing names."""
    extra = ", ".join(f"{c} string" for c in CLASHING)
    data = [(i, t, *["extra"] * len(CLASHING)) for i, t in reversed(rows)]
    return spark.createDataFrame(data, f"doc_id bigint, text string, {extra}").repartition(4).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


@pytest.fixture(scope="session")
def odd(spark):
    """Repeated rows, repeated ids with other texts, and null ids."""
    same, other = prose(5, 30), prose(6, 30)
    return spark.createDataFrame(
        [(1, same), (1, same), (1, other), (2, None), (None, same), (None, None), (3, "")], "doc_id bigint, text string"
    )
