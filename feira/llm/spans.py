"""Places of regular-expression matches, with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: SQL type of a list of matches: first character, character after the last, and the text between.
SPANS = "array<struct<start:bigint,end:bigint,text:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right, with their places in characters.

    The text between the matches and the matches themselves, put in turn, give the
    whole text; so the lengths of both give each match's place. ``pattern`` must
    not match the empty string. A null text gives null.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("skip"), match.alias("text")))
    empty = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("out"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["skip"]
        end = start + F.length(step["text"])
        span = F.struct(start.alias("start"), end.alias("end"), step["text"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    # The last gap has no match after it.
    return F.aggregate(F.filter(steps, lambda s: s["text"].isNotNull()), empty, add, lambda s: s["out"])


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> Column:
    """Number of spans of one kind in a column, named ``n_`` and the kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
