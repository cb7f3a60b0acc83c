"""Secrets in texts, found through a trigram index.

Each rule's regular expression is turned into a Boolean query over the trigrams that
every match must hold. An inverted index of those trigrams names the candidate
documents; the expression then runs on these alone. Rules without a mandatory
trigram scan all documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.batches import free_name
from feira.llm.spans import matches


@dataclass(frozen=True)
class Rule:
    """A secret's kind, its pattern, and a condition that a match must meet."""

    name: str
    pattern: str
    accept: object = None


_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    Rule("assign", _ASSIGN, lambda t: F.length(F.regexp_extract(t, _ASSIGN, 1)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, in lower case: a match holds all trigrams of at least one of them.

    An empty list means that some match may hold no fixed trigram, so the rule can't
    be narrowed down. Only fixed characters in a row count; anything optional or
    variable ends the row.
    """
    parser = re._parser

    def extend(states, items):
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                states = [(done, row + chr(value).lower()) for done, row in states]
            elif name == "SUBPATTERN":
                states = extend(states, value[3])
            elif name == "BRANCH":
                states = [s for option in value[1] for s in extend(states, option)]
            elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[0] > 0:
                states = [(done + (row,), "") for done, row in extend(states, value[2])]
            elif name not in ("AT", "ASSERT", "ASSERT_NOT"):
                states = [(done + (row,), "") for done, row in states]
        return states

    found = {
        frozenset(row[i : i + 3] for row in (*done, last) for i in range(len(row) - 2))
        for done, last in extend([((), "")], parser.parse(pattern))
    }
    return [] if frozenset() in found else sorted(found, key=sorted)


def postings(docs: DataFrame, trigrams: list[str], id_col: str, text_col: str) -> DataFrame:
    """Inverted index of the given trigrams: one row (trigram, id) for each document that has it, in any case."""
    lowered = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("lowered"))
    there = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("lowered", t))
    return lowered.select(F.explode(there).alias("trigram"), "id")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(id, rules) of documents whose postings meet a rule's query; intersections are counts per document."""
    needs = [(rule, k, t, len(q)) for rule, query in queries.items() for k, q in enumerate(query) for t in sorted(q)]
    terms = index.sparkSession.createDataFrame(needs, "rule string, choice int, trigram string, needed int")
    met = (
        index.join(F.broadcast(terms), "trigram")  # a few rows for each rule
        .groupBy("id", "rule", "choice")
        .agg(F.count_distinct("trigram").alias("n"), F.first("needed").alias("needed"))
        .where("n = needed")
    )
    return met.groupBy("id").agg(F.collect_set("rule").alias("rules"))


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``secrets``, the spans found (kind, start, end; characters, end exclusive).

    They are ordered by start, then by the order of the rules; those of different
    rules may overlap. Null and empty texts have none. Rows with a null id are
    looked up like any other; rows that share an id share their candidate rules,
    and each is verified on its own text.
    """
    queries = {r.name: trigram_query(r.pattern) for r in rules}
    indexed = {name: q for name, q in queries.items() if q}
    rows = docs.select(id_col, text_col)
    if indexed:
        trigrams = sorted({t for q in indexed.values() for terms in q for t in terms})
        found = candidates(postings(rows, trigrams, id_col, text_col), indexed)
        key = free_name(rows, "found_in")
        found = found.withColumnRenamed("id", key)
        rows = rows.join(found, rows[id_col].eqNullSafe(found[key]), "left").drop(key)
    else:
        rows = rows.withColumn("rules", F.lit(None).cast("array<string>"))

    def spans(order: int, rule: Rule) -> Column:
        text = F.coalesce(F.col(text_col), F.lit(""))
        if rule.name in indexed:
            text = F.when(F.array_contains("rules", rule.name), text).otherwise("")
        found = matches(text, rule.pattern)
        if rule.accept:
            found = F.filter(found, lambda s: rule.accept(s["text"]))
        return F.transform(
            found, lambda s: F.struct(s["start"], F.lit(order).alias("rule"), s["end"], F.lit(rule.name).alias("kind"))
        )

    return rows.select(id_col, F.array_sort(F.concat(*(spans(k, r) for k, r in enumerate(rules)))).alias("secrets"))
