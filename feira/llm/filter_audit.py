"""How document filters interact: what each removes, in every order in which they can be applied.

Documents are first counted by the set of filters that they fail. A few hundred such
cells describe a corpus of any size. SQL folds then replay all orders on each cell,
and the results are summed place by place.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Condition under which a text fails each filter. ``words`` are runs of characters other than ASCII white space.
TEXT_FILTERS = {
    "A": "size(words) < 100",
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",
    "C": "100 * length(regexp_replace(text, '[^A-Z]+', '')) > 10 * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
#: Fails a text that a document with a smaller id has too.
COPY_FILTER = "E"

MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failed_filters(docs: DataFrame, marks: DataFrame, part_col: str, text_col: str, id_col: str) -> DataFrame:
    """Number of documents (``n``) for each part, set of failed filters (``failed``, its letters) and mark.

    Copies of a text are counted where they are read. No task meets all of them.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("words", F.expr(r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"))
    own = F.concat(*[F.expr(f"IF({fails}, '{name}', '')") for name, fails in TEXT_FILTERS.items()])
    # A document without an id is nobody's copy.
    same = F.expr("IF(id IS NULL, NULL, unhex(sha2(CAST(text AS BINARY), 256)))")
    marked = marks.groupBy(F.col("doc_id").alias("id")).agg(
        F.expr("coalesce(max(quality = 1), false) AS good"), F.expr("coalesce(max(toxic = 1), false) AS toxic")
    )
    cell = ["part", "own", "good", "toxic"]
    judged = (
        texts.select("id", "part", own.alias("own"), same.alias("same"))
        .join(marked, "id", "left")
        .fillna(False, ["good", "toxic"])
    )
    rows = judged.groupBy("id", "same", *cell).agg(F.count(F.lit(1)).alias("n"))
    copies = rows.groupBy("same", *cell).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    smallest = F.min("first.id").over(Window.partitionBy("same"))
    originals = F.when(F.col("first.id").eqNullSafe(smallest), F.col("first.n")).otherwise(0)
    split = copies.withColumn("originals", originals).selectExpr(
        *cell,
        f"""inline(array(named_struct('failed', own, 'count', originals),
                         named_struct('failed', concat(own, '{COPY_FILTER}'), 'count', n - originals)))""",
    )
    return split.where("count > 0").groupBy("part", "failed", "good", "toxic").agg(F.sum("count").alias("n"))


def _replayed(orders: Column) -> Column:
    """All steps of all orders for one cell, as structs that hold the cell's documents under the measures they count for."""

    def step(state: Column, at: Column, order: Column) -> Column:
        name = F.substring(order, at, F.lit(1))
        fails, here = F.contains(F.col("failed"), name), state["here"]

        def weight(condition: Column) -> Column:
            return F.when(condition, F.col("n")).otherwise(0)

        counted = F.struct(
            order.alias("filter_order"),
            at.alias("step"),
            weight(here & ~fails).alias("kept"),
            weight(here & fails).alias("removed"),
            weight(~here & fails).alias("redundant"),
            weight(F.col("failed") == name).alias("unique_fails"),
            weight(here & fails & F.col("good")).alias("good_lost"),
            weight(here & fails & F.col("toxic")).alias("toxic_lost"),
        )
        return F.struct((here & ~fails).alias("here"), F.concat(state["steps"], F.array(counted)).alias("steps"))

    fields = ", ".join(f"{m}: bigint" for m in MEASURES)
    start = F.struct(
        F.lit(True).alias("here"),
        F.array().cast(f"array<struct<filter_order: string, step: int, {fields}>>").alias("steps"),
    )
    places = F.array(*[F.lit(k + 1) for k in range(len(TEXT_FILTERS) + 1)])
    return F.flatten(
        F.transform(orders, lambda o: F.aggregate(places, start, lambda s, at: step(s, at, o), lambda s: s["steps"]))
    )


def filter_interactions(
    docs: DataFrame, marks: DataFrame, part_col: str = "lang", text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """What each filter does at each step of each order of filters, for each part of the corpus.

    ``part`` is the text of ``part_col``, empty where it is null. One row for each part,
    ``filter_order`` (letters, applied from left to right) and ``step`` (from 1; its
    filter is that letter) holds numbers of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter but were removed before),
    ``unique_fails`` (fail its filter only), ``good_lost`` and ``toxic_lost`` (removed by
    it and marked so), and ``shapley``, what its filter removes summed over all orders.

    ``marks`` has ``doc_id``, ``quality`` and ``toxic``; of repeated ids, any 1 counts,
    and nulls don't. Null texts count as empty. Rows that repeat an id and its text are
    counted each, but aren't copies of one another; nor are documents without an id.
    A corpus without documents has no parts and gives no rows.
    """
    orders = F.array(*[F.lit("".join(p)) for p in permutations([*TEXT_FILTERS, COPY_FILTER])])
    cells = failed_filters(docs, marks, part_col, text_col, id_col)
    steps = cells.select("part", F.inline(_replayed(orders)))
    summed = steps.groupBy("part", "filter_order", "step").agg(*[F.sum(m).alias(m) for m in MEASURES])
    # A few hundred rows for each part.
    its_filter = Window.partitionBy("part", F.expr("substring(filter_order, step, 1)"))
    return summed.withColumn("shapley", F.sum("removed").over(its_filter))
