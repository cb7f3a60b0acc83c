"""Marketing mart: satisfaction, categories, places, months, loyalty, acquisition, NPS, affinity.

The measures of this mart are taken over the *joined base*: each
delivered order left-joined to its customer, lines, products, English category,
payment rows and review rows. One order therefore yields lines x payments x
reviews rows, and row counts, revenue and mean scores are weighted by that
fan-out (that weighting is part of the measures' definition).

Materialising the fan-out is wasteful and, for an order with many vouchers and
reviews, explosive. :func:`order_lines_base` keeps one row per order line and
carries the fan-out as weights instead:

* ``w``  = max(1, payment rows) * max(1, review rows): base rows of the line;
* ``pw`` = max(1, payment rows), multiplying the per-order review statistics.

So a base row count is ``sum(w)``, base revenue ``sum(price * w)`` and a base
mean score ``sum(pw * score_sum) / sum(pw * score_count)``. These equal the
plain join exactly. :func:`order_facts` still builds the plain base for
callers who want its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions import dates
from feira.functions.money import cents, from_cents, pct_2dp, round_ratio
from feira.operators.cleaning import with_categories, with_customers


def _whole() -> Window:
    """A window over all rows; used only over small grouped results."""
    return Window.partitionBy()


LATE_LABEL = "En retard"
ON_TIME_LABEL = "Dans les délais"


def delivered_heads(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered clean orders with their customer's person and state (left join)."""
    d = orders.where("order_status = 'delivered'").select("order_id", "customer_id", "is_late", dates.PURCHASED)
    return with_customers(d, customers).drop("customer_known")


def _named_lines(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Clean lines with the product's English category (NULL when untranslated or missing)."""
    t = translation.selectExpr("product_category_name", "product_category_name_english AS category_english")
    return (
        with_categories(items, products)
        .select("order_id", "order_item_id", "product_id", "price", "product_category_name")
        .join(F.broadcast(t), "product_category_name", "left")
        .drop("product_category_name")
    )


def order_facts(silver) -> DataFrame:
    """The plain joined base: one row per (line, payment row, review row) of each delivered order."""
    heads = delivered_heads(silver.orders, silver.customers)
    lines = _named_lines(silver.items, silver.products, silver.translation)
    pay = silver.payments.select("order_id", "payment_sequential", "payment_value")
    rev = silver.reviews.select("order_id", "review_id", "review_score")
    base = heads.join(lines, "order_id", "left").join(pay, "order_id", "left").join(rev, "order_id", "left")
    return base.select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "order_item_id",
        "product_id",
        "category_english",
        "price",
        "payment_sequential",
        "payment_value",
        "review_id",
        "review_score",
        "is_late",
        dates.PURCHASED,
    )


def _weighted_orders(silver) -> tuple[DataFrame, str, dict[str, str]]:
    """Delivered orders with payment and review figures; the payment weight; the review measures by name."""
    pay = silver.payments.groupBy("order_id").agg(F.expr("count(1) AS _pay"))
    rev = silver.reviews.groupBy("order_id").agg(
        F.expr("count(1) AS _rev"),
        F.expr("sum(review_score) AS _ss"),
        F.expr("count(review_score) AS _sn"),
        F.expr("count_if(review_score = 5) AS _pr"),
        F.expr("count_if(review_score <= 2) AS _de"),
        F.expr("count_if(review_score IS NOT NULL AND review_id IS NOT NULL) AS _sr"),
    )
    heads = delivered_heads(silver.orders, silver.customers)
    measures = {
        "score_sum_w": "_ss",
        "score_n_w": "_sn",
        "promoters_w": "_pr",
        "detractors_w": "_de",
        "scored_rows_w": "_sr",
    }
    joined = heads.join(pay, "order_id", "left").join(rev, "order_id", "left")
    return joined, "CAST(coalesce(_pay, 1) AS BIGINT)", measures


def orders_base(silver) -> DataFrame:
    """The joined base at order grain, for measures that don't ask for products.

    Has the weights of :func:`order_lines_base` summed over an order's lines, and
    ``cents_w``, its weighted revenue in cents.
    """
    per_order, pw, measures = _weighted_orders(silver)
    lines = silver.items.groupBy("order_id").agg(
        F.expr("count(1) AS _n"), F.expr("sum(CAST(round(price * 100) AS BIGINT)) AS _cents")
    )
    rows = f"{pw} * CAST(coalesce(_rev, 1) AS BIGINT)"
    return per_order.join(lines, "order_id", "left").selectExpr(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "is_late",
        dates.PURCHASED,
        f"{rows} * coalesce(_n, 1) AS w",
        f"{rows} * coalesce(_cents, 0) AS cents_w",
        *[f"{pw} * CAST(coalesce({src}, 0) AS BIGINT) * coalesce(_n, 1) AS {name}" for name, src in measures.items()],
    )


def base_summary(base: DataFrame) -> DataFrame:
    """The joined base summed by customer state, category, purchase month and lateness.

    Some hundred thousand rows at any size of shop. Marts whose measures are sums
    over these keys take it in place of the base: its columns have the same names,
    and a row's purchase time is the start of its month.
    """
    sums = ["w", "score_sum_w", "score_n_w", "promoters_w", "detractors_w", "scored_rows_w"]
    month = f"CAST(date_trunc('month', {dates.PURCHASED}) AS TIMESTAMP_NTZ) AS {dates.PURCHASED}"
    return base.groupBy("customer_state", "category_english", "is_late", F.expr(month)).agg(
        F.expr(f"sum({_weighted_cents(base)}) AS cents_w"), *[F.expr(f"sum({c}) AS {c}") for c in sums]
    )


def _weighted_cents(base: DataFrame) -> str:
    return "cents_w" if "cents_w" in base.columns else "CAST(round(price * 100) AS BIGINT) * w"


def order_lines_base(silver) -> DataFrame:
    """The joined base at line grain, with fan-out weights (see module docstring).

    Columns: order_id, customer_unique_id, customer_state, order_item_id,
    product_id, category_english, price, is_late, order_purchase_timestamp, and
    the weights w, pw, score_sum_w, score_n_w, promoters_w, detractors_w,
    scored_rows_w (rows with both a score and a review id).
    """
    per_order, pw, weighted = _weighted_orders(silver)
    lines = _named_lines(silver.items, silver.products, silver.translation)
    return per_order.join(lines, "order_id", "left").selectExpr(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "order_item_id",
        "product_id",
        "category_english",
        "price",
        "is_late",
        dates.PURCHASED,
        f"{pw} * CAST(coalesce(_rev, 1) AS BIGINT) AS w",
        f"{pw} AS pw",
        *[f"{pw} * CAST(coalesce({src}, 0) AS BIGINT) AS {name}" for name, src in weighted.items()],
    )


def _trio_aggs(base: DataFrame) -> list[Column]:
    return [
        F.expr("sum(w) AS order_rows"),
        F.expr(f"sum({_weighted_cents(base)}) AS _rev"),
        F.expr("sum(score_sum_w) AS _ss"),
        F.expr("sum(score_n_w) AS _sn"),
    ]


def _trio_columns() -> list[Column]:
    return [
        "order_rows",
        F.expr("CAST(coalesce(_rev, 0) AS DOUBLE) / 100.0D AS revenue"),
        round_ratio("_ss", "_sn").alias("avg_score"),
    ]


def satisfaction_overall(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean score and review count over clean reviews of delivered orders (review grain)."""
    delivered = orders.where(F.col("order_status") == "delivered").select("order_id")
    r = reviews.join(delivered, "order_id", "left_semi")
    return r.agg(
        round_ratio(F.sum("review_score"), F.count("review_score")).alias("avg_score"),
        F.count("review_id").alias("review_count"),
    )


def satisfaction_by_lateness(base: DataFrame) -> DataFrame:
    """Weighted mean score and base rows for late versus on-time delivered orders."""
    g = base.groupBy("is_late").agg(*_trio_aggs(base))
    return g.select(
        F.when(F.col("is_late") == 1, F.lit(LATE_LABEL)).otherwise(F.lit(ON_TIME_LABEL)).alias("delivery_status"),
        round_ratio("_ss", "_sn").alias("avg_score"),
        "order_rows",
    ).orderBy("avg_score")


def top_categories(base: DataFrame) -> DataFrame:
    """Base rows, revenue and mean score per English category (NULL left out), by revenue."""
    g = base.where(F.col("category_english").isNotNull()).groupBy(F.col("category_english").alias("category"))
    return g.agg(*_trio_aggs(base)).select("category", *_trio_columns()).orderBy(F.desc("revenue"))


def geo_clients(base: DataFrame) -> DataFrame:
    """Base rows, revenue and mean score per customer state (NULL is a row), by revenue."""
    g = base.groupBy("customer_state").agg(*_trio_aggs(base))
    return g.select("customer_state", *_trio_columns()).orderBy(F.desc("revenue"))


def monthly_trend(base: DataFrame) -> DataFrame:
    """Base rows, revenue and mean score per purchase month, ascending."""
    g = base.groupBy(dates.month_label(dates.PURCHASED).alias("month")).agg(*_trio_aggs(base))
    return g.select("month", *_trio_columns()).orderBy("month")


def loyalty_by_account(orders: DataFrame) -> DataFrame:
    """Histogram of delivered orders per customer_id (an account, not a person)."""
    per = (
        orders.where(F.col("order_status") == "delivered")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return per.groupBy("order_count").agg(F.count(F.lit(1)).alias("customer_count")).orderBy("order_count")


def loyalty_by_person(base: DataFrame, grain: str = "joined") -> DataFrame:
    """Histogram of purchases per person; the NULL person group shows with count 0.

    With ``grain="joined"`` a purchase is a joined base row (the marts' measure: a
    two-line order counts twice); with ``grain="order"`` it is a distinct
    delivered order, which is true loyalty.
    """
    if grain not in ("joined", "order"):
        raise ValueError(f"grain must be 'joined' or 'order', not {grain!r}")
    measure = F.sum("w") if grain == "joined" else F.count_distinct("order_id")
    per = base.groupBy("customer_unique_id").agg(measure.alias("order_count"))
    return (
        per.groupBy("order_count")
        .agg(F.count("customer_unique_id").alias("customer_count"))
        .orderBy("order_count")
    )


def _segment(n: Column) -> Column:
    return F.when(n == 1, F.lit("1")).when(n <= 3, F.lit("2-3")).otherwise(F.lit("4+"))


def loyalty_segments(loyalty: DataFrame) -> DataFrame:
    """People with 1, 2-3 and 4+ purchases (base rows), with percent shares."""
    g = loyalty.groupBy(_segment(F.col("order_count")).alias("segment")).agg(
        F.sum("customer_count").alias("customer_count")
    )
    g = g.where(F.col("customer_count") > 0)
    return g.select(
        "segment",
        "customer_count",
        pct_2dp(F.col("customer_count"), F.sum("customer_count").over(_whole())).alias("share_pct"),
    ).orderBy("segment")


def repeat_rate(loyalty: DataFrame) -> DataFrame:
    """Count and percent of one-time and repeat people."""
    n = F.col("order_count")
    g = loyalty.agg(
        F.coalesce(F.sum(F.when(n == 1, F.col("customer_count"))), F.lit(0)).alias("one_time_customers"),
        F.coalesce(F.sum(F.when(n >= 2, F.col("customer_count"))), F.lit(0)).alias("repeat_customers"),
        F.coalesce(F.sum("customer_count"), F.lit(0)).alias("_all"),
    )
    return g.select(
        F.col("one_time_customers").cast("bigint"),
        pct_2dp("one_time_customers", "_all").alias("one_time_pct"),
        F.col("repeat_customers").cast("bigint"),
        pct_2dp("repeat_customers", "_all").alias("repeat_pct"),
    )


def monthly_acquisition(base: DataFrame) -> DataFrame:
    """New people per month of their first delivered purchase; the NULL group's month shows."""
    first = base.groupBy("customer_unique_id").agg(F.min(dates.PURCHASED).alias("_first"))
    return (
        first.groupBy(dates.month_label("_first").alias("month"))
        .agg(F.count("customer_unique_id").alias("new_customers"))
        .orderBy("month")
    )


def acquisition_moving_average(acquisition: DataFrame) -> DataFrame:
    """Centred three-row mean of new customers; NULL where the frame lacks 3 rows.

    The window is unpartitioned on purpose: it runs over monthly rows only.
    """
    w = Window.orderBy("month").rowsBetween(-1, 1)
    return acquisition.select(
        "month",
        "new_customers",
        F.when(F.count(F.lit(1)).over(w) == 3, F.avg("new_customers").over(w)).alias("moving_avg"),
    )


def acquisition_change(acquisition: DataFrame) -> DataFrame:
    """Percent change of new customers against the previous monthly row."""
    prev = F.lag("new_customers").over(Window.orderBy("month"))
    return acquisition.select(
        "month",
        "new_customers",
        ((F.try_divide(F.col("new_customers").cast("double"), prev.cast("double")) - 1) * 100).alias("change_pct"),
    )


def nps_by_category(base: DataFrame, min_reviews: int = 50) -> DataFrame:
    """NPS, scored review rows and mean score per English category with enough rows.

    Promoters score 5 and detractors at most 2; rows are weighted by fan-out.
    """
    g = (
        base.where(F.col("category_english").isNotNull() & (F.col("score_n_w") > 0))
        .groupBy(F.col("category_english").alias("category"))
        .agg(
            F.sum("scored_rows_w").alias("review_rows"),
            F.sum("score_sum_w").alias("_ss"),
            F.sum("score_n_w").alias("_sn"),
            F.sum("promoters_w").alias("_pr"),
            F.sum("detractors_w").alias("_de"),
        )
    )
    return g.where(F.col("review_rows") >= min_reviews).select(
        "category",
        "review_rows",
        round_ratio("_ss", "_sn").alias("avg_score"),
        round_ratio("_pr - _de", "review_rows", scale=1, factor=100).alias("nps"),
    )


def nps_extremes(nps: DataFrame, n: int = 10) -> DataFrame:
    """The n best and n worst categories by NPS, ties by category ascending."""
    best = nps.select(
        F.lit("best").alias("side"),
        F.row_number().over(Window.orderBy(F.desc("nps"), "category")).alias("rank"),
        "category",
        "nps",
        "review_rows",
    )
    worst = nps.select(
        F.lit("worst").alias("side"),
        F.row_number().over(Window.orderBy("nps", "category")).alias("rank"),
        "category",
        "nps",
        "review_rows",
    )
    return best.where(F.col("rank") <= n).unionByName(worst.where(F.col("rank") <= n))


def nps_summary(nps: DataFrame) -> DataFrame:
    """Plain mean NPS over categories; counts above 50 and below 0."""
    return nps.agg(
        F.avg("nps").alias("mean_nps"),
        F.count_if(F.col("nps") > 50).alias("excellent_categories"),
        F.count_if(F.col("nps") < 0).alias("critical_categories"),
    )


def rating_bands(nps: DataFrame) -> DataFrame:
    """Score band (poor < 3 <= fair < 4 <= good) and NPS band (critical < 0 <= fair < 50 <= excellent)."""
    s, p = F.col("avg_score"), F.col("nps")
    return nps.select(
        "category",
        "avg_score",
        F.when(s < 3, "poor").when(s < 4, "fair").otherwise("good").alias("score_band"),
        "nps",
        F.when(p < 0, "critical").when(p < 50, "fair").otherwise("excellent").alias("nps_band"),
    )


def score_bands(df: DataFrame, key: str) -> DataFrame:
    """Score band (poor < 3 <= fair < 4 <= good) of each row of a mart with an avg_score."""
    s = F.col("avg_score")
    return df.select(
        key,
        "avg_score",
        F.when(s < 3, "poor").when(s < 4, "fair").when(s.isNotNull(), "good").alias("score_band"),
    )


def category_seasonality(base: DataFrame) -> DataFrame:
    """Base rows per English category and month of year, years pooled."""
    return (
        base.where(F.col("category_english").isNotNull())
        .groupBy(
            F.col("category_english").alias("category"),
            F.month(dates.PURCHASED).alias("month_of_year"),
        )
        .agg(F.sum("w").alias("order_rows"))
        .orderBy("category", "month_of_year")
    )


def top_category_seasonality(base: DataFrame, seasonality: DataFrame, n: int = 5) -> DataFrame:
    """Seasonality rows of the n categories with most base rows (a NULL slot matches nothing)."""
    sizes = base.groupBy(F.col("category_english").alias("category")).agg(F.sum("w").alias("_rows"))
    top = sizes.orderBy(F.desc("_rows"), F.asc_nulls_first("category")).limit(n).select("category")
    return seasonality.join(top, "category", "left_semi").orderBy("category", "month_of_year")


def category_penetration(base: DataFrame) -> DataFrame:
    """Per state and English category: base rows and their share of the state's rows.

    The state's total counts rows with a NULL category too; NULL states are left out.
    """
    g = (
        base.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state", F.col("category_english").alias("category"))
        .agg(F.sum("w").alias("order_rows"))
    )
    g = g.withColumn("state_rows", F.sum("order_rows").over(Window.partitionBy("customer_state")))
    return g.where(F.col("category").isNotNull()).select(
        "customer_state",
        "category",
        "order_rows",
        "state_rows",
        pct_2dp("order_rows", "state_rows").alias("share_pct"),
    )


def top_categories_by_state(geo: DataFrame, penetration: DataFrame, states: int = 8, n: int = 10) -> DataFrame:
    """The n largest categories in each of the top states by revenue; unknown states take a place but have no rows."""
    top = geo.orderBy(F.desc("revenue"), "customer_state").limit(states).where(F.col("customer_state").isNotNull())
    ranked = penetration.join(top.select("customer_state"), "customer_state", "left_semi").withColumn(
        "rank", F.row_number().over(Window.partitionBy("customer_state").orderBy(F.desc("order_rows"), "category"))
    )
    return ranked.where(F.col("rank") <= n).select("customer_state", "rank", "category", "order_rows", "share_pct")


def _pairs_of(cats: Column) -> Column:
    """All (a, b) with a before b in a sorted array, as structs."""
    size = F.size(cats)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), size - 2),
            lambda i: F.transform(
                F.slice(cats, i + 2, size - i - 1),
                lambda b: F.struct(F.element_at(cats, i + 1).alias("category_1"), b.alias("category_2")),
            ),
        )
    )


def category_affinity(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Pairs of English categories bought in the same order, with the number of such orders.

    Each order is reduced to its sorted set of distinct categories; orders are then
    counted per distinct set, and pairs are generated once per distinct set and
    weighted by its order count. A set is bounded by the order's line count, so
    no group is ever expanded quadratically in the number of orders.
    """
    t = translation.select(
        "product_category_name", F.col("product_category_name_english").alias("category")
    )
    named = with_categories(items, products).select("order_id", "product_category_name").join(F.broadcast(t), "product_category_name")
    sets = named.groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("cats"))
    shapes = sets.where(F.size("cats") >= 2).groupBy("cats").agg(F.count(F.lit(1)).alias("_n"))
    pairs = shapes.select(F.explode(_pairs_of(F.col("cats"))).alias("p"), "_n")
    return (
        pairs.groupBy(F.col("p.category_1").alias("category_1"), F.col("p.category_2").alias("category_2"))
        .agg(F.sum("_n").alias("orders_together"))
        .orderBy(F.desc("orders_together"), "category_1", "category_2")
    )


def affinity_histogram(pairs: DataFrame, bins: int = 30, top: int = 15) -> DataFrame:
    """Equal-width histogram of pair counts, last bin closed, with the mean of the top pairs.

    When every pair has the same count the range is widened by 0.5 each way.
    """
    v = F.col("orders_together")
    stats = pairs.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    strongest = pairs.orderBy(F.desc("orders_together")).limit(top).agg(F.avg(v).alias("top15_mean"))
    lo = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo").cast("double"))
    hi = F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi").cast("double"))
    frame = (
        stats.where(F.col("_lo").isNotNull())
        .crossJoin(strongest)
        .select("_lo", "_hi", lo.alias("lo"), hi.alias("hi"), "top15_mean")
    )
    spine = frame.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    in_bin = F.when(
        F.col("_hi") == F.col("_lo"), F.lit(bins // 2 + 1)
    ).otherwise(
        F.least(F.call_function("div", (v - F.col("_lo")) * bins, F.col("_hi") - F.col("_lo")), F.lit(bins - 1)) + 1
    )
    counts = pairs.crossJoin(stats).groupBy(in_bin.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    width = F.col("hi") - F.col("lo")
    return (
        spine.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + width * (F.col("bin") - 1) / bins).alias("lower_edge"),
            (F.col("lo") + width * F.col("bin") / bins).alias("upper_edge"),
            F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("pair_count"),
            "top15_mean",
        )
        .orderBy("bin")
    )


def latest_period(trend: DataFrame, acquisition: DataFrame) -> DataFrame:
    """Last month's trio and new customers, with the truncated mean monthly acquisition."""
    t = trend.agg(
        F.max("month").alias("last_month"),
        F.max_by("revenue", "month").alias("last_revenue"),
        F.max_by("avg_score", "month").alias("last_avg_score"),
        F.max_by("order_rows", "month").alias("last_order_rows"),
    )
    a = acquisition.agg(
        F.max("month").alias("last_acquisition_month"),
        F.max_by("new_customers", "month").alias("last_new_customers"),
        F.call_function("div", F.sum("new_customers"), F.count(F.lit(1))).alias("mean_new_customers"),
    )
    return t.crossJoin(a)


def kpi_scorecard(
    satisfaction: DataFrame,
    lateness: DataFrame,
    categories: DataFrame,
    geo: DataFrame,
    repeat: DataFrame,
    latest: DataFrame,
    nps_sum: DataFrame,
    affinity: DataFrame,
) -> DataFrame:
    """Marketing scorecard: one row per (section, indicator) with a number and/or a text.

    Every input is reduced to one row, the rows are joined side by side (each a
    single row, so the join is one row) and the wide row is exploded into
    indicator rows: each mart is computed once.
    """
    st = F.col("delivery_status")
    late = lateness.agg(
        F.max(F.when(st == ON_TIME_LABEL, F.col("avg_score"))).alias("on_time_score"),
        F.max(F.when(st == LATE_LABEL, F.col("avg_score"))).alias("late_score"),
    )
    cats = categories.agg(
        F.sum(cents("revenue")).alias("cat_revenue"),
        F.sum("order_rows").alias("cat_rows"),
        F.min_by(F.struct("category", "revenue"), F.struct(-F.col("revenue"), F.col("category"))).alias("top_cat"),
    )
    states = geo.where(F.col("customer_state").isNotNull()).agg(
        F.min_by(
            F.struct("customer_state", "revenue"), F.struct(-F.col("revenue"), F.col("customer_state"))
        ).alias("top_state")
    )
    pairs = affinity.agg(
        F.min_by(
            F.struct(F.concat_ws(" + ", "category_1", "category_2").alias("pair"), "orders_together"),
            F.struct(-F.col("orders_together"), F.col("category_1"), F.col("category_2")),
        ).alias("top_pair")
    )
    wide = (
        satisfaction.crossJoin(late)
        .crossJoin(cats)
        .crossJoin(states)
        .crossJoin(repeat)
        .crossJoin(latest)
        .crossJoin(nps_sum)
        .crossJoin(pairs)
    )

    def row(section: str, indicator: str, value=None, text=None) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            F.lit(indicator).alias("indicator"),
            (F.lit(None) if value is None else value).cast("double").alias("value"),
            (F.lit(None) if text is None else text).cast("string").alias("text"),
        )

    c = F.col
    indicators = [
        row("satisfaction", "avg_score", c("avg_score")),
        row("satisfaction", "review_count", c("review_count")),
        row("satisfaction", "on_time_avg_score", c("on_time_score")),
        row("satisfaction", "late_avg_score", c("late_score")),
        row("satisfaction", "on_time_minus_late_score", c("on_time_score") - c("late_score")),
        row("revenue", "total_revenue", from_cents(c("cat_revenue"))),
        row("revenue", "order_rows", c("cat_rows")),
        row("revenue", "revenue_per_row", round_ratio(c("cat_revenue"), c("cat_rows") * 100)),
        row("revenue", "top_category", c("top_cat.revenue"), c("top_cat.category")),
        row("geography", "top_state", c("top_state.revenue"), c("top_state.customer_state")),
        row("customers", "people", c("one_time_customers") + c("repeat_customers")),
        row("customers", "one_time_customers", c("one_time_customers")),
        row("customers", "one_time_pct", c("one_time_pct")),
        row("customers", "repeat_customers", c("repeat_customers")),
        row("customers", "repeat_pct", c("repeat_pct")),
        row("acquisition", "last_month_new_customers", c("last_new_customers"), c("last_acquisition_month")),
        row("acquisition", "mean_new_customers", c("mean_new_customers")),
        row("nps", "mean_nps", c("mean_nps")),
        row("nps", "excellent_categories", c("excellent_categories")),
        row("nps", "critical_categories", c("critical_categories")),
        row("affinity", "top_pair", c("top_pair.orders_together"), c("top_pair.pair")),
    ]
    return wide.select(F.explode(F.array(*indicators)).alias("r")).select("r.*")


def performance_at_order_grain(silver) -> DataFrame:
    """Orders, revenue and mean score of delivered orders per category, customer state and month.

    Unlike the measures of the joined base, each order counts once under a value, each
    line's price once, and each review once per order that it belongs to. An order
    stands under every category among its lines.
    """
    scores = silver.reviews.groupBy("order_id").agg(F.sum("review_score").alias("_ss"), F.count("review_score").alias("_sn"))
    heads = delivered_heads(silver.orders, silver.customers).join(scores, "order_id", "left")
    lines = _named_lines(silver.items, silver.products, silver.translation)
    by_category = lines.groupBy("order_id", "category_english").agg(F.sum(cents("price")).alias("_cents"))
    revenue = silver.items.groupBy("order_id").agg(F.sum(cents("price")).alias("_cents"))
    month = f"date_format({dates.PURCHASED}, 'yyyy-MM')"
    rows = heads.join(by_category, "order_id").selectExpr("'category' AS dimension", "category_english AS value", "_cents", "_ss", "_sn")
    rows = rows.unionByName(
        heads.join(revenue, "order_id", "left").selectExpr(
            f"""inline(array(named_struct('dimension', 'state', 'value', customer_state),
                             named_struct('dimension', 'month', 'value', {month})))""",
            "_cents",
            "_ss",
            "_sn",
        )
    )
    return (
        rows.groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("order_count"), *[F.sum(c).alias(c) for c in ("_cents", "_ss", "_sn")])
        .select(
            "dimension",
            "value",
            "order_count",
            from_cents(F.coalesce("_cents", F.lit(0))).alias("revenue"),
            round_ratio("_ss", "_sn").alias("avg_score"),
        )
    )


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Mean, median and 90th percentile of the days from a review's creation to its answer, per month of creation.

    Percentiles are exact, with linear interpolation. They are taken from counts per
    second, which tasks build apart and merge, so a month's reviews never meet in one
    sorted list.
    """
    seconds = "CAST(timestampdiff(SECOND, review_creation_date, review_answer_timestamp) AS BIGINT)"
    times = reviews.select(dates.month_label("review_creation_date").alias("month"), F.expr(f"{seconds} AS s"))
    return times.groupBy("month").agg(
        F.count(F.lit(1)).alias("review_count"),
        (F.sum("s") / F.count("s") / 86400).alias("mean_days"),
        *[(F.expr(f"percentile(s, {q})") / 86400).alias(f"p{int(q * 100)}_days") for q in (0.5, 0.9)],
    )
