"""Products bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.money import pct_2dp

#: Products of one basket that are paired in one row; a larger basket is dealt out in blocks.
BLOCK = 50


def product_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each pair of different products in a basket once, as ``a`` and ``b`` with a before b.

    ``baskets`` has ``products``, sorted and without repeats. Baskets of over ``block``
    products are cut, and the pairs of their blocks are dealt over all tasks, so that
    no task expands a large basket alone.
    """
    small = baskets.where(F.size("products").between(2, block)).selectExpr("products AS left", "products AS right")
    blocks = f"transform(sequence(0, (size(products) - 1) div {block}), k -> slice(products, k * {block} + 1, {block}))"
    cut = baskets.where(F.size("products") > block).selectExpr(f"{blocks} AS blocks")
    firsts = cut.selectExpr("posexplode(blocks) AS (at, left)", "blocks")
    large = firsts.selectExpr("left", "explode(slice(blocks, at + 1, size(blocks) - at)) AS right").repartition("left", "right")
    pairs = small.unionByName(large).selectExpr("explode(left) AS a", "right")
    return pairs.selectExpr("a", "explode(filter(right, b -> b > a)) AS b")


def product_recommendations(items: DataFrame, top: int = 10, block: int = BLOCK) -> DataFrame:
    """For each product, the ``top`` products most often bought in the same order.

    ``orders_together`` counts orders that hold both, whatever the number of lines;
    ties go to the smaller product id. ``confidence_pct`` is their share of the orders
    that hold ``product_id``. Pairs are summed where they arise, and each task keeps
    its best ``top`` for a product, so a product that sells with everything is no hot
    spot.
    """
    baskets = items.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    together = product_pairs(baskets, block).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    both_ways = together.selectExpr(
        """inline(array(named_struct('product_id', a, 'recommended_product_id', b),
                        named_struct('product_id', b, 'recommended_product_id', a)))""",
        "orders_together",
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "recommended_product_id")
    ranked = both_ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    orders = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return ranked.join(orders, "product_id").select(
        "product_id",
        "rank",
        "recommended_product_id",
        "orders_together",
        pct_2dp("orders_together", "orders").alias("confidence_pct"),
    )
