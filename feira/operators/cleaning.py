"""Silver cleaning: typed score, required keys, defaults, one row per key, delivery columns.

Every operator takes and returns a DataFrame and is lazy. Deduplication keeps
one row per key with ``max(struct(...))`` grouped by the key: Spark runs it as
a partial aggregate on the map side before the shuffle, so copies of a hot key
collapse locally and never gather in one task, and the survivor is the same
whatever the partitioning or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions import dates
from feira.functions.text import parse_score


#: The order in which copies of an order are compared: the latest delivery survives.
LATEST_DELIVERY = [dates.DELIVERED, "order_status", dates.ESTIMATED, dates.PURCHASED, "customer_id"]


def cast_score(reviews: DataFrame) -> DataFrame:
    """``review_score`` text to int; stray text becomes NULL."""
    return reviews.withColumn("review_score", parse_score(F.col("review_score")))


def require_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is NULL."""
    return df.dropna(subset=list(keys))


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULLs by per-column defaults."""
    return df.fillna(defaults)


def _q(name: str) -> str:
    return f"`{name}`"


def keep_one_per_key(df: DataFrame, keys: list[str], first: list[str] = (), whole: bool = False) -> DataFrame:
    """One row per key, chosen deterministically.

    The surviving row is the greatest under the columns ``first``, then all others in
    table order, with NULL smaller than any value. Output columns and their order
    are those of ``df``.

    The greatest row begins with the greatest values of ``first``. So these have an
    aggregate of their own, and a query that uses no other column neither reads nor
    shuffles the rest. ``whole`` takes a single aggregate, for queries that use all.
    """
    cols = df.columns
    order = [*first, *(c for c in cols if c not in keys and c not in first)]
    lead = [] if whole else list(first)
    parts = {"_row": order, **({"_lead": lead} if lead else {})}
    picked = df.groupBy(*keys).agg(
        *[F.expr(f"max(struct({', '.join(map(_q, fields))})) AS {name}") for name, fields in parts.items()]
    )
    return picked.selectExpr(
        *[_q(c) if c in keys else f"{'_lead' if c in lead else '_row'}.{_q(c)} AS {_q(c)}" for c in cols]
    )


def delivery_features(orders: DataFrame) -> DataFrame:
    """Add days_past_estimate, is_late (days past estimate > 0) and transit_days."""
    past = f"datediff(to_date({dates.DELIVERED}), to_date({dates.ESTIMATED}))"
    return orders.selectExpr(
        "*",
        f"{past} AS days_past_estimate",
        f"CASE WHEN {past} > 0 THEN 1 ELSE 0 END AS is_late",
        f"datediff(to_date({dates.DELIVERED}), to_date({dates.PURCHASED})) AS transit_days",
    )


def with_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the person and state of each order's customer, and ``customer_known`` (NULL without a customer).

    ``customers`` has one row per customer, or one per order where the join was made
    before; then rows are matched by ``order_id`` and none has to move to its customer.
    """
    key = "order_id" if "order_id" in customers.columns else "customer_id"
    c = customers.select(key, "customer_unique_id", "customer_state", F.lit(True).alias("customer_known"))
    return df.join(c, key, "left")


def with_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the category of each line's product; lines that have the column already stay as they are."""
    if "product_category_name" in items.columns:
        return items
    return items.join(products.select("product_id", "product_category_name"), "product_id", "left")


# --- the silver tables -------------------------------------------------------


def silver_orders(orders: DataFrame, whole: bool = False) -> DataFrame:
    """Clean orders: order and customer required, one row per order, delivery columns.

    The surviving copy of an order is the one with the latest delivery date (a
    NULL date counts as earliest), so a stale 'shipped' copy loses to the
    delivered one. Status text is kept exactly.
    """
    kept = require_keys(orders, ["order_id", "customer_id"])
    one = keep_one_per_key(kept, ["order_id"], LATEST_DELIVERY, whole)
    return delivery_features(one)


def silver_customers(customers: DataFrame, whole: bool = False) -> DataFrame:
    """Clean customers: one row per customer_id, values unchanged."""
    return keep_one_per_key(customers, ["customer_id"], ["customer_unique_id", "customer_state"], whole)


def silver_items(items: DataFrame) -> DataFrame:
    """Clean order items: order and product required, missing freight 0.0; copies kept."""
    return fill_defaults(require_keys(items, ["order_id", "product_id"]), {"freight_value": 0.0})


def silver_reviews(reviews: DataFrame) -> DataFrame:
    """Clean reviews: integer score, order required, empty text for missing comments."""
    typed = cast_score(reviews)
    kept = require_keys(typed, ["order_id"])
    return fill_defaults(kept, {"review_comment_title": "", "review_comment_message": ""})


def silver_products(products: DataFrame, whole: bool = False) -> DataFrame:
    """Clean products: category 'unknown' where missing, one row per product_id."""
    filled = fill_defaults(products, {"product_category_name": "unknown"})
    return keep_one_per_key(filled, ["product_id"], ["product_category_name"], whole)


def silver_sellers(sellers: DataFrame, whole: bool = False) -> DataFrame:
    """Clean sellers: one row per seller_id, values unchanged."""
    return keep_one_per_key(sellers, ["seller_id"], ["seller_state"], whole)


def silver_geolocation(geolocation: DataFrame) -> DataFrame:
    """One whole geolocation row per zip prefix."""
    return keep_one_per_key(geolocation, ["geolocation_zip_code_prefix"])


class Silver:
    """The nine silver tables, derived lazily from raw or bronze tables.

    A table is built (and its plan analysed) only when first used, so a job that
    needs clean orders does not pay for planning the other eight tables.
    """

    # Silver table name -> attribute.
    NAMES = {
        "orders": "orders",
        "customers": "customers",
        "order_items": "items",
        "payments": "payments",
        "reviews": "reviews",
        "products": "products",
        "sellers": "sellers",
        "geolocation": "geolocation",
        "product_category_name_translation": "translation",
    }
    # Attribute -> builder from the raw table of the same attribute.
    BUILDERS = {
        "orders": silver_orders,
        "customers": silver_customers,
        "items": silver_items,
        "payments": lambda df: df,
        "reviews": silver_reviews,
        "products": silver_products,
        "sellers": silver_sellers,
        "geolocation": silver_geolocation,
        "translation": lambda df: df,
    }

    def __init__(self, source, built: bool = False):
        self._source = source
        self._built = built
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_raw(cls, raw) -> "Silver":
        """Silver tables of an object exposing the nine raw tables as attributes."""
        return cls(raw)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Silver":
        """Wrap already written silver tables, keyed by silver table name."""
        return cls(tables, built=True)

    def _get(self, attr: str) -> DataFrame:
        if attr not in self._tables:
            if self._built:
                name = next(n for n, a in self.NAMES.items() if a == attr)
                self._tables[attr] = self._source[name]
            else:
                self._tables[attr] = self.BUILDERS[attr](getattr(self._source, attr))
        return self._tables[attr]

    orders = property(lambda self: self._get("orders"))
    customers = property(lambda self: self._get("customers"))
    items = property(lambda self: self._get("items"))
    payments = property(lambda self: self._get("payments"))
    reviews = property(lambda self: self._get("reviews"))
    products = property(lambda self: self._get("products"))
    sellers = property(lambda self: self._get("sellers"))
    geolocation = property(lambda self: self._get("geolocation"))
    translation = property(lambda self: self._get("translation"))

    def tables(self) -> dict[str, DataFrame]:
        """All nine tables with all their columns, for writing."""
        if self._built:
            return {name: self._get(attr) for name, attr in self.NAMES.items()}
        keyed = ("orders", "customers", "products", "sellers")
        return {
            name: self.BUILDERS[attr](getattr(self._source, attr), **({"whole": True} if attr in keyed else {}))
            for name, attr in self.NAMES.items()
        }
