"""Small raw tables built row by row for hand-made cases.

Ids, names and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from feira.operators.cleaning import Silver
from feira.sources import schemas

ATTR_TABLES = {
    "orders": "shop_orders",
    "customers": "customers",
    "items": "order_items",
    "payments": "order_payments",
    "reviews": "order_reviews",
    "products": "products",
    "sellers": "sellers",
    "geolocation": "geolocation",
    "translation": "category_translation",
}


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frame(spark, table: str, rows: list[dict]):
    schema = schemas.RAW[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def raw(spark, **tables) -> SimpleNamespace:
    """Raw tables by attribute name; tables not given are empty."""
    return SimpleNamespace(**{a: frame(spark, t, tables.get(a, [])) for a, t in ATTR_TABLES.items()})


def silver(spark, **tables) -> Silver:
    return Silver.from_raw(raw(spark, **tables))


def order(oid, cust="c1", status="delivered", bought="2022-01-01 10:00:00", delivered="2022-01-08 12:00:00",
          estimated="2022-01-10 00:00:00", approved=None):
    return {
        "order_id": oid,
        "customer_id": cust,
        "order_status": status,
        "order_purchase_timestamp": ts(bought) if bought else None,
        "order_approved_at": ts(approved) if approved else None,
        "order_delivered_customer_date": ts(delivered) if delivered else None,
        "order_estimated_delivery_date": ts(estimated) if estimated else None,
    }


def item(oid, n, price, product="p1", seller="s1", freight=1.0):
    return {
        "order_id": oid,
        "order_item_id": n,
        "product_id": product,
        "seller_id": seller,
        "shipping_limit_date": ts("2022-01-02 00:00:00"),
        "price": price,
        "freight_value": freight,
    }


def payment(oid, seq, kind, value, installments=1):
    return {
        "order_id": oid,
        "payment_sequential": seq,
        "payment_type": kind,
        "payment_installments": installments,
        "payment_value": value,
    }


def review(rid, oid, score):
    return {
        "review_id": rid,
        "order_id": oid,
        "review_score": score,
        "review_creation_date": ts("2022-01-11 00:00:00"),
        "review_answer_timestamp": ts("2022-01-12 00:00:00"),
    }


def customer(cid, person, state="SP", city="sao paulo", zip_=1310):
    return {
        "customer_id": cid,
        "customer_unique_id": person,
        "customer_zip_code_prefix": zip_,
        "customer_city": city,
        "customer_state": state,
    }


def product(pid, category, weight=100):
    return {
        "product_id": pid,
        "product_category_name": category,
        "product_weight_g": weight,
        "product_length_cm": 10,
        "product_height_cm": 10,
        "product_width_cm": 10,
    }


def seller(sid, state="SP", city="campinas", zip_=13000):
    return {"seller_id": sid, "seller_zip_code_prefix": zip_, "seller_city": city, "seller_state": state}


def translation(pt, en):
    return {"product_category_name": pt, "product_category_name_english": en}
