"""Build small raw feeds from Python rows for hand-made cases.

Every id and text below is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ordermart.schemas import FEEDS
from ordermart.sources.feeds import Feeds, declared_schema


def frame(spark: SparkSession, feed: str, rows: list[dict]):
    schema: StructType = declared_schema(feed)
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def make_feeds(spark: SparkSession, **rows: list[dict]) -> Feeds:
    """Feeds where each named feed holds the given rows and the rest are empty."""
    frames = {feed: frame(spark, feed, rows.get(feed, [])) for feed in FEEDS}
    return Feeds(spark, None, frames=frames)


def order(oid: str, cust: str, purchase="2020-03-01 10:00:00", status="delivered", approved=None, carrier=None,
          delivered=None, estimate="2020-03-20 00:00:00") -> dict:
    return {
        "order_id": oid, "customer_id": cust, "order_status": status, "order_purchase_timestamp": purchase,
        "order_approved_at": approved, "order_delivered_carrier_date": carrier,
        "order_delivered_customer_date": delivered, "order_estimated_delivery_date": estimate,
    }


def item(oid: str, n: int, product: str, seller: str, price: float, freight: float, line_no: int,
         limit="2020-03-05 10:00:00") -> dict:
    return {
        "order_id": oid, "order_item_id": n, "product_id": product, "seller_id": seller,
        "shipping_limit_date": limit, "price": price, "freight_value": freight, "line_no": line_no,
    }


def basic_world(spark: SparkSession, **overrides: list[dict]) -> Feeds:
    """Two orders, two customers, one product, one seller, payments and reviews."""
    rows = {
        "order_headers": [
            order("o1", "c1", delivered="2020-03-21 09:00:00"),
            order("o2", "c2", delivered="2020-03-10 09:00:00"),
        ],
        "order_items": [
            item("o1", 1, "p1", "s1", 100.0, 20.0, 1),
            item("o2", 1, "p1", "s1", 50.0, 5.0, 2),
        ],
        "order_payments": [
            {"order_id": "o1", "payment_sequential": 1, "payment_type": "credit_card", "payment_installments": 1,
             "payment_value": 120.0},
            {"order_id": "o2", "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1,
             "payment_value": 55.0},
        ],
        "order_reviews": [
            {"review_id": "r1", "order_id": "o1", "review_score": 5, "review_creation_date": "2020-03-22 00:00:00",
             "review_answer_timestamp": "2020-03-23 10:00:00"},
        ],
        "shoppers": [
            {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": 1001,
             "customer_city": "Sao Paulo", "customer_state": "sp", "line_no": 1},
            {"customer_id": "c2", "customer_unique_id": "u2", "customer_zip_code_prefix": 1002,
             "customer_city": "Osasco", "customer_state": "SP", "line_no": 2},
        ],
        "zip_geolocation": [
            {"geolocation_zip_code_prefix": 1001, "geolocation_lat": -23.5, "geolocation_lng": -46.6,
             "geolocation_city": "São Paulo", "geolocation_state": "SP"},
        ],
        "products": [
            {"product_id": "p1", "product_category_name": "beleza", "product_name_lenght": 40.0,
             "product_description_lenght": 300.0, "product_photos_qty": 2.0, "product_weight_g": 500.0,
             "product_length_cm": 10.0, "product_height_cm": 5.0, "product_width_cm": 2.0, "line_no": 1},
        ],
        "sellers": [
            {"seller_id": "s1", "seller_zip_code_prefix": 1001, "seller_city": "sao paulo", "seller_state": "SP",
             "line_no": 1},
        ],
        "category_translation": [
            {"product_category_name": "beleza", "product_category_name_english": "health_beauty", "line_no": 1},
        ],
    }
    rows.update(overrides)
    return make_feeds(spark, **rows)
