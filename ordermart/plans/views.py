"""Analytical views over the warehouse, one function per view.

Views join the fact only to the dimensions their keys or metrics need.  The
calendar dimension is bounded by the number of observed days, so it is
broadcast; the other dimensions are left to adaptive execution, which
broadcasts them when their measured size allows and sort-merge joins (with
skew splitting) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .metrics import aggregate, with_review
from .warehouse import Warehouse

OVERVIEW = [
    "total_revenue", "product_revenue", "freight_revenue", "total_orders", "total_order_items",
    "average_order_value", "late_delivery_rate", "average_review_score", "average_delivery_days",
    "freight_ratio",
]
PERFORMANCE = [
    "total_orders", "total_order_items", "total_revenue", "product_revenue", "freight_revenue",
    "average_order_value", "average_review_score", "average_delivery_days", "late_delivery_rate",
    "freight_ratio",
]
MONTH_KEYS = ["year", "month", "month_name", "month_start_date"]


def purchase_month(fact: DataFrame, wh: Warehouse) -> DataFrame:
    d = wh["dim_date"].select(
        F.col("date_sk").alias("purchase_date_sk"), "year", "month", "month_name",
        F.trunc("full_date", "MM").alias("month_start_date"),
    )
    return fact.join(F.broadcast(d), "purchase_date_sk", "inner")


def vw_sales_overview(wh: Warehouse) -> DataFrame:
    return aggregate(with_review(wh.fact, wh), [], OVERVIEW)


def vw_monthly_revenue(wh: Warehouse) -> DataFrame:
    rows = with_review(purchase_month(wh.fact, wh), wh)
    return aggregate(rows, MONTH_KEYS, OVERVIEW)


def vw_product_category_performance(wh: Warehouse) -> DataFrame:
    p = wh["dim_product"].select(
        "product_sk",
        F.coalesce("product_category_name_english", F.lit("unknown")).alias("product_category_name_english"),
        F.coalesce("product_category_name", F.lit("unknown")).alias("product_category_name"),
    )
    rows = with_review(wh.fact.join(p, "product_sk", "inner"), wh)
    return aggregate(rows, ["product_category_name_english", "product_category_name"], PERFORMANCE)


def vw_seller_performance(wh: Warehouse) -> DataFrame:
    s = wh["dim_seller"].select("seller_sk", "seller_id", "seller_city", "seller_state")
    rows = with_review(wh.fact.join(s, "seller_sk", "inner"), wh)
    return aggregate(rows, ["seller_id", "seller_city", "seller_state"], PERFORMANCE)


def vw_delivery_performance(wh: Warehouse) -> DataFrame:
    rows = purchase_month(wh.fact, wh)
    return aggregate(
        rows,
        [*MONTH_KEYS, "order_status"],
        [
            "total_orders", "total_order_items", "late_delivery_count", "late_delivery_rate",
            "average_delivery_days", "average_estimated_delivery_days", "average_delay_days",
            "total_revenue",
        ],
    )


def vw_customer_satisfaction(wh: Warehouse) -> DataFrame:
    rows = with_review(wh.fact, wh)
    return aggregate(
        rows,
        ["review_score"],
        [
            "total_orders", "total_order_items", "total_revenue", "product_revenue", "freight_revenue",
            "average_order_value", "average_delivery_days", "average_delay_days", "late_delivery_rate",
            "average_review_response_days",
        ],
    )


PAYMENT_PROFILE = [
    "primary_payment_type", "payment_type_count", "max_payment_installments",
    "has_credit_card", "has_boleto", "has_voucher", "has_debit_card",
]


def vw_payment_analysis(wh: Warehouse) -> DataFrame:
    p = wh["dim_payment_summary"].select("payment_summary_sk", *PAYMENT_PROFILE)
    rows = with_review(wh.fact.join(p, "payment_summary_sk", "inner"), wh)
    return aggregate(
        rows,
        PAYMENT_PROFILE,
        [
            "total_orders", "total_order_items", "total_revenue", "product_revenue", "freight_revenue",
            "average_order_value", "average_review_score", "late_delivery_rate",
        ],
    )


PLACE_KEYS = ["customer_state", "customer_city", "customer_zip_code_prefix", "latitude", "longitude"]


def vw_geographic_revenue(wh: Warehouse) -> DataFrame:
    c = wh["dim_customer"].select("customer_sk", "customer_state", "customer_city", "geolocation_sk")
    g = wh["dim_geolocation"].select(
        "geolocation_sk", F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "latitude", "longitude"
    )
    rows = wh.fact.join(c, "customer_sk", "inner").join(g, "geolocation_sk", "left")
    return aggregate(with_review(rows, wh), PLACE_KEYS, PERFORMANCE)


def state_rollup(places: DataFrame, keep_null_state: bool) -> DataFrame:
    """Roll place rows up to states: additive figures summed, ratios from sums,
    and review score, late rate and delivery days as unweighted means of the
    place values."""
    rows = places if keep_null_state else places.where(F.col("customer_state").isNotNull())
    return rows.groupBy("customer_state").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("product_revenue").alias("product_revenue"),
        F.sum("freight_revenue").alias("freight_revenue"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("total_order_items").cast("bigint").alias("total_order_items"),
        F.avg("average_review_score").alias("average_review_score"),
        F.avg("late_delivery_rate").alias("late_delivery_rate"),
        F.avg("average_delivery_days").alias("average_delivery_days"),
    ).select(
        "customer_state", "total_revenue", "product_revenue", "freight_revenue", "total_orders",
        "total_order_items",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double")).alias(
            "average_order_value"
        ),
        "average_review_score", "late_delivery_rate", "average_delivery_days",
        F.try_divide(F.col("freight_revenue").cast("double"), F.col("total_revenue").cast("double")).alias(
            "freight_ratio"
        ),
    )
