"""Named business questions answered from the views, and trusted ad hoc SQL.

Top-k questions cut the aggregated view with ``orderBy(...).limit(k)``
(a bounded top-k per task) and number the k surviving rows afterwards;
every sort ends with the view's full grain so ties are broken the same way
on every run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import views
from .warehouse import Warehouse


def ranked(df: DataFrame, order: Sequence[Column], k: int | None, rank_col: str) -> DataFrame:
    """Rows sorted by ``order``, cut to ``k`` (if given) and numbered from 1."""
    cut = df.orderBy(*order).limit(k) if k is not None else df
    return cut.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def executive_kpis(wh: Warehouse) -> DataFrame:
    return views.vw_sales_overview(wh).select(
        "total_revenue", "product_revenue", "freight_revenue", "total_orders", "average_order_value",
        "late_delivery_rate", "average_review_score", "average_delivery_days", "freight_ratio",
    )


def monthly_trend(wh: Warehouse) -> DataFrame:
    return (
        views.vw_monthly_revenue(wh)
        .select("month_start_date", "year", "month", "total_revenue", "total_orders", "average_order_value")
        .orderBy("month_start_date")
    )


def category_order() -> list[Column]:
    """Revenue first, then the category view's full grain."""
    return [
        F.col("total_revenue").desc(),
        F.col("product_category_name_english").asc(),
        F.col("product_category_name").asc(),
    ]


def top_categories(wh: Warehouse, k: int = 10) -> DataFrame:
    r = ranked(views.vw_product_category_performance(wh), category_order(), k, "revenue_rank")
    return r.select(
        "revenue_rank", "product_category_name_english", "total_revenue", "product_revenue",
        "freight_revenue", "total_orders", "average_order_value", "average_review_score",
    ).orderBy("revenue_rank")


def top_sellers(wh: Warehouse, k: int = 10) -> DataFrame:
    order = [F.col("total_revenue").desc(), F.col("seller_id").asc()]
    r = ranked(views.vw_seller_performance(wh), order, k, "revenue_rank")
    return r.select(
        "revenue_rank", "seller_id", "seller_city", "seller_state", "total_revenue", "total_orders",
        "average_order_value", "late_delivery_rate", "average_delivery_days", "average_review_score",
    ).orderBy("revenue_rank")


def worst_delivery_months(wh: Warehouse, k: int = 10) -> DataFrame:
    delivered = views.vw_delivery_performance(wh).where(F.col("order_status") == "delivered")
    order = [
        F.col("late_delivery_rate").desc(), F.col("total_orders").desc(), F.col("month_start_date").asc(),
    ]
    r = ranked(delivered, order, k, "late_rank")
    return r.select(
        "late_rank", "month_start_date", "year", "month", "order_status", "total_orders",
        "late_delivery_count", "late_delivery_rate", "average_delivery_days", "average_delay_days",
    ).orderBy("late_rank")


def performance_by_score(wh: Warehouse) -> DataFrame:
    return (
        views.vw_customer_satisfaction(wh)
        .select(
            "review_score", "total_orders", "total_revenue", "average_order_value", "average_delivery_days",
            "average_delay_days", "late_delivery_rate", "average_review_response_days",
        )
        .orderBy(F.col("review_score").asc_nulls_last())
    )


def payment_mix(wh: Warehouse) -> DataFrame:
    """Every payment profile by revenue, numbered.

    The number of profiles is bounded by the product of a handful of small
    domains (types, type counts, installments, four flags), so numbering the
    aggregated rows in one window is safe at any data size.
    """
    order = [F.col("total_revenue").desc(), *[F.col(c).asc() for c in views.PAYMENT_PROFILE]]
    r = ranked(views.vw_payment_analysis(wh), order, None, "revenue_rank")
    return r.select(
        "revenue_rank", "primary_payment_type", "total_orders", "total_revenue", "product_revenue",
        "freight_revenue", "average_order_value", "average_review_score", "late_delivery_rate",
    ).orderBy("revenue_rank")


def top_states(wh: Warehouse, k: int = 10) -> DataFrame:
    states = views.state_rollup(views.vw_geographic_revenue(wh), keep_null_state=True)
    order = [F.col("total_revenue").desc(), F.col("customer_state").asc_nulls_last()]
    r = ranked(states, order, k, "revenue_rank")
    return r.select(
        "revenue_rank", "customer_state", "total_revenue", "product_revenue", "freight_revenue",
        "total_orders", "average_order_value", "average_review_score", "late_delivery_rate",
        "average_delivery_days",
    ).orderBy("revenue_rank")


def category_targets(wh: Warehouse, k: int = 10) -> DataFrame:
    r = ranked(views.vw_product_category_performance(wh), category_order(), k, "revenue_rank")
    return r.select(
        "revenue_rank", "product_category_name_english", "product_category_name", "total_orders",
        "total_revenue", "product_revenue", "freight_revenue", "average_order_value",
        "average_review_score", "late_delivery_rate", "freight_ratio",
    ).orderBy("revenue_rank")


def state_targets(wh: Warehouse, k: int = 5) -> DataFrame:
    states = views.state_rollup(views.vw_geographic_revenue(wh), keep_null_state=False)
    order = [F.col("total_revenue").desc(), F.col("customer_state").asc()]
    r = ranked(states, order, k, "revenue_rank")
    return r.select(
        "revenue_rank", "customer_state", "total_orders", "total_order_items", "total_revenue",
        "product_revenue", "freight_revenue", "average_order_value", "average_review_score",
        "average_delivery_days", "late_delivery_rate", "freight_ratio",
    ).orderBy("revenue_rank")


def delivery_risk_targets(wh: Warehouse, k: int = 5) -> DataFrame:
    """Categories with at least mean revenue, most often late first.

    The mean is a one-row aggregate joined back as a scalar subquery.
    """
    cats = views.vw_product_category_performance(wh)
    big = cats.sparkSession.sql(
        "SELECT * FROM {cats} WHERE total_revenue >= (SELECT avg(total_revenue) FROM {cats})",
        cats=cats,
    )
    order = [F.col("late_delivery_rate").desc(), *category_order()]
    r = ranked(big, order, k, "risk_rank")
    return r.select(
        "risk_rank", "product_category_name_english", "product_category_name", "total_orders",
        "total_revenue", "average_order_value", "average_review_score", "average_delivery_days",
        "late_delivery_rate", "freight_ratio",
    ).orderBy("risk_rank")


def category_risk_signals(wh: Warehouse, k: int = 5) -> DataFrame:
    r = ranked(views.vw_product_category_performance(wh), category_order(), k, "revenue_rank")
    return r.select(
        "revenue_rank", "product_category_name_english", "total_revenue", "total_orders",
        "late_delivery_rate", "average_review_score", "freight_ratio",
    ).orderBy("revenue_rank")


# --------------------------------------------------------------------------
# Trusted ad hoc SQL
# --------------------------------------------------------------------------

VIEW_BUILDERS = {
    "vw_sales_overview": views.vw_sales_overview,
    "vw_monthly_revenue": views.vw_monthly_revenue,
    "vw_product_category_performance": views.vw_product_category_performance,
    "vw_seller_performance": views.vw_seller_performance,
    "vw_delivery_performance": views.vw_delivery_performance,
    "vw_customer_satisfaction": views.vw_customer_satisfaction,
    "vw_payment_analysis": views.vw_payment_analysis,
    "vw_geographic_revenue": views.vw_geographic_revenue,
}


def register_views(wh: Warehouse, extra: dict[str, DataFrame] | None = None) -> list[str]:
    """Register every warehouse table and view as a temporary view."""
    names = []
    for name, df in wh.tables.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, build in VIEW_BUILDERS.items():
        build(wh).createOrReplaceTempView(name)
        names.append(name)
    for name, df in (extra or {}).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


# A limit of the whole query stands at its end; one inside a subquery is followed by a bracket.
OWN_LIMIT = re.compile(r"\blimit\s+(?:\d+|all)\s*(?:offset\s+\d+\s*)?\Z", re.IGNORECASE)


def adhoc_select(wh: Warehouse, query: str, max_rows: int | None = 100,
                 extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run one read-only SELECT over the warehouse tables and views.

    The text is wrapped as a subquery, so statements other than queries fail
    to parse instead of running.  ``max_rows`` caps the result of a query
    that names no limit of its own; None lifts the cap.
    """
    register_views(wh, extra)
    text = query.strip().rstrip(";")
    # The bracket stands on a line of its own, as the text may end in a comment.
    df = wh.fact.sparkSession.sql(f"SELECT * FROM ({text}\n) AS adhoc")
    return df if max_rows is None or OWN_LIMIT.search(text) else df.limit(max_rows)


def repeat_customers(wh: Warehouse) -> DataFrame:
    """People (customer_unique_id) with more than one order, with their revenue
    and first and last purchase."""
    c = wh["dim_customer"].select("customer_sk", "customer_unique_id")
    per_person = wh.fact.join(c, "customer_sk", "inner").groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_order_items"),
        F.sum("total_item_value").alias("total_revenue"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return per_person.where(F.col("total_orders") > 1)


def seller_delivery_risk(wh: Warehouse, k: int = 10) -> DataFrame:
    """Sellers with at least mean seller revenue that are most often late."""
    sellers = views.vw_seller_performance(wh)
    big = sellers.sparkSession.sql(
        "SELECT * FROM {s} WHERE total_revenue >= (SELECT avg(total_revenue) FROM {s})", s=sellers
    )
    order = [F.col("late_delivery_rate").desc(), F.col("total_revenue").desc(), F.col("seller_id").asc()]
    r = ranked(big, order, k, "risk_rank")
    return r.select(
        "risk_rank", "seller_id", "seller_city", "seller_state", "total_orders", "total_revenue",
        "late_delivery_rate", "average_delivery_days", "average_review_score",
    ).orderBy("risk_rank")
