"""Shared metrics over the order-item fact and the ad hoc metric query.

Every metric is an aggregate Column over fact rows (each optionally joined
to its canonical review).  Money sums stay exact DECIMAL; ratios divide
doubles made from exact sums or counts, so they do not depend on how
partial aggregates were combined.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_ratio
from .warehouse import Warehouse


@dataclass(frozen=True)
class Metric:
    name: str
    build: Callable[[], Column]
    description: str
    needs_review: bool = False


def _revenue() -> Column:
    return F.sum("total_item_value")


def _orders() -> Column:
    return F.count_distinct("order_id")


_LIST = [
    Metric("total_revenue", _revenue, "Price plus freight over all item rows, every status"),
    Metric("product_revenue", lambda: F.sum("product_revenue"), "Price over all item rows"),
    Metric("freight_revenue", lambda: F.sum("freight_value"), "Freight over all item rows"),
    Metric("total_orders", _orders, "Distinct orders with at least one item row"),
    Metric("total_order_items", lambda: F.count(F.lit(1)), "Item rows"),
    Metric("average_order_value", lambda: safe_ratio(_revenue(), _orders()), "total_revenue / total_orders"),
    Metric(
        "late_delivery_rate",
        lambda: safe_ratio(F.count_if(F.col("is_late")), F.count(F.lit(1))),
        "Late item rows / all item rows; undelivered rows count as not late",
    ),
    Metric("late_delivery_count", lambda: F.count_if(F.col("is_late")), "Late item rows"),
    Metric(
        "average_review_score",
        lambda: F.avg("review_score").cast("double"),
        "Mean canonical review score per item row",
        needs_review=True,
    ),
    Metric("average_delivery_days", lambda: F.avg("delivery_days").cast("double"), "Mean delivery days"),
    Metric(
        "average_estimated_delivery_days",
        lambda: F.avg("estimated_delivery_days").cast("double"),
        "Mean promised delivery days",
    ),
    Metric("average_delay_days", lambda: F.avg("delay_days").cast("double"), "Mean signed delay; negative is early"),
    Metric(
        "average_review_response_days",
        lambda: F.avg("review_response_days").cast("double"),
        "Mean days from review creation to answer per item row",
        needs_review=True,
    ),
    Metric(
        "freight_ratio",
        lambda: safe_ratio(F.sum("freight_value"), _revenue()),
        "freight_revenue / total_revenue",
    ),
]

METRICS: dict[str, Metric] = {m.name: m for m in _LIST}


class UnknownMetricError(ValueError):
    pass


def resolve_metric_names(names: Sequence[str]) -> list[Metric]:
    out = []
    for raw in names:
        key = raw.strip().lower()
        if key not in METRICS:
            raise UnknownMetricError(
                f"unknown metric {raw!r}; valid metrics: {', '.join(sorted(METRICS))}"
            )
        out.append(METRICS[key])
    return out


def aggregate(rows: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Group fact rows by ``keys`` and compute the named metrics in order."""
    cols = [m.build().alias(m.name) for m in resolve_metric_names(names)]
    if keys:
        return rows.groupBy(*keys).agg(*cols)
    return rows.agg(*cols)


def with_review(fact: DataFrame, wh: Warehouse) -> DataFrame:
    """Each fact row with its canonical review's score and response days."""
    rev = wh["dim_review"].select("review_sk", "review_score", "review_response_days")
    return fact.join(rev, "review_sk", "left")


# Dimension attributes metric_query can group or filter by.
_DIMENSION_COLUMNS = {
    "dim_customer": ("customer_sk", "customer_sk",
                     ["customer_state", "customer_city", "customer_zip_code_prefix", "customer_unique_id"]),
    "dim_product": ("product_sk", "product_sk",
                    ["product_category_name_english", "product_category_name"]),
    "dim_seller": ("seller_sk", "seller_sk", ["seller_id", "seller_city", "seller_state"]),
    "dim_payment_summary": ("payment_summary_sk", "payment_summary_sk",
                            ["primary_payment_type", "payment_type_count", "max_payment_installments",
                             "has_voucher", "has_credit_card", "has_boleto", "has_debit_card"]),
}
_DATE_ROLES = {
    "purchase": "purchase_date_sk",
    "approved": "approved_date_sk",
    "delivered_carrier": "delivered_carrier_date_sk",
    "delivered_customer": "delivered_customer_date_sk",
    "estimated_delivery": "estimated_delivery_date_sk",
}
_DATE_COLUMNS = ["full_date", "year", "quarter", "month", "month_name", "day_of_week", "day_name",
                 "week_of_year", "is_weekend", "month_start_date"]


def metric_query(
    wh: Warehouse,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    where: str | None = None,
    date_role: str = "purchase",
) -> DataFrame:
    """Named metrics over fact rows grouped by dimension columns.

    Only the dimensions that ``by`` and ``where`` mention are joined.  Date
    columns come from the calendar row of ``date_role``; items without that
    date form a NULL group.  ``where`` is a
    Spark SQL predicate over fact and joined columns.
    """
    chosen = resolve_metric_names(metrics)
    if date_role not in _DATE_ROLES:
        raise ValueError(f"unknown date role {date_role!r}; valid: {', '.join(_DATE_ROLES)}")
    mentioned = set(by) | ({w for w in _words(where)} if where else set())
    rows = wh.fact
    for dim, (fk, pk, cols) in _DIMENSION_COLUMNS.items():
        used = [c for c in cols if c in mentioned]
        if used:
            rows = rows.join(wh[dim].select(F.col(pk).alias(fk), *used), fk, "left")
    if mentioned & set(_DATE_COLUMNS):
        d = wh["dim_date"].withColumn("month_start_date", F.trunc("full_date", "MM"))
        used = [c for c in _DATE_COLUMNS if c in mentioned]
        rows = rows.join(F.broadcast(d.select(F.col("date_sk").alias(_DATE_ROLES[date_role]), *used)),
                         _DATE_ROLES[date_role], "left")
    if any(m.needs_review for m in chosen) or "review_score" in mentioned:
        rows = with_review(rows, wh)
    if where:
        rows = rows.where(F.expr(where))
    return aggregate(rows, list(by), [m.name for m in chosen])


def _words(text: str) -> list[str]:
    return re.findall(r"[A-Za-z_][A-Za-z0-9_]*", text)
