"""The order-item fact: keys, measures, rejects and repeat removal.

Every row is moved for as few joins as possible, and while it is narrow.  The
items get the keys of their product and seller, the orders that of their
customer; then all joins on ``order_id`` and the pick of one row per item share
one partitioning.  Date keys need no join: ``date_sk`` is the yyyymmdd number of
the date, and the calendar dimension holds every observed date.

Rows missing a required key are kept aside as rejects with the names of the
missing keys; of the rest, the smallest ``line_no`` per item key stays.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_cast
from ..functions.time import calendar_day_diff, date_key, late_flag
from ..operators.keys import row_keys
from ..schemas import FACT_ORDER_ITEMS, MONEY

ORDER_TIMES = {
    "purchase_date_sk": "order_purchase_timestamp",
    "approved_date_sk": "order_approved_at",
    "delivered_carrier_date_sk": "order_delivered_carrier_date",
    "delivered_customer_date_sk": "order_delivered_customer_date",
    "estimated_delivery_date_sk": "order_estimated_delivery_date",
}

# Required keys in the order rejects report them.
REQUIRED_KEYS = [
    ("customer", "customer_sk"),
    ("product", "product_sk"),
    ("seller", "seller_sk"),
    ("payment", "payment_summary_sk"),
    ("purchase_date", "purchase_date_sk"),
    ("estimated_date", "estimated_delivery_date_sk"),
]


def place_key(dimension: DataFrame, alias: str) -> list[Column]:
    """The dimension's link to a place under another name; none if it was built without places."""
    return [F.col("geolocation_sk").alias(alias)] if "geolocation_sk" in dimension.columns else []


def unique_orders(orders: DataFrame) -> DataFrame:
    """Order headers keyed by order_id; the plan fails if an order id repeats.

    The check rides on the aggregation that also hash-partitions the orders
    for the join, so it costs no extra pass.  It is a filter: an id computed
    anew would be moved again for the join.
    """
    cols = [c for c in orders.columns if c != "order_id"]
    grouped = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*cols)).alias("_order")
    )
    repeats = F.raise_error(F.concat(F.lit("order id repeats in order_headers: "), F.col("order_id")))
    unique = F.when(F.col("_n") > 1, repeats.cast("boolean")).otherwise(F.lit(True))
    return grouped.where(unique).select("order_id", "_order.*")


@dataclass
class FactBuild:
    resolved: DataFrame  # one row per item row, keys resolved, with missing_keys
    rejects: DataFrame  # line_no, order_id, order_item_id, missing_keys
    fact: DataFrame  # fact rows, table column order

    def counts(self) -> dict[str, int]:
        """Input, rejected, repeated and loaded row counts."""
        r = self.resolved.agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(F.size("missing_keys") > 0).alias("rejected"),
        ).first()
        loaded = self.fact.count()
        items, rejected = int(r["items"]), int(r["rejected"])
        return {
            "items": items,
            "rejected": rejected,
            "repeats": items - rejected - loaded,
            "loaded": loaded,
        }


def resolve_items(
    items: DataFrame,
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
    dim_payment_summary: DataFrame,
    dim_review: DataFrame,
) -> DataFrame:
    """Each item row with its order header, every warehouse key and measures."""
    pay = dim_payment_summary.select("order_id", "payment_summary_sk")
    rev = dim_review.select("order_id", "review_sk")
    cust = dim_customer.select("customer_id", "customer_sk", *place_key(dim_customer, "customer_geolocation_sk"))
    prod = dim_product.select("product_id", "product_sk")
    sell = dim_seller.select("seller_id", "seller_sk", *place_key(dim_seller, "seller_geolocation_sk"))
    o = unique_orders(orders.join(cust, "customer_id", "left").drop("customer_id"))
    # Sellers are few: their ids go before the items are moved for their products.
    keyed = items.join(sell, "seller_id", "left").drop("seller_id").join(prod, "product_id", "left").drop("product_id")
    j = keyed.join(o, "order_id", "left").join(pay, "order_id", "left").join(rev, "order_id", "left")
    dates = {k: F.when(F.col(ts).isNotNull(), date_key(F.to_date(F.col(ts)))) for k, ts in ORDER_TIMES.items()}
    delivered = F.col("order_delivered_customer_date")
    purchased = F.col("order_purchase_timestamp")
    estimated = F.col("order_estimated_delivery_date")
    resolved = j.select(
        "line_no",
        "order_id",
        "order_item_id",
        "customer_sk",
        "product_sk",
        "seller_sk",
        "payment_summary_sk",
        "review_sk",
        *[c for c in ("customer_geolocation_sk", "seller_geolocation_sk") if c in j.columns],
        *[c.alias(k) for k, c in dates.items()],
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "shipping_limit_date",
        F.col("price").cast(MONEY).alias("product_revenue"),
        F.col("freight_value").cast(MONEY).alias("freight_value"),
        exact_cast(F.col("price") + F.col("freight_value"), MONEY, "item value").alias("total_item_value"),
        calendar_day_diff(delivered, purchased).alias("delivery_days"),
        calendar_day_diff(estimated, purchased).alias("estimated_delivery_days"),
        calendar_day_diff(delivered, estimated).alias("delay_days"),
        late_flag(delivered, estimated).alias("is_late"),
    )
    missing = F.array_compact(
        F.array(*[F.when(F.col(sk).isNull(), F.lit(name)) for name, sk in REQUIRED_KEYS])
    )
    return resolved.withColumn("missing_keys", missing)


def build_fact(resolved: DataFrame, keys=None) -> FactBuild:
    """Split resolved rows into rejects and fact rows and drop repeated item keys.

    ``keys`` numbers the fact rows; by default they get distinct sparse keys.
    """
    rejects = resolved.where(F.size("missing_keys") > 0).select(
        "line_no", "order_id", "order_item_id", "missing_keys"
    )
    first = accepted_rows(item_outcomes(resolved))
    keyed = keys(first) if keys is not None else row_keys(first, FACT_ORDER_ITEMS.surrogate_key)
    return FactBuild(resolved, rejects, keyed.select([c for c in FACT_ORDER_ITEMS.column_names if c in keyed.columns]))


def item_outcomes(resolved: DataFrame) -> DataFrame:
    """One row per item key: its first row that lacks no required key, if there is one, and how many rows do."""
    key = FACT_ORDER_ITEMS.natural_key
    complete = F.size("missing_keys") == 0
    rest = [c for c in resolved.columns if c not in (*key, "line_no", "missing_keys")]
    return resolved.groupBy(*key).agg(
        F.min_by(F.struct(*rest), F.when(complete, F.struct("line_no"))).alias("accepted"),
        F.count_if(~complete).alias("rejected"),
    )


def accepted_rows(outcomes: DataFrame) -> DataFrame:
    """The fact rows among item outcomes."""
    return outcomes.where("accepted IS NOT NULL").select("*", "accepted.*").drop("accepted", "rejected")


def load_report(resolved: DataFrame) -> DataFrame:
    """What became of every item row and its money, in one pass over the resolved rows.

    The first row of an item key is stored, later ones are repeats; rows that
    lack a required key are rejected, repeated or not.
    """
    money = ["product_revenue", "freight_value"]
    sums = [F.sum(c).cast("decimal(24,2)").alias(c) for c in money]
    missing = F.when(F.size("missing_keys") > 0, F.array_join("missing_keys", ","))
    items = (
        resolved.groupBy("order_id", "order_item_id", missing.alias("missing_keys"))
        .agg(F.count("*").alias("n"), *sums, F.min_by(F.struct(*money), "line_no").alias("kept"))
    )

    def part(outcome: str, rows: Column, amount: Callable[[str], Column]) -> Column:
        amounts = [amount(c).cast("decimal(24,2)").alias(c) for c in money]
        return F.struct(F.lit(outcome).alias("outcome"), "missing_keys", rows.cast("long").alias("n"), *amounts)

    stored = part("stored", F.lit(1), lambda c: F.col(f"kept.{c}"))
    repeated = part("repeated", F.col("n") - 1, lambda c: F.col(c) - F.col(f"kept.{c}"))
    rejected = part("rejected", F.col("n"), F.col)
    parts = F.when(F.col("missing_keys").isNull(), F.array(stored, repeated)).otherwise(F.array(rejected))
    return items.select(F.inline(parts)).where("n > 0").groupBy("outcome", "missing_keys").agg(F.sum("n").alias("row_count"), *sums)
