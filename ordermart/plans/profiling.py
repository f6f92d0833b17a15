"""Profiles of the raw feeds, computed before any load.

Every profile is a DataFrame.  Per-feed figures are one aggregate per feed,
stacked with ``unionByName``; examples are cut with ``orderBy().limit(k)``
before they are collected into an array, so no unbounded group is ever
gathered into one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import percent, safe_ratio
from ..operators.relational import duplicate_members, key_except
from ..schemas import FEEDS, ORDINAL, TIME_COLUMNS, WAREHOUSE_FEEDS
from ..sources.feeds import Feeds


def _stack(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_columns(feed: str) -> list[str]:
    """A feed's columns in export order, without the row ordinal."""
    return [c for c, _ in FEEDS[feed] if c != ORDINAL]


def _examples(values: DataFrame, col: str, k: int, tag: dict[str, str]) -> DataFrame:
    """Up to k values of ``col`` (smallest first) as one array row, tagged."""
    few = values.select(F.col(col).cast("string").alias("v")).orderBy("v").limit(k)
    return few.agg(F.collect_list("v").alias("examples")).select(
        *[F.lit(v).alias(n) for n, v in tag.items()], "examples"
    )


def profile_shape(feeds: Feeds, names: Sequence[str] = WAREHOUSE_FEEDS) -> DataFrame:
    parts = []
    for feed in names:
        cols = data_columns(feed)
        parts.append(
            feeds.raw(feed).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(feed).alias("feed"),
                "row_count",
                F.lit(len(cols)).cast("int").alias("column_count"),
                F.array(*[F.lit(c) for c in cols]).alias("column_names"),
            )
        )
    return _stack(parts)


def profile_missing(feeds: Feeds, names: Sequence[str] = WAREHOUSE_FEEDS) -> DataFrame:
    """NULL (or missing-token) counts per column, only where some are missing."""
    parts = []
    for feed in names:
        cols = data_columns(feed)
        counts = feeds.raw(feed).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
        )
        long = counts.unpivot("_rows", cols, "column_name", "missing_count")
        parts.append(
            long.where(F.col("missing_count") > 0).select(
                F.lit(feed).alias("feed"),
                "column_name",
                F.col("missing_count").cast("bigint").alias("missing_count"),
                F.round(F.lit(100.0) * safe_ratio(F.col("missing_count"), F.col("_rows")), 2).alias("missing_pct"),
            )
        )
    return _stack(parts)


def profile_duplicate_rows(feeds: Feeds, names: Sequence[str] = WAREHOUSE_FEEDS) -> DataFrame:
    """Rows minus distinct rows per feed, ignoring the row ordinal."""
    parts = []
    for feed in names:
        groups = feeds.raw(feed).groupBy(*data_columns(feed)).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")).select(
                F.lit(feed).alias("feed"), "duplicate_rows"
            )
        )
    return _stack(parts)


DUPLICATE_KEY_CHECKS: list[tuple[str, list[str]]] = [
    ("order_headers", ["order_id"]),
    ("shoppers", ["customer_id"]),
    ("products", ["product_id"]),
    ("sellers", ["seller_id"]),
    ("order_items", ["order_id", "order_item_id"]),
    ("order_payments", ["order_id", "payment_sequential"]),
    ("order_reviews", ["review_id"]),
    ("order_reviews", ["order_id"]),
    ("zip_geolocation", data_columns("zip_geolocation")),
    ("zip_geolocation", ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"]),
]


def key_text(cols: Sequence[str]):
    """A key value as text, parts joined by '|', NULL parts empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def profile_duplicate_keys(feeds: Feeds, examples: int = 10) -> DataFrame:
    parts = []
    for feed, keys in DUPLICATE_KEY_CHECKS:
        tag = {"feed": feed, "key_columns": ", ".join(keys)}
        groups = feeds.raw(feed).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        surplus = groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
        surplus = surplus.select(*[F.lit(v).alias(n) for n, v in tag.items()], "duplicate_rows")
        dup = groups.where(F.col("n") > 1).select(key_text(keys).alias("key"))
        ex = _examples(dup, "key", examples, tag).withColumnRenamed("examples", "example_keys")
        parts.append(surplus.join(ex, ["feed", "key_columns"], "left"))
    return _stack(parts)


ORPHAN_LINKS: list[tuple[str, str, str, str]] = [
    ("order_headers", "customer_id", "shoppers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("shoppers", "customer_zip_code_prefix", "zip_geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "zip_geolocation", "geolocation_zip_code_prefix"),
]


def profile_orphan_keys(feeds: Feeds, examples: int = 5) -> DataFrame:
    parts = []
    for child, ccol, parent, pcol in ORPHAN_LINKS:
        tag = {"child": f"{child}.{ccol}", "parent": f"{parent}.{pcol}"}
        missing = key_except(feeds.raw(child), ccol, feeds.raw(parent), pcol)
        count = missing.agg(F.count(F.lit(1)).cast("bigint").alias("missing_count")).select(
            *[F.lit(v).alias(n) for n, v in tag.items()], "missing_count"
        )
        parts.append(count.join(_examples(missing, "value", examples, tag), ["child", "parent"], "left"))
    return _stack(parts)


def profile_date_ranges(feeds: Feeds) -> DataFrame:
    cols = TIME_COLUMNS["order_headers"]
    long = feeds.typed("order_headers").select(*cols).unpivot([], cols, "column_name", "t")
    return long.groupBy("column_name").agg(
        F.min("t").alias("min_time"),
        F.max("t").alias("max_time"),
        F.count_if(F.col("t").isNull()).cast("bigint").alias("missing_count"),
    )


def profile_date_anomalies(feeds: Feeds) -> DataFrame:
    o = feeds.typed("order_headers")
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    counts = o.agg(
        F.count_if(F.col("order_approved_at") < purchase).alias("approved_before_purchase"),
        F.count_if(delivered < purchase).alias("delivered_before_purchase"),
        F.count_if(estimate < purchase).alias("estimated_before_purchase"),
        F.count_if(delivered > estimate).alias("late_orders"),
        F.count_if(delivered.isNotNull()).alias("delivered_orders"),
    )
    return counts.select(
        *[F.col(c).cast("bigint").alias(c) for c in counts.columns],
        percent(F.col("late_orders"), F.col("delivered_orders")).alias("late_pct"),
    )


def profile_raw_kpis(feeds: Feeds) -> DataFrame:
    """Headline figures from raw rows; each distinct count is its own aggregate
    (one shuffle each) instead of one aggregate that expands every row."""
    items = feeds.typed("order_items")
    one = F.lit(1).alias("_k")
    orders = feeds.raw("order_headers").agg(F.count_distinct("order_id").alias("total_orders")).select(one, "*")
    money = items.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("price").alias("p"),
        F.sum("freight_value").alias("f"),
    ).select(one, "*")
    products = items.agg(F.count_distinct("product_id").alias("products_sold")).select(one, "*")
    sellers = items.agg(F.count_distinct("seller_id").alias("sellers_active")).select(one, "*")
    reviews = feeds.raw("order_reviews").agg(F.avg("review_score").alias("average_review_score")).select(one, "*")
    j = orders.join(money, "_k").join(products, "_k").join(sellers, "_k").join(reviews, "_k")
    total = F.coalesce(F.col("p"), F.lit(0)) + F.coalesce(F.col("f"), F.lit(0))
    return j.select(
        F.col("total_orders").cast("bigint"),
        F.col("total_items").cast("bigint"),
        F.col("products_sold").cast("bigint"),
        F.col("sellers_active").cast("bigint"),
        F.coalesce(F.col("p"), F.lit(0)).cast("double").alias("product_revenue"),
        F.coalesce(F.col("f"), F.lit(0)).cast("double").alias("freight_revenue"),
        total.cast("double").alias("total_revenue"),
        F.coalesce(safe_ratio(F.col("p"), F.col("total_orders")), F.lit(0.0)).alias("average_order_value"),
        F.coalesce(F.lit(100.0) * safe_ratio(F.col("f"), total), F.lit(0.0)).alias("freight_pct"),
        F.col("average_review_score").cast("double"),
    )


def profile_value_counts(feeds: Feeds) -> DataFrame:
    parts = []
    for feed, col in [("order_headers", "order_status"), ("order_payments", "payment_type")]:
        parts.append(
            feeds.raw(feed)
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(col).alias("column_name"), "value", "row_count")
        )
    return _stack(parts)


def profile_state_revenue(feeds: Feeds) -> DataFrame:
    items = feeds.typed("order_items").select("order_id", "price", "freight_value")
    orders = feeds.raw("order_headers").select("order_id", "customer_id")
    customers = feeds.raw("shoppers").select("customer_id", "customer_state")
    rows = items.join(orders, "order_id", "left").join(customers, "customer_id", "left")
    return (
        rows.groupBy("customer_state")
        .agg(F.sum(F.col("price") + F.col("freight_value")).cast("double").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("customer_state").asc_nulls_last())
    )


def profile_top_categories(feeds: Feeds, k: int = 20) -> DataFrame:
    items = feeds.typed("order_items").select("product_id", "price", "freight_value")
    products = feeds.raw("products").select("product_id", "product_category_name")
    translation = F.broadcast(
        feeds.raw("category_translation").select("product_category_name", "product_category_name_english")
    )
    rows = items.join(products, "product_id", "left").join(translation, "product_category_name", "left")
    per_name = rows.groupBy(
        F.coalesce(F.col("product_category_name_english"), F.lit("unknown")).alias("product_category_name_english")
    ).agg(F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    order = [F.col("revenue").desc(), F.col("product_category_name_english").asc()]
    top = per_name.orderBy(*order).limit(k)
    return top.select(
        "product_category_name_english",
        F.col("revenue").cast("double").alias("revenue"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("revenue_rank"),
    )


def customer_duplicate_members(feeds: Feeds) -> DataFrame:
    """Every raw customer row whose customer_id occurs on two or more rows."""
    rows = duplicate_members(feeds.raw("shoppers"), ["customer_id"])
    return rows.select(
        "line_no", "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state", F.col("copies").cast("bigint").alias("copies"),
    )
