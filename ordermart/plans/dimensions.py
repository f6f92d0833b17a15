"""Builders of the seven warehouse dimensions from the raw feeds.

Each builder returns a lazy DataFrame with the table's columns.  Surrogate
keys of a fresh build are distinct but sparse; stored loads number new
natural keys densely after the stored maximum (see ``plans.load``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_cast
from ..functions.text import normalize_code, normalize_text
from ..functions.time import calendar_parts, date_key, elapsed_day_diff, epoch_micros
from ..operators.keys import assign_sparse_keys, join_keys, row_keys
from ..operators.relational import first_row_per_key, nulls_last
from ..schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOLOCATION,
    DIM_PAYMENT_SUMMARY,
    DIM_PRODUCT,
    DIM_REVIEW,
    DIM_SELLER,
    TIME_COLUMNS,
    TableSpec,
)
from ..sources.feeds import Feeds

UNKNOWN = "unknown"
MISSING = "missing"
PAYMENT_FLAGS = {
    "has_voucher": "voucher",
    "has_credit_card": "credit_card",
    "has_boleto": "boleto",
    "has_debit_card": "debit_card",
}


def with_keys(df: DataFrame, spec: TableSpec, once: bool = False) -> DataFrame:
    """Key a freshly built dimension and put its columns in table order.

    Keys are distinct and deterministic but sparse, and need no extra job.
    A dimension computed ``once`` needs only distinct keys, which cost no
    shuffle; they differ from one computation to the next.
    """
    sk = spec.surrogate_key
    keyed = row_keys(df, sk) if once else assign_sparse_keys(df, spec.natural_key, sk)
    return keyed.select(*[c for c in spec.column_names if c in keyed.columns])


# --------------------------------------------------------------------------
# dim_date
# --------------------------------------------------------------------------


def observed_dates(feeds: Feeds) -> DataFrame:
    """Distinct calendar dates of every valid time in orders, items and reviews."""
    parts = []
    for feed, cols in TIME_COLUMNS.items():
        typed = feeds.typed(feed)
        parts.append(
            typed.select(F.explode(F.array(*[F.to_date(F.col(c)) for c in cols])).alias("full_date"))
        )
    dates = parts[0]
    for p in parts[1:]:
        dates = dates.unionByName(p)
    return dates.where(F.col("full_date").isNotNull()).distinct()


def date_attributes(dates: DataFrame) -> DataFrame:
    d = F.col("full_date")
    return dates.select(d, *[c.alias(n) for n, c in calendar_parts(d).items()])


def build_dim_date(feeds: Feeds) -> DataFrame:
    """Calendar rows of observed dates; date_sk is the yyyymmdd number."""
    attrs = date_attributes(observed_dates(feeds))
    return attrs.withColumn("date_sk", date_key(F.col("full_date"))).select(*DIM_DATE.column_names)


# --------------------------------------------------------------------------
# dim_geolocation
# --------------------------------------------------------------------------


def geolocation_rollup(geo: DataFrame) -> DataFrame:
    """One row per non-NULL ZIP: modal (city, state), centroid, row count.

    Rows are first counted per raw (zip, city, state) so that text cleaning
    runs once per distinct spelling, not once per row.
    """
    raw = geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
    spelled = raw.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip"),
        F.col("geolocation_city").alias("raw_city"),
        F.col("geolocation_state").alias("raw_state"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("geolocation_lat").cast("decimal(20,10)")).alias("lat_sum"),
        F.sum(F.col("geolocation_lng").cast("decimal(20,10)")).alias("lng_sum"),
    )
    cleaned = spelled.select(
        "zip",
        normalize_text(F.col("raw_city")).alias("city"),
        normalize_code(F.col("raw_state")).alias("state"),
        "n",
        "lat_sum",
        "lng_sum",
    )
    pairs = cleaned.groupBy("zip", "city", "state").agg(
        F.sum("n").alias("n"), F.sum("lat_sum").alias("lat_sum"), F.sum("lng_sum").alias("lng_sum")
    )
    mode_order = F.struct(-F.col("n"), *nulls_last(F.col("city")), *nulls_last(F.col("state")))
    per_zip = pairs.groupBy("zip").agg(
        F.min_by(F.struct("city", "state"), mode_order).alias("mode"),
        F.sum("n").alias("rows"),
        F.sum("lat_sum").alias("lat_sum"),
        F.sum("lng_sum").alias("lng_sum"),
    )
    return per_zip.select(
        F.col("zip").cast("int").alias("zip_code_prefix"),
        F.col("mode.city").alias("city"),
        F.col("mode.state").alias("state"),
        F.round(F.col("lat_sum") / F.col("rows"), 6).cast("double").alias("latitude"),
        F.round(F.col("lng_sum") / F.col("rows"), 6).cast("double").alias("longitude"),
        F.col("rows").cast("int").alias("source_row_count"),
    )


def build_dim_geolocation(feeds: Feeds) -> DataFrame:
    return with_keys(geolocation_rollup(feeds.raw("zip_geolocation")), DIM_GEOLOCATION)


# --------------------------------------------------------------------------
# dim_customer, dim_seller
# --------------------------------------------------------------------------


def link_geolocation(df: DataFrame, zip_col: str, city_col: str, state_col: str, geo: DataFrame) -> DataFrame:
    """Add geolocation_sk by (zip, city, state), NULL equal to NULL, no ZIP fallback."""
    g = geo.select(
        F.col("zip_code_prefix").alias("_g_zip"),
        F.col("city").alias("_g_city"),
        F.col("state").alias("_g_state"),
        F.col("geolocation_sk"),
    )
    cond = (
        df[zip_col].eqNullSafe(g["_g_zip"])
        & df[city_col].eqNullSafe(g["_g_city"])
        & df[state_col].eqNullSafe(g["_g_state"])
    )
    linked = df.join(g, cond, "left").drop("_g_zip", "_g_city", "_g_state")
    return linked.withColumn("geo_matched", F.col("geolocation_sk").isNotNull())


def customer_rows(shoppers: DataFrame) -> DataFrame:
    """First record per customer id with cleaned city and state (no keys)."""
    first = first_row_per_key(shoppers, ["customer_id"], [F.col("line_no")])
    return first.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        normalize_text(F.col("customer_city")).alias("customer_city"),
        normalize_code(F.col("customer_state")).alias("customer_state"),
    )


def build_dim_customer(feeds: Feeds, dim_geolocation: DataFrame | None, once: bool = False) -> DataFrame:
    rows = customer_rows(feeds.raw("shoppers"))
    if dim_geolocation is None:
        return with_keys(rows, DIM_CUSTOMER, once)
    linked = link_geolocation(rows, "customer_zip_code_prefix", "customer_city", "customer_state", dim_geolocation)
    return with_keys(linked, DIM_CUSTOMER, once)


def seller_rows(sellers: DataFrame) -> DataFrame:
    first = first_row_per_key(sellers, ["seller_id"], [F.col("line_no")])
    return first.select(
        "seller_id",
        "seller_zip_code_prefix",
        normalize_text(F.col("seller_city")).alias("seller_city"),
        normalize_code(F.col("seller_state")).alias("seller_state"),
    )


def build_dim_seller(feeds: Feeds, dim_geolocation: DataFrame | None, once: bool = False) -> DataFrame:
    rows = seller_rows(feeds.raw("sellers"))
    if dim_geolocation is None:
        return with_keys(rows, DIM_SELLER, once)
    linked = link_geolocation(rows, "seller_zip_code_prefix", "seller_city", "seller_state", dim_geolocation)
    return with_keys(linked, DIM_SELLER, once)


# --------------------------------------------------------------------------
# dim_product
# --------------------------------------------------------------------------


def translation_lookup(translation: DataFrame) -> DataFrame:
    """English name per source category; NULL names count as 'unknown'.

    The translation table is fixed-size reference data, so it is broadcast.
    """
    named = translation.withColumn(
        "product_category_name", F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN))
    )
    first = first_row_per_key(named, ["product_category_name"], [F.col("line_no")])
    return F.broadcast(
        first.select(
            F.col("product_category_name").alias("_t_name"),
            F.col("product_category_name_english").alias("_t_english"),
        )
    )


def product_rows(products: DataFrame, translation: DataFrame) -> DataFrame:
    first = first_row_per_key(products, ["product_id"], [F.col("line_no")])
    named = first.withColumn(
        "product_category_name", F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN))
    )
    t = translation_lookup(translation)
    joined = named.join(t, named["product_category_name"] == t["_t_name"], "left")
    size = {c: exact_cast(F.col(c), "decimal(12,2)", c) for c in
            ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]}
    volume = size["product_length_cm"] * size["product_height_cm"] * size["product_width_cm"]
    return joined.select(
        "product_id",
        "product_category_name",
        F.coalesce(F.col("_t_english"), F.lit(UNKNOWN)).alias("product_category_name_english"),
        exact_cast(F.col("product_name_lenght"), "int", "product_name_lenght").alias("product_name_length"),
        exact_cast(F.col("product_description_lenght"), "int", "product_description_lenght").alias("product_description_length"),
        exact_cast(F.col("product_photos_qty"), "int", "product_photos_qty").alias("product_photos_qty"),
        *[c.alias(n) for n, c in size.items()],
        exact_cast(volume, "decimal(18,2)", "product volume").alias("product_volume_cm3"),
    )


def build_dim_product(feeds: Feeds, once: bool = False) -> DataFrame:
    rows = product_rows(feeds.raw("products"), feeds.raw("category_translation"))
    return with_keys(rows, DIM_PRODUCT, once)


# --------------------------------------------------------------------------
# dim_payment_summary
# --------------------------------------------------------------------------


def payment_summary_rows(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order of ``orders``; unpaid orders get zeros and 'missing'.

    Two aggregation levels, both combined map-side: per (order, type), then
    per order.  The primary type is the smallest (-value, -rows, name).
    """
    # Few spellings stand for all payments: clean each once and send it to the payments, which stay where they are.
    spellings = payments.select("payment_type").distinct()
    spellings = spellings.select("payment_type", normalize_text(F.col("payment_type")).alias("ptype"))
    typed = payments.join(F.broadcast(spellings), "payment_type", "left")
    per_type = typed.groupBy("order_id", "ptype").agg(
        F.sum("payment_value").alias("v"),
        F.count(F.lit(1)).alias("n"),
        F.max("payment_installments").alias("mi"),
    )
    primary_order = F.when(F.col("ptype").isNotNull(), F.struct(-F.col("v"), -F.col("n"), F.col("ptype")))
    # Sums by type are moved before they are gathered by order: they are few and narrower than what is gathered.
    per_order = per_type.repartition("order_id").groupBy("order_id").agg(
        F.sum("n").alias("payment_count"),
        F.count("ptype").alias("payment_type_count"),
        F.min_by("ptype", primary_order).alias("primary_payment_type"),
        F.max("mi").alias("max_payment_installments"),
        F.sum("v").alias("total_payment_value"),
        *[F.bool_or(F.col("ptype") == t).alias(flag) for flag, t in PAYMENT_FLAGS.items()],
    )
    spine = orders.select("order_id").distinct()
    joined = spine.join(per_order, "order_id", "left")
    return joined.select(
        "order_id",
        F.coalesce(F.col("payment_count"), F.lit(0)).cast("int").alias("payment_count"),
        F.coalesce(F.col("payment_type_count"), F.lit(0)).cast("int").alias("payment_type_count"),
        F.coalesce(F.col("primary_payment_type"), F.lit(MISSING)).alias("primary_payment_type"),
        F.coalesce(F.col("max_payment_installments"), F.lit(0)).cast("int").alias("max_payment_installments"),
        F.coalesce(F.col("total_payment_value"), F.lit(0)).cast("decimal(14,2)").alias("total_payment_value"),
        *[F.coalesce(F.col(flag), F.lit(False)).alias(flag) for flag in PAYMENT_FLAGS],
    )


def build_dim_payment_summary(feeds: Feeds, once: bool = False) -> DataFrame:
    rows = payment_summary_rows(feeds.raw("order_headers"), feeds.typed("order_payments"))
    return with_keys(rows, DIM_PAYMENT_SUMMARY, once)


def orders_without_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with no payment row at all (NULL-type payments still count)."""
    spine = orders.select("order_id", "order_status").dropDuplicates(["order_id"])
    return spine.join(payments.select("order_id"), "order_id", "left_anti")


# --------------------------------------------------------------------------
# dim_review
# --------------------------------------------------------------------------


def review_rows(reviews: DataFrame, comments: bool = True) -> DataFrame:
    """One canonical review per order: latest answer, latest creation, smallest id.

    Without ``comments``, the two free-text columns are neither read nor returned.
    """
    ans = F.col("review_answer_timestamp")
    cre = F.col("review_creation_date")
    rid = F.col("review_id")
    texts = ["review_comment_title", "review_comment_message"] if comments else []
    kept = ["review_id", "review_score", *texts, "review_creation_date", "review_answer_timestamp"]
    # The order's terms come first in the row itself, so that ids are moved once.
    order = [ans.isNull(), -epoch_micros(ans), cre.isNull(), -epoch_micros(cre), rid.isNull()]
    per_order = reviews.groupBy("order_id").agg(
        F.min(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)], *kept)).alias("r"),
        F.count(F.lit(1)).alias("review_count"),
    )
    r = {c: F.col(f"r.{c}") for c in kept}
    return per_order.select(
        "order_id",
        r["review_id"].alias("review_id"),
        r["review_score"].cast("smallint").alias("review_score"),
        *[r[c].alias(c) for c in texts],
        r["review_creation_date"].alias("review_creation_date"),
        r["review_answer_timestamp"].alias("review_answer_timestamp"),
        elapsed_day_diff(r["review_answer_timestamp"], r["review_creation_date"]).alias("review_response_days"),
        F.col("review_count").cast("int").alias("review_count"),
        F.lit(True).alias("is_canonical_review"),
    )


def build_dim_review(feeds: Feeds, comments: bool = True, once: bool = False) -> DataFrame:
    """Reviews keyed by order; orders are numbered by themselves, so that no review text is sorted for it."""
    reviews = feeds.typed("order_reviews")
    if once:
        return with_keys(review_rows(reviews, comments), DIM_REVIEW, once)
    keys = assign_sparse_keys(reviews.select("order_id").distinct(), ["order_id"], DIM_REVIEW.surrogate_key)
    keyed = join_keys(review_rows(reviews, comments), keys, ["order_id"])
    return keyed.select(*[c for c in DIM_REVIEW.column_names if c in keyed.columns])


# --------------------------------------------------------------------------
# City spellings
# --------------------------------------------------------------------------


def normalized_city_names(feeds: Feeds) -> DataFrame:
    """Every distinct raw city spelling with its normalized form and source count."""
    sources = [
        ("shoppers", "customer_city"),
        ("sellers", "seller_city"),
        ("zip_geolocation", "geolocation_city"),
    ]
    parts = [
        feeds.raw(feed).select(F.col(col).alias("raw_city"), F.lit(i).alias("src"))
        for i, (feed, col) in enumerate(sources)
    ]
    cities = parts[0]
    for p in parts[1:]:
        cities = cities.unionByName(p)
    per_value = (
        cities.where(F.col("raw_city").isNotNull())
        .groupBy("raw_city")
        .agg(F.count_distinct("src").cast("int").alias("sources"))
    )
    return per_value.select("raw_city", normalize_text(F.col("raw_city")).alias("normalized_city"), "sources")
