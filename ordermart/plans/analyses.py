"""Analyses beside the standing views: baskets, cohorts, lanes, dispatch, payments, complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_ratio
from ..functions.text import normalize_text
from ..operators.relational import first_row_per_key
from ..sources.feeds import Feeds
from ..sources.store import purchase_month
from .metrics import aggregate
from .warehouse import Warehouse

EARTH_RADIUS_KM = 6371.0
TOTAL = "decimal(24,2)"
# Products of one order that are paired in one task with as many others.
BASKET_BLOCK = 1000


def products_bought_together(wh: Warehouse) -> DataFrame:
    """Every pair of products that share an order, and how much more often than chance (``lift``).

    A product counts once per order.  A very large order is paired block by
    block, so its products never meet in one task.
    """
    names = wh["dim_product"].select("product_sk", "product_id")
    bought = wh.fact.select("order_id", "product_sk").join(names, "product_sk").select("order_id", "product_id")
    baskets = bought.distinct().checkpoint()
    alone = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    orders = baskets.agg(F.count_distinct("order_id").alias("all_orders"))
    blocks = F.ceil(F.col("products") / BASKET_BLOCK).cast("int")
    several = baskets.groupBy("order_id").agg(F.count("*").alias("products")).where("products > 1")
    sized = baskets.join(several.select("order_id", blocks.alias("blocks")), "order_id")
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    first = sized.select("order_id", own.alias("block"), F.col("product_id").alias("product_a"))
    second = sized.select(
        "order_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("product_id").alias("product_b")
    )
    pairs = first.join(second, ["order_id", "block"]).where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    together, chance = F.col("orders_together") * F.col("all_orders"), F.col("orders_a") * F.col("orders_b")
    return (
        counted.join(alone.toDF("product_a", "orders_a"), "product_a")
        .join(alone.toDF("product_b", "orders_b"), "product_b")
        .crossJoin(F.broadcast(orders))  # one row
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", safe_ratio(together, chance).alias("lift"))
    )


def customer_cohorts(wh: Warehouse) -> DataFrame:
    """Customers by the month of their first purchase: who bought again how many months later, and for how much."""
    people = wh["dim_customer"].select("customer_sk", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    # A row per person and month of purchase: what follows is bounded by the months on record.
    months = (
        wh.fact.join(people, "customer_sk")
        .groupBy("customer_unique_id", purchase_month().alias("month"))
        .agg(F.count_distinct("order_id").alias("orders"), F.sum("total_item_value").alias("revenue"))
    )
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    found = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("orders").alias("total_orders"),
            F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        )
    )
    # All of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return found.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers", "total_orders", "total_revenue",
        safe_ratio(F.col("active_customers"), F.col("cohort_customers")).alias("retention_rate"),
    )


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    up, along = F.sin((b - a) / 2), F.sin(F.radians(lng_b - lng_a) / 2)
    half_chord = up * up + F.cos(a) * F.cos(b) * along * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def shipping_lanes(wh: Warehouse) -> DataFrame:
    """Freight, distance, delivery time and lateness from every seller state to every customer state."""
    rows = wh.fact.join(wh["dim_seller"].select("seller_sk", "seller_state"), "seller_sk", "left")
    rows = rows.join(wh["dim_customer"].select("customer_sk", "customer_state"), "customer_sk", "left")
    for role in ("seller", "customer"):
        place = wh["dim_geolocation"].select(
            F.col("geolocation_sk").alias(f"{role}_geolocation_sk"),
            F.col("latitude").alias(f"{role}_lat"),
            F.col("longitude").alias(f"{role}_lng"),
            F.lit(True).alias(f"{role}_located"),
        )
        rows = rows.join(place, f"{role}_geolocation_sk", "left")
    located = F.coalesce(F.col("seller_located") & F.col("customer_located"), F.lit(False))
    rows = rows.withColumn("km", F.when(located, distance_km(*map(F.col, ["seller_lat", "seller_lng", "customer_lat", "customer_lng"]))))
    keys = ["seller_state", "customer_state"]
    metrics = ["total_orders", "total_order_items", "freight_revenue", "average_delivery_days", "late_delivery_rate"]
    distances = rows.groupBy(*keys).agg(F.count_if(located).alias("located_items"), F.avg("km").alias("average_distance_km"))
    distances = distances.toDF("from_state", "to_state", *distances.columns[2:])
    same = F.col("seller_state").eqNullSafe(F.col("from_state")) & F.col("customer_state").eqNullSafe(F.col("to_state"))
    return aggregate(rows, keys, metrics).join(distances, same).select(
        *keys, "total_orders", "total_order_items", F.col("freight_revenue").cast(TOTAL).alias("freight_revenue"),
        safe_ratio(F.col("freight_revenue"), F.col("total_order_items")).alias("average_freight"), "located_items",
        "average_distance_km", "average_delivery_days", "late_delivery_rate",
    )


def seller_dispatch_record(wh: Warehouse) -> DataFrame:
    """How often each seller hands items over after the shipping limit, and which late deliveries follow from that."""
    handed, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    known, late = handed.isNotNull() & limit.isNotNull(), F.coalesce(F.col("is_late"), F.lit(False))
    counts = wh.fact.groupBy("seller_sk").agg(
        F.count("*").alias("total_order_items"),
        F.count_if(known).alias("dispatched_items"),
        F.count_if(handed > limit).alias("late_dispatches"),
        F.count_if(late).alias("late_deliveries"),
        F.count_if(late & (handed > limit)).alias("late_after_late_dispatch"),
        F.count_if(late & (handed <= limit)).alias("late_after_timely_dispatch"),
        F.count_if(late & ~known).alias("late_dispatch_unknown"),
    )
    return counts.join(wh["dim_seller"], "seller_sk").select(
        "seller_id", "seller_city", "seller_state", "total_order_items", "dispatched_items", "late_dispatches",
        safe_ratio(F.col("late_dispatches"), F.col("dispatched_items")).alias("late_dispatch_rate"),
        "late_deliveries", "late_after_late_dispatch", "late_after_timely_dispatch", "late_dispatch_unknown",
    )


def payment_reconciliation(feeds: Feeds) -> DataFrame:
    """What was paid for every order id of three feeds against the value of its items, and how they differ.

    The feeds are brought to one row per order by a single aggregation over
    their union, so no feed has to be complete.
    """
    items = first_row_per_key(
        feeds.typed("order_items").select("order_id", "order_item_id", "line_no", "price", "freight_value"),
        ["order_id", "order_item_id"], [F.col("line_no")],
    )
    value = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    nothing = F.lit(None)

    def part(rows: DataFrame, kind: str, amount: Column = nothing, payment: Column = nothing) -> DataFrame:
        return rows.select("order_id", F.lit(kind).alias("kind"), amount.cast(TOTAL).alias("amount"), payment.cast("int").alias("payment"))

    rows = (
        part(feeds.raw("order_headers"), "order")
        .union(part(items, "item", value))
        .union(part(feeds.typed("order_payments"), "payment", F.col("payment_value"), F.col("payment_sequential")))
    )

    def of(kind: str) -> Column:
        return F.col("kind") == kind

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(of(kind), F.col("amount"))), F.lit(0)).cast(TOTAL)

    orders = rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        total("item").alias("item_total"),
        total("payment").alias("paid_total"),
        (F.count_if(of("payment")) - F.count_distinct("payment")).alias("repeated_payments"),
        *[F.count_if(of(kind)).alias(f"{kind}s") for kind in ("order", "item", "payment")],
    )
    difference = (F.col("paid_total") - F.col("item_total")).cast(TOTAL)
    status = (
        F.when(F.col("orders") == 0, "unknown_order")
        .when(F.col("items") == 0, "no_items")
        .when(F.col("payments") == 0, "unpaid")
        .when(F.abs("difference") <= F.lit("0.01").cast("decimal(4,2)"), "matched")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    return orders.withColumn("difference", difference).select(
        "order_id", "item_total", "paid_total", "difference", "repeated_payments", status.alias("status")
    )


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """How often each word occurs in bad reviews (score 1 or 2) and in good ones (4 or 5), by review.

    ``reviews`` has one canonical review per order, with its texts.  A word is a
    longest run of letters after folding case and accents.
    """
    bad, good = F.col("review_score").isin(1, 2), F.col("review_score").isin(4, 5)

    def words(text: str) -> Column:
        return F.coalesce(F.regexp_extract_all(normalize_text(F.col(text)), F.lit(r"(\p{L}+)")), F.array().cast("array<string>"))

    found = reviews.where(bad | good).select(
        bad.alias("bad"), F.array_union(words("review_comment_title"), words("review_comment_message")).alias("words")
    )
    spoken = found.where(F.size("words") > 0).checkpoint()
    sizes = spoken.agg(F.count_if("bad").alias("all_bad"), F.count_if(~F.col("bad")).alias("all_good"))
    counts = spoken.select("bad", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews")
    )
    shares = counts.crossJoin(F.broadcast(sizes)).select(  # sizes is one row
        "word", "bad_reviews", "good_reviews",
        safe_ratio(F.col("bad_reviews"), F.col("all_bad")).alias("bad_share"),
        safe_ratio(F.col("good_reviews"), F.col("all_good")).alias("good_share"),
    )
    return shares.withColumn("lift", safe_ratio(F.col("bad_share"), F.col("good_share")))
