"""Job entry points: each takes a Spark session and the folder of raw feeds.

These are the functions a scheduler calls.  Every job reads the feeds (and
the curated notes) under their declared schemas and returns a DataFrame.
Jobs that need stored tables load them into a fresh folder below the
session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.time import parse_time_text
from .plans import analyses, annotations, checks, dimensions, profiling, questions, views
from .plans.load import stored_warehouse
from .plans.load import warehouse_load as load_into
from .plans.annotations import CATEGORY_TRACK, LEGACY_TYPE
from .plans.fact import load_report
from .plans.late_forecast import reported_forecast
from .plans.load import month_files
from .plans.load import warehouse_reload as reload_into
from .plans.metrics import metric_query as run_metric_query
from .plans.note_table import NoteTable, load_notes
from .plans.warehouse import Warehouse, build_for_figures, build_warehouse
from .schemas import NOTE_KEY, NOTE_TEXT_FIELDS, TIME_COLUMNS
from .session import checkpoint_root, scratch_location
from .sources.feeds import Feeds, invalid_time_count
from .sources.notes import json_items_ingest as unpack_items
from .sources.store import WarehouseStore

# Load times used when a job stores tables.
FIRST_LOAD = dt.datetime(2024, 1, 1, 0, 0, 0)
SECOND_LOAD = dt.datetime(2024, 1, 2, 0, 0, 0)
# Orders purchased from then on count as new in forecasts.
FORECAST_CUT = dt.datetime(2021, 5, 1)


# What figures read of each dimension beside its keys.
FIGURE_ATTRIBUTES = {
    "dim_date": ["full_date", "year", "month", "month_name"],
    "dim_geolocation": ["city", "state", "latitude", "longitude"],
    "dim_customer": ["customer_unique_id", "customer_city", "customer_state"],
    "dim_product": ["product_category_name", "product_category_name_english"],
    "dim_seller": ["seller_city", "seller_state"],
    "dim_payment_summary": views.PAYMENT_PROFILE,
    "dim_review": ["review_score", "review_response_days"],
}


def feeds_of(spark: SparkSession, feeds_dir: str) -> Feeds:
    """The raw feeds of one export folder."""
    return Feeds(spark, feeds_dir)


def built_warehouse(spark: SparkSession, feeds_dir: str, comments: bool = False) -> Warehouse:
    """All tables built from the feeds without storing them; the dimensions
    are checkpointed once so the fact and the view do not recompute them.
    Only jobs that return whole tables ask for the reviews' ``comments``."""
    return build_warehouse(feeds_of(spark, feeds_dir), checkpoint_dimensions=True, comments=comments)


def figures_warehouse(spark: SparkSession, feeds_dir: str, *dimensions: str, lasting_keys: bool = False) -> Warehouse:
    """The fact and the named dimensions, with only the columns that figures read."""
    return build_for_figures(feeds_of(spark, feeds_dir), {name: FIGURE_ATTRIBUTES[name] for name in dimensions}, lasting_keys)


def loaded_warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """Load the feeds into a fresh store and read the published tables back."""
    root = scratch_location(spark, "warehouse")
    load_into(spark, feeds_of(spark, feeds_dir), root, FIRST_LOAD)
    return stored_warehouse(spark, root)


def notes_of(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The curated note documents of one export folder."""
    return feeds_of(spark, feeds_dir).raw("market_notes")


def note_store_of(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The note table after loading every note document."""
    return annotations.note_store(notes_of(spark, feeds_dir))


def loaded_notes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The stored note table after loading every document in a run of its own."""
    table = NoteTable(WarehouseStore(spark, scratch_location(spark, "notes")))
    load_notes(notes_of(spark, feeds_dir), table, FIRST_LOAD)
    return table.rows()


# -- typed feeds ---------------------------------------------------------------


def orders_feed_typing(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The order feed typed, with a per-row count of unreadable time text."""
    raw = feeds_of(spark, feeds_dir).raw("order_headers")
    return raw.select(
        "order_id", "customer_id", "order_status",
        *[parse_time_text(F.col(c)).alias(c) for c in TIME_COLUMNS["order_headers"]],
        invalid_time_count("order_headers").alias("invalid_times"),
    )


def items_feed_typing(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The item feed typed: exact money, parsed shipping limits, missing tokens as NULL."""
    return feeds_of(spark, feeds_dir).typed("order_items").select(
        "line_no", "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
        "freight_value",
    )


# -- dimensions and fact ---------------------------------------------------------


def dim_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Calendar rows for every date observed in order, item and review times."""
    return dimensions.build_dim_date(feeds_of(spark, feeds_dir))


def dim_geolocation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One canonical city, state and centroid per ZIP prefix."""
    return dimensions.build_dim_geolocation(feeds_of(spark, feeds_dir))


def dim_customer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """First record per customer id, cleaned, linked to its geolocation."""
    feeds = feeds_of(spark, feeds_dir)
    return dimensions.build_dim_customer(feeds, dimensions.build_dim_geolocation(feeds))


def dim_seller(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """First record per seller id, cleaned, linked to its geolocation."""
    feeds = feeds_of(spark, feeds_dir)
    return dimensions.build_dim_seller(feeds, dimensions.build_dim_geolocation(feeds))


def dim_product(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """First record per product id with defaulted, translated category and volume."""
    return dimensions.build_dim_product(feeds_of(spark, feeds_dir))


def dim_payment_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One payment summary per order, unpaid orders included."""
    return dimensions.build_dim_payment_summary(feeds_of(spark, feeds_dir))


def dim_review(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One canonical review per order with its review count and response days."""
    return dimensions.build_dim_review(feeds_of(spark, feeds_dir))


def fact_order_items(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The order-item fact with resolved keys, amounts, day counts and lateness."""
    return figures_warehouse(spark, feeds_dir, "dim_geolocation", lasting_keys=True).fact


def fact_load_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows and money of the item feed by outcome: stored, repeated, or rejected with the missing keys."""
    return load_report(figures_warehouse(spark, feeds_dir).fact_build.resolved)


def fact_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Item rows that miss a required key, with the names of the missing keys."""
    return figures_warehouse(spark, feeds_dir).fact_build.rejects


def normalized_city_names(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every raw city spelling with its normalized form."""
    return dimensions.normalized_city_names(feeds_of(spark, feeds_dir))


def orders_without_payments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders that have no payment row."""
    feeds = feeds_of(spark, feeds_dir)
    return dimensions.orders_without_payments(feeds.raw("order_headers"), feeds.raw("order_payments"))


# -- loads -------------------------------------------------------------------------


def warehouse_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the feeds into a new store; rows inserted, updated and skipped per table."""
    root = scratch_location(spark, "warehouse")
    return load_into(spark, feeds_of(spark, feeds_dir), root, FIRST_LOAD).counts_frame(spark)


def warehouse_reload(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load twice on the same feeds; what the second load kept and moved."""
    root = scratch_location(spark, "warehouse")
    return reload_into(spark, feeds_of(spark, feeds_dir), root, FIRST_LOAD, SECOND_LOAD)


def constraint_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Violations per declared rule over the freshly built tables."""
    return checks.constraint_check(built_warehouse(spark, feeds_dir, comments=True).tables)


def check_required_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """NULL counts of the six required fact keys."""
    return checks.check_required_keys(figures_warehouse(spark, feeds_dir))


def check_nullable_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """NULL counts of the six optional fact keys."""
    return checks.check_nullable_keys(figures_warehouse(spark, feeds_dir, "dim_geolocation"))


def check_delivery_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whether late count, late rate and day averages can be computed."""
    return checks.check_delivery_metrics(figures_warehouse(spark, feeds_dir))


def check_review_metric(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whether the mean canonical review score can be computed."""
    reviews = dimensions.build_dim_review(feeds_of(spark, feeds_dir), comments=False)
    return checks.check_review_metric(Warehouse({"dim_review": reviews}, None))


# -- profiles ------------------------------------------------------------------------


def profile_shape(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows, column count and column names of each raw feed."""
    return profiling.profile_shape(feeds_of(spark, feeds_dir))


def profile_missing(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Missing values per raw column, where there are any."""
    return profiling.profile_missing(feeds_of(spark, feeds_dir))


def profile_duplicate_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Surplus identical rows per raw feed."""
    return profiling.profile_duplicate_rows(feeds_of(spark, feeds_dir))


def profile_duplicate_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Surplus rows for the business keys checked before loading, with examples."""
    return profiling.profile_duplicate_keys(feeds_of(spark, feeds_dir))


def profile_orphan_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Child key values with no parent for the links between feeds, with examples."""
    return profiling.profile_orphan_keys(feeds_of(spark, feeds_dir))


def profile_date_ranges(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Earliest, latest and missing values of the five order times."""
    return profiling.profile_date_ranges(feeds_of(spark, feeds_dir))


def profile_date_anomalies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders with out-of-sequence times and late deliveries."""
    return profiling.profile_date_anomalies(feeds_of(spark, feeds_dir))


def profile_raw_kpis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Headline figures straight from the raw feeds."""
    return profiling.profile_raw_kpis(feeds_of(spark, feeds_dir))


def profile_value_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Frequencies of raw order statuses and payment types."""
    return profiling.profile_value_counts(feeds_of(spark, feeds_dir))


def profile_state_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw item revenue by the raw customer state of the order."""
    return profiling.profile_state_revenue(feeds_of(spark, feeds_dir))


def profile_top_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The twenty English categories with the most raw item revenue."""
    return profiling.profile_top_categories(feeds_of(spark, feeds_dir))


def duplicate_members(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every raw customer row whose id occurs more than once."""
    return profiling.customer_duplicate_members(feeds_of(spark, feeds_dir))


# -- metrics, views and questions --------------------------------------------------


def metric_query(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue, orders, lateness and delivery days by customer state and category."""
    return run_metric_query(
        figures_warehouse(spark, feeds_dir, "dim_customer", "dim_product"),
        ["total_revenue", "total_orders", "late_delivery_rate", "average_delivery_days"],
        by=["customer_state", "product_category_name_english"],
    )


def vw_sales_overview(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The one-row summary of revenue, orders and service metrics."""
    return views.vw_sales_overview(figures_warehouse(spark, feeds_dir, "dim_review"))


def vw_monthly_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue, orders and service metrics per purchase month."""
    return views.vw_monthly_revenue(figures_warehouse(spark, feeds_dir, "dim_date", "dim_review"))


def vw_product_category_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue, orders and service metrics per product category."""
    return views.vw_product_category_performance(figures_warehouse(spark, feeds_dir, "dim_product", "dim_review"))


def vw_seller_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue, orders and service metrics per seller."""
    return views.vw_seller_performance(figures_warehouse(spark, feeds_dir, "dim_seller", "dim_review"))


def vw_delivery_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Delivery counts, lateness and day averages per month and status."""
    return views.vw_delivery_performance(figures_warehouse(spark, feeds_dir, "dim_date"))


def vw_customer_satisfaction(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue, delivery and response metrics per review score."""
    return views.vw_customer_satisfaction(figures_warehouse(spark, feeds_dir, "dim_review"))


def vw_payment_analysis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue and service metrics per payment profile."""
    return views.vw_payment_analysis(figures_warehouse(spark, feeds_dir, "dim_payment_summary", "dim_review"))


def vw_geographic_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue and service metrics per customer state, city and linked place."""
    return views.vw_geographic_revenue(figures_warehouse(spark, feeds_dir, "dim_customer", "dim_geolocation", "dim_review"))


def executive_kpis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The nine headline metrics in one row."""
    return questions.executive_kpis(figures_warehouse(spark, feeds_dir, "dim_review"))


def monthly_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue, orders and order value per purchase month, oldest first."""
    return questions.monthly_trend(figures_warehouse(spark, feeds_dir, "dim_date", "dim_review"))


def top_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten categories with the most revenue."""
    return questions.top_categories(figures_warehouse(spark, feeds_dir, "dim_product", "dim_review"))


def top_sellers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten sellers with the most revenue."""
    return questions.top_sellers(figures_warehouse(spark, feeds_dir, "dim_seller", "dim_review"))


def worst_delivery_months(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten purchase months with the highest late rate among delivered orders."""
    return questions.worst_delivery_months(figures_warehouse(spark, feeds_dir, "dim_date"))


def performance_by_score(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders, revenue, delivery and response time across review scores."""
    return questions.performance_by_score(figures_warehouse(spark, feeds_dir, "dim_review"))


def payment_mix(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every payment profile ranked by revenue."""
    return questions.payment_mix(figures_warehouse(spark, feeds_dir, "dim_payment_summary", "dim_review"))


def top_states(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten customer states with the most revenue, rolled up from places."""
    return questions.top_states(figures_warehouse(spark, feeds_dir, "dim_customer", "dim_geolocation", "dim_review"))


def category_targets(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten highest-revenue categories to research for market notes."""
    return questions.category_targets(figures_warehouse(spark, feeds_dir, "dim_product", "dim_review"))


def state_targets(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five highest-revenue customer states to research for logistics notes."""
    return questions.state_targets(figures_warehouse(spark, feeds_dir, "dim_customer", "dim_geolocation", "dim_review"))


def delivery_risk_targets(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five most often late categories among those with at least mean revenue."""
    return questions.delivery_risk_targets(figures_warehouse(spark, feeds_dir, "dim_product", "dim_review"))


def category_risk_signals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five highest-revenue categories with lateness, score and freight share."""
    return questions.category_risk_signals(figures_warehouse(spark, feeds_dir, "dim_product", "dim_review"))


def adhoc_select(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A trusted caller's query over tables and views, with the default row cap."""
    wh = built_warehouse(spark, feeds_dir)
    store = note_store_of(spark, feeds_dir)
    notes = {
        "dim_external_intelligence": store,
        "vw_product_category_intelligence": annotations.vw_product_category_intelligence(wh, store),
        "vw_geographic_intelligence": annotations.vw_geographic_intelligence(wh, store),
        "vw_delivery_intelligence": annotations.vw_delivery_intelligence(store),
    }
    return questions.adhoc_select(
        wh,
        "SELECT g.customer_state, sum(g.total_revenue) AS revenue, sum(g.total_orders) AS orders, "
        "count(DISTINCT i.search_query) AS notes "
        "FROM vw_geographic_revenue g LEFT JOIN vw_geographic_intelligence i ON i.customer_state = g.customer_state "
        "GROUP BY g.customer_state ORDER BY revenue DESC, g.customer_state",
        max_rows=100,
        extra=notes,
    )


# -- curated notes ---------------------------------------------------------------


def json_items_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every element of every note document's items array."""
    return unpack_items(notes_of(spark, feeds_dir))


def annotation_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Note items that fail validation, with the first reason found."""
    return annotations.annotation_rejects(notes_of(spark, feeds_dir))


def annotation_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load every note document into a new note table and return what was stored."""
    return loaded_notes(spark, feeds_dir).select(
        *NOTE_KEY, "intelligence_date", "internal_metric_context", *NOTE_TEXT_FIELDS, "source_titles", "source_urls",
        "load_count",
    )


def annotation_store_merge(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Keys, documents and times of the stored notes after one run per document."""
    return loaded_notes(spark, feeds_dir).select(
        "note_sk", *NOTE_KEY, "created_doc", "updated_doc", "created_at", "updated_at"
    )


def annotation_load_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per note document: items, rejected, renamed, inserted and updated keys."""
    return annotations.annotation_load_counts(notes_of(spark, feeds_dir))


def legacy_entity_type_rename(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rename the older entity type in the stored table after loading the first note document."""
    table = NoteTable(WarehouseStore(spark, scratch_location(spark, "notes")))
    load_notes(notes_of(spark, feeds_dir), table, FIRST_LOAD, documents=1)
    renamed = table.rename_legacy(SECOND_LOAD)
    left = F.count_if((F.col("intelligence_track") == CATEGORY_TRACK) & (F.col("entity_type") == LEGACY_TYPE))
    return table.rows().select(
        F.lit(renamed).cast("long").alias("renamed"), left.alias("remaining_legacy"), F.count("*").alias("stored_rows")
    )


def vw_product_category_intelligence(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Category performance joined to category market notes."""
    return annotations.vw_product_category_intelligence(
        figures_warehouse(spark, feeds_dir, "dim_product", "dim_review"), note_store_of(spark, feeds_dir)
    )


def vw_geographic_intelligence(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """State rollups joined to regional logistics notes."""
    wh = figures_warehouse(spark, feeds_dir, "dim_customer", "dim_geolocation", "dim_review")
    return annotations.vw_geographic_intelligence(wh, note_store_of(spark, feeds_dir))


def vw_delivery_intelligence(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The delivery and customer-experience notes."""
    return annotations.vw_delivery_intelligence(note_store_of(spark, feeds_dir))


def annotated_top_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five annotated categories with the most revenue."""
    wh = figures_warehouse(spark, feeds_dir, "dim_product", "dim_review")
    return annotations.annotated_top_categories(wh, note_store_of(spark, feeds_dir))


def repeat_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """People with more than one order, with revenue and purchase span."""
    return questions.repeat_customers(figures_warehouse(spark, feeds_dir, "dim_customer"))


def seller_delivery_risk(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten most often late sellers among those with at least mean revenue."""
    return questions.seller_delivery_risk(figures_warehouse(spark, feeds_dir, "dim_seller", "dim_review"))


# -- analyses --------------------------------------------------------------------


def products_bought_together(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance."""
    return analyses.products_bought_together(figures_warehouse(spark, feeds_dir, "dim_product"))


def customer_cohorts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers by the month of their first purchase, and how many buy again in each later month."""
    return analyses.customer_cohorts(figures_warehouse(spark, feeds_dir, "dim_customer"))


def shipping_lanes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Freight, distance, delivery time and lateness between seller and customer states."""
    return analyses.shipping_lanes(figures_warehouse(spark, feeds_dir, "dim_customer", "dim_seller", "dim_geolocation"))


def seller_dispatch_record(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Late dispatches of every seller, and the late deliveries that follow from them."""
    return analyses.seller_dispatch_record(figures_warehouse(spark, feeds_dir, "dim_seller"))


def payment_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What was paid for each order against the value of its items."""
    return analyses.payment_reconciliation(feeds_of(spark, feeds_dir))


def review_complaint_words(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Words of bad and good reviews, with the share of reviews of each kind that have them."""
    checkpoint_root(spark)
    return analyses.review_complaint_words(dimensions.review_rows(feeds_of(spark, feeds_dir).typed("order_reviews")))


def late_delivery_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The probability of a late delivery for every new order, learned from past deliveries."""
    checkpoint_root(spark)
    return reported_forecast(feeds_of(spark, feeds_dir), FORECAST_CUT)


def fact_order_items_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows, files and bytes of each purchase month of the stored fact."""
    root = scratch_location(spark, "warehouse")
    return month_files(spark, root, load_into(spark, feeds_of(spark, feeds_dir), root, FIRST_LOAD).version)
