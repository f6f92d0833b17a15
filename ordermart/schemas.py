"""Declared schemas of the raw feeds and of the warehouse tables.

Raw feeds arrive as text-heavy exports: times are text, money is a float,
and any text column may carry a missing token instead of NULL.  Every reader
applies these declared schemas instead of inferring types, and every
warehouse write casts to the table spec below, so a load never depends on
what a particular file happened to contain.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# --------------------------------------------------------------------------
# Raw feeds: (column, Spark SQL type) in export order.
# --------------------------------------------------------------------------

FEEDS: dict[str, list[tuple[str, str]]] = {
    "order_headers": [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "string"),
        ("order_approved_at", "string"),
        ("order_delivered_carrier_date", "string"),
        ("order_delivered_customer_date", "string"),
        ("order_estimated_delivery_date", "string"),
    ],
    "order_items": [
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "string"),
        ("price", "double"),
        ("freight_value", "double"),
        ("line_no", "bigint"),
    ],
    "order_payments": [
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", "double"),
    ],
    "order_reviews": [
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "int"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "string"),
        ("review_answer_timestamp", "string"),
    ],
    "shoppers": [
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "int"),
        ("customer_city", "string"),
        ("customer_state", "string"),
        ("line_no", "bigint"),
    ],
    "zip_geolocation": [
        ("geolocation_zip_code_prefix", "int"),
        ("geolocation_lat", "double"),
        ("geolocation_lng", "double"),
        ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ],
    "products": [
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_lenght", "double"),
        ("product_description_lenght", "double"),
        ("product_photos_qty", "double"),
        ("product_weight_g", "double"),
        ("product_length_cm", "double"),
        ("product_height_cm", "double"),
        ("product_width_cm", "double"),
        ("line_no", "bigint"),
    ],
    "sellers": [
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "int"),
        ("seller_city", "string"),
        ("seller_state", "string"),
        ("line_no", "bigint"),
    ],
    "category_translation": [
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
        ("line_no", "bigint"),
    ],
    "market_notes": [
        ("doc_name", "string"),
        ("doc_text", "string"),
    ],
}

# The nine feeds a warehouse load reads (curated notes load separately).
WAREHOUSE_FEEDS = [
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "shoppers",
    "zip_geolocation",
    "products",
    "sellers",
    "category_translation",
]

# Columns holding time text, parsed to TIMESTAMP_NTZ by the typed readers.
TIME_COLUMNS: dict[str, list[str]] = {
    "order_headers": [
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "order_items": ["shipping_limit_date"],
    "order_reviews": ["review_creation_date", "review_answer_timestamp"],
}

# Money columns, carried as exact cents once typed.
MONEY_COLUMNS: dict[str, list[str]] = {
    "order_items": ["price", "freight_value"],
    "order_payments": ["payment_value"],
}

# Ordinal column that records a row's position in its source export.
ORDINAL = "line_no"

MONEY = "decimal(14,2)"

# --------------------------------------------------------------------------
# Warehouse tables.
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: typed columns, keys and declared constraints."""

    name: str
    columns: list[tuple[str, str]]
    natural_key: list[str]
    surrogate_key: str
    required: list[str]
    # rule name -> SQL predicate that every row must satisfy (NULL passes)
    checks: dict[str, str] = field(default_factory=dict)
    # column -> (referenced table, referenced column)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


DIM_DATE = TableSpec(
    name="dim_date",
    columns=[
        ("date_sk", "bigint"),
        ("full_date", "date"),
        ("year", "smallint"),
        ("quarter", "smallint"),
        ("month", "smallint"),
        ("month_name", "string"),
        ("day", "smallint"),
        ("day_of_week", "smallint"),
        ("day_name", "string"),
        ("week_of_year", "smallint"),
        ("is_weekend", "boolean"),
    ],
    natural_key=["full_date"],
    surrogate_key="date_sk",
    required=[
        "date_sk", "full_date", "year", "quarter", "month", "month_name", "day",
        "day_of_week", "day_name", "week_of_year", "is_weekend",
    ],
    checks={
        "check:month": "month BETWEEN 1 AND 12",
        "check:quarter": "quarter BETWEEN 1 AND 4",
        "check:day": "day BETWEEN 1 AND 31",
        "check:day_of_week": "day_of_week BETWEEN 1 AND 7",
        "check:week_of_year": "week_of_year BETWEEN 1 AND 53",
    },
)

DIM_GEOLOCATION = TableSpec(
    name="dim_geolocation",
    columns=[
        ("geolocation_sk", "bigint"),
        ("zip_code_prefix", "int"),
        ("city", "string"),
        ("state", "string"),
        ("latitude", "double"),
        ("longitude", "double"),
        ("source_row_count", "int"),
    ],
    natural_key=["zip_code_prefix"],
    surrogate_key="geolocation_sk",
    required=["geolocation_sk", "zip_code_prefix", "source_row_count"],
    checks={"check:source_row_count": "source_row_count > 0"},
)

DIM_CUSTOMER = TableSpec(
    name="dim_customer",
    columns=[
        ("customer_sk", "bigint"),
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "int"),
        ("customer_city", "string"),
        ("customer_state", "string"),
        ("geolocation_sk", "bigint"),
        ("geo_matched", "boolean"),
    ],
    natural_key=["customer_id"],
    surrogate_key="customer_sk",
    required=["customer_sk", "customer_id", "customer_unique_id"],
    foreign_keys={"geolocation_sk": ("dim_geolocation", "geolocation_sk")},
)

DIM_PRODUCT = TableSpec(
    name="dim_product",
    columns=[
        ("product_sk", "bigint"),
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
        ("product_name_length", "int"),
        ("product_description_length", "int"),
        ("product_photos_qty", "int"),
        ("product_weight_g", "decimal(12,2)"),
        ("product_length_cm", "decimal(12,2)"),
        ("product_height_cm", "decimal(12,2)"),
        ("product_width_cm", "decimal(12,2)"),
        ("product_volume_cm3", "decimal(18,2)"),
    ],
    natural_key=["product_id"],
    surrogate_key="product_sk",
    required=["product_sk", "product_id"],
)

DIM_SELLER = TableSpec(
    name="dim_seller",
    columns=[
        ("seller_sk", "bigint"),
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "int"),
        ("seller_city", "string"),
        ("seller_state", "string"),
        ("geolocation_sk", "bigint"),
        ("geo_matched", "boolean"),
    ],
    natural_key=["seller_id"],
    surrogate_key="seller_sk",
    required=["seller_sk", "seller_id"],
    foreign_keys={"geolocation_sk": ("dim_geolocation", "geolocation_sk")},
)

DIM_PAYMENT_SUMMARY = TableSpec(
    name="dim_payment_summary",
    columns=[
        ("payment_summary_sk", "bigint"),
        ("order_id", "string"),
        ("payment_count", "int"),
        ("payment_type_count", "int"),
        ("primary_payment_type", "string"),
        ("max_payment_installments", "int"),
        ("total_payment_value", MONEY),
        ("has_voucher", "boolean"),
        ("has_credit_card", "boolean"),
        ("has_boleto", "boolean"),
        ("has_debit_card", "boolean"),
    ],
    natural_key=["order_id"],
    surrogate_key="payment_summary_sk",
    required=[
        "payment_summary_sk", "order_id", "payment_count", "payment_type_count",
        "total_payment_value", "has_voucher", "has_credit_card", "has_boleto",
        "has_debit_card",
    ],
    checks={
        "check:payment_count": "payment_count >= 0",
        "check:payment_type_count": "payment_type_count >= 0",
        "check:max_payment_installments": "max_payment_installments >= 0",
        "check:total_payment_value": "total_payment_value >= 0",
    },
)

DIM_REVIEW = TableSpec(
    name="dim_review",
    columns=[
        ("review_sk", "bigint"),
        ("order_id", "string"),
        ("review_id", "string"),
        ("review_score", "smallint"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "timestamp_ntz"),
        ("review_answer_timestamp", "timestamp_ntz"),
        ("review_response_days", "int"),
        ("review_count", "int"),
        ("is_canonical_review", "boolean"),
    ],
    natural_key=["order_id"],
    surrogate_key="review_sk",
    required=["review_sk", "order_id", "review_count", "is_canonical_review"],
    checks={
        "check:review_score": "review_score BETWEEN 1 AND 5",
        "check:review_count": "review_count >= 0",
    },
)

FACT_ORDER_ITEMS = TableSpec(
    name="fact_order_items",
    columns=[
        ("order_item_sk", "bigint"),
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("customer_sk", "bigint"),
        ("product_sk", "bigint"),
        ("seller_sk", "bigint"),
        ("payment_summary_sk", "bigint"),
        ("review_sk", "bigint"),
        ("customer_geolocation_sk", "bigint"),
        ("seller_geolocation_sk", "bigint"),
        ("purchase_date_sk", "bigint"),
        ("approved_date_sk", "bigint"),
        ("delivered_carrier_date_sk", "bigint"),
        ("delivered_customer_date_sk", "bigint"),
        ("estimated_delivery_date_sk", "bigint"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("order_approved_at", "timestamp_ntz"),
        ("order_delivered_carrier_date", "timestamp_ntz"),
        ("order_delivered_customer_date", "timestamp_ntz"),
        ("order_estimated_delivery_date", "timestamp_ntz"),
        ("shipping_limit_date", "timestamp_ntz"),
        ("product_revenue", MONEY),
        ("freight_value", MONEY),
        ("total_item_value", MONEY),
        ("delivery_days", "int"),
        ("estimated_delivery_days", "int"),
        ("delay_days", "int"),
        ("is_late", "boolean"),
    ],
    natural_key=["order_id", "order_item_id"],
    surrogate_key="order_item_sk",
    required=[
        "order_item_sk", "order_id", "order_item_id", "customer_sk", "product_sk",
        "seller_sk", "payment_summary_sk", "purchase_date_sk",
        "estimated_delivery_date_sk", "order_status", "order_purchase_timestamp",
        "order_estimated_delivery_date", "shipping_limit_date", "product_revenue",
        "freight_value", "total_item_value",
    ],
    checks={
        "check:product_revenue": "product_revenue >= 0",
        "check:freight_value": "freight_value >= 0",
        "check:total_item_value": "total_item_value >= 0",
    },
    foreign_keys={
        "customer_sk": ("dim_customer", "customer_sk"),
        "product_sk": ("dim_product", "product_sk"),
        "seller_sk": ("dim_seller", "seller_sk"),
        "payment_summary_sk": ("dim_payment_summary", "payment_summary_sk"),
        "review_sk": ("dim_review", "review_sk"),
        "customer_geolocation_sk": ("dim_geolocation", "geolocation_sk"),
        "seller_geolocation_sk": ("dim_geolocation", "geolocation_sk"),
        "purchase_date_sk": ("dim_date", "date_sk"),
        "approved_date_sk": ("dim_date", "date_sk"),
        "delivered_carrier_date_sk": ("dim_date", "date_sk"),
        "delivered_customer_date_sk": ("dim_date", "date_sk"),
        "estimated_delivery_date_sk": ("dim_date", "date_sk"),
    },
    partition_by=["purchase_month"],
)

# Load order: dimensions first, the fact last.
WAREHOUSE_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        DIM_DATE,
        DIM_GEOLOCATION,
        DIM_CUSTOMER,
        DIM_PRODUCT,
        DIM_SELLER,
        DIM_PAYMENT_SUMMARY,
        DIM_REVIEW,
        FACT_ORDER_ITEMS,
    ]
}

# Stored note table of the curated market notes.
NOTE_COLUMNS: list[tuple[str, str]] = [
    ("intelligence_track", "string"),
    ("entity_type", "string"),
    ("entity_value", "string"),
    ("search_query", "string"),
    ("intelligence_date", "date"),
    ("internal_metric_context", "string"),
    ("market_summary", "string"),
    ("target_customer_segment", "string"),
    ("business_recommendation", "string"),
    ("risk_or_challenge", "string"),
    ("source_titles", "string"),
    ("source_urls", "string"),
]
NOTE_KEY = ["intelligence_track", "entity_type", "entity_value", "search_query"]
NOTE_TEXT_FIELDS = [
    "market_summary",
    "target_customer_segment",
    "business_recommendation",
    "risk_or_challenge",
]
NOTE_JSON_FIELDS = ["internal_metric_context", "source_titles", "source_urls"]
NOTE_TRACKS = [
    "product_category_market",
    "geographic_logistics",
    "delivery_customer_experience",
]
