"""Curated market notes: validation, the note store, load counts and the
views that join notes to warehouse metrics.

Documents load one after another in ``doc_name`` order.  Instead of looping
over documents, the whole sequence is computed at once from the document
position ``n`` of every valid item:

* an item of document n with the older entity type is renamed before
  document n + 1 merges, so its final key is the renamed key unless n is
  the last document;
* a rename fails when the renamed key is already stored, i.e. when some
  other item with the same final key was written by a document <= n;
* a stored key's date is the load date of the first document that wrote
  it, its fields come from the last one, and load_count counts them.

Notes are fixed-size reference data, so they are broadcast into joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import unicode_trim
from ..operators.relational import first_row_per_key
from ..schemas import NOTE_JSON_FIELDS, NOTE_KEY, NOTE_TEXT_FIELDS, NOTE_TRACKS
from ..sources.notes import json_kind, note_items
from . import views
from .questions import ranked
from .warehouse import Warehouse

LEGACY_TYPE = "product_category_name_english"
CURRENT_TYPE = "product_category"
CATEGORY_TRACK = "product_category_market"
DEFAULT_FIRST_LOAD = dt.date(2024, 1, 1)
NOTES = [
    "market_summary", "target_customer_segment", "business_recommendation", "risk_or_challenge",
    "source_titles", "source_urls", "intelligence_date", "search_query",
]


def _field(item: Column, name: str) -> Column:
    return F.try_variant_get(item, f"$.{name}", "variant")


def _absent(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _is_text(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def _text(v: Column) -> Column:
    return F.when(_is_text(v), F.try_variant_get(v, "$", "string"))


def _first_name(conds: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for name, cond in reversed(conds):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def validated_items(notes: DataFrame) -> DataFrame:
    """Every item with its reject reason (NULL when valid) and clean fields."""
    items = note_items(notes)
    item = F.col("item")
    req = {f: _field(item, f) for f in NOTE_KEY}
    js = {f: _field(item, f) for f in NOTE_JSON_FIELDS}
    blank = {f: _absent(v) | (_is_text(v) & (unicode_trim(_text(v)) == "")) for f, v in req.items()}
    missing = F.array_compact(F.array(*[F.when(b, F.lit(f)) for f, b in blank.items()]))
    bad_json = _first_name([(f, ~_absent(v) & ~json_kind(v).isin("object", "array")) for f, v in js.items()])
    not_text = _first_name([(f, ~_is_text(v)) for f, v in req.items()])
    track = unicode_trim(_text(req["intelligence_track"]))
    reason = (
        F.when(F.col("item_kind") != "object", F.lit("row is not a JSON object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing required field(s): "), F.array_join(missing, ", ")))
        .when(bad_json.isNotNull(), F.concat(bad_json, F.lit(" must be a JSON object or array")))
        .when(not_text.isNotNull(), F.concat(not_text, F.lit(" must be text")))
        .when(~track.isin(NOTE_TRACKS), F.lit("unknown intelligence_track"))
    )
    is_obj = F.col("item_kind") == "object"
    fields = {f: F.when(is_obj, unicode_trim(_text(v))) for f, v in req.items()}
    texts = {
        f: F.when(is_obj & ~_absent(_field(item, f)), F.try_variant_get(item, f"$.{f}", "string"))
        for f in NOTE_TEXT_FIELDS
    }
    jsons = {f: F.when(is_obj & ~_absent(v), F.to_json(v)) for f, v in js.items()}
    return items.select(
        "doc_name", "item_pos", reason.alias("reason"),
        *[c.alias(n) for n, c in {**fields, **texts, **jsons}.items()],
    )


def annotation_rejects(notes: DataFrame) -> DataFrame:
    return validated_items(notes).where(F.col("reason").isNotNull()).select("doc_name", "item_pos", "reason")


def document_order(notes: DataFrame) -> DataFrame:
    """(doc_name, doc_idx, doc_count): position of each document by name.

    Numbered in one window: one row per document, a fixed, small set.
    """
    docs = notes.select("doc_name").distinct()
    return docs.select(
        "doc_name",
        F.row_number().over(Window.orderBy("doc_name")).alias("doc_idx"),
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("doc_count"),
    )


def winning_items(notes: DataFrame) -> DataFrame:
    """Valid items, one per (document, key): the last item with that key."""
    valid = validated_items(notes).where(F.col("reason").isNull()).drop("reason")
    valid = valid.join(F.broadcast(document_order(notes)), "doc_name")
    last = first_row_per_key(valid, ["doc_idx", *NOTE_KEY], [-F.col("item_pos")])
    legacy = (F.col("intelligence_track") == CATEGORY_TRACK) & (F.col("entity_type") == LEGACY_TYPE)
    canonical = F.when(legacy, F.lit(CURRENT_TYPE)).otherwise(F.col("entity_type"))
    final = F.when(legacy & (F.col("doc_idx") < F.col("doc_count")), canonical).otherwise(F.col("entity_type"))
    return last.select(
        "*", legacy.alias("is_legacy"), canonical.alias("canonical_type"), final.alias("final_type")
    )


def _load_date(start: dt.date, doc_idx: Column) -> Column:
    return F.date_add(F.lit(start), (doc_idx - 1).cast("int"))


def note_store(notes: DataFrame, first_load: dt.date = DEFAULT_FIRST_LOAD) -> DataFrame:
    """The stored note table after loading every document, with load_count.

    Document n loads on ``first_load`` + (n - 1) days.  Fails when a legacy
    rename would duplicate a stored key.
    """
    w = winning_items(notes)
    final_key = ["intelligence_track", "final_type", "entity_value", "search_query"]
    upto = Window.partitionBy(*final_key).orderBy("doc_idx").rangeBetween(Window.unboundedPreceding, 0)
    flagged = w.withColumn(
        "_collides",
        F.col("is_legacy") & (F.col("doc_idx") < F.col("doc_count")) & (F.count(F.lit(1)).over(upto) > 1),
    )
    fields = [*NOTE_TEXT_FIELDS, *NOTE_JSON_FIELDS]
    grouped = flagged.groupBy(*final_key).agg(
        F.min("doc_idx").alias("first_doc"),
        F.max_by(F.struct(*fields), F.col("doc_idx")).alias("last"),
        F.count(F.lit(1)).alias("load_count"),
        F.bool_or("_collides").alias("_collides"),
    )
    date = F.when(
        F.col("_collides"),
        F.raise_error(F.lit("renaming the legacy entity type would duplicate a stored note key")),
    ).otherwise(_load_date(first_load, F.col("first_doc")))
    return grouped.select(
        "intelligence_track",
        F.col("final_type").alias("entity_type"),
        "entity_value",
        "search_query",
        date.cast("date").alias("intelligence_date"),
        F.col("last.internal_metric_context").alias("internal_metric_context"),
        *[F.col(f"last.{f}").alias(f) for f in NOTE_TEXT_FIELDS],
        F.col("last.source_titles").alias("source_titles"),
        F.col("last.source_urls").alias("source_urls"),
        F.col("load_count").cast("int").alias("load_count"),
    )


def annotation_load_counts(notes: DataFrame) -> DataFrame:
    """Per document: items, rejected, renamed before it, inserted and updated keys."""
    items = validated_items(notes)
    docs = document_order(notes)
    per_doc = items.groupBy("doc_name").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )
    w = winning_items(notes)
    ck = ["intelligence_track", "canonical_type", "entity_value", "search_query"]
    before = Window.partitionBy(*ck).orderBy("doc_idx").rangeBetween(Window.unboundedPreceding, -1)
    marked = w.withColumn("_updated", ~F.col("is_legacy") & (F.count(F.lit(1)).over(before) > 0))
    merged = marked.groupBy("doc_idx").agg(
        F.count_if(~F.col("_updated")).alias("inserted"),
        F.count_if(F.col("_updated")).alias("updated"),
        F.count_if(F.col("is_legacy")).alias("legacy"),
    )
    renamed = merged.select((F.col("doc_idx") + 1).alias("doc_idx"), F.col("legacy").alias("renamed"))
    out = (
        docs.join(per_doc, "doc_name", "left")
        .join(merged.drop("legacy"), "doc_idx", "left")
        .join(renamed, "doc_idx", "left")
    )
    return out.select(
        "doc_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ["items", "rejected", "renamed", "inserted",
                                                                         "updated"]],
    )


# --------------------------------------------------------------------------
# Views joined to notes
# --------------------------------------------------------------------------


def _notes_for(store: DataFrame, track: str, entity_type: str) -> DataFrame:
    return F.broadcast(
        store.where((F.col("intelligence_track") == track) & (F.col("entity_type") == entity_type)).select(
            F.col("entity_value").alias("_entity"), *NOTES
        )
    )


def vw_product_category_intelligence(wh: Warehouse, store: DataFrame) -> DataFrame:
    cats = views.vw_product_category_performance(wh)
    notes = _notes_for(store, CATEGORY_TRACK, CURRENT_TYPE)
    j = cats.join(notes, cats["product_category_name_english"] == notes["_entity"], "inner")
    return j.select(
        "product_category_name_english", "total_revenue", "product_revenue", "freight_revenue", "total_orders",
        "average_order_value", "average_review_score", "late_delivery_rate", "freight_ratio", *NOTES,
    )


def vw_geographic_intelligence(wh: Warehouse, store: DataFrame) -> DataFrame:
    states = views.state_rollup(views.vw_geographic_revenue(wh), keep_null_state=False)
    notes = _notes_for(store, "geographic_logistics", "customer_state")
    j = states.join(notes, states["customer_state"] == notes["_entity"], "inner")
    return j.select(
        "customer_state", "total_revenue", "product_revenue", "freight_revenue", "total_orders",
        "average_order_value", "average_review_score", "late_delivery_rate", "average_delivery_days", *NOTES,
    )


def vw_delivery_intelligence(store: DataFrame) -> DataFrame:
    return store.where(F.col("intelligence_track") == "delivery_customer_experience").select(
        "entity_type", "entity_value", "internal_metric_context", "market_summary", "target_customer_segment",
        "business_recommendation", "risk_or_challenge", "source_titles", "source_urls", "intelligence_date",
        "search_query",
    )


def annotated_top_categories(wh: Warehouse, store: DataFrame, k: int = 5) -> DataFrame:
    rows = vw_product_category_intelligence(wh, store)
    order = [
        F.col("total_revenue").desc(), F.col("product_category_name_english").asc(), F.col("search_query").asc(),
    ]
    r = ranked(rows, order, k, "revenue_rank")
    return r.select(
        "revenue_rank", "product_category_name_english", "total_revenue", "total_orders", "late_delivery_rate",
        "average_review_score", "business_recommendation", "risk_or_challenge",
    ).orderBy("revenue_rank")
