"""Curated market note documents: one JSON object per document.

Each document holds an ``items`` array.  Items are unpacked with Spark's
VARIANT type, so every element keeps its JSON kind and nested values stay
JSON until a field is extracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_ITEMS = "note document {} is not a JSON object with an items array"


def json_kind(v: Column) -> Column:
    """object, array, string, number, boolean or null for a VARIANT value."""
    schema = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def note_items(notes: DataFrame) -> DataFrame:
    """One row per element of each document's items array.

    Columns: doc_name, item_pos (1-based), item (VARIANT), item_json, item_kind.
    Fails when a document is not an object or has no items array; an empty
    array gives no rows.
    """
    parsed = notes.select("doc_name", F.parse_json("doc_text").alias("doc"))
    items = F.try_variant_get(F.col("doc"), "$.items", "array<variant>")
    guarded = parsed.select(
        "doc_name",
        F.when(items.isNotNull(), items)
        .otherwise(F.raise_error(F.format_string(_NO_ITEMS, F.col("doc_name"))).cast("array<variant>"))
        .alias("items"),
    )
    exploded = guarded.select("doc_name", F.posexplode("items").alias("pos", "item"))
    return exploded.select(
        "doc_name",
        (F.col("pos") + 1).cast("int").alias("item_pos"),
        "item",
        F.to_json("item").alias("item_json"),
        json_kind(F.col("item")).alias("item_kind"),
    )


def json_items_ingest(notes: DataFrame) -> DataFrame:
    """Items of every note document with position, JSON text and kind."""
    return note_items(notes).select("doc_name", "item_pos", "item_json", "item_kind")
