"""Curated notes: the set-based note store against a one-document-at-a-time load.

Every document below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ordermart.plans import annotations
from ordermart.plans.note_table import NoteTable, load_notes
from ordermart.session import scratch_location
from ordermart.sources.notes import json_items_ingest
from ordermart.sources.store import WarehouseStore

REQ = ["intelligence_track", "entity_type", "entity_value", "search_query"]
JSON_FIELDS = ["internal_metric_context", "source_titles", "source_urls"]
TEXT_FIELDS = ["market_summary", "target_customer_segment", "business_recommendation", "risk_or_challenge"]
TRACKS = {"product_category_market", "geographic_logistics", "delivery_customer_experience"}
START = dt.date(2024, 1, 1)


def reason(it):
    if not isinstance(it, dict):
        return "row is not a JSON object"
    missing = [f for f in REQ if it.get(f) is None or (isinstance(it[f], str) and not it[f].strip())]
    if missing:
        return "missing required field(s): " + ", ".join(missing)
    for f in JSON_FIELDS:
        if it.get(f) is not None and not isinstance(it[f], (dict, list)):
            return f + " must be a JSON object or array"
    for f in REQ:
        if not isinstance(it[f], str):
            return f + " must be text"
    if it["intelligence_track"].strip() not in TRACKS:
        return "unknown intelligence_track"
    return None


def fields(it):
    out = {f: it.get(f) for f in TEXT_FIELDS}
    out.update({f: (it[f] if isinstance(it.get(f), (dict, list)) else None) for f in JSON_FIELDS})
    return out


def sequential_load(docs):
    """Load documents in name order, exactly as the rules say, one at a time."""
    store, counts, rejects = {}, [], []
    for n, (name, text) in enumerate(sorted(docs), start=1):
        items = json.loads(text)["items"]
        legacy = [k for k in store if k[0] == "product_category_market" and k[1] == "product_category_name_english"]
        for k in legacy:
            new = (k[0], "product_category", k[2], k[3])
            if new in store:
                raise ValueError("rename collides")
            store[new] = store.pop(k)
        batch, rejected = {}, 0
        for pos, it in enumerate(items, start=1):
            r = reason(it)
            if r:
                rejected += 1
                rejects.append((name, pos, r))
                continue
            batch[tuple(it[f].strip() for f in REQ)] = it
        ins = upd = 0
        for key, it in batch.items():
            if key in store:
                upd += 1
                store[key].update(fields(it))
                store[key]["load_count"] += 1
            else:
                ins += 1
                store[key] = {**fields(it), "intelligence_date": START + dt.timedelta(days=n - 1), "load_count": 1}
        counts.append((name, len(items), rejected, len(legacy), ins, upd))
    return store, counts, rejects


def note(track, etype, value, query, **extra):
    return {"intelligence_track": track, "entity_type": etype, "entity_value": value, "search_query": query, **extra}


DOCS = [
    ("q1.json", json.dumps({"items": [
        note("product_category_market", "product_category_name_english", "toys", "toys market",
             market_summary="first", source_urls=["u1"]),
        note("product_category_market", "product_category", "garden", "garden market", market_summary="old"),
        note("product_category_market", "product_category", " garden ", " garden market ", market_summary="new",
             internal_metric_context={"rank": 1}),
        note("geographic_logistics", "customer_state", "SP", "SP logistics", internal_metric_context=None),
        3,
        None,
        note("product_category_market", "product_category", "   ", "blank value"),
        note("product_category_market", "product_category", "books", "books", source_urls="not json"),
        note("geographic_logistics", "customer_state", 35, "numeric value"),
        note("weather", "customer_state", "RJ", "unknown track"),
        note(None, "customer_state", "RJ", None),
    ], "generated_for": "tests"})),
    ("q2.json", json.dumps({"items": [
        note("product_category_market", "product_category", "toys", "toys market", market_summary="second"),
        note("product_category_market", "product_category_name_english", "games", "games market"),
        note("delivery_customer_experience", "product_category", "toys", "late toys",
             internal_metric_context={"late": 0.2}),
    ]})),
    ("q3.json", json.dumps({"items": [], "comment": "nothing new"})),
]


@pytest.fixture()
def notes(spark):
    return spark.createDataFrame(DOCS, "doc_name string, doc_text string")


def _parsed(v):
    return json.loads(v) if v is not None else None


def test_note_store_matches_sequential_load(notes):
    want, _, _ = sequential_load(DOCS)
    got = {
        tuple(r[f] for f in REQ): r
        for r in annotations.note_store(notes).collect()
    }
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert g.intelligence_date == w["intelligence_date"]
        assert g.load_count == w["load_count"]
        for f in TEXT_FIELDS:
            assert g[f] == w[f], (key, f)
        for f in JSON_FIELDS:
            assert _parsed(g[f]) == w[f], (key, f)


def test_load_counts_match_sequential_load(notes):
    _, want, _ = sequential_load(DOCS)
    got = sorted(tuple(r) for r in annotations.annotation_load_counts(notes).collect())
    assert got == sorted(want)


FIRST = dt.datetime(2024, 1, 1)


def note_table(spark) -> NoteTable:
    return NoteTable(WarehouseStore(spark, scratch_location(spark, "notes")))


def test_rejects_give_the_first_reason(notes):
    _, _, want = sequential_load(DOCS)
    got = sorted(tuple(r) for r in annotations.annotation_rejects(notes).collect())
    assert got == sorted(want)


def test_rename_collision_fails(spark):
    docs = [
        ("a.json", json.dumps({"items": [
            note("product_category_market", "product_category_name_english", "toys", "q"),
            note("product_category_market", "product_category", "toys", "q"),
        ]})),
        ("b.json", json.dumps({"items": []})),
    ]
    with pytest.raises(ValueError):
        sequential_load(docs)
    with pytest.raises(Exception, match="duplicate a stored note key"):
        annotations.note_store(spark.createDataFrame(docs, "doc_name string, doc_text string")).collect()
    table = note_table(spark)
    load_notes(spark.createDataFrame(docs, "doc_name string, doc_text string"), table, FIRST, documents=1)
    with pytest.raises(ValueError, match="duplicate a stored note key"):
        table.rename_legacy(FIRST)
    assert table.rows().where("entity_type = 'product_category_name_english'").count() == 1


def test_legacy_rename_changes_and_stamps_stored_rows(spark, notes):
    table = note_table(spark)
    load_notes(notes, table, FIRST, documents=1)
    before = {r.note_sk: r for r in table.rows().collect()}
    later = dt.datetime(2024, 3, 1)
    assert table.rename_legacy(later) == 1 and table.rename_legacy(later) == 0
    after = {r.note_sk: r for r in table.rows().collect()}
    assert set(after) == set(before) and len(after) == 3
    for sk, r in after.items():
        renamed = before[sk].entity_type == "product_category_name_english"
        assert r.entity_type == ("product_category" if renamed else before[sk].entity_type)
        assert (r.created_at, r.updated_at) == (FIRST, later if renamed else FIRST)


def test_items_unpack_with_kinds_and_missing_array_fails(spark, notes):
    rows = json_items_ingest(notes).collect()
    assert len(rows) == 14
    kinds = {(r.doc_name, r.item_pos): r.item_kind for r in rows}
    assert kinds[("q1.json", 5)] == "number" and kinds[("q1.json", 6)] == "null"
    assert json.loads([r.item_json for r in rows if (r.doc_name, r.item_pos) == ("q1.json", 1)][0])["entity_value"] == "toys"
    bad = spark.createDataFrame([("x.json", '{"x": 1}')], "doc_name string, doc_text string")
    with pytest.raises(Exception, match="items array"):
        json_items_ingest(bad).collect()


def test_real_documents_match_sequential_load(spark, small_dir):
    df = spark.read.parquet(os.path.join(small_dir, "market_notes.parquet"))
    docs = [(r.doc_name, r.doc_text) for r in df.collect()]
    want, counts, rejects = sequential_load(docs)
    got = {tuple(r[f] for f in REQ): r for r in annotations.note_store(df).collect()}
    assert set(got) == set(want)
    assert all(got[k].load_count == w["load_count"] and got[k].intelligence_date == w["intelligence_date"]
               for k, w in want.items())
    assert sorted(tuple(r) for r in annotations.annotation_load_counts(df).collect()) == sorted(counts)
    assert sorted(tuple(r) for r in annotations.annotation_rejects(df).collect()) == sorted(rejects)


def test_each_document_merges_into_the_stored_notes(spark, notes):
    table = note_table(spark)
    runs = load_notes(notes, table, FIRST)
    want, counts, _ = sequential_load(DOCS)
    stored = {tuple(r[f] for f in REQ): r for r in table.rows().collect()}
    assert set(stored) == set(want) and len({r.note_sk for r in stored.values()}) == len(want)
    for key, row in want.items():
        assert stored[key].load_count == row["load_count"]
        assert stored[key].intelligence_date == row["intelligence_date"]
        assert stored[key].created_at.date() == row["intelligence_date"] <= stored[key].updated_at.date()
    # counts: document, items, rejected, renamed, inserted, updated
    assert [(r.doc_name, r.rejected, r.renamed, r.inserted, r.updated) for r in runs] == [(c[0], *c[2:]) for c in counts]
    # Loading a document again updates its rows and loses none.
    again = load_notes(notes, table, FIRST + dt.timedelta(days=30), documents=1)[0]
    assert again.updated > 0 and table.rows().count() >= len(want)


def test_note_views_join_every_matching_note(spark, small_dir):
    from ordermart.plans import views
    from ordermart.plans.warehouse import build_warehouse
    from ordermart.sources.feeds import Feeds

    feeds = Feeds(spark, small_dir)
    wh = build_warehouse(feeds, checkpoint_dimensions=True)
    store = annotations.note_store(feeds.raw("market_notes")).collect()
    cats = views.vw_product_category_performance(wh).collect()
    cat_notes = [n for n in store if n.intelligence_track == "product_category_market"
                 and n.entity_type == "product_category"]
    want = sorted((c.product_category_name_english, n.search_query, c.total_revenue)
                  for c in cats for n in cat_notes if n.entity_value == c.product_category_name_english)
    got = annotations.vw_product_category_intelligence(wh, spark.createDataFrame(store)).collect()
    assert sorted((r.product_category_name_english, r.search_query, r.total_revenue) for r in got) == want

    top = annotations.annotated_top_categories(wh, spark.createDataFrame(store)).collect()
    ordered = sorted(want, key=lambda t: (-t[2], t[0], t[1]))[:5]
    assert [(r.revenue_rank, r.product_category_name_english, r.total_revenue) for r in top] == [
        (i + 1, t[0], t[2]) for i, t in enumerate(ordered)]

    states = views.state_rollup(views.vw_geographic_revenue(wh), keep_null_state=False).collect()
    geo_notes = [n for n in store if n.intelligence_track == "geographic_logistics"
                 and n.entity_type == "customer_state"]
    want_geo = sorted((s.customer_state, n.search_query) for s in states for n in geo_notes
                      if n.entity_value == s.customer_state)
    got_geo = annotations.vw_geographic_intelligence(wh, spark.createDataFrame(store)).collect()
    assert sorted((r.customer_state, r.search_query) for r in got_geo) == want_geo

    delivery = annotations.vw_delivery_intelligence(spark.createDataFrame(store)).collect()
    assert len(delivery) == sum(n.intelligence_track == "delivery_customer_experience" for n in store)
