"""Loads and figures move no row more often than their joins need.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.merge import upsert
from ordermart.plans import load
from ordermart.plans.checks import constraint_check
from ordermart.plans.dimensions import payment_summary_rows, review_rows
from ordermart.plans.fact import load_report, unique_orders
from ordermart.plans.warehouse import build_warehouse
from ordermart.sources.store import OverlappingLoadError, WarehouseStore

from .feeds_builder import basic_world

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_picking_one_row_per_item_keeps_the_partitioning_by_order(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        plan = _plan(build_warehouse(basic_world(spark)).fact)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(order_id#" in plan
    assert not re.search(r"hashpartitioning\(order_id#\d+, order_item_id#", plan)


def test_merged_keys_need_no_sort(spark):
    stored = spark.createDataFrame([(7, "A", "a", T1, T1)], "sk long, k string, v string, created_at timestamp, updated_at timestamp")
    batch = spark.createDataFrame([("A", "x"), ("B", "b"), ("C", "c")], "k string, v string")
    merged = upsert(stored, batch, ["k"], "sk", T2, ["sk", "k", "v"], dense=False).table
    assert "Window" not in _plan(merged)
    keys = {r.k: r.sk for r in merged.collect()}
    assert keys["A"] == 7 and len(set(keys.values())) == 3 and min(keys["B"], keys["C"]) > 7


def test_a_late_load_writes_no_table_in_vain(spark, tmp_path, monkeypatch):
    store = WarehouseStore(spark, str(tmp_path / "warehouse"))
    base = store.base()
    store.write_version({"notes": spark.range(1)}, T1, base)
    monkeypatch.setattr(WarehouseStore, "write_table", lambda *_: pytest.fail("wrote a table"))
    with pytest.raises(OverlappingLoadError):
        store.write_version({"notes": spark.range(1)}, T2, base)


def test_load_report_reads_the_items_once(spark, small_dir):
    resolved = jobs.figures_warehouse(spark, small_dir).fact_build.resolved
    scans = [line for line in _plan(load_report(resolved)).splitlines() if "FileScan" in line and "order_item_id#" in line]
    assert len(scans) == 1


def test_figures_of_sellers_sort_no_rows_for_keys(spark, small_dir):
    assert "Window" not in _plan(jobs.vw_seller_performance(spark, small_dir))


def test_checked_orders_are_moved_once_for_a_join(spark):
    orders = spark.createDataFrame([("A", "delivered"), ("B", "created")], "order_id string, order_status string")
    items = spark.createDataFrame([("A", 1)], "order_id string, order_item_id int")
    joined = unique_orders(orders).join(items.hint("merge"), "order_id")
    assert _plan(joined).count("Exchange hashpartitioning(order_id#") == 2  # one for either side
    assert [tuple(r) for r in joined.collect()] == [("A", "delivered", 1)]


def test_payments_are_not_gathered_by_their_type(spark):
    feeds = basic_world(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        plan = _plan(payment_summary_rows(feeds.raw("order_headers"), feeds.typed("order_payments")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning(payment_type#") == 1  # that of the distinct spellings


def test_a_load_writes_its_dimensions_once(spark, tmp_path, monkeypatch):
    written, write_table = [], WarehouseStore.write_table

    def noted(store, attempt, name, rows):
        written.append(name)
        write_table(store, attempt, name, rows)

    monkeypatch.setattr(WarehouseStore, "write_table", noted)
    load.warehouse_load(spark, basic_world(spark), str(tmp_path / "warehouse"), T1)
    assert written == ["fact_order_items"]
    tables = load.stored_warehouse(spark, str(tmp_path / "warehouse")).tables
    assert tables["dim_customer"].count() == 2 and "_in_batch" not in tables["dim_customer"].columns


def test_references_are_gathered_by_their_value_alone(spark):
    plan = _plan(constraint_check(build_warehouse(basic_world(spark)).tables))
    assert "hashpartitioning(v#" in plan and "hashpartitioning(table_name#" not in plan


def test_review_ids_are_moved_once(spark):
    rows = [("o1", "b", 1, "2020-01-02"), ("o1", "a", 2, "2020-01-02"), ("o1", "c", 3, None), ("o2", "d", 4, None)]
    reviews = spark.createDataFrame(rows, "order_id string, review_id string, review_score int, answered string").select(
        "*", *[F.col("answered").cast("timestamp_ntz").alias(c) for c in ("review_answer_timestamp", "review_creation_date")]
    )
    found = review_rows(reviews, comments=False)
    assert "min_by" not in _plan(found)  # it takes the id twice, as a part of the row and of its order
    assert sorted((r.order_id, r.review_id, r.review_score, r.review_count) for r in found.collect()) == [
        ("o1", "a", 2, 3), ("o2", "d", 4, 1),
    ]
