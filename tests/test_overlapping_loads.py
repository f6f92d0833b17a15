"""Loads that overlap in time, loads of single months, and loads from plain CSV exports.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart.plans import load
from ordermart.sources.feeds import Feeds, read_raw_feed
from ordermart.sources.store import OverlappingLoadError, WarehouseStore

from .feeds_builder import basic_world, item, order

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


@pytest.fixture
def root() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="ordermart-test-"), "warehouse")


def test_overlapping_loads_lose_no_row(spark, root):
    feeds = basic_world(spark)
    first = load.WarehouseLoad(spark, feeds.with_frames(order_items=feeds.raw("order_items").where("order_id = 'o1'")), root, T1)
    second = load.WarehouseLoad(spark, feeds.with_frames(order_items=feeds.raw("order_items").where("order_id = 'o2'")), root, T2)
    assert first.base == second.base
    first.publish()
    second.publish()
    tables = load.stored_warehouse(spark, root).tables
    assert {r.order_id: r.created_at for r in tables["fact_order_items"].collect()} == {"o1": T1, "o2": T2}
    assert tables["fact_order_items"].select("order_item_sk").distinct().count() == 2
    assert [tuple(r) for r in tables["dim_seller"].select("created_at", "updated_at").collect()] == [(T1, T2)]


def test_a_version_is_published_once(spark, root):
    store, notes = WarehouseStore(spark, root), spark.range(1)
    base = store.base()
    store.write_version({"notes": notes}, T1, base)
    with pytest.raises(OverlappingLoadError):
        store.write_version({"notes": notes}, T2, base)
    assert store.current().version == 1 and len(os.listdir(f"{root}/data")) == 1


def test_a_load_writes_only_the_months_it_touches(spark, root):
    def world(purchases: dict[str, str]) -> Feeds:
        return basic_world(
            spark,
            order_headers=[order(o, "c1", f"{day} 10:00:00", estimate="2020-09-01") for o, day in purchases.items()],
            order_items=[item(o, 1, "p1", "s1", 10.0, 1.0, n) for n, o in enumerate(purchases)],
        )

    first = load.warehouse_load(spark, world({"o1": "2020-03-01", "o2": "2020-04-01", "o3": "2020-04-02", "o4": "2020-05-01"}), root, T1)
    keys = {r.order_id: r.order_item_sk for r in load.stored_warehouse(spark, root).fact.collect()}
    # o4 moves from May to June, o5 is new.
    second = load.warehouse_load(spark, world({"o3": "2020-04-02", "o4": "2020-06-01", "o5": "2020-06-02"}), root, T2)
    changes = {str(r.purchase_month): tuple(r)[1:] for r in load.month_changes(spark, root, second.version, T2).collect()}
    assert changes == {
        "2020-03-01": (0, 0, 1, False), "2020-04-01": (0, 1, 1, True), "2020-06-01": (1, 1, 0, True),
    }
    assert second.version.months["2020-03-01"] == first.version.path
    fact = {r.order_id: r for r in load.stored_warehouse(spark, root).fact.collect()}
    assert len(fact) == 5 and all(fact[o].order_item_sk == k and fact[o].created_at == T1 for o, k in keys.items())
    files = load.month_files(spark, root, second.version).collect()
    assert {str(r.purchase_month): (r.row_count, r.order_count, r.file_count) for r in files} == {
        "2020-03-01": (1, 1, 1), "2020-04-01": (2, 2, 1), "2020-06-01": (2, 2, 1),
    }
    assert all(0 < r.largest_file_bytes <= r.total_bytes for r in files)
    one = WarehouseStore(spark, root).fact(second.version).where(F.col("purchase_month") == "2020-03-01")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan and one.count() == 1


def test_rows_of_an_export_are_numbered_in_file_order(spark, tmp_path):
    rows = [(f"s{i:05}", i) for i in range(3000)]
    for part, half in enumerate((rows[:1700], rows[1700:])):
        folder = tmp_path / "sellers.csv"
        folder.mkdir(exist_ok=True)
        lines = [f'{s},{z},"São ""Paulo"", x",SP' for s, z in half]
        header = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
        (folder / f"part-{part}.csv").write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "7000b"):  # in one piece for each file, and in many
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = read_raw_feed(spark, str(tmp_path / "sellers.csv"), "sellers", "csv").orderBy("line_no").collect()
            assert [(r.seller_id, r.line_no) for r in found] == [(s, i + 1) for s, i in rows]
            assert {r.seller_city for r in found} == {'São "Paulo", x'}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("row", ["o1,1,boleto,1", "o1,1,boleto,1,5.50,7"])
def test_a_row_that_does_not_fit_the_header_stops_the_job(spark, tmp_path, row):
    header = "order_id,payment_sequential,payment_type,payment_installments,payment_value"
    (tmp_path / "p.csv").write_text(f"{header}\no0,1,boleto,1,5.50\n{row}\n")
    payments = read_raw_feed(spark, str(tmp_path / "p.csv"), "order_payments", "csv")
    for rows in (payments, payments.select("payment_type")):
        with pytest.raises(Exception, match="another number of fields"):
            rows.collect()
