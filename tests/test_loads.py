"""Stored loads: upsert rules, publish-all-or-nothing, reloads.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart.operators.merge import upsert
from ordermart.plans import load
from ordermart.plans.checks import ConstraintViolation
from ordermart.plans.warehouse import build_warehouse
from ordermart.schemas import WAREHOUSE_TABLES
from ordermart.sources.store import WarehouseStore

from .feeds_builder import basic_world, item

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)


def fresh_root() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="ordermart-test-wh-"), "warehouse")


def test_upsert_overwrites_inserts_and_never_deletes(spark):
    cols = ["sk", "k", "v"]
    stored = spark.createDataFrame(
        [(1, "A", "a"), (2, "B", "b")], "sk bigint, k string, v string"
    ).withColumn("created_at", F.lit(T1).cast("timestamp")).withColumn("updated_at", F.lit(T1).cast("timestamp"))
    batch = spark.createDataFrame([("B", None), ("C", "c")], "k string, v string")
    result = upsert(stored, batch, ["k"], "sk", T2, cols)
    rows = {r.k: r for r in result.rows().collect()}
    assert (rows["A"].sk, rows["A"].v, rows["A"].updated_at) == (1, "a", T1)
    assert (rows["B"].sk, rows["B"].v, rows["B"].created_at, rows["B"].updated_at) == (2, None, T1, T2)
    assert (rows["C"].sk, rows["C"].created_at) == (3, T2)
    assert result.counts() == (1, 1)


def _keyless(df):
    drop = [c for c in df.columns if c.endswith("_sk") or c in ("created_at", "updated_at")]
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_load_stores_exactly_the_built_tables(spark):
    feeds = basic_world(spark)
    root = fresh_root()
    result = load.warehouse_load(spark, feeds, root, T1)
    stored = load.stored_warehouse(spark, root)
    built = build_warehouse(feeds)
    for name, spec in WAREHOUSE_TABLES.items():
        assert _keyless(stored[name]) == _keyless(built[name]), name
        types = {f.name: f.dataType.simpleString() for f in stored[name].schema.fields}
        assert [(c, types[c]) for c, _ in spec.columns] == spec.columns, name
        stamps = stored[name].select("created_at", "updated_at").distinct().collect()
        assert [tuple(s) for s in stamps] == [(T1, T1)]
    counts = {c[0]: c[1:] for c in result.counts}
    assert counts["fact_order_items"] == (2, 0, 0)
    fact_dir = os.path.join(result.version.path, "fact_order_items")
    assert any(d.startswith("purchase_month=") for d in os.listdir(fact_dir))


def test_reload_keeps_keys_and_moves_stamps(spark):
    out = load.warehouse_reload(spark, basic_world(spark), fresh_root(), T1, T2).collect()
    assert len(out) == len(WAREHOUSE_TABLES)
    for r in out:
        assert r.inserted == 0 and r.keys_kept and r.stamps_moved, r
        assert r.updated == r.row_count


def test_failed_constraint_check_writes_nothing(spark):
    root = fresh_root()
    first = load.warehouse_load(spark, basic_world(spark), root, T1)
    bad = basic_world(spark, order_items=[item("o1", 1, "p1", "s1", 100.0, -1.0, 1)])
    with pytest.raises(ConstraintViolation):
        load.warehouse_load(spark, bad, root, T2)
    cur = WarehouseStore(spark, root).current()
    assert (cur.version, cur.path) == (first.version.version, first.version.path)
    assert sorted(os.listdir(os.path.join(root, "data"))) == [os.path.basename(first.version.path)]


def test_load_stopped_before_publish_leaves_previous_version(spark, monkeypatch):
    root = fresh_root()
    feeds = basic_world(spark)
    first = load.warehouse_load(spark, feeds, root, T1)
    before = _keyless(load.stored_warehouse(spark, root)["dim_customer"])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(WarehouseStore, "publish", stop)
    with pytest.raises(RuntimeError):
        load.warehouse_load(spark, feeds, root, T2)
    monkeypatch.undo()
    assert WarehouseStore(spark, root).current().path == first.version.path
    assert _keyless(load.stored_warehouse(spark, root)["dim_customer"]) == before
    again = load.warehouse_load(spark, feeds, root, T2)
    counts = {c[0]: c[1:] for c in again.counts}
    assert counts["dim_customer"] == (0, 2, 0)
    stored = load.stored_warehouse(spark, root)["dim_customer"]
    assert [tuple(r) for r in stored.select("created_at", "updated_at").distinct().collect()] == [(T1, T2)]


def test_fact_merge_counts_on_overlapping_batches(spark):
    feeds = basic_world(spark, order_items=[
        item("o1", 1, "p1", "s1", 100.0, 20.0, 1),
        item("o1", 2, "p1", "s1", 10.0, 2.0, 2),
        item("o2", 1, "p1", "s1", 50.0, 5.0, 3),
    ])
    items = feeds.typed("order_items")
    a = items.where(F.col("line_no") != 3)
    b = items.where(F.col("line_no") != 1)
    r = load.fact_reload_counts(spark, feeds, fresh_root(), a, b, T1, T2).collect()[0]
    assert (r.inserted_first, r.inserted_second, r.updated_second, r.untouched, r.final_rows) == (2, 1, 1, 1, 3)
