"""Values and rows must not vanish unnoticed: amounts, row caps, optional dates, stopped loads.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ordermart import jobs
from ordermart.functions.time import parse_time_text
from ordermart.plans import dimensions, load, questions
from ordermart.plans.fact import load_report
from ordermart.plans.metrics import metric_query
from ordermart.plans.warehouse import build_warehouse
from ordermart.sources.feeds import read_raw_feed
from ordermart.sources.store import WarehouseStore

from .feeds_builder import basic_world, item, order

FIRST, SECOND = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def payment(order_id: str, value: float, kind: str | None = "credit_card") -> dict:
    return {"order_id": order_id, "payment_sequential": 1, "payment_type": kind, "payment_installments": 1,
            "payment_value": value}


def test_oversized_payment_stops_the_job(spark):
    feeds = basic_world(spark, order_payments=[payment("o1", 1e13), payment("o1", 1.0)])
    with pytest.raises(Exception, match="payment_value does not fit"):
        dimensions.build_dim_payment_summary(feeds).collect()


def test_missing_amounts_stay_missing(spark):
    feeds = basic_world(spark, order_payments=[payment("o1", float("nan")), payment("o1", 1.0, None)])
    row = dimensions.build_dim_payment_summary(feeds).where("order_id = 'o1'").first()
    assert (float(row.total_payment_value), row.payment_count, row.payment_type_count) == (1.0, 2, 1)


def test_unreadable_number_in_a_text_export_stops_the_job(spark, tmp_path):
    header = "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
    (tmp_path / "good.csv").write_text(header + "o1,1,boleto,NA,5.50\n")
    (tmp_path / "bad.csv").write_text(header + "o1,1,boleto,two,5.50\n")
    good = read_raw_feed(spark, str(tmp_path / "good.csv"), "order_payments", "csv").first()
    assert (good.payment_installments, good.payment_value) == (None, 5.5)
    with pytest.raises(Exception, match="payment_installments does not fit .*two"):
        read_raw_feed(spark, str(tmp_path / "bad.csv"), "order_payments", "csv").collect()


def test_time_text_with_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("2018-01-01",), ("2018-01-01\n",)], "t string")
    assert [r.t is None for r in rows.select(parse_time_text(rows.t).alias("t")).collect()] == [False, True]


def test_own_limit_replaces_the_row_cap(spark):
    wh = build_warehouse(basic_world(spark))
    rows = "SELECT explode(sequence(1, 400)) AS n"
    count = lambda query, **k: questions.adhoc_select(wh, query, **k).count()
    assert count(rows) == 100
    assert count(f"{rows} LIMIT 300") == 300
    assert count(f"{rows} limit 300 offset 150 ;") == 250
    assert count(f"SELECT * FROM ({rows} LIMIT 300)") == 100
    assert count(rows, max_rows=None) == 400
    assert count(f"{rows} -- numbers") == 100


def test_items_without_an_optional_date_form_a_group(spark):
    feeds = basic_world(spark, order_headers=[order("o1", "c1", delivered="2020-03-21 09:00:00"), order("o2", "c2")])
    got = metric_query(build_warehouse(feeds), ["total_order_items"], by=["year"], date_role="delivered_customer")
    assert sorted(((r.year, r.total_order_items) for r in got.collect()), key=str) == [(2020, 1), (None, 1)]


def test_load_report_accounts_for_every_row(spark):
    rows = [
        item("o1", 1, "p1", "s1", 100.0, 20.0, 1),
        item("o1", 1, "p1", "s1", 90.0, 10.0, 5),  # a corrected re-send
        item("o2", 1, "p1", "s1", 50.0, 5.0, 2),
        item("o2", 2, "p9", "s9", 7.0, 1.0, 3),  # unknown product and seller
    ]
    report = load_report(build_warehouse(basic_world(spark, order_items=rows)).fact_build.resolved).collect()
    assert {(r.outcome, r.missing_keys, r.row_count, float(r.product_revenue), float(r.freight_value)) for r in report} == {
        ("stored", None, 2, 150.0, 25.0), ("repeated", None, 1, 90.0, 10.0), ("rejected", "product,seller", 1, 7.0, 1.0),
    }


@pytest.mark.parametrize("loaded_before", [False, True])
def test_load_succeeds_after_a_stop_while_publishing(spark, loaded_before):
    root = os.path.join(tempfile.mkdtemp(prefix="ordermart-test-stop-"), "warehouse")
    feeds = basic_world(spark)
    keys = lambda: {r.order_id: r.order_item_sk for r in load.stored_warehouse(spark, root).fact.collect()}
    before = None
    if loaded_before:
        load.warehouse_load(spark, feeds, root, FIRST)
        before = keys()
    version = 2 if loaded_before else 1
    # What a stop leaves behind: a version folder without a finished record.
    os.makedirs(f"{root}/_commits/version={version}/_temporary/0")
    assert (WarehouseStore(spark, root).current() is not None) == loaded_before
    load.warehouse_load(spark, feeds, root, SECOND)
    assert WarehouseStore(spark, root).current().version == version + 1
    assert len(keys()) == 2 and before in (None, keys())


def test_figures_do_not_read_review_texts(spark, small_dir):
    plan = jobs.built_warehouse(spark, small_dir)["dim_review"]
    assert "review_comment_message" not in plan.columns
    reviews = dimensions.build_dim_review(jobs.feeds_of(spark, small_dir), comments=False)
    assert "review_comment_message" not in reviews._jdf.queryExecution().executedPlan().toString()
