"""CSV feeds, the metric query's name handling, and the shape of physical plans.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ordermart.plans import load, questions, views
from ordermart.plans.metrics import UnknownMetricError, metric_query
from ordermart.plans.warehouse import build_warehouse
from ordermart.sources.feeds import Feeds, MissingColumnsError

from .feeds_builder import basic_world


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_feed_reads_awkward_text(spark):
    folder = tempfile.mkdtemp(prefix="ordermart-csv-")
    with open(os.path.join(folder, "order_reviews.csv"), "w", encoding="utf-8") as fh:
        fh.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp\n")
        fh.write('r1,o1,5,NA,"line one\nline ""two""",2020-02-30,2020-03-01 10:00:00\n')
    with open(os.path.join(folder, "shoppers.csv"), "w", encoding="utf-8") as fh:
        fh.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state,line_no,extra\n")
        fh.write("c1,u1,01001,São Paulo,SP,1,ignored\n")
    with open(os.path.join(folder, "products.csv"), "w", encoding="utf-8") as fh:
        fh.write("product_id,product_category_name,product_name_lenght,product_description_lenght,"
                 "product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm,line_no\n")
        fh.write("p1,beleza,40.0,300,2.0,500.5,10,5,2,1\n")
    feeds = Feeds(spark, folder, fmt="csv")
    r = feeds.typed("order_reviews").collect()
    assert len(r) == 1
    assert r[0].review_comment_title is None
    assert r[0].review_comment_message == 'line one\nline "two"'
    assert r[0].review_creation_date is None and r[0].review_answer_timestamp == dt.datetime(2020, 3, 1, 10)
    s = feeds.raw("shoppers").collect()[0]
    assert s.customer_zip_code_prefix == 1001 and s.customer_city == "São Paulo"
    p = feeds.raw("products").collect()[0]
    assert p.product_photos_qty == 2.0 and p.line_no == 1
    with open(os.path.join(folder, "sellers.csv"), "w", encoding="utf-8") as fh:
        fh.write("seller_id,seller_city\ns1,x\n")
    with pytest.raises(MissingColumnsError):
        feeds.raw("sellers")


def test_metric_names_are_trimmed_and_case_insensitive(spark):
    wh = build_warehouse(basic_world(spark))
    r = metric_query(wh, [" Total_Revenue ", "TOTAL_ORDERS"], by=["customer_state"]).collect()
    assert sorted((x.customer_state, float(x.total_revenue), x.total_orders) for x in r) == [
        ("SP", 175.0, 2)]
    with pytest.raises(UnknownMetricError, match="valid metrics"):
        metric_query(wh, ["revenue"])


def test_metric_query_filters_and_date_roles(spark):
    wh = build_warehouse(basic_world(spark))
    r = metric_query(wh, ["total_order_items"], by=["year", "month"], where="order_status = 'delivered'",
                     date_role="delivered_customer").collect()
    assert sorted(tuple(x) for x in r) == [(2020, 3, 2)]


@pytest.fixture(scope="module")
def stored(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ordermart-plan-"), "wh")
    load.warehouse_load(spark, basic_world(spark), root, dt.datetime(2024, 1, 1))
    return load.stored_warehouse(spark, root)


def test_question_plans_have_no_cartesian_products_or_python(spark, stored):
    for q in [questions.top_categories, questions.top_states, questions.payment_mix,
              questions.delivery_risk_targets, questions.worst_delivery_months]:
        plan = _plan(q(stored))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, q.__name__
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, q.__name__


def test_fact_scan_reads_only_needed_columns(spark, stored):
    plan = _plan(views.vw_sales_overview(stored))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_item_id" not in line]
    assert scans, plan
    fact_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "total_item_value" in line]
    assert fact_scans and all("customer_geolocation_sk" not in line for line in fact_scans)


def test_build_plans_use_python_only_for_accent_folding(spark):
    wh = build_warehouse(basic_world(spark))
    plan = _plan(wh.fact)
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        if "ArrowEvalPython" in line:
            assert "fold_accents" in line
