"""The job entry points run on the smallest real table set and keep their shapes."""

from __future__ import annotations

import pytest

from ordermart import jobs
from ordermart.plans import questions, views
from tests.conftest import normalized

SHAPES = {
    "warehouse_load": ["table_name", "inserted", "updated", "skipped"],
    "json_items_ingest": ["doc_name", "item_pos", "item_json", "item_kind"],
    "metric_query": ["customer_state", "product_category_name_english", "total_revenue", "total_orders",
                     "late_delivery_rate", "average_delivery_days"],
    "annotation_load_counts": ["doc_name", "items", "rejected", "renamed", "inserted", "updated"],
    "fact_rejects": ["line_no", "order_id", "order_item_id", "missing_keys"],
}


@pytest.mark.parametrize("name", sorted(SHAPES))
def test_job_runs_with_its_columns(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert df.columns == SHAPES[name]
    assert df.count() > 0


def test_warehouse_load_job_counts_every_table(spark, small_dir):
    rows = {r.table_name: r for r in jobs.warehouse_load(spark, small_dir).collect()}
    assert len(rows) == 8 and all(r.updated == 0 for r in rows.values())
    assert rows["fact_order_items"].inserted > 0


FIGURES = {
    "monthly_trend": questions.monthly_trend,
    "worst_delivery_months": questions.worst_delivery_months,
    "top_categories": questions.top_categories,
    "delivery_risk_targets": questions.delivery_risk_targets,
    "seller_delivery_risk": questions.seller_delivery_risk,
    "repeat_customers": questions.repeat_customers,
    "payment_mix": questions.payment_mix,
    "performance_by_score": questions.performance_by_score,
    "vw_geographic_revenue": views.vw_geographic_revenue,
}


@pytest.fixture(scope="module")
def whole_warehouse(spark, small_dir):
    return jobs.built_warehouse(spark, small_dir)


@pytest.mark.parametrize("name", sorted(FIGURES))
def test_figures_from_narrow_tables_equal_those_from_whole_ones(spark, small_dir, whole_warehouse, name):
    narrow = getattr(jobs, name)(spark, small_dir)
    assert normalized(narrow.collect()) == normalized(FIGURES[name](whole_warehouse).collect())


def test_figures_read_no_more_than_they_need(spark, small_dir):
    wh = jobs.figures_warehouse(spark, small_dir, "dim_date", "dim_review")
    assert set(wh.tables) == {"dim_date", "dim_review", "fact_order_items"}
    assert set(wh["dim_review"].columns) == {"review_sk", "order_id", "review_score", "review_response_days"}
    read = questions.monthly_trend(wh).inputFiles()
    assert read and not [f for f in read if "geolocation" in f]
