"""Laws the warehouse keeps on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermart.plans import views
from ordermart.plans.warehouse import build_warehouse
from ordermart.sources.feeds import Feeds

REVENUE_VIEWS = [
    views.vw_monthly_revenue,
    views.vw_product_category_performance,
    views.vw_seller_performance,
    views.vw_delivery_performance,
    views.vw_customer_satisfaction,
    views.vw_payment_analysis,
    views.vw_geographic_revenue,
]


def test_revenue_reconciles_across_views(spark, small_dir):
    wh = build_warehouse(Feeds(spark, small_dir), checkpoint_dimensions=True)
    total = views.vw_sales_overview(wh).first()["total_revenue"]
    for view in REVENUE_VIEWS:
        assert view(wh).agg(F.sum("total_revenue")).first()[0] == total, view.__name__


def test_items_split_into_fact_rejects_and_repeats(spark, small_dir):
    feeds = Feeds(spark, small_dir)
    wh = build_warehouse(feeds, checkpoint_dimensions=True)
    counts = wh.fact_build.counts()
    assert counts["items"] == feeds.raw("order_items").count()
    assert counts["loaded"] + counts["rejected"] + counts["repeats"] == counts["items"]
    assert counts["repeats"] >= 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    def snapshot():
        wh = build_warehouse(Feeds(spark, small_dir))
        cats = views.vw_product_category_performance(wh).collect()
        rejects = wh.fact_build.rejects.collect()
        return sorted(map(tuple, cats)), sorted((r.line_no, tuple(r.missing_keys)) for r in rejects)

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
