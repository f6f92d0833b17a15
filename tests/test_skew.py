"""Hot keys: results stay whole when one seller, customer or order dominates.

All rows are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.plans import dimensions, views
from ordermart.plans.warehouse import build_warehouse

from .feeds_builder import item, make_feeds, order


def skewed_feeds(spark, n_orders: int = 300):
    orders = [order(f"o{i}", "hot" if i % 3 == 0 else f"c{i}", delivered="2020-03-15 10:00:00")
              for i in range(n_orders)]
    items = []
    line = 0
    for i in range(n_orders):
        lines = 60 if i == 1 else 2  # one order with many lines
        for n in range(1, lines + 1):
            line += 1
            seller = "s_hot" if line % 3 == 0 else f"s{line % 7}"
            items.append(item(f"o{i}", n, f"p{line % 11}", seller, 10.0, 1.0, line))
    shoppers = [{"customer_id": "hot", "customer_unique_id": "u_hot", "customer_zip_code_prefix": 1,
                 "customer_city": "Cidade", "customer_state": "SP", "line_no": 0}]
    shoppers += [{"customer_id": f"c{i}", "customer_unique_id": f"u{i}", "customer_zip_code_prefix": 2,
                  "customer_city": "Outra", "customer_state": "RJ", "line_no": i + 1} for i in range(n_orders)]
    sellers = [{"seller_id": s, "seller_zip_code_prefix": 1, "seller_city": "x", "seller_state": "SP", "line_no": k}
               for k, s in enumerate(["s_hot"] + [f"s{j}" for j in range(7)])]
    products = [{"product_id": f"p{j}", "product_category_name": "cat", "line_no": j} for j in range(11)]
    pays = [{"order_id": f"o{i}", "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1,
             "payment_value": 1.0} for i in range(n_orders)]
    return make_feeds(spark, order_headers=orders, order_items=items, shoppers=shoppers, sellers=sellers,
                      products=products, order_payments=pays), len(items)


def test_hot_keys_keep_every_row(spark):
    feeds, n_items = skewed_feeds(spark)
    wh = build_warehouse(feeds)
    assert wh.fact.count() == n_items
    overview = views.vw_sales_overview(wh).first()
    assert overview.total_order_items == n_items
    assert overview.total_revenue == Decimal(11 * n_items).quantize(Decimal("0.01"))
    sellers = {r.seller_id: r.total_order_items for r in views.vw_seller_performance(wh).collect()}
    assert sum(sellers.values()) == n_items and sellers["s_hot"] == n_items // 3
    states = {r.customer_state: r.total_orders for r in views.vw_geographic_revenue(wh).collect()}
    assert states["SP"] == 100


def test_hot_customer_first_row_per_key(spark):
    feeds, _ = skewed_feeds(spark)
    rows = feeds.raw("shoppers").unionByName(
        feeds.raw("shoppers").where(F.col("customer_id") == "hot").withColumn("line_no", F.col("line_no") + 1000)
        .withColumn("customer_city", F.lit("Depois"))
    )
    first = dimensions.customer_rows(rows).where(F.col("customer_id") == "hot").collect()
    assert [r.customer_city for r in first] == ["cidade"]
