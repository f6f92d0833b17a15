"""Analyses against plain counts over small made-up orders."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import pytest

from ordermart.plans import analyses, dimensions, late_forecast
from ordermart.plans.warehouse import Warehouse, build_warehouse

from .feeds_builder import basic_world, item, make_feeds, order

TIMES = "order_id string, product_sk long"


def test_pairs_equal_a_direct_count(spark, monkeypatch):
    monkeypatch.setattr(analyses, "BASKET_BLOCK", 3)  # so that larger orders are paired in blocks
    random.seed(1)
    baskets = {f"o{i}": random.choices(range(12), k=random.choice([1, 1, 2, 4, 15])) for i in range(60)}
    fact = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], TIMES)
    products = spark.createDataFrame([(p, f"p{p}") for p in range(12)], "product_sk long, product_id string")
    got = analyses.products_bought_together(Warehouse({"fact_order_items": fact, "dim_product": products})).collect()
    alone = Counter(f"p{p}" for ps in baskets.values() for p in set(ps))
    both = Counter(pair for ps in baskets.values() for pair in combinations(sorted({f"p{p}" for p in ps}), 2))
    assert {(r.product_a, r.product_b): r.orders_together for r in got} == both
    for r in got:
        assert (r.orders_a, r.orders_b) == (alone[r.product_a], alone[r.product_b])
        assert r.lift == pytest.approx(r.orders_together * 60 / (r.orders_a * r.orders_b))


def test_cohorts_follow_people_over_their_orders(spark):
    customers = [("c1", "ana", 1), ("c2", "ana", 2), ("c3", "bia", 3), ("c4", None, 4), ("c5", "ana", 5)]
    feeds = basic_world(
        spark,
        shoppers=[{"customer_id": c, "customer_unique_id": u, "line_no": n} for c, u, n in customers],
        order_headers=[
            order("o1", "c1", "2020-01-31 10:00:00"), order("o2", "c2", "2020-02-01 09:00:00"),
            order("o3", "c3", "2020-01-05 10:00:00"), order("o4", "c4", "2020-01-05 10:00:00"),
            order("o5", "c5", "2020-02-28 09:00:00"),
        ],
        order_items=[item(f"o{i}", 1, "p1", "s1", 10.0 * i, 1.0, i) for i in range(1, 6)],
    )
    got = analyses.customer_cohorts(build_warehouse(feeds)).collect()
    rows = {(str(r.cohort_month), r.months_since): tuple(r)[2:] for r in got}
    assert {k: (*v[:3], float(v[3]), v[4]) for k, v in rows.items()} == {
        ("2020-01-01", 0): (2, 2, 2, 42.0, 1.0),
        ("2020-01-01", 1): (2, 1, 2, 72.0, 0.5),
    }


def test_lanes_have_distances_of_located_items_only(spark):
    places = [
        {"geolocation_zip_code_prefix": 1001, "geolocation_lat": 0.0, "geolocation_lng": 0.0,
         "geolocation_city": "sao paulo", "geolocation_state": "SP"},
        {"geolocation_zip_code_prefix": 1002, "geolocation_lat": 0.0, "geolocation_lng": 90.0,
         "geolocation_city": "osasco", "geolocation_state": "SP"},
    ]
    sellers = [
        {"seller_id": "s1", "seller_zip_code_prefix": 1001, "seller_city": "sao paulo", "seller_state": "SP", "line_no": 1},
        {"seller_id": "s2", "seller_zip_code_prefix": 9, "seller_city": "x", "seller_state": None, "line_no": 2},
    ]
    items = [item("o1", 1, "p1", "s1", 100.0, 20.0, 1), item("o2", 1, "p1", "s1", 50.0, 5.0, 2), item("o2", 2, "p1", "s2", 5.0, 3.0, 3)]
    feeds = basic_world(spark, zip_geolocation=places, sellers=sellers, order_items=items)
    rows = {(r.seller_state, r.customer_state): r for r in analyses.shipping_lanes(build_warehouse(feeds)).collect()}
    near = rows["SP", "SP"]
    assert (near.total_orders, near.total_order_items, near.located_items, near.average_freight) == (2, 2, 2, 12.5)
    # One customer lives at the seller's place, the other a quarter of the equator away.
    assert near.average_distance_km == pytest.approx(6371 * math.pi / 2 / 2)
    far = rows[None, "SP"]
    assert (far.total_order_items, far.located_items, far.average_distance_km) == (1, 0, None)


def test_late_deliveries_are_split_by_dispatch(spark):
    feeds = basic_world(
        spark,
        order_headers=[
            order("o1", "c1", carrier="2020-03-05 10:00:01", delivered="2020-03-21 09:00:00"),
            order("o2", "c2", carrier="2020-03-05 10:00:00", delivered="2020-03-21 09:00:00"),
            order("o3", "c2", delivered="2020-03-21 09:00:00"),
        ],
        order_items=[item(o, 1, "p1", "s1", 1.0, 1.0, n) for n, o in enumerate(["o1", "o2", "o3"])],
    )
    row = analyses.seller_dispatch_record(build_warehouse(feeds)).collect()[0]
    assert tuple(row)[3:] == (3, 2, 1, 0.5, 3, 1, 1, 1)


def test_every_payment_status(spark):
    def paid(oid: str, value: float, n: int = 1) -> dict:
        return {"order_id": oid, "payment_sequential": n, "payment_type": "boleto", "payment_value": value}

    orders = ["empty", "unpaid", "even", "cent", "under", "over"]
    feeds = make_feeds(
        spark,
        order_headers=[order(o, "c") for o in orders],
        order_items=[item(o, 1, "p", "s", 10.0, 2.5, n) for n, o in enumerate([*orders[1:], "lost"])]
        + [item("even", 1, "p", "s", 99.0, 0.0, 50), item(None, 1, "p", "s", 1.0, 0.0, 51)],
        order_payments=[paid("even", 12.0), paid("even", 0.5, 2), paid("cent", 12.49), paid("under", 12.48), paid("over", 12.5),
                        paid("over", 12.5), paid("new", 1.0), paid("empty", 3.0)],
    )
    rows = {r.order_id: r for r in analyses.payment_reconciliation(feeds).collect()}
    assert {o: r.status for o, r in rows.items()} == {
        "empty": "no_items", "unpaid": "unpaid", "even": "matched", "cent": "matched", "under": "underpaid", "over": "overpaid",
        "lost": "unknown_order", "new": "unknown_order",
    }
    assert rows["over"].repeated_payments == 1 and rows["even"].repeated_payments == 0
    assert (float(rows["over"].difference), float(rows["unpaid"].difference)) == (12.5, -12.5)


def test_words_count_once_per_review(spark):
    # Reviews made up for the test.
    texts = [
        ("a", 1, "Não", "NAO chegou! chegou2x 🙂"), ("b", 2, None, "não-veio\r\nnada"), ("c", 5, "Bom", "chegou"),
        ("d", 4, "123", "🙂"), ("e", 3, "nao", "nao"), ("f", 1, "N/A", ""), ("g", None, "nao", None),
    ]
    feeds = make_feeds(spark, order_reviews=[
        {"review_id": o, "order_id": o, "review_score": s, "review_comment_title": t, "review_comment_message": m}
        for o, s, t, m in texts
    ])
    got = analyses.review_complaint_words(dimensions.review_rows(feeds.typed("order_reviews"))).collect()
    assert {r.word: tuple(r)[1:] for r in got} == {
        "nao": (2, 0, 1.0, 0.0, None), "chegou": (1, 1, 0.5, 1.0, 0.5), "x": (1, 0, 0.5, 0.0, None),
        "veio": (1, 0, 0.5, 0.0, None), "nada": (1, 0, 0.5, 0.0, None), "bom": (0, 1, 0.0, 1.0, 0.0),
    }


def test_forecast_learns_from_the_past_only(spark):
    random.seed(2)
    start, cut, rows = dt.datetime(2020, 1, 1), dt.datetime(2020, 12, 1), []
    for i in range(900):
        bought = start + dt.timedelta(hours=random.randrange(24 * 400))
        promised = bought + dt.timedelta(days=random.randint(5, 30))
        rows.append(order(f"o{i}", "c1", str(bought), delivered=str(bought + dt.timedelta(days=random.expovariate(1 / 9)))[:19],
                          estimate=str(promised)[:10]))
    forecasts = []
    for change in (False, True):
        later = [
            r | {"order_delivered_customer_date": None, "order_status": "canceled"}
            if change and r["order_delivered_customer_date"] >= str(cut) else r
            for r in rows
        ]
        feeds = make_feeds(spark, order_headers=later)
        forecast = late_forecast.late_delivery_forecast(feeds, cut)
        forecasts.append({r.order_id: r.late_probability for r in forecast.collect()})
        if not change:
            quality = late_forecast.forecast_quality(forecast, feeds).first()
    assert forecasts[0] == forecasts[1]
    assert set(forecasts[0]) == {r["order_id"] for r in rows if r["order_purchase_timestamp"] >= str(cut)}
    assert quality.ranked_right > 0.6 and abs(quality.mean_probability - quality.late_share) < 0.1
    empty = late_forecast.late_delivery_forecast(make_feeds(spark, order_headers=rows[:9]), dt.datetime(2019, 1, 1))
    assert {r.late_probability for r in empty.collect()} == {0.5}
