"""Hand-made cases for the rules that are easy to get wrong.

All ids, names and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.functions.text import normalize_text, null_if_missing
from ordermart.functions.time import calendar_day_diff, calendar_parts, elapsed_day_diff, parse_time_text
from ordermart.plans import checks, dimensions, questions, views
from ordermart.plans.warehouse import build_warehouse

from .feeds_builder import basic_world, item, make_feeds, order


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_text_normalization_folds_accents_and_compatibility_forms(spark):
    df = spark.createDataFrame(
        [("BRASÍLIA",), ("4º centenário",), ("d´oeste",), ("straße",), ("  São Paulo ",), ("\x1cRio　",),
         (None,)],
        "v string",
    )
    got = [r[0] for r in df.select(normalize_text(F.col("v"))).collect()]
    assert got == ["brasilia", "4o centenario", "d oeste", "straße", "sao paulo", "rio", None]


def test_missing_tokens_are_exact_and_untrimmed(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("",), ("null",), ("Null",), ("#N/A N/A",)], "v string")
    got = [r[0] for r in df.select(null_if_missing(F.col("v"))).collect()]
    assert got == [None, " NA", None, None, "Null", None]


def test_time_text_only_two_forms_are_valid(spark):
    df = spark.createDataFrame(
        [("2020-02-29 10:00:00",), ("2020-02-30 10:00:00",), ("0000-00-00 00:00:00",), ("2020-03-01",),
         (" 2020-03-01",), ("2020-03-01T10:00:00",), ("2020-3-1",)],
        "v string",
    )
    got = [r[0] for r in df.select(parse_time_text(F.col("v"))).collect()]
    assert got == [dt.datetime(2020, 2, 29, 10), None, None, dt.datetime(2020, 3, 1), None, None, None]


def test_calendar_is_iso_with_calendar_year(spark):
    d = spark.createDataFrame([(dt.date(2017, 1, 1),)], "d date")
    r = one(d.select(*[c.alias(n) for n, c in calendar_parts(F.col("d")).items()]))
    assert (r.year, r.week_of_year, r.day_of_week, r.is_weekend) == (2017, 52, 7, True)
    assert (r.month_name, r.day_name, r.quarter) == ("January", "Sunday", 1)


def test_day_counts_midnights_versus_elapsed(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 23, 50), dt.datetime(2020, 1, 2, 0, 10))], "a timestamp_ntz, b timestamp_ntz"
    )
    r = one(df.select(
        calendar_day_diff(F.col("b"), F.col("a")).alias("f8"), elapsed_day_diff(F.col("b"), F.col("a")).alias("f9"),
        calendar_day_diff(F.col("a"), F.col("b")).alias("r8"), elapsed_day_diff(F.col("a"), F.col("b")).alias("r9"),
    ))
    assert (r.f8, r.f9, r.r8, r.r9) == (1, 0, -1, -1)


def test_city_mode_and_null_safe_geolocation_link(spark):
    feeds = basic_world(
        spark,
        zip_geolocation=[
            {"geolocation_zip_code_prefix": 1001, "geolocation_lat": -23.0, "geolocation_lng": -46.0,
             "geolocation_city": c, "geolocation_state": "SP"}
            for c in ["São Paulo", "sao paulo", "Osasco"]
        ] + [{"geolocation_zip_code_prefix": None, "geolocation_lat": 1.0, "geolocation_lng": 1.0,
              "geolocation_city": "x", "geolocation_state": "SP"}],
        shoppers=[
            {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": 1001,
             "customer_city": "Osasco", "customer_state": "SP", "line_no": 1},
            {"customer_id": "c2", "customer_unique_id": "u2", "customer_zip_code_prefix": 1001,
             "customer_city": "SÃO PAULO ", "customer_state": " sp", "line_no": 2},
        ],
    )
    geo = dimensions.build_dim_geolocation(feeds)
    g = one(geo)
    assert (g.zip_code_prefix, g.city, g.state, g.source_row_count) == (1001, "sao paulo", "SP", 3)
    cust = {r.customer_id: r for r in dimensions.build_dim_customer(feeds, geo).collect()}
    assert cust["c1"].geolocation_sk is None and cust["c1"].geo_matched is False
    assert cust["c2"].geolocation_sk == g.geolocation_sk


def test_first_customer_row_wins(spark):
    feeds = basic_world(
        spark,
        shoppers=[
            {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": 1001,
             "customer_city": "Later", "customer_state": "SP", "line_no": 9},
            {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": 1001,
             "customer_city": "First", "customer_state": "SP", "line_no": 3},
        ],
    )
    geo = dimensions.build_dim_geolocation(feeds)
    assert one(dimensions.build_dim_customer(feeds, geo)).customer_city == "first"


def test_primary_payment_by_value_then_rows_and_unpaid_defaults(spark):
    pay = [
        {"order_id": "o1", "payment_sequential": i, "payment_type": t, "payment_installments": n,
         "payment_value": v}
        for i, (t, v, n) in enumerate([("voucher", 5.0, 1), (" Voucher", 5.0, 2), ("credit_card", 10.0, 4),
                                       (None, 3.0, 1)], start=1)
    ]
    feeds = basic_world(spark, order_payments=pay)
    rows = {r.order_id: r for r in dimensions.build_dim_payment_summary(feeds).collect()}
    o1 = rows["o1"]
    assert o1.primary_payment_type == "voucher"
    assert (o1.payment_count, o1.payment_type_count, o1.max_payment_installments) == (4, 2, 4)
    assert o1.total_payment_value == Decimal("23.00")
    assert (o1.has_voucher, o1.has_credit_card, o1.has_boleto, o1.has_debit_card) == (True, True, False, False)
    o2 = rows["o2"]
    assert (o2.payment_count, o2.payment_type_count, o2.primary_payment_type) == (0, 0, "missing")
    assert (o2.total_payment_value, o2.has_voucher) == (Decimal("0.00"), False)


def test_review_survivor_and_response_days(spark):
    reviews = [
        {"review_id": "b", "order_id": "o1", "review_score": 2, "review_creation_date": "2020-03-22",
         "review_answer_timestamp": "2020-03-23 10:00:00"},
        {"review_id": "a", "order_id": "o1", "review_score": 4, "review_creation_date": "2020-03-22",
         "review_answer_timestamp": "2020-03-23 10:00:00"},
        {"review_id": "c", "order_id": "o1", "review_score": 1, "review_creation_date": "2020-03-25",
         "review_answer_timestamp": None},
        {"review_id": "d", "order_id": "o9", "review_score": 3, "review_creation_date": "2020-03-22 02:00:00",
         "review_answer_timestamp": "2020-03-22 01:00:00"},
    ]
    rows = {r.order_id: r for r in dimensions.build_dim_review(basic_world(spark, order_reviews=reviews)).collect()}
    assert (rows["o1"].review_id, rows["o1"].review_count, rows["o1"].review_response_days) == ("a", 3, 1)
    assert rows["o9"].review_response_days == -1


def test_product_defaults_translation_and_volume(spark):
    products = [
        {"product_id": "p1", "product_category_name": None, "product_photos_qty": 2.0, "product_length_cm": 2.0,
         "product_height_cm": 3.0, "product_width_cm": 4.0, "line_no": 1},
        {"product_id": "p2", "product_category_name": "nova", "product_length_cm": 2.0, "line_no": 2},
    ]
    translation = [
        {"product_category_name": "nova", "product_category_name_english": "new_b", "line_no": 5},
        {"product_category_name": "nova", "product_category_name_english": "new_a", "line_no": 4},
    ]
    rows = {r.product_id: r for r in dimensions.build_dim_product(
        basic_world(spark, products=products, category_translation=translation)).collect()}
    assert (rows["p1"].product_category_name, rows["p1"].product_category_name_english) == ("unknown", "unknown")
    assert rows["p1"].product_photos_qty == 2 and rows["p1"].product_volume_cm3 == Decimal("24.00")
    assert rows["p2"].product_category_name_english == "new_a" and rows["p2"].product_volume_cm3 is None


def test_fact_lateness_rejects_and_repeats(spark):
    orders = [
        order("o1", "c1", estimate="2020-03-10 00:00:00", delivered="2020-03-10 14:00:00"),
        order("o2", "c2", delivered=None),
    ]
    items = [
        item("o1", 1, "p1", "s1", 0.125, 1.0, 1),
        item("o1", 1, "p1", "s1", 9.0, 1.0, 7),  # corrected re-send later in the file
        item("o2", 1, "p9", "s1", 10.0, 1.0, 3),  # unknown product
        item("o3", 1, "p1", "s1", 10.0, 1.0, 4),  # unknown order
    ]
    wh = build_warehouse(basic_world(spark, order_headers=orders, order_items=items))
    fact = one(wh.fact)
    assert (fact.order_id, fact.is_late, fact.delay_days) == ("o1", True, 0)
    assert fact.product_revenue == Decimal("0.13")
    rejects = {r.line_no: list(r.missing_keys) for r in wh.fact_build.rejects.collect()}
    assert rejects == {3: ["product"], 4: ["customer", "payment", "purchase_date", "estimated_date"]}
    assert wh.fact_build.counts() == {"items": 4, "rejected": 2, "repeats": 1, "loaded": 1}


def test_repeated_order_id_fails_the_fact(spark):
    orders = [order("o1", "c1"), order("o1", "c2")]
    wh = build_warehouse(basic_world(spark, order_headers=orders))
    with pytest.raises(Exception, match="order id repeats"):
        wh.fact.collect()


def test_late_rate_counts_undelivered_as_not_late(spark):
    orders = [
        order("o1", "c1", estimate="2020-03-10 00:00:00", delivered="2020-03-11 00:00:00"),
        order("o2", "c2", estimate="2020-03-10 00:00:00", delivered="2020-03-09 00:00:00"),
        order("o3", "c1", estimate="2020-03-10 00:00:00", delivered=None),
    ]
    items = [item(o, 1, "p1", "s1", 10.0, 1.0, i) for i, o in enumerate(["o1", "o2", "o3"])]
    pays = [{"order_id": o, "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1,
             "payment_value": 11.0} for o in ["o1", "o2", "o3"]]
    wh = build_warehouse(basic_world(spark, order_headers=orders, order_items=items, order_payments=pays))
    assert one(views.vw_sales_overview(wh)).late_delivery_rate == pytest.approx(1 / 3)


def test_state_rollup_takes_unweighted_means(spark):
    places = spark.createDataFrame(
        [("SP", "a", 5.0, 0.0, 10.0, Decimal("30.00"), 3, 3), ("SP", "b", 1.0, 1.0, 20.0, Decimal("10.00"), 1, 1)],
        "customer_state string, customer_city string, average_review_score double, late_delivery_rate double, "
        "average_delivery_days double, total_revenue decimal(24,2), total_orders bigint, total_order_items bigint",
    ).withColumn("product_revenue", F.col("total_revenue")).withColumn("freight_revenue", F.lit(Decimal("0.00")))
    r = one(views.state_rollup(places, keep_null_state=True))
    assert (r.average_review_score, r.late_delivery_rate, r.total_orders) == (3.0, 0.5, 4)
    assert r.average_order_value == pytest.approx(10.0)


def test_unknown_categories_stay_separate_rows(spark):
    products = [
        {"product_id": "p1", "product_category_name": None, "line_no": 1},
        {"product_id": "p2", "product_category_name": "sem_a", "line_no": 2},
        {"product_id": "p3", "product_category_name": "sem_b", "line_no": 3},
    ]
    items = [item("o1", i, p, "s1", 10.0, 1.0, i) for i, p in enumerate(["p1", "p2", "p3"], start=1)]
    wh = build_warehouse(basic_world(spark, products=products, order_items=items))
    cats = views.vw_product_category_performance(wh).collect()
    assert sorted((r.product_category_name_english, r.product_category_name) for r in cats) == [
        ("unknown", "sem_a"), ("unknown", "sem_b"), ("unknown", "unknown")]


def test_adhoc_select_caps_rows_and_rejects_commands(spark):
    wh = build_warehouse(basic_world(spark))
    assert questions.adhoc_select(wh, "SELECT * FROM dim_date", max_rows=1).count() == 1
    assert questions.adhoc_select(wh, "SELECT * FROM dim_date", max_rows=None).count() > 1
    with pytest.raises(Exception):
        questions.adhoc_select(wh, "INSERT INTO dim_date SELECT * FROM dim_date").collect()


def test_totals_tolerance_is_one_cent(spark):
    wh = build_warehouse(basic_world(spark))
    rows = {r.check_name: r.passed for r in checks.check_totals(
        wh, {"product_revenue": 150.01, "freight_value": 25.02, "total_revenue": 175.0}).collect()}
    assert rows == {"product_revenue": True, "freight_value": False, "total_revenue": True}


def test_empty_fact_fails_checks_without_error(spark):
    wh = build_warehouse(basic_world(spark, order_items=[]))
    rows = {r.check_name: r.passed for r in checks.check_delivery_metrics(wh).collect()}
    assert rows == {"late_delivery_count": True, "late_delivery_rate": False, "average_delivery_days": False,
                    "average_delay_days": False}
    totals = {r.check_name: r.actual for r in checks.check_totals(
        wh, {"product_revenue": 0, "freight_value": 0, "total_revenue": 0}).collect()}
    assert totals == {"product_revenue": 0.0, "freight_value": 0.0, "total_revenue": 0.0}


def test_constraint_check_finds_negative_amounts(spark):
    items = [item("o1", 1, "p1", "s1", 100.0, -1.0, 1), item("o2", 1, "p1", "s1", 50.0, 5.0, 2)]
    wh = build_warehouse(basic_world(spark, order_items=items))
    rows = {(r.table_name, r.rule): r.violations for r in checks.constraint_check(wh.tables).collect()}
    assert rows[("fact_order_items", "check:freight_value")] == 1
    assert rows[("fact_order_items", "unique:order_id,order_item_id")] == 0
    assert rows[("fact_order_items", "fk:customer_sk")] == 0
    assert all(v == 0 for k, v in rows.items() if k != ("fact_order_items", "check:freight_value"))


def test_feeds_without_a_required_column_fail(spark):
    from ordermart.sources.feeds import Feeds, MissingColumnsError

    bad = spark.createDataFrame([("o1",)], "order_id string")
    with pytest.raises(MissingColumnsError):
        Feeds(spark, None, frames={"order_headers": bad}).raw("order_headers")


def test_make_feeds_round_trip(spark):
    feeds = make_feeds(spark, order_headers=[order("o1", "c1")])
    assert feeds.raw("order_headers").count() == 1
    assert feeds.raw("order_items").count() == 0
