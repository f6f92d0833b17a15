"""Every query with reference SQL matches DuckDB running that SQL on the feeds."""

from __future__ import annotations

import os

import pytest

from ordermart import jobs
from ordermart.plans import questions, views
from ordermart.plans.metrics import metric_query
from ordermart.plans.reference_sql import WITHOUT_KEYS, names, reference_sql
from ordermart.plans.warehouse import build_warehouse
from ordermart.sources.feeds import Feeds

from .conftest import assert_same_rows, duck_rows, odd_dir

ORDERED = {"monthly_trend", "performance_by_score", "top_categories", "top_sellers", "worst_delivery_months",
           "payment_mix", "top_states", "category_targets", "state_targets", "delivery_risk_targets",
           "category_risk_signals", "profile_top_categories", "profile_state_revenue", "seller_delivery_risk"}


def _folders():
    from .conftest import data_root

    out = [os.path.join(data_root(), "sf0.001")]
    if odd_dir():
        out.append(odd_dir())
    return out


_CACHE: dict = {}


def _context(spark, folder):
    if folder not in _CACHE:
        feeds = Feeds(spark, folder)
        wh = build_warehouse(feeds)
        wh.tables = {k: v.cache() for k, v in wh.tables.items()}
        _CACHE[folder] = (feeds, wh)
    return _CACHE[folder]


def run(name, spark, folder):
    feeds, wh = _context(spark, folder)
    feed_jobs = {
        "orders_feed_typing", "items_feed_typing", "dim_date", "normalized_city_names", "orders_without_payments",
        "duplicate_members",
    }
    if name in feed_jobs or name.startswith("profile_"):
        return getattr(jobs, name)(spark, folder)
    if name == "fact_rejects":
        return wh.fact_build.rejects
    if name.startswith("vw_"):
        return getattr(views, name)(wh)
    if name == "metric_query":
        return metric_query(
            wh, ["total_revenue", "total_orders", "late_delivery_rate", "average_delivery_days"],
            by=["customer_state", "product_category_name_english"],
        )
    return getattr(questions, name)(wh)


@pytest.mark.parametrize("folder_index", [0, 1])
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, name, folder_index):
    folders = _folders()
    if folder_index >= len(folders):
        pytest.skip("no odd-rows copy of the tables")
    folder = folders[folder_index]
    cols, rows = duck_rows(reference_sql(name), folder)
    assert_same_rows(run(name, spark, folder), cols, rows, ordered=name in ORDERED)


def keyless(df):
    return df.select(*[c for c in df.columns if not c.endswith("_sk")])


@pytest.mark.parametrize("folder_index", [0, 1])
@pytest.mark.parametrize("name", WITHOUT_KEYS)
def test_tables_match_reference_sql_apart_from_keys(spark, name, folder_index):
    folders = _folders()
    if folder_index >= len(folders):
        pytest.skip("no odd-rows copy of the tables")
    folder = folders[folder_index]
    _, wh = _context(spark, folder)
    cols, rows = duck_rows(reference_sql(name), folder)
    assert_same_rows(keyless(wh[name]), cols, rows)


@pytest.mark.parametrize("name", WITHOUT_KEYS)
def test_surrogate_keys_are_distinct(spark, small_dir, name):
    _, wh = _context(spark, small_dir)
    sk = [c for c in wh[name].columns if c.endswith("_sk")][0]
    df = wh[name]
    assert df.select(sk).distinct().count() == df.count()


def _pandas(spark, folder, feed):
    import pandas as pd

    from ordermart.functions.text import MISSING_TOKENS

    df = pd.read_parquet(os.path.join(folder, f"{feed}.parquet"), dtype_backend="numpy_nullable")
    for c in df.columns:
        if pd.api.types.is_string_dtype(df[c]):
            df[c] = df[c].mask(df[c].isin(MISSING_TOKENS))
    return df


@pytest.mark.parametrize("folder_index", [0, 1])
def test_duplicate_key_counts_match_a_brute_force_count(spark, folder_index):
    from ordermart.plans.profiling import DUPLICATE_KEY_CHECKS

    folders = _folders()
    if folder_index >= len(folders):
        pytest.skip("no odd-rows copy of the tables")
    folder = folders[folder_index]
    got = {(r.feed, r.key_columns): r for r in jobs.profile_duplicate_keys(spark, folder).collect()}
    for feed, keys in DUPLICATE_KEY_CHECKS:
        df = _pandas(spark, folder, feed)
        groups = df.groupby(keys, dropna=False).size()
        row = got[(feed, ", ".join(keys))]
        assert row.duplicate_rows == int((groups - 1).sum()), (feed, keys)
        dup_text = {"|".join("" if pd_isna(v) else _text(v) for v in (k if isinstance(k, tuple) else (k,)))
                    for k, n in groups.items() if n > 1}
        assert len(row.example_keys) == min(10, len(dup_text))
        assert set(row.example_keys) <= dup_text, (feed, keys)


def pd_isna(v):
    import pandas as pd

    return v is None or v is pd.NA or (isinstance(v, float) and v != v)


def _text(v):
    """A key part as Spark renders it when cast to text."""
    return repr(v) if isinstance(v, float) else str(v)


@pytest.mark.parametrize("folder_index", [0, 1])
def test_orphan_key_counts_match_a_brute_force_count(spark, folder_index):
    from ordermart.plans.profiling import ORPHAN_LINKS

    folders = _folders()
    if folder_index >= len(folders):
        pytest.skip("no odd-rows copy of the tables")
    folder = folders[folder_index]
    got = {(r.child, r.parent): r for r in jobs.profile_orphan_keys(spark, folder).collect()}
    for child, ccol, parent, pcol in ORPHAN_LINKS:
        values = set(_pandas(spark, folder, child)[ccol].dropna().tolist())
        parents = set(_pandas(spark, folder, parent)[pcol].dropna().tolist())
        missing = {str(v) for v in values - parents}
        row = got[(f"{child}.{ccol}", f"{parent}.{pcol}")]
        assert row.missing_count == len(missing)
        assert set(row.examples) <= missing and len(row.examples) == min(5, len(missing))
