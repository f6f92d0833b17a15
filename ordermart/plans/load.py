"""Warehouse loads: build, merge into the stored tables, check, publish.

A load is one Spark application:

1. each dimension is built from the feeds and merged with its stored
   version (new natural keys get new surrogate keys after the current
   maximum; stored keys and creation times stay), then saved aside so its
   keys are fixed before anything joins to them;
2. the fact is resolved against the merged dimensions and merged on
   (order_id, order_item_id) with the stored rows of the purchase months that
   the batch touches; other months are neither read as a whole nor written;
3. constraints are checked on the merged rows - any violation stops the
   load before a file is written;
4. all eight tables are put in a new folder and published together; the
   dimensions saved aside are moved there, not written again.

If another load was published since this one read the stored tables, it merges
once more with what is stored now, as if it had started later.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import date_key
from ..operators.keys import row_keys
from ..operators.merge import MergeResult, upsert
from ..schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOLOCATION,
    DIM_PAYMENT_SUMMARY,
    DIM_PRODUCT,
    DIM_REVIEW,
    DIM_SELLER,
    FACT_ORDER_ITEMS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from ..session import checkpoint_root, saved, scratch_location
from ..sources.feeds import Feeds
from ..sources.store import MONTH, Base, OverlappingLoadError, Version, WarehouseStore, purchase_month
from . import dimensions as dims
from .checks import assert_constraints
from .fact import FactBuild, accepted_rows, item_outcomes
from .warehouse import Warehouse, build_fact_from

log = logging.getLogger(__name__)

LOAD_COUNT_COLUMNS = "table_name string, inserted bigint, updated bigint, skipped bigint"


def in_parallel(tasks: dict[str, Callable], workers: int = 8) -> dict:
    """Run independent Spark actions as concurrent jobs of one application.

    Each task is a small job (a merge, a count, a table write); running them
    side by side keeps the cluster busy instead of idling between jobs.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


@dataclass
class LoadResult:
    version: Version
    counts: list[tuple[str, int, int, int]]  # (table, inserted, updated, skipped)
    seconds: dict[str, float] = field(default_factory=dict)  # wall time per load phase

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.counts, LOAD_COUNT_COLUMNS)


def _merge(spec: TableSpec, stored: dict[str, DataFrame], batch: DataFrame, load_ts) -> MergeResult:
    """Merge a batch into the stored table and fix the result by saving it aside."""
    result = upsert(
        stored.get(spec.name), batch, spec.natural_key, spec.surrogate_key, load_ts, spec.column_names, dense=False
    )
    typed = result.table.withColumns({c: F.col(c).cast(t) for c, t in spec.columns})
    folder = scratch_location(batch.sparkSession, f"merged-{spec.name}")
    return MergeResult(saved(typed, spec.name, folder), folder)


def merge_dimensions(feeds: Feeds, stored: dict[str, DataFrame], load_ts) -> dict[str, MergeResult]:
    """Build every dimension batch and merge it with the stored tables.

    Independent dimensions merge concurrently; customers and sellers follow
    the geolocation dimension they link to.
    """
    dates = dims.date_attributes(dims.observed_dates(feeds)).withColumn("date_sk", date_key(F.col("full_date")))
    first = in_parallel({
        "dim_date": lambda: _merge(DIM_DATE, stored, dates.select(*DIM_DATE.column_names), load_ts),
        "dim_geolocation": lambda: _merge(
            DIM_GEOLOCATION, stored, dims.geolocation_rollup(feeds.raw("zip_geolocation")), load_ts
        ),
        "dim_product": lambda: _merge(
            DIM_PRODUCT, stored, dims.product_rows(feeds.raw("products"), feeds.raw("category_translation")),
            load_ts,
        ),
        "dim_payment_summary": lambda: _merge(
            DIM_PAYMENT_SUMMARY,
            stored,
            dims.payment_summary_rows(feeds.raw("order_headers"), feeds.typed("order_payments")),
            load_ts,
        ),
        "dim_review": lambda: _merge(DIM_REVIEW, stored, dims.review_rows(feeds.typed("order_reviews")), load_ts),
    })
    geo = first["dim_geolocation"].rows()
    customers = dims.link_geolocation(
        dims.customer_rows(feeds.raw("shoppers")), "customer_zip_code_prefix", "customer_city", "customer_state", geo
    )
    sellers = dims.link_geolocation(
        dims.seller_rows(feeds.raw("sellers")), "seller_zip_code_prefix", "seller_city", "seller_state", geo
    )
    second = in_parallel({
        "dim_customer": lambda: _merge(DIM_CUSTOMER, stored, customers, load_ts),
        "dim_seller": lambda: _merge(DIM_SELLER, stored, sellers, load_ts),
    })
    merged = {**first, **second}
    return {name: merged[name] for name in WAREHOUSE_TABLES if name in merged}


def resolve_against(feeds: Feeds, tables: dict[str, DataFrame], items: DataFrame | None = None) -> FactBuild:
    """Resolve item rows (all, or a batch) against the merged dimensions."""
    return build_fact_from(feeds, tables, items)


def merge_fact(fact_rows: DataFrame, stored_fact: DataFrame | None, load_ts) -> MergeResult:
    return _merge(FACT_ORDER_ITEMS, {FACT_ORDER_ITEMS.name: stored_fact}, fact_rows.drop(FACT_ORDER_ITEMS.surrogate_key), load_ts)


def keyed_outcomes(resolved: DataFrame, stored_fact: DataFrame | None) -> DataFrame:
    """What becomes of every item, saved aside, with a surrogate key after the stored ones for those that are new."""
    sk = FACT_ORDER_ITEMS.surrogate_key
    last = stored_fact.agg(F.max(sk)).first()[0] if stored_fact is not None else None
    return saved(row_keys(item_outcomes(resolved), sk, (last or 0) + 1), "items")


def merge_fact_months(store: WarehouseStore, base: Base, batch: DataFrame, load_ts) -> tuple[MergeResult, list[str]]:
    """Merge saved fact rows with the stored months they touch; also names the stored months that stay as they are.

    A month is touched if a batch row belongs to it, or if it holds the earlier
    version of one, which may have changed its month.
    """
    spec = FACT_ORDER_ITEMS
    merge = partial(
        upsert, batch=batch, key=spec.natural_key, sk=spec.surrogate_key, load_ts=load_ts, columns=spec.column_names
    )
    if base.current is None or not base.current.months:
        return merge(None), []
    stored = store.fact(base.current)
    before = stored.join(batch.select(*spec.natural_key), spec.natural_key, "left_semi").select(MONTH)
    touched = [r[0] for r in batch.select(purchase_month()).union(before).distinct().collect()]
    result = merge(stored.where(F.col(MONTH).isin(touched)))
    untouched = set(base.current.months) - {str(m) for m in touched}
    return MergeResult(saved(result.table, "merged-fact")), sorted(untouched)


class WarehouseLoad:
    """One load of the nine feeds, merged with what is stored when it starts, and not stored until asked."""

    def __init__(self, spark: SparkSession, feeds: Feeds, root: str, load_ts):
        checkpoint_root(spark)
        self.feeds, self.store, self.load_ts = feeds, WarehouseStore(spark, root), load_ts
        self.merge()

    def merge(self) -> None:
        """Merge the feeds with the current version and check the result."""
        self.seconds: dict[str, float] = {}
        self._clock = time.perf_counter()
        self.base = self.store.base()
        stored = self.store.read(self.base.current) if self.base.current else {}
        self.merged = merge_dimensions(self.feeds, stored, self.load_ts)
        self.tables = {name: m.rows() for name, m in self.merged.items()}
        self._lap("dimensions")
        self.fact_build = resolve_against(self.feeds, self.tables)
        months = self.base.current.months if self.base.current else {}
        self.items = keyed_outcomes(self.fact_build.resolved, self.store.fact(self.base.current) if months else None)
        fact, self.untouched = merge_fact_months(self.store, self.base, accepted_rows(self.items), self.load_ts)
        self.merged["fact_order_items"], self.tables["fact_order_items"] = fact, fact.rows()
        self._lap("fact")
        assert_constraints(self.tables)
        self._lap("constraints")

    def _lap(self, phase: str) -> None:
        now = time.perf_counter()
        self.seconds[phase] = round(now - self._clock, 3)
        self._clock = now

    def publish(self) -> LoadResult:
        """Write and publish all tables; merges again as long as other loads come first."""
        while True:
            tallies = in_parallel(
                {name: self.merged[name].counts for name in WAREHOUSE_TABLES}
                | {"_rejects": lambda: self.items.agg(F.sum("rejected")).first()[0] or 0}
            )
            skipped = {"fact_order_items": tallies.pop("_rejects")}
            counts = [(name, *tallies[name], skipped.get(name, 0)) for name in WAREHOUSE_TABLES]
            self._lap("counts")
            try:
                aside = {name: m.folder for name, m in self.merged.items() if m.folder}
                version = self.store.write_version(self.tables, self.load_ts, self.base, self.untouched, aside)
            except OverlappingLoadError as error:
                log.info("%s; merging again", error)
                self.merge()
                continue
            self._lap("write_and_publish")
            return LoadResult(version, counts, self.seconds)


def warehouse_load(spark: SparkSession, feeds: Feeds, root: str, load_ts) -> LoadResult:
    """Load the nine feeds into the store at ``root`` at time ``load_ts``."""
    return WarehouseLoad(spark, feeds, root, load_ts).publish()


def month_changes(spark: SparkSession, root: str, version: Version, load_ts) -> DataFrame:
    """What the load at ``load_ts`` did to each purchase month of the fact, and whether it wrote the month's files."""
    written = spark.createDataFrame(
        [(m, folder == version.path) for m, folder in version.months.items()], "month string, written boolean"
    )
    at = F.lit(load_ts).cast("timestamp")
    new, current = F.col("created_at") == at, F.col("updated_at") == at
    counts = WarehouseStore(spark, root).fact(version).groupBy(MONTH).agg(
        F.count_if(new).alias("inserted"), F.count_if(~new & current).alias("updated"), F.count_if(~current).alias("untouched")
    )
    of_month = F.broadcast(written.select(F.col("month").cast("date").alias(MONTH), "written"))  # a row per month
    return counts.join(of_month, MONTH)


def month_files(spark: SparkSession, root: str, version: Version) -> DataFrame:
    """Rows, orders, files and bytes of each purchase month of the stored fact."""
    rows = WarehouseStore(spark, root).fact(version, "_metadata.file_path", "_metadata.file_size")
    # An order has one purchase time, so it belongs to one month.
    orders = rows.groupBy(MONTH).agg(F.count_distinct("order_id").alias("order_count"))
    files = rows.groupBy(MONTH, "file_path", "file_size").agg(F.count("*").alias("n"))
    months = files.groupBy(MONTH).agg(
        F.sum("n").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
        F.max("file_size").alias("largest_file_bytes"),
    )
    # One row per month, so a single task can average them.
    skew = F.col("row_count") / F.avg("row_count").over(Window.partitionBy(F.lit(0)))
    return months.join(orders, MONTH).select(
        MONTH, "row_count", "order_count", skew.alias("row_skew"), "file_count", "total_bytes", "largest_file_bytes"
    )


def item_details(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every stored item row with its value, places, category and review message."""
    fact = tables["fact_order_items"].select(
        "order_id", "order_item_id", "total_item_value", "customer_sk", "seller_sk", "product_sk", "review_sk"
    )
    attributes = {
        "dim_customer": ("customer_sk", "customer_city"),
        "dim_seller": ("seller_sk", "seller_city"),
        "dim_product": ("product_sk", "product_category_name_english"),
        "dim_review": ("review_sk", "review_comment_message"),
    }
    for table, (key, attribute) in attributes.items():
        fact = fact.join(tables[table].select(key, attribute), key, "left")
    return fact.select("order_id", "order_item_id", "total_item_value", *[a for _, a in attributes.values()])


def rows_by_load(tables: Mapping[str, DataFrame], loads: Mapping[str, object]) -> DataFrame:
    """Rows of each table by the loads that created and last updated them; ``loads`` has the time of each by name."""
    names = F.create_map(*[x for name, at in loads.items() for x in (F.lit(at).cast("timestamp"), F.lit(name))])
    found = None
    for table, rows in tables.items():
        counted = rows.groupBy(
            F.lit(table).alias("table_name"), names[F.col("created_at")].alias("created_by"),
            names[F.col("updated_at")].alias("updated_by"),
        ).agg(F.count("*").alias("row_count"))
        found = counted if found is None else found.union(counted)
    return found


def stored_warehouse(spark: SparkSession, root: str, version: Version | None = None) -> Warehouse:
    """The published tables at ``root`` as a Warehouse."""
    return Warehouse(WarehouseStore(spark, root).read(version))


def warehouse_reload(spark: SparkSession, feeds: Feeds, root: str, t1, t2) -> DataFrame:
    """Load twice on the same feeds and report what the second load kept."""
    first = warehouse_load(spark, feeds, root, t1)
    before = stored_warehouse(spark, root, first.version)
    second = warehouse_load(spark, feeds, root, t2)
    after = stored_warehouse(spark, root, second.version)
    t1_ts = F.lit(t1).cast("timestamp")
    t2_ts = F.lit(t2).cast("timestamp")
    counts = {c[0]: c for c in second.counts}
    parts = []
    for name, spec in WAREHOUSE_TABLES.items():
        key, sk = spec.natural_key, spec.surrogate_key
        a = after[name].select(*key, F.col(sk).alias("_sk2"), F.col("created_at").alias("_c2"),
                               F.col("updated_at").alias("_u2"))
        b = before[name].select(*key, F.col(sk).alias("_sk1"))
        j = a.join(b, key, "left")
        _, ins, upd, skipped = counts[name]
        parts.append(
            j.agg(
                F.coalesce(F.bool_and(F.col("_sk1").isNotNull() & (F.col("_sk1") == F.col("_sk2"))
                                      & (F.col("_c2") == t1_ts)), F.lit(True)).alias("keys_kept"),
                F.coalesce(F.bool_and(F.col("_u2") == t2_ts), F.lit(True)).alias("stamps_moved"),
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(ins).cast("bigint").alias("inserted"),
                F.lit(upd).cast("bigint").alias("updated"),
                F.lit(skipped).cast("bigint").alias("skipped"),
                "keys_kept",
                "stamps_moved",
                "row_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_reload_counts(
    spark: SparkSession, feeds: Feeds, root: str, batch_a: DataFrame, batch_b: DataFrame, t1, t2
) -> DataFrame:
    """Store the fact of item batch A, merge the fact of batch B, count the outcome.

    Dimensions come from the whole feeds; only the fact is stored.
    """
    checkpoint_root(spark)
    store = WarehouseStore(spark, root)
    tables = {name: m.rows() for name, m in merge_dimensions(feeds, {}, t1).items()}
    fact_a = merge_fact(resolve_against(feeds, tables, batch_a).fact, None, t1)
    first = store.write_version({"fact_order_items": fact_a.rows()}, t1, store.base())
    base = store.base()
    stored_a = store.read(first)["fact_order_items"]
    fact_b = merge_fact(resolve_against(feeds, tables, batch_b).fact, stored_a, t2)
    store.write_version({"fact_order_items": fact_b.rows()}, t2, base)
    return fact_b.table.agg(
        F.count_if(F.col("_in_stored")).cast("bigint").alias("inserted_first"),
        F.count_if(F.col("_in_batch") & ~F.col("_in_stored")).cast("bigint").alias("inserted_second"),
        F.count_if(F.col("_in_batch") & F.col("_in_stored")).cast("bigint").alias("updated_second"),
        F.count_if(F.col("_in_stored") & ~F.col("_in_batch")).cast("bigint").alias("untouched"),
        F.count(F.lit(1)).cast("bigint").alias("final_rows"),
    )


def customer_dimension_upsert(
    spark: SparkSession, feeds: Feeds, root: str, batch_a: DataFrame, batch_b: DataFrame, t1, t2
) -> DataFrame:
    """Store the customer rows of shopper batch A, merge those of batch B.

    Each batch becomes customer rows from its own rows only; geolocation
    links come from the whole geolocation feed.
    """
    checkpoint_root(spark)
    store = WarehouseStore(spark, root)
    geo = upsert(None, dims.geolocation_rollup(feeds.raw("zip_geolocation")), ["zip_code_prefix"],
                 "geolocation_sk", t1, DIM_GEOLOCATION.column_names).rows()

    def rows(batch: DataFrame) -> DataFrame:
        raw = feeds.with_frames(shoppers=batch).raw("shoppers")
        return dims.link_geolocation(
            dims.customer_rows(raw), "customer_zip_code_prefix", "customer_city", "customer_state", geo
        )

    first = _merge(DIM_CUSTOMER, {}, rows(batch_a), t1)
    v1 = store.write_version({"dim_customer": first.rows()}, t1, store.base())
    base = store.base()
    stored = {"dim_customer": store.read(v1)["dim_customer"]}
    second = _merge(DIM_CUSTOMER, stored, rows(batch_b), t2)
    store.write_version({"dim_customer": second.rows()}, t2, base)
    return second.table.select(
        "customer_id", "customer_sk", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state", "created_at", "updated_at",
        F.col("_in_stored").alias("in_a"), F.col("_in_batch").alias("in_b"),
    )
