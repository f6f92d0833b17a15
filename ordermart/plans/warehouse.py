"""A warehouse: the eight tables as DataFrames, built from feeds or read from a store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ..schemas import WAREHOUSE_TABLES
from ..session import checkpoint_root
from ..sources.feeds import Feeds
from . import dimensions as dims
from .fact import FactBuild, build_fact, resolve_items


@dataclass
class Warehouse:
    """Named warehouse tables; views and questions read only from here."""

    tables: dict[str, DataFrame]
    fact_build: FactBuild | None = field(default=None, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact_order_items"]


def build_dimensions(feeds: Feeds) -> dict[str, DataFrame]:
    return build_dimensions_with(feeds, dims.build_dim_geolocation(feeds))


def build_dimensions_with(feeds: Feeds, geo: DataFrame | None, comments: bool = True, once: bool = False) -> dict[str, DataFrame]:
    """The seven dimensions, customers and sellers linked to ``geo`` if there is one."""
    return {
        "dim_date": dims.build_dim_date(feeds),
        "dim_geolocation": geo,
        "dim_customer": dims.build_dim_customer(feeds, geo, once),
        "dim_product": dims.build_dim_product(feeds, once),
        "dim_seller": dims.build_dim_seller(feeds, geo, once),
        "dim_payment_summary": dims.build_dim_payment_summary(feeds, once),
        "dim_review": dims.build_dim_review(feeds, comments, once),
    }


def build_fact_from(feeds: Feeds, tables: dict[str, DataFrame], items: DataFrame | None = None, keys=None) -> FactBuild:
    """Resolve the item feed (or a batch of it) against built dimensions."""
    resolved = resolve_items(
        items if items is not None else feeds.typed("order_items"),
        feeds.typed("order_headers"),
        tables["dim_customer"],
        tables["dim_product"],
        tables["dim_seller"],
        tables["dim_payment_summary"],
        tables["dim_review"],
    )
    return build_fact(resolved, keys)


def materialize(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Checkpoint each table once, as concurrent jobs, so later plans read the
    saved rows instead of recomputing them wherever they are referenced."""
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
        futures = {name: pool.submit(df.checkpoint, True) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def build_warehouse(feeds: Feeds, checkpoint_dimensions: bool = False, comments: bool = True) -> Warehouse:
    """All eight tables from the raw feeds, without storing anything.

    With ``checkpoint_dimensions`` the seven dimensions are computed once and
    checkpointed (in ``spark.checkpoint.dir``) before the fact joins to them;
    otherwise everything stays one lazy plan.  Without ``comments``, the free
    text of reviews, which no figure needs, is not read.
    """
    if checkpoint_dimensions:
        checkpoint_root(feeds.spark)
        geo = materialize({"dim_geolocation": dims.build_dim_geolocation(feeds)})["dim_geolocation"]
        rest = {k: v for k, v in build_dimensions_with(feeds, geo, comments).items() if k != "dim_geolocation"}
        tables = {"dim_geolocation": geo, **materialize(rest)}
    else:
        tables = build_dimensions_with(feeds, dims.build_dim_geolocation(feeds), comments)
    fb = build_fact_from(feeds, tables)
    tables["fact_order_items"] = fb.fact
    assert set(tables) == set(WAREHOUSE_TABLES)
    return Warehouse(tables, fb)


def build_for_figures(feeds: Feeds, attributes: Mapping[str, Sequence[str]], lasting_keys: bool = False) -> Warehouse:
    """The fact, and of the dimensions only those that ``attributes`` names, with those columns and their keys.

    A named dimension serves both the fact and the caller, so it is
    checkpointed.  The others give the fact its keys and stay part of its plan.
    Without ``dim_geolocation``, places are neither cleaned nor linked, and the
    fact has no place keys.

    Surrogate keys hold within the result; with ``lasting_keys`` they equal
    those of dimensions built apart from it.
    """
    checkpoint_root(feeds.spark)

    def narrowed(name: str, table: DataFrame) -> DataFrame:
        spec = WAREHOUSE_TABLES[name]
        kept = {spec.surrogate_key, *spec.natural_key, "geolocation_sk", *attributes[name]}
        return table.select([c for c in table.columns if c in kept])

    geo = None
    if "dim_geolocation" in attributes:
        geo = narrowed("dim_geolocation", dims.build_dim_geolocation(feeds)).checkpoint()
    tables = build_dimensions_with(feeds, geo, comments=False, once=not lasting_keys)
    shared = [n for n in attributes if n not in ("dim_date", "dim_geolocation")]
    tables |= materialize({n: narrowed(n, tables[n]) for n in shared}) if shared else {}
    built = build_fact_from(feeds, tables)
    return Warehouse({n: tables[n] for n in attributes} | {"fact_order_items": built.fact}, built)
