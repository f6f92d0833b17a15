"""A versioned Parquet store for warehouse tables with all-or-nothing publish.

Layout under the store root::

    data/<version>-<token>/<table>/...   table files of one load attempt
    _commits/version=<n>/part-*.json     one record per published version

A load writes its tables into a fresh attempt folder that no reader looks at,
and publishes by moving the finished commit record into place.  Readers take
the highest version that has a record, so a load that stops at any point leaves
the previous version as it was.

A load publishes the version that follows the one it read.  If another load did
so first, publishing fails and the load must merge again, so none is lost.

The fact is stored by purchase month.  A version names the attempt folder of
each month, and takes over the folders of months that its load did not touch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import WAREHOUSE_TABLES


FACT = "fact_order_items"
MONTH = "purchase_month"


class OverlappingLoadError(RuntimeError):
    """Another load published the version that this one was to publish."""


@dataclass(frozen=True)
class Version:
    version: int
    path: str
    months: dict[str, str] = field(default_factory=dict)  # purchase month: attempt folder that holds its fact rows


@dataclass(frozen=True)
class Base:
    """What a load starts from: the version it reads, if there is one, and the number it may publish."""

    current: Version | None
    following: int


def purchase_month() -> Column:
    """The first day of the month in which an order was purchased."""
    return F.trunc(F.to_date("order_purchase_timestamp"), "MM")


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop API, so any shared file system works) --
    def _path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, path

    def _exists(self, p: str) -> bool:
        fs, path = self._path(p)
        return bool(fs.exists(path))

    def _remove_own(self, p: str) -> None:
        """Delete a folder this store created in the current run."""
        fs, path = self._path(p)
        if fs.exists(path):
            fs.delete(path, True)

    # -- versions --
    def current(self) -> Version | None:
        """The highest published version; folders without a record don't count."""
        commits = f"{self.root}/_commits"
        if not self._exists(commits):
            return None
        found = self._records(commits).orderBy(F.col("version").desc()).first()
        return Version(found["version"], found["path"], found["months"] or {}) if found else None

    def _records(self, folder: str) -> DataFrame:
        schema = "path string, load_ts string, months map<string, string>, version int"
        return self.spark.read.schema(schema).json(folder).where(F.col("path").isNotNull())

    def _last_begun(self) -> int:
        """The highest version that any load began to publish, finished or not."""
        fs, path = self._path(f"{self.root}/_commits")
        if not fs.exists(path):
            return 0
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        return max([int(n.partition("=")[2]) for n in names if n.startswith("version=")], default=0)

    def base(self) -> Base:
        """Where a load starts; take it before reading what is stored."""
        # The number first: a version published in between then takes it, and publishing notices.
        following = self._last_begun() + 1
        return Base(self.current(), following)

    def read(self, version: Version | None = None, names=None) -> dict[str, DataFrame]:
        """Tables of a version (the current one by default); empty if none.

        ``names`` defaults to the eight warehouse tables.
        """
        v = version or self.current()
        if v is None:
            return {}
        out = {}
        for name in names or WAREHOUSE_TABLES:
            p = f"{v.path}/{name}"
            if self._exists(p):
                out[name] = self.fact(v).drop(MONTH) if name == FACT else self.read_table(p, name)
        return out

    def fact(self, version: Version, *more: str) -> DataFrame:
        """The fact with its purchase month, so that a filter on months reads only their files.

        ``more`` names further columns, such as those of ``_metadata``.
        """
        folders: dict[str, list[str]] = {}
        for month, attempt in version.months.items():
            folders.setdefault(f"{attempt}/{FACT}", []).append(f"{attempt}/{FACT}/{MONTH}={month}")
        columns = [*WAREHOUSE_TABLES[FACT].column_names, "created_at", "updated_at", F.col(MONTH).cast("date").alias(MONTH)]
        found = None
        for folder, parts in folders.items():
            part = self.spark.read.option("basePath", folder).parquet(*parts).select(*columns, *more)
            found = part if found is None else found.union(part)
        if found is None:
            types = [f"{c} {t}" for c, t in WAREHOUSE_TABLES[FACT].columns]
            found = self.spark.createDataFrame([], ", ".join([*types, "created_at timestamp, updated_at timestamp", f"{MONTH} date"]))
        return found

    def read_table(self, path: str, name: str) -> DataFrame:
        df = self.spark.read.parquet(path)
        spec = WAREHOUSE_TABLES.get(name)
        if spec is None:
            return df
        cols = spec.column_names + [c for c in ("created_at", "updated_at") if c in df.columns]
        return df.select(*cols)

    def _months_in(self, attempt: str) -> dict[str, str]:
        fs, path = self._path(f"{attempt}/{FACT}")
        if not fs.exists(path):
            return {}
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        return {n.partition("=")[2]: attempt for n in names if n.startswith(f"{MONTH}=")}

    def write_table(self, attempt: str, name: str, df: DataFrame) -> None:
        """Write one table; warehouse tables are cast to their declared types."""
        spec = WAREHOUSE_TABLES.get(name)
        target = f"{attempt}/{name}"
        if spec is not None:
            audit = [F.col(c).cast("timestamp").alias(c) for c in ("created_at", "updated_at") if c in df.columns]
            df = df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns], *audit)
        if spec is not None and spec.partition_by:
            month = purchase_month()
            # Rebalance lets adaptive execution split a busy month into several
            # files of the advisory size instead of one task per month.
            (
                df.withColumn(MONTH, month)
                .hint("rebalance", MONTH)
                .sortWithinPartitions(MONTH, "order_id")
                .write.mode("errorifexists")
                .partitionBy(MONTH)
                .option("compression", "zstd")
                .parquet(target)
            )
        else:
            df.write.mode("errorifexists").option("compression", "zstd").parquet(target)

    def take_over(self, attempt: str, name: str, folder: str) -> bool:
        """Move a table that the load saved aside in its declared types; False if it lies on another file system.

        Its files also have the marks of the merge, which no reader selects.
        """
        (fs, source), (own, place) = self._path(folder), self._path(attempt)
        if fs.getUri().toString() != own.getUri().toString():
            return False
        own.mkdirs(place)
        return bool(own.rename(source, self._path(f"{attempt}/{name}")[1]))

    def publish(self, version: Version, load_ts) -> Version:
        """Write the record aside and move it into place, so that a version has a whole record or none."""
        record = self.spark.createDataFrame(
            [(version.path, str(load_ts), version.months)], "path string, load_ts string, months map<string, string>"
        )
        record.coalesce(1).write.mode("errorifexists").json(f"{version.path}/_record")
        fs, commits = self._path(f"{self.root}/_commits")
        fs.mkdirs(commits)
        place = f"{self.root}/_commits/version={version.version}"
        target = self._path(place)[1]
        moved = not fs.exists(target) and fs.rename(self._path(f"{version.path}/_record")[1], target)
        # A record moved at the same time may have come first; then this one lies inside its folder, unread.
        if not moved or self._records(place).first()["path"] != version.path:
            raise OverlappingLoadError(f"version {version.version} was published by another load")
        return version

    def write_version(
        self, tables: dict[str, DataFrame], load_ts, base: Base, untouched: Iterable[str] = (),
        aside: Mapping[str, str] | None = None,
    ) -> Version:
        """Write tables to a new attempt folder, then publish them together as the version after ``base``.

        ``untouched`` names purchase months whose fact rows stay in the folders
        of the version before; ``tables`` has no fact rows of these.  ``aside``
        names folders of unpartitioned tables that the load has saved already;
        they are moved, so nothing may read them there afterwards.  Raises
        OverlappingLoadError, with nothing published, if another load was first.
        """
        if self._exists(f"{self.root}/_commits/version={base.following}"):  # spares writing tables in vain
            raise OverlappingLoadError(f"version {base.following} was published by another load")
        attempt = f"{self.root}/data/{base.following:06d}-{uuid.uuid4().hex[:10]}"

        def put(name: str, df: DataFrame) -> None:
            if not (aside and name in aside and self.take_over(attempt, name, aside[name])):
                self.write_table(attempt, name, df)

        try:
            # Tables are independent: write them as concurrent jobs.
            with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
                for f in [pool.submit(put, n, df) for n, df in tables.items()]:
                    f.result()
        except BaseException:
            self._remove_own(attempt)
            raise
        months = {m: base.current.months[m] for m in untouched} | self._months_in(attempt)
        try:
            return self.publish(Version(base.following, attempt, months), load_ts)
        except OverlappingLoadError:
            self._remove_own(attempt)
            raise
