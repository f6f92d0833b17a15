"""Readers for the raw marketplace feeds.

Each feed is read under its declared schema from ``schemas.FEEDS``; a file
that lacks a declared column fails the read instead of silently producing
NULLs.  Two views are offered:

* ``raw``  - declared source types, missing tokens in text columns as NULL,
  time text still text.  Profiling works on this view.
* ``typed`` - ``raw`` plus time text parsed to TIMESTAMP_NTZ and money as
  exact DECIMAL(14,2).  Builders work on this view.

Parquet exports and headed CSV exports are both accepted.  A CSV export needs
no row numbers: its rows are numbered in file order.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

from ..functions.numeric import exact_cast, to_money
from ..functions.text import null_if_missing
from ..functions.time import is_invalid_time_text, parse_time_text
from ..schemas import FEEDS, MONEY_COLUMNS, ORDINAL, TIME_COLUMNS

MALFORMED = "_malformed"  # takes the text of rows that don't fit the header


class MissingColumnsError(ValueError):
    """A feed lacks columns its declared schema requires."""


def declared_schema(feed: str) -> StructType:
    return StructType(
        [StructField(c, _parse_datatype_string(t), True) for c, t in FEEDS[feed]]
    )


def check_required_columns(feed: str, present: list[str]) -> None:
    missing = [c for c, _ in FEEDS[feed] if c not in present]
    if missing:
        raise MissingColumnsError(f"feed {feed} lacks required columns: {', '.join(missing)}")


def _map_missing_tokens(df: DataFrame, feed: str) -> DataFrame:
    cols = []
    for c, t in FEEDS[feed]:
        col = F.col(c)
        cols.append(null_if_missing(col).alias(c) if t == "string" else col)
    return df.select(*cols)


def _cast_text(name: str, sql_type: str) -> Column:
    """A text column as its declared type; an unreadable number stops the job."""
    if sql_type == "string":
        return F.col(name)
    col = null_if_missing(F.col(name))
    if sql_type in ("int", "bigint", "smallint"):
        # '40.0' is a whole number in a float-formatted export: go via decimal.
        col = exact_cast(col, "decimal(38,10)", name)
    return exact_cast(col, sql_type, name)


def read_csv_text(spark: SparkSession, path: str, feed: str, multi_line: bool) -> DataFrame:
    """All columns of a headed CSV export as text, with row numbers if the feed has them and the file doesn't.

    A row with more or fewer fields than the header stops the job.
    """
    # Without all columns a row of another length would go unnoticed.
    reader = spark.read.options(header=True, escape='"', multiLine=multi_line, columnPruning=False)
    names = reader.csv(path).columns
    schema = StructType([StructField(c, StringType(), True) for c in [*names, MALFORMED]])
    rows = reader.schema(schema).option("columnNameOfCorruptRecord", MALFORMED).csv(path)
    message = F.concat_ws(" ", F.lit(f"a row of feed {feed} has another number of fields than the header:"), MALFORMED, names[0])
    rows = rows.where(F.when(F.col(MALFORMED).isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    if ORDINAL in names or ORDINAL not in dict(FEEDS[feed]):
        return rows.drop(MALFORMED)
    return number_rows(rows.drop(MALFORMED)).withColumn(ORDINAL, F.col(ORDINAL).cast("string"))


def number_rows(rows: DataFrame) -> DataFrame:
    """Add ``line_no``: 1, 2, ... in the order of the files' names and of the rows in them.

    Files are read in pieces, side by side.  The pieces are counted first, so a
    row's number is the rows of earlier pieces plus its place in its own.
    """
    piece = ["_file", "_start"]
    placed = rows.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"),
    )
    # One row per piece of at least some megabytes: few enough to number in one task and to send to all.
    pieces = placed.groupBy(*piece).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    earlier = F.sum("_rows").over(Window.orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(*piece, (F.coalesce(earlier, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = placed.join(F.broadcast(pieces), piece)
    return numbered.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(ORDINAL))


def read_raw_feed(
    spark: SparkSession,
    path: str,
    feed: str,
    fmt: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Read one feed under its declared schema, missing tokens as NULL."""
    if fmt == "parquet":
        check_required_columns(feed, spark.read.parquet(path).columns)
        df = spark.read.schema(declared_schema(feed)).parquet(path)
    elif fmt == "csv":
        text = read_csv_text(spark, path, feed, multi_line)
        check_required_columns(feed, text.columns)
        df = text.select(*[_cast_text(c, t).alias(c) for c, t in FEEDS[feed]])
    else:
        raise ValueError(f"unsupported feed format: {fmt}")
    return _map_missing_tokens(df, feed)


def type_feed(raw: DataFrame, feed: str) -> DataFrame:
    """Parse time text and make money exact on a raw feed."""
    times = set(TIME_COLUMNS.get(feed, []))
    money = set(MONEY_COLUMNS.get(feed, []))
    cols = []
    for c in raw.columns:
        if c in times:
            cols.append(parse_time_text(F.col(c)).alias(c))
        elif c in money:
            cols.append(to_money(F.col(c), c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def invalid_time_count(feed: str) -> Column:
    """Per row: time columns whose text is present but unreadable."""
    terms = [is_invalid_time_text(F.col(c)).cast("int") for c in TIME_COLUMNS[feed]]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


@dataclass
class Feeds:
    """The raw feeds of one export, read lazily and once per session.

    ``folder`` holds one ``<feed>.parquet`` (or ``<feed>.csv``) per feed.
    Frames given in ``frames`` replace the files, which is how batches and
    hand-made inputs are loaded.
    """

    spark: SparkSession
    folder: str | None = None
    fmt: str = "parquet"
    frames: dict[str, DataFrame] = field(default_factory=dict)
    _raw: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, feed: str) -> str:
        if self.folder is None:
            raise KeyError(f"feed {feed} was not given and no folder is set")
        return os.path.join(self.folder, f"{feed}.{self.fmt}")

    def raw(self, feed: str) -> DataFrame:
        if feed not in self._raw:
            if feed in self.frames:
                given = self.frames[feed]
                check_required_columns(feed, given.columns)
                cols = [F.col(c).cast(t).alias(c) for c, t in FEEDS[feed]]
                self._raw[feed] = _map_missing_tokens(given.select(*cols), feed)
            else:
                multi_line = self.fmt == "csv" and feed == "order_reviews"
                self._raw[feed] = read_raw_feed(
                    self.spark, self.path(feed), feed, self.fmt, multi_line
                )
        return self._raw[feed]

    def typed(self, feed: str) -> DataFrame:
        return type_feed(self.raw(feed), feed)

    def with_frames(self, **frames: DataFrame) -> "Feeds":
        """A copy where the named feeds come from the given frames."""
        return Feeds(self.spark, self.folder, self.fmt, {**self.frames, **frames})
