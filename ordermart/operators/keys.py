"""Surrogate keys assigned without a global sort.

Natural keys are put in buckets by their hash and numbered within their bucket
in order.  Bucket and position are values computed from the data, so the
numbering is the same on every evaluation of the plan, whatever the number of
partitions and however adaptive execution splits or coalesces them.

* Dense keys: per-bucket offsets, at most BUCKETS rows, are broadcast back and
  added to the position.  Keys are start + 1, start + 2, ... with no gaps.
* Sparse keys: bucket << 40 | position; distinct but not dense.  Used where
  tables are built and queried in one plan.

Natural keys are unique, so buckets are balanced.  Give wide rows, such as
reviews with their texts, their keys by numbering the natural keys alone and
joining them back (``join_keys``), so that no text is moved for a number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Far more than tasks, so that each task numbers many small buckets: 10 billion keys are 150,000 a bucket.
BUCKETS = 1 << 16
_POSITION_BITS = 40


def _bucket_positions(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(BUCKETS)).cast("int")
    w = Window.partitionBy("_bucket").orderBy(*key_cols)
    return df.withColumn("_bucket", bucket).withColumn("_pos", F.row_number().over(w).cast("long"))


def assign_dense_keys(df: DataFrame, key_cols: Sequence[str], sk_col: str, start: int = 0) -> DataFrame:
    """Add ``sk_col`` = start + 1, start + 2, ... ; ``key_cols`` must be unique."""
    numbered = _bucket_positions(df, key_cols)
    sizes = numbered.groupBy("_bucket").agg(F.count("*").alias("n"))
    # One row per bucket, so a single task can add them up.
    earlier = Window.partitionBy(F.lit(0)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + start).alias("_offset"))
    keyed = numbered.join(F.broadcast(offsets), "_bucket")
    return keyed.withColumn(sk_col, F.col("_offset") + F.col("_pos")).drop("_bucket", "_pos", "_offset")


def assign_sparse_keys(df: DataFrame, key_cols: Sequence[str], sk_col: str) -> DataFrame:
    """Add distinct, deterministic keys; ``key_cols`` must be unique."""
    numbered = _bucket_positions(df, key_cols)
    key = F.shiftleft(F.col("_bucket").cast("long"), _POSITION_BITS) + F.col("_pos")
    return numbered.withColumn(sk_col, key).drop("_bucket", "_pos")


def join_keys(rows: DataFrame, keys: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """``rows`` with the surrogate keys of ``keys``; a row whose natural key is NULL stays, without one."""
    return rows.join(keys, list(key_cols), "left")


def row_keys(df: DataFrame, sk_col: str, start: int = 0) -> DataFrame:
    """Distinct but sparse keys from ``start`` without a shuffle, for rows that are computed once or that nothing joins on."""
    return df.withColumn(sk_col, F.monotonically_increasing_id() + start)
