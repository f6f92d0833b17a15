"""Relational building blocks shared by the builders and profilers.

Survivor picks are written as aggregates (``min_by`` over a struct) rather
than ``row_number`` windows: an aggregate combines map-side, so a key that
holds a third of all rows is reduced to one row per task before the
shuffle, where a window would send every row of that key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is smallest.

    ``order`` is compared field by field; callers encode descending order
    and NULL placement in it.  Rows that tie on the whole tuple must be
    identical for the pick to be deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct(*order)).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def nulls_last(col: Column, descending: bool = False) -> list[Column]:
    """Ordering terms for ``first_row_per_key``: NULL last, either direction.

    Descending order negates numbers; strings can only sort ascending.
    """
    return [col.isNull(), -col if descending else col]


def duplicate_members(df: DataFrame, keys: Sequence[str], copies: str = "copies") -> DataFrame:
    """Every row whose key occurs more than once, with the key's row count.

    Counting is an aggregate (map-side combined) joined back on the key, so
    a hot key is never gathered into one task by a window.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies)).filter(F.col(copies) > 1)
    return df.join(counts, list(keys), "inner")


def key_except(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL child values with no equal parent value."""
    values = child.select(F.col(child_col).alias("value")).where(F.col("value").isNotNull()).distinct()
    parents = parent.select(F.col(parent_col).alias("value")).where(F.col("value").isNotNull())
    return values.join(parents, "value", "left_anti")
