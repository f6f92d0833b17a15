"""Set-based upsert of a batch into a stored table (slowly changing type 1).

A full outer join on the natural key, with a presence marker per side,
decides every output row:

* stored only   - kept exactly as stored;
* batch only    - inserted with a new surrogate key, created_at = updated_at = t;
* both          - batch values win (a NULL overwrites), the surrogate key and
                  created_at stay, updated_at = t.

When the batch already carries ``sk`` (keys computed from the natural key,
such as calendar dates), new rows keep it instead of being numbered.
Columns named in ``insert_only`` keep their stored value on a match.  The
markers ``_in_stored`` and ``_in_batch`` stay on the result so callers can
count inserted and updated rows from the same materialised output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .keys import assign_dense_keys, join_keys, row_keys

AUDIT = ["created_at", "updated_at"]


@dataclass
class MergeResult:
    table: DataFrame  # merged rows with _in_stored / _in_batch markers
    folder: str | None = None  # where the table was saved aside in its declared types

    def rows(self) -> DataFrame:
        return self.table.drop("_in_stored", "_in_batch")

    def counts(self) -> tuple[int, int]:
        """(inserted, updated): batch rows with a new key and with a stored key."""
        r = self.table.agg(
            F.count_if(F.col("_in_batch") & ~F.col("_in_stored")).alias("ins"),
            F.count_if(F.col("_in_batch") & F.col("_in_stored")).alias("upd"),
        ).first()
        return int(r["ins"]), int(r["upd"])


def upsert(
    stored: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    sk: str,
    load_ts,
    columns: Sequence[str],
    insert_only: Sequence[str] = (),
    last_key: int | None = None,
    dense: bool = True,
) -> MergeResult:
    """Merge ``batch`` (natural key + attributes) into ``stored`` at time ``load_ts``.

    ``columns`` is the output column order without the audit stamps; it
    contains ``sk``, the key and the attributes.  ``stored`` is None for an
    empty table.  New keys follow ``last_key``, which a caller gives if
    ``stored`` is only a part of the table; it defaults to the largest there.

    Without ``dense``, new keys may leave gaps, which spares the rows a sort and
    a join.  They depend on how the rows are dealt out, so the caller must save
    the result once and read the keys from there.
    """
    key = list(key)
    ts = F.lit(load_ts).cast("timestamp")
    attrs = [c for c in columns if c != sk and c not in key]
    given = sk in batch.columns
    b = batch.select(*key, *attrs, *([sk] if given else []))
    if stored is None:
        if given:
            keyed = b
        elif dense:
            keyed = join_keys(b, assign_dense_keys(b.select(*key), key, sk), key)
        else:
            keyed = row_keys(b, sk, start=1)
        table = keyed.select(
            *[F.col(c) for c in columns],
            ts.alias("created_at"),
            ts.alias("updated_at"),
            F.lit(False).alias("_in_stored"),
            F.lit(True).alias("_in_batch"),
        )
        return MergeResult(table)

    start = 0
    if not given:
        top = stored.agg(F.max(sk)).first()[0] if last_key is None else last_key
        start = int(top) if top is not None else 0
    if dense and not given:
        new_keys = b.select(*key).join(stored.select(*key), key, "left_anti")
        keyed_new = assign_dense_keys(new_keys, key, sk, start=start).withColumnRenamed(sk, "_new_sk")

    s = stored.select(*key, *[F.col(c).alias(f"_s_{c}") for c in [sk, *attrs, *AUDIT]]).withColumn(
        "_in_stored", F.lit(True)
    )
    bb = b.select(*key, *[F.col(c).alias(f"_b_{c}") for c in attrs], *([F.col(sk).alias("_new_sk")] if given else []))
    joined = s.join(bb.withColumn("_in_batch", F.lit(True)), key, "full_outer")
    if not given:
        joined = joined.join(keyed_new, key, "left") if dense else row_keys(joined, "_new_sk", start + 1)
    in_s = F.coalesce(F.col("_in_stored"), F.lit(False))
    in_b = F.coalesce(F.col("_in_batch"), F.lit(False))

    out = []
    for c in columns:
        if c == sk:
            out.append(F.coalesce(F.col(f"_s_{sk}"), F.col("_new_sk")).alias(sk))
        elif c in key:
            out.append(F.col(c))
        elif c in insert_only:
            out.append(F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_b_{c}")).alias(c))
        else:
            out.append(F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
    out += [
        F.when(in_s, F.col("_s_created_at")).otherwise(ts).alias("created_at"),
        F.when(in_b, ts).otherwise(F.col("_s_updated_at")).alias("updated_at"),
        in_s.alias("_in_stored"),
        in_b.alias("_in_batch"),
    ]
    return MergeResult(joined.select(*out))
