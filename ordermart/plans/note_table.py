"""The stored table of curated notes: one run per document, merged into what earlier runs stored.

A run renames the older entity type in the stored rows, merges the document's
valid items on the four-part key, checks the result and publishes it as a new
version.  Surrogate keys, creation times and the first load's date stay.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.merge import upsert
from ..operators.relational import first_row_per_key
from ..schemas import NOTE_JSON_FIELDS, NOTE_KEY, NOTE_TEXT_FIELDS, NOTE_TRACKS
from ..sources.store import Base, Version, WarehouseStore
from .annotations import CATEGORY_TRACK, CURRENT_TYPE, LEGACY_TYPE, validated_items

log = logging.getLogger(__name__)

NOTE_TABLE = "dim_external_intelligence"
COLUMNS = [
    "note_sk", *NOTE_KEY, "intelligence_date", *NOTE_TEXT_FIELDS, *NOTE_JSON_FIELDS, "load_count", "created_doc",
    "updated_doc",
]


@dataclass
class NoteRun:
    """What one run rejected, and how many stored rows it renamed, inserted and updated."""

    doc_name: str
    rejected: int
    renamed: int
    inserted: int
    updated: int


class NoteTable:
    def __init__(self, store: WarehouseStore):
        self.store = store

    def rows(self, version: Version | None = None) -> DataFrame | None:
        """The stored notes, by default of the current version; None before the first run."""
        return self.store.read(version, names=[NOTE_TABLE]).get(NOTE_TABLE)

    def _renamed(self, base: Base, load_ts, by: str | None) -> tuple[DataFrame | None, int]:
        """Stored rows with the current entity type, changed ones stamped, and how many changed."""
        stored = self.rows(base.current) if base.current else None
        if stored is None:
            return None, 0
        legacy = (F.col("intelligence_track") == CATEGORY_TRACK) & (F.col("entity_type") == LEGACY_TYPE)
        stamped = stored.withColumn("_legacy", legacy).withColumns(
            {
                "entity_type": F.when(F.col("_legacy"), F.lit(CURRENT_TYPE)).otherwise(F.col("entity_type")),
                "updated_at": F.when(F.col("_legacy"), F.lit(load_ts).cast("timestamp")).otherwise(F.col("updated_at")),
                "updated_doc": F.when(F.col("_legacy") & F.lit(by is not None), F.lit(by)).otherwise(F.col("updated_doc")),
            }
        )
        return stamped.drop("_legacy"), stored.where(legacy).count()

    def _publish(self, table: DataFrame, load_ts, base: Base) -> None:
        check_notes(table)
        self.store.write_version({NOTE_TABLE: table}, load_ts, base)

    def rename_legacy(self, load_ts) -> int:
        """Give stored rows of the older entity type the current one; returns how many."""
        base = self.store.base()
        table, renamed = self._renamed(base, load_ts, None)
        if renamed:
            self._publish(table, load_ts, base)
        return renamed

    def load(self, document: DataFrame, doc_name: str, load_ts, load_date: dt.date) -> NoteRun:
        """Merge one document; a failed run leaves the stored table as it was.

        Raises OverlappingLoadError if another run was stored meanwhile; the caller may then run it again.
        """
        base = self.store.base()
        items = validated_items(document)
        rejected = items.where(F.col("reason").isNotNull()).count()
        last = first_row_per_key(items.where(F.col("reason").isNull()), NOTE_KEY, [-F.col("item_pos")])
        stored, renamed = self._renamed(base, load_ts, doc_name)
        batch = last.withColumns(
            {
                "intelligence_date": F.lit(load_date),
                "created_doc": F.lit(doc_name),
                "updated_doc": F.lit(doc_name),
            }
        )
        if stored is None:
            batch = batch.withColumn("load_count", F.lit(1))
        else:
            times = stored.select(*NOTE_KEY, F.col("load_count").alias("_times"))
            batch = batch.join(times, NOTE_KEY, "left").withColumn("load_count", F.coalesce("_times", F.lit(0)) + 1)
        merged = upsert(stored, batch, NOTE_KEY, "note_sk", load_ts, COLUMNS, ["intelligence_date", "created_doc"])
        merged.table = merged.table.checkpoint()
        inserted, updated = merged.counts()
        self._publish(merged.rows(), load_ts, base)
        run = NoteRun(doc_name, rejected, renamed, inserted, updated)
        log.info("loaded notes: %s", run)
        return run


def check_notes(table: DataFrame) -> None:
    """Stop if a note lacks a key field, has an unknown track, or shares its key with another."""
    keyed = table.groupBy(*NOTE_KEY).agg(F.count("*").alias("n"))
    missing = F.array_contains(F.array(*[F.col(c).isNull() for c in NOTE_KEY]), True)
    bad = keyed.where(missing | ~F.col("intelligence_track").isin(NOTE_TRACKS) | (F.col("n") > 1)).first()
    if bad is None:
        return
    if bad["n"] > 1:
        raise ValueError(f"renaming the legacy entity type would duplicate a stored note key: {bad}")
    raise ValueError(f"stored note breaks a constraint: {bad}")


def load_notes(
    notes: DataFrame, table: NoteTable, first_load: dt.datetime, documents: int | None = None
) -> list[NoteRun]:
    """Load the documents in name order, each in a run of its own, a day apart.

    Curated documents are few, so a loop over their names is all the driver does.
    """
    names = sorted(r["doc_name"] for r in notes.select("doc_name").distinct().collect())[:documents]
    runs = []
    for i, name in enumerate(names):
        at = first_load + dt.timedelta(days=i)
        runs.append(table.load(notes.where(F.col("doc_name") == name), name, at, at.date()))
    return runs
