"""What each of several filters removes, in every order they could run in.

A document's outcome depends only on which filters it fails.  So for every such
set, a mask of bits, one wide integer is prepared: it has a 64-bit field for
each step of each order, holding 1 if that step removes the document.  Adding
these integers up counts all steps of all orders at once, and no field can run
over into the next, as each counts rows of one part.

Spark reduces the documents to a count per part and mask first, so the wide
integers are added up for a few dozen rows per part, however large it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import map_texts
from ordermart.session import checkpoint_root

CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
FILTERS = ["A", "B", "C", "D", "E"]
FIELD_BYTES = 8

OUTCOMES = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


class StepCounters:
    """Wide integers for the masks of ``filters``: field (order, step) is 1 if that step removes the mask's documents."""

    def __init__(self, filters: Sequence[str]):
        self.orders = np.array(list(permutations(range(len(filters)))))
        self.names = ["".join(filters[i] for i in order) for order in self.orders]
        self.of_mask = [self._packed(mask) for mask in range(1 << len(filters))]

    def _packed(self, mask: int) -> int:
        """A document goes at the first step whose filter it fails."""
        fails = mask >> self.orders & 1
        here = fails * (np.cumsum(fails, axis=1) == 1)
        return int.from_bytes(here.astype("<u8").tobytes(), "little")

    def unpack(self, total: int) -> np.ndarray:
        """Counts by order and step."""
        fields = total.to_bytes(self.orders.size * FIELD_BYTES, "little")
        return np.frombuffer(fields, "<u8").astype(np.int64).reshape(self.orders.shape)

    def outcomes(self, rows: list[dict]) -> list[np.ndarray]:
        """Kept, removed, redundant, unique_fails, good_lost, toxic_lost and shapley, each by order and step.

        ``rows`` have a mask, how many documents it stands for, and whether these are good and toxic.
        """
        every, good, toxic = (
            self.unpack(sum(self.of_mask[r["mask"]] * r["n"] for r in rows if which(r)))
            for which in (lambda r: True, lambda r: r["good"], lambda r: r["toxic"])
        )
        n = self.orders.shape[1]
        by_filter = [every[self.orders == i] for i in range(n)]
        # A first step removes all that fail its filter, a last step those that fail no other.
        fails = np.array([every[self.orders[:, 0] == i, 0][0] for i in range(n)])
        alone = np.array([every[self.orders[:, -1] == i, -1][0] for i in range(n)])
        kept = sum(r["n"] for r in rows) - np.cumsum(every, axis=1)
        shapley = np.array([x.sum() for x in by_filter])
        return [kept, every, fails[self.orders] - every, alone[self.orders], good, toxic, shapley[self.orders]]


def audit_orders(rows: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per part, order of ``filters`` and step, zeros included.

    ``rows`` has part, mask (bit i: fails filter i), good, toxic and n, the
    number of documents that a row stands for.  No rows give no parts.
    ``shapley`` sums what the step's filter removes over all orders.
    """
    counters = StepCounters(filters)
    names = [f.split()[0] for f in OUTCOMES.split(", ")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, steps = counters.orders.shape
        order = pa.array(np.repeat(counters.names, steps).tolist(), pa.string())
        step = pa.array(np.tile(np.arange(1, steps + 1), orders), pa.int32())
        for b in batches:
            for part, found in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                columns = [pa.array(c.ravel()) for c in counters.outcomes(found)]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(order), pa.string()), order, step, *columns], names)

    counted = rows.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))
    # At most four rows for each mask come together here.
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "good", "toxic", "n")).alias("found"))
    return parts.mapInArrow(count, OUTCOMES)


def text_failures(text: str) -> int:
    """Which of the first four filters a text fails, as bits.

    A: fewer than 50 words.  B: under 65 % of the words are different.  C: over
    5 % of the characters are capital letters A to Z.  D: one of ``#$%&*|``.
    Words lie between spaces and the control characters from tab to carriage return.
    """
    data = text.encode()
    words = data.split()
    n, capitals = len(words), len(data) - len(data.translate(None, CAPITALS))
    fails = [n < 50, 100 * len(set(words)) < 65 * n, 100 * capitals > 5 * len(text), len(data.translate(None, SIGNS)) < len(data)]
    return sum(f << i for i, f in enumerate(fails))


def _flags(labels: DataFrame) -> DataFrame:
    """A row per labelled document; one that is labelled twice is good or toxic if either label says so."""
    good, toxic = (F.max(F.coalesce(F.col(c) == 1, F.lit(False))) for c in ("quality", "toxic"))
    return labels.groupBy("doc_id").agg(good.alias("good"), toxic.alias("toxic"))


def document_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of documents by part (source), mask of failed filters, and labels.

    The fifth filter, E, fails a document whose text a smaller doc_id has too.
    Null texts count as empty and null sources as the empty string.  Rows
    without doc_id are counted, but neither fail E nor make others fail it;
    rows that share doc_id and text are no copies of each other.
    """
    checkpoint_root(documents.sparkSession)

    def judge(batch: list) -> list[list]:
        texts = [t or "" for t in batch]
        return [list(map(text_failures, texts)), [hashlib.sha256(t.encode()).digest() for t in texts]]

    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    named = documents.select(F.struct("doc_id", part).alias("row"), "text")
    narrow = map_texts(named, lambda: judge, "mask int, digest binary", "row", "text").select("row.*", "mask", "digest")
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    labelled = narrow.join(_flags(labels), "doc_id", "left").select(*narrow.columns, *flags)
    group = ["digest", "part", "mask", "good", "toxic"]
    # Copies shrink to a row per text, part and labels before they meet.
    rows = labelled.groupBy("doc_id", *group).agg(F.count("*").alias("n")).checkpoint()
    texts = rows.groupBy(*group).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNotNull(), F.col("n"))), F.lit(0)).alias("named"),
        F.min("doc_id").alias("least"),
        F.min_by("n", "doc_id").alias("of_least"),
    )
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = F.col("named") - F.when(F.col("least") == F.col("first"), F.col("of_least")).otherwise(0)
    either = F.array(
        F.struct((F.col("n") - copies).alias("n"), F.col("mask")),
        F.struct(copies.alias("n"), F.col("mask").bitwiseOR(1 << FILTERS.index("E")).alias("mask")),
    )
    return texts.join(first, "digest").select("part", "good", "toxic", F.inline(either)).where("n > 0")


def audit_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The five text filters over ``documents``, in all 120 orders, for every source."""
    return audit_orders(document_masks(documents, labels), FILTERS)
