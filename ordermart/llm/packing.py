"""Pack token sequences of documents into fixed-length sequences, filling each to the brim.

Minimum bin slack: each bin opens with the longest piece left, and subset sums
over the other lengths, kept as the bits of one integer, find what fills it
best.  Only lengths matter, so the search runs on the count of pieces per
length (at most ``capacity`` numbers, however large the corpus) and repeats a
combination as often as its lengths allow.  Spark does the rest: it encodes,
numbers the pieces within each length, and gives every piece its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.pieces import file_encoder
from ordermart.session import checkpoint_root

END_ID = 0


def fullest_combination(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, with repeats, whose sum comes closest to ``room`` without passing it.

    Longer pieces are taken first, which leaves the short ones to fill later gaps.
    """
    reached, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            before = reached
            reached |= reached << length & mask
            if reached == before:
                break
            steps.append((length, before))
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """(lengths in a bin, number of such bins) until every piece has its place."""
    left, bins = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = [longest, *fullest_combination(left, capacity - longest)]
        left[longest] += 1
        used = {n: chosen.count(n) for n in chosen}
        times = min(left[n] // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
        bins.append((chosen, times))
    return bins


def _places(bins: list[tuple[list[int], int]]) -> pd.DataFrame:
    """A row for each slot of each combination: which pieces of a length it takes, and where they go."""
    rows, taken, sequence = [], {}, 0
    for lengths, times in bins:
        offset = 0
        for n in lengths:
            first = taken.get(n, 0)
            rows.append((n, first, sequence, offset))
            taken[n] = first + times
            offset += n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def document_pieces(texts: DataFrame, tokenizer_path: str, capacity: int, key: str, text: str) -> DataFrame:
    """Each document's ids and end id, cut into pieces, numbered per length within its task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer_path, "I", keep_space=False)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([END_ID], "<u4").tobytes()
        for b in batches:
            rows = []
            for row, ids in enumerate(encoder.encode(b.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((row, piece, at // 4, n, zlib.crc32(part), task, seen[n]))
                    seen[n] += 1
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            arrays = [b.column(0).take(pa.array(columns[0])), *(pa.array(c) for c in columns[1:])]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "piece", "start", "length", "ids_crc32", "task", "nth"])

    rows = texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"key {kind}, piece long, start long, length long, ids_crc32 long, task long, nth long"
    )


def pack_documents(
    texts: DataFrame, tokenizer_path: str, capacity: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    A null or empty text is just its end id.  Only documents of over
    ``capacity`` ids are cut.  Repeated rows are packed as often as they occur;
    no rows give no sequences.  Columns other than key and text are left out.
    """
    checkpoint_root(texts.sparkSession)
    pieces = document_pieces(texts, tokenizer_path, capacity, key, text).checkpoint()
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = per_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))

    # At most one row per length comes back, and at most a few combinations per length.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_bins(counts, capacity))
    # Pieces of a length are numbered from 0, so (length, number) is ordered as one key.
    most = max(counts.values(), default=0) + 1
    slots = (places["length"] * most + places["first"]).to_numpy(np.int64)
    first, sequence, offset = (places[c].to_numpy(np.int64) for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(slots, length * most + number, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number - first[at], "offset": offset[at]})

    return (
        pieces.join(starts, ["length", "task"])
        .withColumn("place", place("length", F.col("before") + F.col("nth")))
        .select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    )
