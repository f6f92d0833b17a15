"""Run a function over the texts of a table, batch by batch, keeping each row's key."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.llm.memory import forget_other_stages

# Bytes of text that a function gets at once; Python objects made of them take many times that.
TOGETHER = 4_000_000


def portions(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of up to TOGETHER bytes in column ``text``; a longer text goes with the slice it starts in."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    slices = (np.cumsum(sizes, dtype=np.int64) - sizes) // TOGETHER
    cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def map_texts(
    frame: DataFrame, start: Callable[[], Callable[[list], list[list]]], columns: str, key: str, text: str
) -> DataFrame:
    """Key and ``columns`` for every row of ``frame``.

    ``start`` is called once in each task and gives a function from a list of
    texts (None for null) to one list of values per column.  It gets the texts
    in portions of bounded size.
    """
    rows = frame.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    added = StructType.fromDDL(columns)
    schema = StructType([rows.schema["_key"], *added.fields])
    kinds = [f.type for f in to_arrow_schema(added)]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_other_stages()
        work = start()
        for b in (part for batch in batches for part in portions(batch, 1)):
            values = work(b.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(v, k) for v, k in zip(values, kinds))], names
            )

    return rows.mapInArrow(run, schema).withColumnRenamed("_key", key)
