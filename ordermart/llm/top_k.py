"""Exact top-k search by inner product, in tiles of queries and candidates.

Vectors are packed into blocks, one row each.  Every query block meets every
candidate block once; a matrix product scores the tile, a partial selection
keeps the best of each query, and these short lists are merged, first within a
shard of the candidates and then over all shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a block: a tile has as many scores as the product.
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 4096
# Below this, sums of products of whole numbers are exact in double precision.
EXACT = 2**53


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors of one dimension: their ids and components as bytes, by id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = defaultdict(list)

        def row(dimension: int, taken: list) -> pa.RecordBatch:
            taken.sort(key=lambda v: v[0])
            ids = np.array([i for i, _ in taken], np.int64).tobytes()
            data = np.concatenate([v for _, v in taken]).tobytes()
            return pa.RecordBatch.from_pydict({"dimension": [dimension], "ids": [ids], "data": [data]}, schema)

        for b in batches:
            values, offsets = b.column(1).values.to_numpy(), b.column(1).offsets.to_numpy()
            for i, start, end in zip(b.column(0).to_pylist(), offsets, offsets[1:]):
                group = waiting[int(end - start)]
                group.append((i, values[start:end]))
                if len(group) == size:
                    yield row(int(end - start), group)
                    group.clear()
        for dimension, group in waiting.items():
            if group:
                yield row(dimension, group)

    schema = pa.schema([("dimension", pa.int32()), ("ids", pa.binary()), ("data", pa.binary())])
    return vectors.mapInArrow(pack, "dimension int, ids binary, data binary")


def tile_top(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int):
    """(query id, id, score) of each query's best in a block sorted by id; ties go to the smaller id."""
    largest = np.abs(queries).max(initial=0) * np.abs(block).max(initial=0) * queries.shape[1]
    if largest < EXACT:
        scores = (queries @ block.T).astype(np.int64)
    else:
        scores = np.array([[sum(int(a) * int(b) for a, b in zip(q, c)) for c in block] for q in queries], object)
    own = query_ids[:, None] == ids[None, :]
    if largest * len(ids) < 2**62:
        # One number orders by score and then by place, so a partial selection suffices.
        order = np.where(own, -(2**62), scores * len(ids) - np.arange(len(ids)))
        best = np.argpartition(-order, min(k, len(ids)) - 1, axis=1)[:, :k]
    else:
        ranked = (sorted(range(len(ids)), key=lambda j: (own[i, j], -scores[i, j], j)) for i in range(len(queries)))
        best = np.array([r[:k] for r in ranked])
    rows = np.repeat(np.arange(len(queries)), best.shape[1])
    columns = best.ravel()
    keep = ~own[rows, columns]
    rows, columns = rows[keep], columns[keep]
    return query_ids[rows], ids[columns], scores[rows, columns]


def top_k(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024, shards: int | None = None) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best other vectors.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on its
    rows.  Components become floor(scale * x).  Null vectors, vectors with null
    or non-finite components and rows without an id take no part; vectors only
    meet those of their own length.  A query never finds its own id.  Repeated
    rows count once, as queries and as candidates.  Fewer than ``k`` candidates give as many rows.
    """
    shards = shards or 2 * vectors.sparkSession.sparkContext.defaultParallelism
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    usable = usable.dropDuplicates(["vec_id", "embedding"])
    blocks = _blocks(usable.select(F.col("vec_id").cast("long"), whole.alias("v")), CANDIDATE_BLOCK)
    asked = _blocks(usable.where(is_query).select(F.col("vec_id").cast("long"), whole.alias("v")), QUERY_BLOCK)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for shard, n, ids, data, query_ids, queries in zip(*(c.to_pylist() for c in b.columns)):
                a, c = (np.frombuffer(x, np.float64).reshape(-1, n) for x in (queries, data))
                found = tile_top(a, np.frombuffer(query_ids, np.int64), c, np.frombuffer(ids, np.int64), k)
                columns = [pa.array(x.astype(np.int64)) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(found[0]), pa.int32()), *columns], ["shard", "query_id", "vec_id", "score"]
                )

    in_shards = blocks.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int"))
    to_shards = asked.select(
        "dimension",
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.col("ids").alias("query_ids"),
        F.col("data").alias("queries"),
    )
    tiles = in_shards.join(to_shards, ["shard", "dimension"]).select("shard", "dimension", "ids", "data", "query_ids", "queries")
    lists = tiles.mapInArrow(score, "shard int, query_id long, vec_id long, score long")

    def best(found: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy(*within).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    merged = best(best(lists, "query_id", "shard").drop("rank"), "query_id")
    return merged.select("query_id", "rank", "vec_id", "score")
