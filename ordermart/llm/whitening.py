"""Whitening of vectors along their main components, found by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never multiplied into a covariance matrix.  Each step
takes one direction v through Xv and back through its transpose in a single
pass over the rows, and both sequences are made orthogonal to all earlier
ones.  Spark keeps the rows; the driver keeps a few vectors as long as one
row, and the small bidiagonal matrix whose singular values are those of X.

A left vector has as many entries as there are rows, so it is never stored: it
is X times a short vector, and its inner products follow from short ones too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import checkpoint_root

# Bytes of vectors that one task reads in each pass.
TASK_BYTES = 32_000_000
# Relative size below which a direction holds nothing but rounding errors.
NOTHING = 1e-13
INTEGERS = ["<i2", "<i4", "<i8"]
# Directions between two looks at whether the components stand.
CHECK_EVERY = 16

WHITENED = (
    "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def whole_vectors(vectors: DataFrame, scale: int, key: str, vector: str) -> DataFrame:
    """Key and ``x``, the components as floor(scale * component), of vectors without null or non-finite components."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    return usable.select(F.col(key).alias("key"), F.transform(vector, lambda c: F.floor(c.cast("double") * scale)).alias("x"))


def packed(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors ``x`` of one length: the length, the number type and the components as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths = b.column(0).value_lengths().to_numpy()
            for n in np.unique(lengths):
                x = b.column(0).filter(pa.array(lengths == n)).flatten().to_numpy()
                kind = next(k for k in INTEGERS if np.iinfo(k).min <= x.min() and x.max() <= np.iinfo(k).max)
                row = [pa.array([v]) for v in (int(n), kind, x.astype(kind).tobytes())]
                yield pa.RecordBatch.from_arrays(row, ["length", "kind", "data"])

    return vectors.select("x").mapInArrow(pack, "length long, kind string, data binary")


class Rows:
    """The distinct vectors of one length, centred, spread over the cluster."""

    def __init__(self, blocks: DataFrame, length: int):
        own = blocks.where(F.col("length") == length)
        size = own.agg(F.sum(F.length("data"))).first()[0]
        self.length = length
        # There may be as many passes as dimensions, so few vectors are put in few tasks, once.
        self.blocks = own.coalesce(1 + size // TASK_BYTES).checkpoint().rdd
        self.sums, self.n = self._added(lambda x: [x.sum(0), len(x)])
        self.sums = [int(s) for s in self.sums]
        self.mean = np.array([s / self.n for s in self.sums])

    def _added(self, of_block) -> list:
        """Sums over all blocks of what ``of_block`` gives for each; partial sums are combined on the way."""
        length = self.length

        def add(sums, row):
            new = of_block(np.frombuffer(row["data"], row["kind"]).reshape(-1, length).astype(np.int64))
            return new if sums is None else [a + b for a, b in zip(sums, new)]

        def combine(a, b):
            return a if b is None else b if a is None else [x + y for x, y in zip(a, b)]

        return self.blocks.treeAggregate(None, add, combine)

    def there_and_back(self, direction: np.ndarray) -> tuple[float, np.ndarray]:
        """Squared length of u = X direction, and u times X."""
        mean = self.mean

        def products(x: np.ndarray) -> list:
            centred = x - mean
            u = centred @ direction
            return [u @ u, u @ centred]

        return tuple(self._added(products))

    def moments(self, projection: np.ndarray) -> tuple[float, np.ndarray]:
        """Trace of the covariance, and the covariance of the projected rows."""
        mean = self.mean

        def products(x: np.ndarray) -> list:
            centred = x - mean
            y = centred @ projection
            return [(centred * centred).sum(), y.T @ y, y.sum(0)]

        total, squares, sums = self._added(products)
        return total / self.n, squares / self.n - np.outer(sums, sums) / self.n**2


def _apart(v: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``v``, one vector or several as columns, without its shares in the orthonormal ``others``.

    Done twice, which removes rounding errors too.
    """
    if others:
        basis = np.array(others)
        for _ in range(2):
            v = v - basis.T @ (basis @ v)
    return v


def main_components(rows: Rows, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` eigenvalues of the covariance, falling, and their unit vectors as columns.

    A direction may end in a space that X maps onto itself; a new one then
    starts outside it, so equal eigenvalues are found as often as they occur.
    It is also started anew once the components stand, and the search ends when
    that changes nothing.
    """
    d, random = rows.length, np.random.default_rng(0)
    right, left, back = [], [], []  # v; the short vector w of each u = Xw; u times X
    v, largest, settled = None, 0.0, None
    while len(right) < d:
        if v is None:
            v = _apart(random.standard_normal(d), right)
            v /= np.linalg.norm(v)
        right.append(v)
        # u is made orthogonal to the earlier ones through short vectors alone: u_i Xw = (u_i X) w.
        w = v
        for _ in range(2 if left else 0):
            w = w - np.array(left).T @ (np.array(back) @ w)
        squared, z = rows.there_and_back(w)
        alpha = math.sqrt(squared)
        largest = max(largest, alpha)
        if alpha > NOTHING * largest:
            left.append(w / alpha)
            back.append(z / alpha)
        else:  # Xv lies among the earlier u; a further one would be orthogonal to all of X
            left.append(np.zeros(d))
            back.append(np.zeros(d))
        v = _apart(back[-1], right)
        beta = np.linalg.norm(v)
        v = v / beta if beta > NOTHING * largest else None
        if len(right) % CHECK_EVERY == 0 and len(right) > k:
            outer, values, _ = np.linalg.svd(np.array(back) @ np.array(right).T)
            open_ends = _apart(np.array(back).T @ outer[:, :k], right)
            if np.linalg.norm(open_ends, axis=0).max() <= NOTHING * values[0]:
                if settled is not None and np.allclose(settled, values[:k], rtol=1e-12, atol=0):
                    break
                settled, v = values[:k], None
    # u X v for all pairs: only the diagonal and the places above it hold more than rounding errors.
    _, values, inner = np.linalg.svd(np.array(back) @ np.array(right).T)
    found = values > NOTHING * max(largest, 1.0) * d
    return values[found][:k] ** 2 / rows.n, (inner[found][:k] @ np.array(right)).T


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A row for each vector and component: its coordinate divided by the component's standard deviation.

    Components become whole numbers x = floor(scale * component).  The fit reads
    each different vector once, so copies have no weight, but every row is
    returned.  ``n`` is the number of vectors in the fit, ``deviation`` the exact
    sum of (n x - sums)^2, ``explained`` the component's share of the variance,
    and ``identity_error`` how far the covariance of what is returned is from
    the identity.  Null vectors, empty ones, and vectors with null or non-finite
    components are left out; vectors of another length have a fit of their own.
    Components without any variance are left out, so a lone vector has no rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = whole_vectors(vectors, scale, key, vector)
    blocks = packed(usable.select("x").distinct()).checkpoint()
    kind = usable.schema["key"].dataType.simpleString()
    found = spark.createDataFrame([], f"key {kind}, {WHITENED}")
    for (length,) in blocks.select("length").distinct().collect():
        found = found.union(_projected(usable.where(F.size("x") == length), Rows(blocks, length), components, kind))
    return found.withColumnRenamed("key", key)


def _projected(usable: DataFrame, rows: Rows, components: int, kind: str) -> DataFrame:
    values, directions = main_components(rows, components)
    projection = directions / np.sqrt(values)
    trace, covariance = rows.moments(projection)
    error = float(np.abs(covariance - np.eye(len(values))).max(initial=0))
    n, sums, mean, length, k = rows.n, rows.sums, rows.mean, rows.length, len(values)
    explained = values / trace if k else values
    names = ["key", *(c.split()[0] for c in WHITENED.split(", "))]

    def deviations(x: np.ndarray) -> pa.Array:
        largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
        if largest**2 * length < 2**63:
            return pa.array(((n * x - np.array(sums)) ** 2).sum(1)).cast(pa.decimal128(38, 0))
        exact = [Decimal(sum((n * c - s) ** 2 for c, s in zip(row, sums))) for row in x.tolist()]
        return pa.array(exact, pa.decimal128(38, 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column(1).flatten().to_numpy().reshape(-1, length)
            every = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                b.column(0).take(every),
                pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                pa.array(np.full(len(every), n)),
                deviations(x).take(every),
                pa.array(((x - mean) @ projection).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(every), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return usable.mapInArrow(project, f"key {kind}, {WHITENED}")
