"""Whitened vectors against the eigenvectors of the covariance matrix."""

import math
import random

import numpy as np

from ordermart.llm import whitening


def expected(x: np.ndarray, fit: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    return (x - fit.mean(0)) @ vectors / np.sqrt(values), values


def table(rows, component: int) -> np.ndarray:
    return np.array([r["whitened"] for r in sorted((r for r in rows if r["component"] == component), key=lambda r: r["vec_id"])])


def test_components_equal_those_of_the_covariance(spark):
    random.seed(1)
    vectors = [[random.gauss(1, 1 + k / 4) for k in range(7)] for _ in range(60)]
    vectors += [vectors[0]] * 30  # copies have no weight in the fit
    odd = [None, [], [None] * 7, [math.nan] * 7, [1.0, math.inf, *[0.0] * 5]]
    rows = list(enumerate(vectors)) + [(1000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, n int").repartition(5)
    found = whitening.whiten(frame).collect()
    x = np.floor(np.array(vectors) * 256)
    fit = np.unique(x, axis=0)
    whitened, values = expected(x, fit, 4)
    assert len(found) == 4 * len(vectors)
    for c in range(4):
        own = table(found, c + 1)
        assert min(np.abs(own - whitened[:, c]).max(), np.abs(own + whitened[:, c]).max()) < 1e-9
        share = {r["explained"] for r in found if r["component"] == c + 1}
        assert len(share) == 1 and abs(share.pop() - values[c] / np.trace(np.cov(fit.T, bias=True))) < 1e-12
    sums, n = fit.sum(0).astype(int).tolist(), len(fit)
    for r in found:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == sum((n * int(v) - s) ** 2 for v, s in zip(x[r["vec_id"]], sums))


def test_equal_and_missing_deviations(spark):
    # Four corners of a square in the first two places, a constant in the third: two equal eigenvalues, one of zero.
    square = [(i, [float(a), float(b), 5.0]) for i, (a, b) in enumerate([(1, 1), (1, -1), (-1, 1), (-1, -1)])]
    far = [(9, [1e15, 0.0]), (10, [-1e15, 1.0])]  # vectors of another length, whose squares need more than 64 bits
    frame = spark.createDataFrame([*square, *far], "vec_id long, embedding array<double>")
    found = whitening.whiten(frame).collect()
    of_square = [r for r in found if r["vec_id"] < 9]
    assert len(of_square) == 8 and all(abs(r["explained"] - 0.5) < 1e-12 and r["identity_error"] < 1e-12 for r in of_square)
    lengths = {r["vec_id"]: 0.0 for r in of_square}
    for r in of_square:
        lengths[r["vec_id"]] += r["whitened"] ** 2
    assert all(abs(v - 2) < 1e-12 for v in lengths.values())
    assert [r["deviation"] for r in found if r["vec_id"] == 9] == [(2 * 256 * 10**15) ** 2 + 256**2]


def test_vectors_without_any_spread_have_no_components(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(frame).count() == 0
    assert whitening.whiten(frame.limit(0)).count() == 0


def test_a_search_that_ends_early_finds_the_same_components(spark):
    """Few strong components among many places: the search stops before it has tried every direction."""
    random = np.random.default_rng(4)
    strong = random.normal(size=(400, 6)) * [90, 80, 70, 60, 50, 40]
    x = np.round(strong @ np.linalg.qr(random.normal(size=(80, 6)))[0].T * 10)
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = whitening.whiten(frame, scale=1).collect()
    whitened, _ = expected(x, np.unique(x, axis=0), 4)
    for c in range(4):
        own = table(found, c + 1)
        assert min(np.abs(own - whitened[:, c]).max(), np.abs(own + whitened[:, c]).max()) < 1e-8


def test_few_vectors_are_read_by_one_task_however_they_were_dealt_out(spark):
    vectors = spark.createDataFrame([([i, i * i % 7, 1],) for i in range(40)], "x array<long>").repartition(20)
    blocks = whitening.packed(vectors).checkpoint()
    rows = whitening.Rows(blocks, 3)
    assert rows.n == 40 and rows.sums == [780, sum(i * i % 7 for i in range(40)), 40]
    assert rows.blocks.getNumPartitions() == 1
