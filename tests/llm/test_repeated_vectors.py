"""Repeated rows change nothing in a search for the nearest vectors."""

import math

from ordermart.llm import top_k


def test_repeated_rows_are_neighbours_once(spark):
    rows = [(i, [math.sin(i * k) for k in range(1, 6)]) for i in range(1, 40)]
    once, queries, all_twice = (
        sorted(top_k.top_k(spark.createDataFrame(r, "vec_id long, embedding array<float>"), "vec_id % 10 = 0", k=6).collect())
        for r in (rows, rows + [r for r in rows if r[0] % 10 == 0], rows * 2)
    )
    assert len(once) == 3 * 6
    assert queries == once and all_twice == once
