"""Near duplicates in a large family of edited copies, against a comparison of all pairs."""

import numpy as np

from ordermart.llm import near_duplicates


def test_family_classes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 300_000)  # several tiles for a bucket
    random = np.random.default_rng(5)
    original = [f"w{i}" for i in random.integers(0, 5000, 150)]
    texts = []
    for _ in range(1200):  # made-up copies, each with one to eight words changed
        words = list(original)
        for place in random.integers(0, len(words), random.integers(1, 9)):
            words[place] = f"x{random.integers(10**9)}"
        texts.append(" ".join(words))
    held = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    numbers = {w: i for i, w in enumerate(set().union(*held))}
    matrix = np.zeros((len(texts), len(numbers)), np.float32)
    for row, windows in enumerate(held):
        matrix[row, [numbers[w] for w in windows]] = 1
    both, sizes = matrix @ matrix.T, matrix.sum(1)
    linked = both >= 0.8 * (sizes[:, None] + sizes - both)
    expected = np.arange(len(texts))
    while True:
        least = np.where(linked, expected, len(texts)).min(1)
        if (least == expected).all():
            break
        expected = least
    assert len(set(expected)) > 10
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(frame).collect()}
    assert [found[i] for i in range(len(texts))] == expected.tolist()
