"""The wide counters against filters applied one after the other to every document."""

from itertools import permutations

from ordermart.llm import filter_audit

# Documents made up for the test: doc_id, text, source, a column whose name clashes with an output.
GOOD = " ".join(f"word{i}" for i in range(60))
DOCUMENTS = [
    (1, GOOD, "web", 1),
    (2, GOOD, "web", 1),
    (3, GOOD, "books", 1),
    (4, GOOD + " #", "web", 1),
    (5, GOOD.upper(), "web", 1),
    (6, "same " * 80, "books", 1),
    (7, "SHORT & SHORT", "web", 1),
    (8, None, "web", 1),
    (9, "", None, 1),
    (10, "   is no gap\x1f", None, 1),
    (11, GOOD * 400, "books", 1),
    (1, GOOD, "web", 1),  # a repeated row is no copy
    (None, GOOD, "web", 1),  # nor is one without id
]
LABELS = [(1, 1, 0), (2, 1, 0), (4, 1, 1), (7, 0, 1), (7, None, None), (99, 1, 1)]


def by_hand() -> dict:
    failures = []
    first = {}
    for i, text, _, _ in DOCUMENTS:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source, _ in DOCUMENTS:
        text = text or ""
        words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": i is not None and i > first[text],
        }
        failures.append((i, source or "", {f for f, failed in fails.items() if failed}))
    good, toxic = {1, 2, 4}, {4, 7}
    rows, removed_by = {}, {}
    for part in {p for _, p, _ in failures}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in failures if p == part]
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failing = [f for _, p, f in failures if p == part and name in f]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(f == {name} for f in failing),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_every_order_equals_filters_applied_in_turn(spark):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string, source string, mask int").repartition(5)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_documents(documents, labels).collect()}
    assert found == by_hand()
    assert len(found) == 3 * 600
    assert filter_audit.audit_documents(documents.limit(0), labels).count() == 0


def test_counts_beyond_a_field_of_32_bits_do_not_run_over(spark):
    n = 3_000_000_000_000
    rows = spark.createDataFrame([("x", m, True, True, n) for m in range(8)], "part string, mask int, good boolean, toxic boolean, n long")
    found = filter_audit.audit_orders(rows, ["P", "Q", "R"]).where("filter_order = 'QRP'").orderBy("step").collect()
    assert [r["removed"] for r in found] == [4 * n, 2 * n, n]
    assert [r["kept"] for r in found] == [4 * n, 2 * n, n]
    assert [r["shapley"] for r in found] == [14 * n] * 3
