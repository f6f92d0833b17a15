"""One document of each class stays, also where ids are missing or repeated."""

import corpus_pipeline


def test_one_of_each_class_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (2, c), (None, c), (3, d), (3, a + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, b), (1, c), (3, d), (3, a + " more")], key=str)
