"""Surrogate keys: dense, without gaps, and the same whatever the number of partitions."""

from ordermart.operators.keys import assign_dense_keys


def test_dense_keys_follow_the_last_one_and_ignore_the_partition_setting(spark):
    rows = spark.range(500).selectExpr("concat('k', id) AS name")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("3", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append({r.name: r.sk for r in assign_dense_keys(rows, ["name"], "sk", start=10).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(found[0].values()) == list(range(11, 511))
    assert found[0] == found[1]
