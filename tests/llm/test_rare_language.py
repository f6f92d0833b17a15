"""A language is learned however small its share of the table is."""

import os

from pyspark.sql import functions as F

from ordermart.llm import language


def test_rare_language_is_learned_beside_a_frequent_one(spark):
    frequent = spark.range(90_000).select(F.concat(F.lit("the and "), "id").alias("text"), F.lit("xx").alias("lang"))
    rare = spark.createDataFrame([("los que cada",), ("nación que",)], "text string").withColumn("lang", F.lit("yy"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.train(frequent.union(rare), path)
    assert model.languages == ["xx", "yy"]
    asked = spark.createDataFrame([(1, "los que nación"), (2, "the and")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.predict(asked, model, path).collect()} == {1: "yy", 2: "xx"}
