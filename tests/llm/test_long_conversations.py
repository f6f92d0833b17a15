"""A conversation of any length is formatted in bounded blocks and read back as one."""

import hashlib

from pyspark.sql import functions as F

from ordermart.llm import chat


def test_long_conversation_comes_in_bounded_blocks(spark):
    # Chat turns made up for the test: one conversation of 30 MB between short ones.
    said = {(2, t): f"{t} " + "word " * 200_000 for t in range(30)} | {(c, t): f"{c} {t}" for c in (1, 3, None) for t in range(3)}
    turns = spark.createDataFrame(list(said), "conv_id long, turn long").select(
        "*",
        F.when(F.col("turn") % 2 == 1, "assistant").otherwise("user").alias("role"),
        F.when(F.col("conv_id") == 2, F.concat("turn", F.lit(" "), F.repeat(F.lit("word "), 200_000)))
        .otherwise(F.concat_ws(" ", F.coalesce(F.col("conv_id").cast("string"), F.lit("None")), "turn"))
        .alias("text"),
    )
    formatted = chat.format_conversations(turns.repartition(3))
    sizes = formatted.groupBy("conv_id").agg(F.max(F.length("formatted")).alias("most")).collect()
    assert {r["conv_id"] for r in sizes} == {1, 2, 3, None} and max(r["most"] for r in sizes) < 8_000_000
    got = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    for conv in (1, 2, 3, None):
        own = [("assistant" if t % 2 else "user", text) for (c, t), text in said.items() if c == conv]
        told = "".join(f"{role}\n{text}\n" for role, text in own)
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[conv]["n_turns"] == len(own) and got[conv]["loss_chars"] == len(learned)
        assert got[conv]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
