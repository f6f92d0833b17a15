"""Workers live on between stages; what one stage remembers must not take memory from the next."""

import os

from ordermart.llm import byte_bpe
from ordermart.llm.columns import map_texts


def test_encoded_words_are_forgotten_by_the_next_stage(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = spark.createDataFrame([(1, "one two three"), (2, "four five six")], "doc_id long, text string").coalesce(1)

    def start():
        left = len(byte_bpe.worker_bpe(path).pieces.known)
        return lambda batch: [[left] * len(batch)]

    for _ in range(2):
        assert len(byte_bpe.encode_texts(texts, path).collect()) == 2
        assert {r.words for r in map_texts(texts, start, "words long", "doc_id", "text").collect()} == {0}
