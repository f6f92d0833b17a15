"""Merge-type encoding against the sentencepiece library, and back to the text."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ordermart.llm import memory, sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "The cat, the dog.\r\n\tAnd the bird.",
    "</s> <unk> <0x41> are plain text",
    "été 日本語 🙂 ▁ \x00 　",
    "ab" * 30_000,
    "long " * 30_000,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_equal_the_library(spark, library):
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*TEXTS, TEXTS[4]])], "doc_id long, text string, ids int")
    encoded = sentence_pieces.encode_texts(frame.repartition(3), MODEL)
    rows = encoded.select("doc_id", "ids", sentence_pieces.decode_ids("ids", MODEL).alias("text")).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = TEXTS[r["doc_id"] % len(TEXTS) if r["doc_id"] < len(TEXTS) else 4] or ""
        assert r["ids"] == library.encode(text, add_eos=True)
        assert r["text"] == library.decode(r["ids"])
    assert sentence_pieces.round_trip_digests(frame.limit(0), MODEL).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("aehint  ▁,.\n"), st.characters(exclude_categories=["Cs"])), max_size=40), max_size=5))
def test_any_text_equals_the_library(texts):
    encoder = sentence_pieces.worker_encoder(MODEL)
    assert list(encoder.encode(texts, end=False)) == encoder.library.encode(texts)


def test_forgotten_segments_are_learned_again():
    known, learned = memory.Remembered(most=1), []

    def learn(keys: list[str]) -> list[str]:
        learned.append(sorted(keys))
        return [k.upper() for k in keys]

    for keys in ["ab", "bc", "cd", "ad"]:
        known.hold(set(keys), learn)
        assert all(known[k] == k.upper() for k in keys)
    # b and c were still known from the generation before; a was not, two generations later.
    assert learned == [["a", "b"], ["c"], ["d"], ["a"]]


def test_texts_are_cut_only_where_no_piece_lies_across():
    cut = sentence_pieces.segment_pattern(["▁ab", "bc", ",.", "▁▁", "x"]).findall
    assert cut("▁▁abcx,.▁") == ["▁▁abc", "x", ",.", "▁"]
    with pytest.raises(ValueError, match="space after another character"):
        sentence_pieces.segment_pattern(["a▁b"])
