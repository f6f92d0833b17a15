"""Encoders against the public libraries, packing against its lower bound, files against what was written."""

import os
import random
import zlib
from functools import lru_cache
from math import ceil

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermart.llm import byte_bpe, packing, token_files
from ordermart.llm.pieces import file_encoder
from ordermart.session import scratch_location

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None,
    "",
    " ",
    "The cat, the dog.\nAnd the bird.",
    "a  b   c\n \n d \t e ",
    "it's 12 o'clock... we'll see!? été 日本語 　 x",
    "x" * 3000 + " y",
    "<|endoftext|> is plain text here",
    "\x1c odd \x1f controls \x00",
    "word..., word.\n\nNext \n line.\n two\u0301 abc\u0142 x\u00d7y, it's.Here a.b,c\nd\n",
]
SCHEMA = "doc_id long, text string, ids string"  # an extra column whose name clashes with an output


@lru_cache
def whole_tokenizer(path: str) -> Tokenizer:
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    return library


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


def test_byte_bpe_equals_tiktoken_and_round_trips(texts):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    ranks = {piece: i for i, piece in enumerate(byte_bpe.read_ranks(path))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(texts, path)
    rows = encoded.select("doc_id", "ids", byte_bpe.decode_ids("ids", byte_bpe.F.lit(path)).alias("data")).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text)
        assert bytes(r["data"]) == text.encode()


@pytest.mark.parametrize("name, keep_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_remembered_pieces_give_the_ids_of_whole_texts(name, keep_space):
    path = os.path.join(FOLDER, name)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    for _ in range(2):  # the second time, every piece is known
        for text, ids in zip(TEXTS, file_encoder(path, "H", keep_space).encode(TEXTS)):
            assert np.frombuffer(ids, "<u2").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_combination_is_the_fullest():
    random.seed(1)
    for _ in range(50):
        counts = {random.randint(1, 40): random.randint(1, 3) for _ in range(6)}
        room, sums = random.randint(1, 90), {0}
        for n in [n for n, c in counts.items() for _ in range(c)]:
            sums |= {s + n for s in sums}
        chosen = packing.fullest_combination(counts, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(n) <= counts[n] for n in chosen)


def test_packing_places_every_piece_once_without_gaps(spark):
    random.seed(2)
    sizes = [0, 1, 1, 300, *(random.randint(1, 90) for _ in range(150))]
    rows = [(i, " ".join(["cat"] * n)) for i, n in enumerate(sizes)] + [(999, None)]
    placed = packing.pack_documents(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4), os.path.join(FOLDER, "word_bpe_49k.json"), 100
    ).toPandas()
    assert placed.groupby("doc_id")["length"].sum().to_dict() == {i: n + 1 for i, n in enumerate(sizes)} | {999: 1}
    for _, bin_ in placed.sort_values("offset").groupby("sequence_id"):
        assert (bin_["offset"] == bin_["length"].cumsum() - bin_["length"]).all() and bin_["length"].sum() <= 100
    rooms = []  # what first-fit decreasing leaves in each of its bins
    for n in sorted(placed["length"], reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= n), None)
        if at is None:
            rooms.append(100 - n)
        else:
            rooms[at] -= n
    assert ceil(placed["length"].sum() / 100) <= placed["sequence_id"].nunique() <= len(rooms)


def test_packing_and_files_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0
    folder = scratch_location(spark, "no-tokens")
    token_files.write_token_files(none, folder, os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, folder).count() == 0


def test_token_files_hold_what_was_written(spark, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    folder = scratch_location(spark, "tokens")
    token_files.write_token_files(texts, folder, path)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    start = 0
    for r in sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"]):
        ids = np.array([*library.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_damaged_record_is_noticed():
    import io

    record = bytearray(token_files.frame(b"some data"))
    assert token_files.read_frame(io.BytesIO(record)) == b"some data"
    record[14] ^= 1  # made up for the test: one bit flipped in the data
    with pytest.raises(ValueError, match="damaged record data"):
        token_files.read_frame(io.BytesIO(record))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("ab\u00e9\u0142A  ,.\n\t's1\u0301\u3000"), st.characters(exclude_categories=["Cs"])), max_size=50))
def test_any_text_is_cut_without_changing_its_ids(text):
    for name, keep_space in [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]:
        path = os.path.join(FOLDER, name)
        expected = whole_tokenizer(path).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(next(file_encoder(path, "I", keep_space).encode([text])), "<u4").tolist() == expected
