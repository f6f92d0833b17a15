"""Byte-level BPE through sentencepiece, from a plain table of ranks.

A rank file lists byte strings by merge priority.  The same vocabulary is
written here as a sentencepiece BPE model: each byte becomes one character,
each piece scores its negative rank, and nothing is normalised.  Merging the
best-scored pair first is then the same as merging the lowest rank first.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ordermart.llm.columns import map_texts
from ordermart.llm.pieces import PieceEncoder

PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte b is written as the character 256 + b: none of these is white space.
BYTE_CHARACTERS = {b: 256 + b for b in range(256)}

# Field numbers and values of sentencepiece's model format.
NORMAL, UNKNOWN, BPE = 1, 2, 2


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_CHARACTERS)


def model_bytes(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece i is the byte string of rank i."""
    out = bytearray()
    for rank, piece in enumerate(vocabulary):
        score = b"\x15" + struct.pack("<f", -rank)
        out += _message(1, _message(1, as_characters(piece).encode()) + score + _number(3, NORMAL))
    out += _message(1, _message(1, b"<unk>") + _number(3, UNKNOWN))
    out += _message(2, _number(3, BPE))
    # Neither a space in front, nor trimming, nor replaced spaces: text stays as it is.
    out += _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return bytes(out)


def read_ranks(path: str) -> list[bytes]:
    """Byte strings by rank; ranks run from 0 without a gap."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, f)}
    return [ranks[i] for i in range(len(ranks))]


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.ranks = {piece: i for i, piece in enumerate(vocabulary)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(vocabulary))
        self.pieces = PieceEncoder(self._encode_tokens, self._encode_any, "I")

    def _encode_tokens(self, tokens: list[str]) -> list[list[int]]:
        """Each pre-token's ids; one that is in the vocabulary is one id, even where no merges lead to it."""
        data = [t.encode() for t in tokens]
        whole = [self.ranks.get(t) for t in data]
        merged = iter(self.model.encode([as_characters(t) for t, i in zip(data, whole) if i is None], num_threads=1))
        return [next(merged) if i is None else [i] for i in whole]

    def _encode_any(self, strings: list[str]) -> list[list[int]]:
        split = [PRE_TOKEN.findall(s) for s in strings]
        tokens = list({t for s in split for t in s})
        ids = dict(zip(tokens, self._encode_tokens(tokens)))
        return [[i for t in s for i in ids[t]] for s in split]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        for ids in self.pieces.encode(texts):
            yield np.frombuffer(ids, "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def worker_bpe(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


def encode_texts(texts: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``ids`` of every text; a null text counts as empty and has no ids.

    Every row stays, repeated ones too; other columns are left out.
    ``ranks_path`` must lie at the same place on every machine.
    """

    def start():
        return lambda batch: [[ids.astype(np.int32) for ids in worker_bpe(ranks_path).encode(batch)]]

    return map_texts(texts, start, "ids array<int>", key, text)


@F.pandas_udf(BinaryType())
def decode_ids(ids: pd.Series, ranks_path: pd.Series) -> pd.Series:
    """The bytes that an array of ids stands for; null for null."""
    return pd.Series([None if i is None else worker_bpe(p).decode(i) for i, p in zip(ids, ranks_path)])


def round_trip_digests(texts: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count, digest of the ids, and digest of the bytes they decode to, per text."""

    def start():
        bpe = worker_bpe(ranks_path)

        def digest(batch: list) -> list[list]:
            rows = [
                (len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest())
                for ids in bpe.encode(batch)
            ]
            return [list(c) for c in zip(*rows)] or [[], [], []]

        return digest

    return map_texts(texts, start, "n_tokens long, ids_sha256 string, decoded_sha256 string", key, text)
