"""Sentencepiece encoding with merge-type vocabularies, by an agenda of adjacent pairs.

A text starts as single characters.  Every two neighbours that together are a
piece of the vocabulary stand on an agenda ordered by the piece's score; the
best pair is merged, its new neighbours join the agenda, and so on until it is
empty.  A text is first cut where no piece of the vocabulary can lie across, for
instance between a letter and a comma, and the ids of such segments are remembered.

What an Arrow batch has of new segments is checked against the sentencepiece
library, so a vocabulary of another type, or with rules of its own, stops the job.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ordermart.llm.columns import map_texts
from ordermart.llm.memory import Remembered

SPACE = "▁"  # how vocabularies write a space
# Added to a model: field 3, its text rules, of 4 bytes: 3, a space before the text, and 4, dropping spaces, are off.
SPACES_AS_THEY_ARE = bytes([3 << 3 | 2, 4, 3 << 3, 0, 4 << 3, 0])


def segment_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text where no piece can lie across: between characters that no chain of pieces connects.

    A segment is a run of connected characters, such as the letters of one
    script, with the spaces before it.
    """
    group = {}
    for piece in pieces:
        if SPACE in (word := piece.lstrip(SPACE)):
            raise ValueError("a piece has a space after another character, so words cannot be encoded by themselves")
        joined = set(word).union(*(group.get(c, ()) for c in word))
        group.update(dict.fromkeys(joined, joined))
    groups = {id(g): "".join(map(re.escape, sorted(g))) for g in group.values() if len(g) > 1}
    runs = "|".join(f"[{g}]+" for g in sorted(groups.values(), key=len, reverse=True))
    return re.compile(f"{SPACE}*(?:{runs}|[^{SPACE}])|{SPACE}+" if runs else f"{SPACE}*[^{SPACE}]|{SPACE}+")


class MergeEncoder:
    """Encoder and decoder of one sentencepiece model file."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        every = range(self.library.vocab_size())
        special = {i for i in every if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.ids = {self.library.id_to_piece(i): i for i in every if i not in special}
        self.order = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # For single segments, whose spaces are in place already.
        self.plain = SentencePieceProcessor(model_proto=self.library.serialized_model_proto() + SPACES_AS_THEY_ARE)
        self.cut = segment_pattern(self.ids).findall
        self.known = Remembered()

    def merge(self, segment: str) -> list[str]:
        """The pieces that are left when no two neighbours can be merged."""
        parts, order = list(segment), self.order.get
        end = len(parts)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        pairs = enumerate(map(add, parts, parts[1:]))
        agenda = [(place, i, pair) for i, pair in pairs if (place := order(pair)) is not None]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            # One of the two may have been merged with another neighbour meanwhile.
            if not parts[i] or j == end or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j] = pair, ""
            after[i] = j = after[j]
            if j < end:
                before[j] = i
                if (place := order(new := pair + parts[j])) is not None:
                    heappush(agenda, (place, i, new))
            if (h := before[i]) >= 0 and (place := order(new := parts[h] + pair)) is not None:
                heappush(agenda, (place, h, new))
        return list(filter(None, parts))

    def segment_ids(self, segment: str) -> list[int]:
        """The segment's ids; a character outside the vocabulary becomes its bytes."""
        pieces = self.merge(segment)
        ids = list(map(self.ids.get, pieces))
        if None not in ids:
            return ids
        return [i for p, known in zip(pieces, ids) for i in ([self.bytes[b] for b in p.encode()] if known is None else [known])]

    def learn(self, segments: list[str]) -> Iterable[bytes]:
        """Ids of new segments as unsigned 32-bit integers, once the library agrees with them."""
        ids = list(map(self.segment_ids, segments))
        if ids != self.plain.encode(segments, num_threads=1):
            raise ValueError("these ids differ from the sentencepiece library's: the model is not a plain merge-type one")
        return (array("I", i).tobytes() for i in ids)

    def encode(self, texts: Iterable[str | None], end: bool = True) -> Iterator[list[int]]:
        """Each text's ids (null: of the empty text), with an end id unless ``end`` is off."""
        split = [self.cut(self.library.normalize(t or "")) for t in texts]
        self.known.hold(set().union(*split), self.learn)
        last = [self.library.eos_id()] if end else []
        for segments in split:
            yield array("I", b"".join(map(self.known.__getitem__, segments))).tolist() + last

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1)


@lru_cache(maxsize=2)
def worker_encoder(path: str) -> MergeEncoder:
    return MergeEncoder(path)


def encode_texts(texts: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", end: bool = True) -> DataFrame:
    """Key and ``ids`` of every text; a null text counts as empty, whose ids are the end id alone.

    Every row stays, repeated ones too; other columns are left out.
    ``model_path`` must lie at the same place on every machine.
    """
    return map_texts(texts, lambda: lambda batch: [list(worker_encoder(model_path).encode(batch, end))], "ids array<int>", key, text)


def decode_ids(ids: F.Column, model_path: str) -> F.Column:
    """The text that an array of ids stands for; null for null."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        given = [r is not None for r in rows]
        texts = iter(worker_encoder(model_path).decode([r.tolist() for r in rows if r is not None]))
        return pd.Series([next(texts) if g else None for g in given], dtype=object)

    return decode(ids)


def round_trip_digests(texts: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count, digest of the ids as decimal numbers, and digest of the text they decode to, per text."""

    def start():
        encoder = worker_encoder(model_path)

        def digest(batch: list) -> list[list]:
            ids = list(encoder.encode(batch))
            written = [" ".join(map(str, i)).encode() for i in ids]
            return [
                [len(i) for i in ids],
                [hashlib.sha256(w).hexdigest() for w in written],
                [hashlib.sha256(t.encode()).hexdigest() for t in encoder.decode(ids)],
            ]

        return digest

    return map_texts(texts, start, "n_tokens long, ids_sha256 string, decoded_sha256 string", key, text)
