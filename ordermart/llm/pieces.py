"""Encode texts piece by piece, so that a word met before costs one lookup.

Tokenizers split a text into pre-tokens before they merge anything.  A text cut
only where one pre-token ends and another starts, and encoded piece by piece,
therefore gives exactly the ids of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from tokenizers import Tokenizer

from ordermart.llm.memory import Remembered

# Pieces of several texts that are looked up at once; about 100 bytes each.
TOGETHER = 500_000

_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
# A word of Latin letters up to a space, comma, full stop or line break; one of these marks by
# itself; or anything else up to the next space that has no white space behind it.
_PIECE = re.compile(
    f" ?[{_LETTERS}]+(?=[ ,.\n]|\\Z)|[,.](?=[ \n{_LETTERS}]|\\Z)|\n(?=[{_LETTERS}])|(?s:.)(?:[^ ]+| (?=\\s|\\Z))*"
)
# The same without one space in front, for tokenizers that drop spaces: fewer different words.
_PIECE_AFTER_SPACE = re.compile(f" ?({_PIECE.pattern.replace(' ?', '', 1)})")
_WORD = re.compile(f" ?[{_LETTERS}]+")


class PieceEncoder:
    """Turns texts into little-endian ids, remembering the ids of each piece.

    ``encode_words`` encodes words of Latin letters, each perhaps with a space
    before it; ``encode_any`` encodes any strings.  ``typecode`` is the ids'
    array type; ``keep_space`` says whether spaces matter to the ids.
    """

    def __init__(self, encode_words: Callable, encode_any: Callable, typecode: str, keep_space: bool = True):
        self.cut = (_PIECE if keep_space else _PIECE_AFTER_SPACE).findall
        self.encode_words, self.encode_any, self.typecode = encode_words, encode_any, typecode
        self.known = Remembered()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text (null: of the empty text) as bytes."""
        split, size = [], 0
        for text in texts:
            split.append(self.cut(text or ""))
            size += len(split[-1])
            if size > TOGETHER:
                yield from self._joined(split)
                split, size = [], 0
        yield from self._joined(split)

    def _joined(self, split: list[list[str]]) -> Iterator[bytes]:
        self.known.hold(set().union(*split), self._learn)
        for pieces in split:
            yield b"".join(map(self.known.__getitem__, pieces))

    def _learn(self, pieces: list[str]) -> list[bytes]:
        word = list(map(_WORD.fullmatch, pieces))
        words = iter(self.encode_words([p for p, w in zip(pieces, word) if w]))
        others = iter(self.encode_any([p for p, w in zip(pieces, word) if not w]))
        return [array(self.typecode, next(words if w else others)).tobytes() for w in word]


def byte_characters() -> dict[int, str]:
    """How byte-level vocabularies write a byte: itself if printable, else a character from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def file_encoder(path: str, typecode: str, keep_space: bool) -> PieceEncoder:
    """The worker's encoder for a byte-level tokenizer file; texts have no special tokens.

    Plain words go straight to the file's merges, everything else through the
    whole tokenizer.  A file used without ``keep_space`` drops spaces and lower-cases its texts.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    merge, characters = tokenizer.model.tokenize, byte_characters()

    def encode_words(words: list[str]) -> list[list[int]]:
        spelled = "\n".join(words if keep_space else [w.lower() for w in words])
        lines = spelled.encode().decode("latin-1").translate(characters).split(characters[10])
        return [[t.id for t in merge(w)] for w in lines[: len(words)]]

    def encode_any(strings: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    return PieceEncoder(encode_words, encode_any, typecode, keep_space)
