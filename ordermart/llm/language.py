"""Language identification by unigram pieces, summed over all ways to segment a word.

The pieces are those of a public sentencepiece vocabulary.  Training estimates
how probable each piece is in each language; a word's likelihood is the sum
over all its segmentations into pieces, found by a forward pass, and a text's is
the product over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import map_texts

UNKNOWN = "und"
WORD_START = "▁"  # the vocabulary's mark for the start of a word
# Letters with the signs that belong to them; a piece may start with such a sign.
LETTERS, PIECE_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*"), regex.compile(r"[\p{L}\p{M}]+")
# Longer runs of letters are scored in parts, cut where no piece lies across.
LONG_RUN = 24
# Letters after which the products of a forward pass are scaled up, so that none underflows.
RESCALED = 8
# Different texts of each language that training reads, at most about; a language with fewer gives all of them.
TRAINING_DOCUMENTS = 1500
# Added to each piece's count: what an unseen piece is worth.
SMOOTHING = 0.05
# Words whose scores one task remembers.
MOST_REMEMBERED = 300_000

BASE, SPREAD, SLOT_BITS = (np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 18))


class PieceTable:
    """Numbers the pieces of a vocabulary and finds them inside many strings at once.

    Strings of one length are a matrix of characters.  Every substring's 64-bit
    hash comes from running sums, and is looked up in hash tables: a piece whose
    slot is taken goes to the next table.
    """

    def __init__(self, pieces: list[str]):
        self.size, self.longest = len(pieces), max(map(len, pieces), default=0)
        hashes = np.array([self._running([p])[0, -1] for p in pieces], np.uint64)
        self.tables, left = [], np.arange(len(pieces))
        while len(left):
            slots, first = np.unique(self._slot(hashes[left]), return_index=True)
            ids = np.full(1 << int(SLOT_BITS), -1, np.int32)
            ids[slots] = left[first]
            self.tables.append((ids, np.where(ids >= 0, hashes[ids], 0)))
            left = np.delete(left, first)

    @staticmethod
    def _running(strings: list[str]) -> np.ndarray:
        """Hash of the first 0, 1, ... characters of strings of one length."""
        n = len(strings[0])
        codes = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, n)
        out = np.zeros((len(strings), n + 1), np.uint64)
        for i in range(n):
            out[:, i + 1] = out[:, i] * BASE + codes[:, i]
        return out

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * SPREAD) >> (np.uint64(64) - SLOT_BITS)

    def substrings(self, strings: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, piece numbers) wherever pieces occur in strings of one length, by end."""
        running, n = self._running(strings), len(strings[0])
        power = self._powers()
        for end in range(1, n + 1):
            for start in range(max(0, end - max(1, self.longest)), end):
                found = self._numbers(running[:, end] - running[:, start] * power[end - start])
                rows = np.flatnonzero(found >= 0)
                yield start, end, rows, found[rows]

    def _powers(self) -> np.ndarray:
        return np.cumprod(np.r_[np.uint64(1), np.full(max(1, self.longest), BASE)])

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each hash, -1 for none."""
        slots, found = self._slot(hashes), np.full(len(hashes), -1, np.int32)
        for ids, keys in self.tables:
            found = np.where(keys[slots] == hashes, ids[slots], found)
        return found

    def separate(self, string: str) -> list[str]:
        """The string in parts such that every piece in it lies within one part."""
        running, power, n = self._running([string])[0], self._powers(), len(string)
        change = np.zeros(n + 1, np.int64)  # of the number of pieces that lie across a place
        for length in range(2, min(self.longest, n) + 1):
            starts = np.flatnonzero(self._numbers(running[length:] - running[:-length] * power[length]) >= 0)
            change[starts + 1] += 1
            change[starts + length] -= 1
        cuts = [0, *(np.flatnonzero(np.cumsum(change)[1:n] == 0) + 1).tolist(), n]
        return [string[i:j] for i, j in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def read_pieces(model_path: str) -> PieceTable:
    """Lower-case letter pieces of a sentencepiece model, numbered from 0."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    kept = {p for p in pieces if PIECE_LETTERS.fullmatch(p.removeprefix(WORD_START)) and p == p.lower()}
    return PieceTable(sorted(kept))


def by_length(parts: list[str], most: int = 2048) -> Iterator[np.ndarray]:
    """Positions of parts that have one length, at most ``most`` at once so that their arrays stay in cache."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        for i in range(0, len(rows), most):
            yield rows[i : i + most]


def word_parts(word: str, pieces: PieceTable) -> list[str]:
    """The letters of a word, each run marked as a start; the segmentations of the parts are those of the runs."""
    runs = [WORD_START + run for run in LETTERS.findall(word)]
    return [part for run in runs for part in ([run] if len(run) <= LONG_RUN else pieces.separate(run))]


@dataclass
class PieceModel:
    """Languages, and the probability of each piece (rows) in each of them (columns).

    The last row is that of any single character, so that every word has a segmentation.
    """

    languages: list[str]
    probabilities: np.ndarray

    def part_scores(self, parts: list[str], pieces: PieceTable) -> np.ndarray:
        """Log-likelihood of each part (rows) in each language (columns)."""
        scores = np.zeros((len(parts), len(self.languages)))
        for rows in by_length(parts):
            group = [parts[i] for i in rows]
            # Sums up to the latest characters only, by end modulo their number, divided by exp(scale).
            kept, last = max(1, pieces.longest) + 1, 0
            forward, scale = np.zeros((kept, len(rows), len(self.languages))), 0.0
            forward[0] = 1
            for start, end, hit, ids in pieces.substrings(group):
                if end != last:
                    last, here = end, forward[end % kept]
                    here[:] = 0
                    if end % RESCALED == 0:
                        most = forward.max(0)
                        forward /= most
                        scale = scale + np.log(most)
                if start == end - 1:
                    here += forward[start % kept] * self.probabilities[-1]
                here[hit] += forward[start % kept, hit] * self.probabilities[ids]
            scores[rows] = np.log(forward[last % kept]) + scale
        return scores


def train(texts: DataFrame, model_path: str, text: str = "text", lang: str = "lang") -> PieceModel:
    """Piece probabilities from rows with a language, read from about TRAINING_DOCUMENTS different texts of each.

    The texts are chosen by their hash, and copies count once.  What comes back
    to the driver is one count for each piece and language.
    """
    labelled = texts.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    shares = labelled.groupBy("lang").agg((F.lit(TRAINING_DOCUMENTS) / F.approx_count_distinct(F.xxhash64("text"))).alias("share"))
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) * F.lit(2.0**-53)  # from 0 to 1
    chosen = labelled.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("text", "lang").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = read_pieces(model_path)
        for batch in batches:
            for language, rows in batch.groupby("lang"):
                words = Counter(w for t in rows["text"] for w in t.lower().split())
                parts = Counter()
                for word, times in words.items():
                    for p in word_parts(word, pieces):
                        parts[p] += times
                strings, times, total = list(parts), np.array(list(parts.values())), np.zeros(pieces.size)
                for group in by_length(strings):
                    for _, _, hit, ids in pieces.substrings([strings[i] for i in group]):
                        total += np.bincount(ids, times[group[hit]], pieces.size)
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": language, "piece": seen, "n": total[seen]})

    counted = chosen.mapInPandas(count, "lang string, piece int, n double")
    rows = counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((read_pieces(model_path).size + 1, len(languages)), SMOOTHING)
    for i, language in enumerate(languages):
        of = rows[rows["lang"] == language]
        counts[of["piece"], i] += of["n"]
    return PieceModel(languages, counts / counts.sum(0))


def predict(texts: DataFrame, model: PieceModel, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``lang_pred`` and ``score``, its posterior probability under equal priors, for every row.

    A null text, one without letters, and any text under a model without
    languages is ``und`` with score 0.  Equal scores go to the first language by
    name.  Each whole text counts; the given language is never looked at.
    """

    def start():
        pieces, known, table = read_pieces(model_path), {}, np.zeros((0, len(model.languages)))

        def score(batch: list) -> list[list]:
            nonlocal table
            if len(known) > MOST_REMEMBERED:
                known.clear()
                table = table[:0]
            split = [(t or "").lower().split() for t in batch]
            new = list({w for words in split for w in words}.difference(known))
            parts = [(i, p) for i, w in enumerate(new) for p in word_parts(w, pieces)]
            added = np.zeros((len(new), len(model.languages)))
            if parts and model.languages:
                numbers = {p: i for i, p in enumerate(dict.fromkeys(p for _, p in parts))}
                scores = model.part_scores(list(numbers), pieces)
                np.add.at(added, [i for i, _ in parts], scores[[numbers[p] for _, p in parts]])
            known.update(zip(new, range(len(table), len(table) + len(new))))
            table = np.concatenate([table, added])
            predicted, posterior = [], []
            for words in split:
                total = table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(0)
                if not total.any():  # every word with a letter has a likelihood below 1
                    predicted.append(UNKNOWN)
                    posterior.append(0.0)
                    continue
                best = int(total.argmax())
                predicted.append(model.languages[best])
                posterior.append(float(1 / np.exp(total - total[best]).sum()))
            return [predicted, posterior]

        return score

    return map_texts(texts, start, "lang_pred string, score double", key, text)
