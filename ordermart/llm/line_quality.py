"""Quality rules that look at lines first: clean a text line by line, then judge what is left.

Lines that fail a rule are removed.  A text that loses more than a set share of
its words with them, or that is too short or repeats itself, is rejected.  Lines
that were wrapped are judged together, so prose gets one verdict however its
lines are broken.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from ordermart.llm.columns import map_texts

# Share of a text's words that may go with its failing lines.
MOST_LOST = 0.3
FEWEST_WORDS, MOST_REPEATED_PERCENT = 50, 50
SYMBOLS = b"#*$%&|<>"

# Marks that end a sentence or a part of one, perhaps followed by a closing quote or bracket.  Chinese and
# Japanese have no space after them; Thai and Lao write none, so their letters stand for them.
SENTENCE_MARK = re.compile(r"""[.!?…:;؟؛۔।॥։።፧။។]["'”’»)\]]*(?=\s|\Z)|[。！？；：｡།\u0e00-\u0eff]""")
BOILERPLATE = re.compile(
    r"\b(?:all rights reserved|accept (?:all )?cookies|we use cookies|enable javascript|terms of (?:use|service)"
    r"|privacy policy|skip to content|sign up for our newsletter|click here to|share (?:this )?on (?:facebook|twitter))\b",
    re.IGNORECASE,
)
# A line shorter than this may be a heading, which has no full stop.
HEADING_WORDS = 12
# Prose has a mark at least once in so many words.
WORDS_A_MARK = 100
# Words among which a third must differ.
VARIED = 50
# A line of so many characters that ends without a mark goes on in the next.
WRAPPED = 40


def line_fails(words: list[bytes]) -> bool:
    """Whether a line is set in signs: decorated words, a menu set off by bars, or shouting."""
    n = len(words)
    joined = b"".join(words)
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    return symbols > 0.3 * n and symbols > 2 or n >= 3 and joined.count(b"!") > 0.5 * n


def passage_fails(passage: str, words: list[bytes]) -> bool:
    """Whether an unwrapped line looks like anything but prose or a heading."""
    n = len(words)
    if n < 30 and BOILERPLATE.search(passage):
        return True
    if n < HEADING_WORDS:
        return False
    parts = [words[i : i + VARIED] for i in range(0, n, VARIED)]
    monotonous = sum(len(part) for part in parts if 3 * len(set(part)) < len(part))
    return 2 * monotonous > n or len(SENTENCE_MARK.findall(passage)) < max(1, n // WORDS_A_MARK)


def failing_lines(lines: list[str], words: list[list[bytes]]) -> set[int]:
    """Numbers of the lines to remove; lines without words always stay."""
    failing, passage = {i for i, of_line in enumerate(words) if of_line and line_fails(of_line)}, []
    for i, line in enumerate(lines):
        if not words[i] or i in failing:
            continue
        passage.append(i)
        goes_on = i + 1 < len(lines) and words[i + 1] and i + 1 not in failing
        if goes_on and len(line) >= WRAPPED and not SENTENCE_MARK.search(line.rstrip()[-3:]):
            continue
        if passage_fails("\n".join(lines[j] for j in passage), [w for j in passage for w in words[j]]):
            failing.update(passage)
        passage = []
    return failing


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    again = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= again
    return int(covered.sum())


def judge(text: str | None) -> tuple:
    """Counts of a text, whether it fails the basic rules, whether it is kept, and its clean lines."""
    lines = (text or "").split("\n")
    split = [line.encode("utf-8", "surrogatepass").split() for line in lines]  # at ASCII white space only
    words = [w for line in split for w in line]
    joined = b"".join(words)
    with_words = [line for line, of_line in zip(lines, split) if of_line]
    failing = failing_lines(lines, split)
    lost = sum(len(split[i]) for i in failing)
    repeated = repeated_window_words(words)
    failed = len(words) < FEWEST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
    return (
        len(words),
        len(joined.decode("utf-8", "surrogatepass")),
        len(joined) - len(joined.translate(None, SYMBOLS)),
        len(with_words) - len(set(with_words)),
        repeated,
        failed,
        not failed and lost <= MOST_LOST * len(words),
        "\n".join(line for i, line in enumerate(lines) if i not in failing),
    )


def judge_texts(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, verdicts and ``clean_text`` of every text.

    Null and empty texts have no words and fail.  Rows are judged one by one,
    repeated ones alike; columns other than key and text are left out.
    """
    columns = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        "base_failed boolean, kept boolean, clean_text string"
    )

    def start():
        return lambda batch: [list(c) for c in zip(*map(judge, batch))] or [[]] * 8

    return map_texts(texts, start, columns, key, text)
