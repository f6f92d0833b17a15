"""Verdicts and languages that depend on the words, not on how lines or letters run."""

import math
import os
import textwrap
from fractions import Fraction

import numpy as np
import pytest

from ordermart.llm import language, line_quality

# Made-up prose in several scripts: a sentence pattern, its closing mark, and the words that vary.
SCRIPTS = {
    "latin": ("When the {} came to the old harbour, everybody who had seen the {} before went home", ".", "abcdefghijklmnop"),
    "devanagari": ("जब {} पुराने बंदरगाह पर आया तो जिसने भी पहले {} देखा था वह तुरंत घर चला गया", "।", "कखगघचछजझटठडढतथदध"),
    "arabic": ("عندما وصل {} إلى الميناء القديم عاد كل من رأى {} من قبل إلى بيته في المساء", "؟", "ابتثجحخدذرزسشصضط"),
}


@pytest.mark.parametrize("script", SCRIPTS)
def test_prose_gets_one_verdict_however_its_lines_break(script):
    pattern, mark, letters = SCRIPTS[script]
    words = [a + b + c for a in letters for b in letters for c in letters[:4]]
    sentences = [
        " ".join(w + words[(37 * i + k) % len(words)] for k, w in enumerate(pattern.format(*words[2 * i : 2 * i + 2]).split())) + mark
        for i in range(40)
    ]
    paragraphs = [" ".join(sentences[i : i + 5]) for i in range(0, 40, 5)]
    for text in (
        " ".join(paragraphs), "\n".join(paragraphs), "\n\n".join(textwrap.fill(p, 70) for p in paragraphs), "\n".join(sentences)
    ):
        assert line_quality.judge(text)[5:] == (False, True, text)


def test_words_without_sentences_and_endless_repeats_fail():
    listed = " ".join(f"word{i}" for i in range(300))
    assert line_quality.judge(listed)[5:7] == (False, False)
    few = [f"w{i}" for i in range(12)]
    repeated = " ".join(few[(i * i + i // 7) % 12] for i in range(600)) + "."
    assert line_quality.passage_fails(repeated, repeated.encode().split())


def test_only_letters_have_a_language():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = language.read_pieces(path)
    assert language.word_parts("½²①_7", pieces) == []
    assert language.word_parts("हिन्दी", pieces) == ["▁हिन्दी"]


def test_long_runs_of_letters_sum_all_segmentations():
    pieces = language.PieceTable(["a", "ab", "b", "ba", "aba"])
    probabilities = [0.1, 0.2, 0.3, 0.15, 0.05, 1e-9]
    model = language.PieceModel(["xx"], np.array(probabilities)[:, None])
    known = dict(zip(["a", "ab", "b", "ba", "aba"], map(Fraction, probabilities)))
    for run in ("ab" * 400, "abbcab" * 70, "c" * 500):
        sums = [Fraction(1)]
        for end in range(1, len(run) + 1):
            total = sums[end - 1] * Fraction(1e-9)
            for piece, p in known.items():
                if run[:end].endswith(piece):
                    total += sums[end - len(piece)] * p
            sums.append(total)
        expected = math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
        assert math.isclose(model.part_scores([run], pieces)[0, 0], expected, rel_tol=1e-9)
        parts = pieces.separate(run)
        assert "".join(parts) == run
        assert math.isclose(model.part_scores(parts, pieces).sum(), expected, rel_tol=1e-9)


def test_languages_of_many_copies_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Made-up languages, each with many copies of one text.
    rows = [(f"{stem} {stem}ing {stem}er", lang) for lang, stem in zip("abcdef", ["the", "que", "und", "ado", "les", "och"])] * 60
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), path)
    assert model.languages == list("abcdef")
