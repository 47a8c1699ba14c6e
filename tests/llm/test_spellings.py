"""Spelling variants equal a comparison of all pairs of words.  All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from palestra.llm.spellings import WordIndex, common_words, spelling_variants
from tests.llm.rows import ODD, documents


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(words: dict[str, int], ratio: int = 5) -> list[tuple]:
    near = {w: [x for x in words if _near(w, x)] for w in words}
    best = {w: min(xs, key=lambda x: (-words[x], x), default=None) for w, xs in near.items()}
    form = {w: b if b and words[b] >= ratio * words[w] else None for w, b in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def _words(seed: int, letters: str, count: int, least: int, most: int) -> dict[str, int]:
    pick = random.Random(seed)
    return {"".join(pick.choices(letters, k=pick.randint(least, most))): 5 ** pick.randint(1, 9) + pick.randint(0, 2) for _ in range(count)}


@pytest.mark.parametrize("words", [
    _words(1, "ab", 150, 2, 9), _words(2, "abé", 600, 6, 8), _words(3, "aab", 60, 6, 40) | {"a" * 3000: 9, "a" * 3001: 50}, {"single": 7}, {},
])
def test_variants_equal_all_pairs(spark, words):
    table = spark.createDataFrame([(w, n, "clash") for w, n in words.items()], "word string, n long, form string")
    assert sorted(tuple(r) for r in spelling_variants(table).collect()) == _expected(words)


def test_index_finds_the_words_that_share_an_ending():
    words = ["banana", "bandana", "panama", "canana", "anana", "bnana", "nanana"]
    found = WordIndex(words).near(np.array([0]), np.array([3])).T.tolist()
    assert sorted(words[b] for _, b in found) == ["anana", "bandana", "bnana", "canana", "nanana"]


def test_common_words_of_whole_texts(spark):
    texts = [*ODD, (20, "Étage étage ÉTAGE Straße-straße straÿe×÷ x1letters2letters " * 3), (21, "Letters\tletters,LETTERS" * 2)]
    counts = Counter(w for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    expected = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert {r.word: r.n for r in common_words(documents(spark, texts)).collect()} == expected
    assert "a" * 5000 not in expected and "letters" in expected
