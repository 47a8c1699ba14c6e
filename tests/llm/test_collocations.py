"""Collocations equal a plain count of all phrases.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from palestra.llm.collocations import CountTransducer, collocations, unpacked
from tests.llm.rows import ODD, prose


def plain_collocations(rows: list[tuple[str | None, str | None]], least: int, most: int, within: int = 100) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    counts[lang or "und"][tuple(words[i:j])] += 1
    out = []
    for lang, n in total.items():
        f, found = counts[lang], []
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= least]
        longer = Counter()
        for p in phrases:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        longer[p[i:j]] = max(longer[p[i:j]], f[p])
        for p in phrases:
            if not longer[p] or 100 * longer[p] < within * f[p]:
                score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(out)


def _text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(["to be", "New York", "the", "of the", "a", "Ñu", "x", "state of the art"]) + pick.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(words))


@pytest.mark.parametrize(("rows", "most"), [
    ([("en" if i % 3 else None, _text(i, 200)) for i in range(60)] + [("und", "to be " * 300), ("en", "again and again " * 5000), ("fr", None), ("fr", "seul")] + [("de", t) for _, t in ODD], 25),
    ([("en", "one two three")] * 99, 2000), ([("en", "one two three")] * 100, 2000), ([("en", None)], 5), ([], 5),
])
def test_phrases_equal_a_plain_count(spark, rows, most):
    docs = spark.createDataFrame([(*r, "clash", i) for i, r in enumerate(rows)], "lang string, text string, word string, label long").repartition(3)
    assert sorted(tuple(r) for r in collocations(docs, most=most).collect()) == plain_collocations(rows, 100, most)


def test_automata_of_parts_unite_to_that_of_the_whole():
    pick = np.random.default_rng(3)
    paths = np.where(np.arange(5) < pick.integers(1, 6, (4000, 1)), pick.integers(1, 6, (4000, 5)), 0).astype(np.int32)
    labels = np.arange(6, dtype=np.uint64) << np.uint64(60)
    whole, packed = CountTransducer(paths, np.ones(4000, np.int64)), []
    for part in np.array_split(paths, 7):
        one = CountTransducer(part, np.ones(len(part), np.int64))
        packed += [dict(zip(("usual", "labels", "sizes", "arcs", "counts"), one.packed(a, b, labels, labels[2:4]))) for a, b in ((0, 100), (100, len(one.paths)))]
    back, counts, names = unpacked(packed, 5, labels[2:4])
    united = CountTransducer(back, counts)
    assert (united.paths == whole.paths).all() and (united.counts == whole.counts).all() and (names == labels).all()
    phrases, sums, _ = united.states(3)
    assert dict(zip(map(tuple, phrases.tolist()), sums.tolist())) == Counter(tuple(p[:3]) for p in paths.tolist() if p[2])
