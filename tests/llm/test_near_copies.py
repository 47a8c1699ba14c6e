"""Near copies: classes equal those of a comparison of all pairs, and signatures estimate the weighted similarity."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from palestra.llm.near_copies import _pairs_apart, dart_signatures, near_copies, one_of_each
from tests.llm.rows import ODD, WORD, documents, prose


def _edited(text: str, *places: int) -> str:
    words = text.split()
    for p in places:
        words[p] = "edited"
    return " ".join(words)


COPIES = [(30 + i, _edited(prose(20, 300), 10 * i)) for i in range(12)] + [(50, _edited(prose(21, 200), *range(0, 200, 9)))] + [(51, prose(21, 200))]


def _labels(texts):
    """A number for each row, the same for rows that are linked by the similarity of all pairs."""
    sets = []
    for _, t in texts:
        w = WORD.findall(t or "")
        sets.append({tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if (texts[a][1] or "") == (texts[b][1] or "") or (both and both >= 0.8 * len(sets[a] | sets[b])):
            old, new = label[b], label[a]
            label = [new if x == old else x for x in label]
    return label


def _least(texts, label):
    """The smallest id of each class."""
    return {x: min(float("inf") if i is None else i for (i, _), y in zip(texts, label) if x == y) for x in label}


@pytest.mark.parametrize("texts", [ODD + COPIES, [(1, None)], []])
def test_classes_equal_all_pairs(spark, texts):
    found = [tuple(r) for r in near_copies(documents(spark, texts)).collect()]
    label = _labels(texts)
    least = _least(texts, label)
    assert sorted(found, key=str) == sorted([(i, least[x], label.count(x)) for (i, _), x in zip(texts, label)], key=str)


def test_pairs_among_many_texts_with_common_boilerplate(spark):
    """Each text is alike to one other only, and nearly alike to all."""
    common, texts = prose(60, 260), []
    for i in range(250):
        own = prose(1000 + i, 11)
        texts += [(2 * i, f"{common} {own} {prose(2000 + i, 28)}"), (2 * i + 1, f"{common} {own} {prose(3000 + i, 28)}")]
    found = {r.doc_id: (r.class_id, r.copies) for r in near_copies(documents(spark, texts)).collect()}
    assert found == {i: (i - i % 2, 2) for i, _ in texts}


def test_pairs_grow_with_the_texts(spark):
    """Two large groups that have a quarter of their shingles in common, and few links across."""
    sets = [(i, [*range(200 * (i % 2), 200 * (i % 2) + 250), *range(10_000 + 40 * i, 10_040 + 40 * i)], i % 2 if i % 5 else i) for i in range(900)]
    rows = spark.createDataFrame(sets, "id long, shingles array<int>, class long").selectExpr("encode(cast(id as string), 'utf-8') as id", "shingles", "encode(cast(class as string), 'utf-8') as class")
    assert _pairs_apart(rows, 0.8).count() < 40 * 900


@pytest.mark.parametrize("half", [1 << 20, 5000])
def test_links_among_texts_without_rare_shingles(spark, monkeypatch, half):
    """Each shingle is in about half of all texts, and each text is alike to one other only; in one cell and in several."""
    monkeypatch.setattr("palestra.llm.near_copies.HALF", half)
    pick = np.random.default_rng(2)
    sets = []
    for i in range(300):
        blocks = pick.random(60) < 0.5
        other = blocks ^ (np.arange(60) == pick.integers(60))
        sets += [(str(2 * i + j).encode(), [int(5 * b + k) for b in np.flatnonzero(of) for k in range(5)]) for j, of in enumerate((blocks, other))]
    rows = spark.createDataFrame(sets, "id binary, shingles array<int>").withColumn("class", F.col("id"))
    found = {tuple(sorted((int(r.a), int(r.b)))) for r in _pairs_apart(rows, 0.8).collect()}
    assert found >= {(2 * i, 2 * i + 1) for i in range(300)}


@pytest.mark.parametrize("by_count", [False, True])
def test_weights_decide_between_sets_and_counts(spark, by_count):
    """The repeated line is most of both texts, but one shingle of many."""
    line = "so it goes on and on "
    docs = documents(spark, [(1, line * 80 + prose(70, 40)), (2, line * 80 + prose(71, 40)), (3, prose(72, 90))])
    found = {r.doc_id: r.class_id for r in near_copies(docs, by_count=by_count).collect()}
    assert found == {1: 1, 2: 1 if by_count else 2, 3: 3}


def test_one_row_of_each_class_stays_whole(spark):
    docs = documents(spark, ODD + COPIES).withColumns({c: F.lit("own") for c in ("_id", "_doc", "id", "row")})
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert {(r._id, r._doc, r.id, r.row) for r in kept.collect()} == {("own",) * 4}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(_least(ODD + COPIES, _labels(ODD + COPIES)).values())


def test_one_row_stays_of_each_pair_in_a_large_family(spark):
    """All texts have most words in common and each is alike to one other only, just so; the words are made up for the test."""
    pick = np.random.default_rng(3)
    texts = []
    for i in range(100):
        own = pick.random(120) < 0.5
        other = own ^ (pick.permutation(120) < 28)
        texts += [(2 * i + j, " ".join([f"c{k}" for k in range(200)] + [f"o{k} p{k}" for k in np.flatnonzero(of)])) for j, of in enumerate((own, other))]
    assert sorted(r.doc_id for r in one_of_each(documents(spark, texts), words=1).collect()) == list(range(0, 200, 2))


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(1)
    prints = pick.integers(1, 1 << 62, 300).astype(np.uint64)
    a, b = pick.uniform(0.2, 4, 300), pick.uniform(0.2, 4, 300)
    owner = np.repeat([0, 1], 300)
    signature = dart_signatures(np.tile(prints, 2), np.concatenate([a, b]), owner, 2, 4096)
    assert (signature != 0).mean() > 0.999
    assert abs((signature[0] == signature[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03
