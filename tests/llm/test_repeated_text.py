"""Repeated passages and strings are removed exactly as a plain reading of the rule says."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from palestra.llm.passages import remove_repeated_passages
from palestra.llm.repeats import SuffixArrays, remove_repeated_strings
from tests.llm.rows import ODD, WORD, documents, prose

SHARED = [(20, prose(7, 40) + " " + prose(8, 30)), (21, prose(9, 10) + " " + prose(7, 40)), (22, prose(8, 12) + "\n" + prose(8, 13)), (23, prose(10, 50) + " x " + prose(10, 50))]


def _without_passages(texts, window=13):
    words = [(i, WORD.findall(t or "")) for i, t in texts]
    first = {}
    for i, w in words:
        for j in range(len(w) - window + 1):
            k = tuple(w[j : j + window])
            first[k] = min(first.get(k, float("inf")), float("inf") if i is None else i)
    for i, w in words:
        gone = set()
        for j in range(len(w) - window + 1):
            if first[tuple(w[j : j + window])] < (float("inf") if i is None else i):
                gone.update(range(j, j + window))
        yield i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)


def _without_strings(texts, length=200):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(t[j : j + length] for _, t in data for j in range(len(t) - length + 1))
    for i, t in data:
        gone = bytearray(len(t))
        for j in range(len(t) - length + 1):
            if seen[t[j : j + length]] > 1:
                gone[j : j + length] = b"\1" * length
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        yield i, len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)


@pytest.mark.parametrize("texts", [ODD + SHARED, [(1, None)], []])
def test_passages(spark, texts):
    found = [tuple(r) for r in remove_repeated_passages(documents(spark, texts)).collect()]
    assert sorted(found, key=str) == sorted(_without_passages(texts), key=str)


@pytest.mark.parametrize("texts", [ODD + SHARED, [(1, None)], []])
def test_strings(spark, texts):
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(documents(spark, texts)).collect()]
    assert sorted(found, key=str) == sorted(_without_strings(texts), key=str)


def test_shared_sentence_shorter_than_a_string_stays(spark):
    sentence = prose(30, 60)[:150]
    texts = [(i, f"{prose(30 + i, 80)} {sentence} {prose(40 + i, 80)}") for i in (1, 2)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(documents(spark, texts)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(found) == [(i, len(t), 0, 0, t.encode()) for i, t in texts]


def test_suffix_arrays_grow_geometrically():
    pick, arrays, batches = np.random.default_rng(0), SuffixArrays(), []
    for size in pick.integers(1, 400, 60):
        batches.append(pick.integers(0, 6000, size).astype(np.uint64))
        arrays.add(batches[-1])
        sizes = [len(a) for a, _ in arrays.arrays]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
    every = np.concatenate(batches)
    values, counts = np.unique(every, return_counts=True)
    assert (arrays.found() == np.isin(every, values[counts > 1])).all()
