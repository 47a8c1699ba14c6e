"""Spelling variants of words, grouped under the common form, by an FM-index of the vocabulary.

Two words that differ in one letter share their first or their second half.  So every word is looked up twice: one half is matched exactly, and the
search goes on across the other half, allowing one error.  Matching is backward search: the words of an index stand between delimiters, all their suffixes
are sorted, and the suffixes that begin with a pattern are an interval of ranks, which each further letter narrows.  The index of the same
words read backwards serves the search in the other direction.

Words are dealt to tasks by their halves, so an index holds only words that can match, and both searches of a word are complete in one index each.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palestra.workspace import checkpoint_root

from .fingerprints import OF_BYTE, Prints, text_slices
from .vocabulary import runs, strings

#: Words with fewer letters have too many neighbours by chance.
LETTERS = 6
#: A word counts from so many occurrences on.
OFTEN = 5
#: A form is so many times as common as its variants.
RATIO = 5
#: Words that one task indexes at a time.
INDEXED = 20_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER = np.isin(np.arange(256), [*range(97, 123), 0xC3])


def common_words(docs: DataFrame, letters: int = LETTERS, often: int = OFTEN) -> DataFrame:
    """``word`` and ``n`` of all words with enough ``letters`` that occur ``often``.

    Words are the longest runs of A to Z and of the letters from U+00C0 to U+00FF, with A to Z in lower case.  Null texts have none.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                data = LOWER[data]
                inside = LETTER[data]
                inside[1:] |= data[:-1] == 0xC3  # the second byte of a letter from U+00C0 on
                starts, ends = runs(inside, offsets)
                before = np.append(0, np.cumsum(data & 0xC0 != 0x80))
                long = before[ends] - before[starts] >= letters
                starts, ends = starts[long], ends[long]
                _, first, count = np.unique(Prints(OF_BYTE[data]).of(starts, ends), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([strings(data, starts[first], ends[first]), pa.array(count)], names=["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= often)


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For stretches of these ``sizes`` end to end: each item's stretch, and its place in it."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class WordIndex:
    """An FM-index of different words, each between delimiters."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        letters, self.text = np.unique(text, return_inverse=True)
        self.letters, self.size, self.begins = len(letters), len(text), np.flatnonzero(text == 0)
        # Suffixes are sorted by ever longer beginnings.  Delimiters differ by place, so no comparison goes on into the next word.
        rank, reach = self.text + len(self.begins) - 1, 1
        rank[self.begins] = np.arange(len(self.begins))
        while True:
            following = np.append(rank[reach:] + 1, np.zeros(min(reach, self.size), np.int64))
            key = rank * (self.size + self.letters) + following
            self.suffixes = np.argsort(key)
            rank[self.suffixes] = np.cumsum(np.diff(key[self.suffixes], prepend=-1) != 0) - 1
            if rank[self.suffixes[-1]] == self.size - 1:
                break
            reach *= 2
        self.before = self.text[self.suffixes - 1]
        #: The letter before each suffix with the suffix's rank, in order of letters: a place here is the rank of the suffix that begins with the letter.
        self.order = np.sort(self.before * (self.size + 1) + np.arange(self.size))

    def extended(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``letter``, followed by what the suffixes from ``low`` to ``high`` begin with."""
        key = letter * (self.size + 1)
        return np.searchsorted(self.order, key + low), np.searchsorted(self.order, key + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each letter that stands before a suffix of an interval, with the interval's number.  Equal intervals are read once."""
        different, same = np.unique(low * (self.size + 1) + high, return_inverse=True)
        low, high = different // (self.size + 1), different % (self.size + 1)
        of, place = spread(high - low)
        found = np.unique(of * self.letters + self.before[low[of] + place])
        found = found[found % self.letters != 0]
        first = np.searchsorted(found, np.arange(len(low) + 1) * self.letters)
        number, place = spread(np.diff(first)[same])
        return number, found[first[same[number]] + place] % self.letters

    def near(self, asked: np.ndarray, exact: np.ndarray) -> np.ndarray:
        """Pairs of an ``asked`` word and another that ends with the same ``exact`` letters and has one error before them: a letter more, less or other."""
        left, low, high = self.begins[asked + 1] - 1, np.zeros(len(asked), np.int64), np.full(len(asked), len(self.begins))
        for step in range(exact.max(initial=0)):
            on = np.flatnonzero(step < exact)
            low[on], high[on] = self.extended(self.text[left[on]], low[on], high[on])
            left[on] -= 1
        # A state is a word, its next letter to match, and the interval so far.  ``late`` ones have had their error.
        state, late, pairs, step = np.stack([asked, left, low, high]), np.empty((4, 0), np.int64), [np.empty((2, 0), np.int64)], np.array([[0], [1], [0], [0]])
        while state.shape[1] or late.shape[1]:
            over = self.text[late[1]] == 0
            low, high = self.extended(0, *late[2:, over])
            hit = high > low
            start = self.suffixes[self.order[low[hit]]]
            pairs.append(np.stack([late[0, over][hit], np.searchsorted(self.begins, start) - 1]))
            late = late[:, ~over]
            letter = self.text[late[1]]
            matched = np.stack([late[0], late[1] - 1, *self.extended(letter, *late[2:])])
            number, letter = self.branches(*state[2:])
            longer = np.stack([*state[:2, number], *self.extended(letter, *state[2:, number])])
            wanted = self.text[longer[1]]
            other = longer[:, (letter != wanted) & (wanted != 0)] - step
            shorter = state[:, self.text[state[1]] != 0] - step
            late = np.concatenate([matched, longer, other, shorter], axis=1)
            late = late[:, late[3] > late[2]]
            state = longer[:, letter == wanted] - step
        return np.unique(np.concatenate(pairs, axis=1), axis=1)


FOUND = "word string, n long, n_near long, form string, form_n long"


def _neighbours(side: str, words: list[str], n: np.ndarray, asked: np.ndarray) -> pa.Table:
    """For each ``asked`` word of one task: its near words found on this ``side``, and the most common of them."""
    ahead = side == "ahead"  # words are read backwards, to match their first halves and go ahead
    size = np.array([len(w) for w in words])[asked]
    of, other = WordIndex(words).near(asked, size // 2 if ahead else size - size // 2)
    if ahead:  # a word with the same second half is found on the other side
        new = [not words[b].startswith(words[a][: len(words[a]) - len(words[a]) // 2]) for a, b in zip(of.tolist(), other.tolist())]
        of, other = of[new], other[new]
        words = [w[::-1] for w in words]
    by_word = np.empty(len(words), np.int64)
    by_word[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((by_word[other], -n[other], of))
    of, other = of[order], other[order]
    first, after = np.searchsorted(of, asked), np.searchsorted(of, asked, "right")
    best = [int(other[i]) if j > i else None for i, j in zip(first, after)]
    return pa.table({
        "word": pa.array([words[i] for i in asked], pa.string()), "n": n[asked], "n_near": after - first,
        "form": pa.array([None if b is None else words[b] for b in best], pa.string()), "form_n": pa.array([None if b is None else int(n[b]) for b in best], pa.int64()),
    })


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` (words with one letter more, less or other), and ``form`` and ``form_n``, the most common of these; of equals the first."""
    pieces = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(words.count() / INDEXED))
    routes = []
    for side, text, half in (("back", F.col("word"), lambda size: F.ceil(size / 2)), ("ahead", F.reverse("word"), lambda size: F.floor(size / 2))):
        # Words that are one letter shorter or longer look for halves of their own length.
        ends = F.array_distinct(F.transform(F.array(F.lit(0), F.lit(-1), F.lit(1)), lambda d: F.right(text, half(F.length("word") + d))))
        routes.append(words.select("n", text.alias("read"), F.lit(side).alias("side"), F.posexplode(ends).alias("place", "half")))
    routed = routes[0].union(routes[1]).select("side", F.pmod(F.xxhash64("half"), F.lit(pieces)).alias("piece"), "read", "n", (F.col("place") == 0).alias("asked"))

    def found(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        once = table.group_by("read").aggregate([("n", "max"), ("asked", "max")])
        return _neighbours(key[0].as_py(), once["read"].to_pylist(), once["n_max"].to_numpy(), np.flatnonzero(once["asked_max"].to_numpy()))

    both = routed.groupBy("side", "piece").applyInArrow(found, FOUND).groupBy("word")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rare"), "form"))).alias("best")
    return both.agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best).select("word", "n", "n_near", "best.form", (-F.col("best.rare")).alias("form_n"))


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for a table of different words and their numbers ``n``.

    Two words are near if one letter more, less or other tells them apart.  A word is a variant of its most common near word, the ``form``, if
    that is ``ratio`` times as common; of equally common ones it is the first by code points.  ``root`` is where the way from form to form ends, and the word itself
    if it has none.  ``ratio`` is above 1.
    """
    checkpoint_root(words.sparkSession)
    found = neighbours(words.select("word", "n").checkpoint())
    variant = F.col("form_n") >= ratio * F.col("n")
    found = found.select("word", "n", "n_near", *[F.when(variant, F.col(c)).alias(c) for c in ("form", "form_n")]).checkpoint()
    most, least = found.agg(F.max("n"), F.min("n")).first()
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step to a form multiplies the number, so the longest way is known; a round doubles the ways' length.
    for _ in range(ceil(log((most or 1) / (least or 1), ratio)).bit_length()):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
