"""Removal of every long string that the corpus holds more than once, by a family of growing suffix arrays.

New suffixes arrive in batches.  Each batch is sorted, scanned against the arrays that are there, and kept; arrays of
like size merge, so there are only ever a few, each at least twice as long as the next, and a suffix is moved once for each
doubling.  What counts is whether suffixes share their first ``length`` bytes, so they are sorted by fingerprints of these.

Not every suffix needs an entry at first.  In each string of ``length`` bytes, the place whose next ``ANCHOR`` bytes have the smallest
fingerprint is its anchor, and equal strings have equal anchors.  A first family finds the anchors that repeat.  Only
strings around these are then sent, with their text, and a second family compares them in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fingerprints import KEY, OF_BYTE, PACKED, Prints, batch_of, collected, dealt, different, heads, keyed, matched, owners, pack, piece_of, pieces_for, scrambled, text_slices, unkeyed, unpack

LENGTH = 200
#: Bytes of text whose strings one task compares at a time.
PIECE = 6 << 20
#: Strings whose anchors are sought at a time.
STEP = 1 << 18
ANCHOR = 48
#: An anchor is chosen by the upper bits of its fingerprint and, of equals, as the first; the lower bits hold its place.
PLACE = np.uint64((1 << 31) - 1)
SENT = "piece int, ids binary, marks binary, begins binary, places binary, counts binary, text binary"


class SuffixArrays:
    """Sorted arrays of suffixes, each at least twice as long as the next, that know which suffixes repeat.

    Of equal suffixes one stays in the arrays, so a string with very many copies takes no more room than any other.
    """

    def __init__(self) -> None:
        self.arrays: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0
        self.repeated: list[np.ndarray] = []

    def _scanned(self, prints: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first of each run of equal suffixes; all in such a run are noted as repeated."""
        same = np.zeros(len(prints) + 1, bool)
        same[1:-1] = prints[1:] == prints[:-1]
        self.repeated.append(numbers[same[1:] | same[:-1]])
        return prints[~same[:-1]], numbers[~same[:-1]]

    def _merge(self) -> None:
        (long, at), (short, more) = self.arrays[-2:]
        to = np.searchsorted(long, short) + np.arange(len(short))
        both, numbers, old = np.empty(len(long) + len(short), long.dtype), np.empty(len(at) + len(more), at.dtype), np.ones(len(long) + len(short), bool)
        old[to] = False
        both[to], numbers[to] = short, more
        both[old], numbers[old] = long, at
        self.arrays[-2:] = [self._scanned(both, numbers)]

    def add(self, prints: np.ndarray) -> None:
        """Take in a batch; its suffixes are numbered on from the last batch's."""
        order = np.argsort(prints)
        self.arrays.append(self._scanned(prints[order], (order + self.size).astype(np.int32)))
        self.size += len(prints)
        while len(self.arrays) > 1 and len(self.arrays[-2][0]) < 2 * len(self.arrays[-1][0]):
            self._merge()

    def found(self) -> np.ndarray:
        """For each suffix, whether an equal one was ever added."""
        while len(self.arrays) > 1:
            self._merge()
        found = np.zeros(self.size, bool)
        for numbers in self.repeated:
            found[numbers] = True
        return found


def repeated(batches: list[np.ndarray], *_: np.ndarray) -> np.ndarray:
    """Which of all prints in ``batches`` occur more than once."""
    arrays = SuffixArrays()
    for prints in batches:
        arrays.add(prints)
    return arrays.found()


def anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of ``length`` bytes within one text: their prints and places, and where their strings start, first and last.

    Strings are taken ``STEP`` at a time, so an anchor may come twice, each time with strings of its own.  Anchors have small
    fingerprints by choice; their prints are scrambled once more to spread them evenly.
    """
    inside = np.ones(len(data), bool)
    for end, size in zip(offsets[1:], np.diff(offsets)):
        inside[end - min(size, length - 1) : end] = False
    found = []
    for begin in range(0, len(data), STEP):
        starts = np.flatnonzero(inside[begin : begin + STEP])
        if not len(starts):
            continue
        part = data[begin : begin + STEP + length - 1]
        every = np.arange(len(part) - ANCHOR + 1)
        prints = Prints(OF_BYTE[part]).of(every, every + ANCHOR)
        least, span, whole = prints & ~PLACE | every.astype(np.uint64), 1, length - ANCHOR + 1
        while span < whole:
            step = min(span, whole - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        anchor = (least[starts] & PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        places = anchor[first]
        found.append((scrambled(prints[places]), places + begin, starts[first] + begin, starts[np.append(first[1:], len(starts)) - 1] + begin))
    if not found:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    return tuple(map(np.concatenate, zip(*found)))


def repeated_spans(docs: DataFrame, pieces: int, length: int = LENGTH) -> DataFrame:
    """``starts`` and ``ends`` of stretches of the ``keyed`` documents that lie in strings of ``length`` bytes found elsewhere too."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                prints, places, _, _ = anchored(data, offsets, length)
                if len(places):
                    yield dealt(rows, offsets[1:], prints, places, pieces, np.uint32)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text around each repeated anchor, as far as its strings reach, by piece of the anchors' prints."""
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                prints, places, first, last = anchored(data, offsets, length)
                hit, hits = np.zeros(len(data), bool), rows["places"]
                hit[hits.flatten().to_numpy() + np.repeat(offsets[:-1], hits.value_lengths().to_numpy())] = True
                chosen = np.flatnonzero(hit[places])
                piece = piece_of(prints[chosen], pieces)
                order = np.argsort(piece, kind="stable")
                piece, chosen = piece[order].astype(np.int64), chosen[order]
                first, counts = first[chosen], last[chosen] - first[chosen] + 1
                text = np.searchsorted(offsets[1:], first, "right")
                cuts = np.append(np.flatnonzero(np.diff(piece, prepend=-1)), len(piece))
                columns = [[], [], []]
                for a, b in zip(cuts, cuts[1:]):
                    columns[0].append(pack(first[a:b]))
                    columns[1].append(pack(counts[a:b]))
                    columns[2].append(b"".join([data[i : i + n + length - 1].tobytes() for i, n in zip(first[a:b], counts[a:b])]))
                yield batch_of(SENT, piece[cuts[:-1]], *heads(rows, offsets[:-1], text, cuts), *columns)

    def compared(rows: list[dict]) -> tuple[np.ndarray, ...]:
        """All strings around equal anchors, compared; those found twice or more, joined where they overlap."""
        arrays, stretches = SuffixArrays(), []
        for row in rows:
            counts, first, data = unpack(row["counts"]), unpack(row["places"]), np.frombuffer(row["text"], np.uint8)
            at = np.arange(counts.sum()) + np.repeat(np.arange(len(counts)) * (length - 1), counts)
            arrays.add(Prints(OF_BYTE[data]).of(at, at + length))
            stretches.append((*owners(row, first), counts))
        docs, marks, places, counts = map(np.concatenate, zip(*stretches))
        hit = np.flatnonzero(arrays.found())
        if not len(hit):  # anchors can repeat where no whole string does
            return docs[:0], marks[:0], places[:0], places[:0]
        begins = np.cumsum(counts) - counts
        of = np.searchsorted(begins, hit, "right") - 1
        first = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(hit, prepend=0) > length))
        last = np.append(first[1:], len(hit)) - 1
        ends = places[of[last]] + hit[last] - begins[of[last]] + length
        return docs[of[first]], marks[of[first]], places[of[first]] + hit[first] - begins[of[first]], ends

    hits = matched(docs.mapInArrow(anchors, PACKED), np.uint32, repeated, pieces)
    sent = docs.join(hits, KEY).mapInArrow(surroundings, SENT)
    return collected(sent, compared, ["starts", "ends"], pieces)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each text as UTF-8 bytes without those that lie in a string of ``length`` bytes which also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept``, the bytes left.  All copies go, also those within
    one text and those that overlap, and strings are judged on the texts as given.  Null texts are empty.
    """
    pieces, together = pieces_for(docs, PIECE), keyed(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                edges, sizes = np.zeros(len(data) + 1, np.int32), rows["starts"].value_lengths().fill_null(0).to_numpy()
                base = np.repeat(offsets[:-1], sizes)
                np.add.at(edges, rows["starts"].flatten().to_numpy() + base, 1)
                np.add.at(edges, rows["ends"].flatten().to_numpy() + base, -1)
                gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
                copied = rows["copies"].is_valid().to_numpy(zero_copy_only=False) & (np.diff(offsets) >= length)
                gone |= np.repeat(copied, np.diff(offsets))
                out = []
                for doc, a, b in zip(rows["doc_id"].to_pylist(), offsets, offsets[1:]):
                    own = gone[a:b]
                    out.append((doc, b - a, int(own.sum()), int((np.diff(own.view(np.int8), prepend=0) == 1).sum()), data[a:b][~own].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    left = together.join(repeated_spans(different(together), pieces, length), KEY, "left")
    return left.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumn("doc_id", unkeyed())


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document after removing all strings of 200 bytes that repeat, as counts and a checksum."""
    left = remove_repeated_strings(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
