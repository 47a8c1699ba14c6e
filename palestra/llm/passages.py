"""Removal of passages that an earlier document already has, found by fixed-block anchors.

Each document is cut into non-overlapping blocks of words, which form the index, and every rolling window of that length
probes it.  Two equal passages of ``window`` words always share such an anchor if a block has ``(window + 1) / 2`` words.  Around
the anchors that two documents share, hits are extended window by window: a window goes if its words also stand in a
document with a smaller id, and windows that touch join into the longest repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fingerprints import KEY, PACKED, Prints, dealt, different, keyed, matched, pieces_for, text_slices, unkeyed, word_prints

WINDOW = 13


def _groups(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal prints together, where each group begins in it, and each row's group."""
    order = np.argsort(prints)
    fresh = np.diff(prints[order], prepend=~prints[order[:1]]) != 0
    return order, np.flatnonzero(fresh), np.cumsum(fresh) - 1


def _shared_anchors(block: int):
    def choose(prints: list[np.ndarray], docs: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Windows found in two documents or more, in one of them as a whole block."""
        order, first, group = _groups(np.concatenate(prints))
        docs, indexed = docs[order], places[order] % block == 0
        several = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
        chosen = np.empty(len(docs), bool)
        chosen[order] = (several & np.logical_or.reduceat(indexed, first))[group]
        return chosen

    return choose


def _later_copies(prints: list[np.ndarray], docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Windows that a document with a smaller id has too."""
    order, first, group = _groups(np.concatenate(prints))
    chosen = np.empty(len(docs), bool)
    chosen[order] = docs[order] > np.minimum.reduceat(docs[order], first)[group]
    return chosen


def repeated_places(docs: DataFrame, pieces: int, window: int = WINDOW) -> DataFrame:
    """``places`` of each of the ``keyed`` documents: where a window starts whose words also stand in a document with a smaller id."""
    block = (window + 1) // 2

    def starts(ends: np.ndarray, length: int) -> np.ndarray:
        """The words with which a window of ``length`` words within one text starts."""
        size = np.diff(ends, prepend=0)
        inside = np.ones(ends[-1], bool)
        for back in range(1, length):
            inside[(ends - back)[size >= back]] = False
        return np.flatnonzero(inside)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                words, ends = word_prints(data, offsets[1:])
                if len(at := starts(ends, block)):
                    yield dealt(rows, ends, Prints(words).of(at, at + block), at, pieces, np.uint32)

    def extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                words, ends = word_prints(data, offsets[1:])
                hits = rows["places"]
                text = np.repeat(np.arange(len(rows)), hits.value_lengths().to_numpy())
                near = np.zeros(len(words) + window, bool)
                anchors = hits.flatten().to_numpy() + np.append(0, ends)[text]
                for back in range(window - block + 1):
                    near[anchors - back] = True
                at = starts(ends, window)
                if len(at := at[near[at]]):
                    yield dealt(rows, ends, Prints(words).of(at, at + window), at, pieces, np.uint64)

    anchors = matched(docs.mapInArrow(probes, PACKED), np.uint32, _shared_anchors(block), pieces)
    return matched(docs.join(anchors, KEY).mapInArrow(extensions, PACKED), np.uint64, _later_copies, pieces)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words that lie in a passage of ``window`` words or more found in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.  Passages are judged on the texts
    as given.  Null and blank texts have no words, and copies within one document stay.  A missing id counts as larger than all others.
    """
    pieces, together = pieces_for(docs, 24 << 20), keyed(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in text_slices(batch):
                out = []
                for doc, text, places, first in zip(*[rows[c] for c in ("doc_id", "text", "places", "first")], strict=True):
                    words = (text.as_py() or "").encode().split()
                    if first.is_valid and first.as_py() < doc.as_py() and len(words) >= window:  # a copy of a whole earlier text
                        out.append((doc.as_py(), len(words), len(words), ""))
                        continue
                    gone = np.zeros(len(words) + 1, np.int32)
                    if places.is_valid:
                        at = places.values.to_numpy()
                        gone[at] += 1
                        gone[at + window] -= 1
                    left = np.cumsum(gone[:-1]) == 0
                    kept = words if left.all() else [words[i] for i in np.flatnonzero(left)]
                    out.append((doc.as_py(), len(words), len(words) - len(kept), b" ".join(kept).decode()))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["doc_id", "n_words", "n_removed", "kept"])

    left = together.join(repeated_places(different(together), pieces, window), KEY, "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    return left.withColumn("doc_id", unkeyed())


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document after removing repeated passages, as counts and a checksum."""
    left = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
