"""Benchmark decontamination: find test items in documents, also with typing errors.

An item with an error budget of ``k`` edits is split into ``k + 1`` pieces.  Edits can touch ``k`` of them at most, so one piece stands
unchanged in every text that holds the item within its budget.  All texts are searched for exact pieces, and around each hit
Myers' bit-parallel algorithm gives the true edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fingerprints import OF_BYTE, Prints, text_slices

#: Edits allowed for each byte of an item.
ERRORS = 0.05
#: Bytes of items that are searched for in one pass over the documents; more items take more passes.
PASS = 4 << 20
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32
SMALL[9:14] = 32


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with A to Z in lower case and each run of white space as one space, and where the texts begin and end."""
    data = SMALL[data]
    kept = data != 32
    kept[1:] |= kept[:-1]
    return data[kept], np.append(0, np.cumsum(kept))[offsets]


def distance_within(item: bytes, text: bytes) -> int:
    """The smallest edit distance between ``item`` and any part of ``text``.  Bit ``i`` of the numbers stands for byte ``i`` of ``item``."""
    places: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    whole, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, now, best = whole, 0, len(item), len(item)
    for c in text:
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(level | up) & whole, up & level
        now += bool(rise & last) - bool(fall & last)
        best = min(best, now)
        rise, fall = rise << 1 & whole, fall << 1 & whole
        up, down = fall | ~(same | down | rise) & whole, rise & (same | down)
    return best


class Pieces:
    """The pieces of all items, by the fingerprint of their first 2, 4, 8, ... bytes."""

    def __init__(self, items: list[bytes], errors: float):
        self.items = items
        found: dict[int, list[tuple[int, int, int, bytes]]] = defaultdict(list)
        for number, item in enumerate(items):
            budget = int(errors * len(item))
            cuts = [i * len(item) // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    head = 1 << (b - a).bit_length() - 1
                    print_ = Prints(OF_BYTE[np.frombuffer(item[a : a + head], np.uint8)]).of(np.array([0]), np.array([head]))[0]
                    found[head].append((int(print_), number, a, item[a:b]))
        self.tables = []
        for head, pieces in sorted(found.items()):
            pieces.sort()
            prints, seen = np.array([p[0] for p in pieces], np.uint64), np.zeros(1 << 20, bool)
            seen[prints >> np.uint64(44)] = True
            self.tables.append((head, prints, seen, [p[1:] for p in pieces]))
        self.budgets = [int(errors * len(item)) for item in items]

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, item, start)``: an item would start there, by one of its pieces."""
        sums = Prints(OF_BYTE[data])
        for head, prints, seen, pieces in self.tables:
            every = np.arange(max(0, len(data) - head + 1))
            here = sums.of(every, every + head)
            near = np.flatnonzero(seen[here >> np.uint64(44)])
            first, last = np.searchsorted(prints, here[near]), np.searchsorted(prints, here[near], "right")
            real = last > first
            near, first, last = near[real], first[real], last[real]
            for at, text, i, j in zip(near.tolist(), np.searchsorted(offsets[1:], near, "right").tolist(), first.tolist(), last.tolist()):
                for item, start, piece in pieces[i:j]:
                    if data[at : at + len(piece)].tobytes() == piece:
                        yield text, item, at - start


def leaks(docs: DataFrame, items: DataFrame, errors: float = ERRORS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``distance`` for every item that a document holds with at most ``errors`` edits for each of its bytes.

    Texts are compared in UTF-8 with A to Z in lower case and any white space as one space.  Null or blank items are in no document.
    Repeated rows give one pair, with the smallest distance.
    """
    items = items.where(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) != "").select("item_id", "text")
    passes = max(1, ceil((items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) / PASS))
    found = None
    for k in range(passes):
        one = items if passes == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        pairs = _search(docs, one, errors)
        found = pairs if found is None else found.union(pairs)
    return found.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def _search(docs: DataFrame, items: DataFrame, errors: float) -> DataFrame:
    """One pass over the documents for items of about ``PASS`` bytes."""
    rows = items.collect()
    data = [np.frombuffer(r["text"].encode(), np.uint8) for r in rows]
    sent = docs.sparkSession.sparkContext.broadcast(([r["item_id"] for r in rows], [plain(d, np.array([0, len(d)]))[0].tobytes().strip() for d in data]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = sent.value
        pieces = Pieces(texts, errors)
        for batch in batches:
            for docs_, data, offsets in text_slices(batch):
                data, offsets = plain(data, offsets)
                near: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
                for text, item, start in pieces.hits(data, offsets):
                    reach = pieces.budgets[item]
                    near[text, item].append((max(start - reach, int(offsets[text])), min(start + len(texts[item]) + reach, int(offsets[text + 1]))))
                out = []
                for (text, item), spans in near.items():
                    joined: list[list[int]] = []
                    for a, b in sorted(spans):
                        if joined and a <= joined[-1][1]:
                            joined[-1][1] = max(b, joined[-1][1])
                        else:
                            joined.append([a, b])
                    least = min(distance_within(texts[item], data[a:b].tobytes()) for a, b in joined)
                    if least <= pieces.budgets[item]:
                        out.append((docs_["doc_id"][text].as_py(), ids[item], least))
                kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names=["doc_id", "item_id", "distance"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, distance long")


def without_leaks(docs: DataFrame, items: DataFrame, errors: float = ERRORS) -> DataFrame:
    """The documents that hold none of the items.  Each row is judged by its text, so missing and repeated ids don't matter."""
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5("text")).alias("doc_id"), "text")
    return rows.join(leaks(rows, items, errors).select("doc_id").distinct(), "doc_id", "left_anti").select("row.*")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
