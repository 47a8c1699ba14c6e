"""Fingerprints of all windows of a text at once, and a compact way to send them between tasks.

Searches for repeated passages compare every window of every text.  A row per window would cost more than the texts
themselves, so a task packs the windows of many documents into one row per piece of the fingerprint space: the fingerprints,
and for each its place.  The task that receives a piece sees all equal windows of the corpus together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a task works on at once; a longer text is taken alone.
SLICE = 2 << 20
BASE = 0x9E3779B97F4A7C13
PACKED = "piece int, ids binary, marks binary, begins binary, prints binary, places binary"
KEY = ["doc_id", "mark"]
NO_ID = (1 << 63) - 1


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit numbers in which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking number for each byte value.
OF_BYTE = scrambled(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _power_table(base: int, least: int) -> np.ndarray:
    return _powers(base, 1 << max(16, (least - 1).bit_length()))[:least]


class Prints:
    """64-bit fingerprints of any spans of a sequence of numbers, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power_table(BASE, len(values) + 1)[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power_table(pow(BASE, -1, 1 << 64), len(self.sums))
        return scrambled((self.sums[ends] - self.sums[starts]) * back[starts])


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with at most ``most`` bytes of text: the rows, their texts' bytes end to end, and where each text begins and ends."""
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_prints(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of each word between ASCII white space, and how many words the texts up to each of ``ends`` hold."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:] = ~np.append(inside, False)[:-1]
    fresh[ends] = True  # a text ends the word before it
    starts = np.flatnonzero(inside & fresh[:-1])
    after = np.flatnonzero(inside & (fresh[1:] | ~np.append(inside[1:], False))) + 1
    return Prints(OF_BYTE[data]).of(starts, after), np.searchsorted(starts, ends)


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as differences with their high bytes apart, which compress to little when neighbours are close."""
    return np.diff(numbers.astype(np.int64), prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def piece_of(prints: np.ndarray, pieces: int) -> np.ndarray:
    """The piece of the fingerprint space that holds each print."""
    return ((prints >> np.uint64(40)) * np.uint64(pieces) >> np.uint64(24)).astype(np.uint16 if pieces <= 1 << 16 else np.uint32)


def heads(rows: pa.RecordBatch, begins: np.ndarray, text: np.ndarray, cuts: np.ndarray) -> list[list[bytes]]:
    """For each stretch between ``cuts``: the ids, marks and first places of the documents that ``text`` names there."""
    ids, marks = rows["doc_id"].to_numpy(), rows["mark"].to_numpy()
    fresh = np.diff(text, prepend=-1) != 0
    fresh[cuts[:-1]] = True
    first = np.flatnonzero(fresh)
    found, at = text[first], np.searchsorted(first, cuts)
    return [[f(x[found[i:j]]) for i, j in zip(at, at[1:])] for f, x in ((pack, ids), (np.ndarray.tobytes, marks), (pack, begins))]


def dealt(rows: pa.RecordBatch, ends: np.ndarray, prints: np.ndarray, places: np.ndarray, pieces: int, width: type) -> pa.RecordBatch:
    """One row for each piece of the fingerprint space with its windows.

    ``places`` count through the texts of ``rows``, which end at ``ends``.  ``width`` is the type of the prints sent.
    """
    piece = piece_of(prints, pieces)
    order = np.argsort(piece, kind="stable")
    piece, prints, places = piece[order], prints[order].astype(width), places[order]
    cuts = np.append(np.flatnonzero(np.diff(piece.astype(np.int64), prepend=-1)), len(piece))
    stretches = list(zip(cuts, cuts[1:]))
    named = heads(rows, np.append(0, ends[:-1]), np.searchsorted(ends, places, "right"), cuts)
    return batch_of(PACKED, piece[cuts[:-1]], *named, [prints[a:b].tobytes() for a, b in stretches], [pack(places[a:b]) for a, b in stretches])


def batch_of(schema: str, numbers: np.ndarray, *packed: list[bytes]) -> pa.RecordBatch:
    """Rows of a number and packed columns."""
    columns = [pa.array(numbers.astype(np.int32)), *[pa.array(x, pa.binary()) for x in packed]]
    return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])


def owners(row: dict, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document id and mark of each of a packed row's ``places``, and the place within that document."""
    begins = unpack(row["begins"])
    of = np.searchsorted(begins, places, "right") - 1
    return unpack(row["ids"])[of], np.frombuffer(row["marks"], np.int32)[of], places - begins[of]


def collected(packed: DataFrame, find: Callable[[list[dict]], tuple[np.ndarray, ...]], names: list[str], buckets: int) -> DataFrame:
    """A row per document with an array for each of ``names``, from what ``find`` gives for the rows of each piece.

    ``find`` returns document ids, marks and a number for each name.  A piece sends its findings in one row for each bucket of documents.
    """
    schema = ", ".join(["bucket int", *[f"{c} binary" for c in ("ids", "marks", *names)]])

    def found(table: pa.Table) -> pa.Table:
        columns = find(table.to_pylist())
        bucket = (scrambled(columns[0].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((columns[0], bucket))
        bucket, columns = bucket[order], [c[order] for c in columns]
        cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
        return pa.Table.from_batches([batch_of(schema, bucket[cuts[:-1]], *[[pack(c[a:b]) for a, b in zip(cuts, cuts[1:])] for c in columns])])

    def joined(table: pa.Table) -> pa.Table:
        ids, marks, *columns = [np.concatenate([unpack(x.as_py()) for x in table.column(c)]) for c in ("ids", "marks", *names)]
        order = np.lexsort((marks, ids))
        ids, marks = ids[order], marks[order]
        first = np.flatnonzero((np.diff(ids, prepend=~ids[:1]) != 0) | (np.diff(marks, prepend=marks[:1]) != 0))
        at = pa.array(np.append(first, len(ids)), pa.int32())
        lists = {c: pa.ListArray.from_arrays(at, pa.array(x[order].astype(np.int32))) for c, x in zip(names, columns, strict=True)}
        return pa.table({"doc_id": ids[first], "mark": marks[first].astype(np.int32), **lists})

    result = ", ".join(["doc_id long", "mark int", *[f"{c} array<int>" for c in names]])
    return packed.groupBy("piece").applyInArrow(found, schema).groupBy("bucket").applyInArrow(joined, result)


def matched(packed: DataFrame, width: type, choose: Callable[[list[np.ndarray], np.ndarray, np.ndarray], np.ndarray], buckets: int) -> DataFrame:
    """``doc_id``, ``mark`` and ``places`` (an array) of the windows that ``choose`` marks.

    For one piece at a time, ``choose`` gets the prints (an array for each packed row), and the document ids and places within
    the document of all windows.
    """

    def find(rows: list[dict]) -> tuple[np.ndarray, ...]:
        prints = [np.frombuffer(r["prints"], width) for r in rows]
        docs, marks, places = map(np.concatenate, zip(*[owners(r, unpack(r["places"])) for r in rows]))
        chosen = choose(prints, docs, places)
        return docs[chosen], marks[chosen], places[chosen]

    return collected(packed, find, ["places"], buckets)


def pieces_for(docs: DataFrame, bytes_each: int) -> int:
    """Into how many pieces to deal the texts' windows, so that a piece holds those of about ``bytes_each`` bytes of text."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(size / bytes_each))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``mark`` and ``text``, dealt by the first two, which together tell documents apart even if ids repeat.

    Texts that more rows have also get ``copies``, their number, and ``first``, the smallest id; ``different`` takes each text once.
    A missing id counts as the largest of all; ``unkeyed`` takes it out again.  Joins on ``KEY`` reuse this shuffle of the texts.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), F.hash("text").alias("mark"), "text")
    digests = rows.select(*KEY, F.unhex(F.md5("text")).alias("digest"))
    shared = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = digests.join(shared, "digest").select(*KEY, "first", "copies").distinct()
    return rows.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *KEY).join(copies, KEY, "left")


def different(rows: DataFrame) -> DataFrame:
    """The ``keyed`` rows without those whose text a smaller id has, so that no text is searched once for each copy."""
    return rows.where("copies is null or doc_id = first").drop("copies", "first")


def unkeyed() -> Column:
    """The document id as it was before ``keyed``."""
    return F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id")
