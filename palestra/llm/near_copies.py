"""Near copies of whole texts, found by DartMinHash signatures and confirmed by their exact similarity.

Each five-word shingle of a text owns a region as wide as its weight.  Hashed darts fall into the regions, the same ones in
every text, and each dart belongs to one coordinate of the signature and has a rank.  The dart with the lowest rank wins the coordinate, so two
texts agree in a coordinate as often as their weighted sets overlap.  A text throws only about ``log k`` darts for each of its ``k``
coordinates, whatever its length.

Signatures are joined by bands.  In each band's bucket every text is compared with the one at its centre, which shares most bands with
others, and with one taken at random.  So a bucket with very many copies gives two pairs for each of them, not all pairs.

Buckets whose texts are then still in several classes, such as those of texts with common boilerplate, are split further.  Each text's shingles are put
in order, rarest first.  Two alike texts share one of their first few, and these seldom belong to the boilerplate.  All texts of different classes that share one
are compared.  Where few texts have a shingle, a join makes the pairs.  Where many have it, bits that stand for their sets are dealt into cells in which each
two of them meet.  The bits rule out nearly all pairs that are not alike, never one that is; so no link is lost, and only the other pairs become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palestra.functions.links import linked_classes
from palestra.workspace import checkpoint_root

from .fingerprints import BASE, NO_ID, Prints, scrambled, text_slices, unkeyed, word_prints

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 40, 6
#: Shingles are counted in so many groups to find the rare ones; a power of two.
SLOTS = 1 << 16
#: Up to so many texts with a common rare shingle are paired by a join, more of them in cells.
FEW = 24
#: Shingles of the texts in half a cell, about.
HALF = 1 << 20
#: The shares of unit cells with at most 0, 1, 2, ... darts, one being expected.
DARTS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 16)]))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) / (1 << 53)


def dart_signatures(prints: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int, size: int) -> np.ndarray:
    """A row of ``size`` numbers for each of ``texts`` weighted sets; zero where no dart fell.

    Element ``i``, a distinct print of weight ``weights[i]``, belongs to the set ``owner[i]``.
    """
    whole = np.bincount(owner, weights, texts)
    reach = size * (np.log(size) + 4) / np.maximum(whole, 1e-9)  # ranks up to which the darts of a set are thrown
    across, down = np.ceil(weights).astype(np.int64), np.ceil(reach).astype(np.int64)[owner]
    of = np.repeat(np.arange(len(prints)), across * down)
    cell = np.arange(len(of)) - np.repeat(np.cumsum(across * down) - across * down, across * down)
    column, row = cell // down[of], cell % down[of]
    seeds = scrambled(prints[of] + (column * (1 << 32) + row + 1).astype(np.uint64) * np.uint64(BASE))
    darts = np.searchsorted(DARTS, _unit(seeds))
    at = np.repeat(np.arange(len(of)), darts)
    number = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = scrambled(seeds[at] + (number + 1).astype(np.uint64) * np.uint64(BASE))
    of, rank, place = of[at], row[at] + _unit(scrambled(dart + np.uint64(1))), column[at] + _unit(scrambled(dart + np.uint64(2)))
    inside = (rank < reach[owner[of]]) & (place < weights[of])
    of, rank, dart = of[inside], rank[inside], dart[inside]
    slot = owner[of] * size + (dart % np.uint64(size)).astype(np.int64)
    order = np.lexsort((rank, slot))
    first = order[np.flatnonzero(np.diff(slot[order], prepend=-1))]
    signature = np.zeros(texts * size, np.uint64)
    signature[slot[first]] = dart[first]
    return signature.reshape(texts, size)


def shingles(data: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, how often it has them, and its number.  A text with fewer words is one shingle."""
    prints, upto = word_prints(data, ends)
    first = np.append(0, upto[:-1])
    sizes = upto - first
    starts = np.where(sizes < words, np.minimum(sizes, 1), sizes - words + 1)
    owner = np.repeat(np.arange(len(ends)), starts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts) + first[owner]
    found = Prints(prints).of(at, np.minimum(at + words, upto[owner]))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    fresh = np.flatnonzero((np.diff(found, prepend=~found[:1]) != 0) | (np.diff(owner, prepend=-1) != 0))
    return found[fresh], np.diff(fresh, append=len(found)), owner[fresh]


def _bands(texts: DataFrame, words: int, bands: int, rows: int, by_count: bool) -> DataFrame:
    """``doc_id``, ``id`` and the bands of each text's signature."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, data, offsets in text_slices(batch, most=1 << 19):
                found, often, owner = shingles(data, offsets[1:], words)
                weights = often if by_count else np.ones(len(often))
                signature = dart_signatures(found, weights.astype(np.float64), owner, len(docs), bands * rows).reshape(len(docs), bands, rows)
                whole = (signature != 0).all(axis=2)
                number = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(BASE)
                for i in range(rows):
                    number = scrambled(number + signature[:, :, i])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(whole.sum(axis=1))), pa.int32()), pa.array(number[whole].view(np.int64)))
                yield pa.RecordBatch.from_arrays([docs["doc_id"], docs["id"], lists], names=["doc_id", "id", "bands"])

    return texts.mapInArrow(signed, "doc_id long, id binary, bands array<long>")


def _shingle_sets(texts: DataFrame, words: int, by_count: bool) -> DataFrame:
    """``id`` and the shingles of each text as an array; with ``by_count`` the second and later ones of a kind count as kinds of their own."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, data, offsets in text_slices(batch):
                found, often, owner = shingles(data, offsets[1:], words)
                if by_count:
                    nth = np.arange(often.sum()) - np.repeat(np.cumsum(often) - often, often)
                    found, owner = scrambled(np.repeat(found, often) + nth.astype(np.uint64)), np.repeat(owner, often)
                upto = np.searchsorted(owner, np.arange(len(docs) + 1))
                lists = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array((found >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([docs["id"], lists], names=["id", "shingles"])

    return texts.mapInArrow(listed, "id binary, shingles array<int>")


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``id`` (a digest of the text) and ``text``, without nulls."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), F.unhex(F.md5(text)).alias("id"), text.alias("text"))


def _classes(texts: DataFrame, similarity: float, words: int, bands: int, rows: int, by_count: bool) -> DataFrame:
    """For each different text its ``id``, first ``doc_id``, number of ``copies`` and ``class``, named by one of the class's texts."""
    checkpoint_root(texts.sparkSession)
    different = _bands(texts, words, bands, rows, by_count).groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")).checkpoint()
    members = _members(different.select("id", F.explode("bands").alias("band")))
    pairs = _pairs(members).checkpoint()
    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(different.select("id", "doc_id"), "id")
    sets = _shingle_sets(texts.join(asked, ["id", "doc_id"]).dropDuplicates(["id"]), words, by_count).checkpoint()
    linked = linked_classes(_alike(pairs, sets, similarity)).checkpoint()
    apart = _apart(members, linked).checkpoint()
    if not apart.isEmpty():
        more = _alike(_pairs_apart(sets.join(apart, "id"), similarity), sets, similarity)
        linked = linked_classes(linked.select(F.col("id").alias("a"), F.col("class_id").alias("b")).union(more))
    joined = different.drop("bands").join(linked, "id", "left")
    return joined.select("id", "doc_id", "copies", F.coalesce("class_id", "id").alias("class"))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, words: int = SHINGLE, bands: int = BANDS, rows: int = ROWS, by_count: bool = False) -> DataFrame:
    """``doc_id``, ``class_id`` and ``copies`` (rows in the class) of every document; a class joins texts that are alike, directly or through others.

    Texts are alike if their sets of ``words``-word shingles have a Jaccard similarity of ``similarity`` or more; with ``by_count``
    shingles weigh as often as they occur.  ``class_id`` is the smallest ``doc_id`` of the class.  Equal texts are always one class,
    null counts as the empty text, and a missing id as the largest.
    """
    texts = _texts(docs)
    classes = _classes(texts, similarity, words, bands, rows, by_count)
    whole = classes.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("copies"))
    of_text = classes.select("id", "class").join(whole, "class").drop("class")
    return texts.select("doc_id", "id").join(of_text, "id").select(unkeyed(), F.nullif("class_id", F.lit(NO_ID)).alias("class_id"), "copies")


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY, words: int = SHINGLE) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of each class of near copies, one row for each class."""
    classes = _classes(_texts(docs), similarity, words, BANDS, ROWS, False)
    first = classes.groupBy("class").agg(F.min(F.struct("doc_id", "id")).alias("first")).select("first.*")
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("id"))
    return keyed.join(first, ["doc_id", "id"], "left_semi").dropDuplicates(["doc_id", "id"]).select("row.*")


def _members(banded: DataFrame) -> DataFrame:
    """The rows of ``banded`` whose ``band`` other texts have too, with the ``size`` of its bucket."""
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return banded.join(shared, "band").checkpoint()


def _pairs(members: DataFrame) -> DataFrame:
    """``a`` and ``b``: each text (``id``) with the central and a random one of each ``band`` that it shares."""
    degree = members.groupBy("id").agg(F.sum("size").alias("degree"))
    chosen = members.join(degree, "id").groupBy("band").agg(F.max_by("id", F.struct("degree", "id")).alias("centre"), F.min_by("id", F.xxhash64("band", "id")).alias("other"))
    pairs = members.join(chosen, "band").select("id", F.explode(F.array_distinct(F.array("centre", "other"))).alias("to")).where("id <> to")
    return pairs.select(F.least("id", "to").alias("a"), F.greatest("id", "to").alias("b")).distinct()


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose shingles are alike."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _apart(members: DataFrame, linked: DataFrame) -> DataFrame:
    """``id`` and ``class`` of all texts in buckets of three or more that hold several classes; in smaller ones all pairs are compared."""
    placed = members.where("size > 2").join(linked, "id", "left").select("band", "id", F.coalesce("class_id", "id").alias("class"))
    mixed = placed.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least <> most")
    return placed.join(mixed.select("band"), "band").select("id", "class").distinct()


def _pairs_apart(sets: DataFrame, similarity: float) -> DataFrame:
    """``a`` and ``b``: texts of different classes that can be alike, by the rarest of their ``shingles``.

    Of two alike texts, the smaller has one of its first ``n - 2 s n / (1 + s) + 1`` shingles among the first ``n - s n + 1`` of the
    larger, each with its own ``n``, in any order that all texts keep.  Frequencies by hash are enough for such an order.  Of the texts of a shingle that more than
    ``FEW`` have, only pairs that their bits do not rule out are given.
    """
    often = np.zeros(SLOTS, np.int64)
    for slot, count in sets.select(F.explode("shingles").alias("shingle")).groupBy(F.col("shingle").bitwiseAND(SLOTS - 1)).count().collect():
        often[slot] = count

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = batch["shingles"].value_lengths().to_numpy(), batch["shingles"].flatten().to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            found = found[np.lexsort((found, often[found & (SLOTS - 1)], owner))]
            place = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            long, short = (sizes - np.ceil(share * sizes - 1e-9) + 1 for share in (similarity, 2 * similarity / (1 + similarity)))
            kept = np.flatnonzero(place < long[owner])
            of = owner[kept]
            columns = [pa.array(found[kept]), batch["id"].take(pa.array(of)), batch["class"].take(pa.array(of)), pa.array(sizes[of].astype(np.int32)), pa.array(place[kept] < short[of])]
            yield pa.RecordBatch.from_arrays(columns, names=["shingle", "id", "class", "size", "early"])

    rows = sets.select("id", "class", "shingles").mapInArrow(first, "shingle int, id binary, class binary, size int, early boolean")
    weights = sets.groupBy("class").agg(F.count(F.lit(1)).alias("weight"))
    classes = rows.select("shingle", "class").distinct().join(weights, "class").groupBy("shingle")
    main = classes.agg(F.max(F.struct("weight", "class"))["class"].alias("main"), F.count(F.lit(1)).alias("classes")).where("classes > 1").drop("classes")
    rows = rows.join(main, "shingle").checkpoint()
    entry = F.struct("id", "class", "size", "early")
    groups = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), F.sum("size").alias("whole"), F.bool_or("early").alias("any")).where("any")
    few = rows.join(groups.where(F.col("texts") <= FEW).select("shingle"), "shingle")
    # Texts of the largest class of a shingle are compared with others only, never with each other.
    every = few.where("class <> main").select("shingle", entry.alias("x")).join(few.select("shingle", entry.alias("y")), "shingle")
    sizes = F.least("x.size", "y.size") >= similarity * F.greatest("x.size", "y.size") - 1e-9
    early = (F.col("x.early") & (F.col("x.size") <= F.col("y.size"))) | (F.col("y.early") & (F.col("y.size") <= F.col("x.size")))
    pairs = every.where((F.col("x.class") != F.col("y.class")) & sizes & early).select("x.id", F.col("y.id").alias("to"))
    many = rows.join(groups.where(F.col("texts") > FEW).select("shingle", F.greatest(F.lit(2), F.ceil(F.col("whole") / HALF)).cast("int").alias("parts")), "shingle")
    met = _cells(many).join(_bits(sets), "id").groupBy("shingle", "low", "high").applyInArrow(_meeting(similarity), "id binary, to binary")
    return pairs.union(met).select(F.least("id", "to").alias("a"), F.greatest("id", "to").alias("b")).distinct()


def _cells(many: DataFrame) -> DataFrame:
    """The texts of each shingle dealt into ``parts``, and each part into a cell (``low``, ``high``) with every other."""
    part = many.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    cells = part.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("part <> with")
    return cells.select("shingle", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "id", "class", "size", "early")


def _bits(sets: DataFrame) -> DataFrame:
    """``id`` and two to four ``bits`` for each of a text's shingles, each of which flips one.  So two texts differ in at least as many shingles as bits."""

    def flipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for found in batch["shingles"]:
                found = found.values.to_numpy()
                width = 64 << max(0, (len(found) - 1) // 32).bit_length()
                bits.append(np.packbits((np.bincount(found.view(np.uint32) % width, minlength=width) & 1).astype(bool)).tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(bits, pa.binary())], names=["id", "bits"])

    return sets.select("id", "shingles").mapInArrow(flipped, "id binary, bits binary")


def _meeting(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """A function that gives the pairs of a cell's texts, of different classes, that can be alike by their sizes and bits."""

    def meeting(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("size").combine_chunks()
        sizes, early = cell["size"].to_numpy(), cell["early"].to_numpy()
        label = cell["class"].combine_chunks().dictionary_encode().indices.to_numpy()
        bits = cell["bits"].to_pylist()
        wide, words = np.array([len(b) // 8 for b in bits]), np.frombuffer(b"".join(bits), np.uint64)
        begins = np.append(0, np.cumsum(wide))
        upto = np.searchsorted(sizes, sizes / similarity + 1e-9, "right")
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for width in np.unique(wide):
            first, last = np.searchsorted(wide, [width, width + 1])
            folded = []  # the bits of longer texts, as if they had been flipped in this width
            for w in np.unique(wide[first : upto[last - 1]]):
                of = np.searchsorted(wide, [w, w + 1])
                folded.append(np.bitwise_xor.reduce(words[slice(*begins[of])].reshape(-1, w // width, width), axis=1))
            folded = np.concatenate(folded)
            for x in first + np.flatnonzero(early[first:last]):
                near = np.arange(x + 1, upto[x])
                near = near[label[near] != label[x]]
                differ = np.bitwise_count(folded[near - first] ^ folded[x - first]).sum(axis=1)
                near = near[differ <= (sizes[near] + sizes[x]) * (1 - similarity) / (1 + similarity) + 1e-9]
                a.append(np.full(len(near), x))
                b.append(near)
        return pa.table({"id": cell["id"].take(pa.array(np.concatenate(a))), "to": cell["id"].take(pa.array(np.concatenate(b)))})

    return meeting


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies to which every document belongs; shingles weigh as often as they occur."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"), by_count=True)
