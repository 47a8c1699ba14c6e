"""Collocations: phrases whose words stand together far more often than chance would have it, mined with weighted acyclic automata.

Each task sorts the word sequences of its texts and builds a count transducer from them: an acyclic automaton whose states are phrases, whose
arcs are words, and whose output is how often a phrase occurs.  One sequence of up to five words starts at each word, and
the weight of a phrase is the sum over all sequences that begin with it, so shorter phrases need no entries of their own.

The sorted space of sequences is cut into ranges of like weight, and the automata of all tasks are united range by range.  A cut may run
through the sequences of a frequent phrase, so even one that most documents hold is spread over many tasks; the few phrases on both sides of a cut
are summed up afterwards.  What the parts of a phrase weigh is then looked up by joins with the united counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palestra.workspace import checkpoint_root

from .fingerprints import BASE, OF_BYTE, Prints, pieces_for, scrambled, text_slices
from .vocabulary import runs, strings

WORDS = 5
LEAST = 100
MOST = 2000
#: Bytes of text whose sequences one task unites, and how many sampled sequences decide where its range ends.
RANGE, SAMPLES = 24 << 20, 20
#: Words are counted in so many groups to tell the rare ones; a power of two.
SLOTS = 1 << 22

#: Words that are more than one in so many are known to all tasks; there can't be more of them than this.
USUAL = 1 << 20
#: Words whose sequences one automaton takes in before it is sent.
TOGETHER = 1_500_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
STOP = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
BLANK = np.isin(np.arange(256), [*b" \t"])


def language_words(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """All words of some texts: where they start and end, a label that tells words and languages apart, the language, and the piece of text between stops."""
    starts, ends = runs(~(STOP | BLANK)[data], offsets)
    text = np.searchsorted(offsets[1:], starts, "right")
    langs = rows["lang"].dictionary_encode()
    seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()], np.uint64)
    lang = langs.indices.to_numpy()[text]
    labels = scrambled(Prints(OF_BYTE[data]).of(starts, ends) + seeds[lang]) | np.uint64(1)
    return starts, ends, labels, lang, np.cumsum(STOP[data])[starts] + text


def sequences(labels: np.ndarray, piece: np.ndarray, words: int) -> np.ndarray:
    """For each word the labels from it on, up to ``words``; zeros follow where its piece ends or a label is zero."""
    found = np.zeros((len(labels), words), labels.dtype)
    found[:, 0] = labels
    for k in range(1, words):
        on = (piece[k:] == piece[:-k]) & (found[:-k, k - 1] != 0) if k < len(labels) else np.empty(0, bool)
        found[: len(on), k] = np.where(on, labels[k:], 0)
    return found


class CountTransducer:
    """How often each sequence of words occurs.  Sequences are sorted ``paths``, so a state of the automaton is a run of paths that begin alike."""

    def __init__(self, paths: np.ndarray, counts: np.ndarray):
        """``paths`` are rows of whole numbers, with zeros behind their ends; they may repeat and come in any order."""
        bits, keys = max(1, int(paths.max(initial=0)).bit_length()), []
        for first in range(0, paths.shape[1], 63 // bits):
            key = np.zeros(len(paths), np.int64)
            for column in paths[:, first : first + 63 // bits].T:
                key = (key << bits) | column
            keys.append(key)
        order = np.lexsort(keys[::-1])
        paths, counts = paths[order], counts[order]
        same = np.ones(max(0, len(paths) - 1), bool)
        shared = np.zeros(len(paths), np.uint8)
        for column in paths.T:
            same &= column[1:] == column[:-1]
            shared[1:] += same
        first = np.flatnonzero(shared < paths.shape[1])
        #: Each different path, and how many words it shares with the one before.
        self.paths, self.shared = paths[first], shared[first]
        self.counts = np.add.reduceat(counts, first) if len(first) else counts

    def states(self, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The phrases of so many ``words``, how often each occurs, and whether its paths are the first or the last ones."""
        first = np.flatnonzero(self.shared < words)
        edge = np.isin(np.arange(len(first)), [0, len(first) - 1])
        phrases, sums = self.paths[first, :words], np.add.reduceat(self.counts, first) if len(first) else first
        real = phrases[:, -1] != 0
        return phrases[real], sums[real], edge[real]

    def place(self, path: list[int]) -> int:
        """Where ``path`` stands among the paths or would stand."""
        low, high = 0, len(self.paths)
        for k, label in enumerate(path):
            column = self.paths[low:high, k]
            low, high = low + int(np.searchsorted(column, label)), low + int(np.searchsorted(column, label, "right"))
            if low == high:
                break
        return low

    def packed(self, begin: int, end: int, labels: np.ndarray, usual: np.ndarray) -> tuple[bytes, ...]:
        """The paths from ``begin`` to ``end`` without what they share; number ``i`` stands for ``labels[i]``.  Of ``usual`` labels only the places go along."""
        paths, shared = self.paths[begin:end], self.shared[begin:end].copy()
        shared[0] = 0
        sizes = (paths != 0).sum(axis=1).astype(np.uint8)
        own = (np.arange(paths.shape[1]) >= shared[:, None]) & (paths != 0)
        used, arcs = np.unique(paths[own], return_inverse=True)
        at = np.searchsorted(usual, labels[used])
        short = usual[np.minimum(at, len(usual) - 1)] == labels[used] if len(usual) else np.zeros(len(used), bool)
        places = np.diff(at[short], prepend=0).astype(np.uint32)
        return tuple(map(squeezed, (places, labels[used][~short], shared * 16 + sizes, arcs.astype(np.uint16 if len(used) <= 1 << 16 else np.uint32), self.counts[begin:end].astype(np.uint32))))


PACKED = "piece int, usual binary, labels binary, sizes binary, arcs binary, counts binary"


def squeezed(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def unsqueezed(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)


def unpacked(rows: list[dict], words: int, usual: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The paths of all packed rows, their counts, and the labels that the numbers in them stand for."""
    own_labels = [np.sort(np.append(usual[np.cumsum(unsqueezed(row["usual"], np.uint32))], unsqueezed(row["labels"], np.uint64))) for row in rows]
    labels, every = np.unique(np.concatenate([np.zeros(1, np.uint64), *own_labels])), []
    for row, own in zip(rows, own_labels):
        sizes, number = unsqueezed(row["sizes"], np.uint8), np.searchsorted(labels, own).astype(np.int32)
        arcs = number[unsqueezed(row["arcs"], np.uint16 if len(own) <= 1 << 16 else np.uint32)]
        shared, sizes = (sizes >> 4).astype(np.int32), (sizes & 15).astype(np.int32)
        begin, at, paths = np.cumsum(sizes - shared) - sizes, np.arange(len(sizes)), np.zeros((len(sizes), words), np.int32)
        for k in range(words):
            fresh = np.maximum.accumulate(np.where(shared <= k, at, 0))  # the last path that differs here
            real = sizes[fresh] > k
            paths[real, k] = arcs[begin[fresh[real]] + k]
        every.append((paths, unsqueezed(row["counts"], np.uint32).astype(np.int64)))
    return *map(np.concatenate, zip(*every)), labels


def counted_words(docs: DataFrame, words: int, share: float) -> DataFrame:
    """``lang``, ``word``, ``label`` and ``n`` of every word; and, in rows of their own, a random ``share`` of all sequences as ``sample``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                data = LOWER[data]
                starts, ends, labels, lang, piece = language_words(rows, data, offsets)
                _, first, count = np.unique(labels, return_index=True, return_counts=True)
                names = rows["lang"].dictionary_encode().dictionary
                chance = scrambled(labels + np.arange(len(labels), dtype=np.uint64) * np.uint64(BASE)) >> np.uint64(11)
                sample = sequences(labels, piece, words)[chance < share * (1 << 53)].view(np.int64)
                for columns, size in (([names.take(pa.array(lang[first])), strings(data, starts[first], ends[first]), pa.array(labels[first].view(np.int64)), pa.array(count), None], len(first)), ([None, None, None, pa.array(np.ones(len(sample), np.int64)), pa.array(list(sample), pa.list_(pa.int64()))], len(sample))):
                    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                    yield pa.RecordBatch.from_arrays([pa.nulls(size, t) if c is None else c for c, t in zip(columns, kinds)], names=["lang", "word", "label", "n", "sample"])

    schema = "lang string, word string, label long, n long, sample array<long>"
    return docs.mapInArrow(counted, schema).groupBy("lang", "word", "label", "sample").agg(F.sum("n").alias("n"))


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The labels of the words of many texts, about ``TOGETHER`` at a time, and the piece of text that each is in."""
    some, count, last = [], 0, 0
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            _, _, labels, _, piece = language_words(rows, LOWER[data], offsets)
            some.append((labels, piece + last))
            count, last = count + len(labels), last + len(data) + len(offsets)
            if count >= TOGETHER:
                yield tuple(map(np.concatenate, zip(*some)))
                some, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*some)))


def frequent_phrases(docs: DataFrame, common: np.ndarray, usual: np.ndarray, cuts: np.ndarray, words: int, least: int) -> DataFrame:
    """``labels`` and ``a`` of the phrases of two to ``words`` words that occur ``least`` times.

    ``common`` tells for each slot of labels if any word of it can be frequent, ``usual`` are the sorted labels of the most frequent words, and ``cuts`` the sorted sequences at
    which ranges begin.
    """
    sent = docs.sparkSession.sparkContext.broadcast((np.packbits(common), usual, cuts))

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, usual, cuts = np.unpackbits(sent.value[0]).view(bool), *sent.value[1:]
        for labels, piece in gathered(batches):
            labels, number = np.unique(np.append(np.uint64(0), labels), return_inverse=True)
            number = np.where(common[slot_of(labels)], np.arange(len(labels)), 0).astype(np.int32)[number[1:]]
            paths = sequences(number, piece, words)
            paths = paths[paths[:, 0] != 0]
            if not len(paths):
                continue
            one = CountTransducer(paths * 2, np.ones(len(paths), np.int64))  # odd numbers are left for labels in between
            at = np.searchsorted(labels, cuts)
            known = labels[np.minimum(at, len(labels) - 1)] == cuts
            ends = [0, *[one.place(cut) for cut in np.where(known, at * 2, at * 2 - 1).tolist()], len(one.paths)]
            one.paths >>= 1
            full = [k for k in range(len(ends) - 1) if ends[k + 1] > ends[k]]
            columns = zip(*[one.packed(ends[k], ends[k + 1], labels, usual) for k in full])
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *[pa.array(c, pa.binary()) for c in columns]], names=["piece", "usual", "labels", "sizes", "arcs", "counts"])

    def united(table: pa.Table) -> pa.Table:
        paths, counts, labels = unpacked(table.to_pylist(), words, sent.value[1])
        whole, found = CountTransducer(paths, counts), []
        for size in range(2, words + 1):
            phrases, sums, edge = whole.states(size)
            kept = (sums >= least) | edge  # other ranges may hold more of a phrase at the edge
            found += zip(labels[phrases[kept]].view(np.int64).tolist(), sums[kept].tolist())
        return pa.table({"labels": pa.array([f[0] for f in found], pa.list_(pa.int64())), "a": pa.array([f[1] for f in found], pa.int64())})

    ranges = docs.mapInArrow(built, PACKED).groupBy("piece").applyInArrow(united, "labels array<long>, a long")
    return ranges.groupBy("labels").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def slot_of(labels: np.ndarray) -> np.ndarray:
    return (labels >> np.uint64(1)) & np.uint64(SLOTS - 1)


def collocations(docs: DataFrame, words: int = WORDS, least: int = LEAST, most: int = MOST, within: int = 100) -> DataFrame:
    """The ``most`` strongest collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are cut at blanks and tabs, phrases don't go over stops and line breaks, and A to Z count in lower case.  A phrase of two to ``words`` words that occurs
    ``a`` times, at least ``least``, is cut in two where ``score``, the whole part of ``1000 a n / (l r)``, is lowest: ``l`` and ``r`` are how often its parts occur, ``n`` is the number of
    words in the language.  A phrase goes if a longer one that contains it occurs ``within`` percent as often.  Null texts are empty and a missing ``lang`` is ``und``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = pieces_for(docs, RANGE)
    counted = counted_words(docs, words, 6 * SAMPLES * ranges / max(size, 1)).checkpoint()
    every = counted.where("sample is null").drop("sample")
    frequent = every.where(F.col("n") >= least)

    slot = F.shiftrightunsigned("label", 1).bitwiseAND(SLOTS - 1)
    common = np.zeros(SLOTS, bool)
    blocks = frequent.groupBy(F.shiftright(slot, 5).alias("block")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(label, 1) & 31 as int))")).alias("bits")).collect()
    for block, bits in blocks:
        common[block * 32 : block * 32 + 32] = [bits >> i & 1 for i in range(32)]
    sample = np.array([r[0] for r in counted.where("sample is not null").select("sample").collect()], np.int64).view(np.uint64).reshape(-1, words)
    sample = sample * np.logical_and.accumulate(common[slot_of(sample)] & (sample != 0), axis=1)
    sample = np.unique(sample[sample[:, 0] != 0], axis=0)
    total = every.agg(F.sum("n")).first()[0] or 0
    usual = np.sort(np.array([r[0] for r in frequent.where(F.col("n") >= total / USUAL).select("label").collect()], np.int64).view(np.uint64))
    phrases = frequent_phrases(docs, common, usual, sample[:: max(1, len(sample) // ranges)][1:], words, least).checkpoint()

    length, part = F.size("labels"), lambda first, count: F.slice("labels", first, count)
    single = F.expr("transform(words, x -> x.word)")
    named = phrases.select("*", F.posexplode("labels").alias("at", "label")).join(frequent.select("label", "lang", "word"), "label")
    named = named.groupBy("labels", "a", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words")).select("labels", "a", "lang", F.array_join(single, " ").alias("phrase"))
    named = named.join(every.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
    longer = phrases.where(length > 2).select(F.col("a").alias("longer"), F.explode(F.array(part(1, length - 1), part(2, length - 1))).alias("labels"))
    named = named.join(longer.groupBy("labels").agg(F.max("longer").alias("longer")), "labels", "left").where(f"longer is null or 100 * longer < {within} * a")

    parts = phrases.union(frequent.select(F.array("label"), "n"))
    cut = named.drop("longer").withColumn("k", F.explode(F.sequence(F.lit(1), length - 1)))
    cut = cut.withColumns({"left": part(1, F.col("k")), "right": part(F.col("k") + 1, length)})
    cut = cut.join(parts.select(F.col("labels").alias("left"), F.col("a").alias("l")), "left").join(parts.select(F.col("labels").alias("right"), F.col("a").alias("r")), "right")
    exact = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "n", "l", "r")}
    score = F.expr(f"(1000 * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least")).select("lang", "phrase", "a", "n", "least.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return scored.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of all documents by language."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
