"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents form blocks, and block ``j`` of a source with weight ``w`` may go out from slot
``floor((j - 1) / w)`` on and must be out by slot ``ceil(j / w)``.  Filling each slot with the open block whose deadline
comes first keeps every source within one block of its share at every point of the mix.

Weights are whole numbers of slots in a cycle.  After a cycle every source has exactly its share, so one cycle is planned and
repeats without any drift, however long the table is.  A source that has run out is passed over, and the others keep their proportions.
The plan's size depends on the weights and the number of sources alone; placing the documents is a join.
"""

from __future__ import annotations

from fractions import Fraction
from heapq import heappop, heappush
from math import lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranks import numbered

#: Slots of the longest cycle, unless there are more sources.  Weights that need a longer one are rounded to so many parts.
CYCLE = 1 << 16


def slots_per_cycle(weights: dict[str, float], cycle: int = CYCLE) -> dict[str, int]:
    """How many slots of a cycle each source gets: exactly in proportion to the weights if ``cycle`` slots are enough for that.

    Otherwise shares are rounded by largest remainder to parts of ``cycle``, or of four times the number of sources if that is more, with one part at least.
    """
    exact = {s: Fraction(w) for s, w in weights.items()}
    scale = lcm(*[w.denominator for w in exact.values()])
    if sum(exact.values()) * scale <= cycle:
        return {s: int(w * scale) for s, w in exact.items()}
    cycle = max(cycle, 4 * len(weights))
    whole = sum(exact.values())
    shares = {s: float(cycle * w / whole) for s, w in exact.items()}
    slots = {s: max(1, int(x)) for s, x in shares.items()}
    over = sum(slots.values()) - cycle
    by_rest = sorted((s for s in slots if over < 0 or slots[s] > 1), key=lambda s: (slots[s] - shares[s], s), reverse=over > 0)
    while over:
        for s in by_rest[: abs(over)]:
            slots[s] += 1 if over < 0 else -1
        over = sum(slots.values()) - cycle
        by_rest = [s for s in by_rest if slots[s] > 1]
    return slots


def one_cycle(slots: dict[str, int]) -> list[str]:
    """The source of each slot: of the blocks released, the one with the earliest deadline goes first."""
    cycle, order = sum(slots.values()), []
    waiting = {0: [(s, 1) for s in sorted(slots)]}
    ready: list[tuple[int, str, int]] = []
    for slot in range(cycle):
        for s, j in waiting.pop(slot, ()):
            heappush(ready, (-(-j * cycle // slots[s]), s, j))
        _, s, j = heappop(ready)
        order.append(s)
        if j < slots[s]:
            waiting.setdefault(max(j * cycle // slots[s], slot + 1), []).append((s, j + 1))
    return order


def mix_sources(df: DataFrame, source: str, key: str, weights: dict[str, float] | None = None, block: int = 4, cycle: int = CYCLE) -> DataFrame:
    """Add ``position``: every row's place in a mix of the sources by ``weights``.

    Sorted by ``position``, which has no gaps, each source keeps within one block of its share for as long as all sources last.
    ``weights``, all above zero, defaults to the square root of each source's size, which lifts small sources; a source without a weight
    gets the smallest one given, and rows with a null source form a source of their own.  No row is dropped or repeated.
    Within a source rows follow a hash of ``key``, ``block`` rows to a block.  A column ``position`` in ``df`` is replaced.
    """
    spark, name = df.sparkSession, F.col(source).cast("string")
    name = F.when(name.isNull(), F.lit("null")).otherwise(F.concat(F.lit("="), name))
    rows = df.select(F.struct(*[c for c in df.columns if c != "position"]).alias("row"), name.alias("source"), F.col(key).alias("key"))
    sizes = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    least = min(weights.values()) if weights else 0
    slots = slots_per_cycle({s: weights.get(s[1:], least) if weights else n**0.5 for s, n in sizes.items()}, cycle) if sizes else {}
    turns, seen = [], dict.fromkeys(slots, 0)
    for place, s in enumerate(one_cycle(slots)):
        turns.append((s, seen[s], place, slots[s]))
        seen[s] += 1
    turns = spark.createDataFrame(turns, "source string, turn long, place long, per_cycle long")

    per_cycle = F.broadcast(turns.where("turn = 0").select("source", "per_cycle"))
    ranked = numbered(rows, ["source"], ["key"], "rank").join(per_cycle, "source")
    ranked = ranked.withColumns({"turn": F.expr(f"rank div {block} % per_cycle"), "cycle": F.expr(f"rank div {block} div per_cycle")})
    slot = F.expr(f"(cycle * {max(1, sum(slots.values()))} + place) * {block} + rank % {block}")
    placed = ranked.join(turns.drop("per_cycle"), ["source", "turn"]).select("row", slot.alias("slot"), F.lit(0).alias("all"))
    return numbered(placed, ["all"], ["slot"], "position", piece=F.expr("slot div 10000")).select("row.*", "position")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the training order, with its source."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs, "source", "doc_id")
