"""Order-dependent computations that stay balanced when one key is huge.

A window ``PARTITION BY key ORDER BY t`` sends every row of a key to one
task.  Gym data has such hot keys: the walk-in account, an invoice series,
a busy staff login.  The helpers below split each key into *blocks* --
consecutive slices of the order, for instance one day of events or a range
of 65,536 sequence numbers -- run the window per ``(key, block)``, and then
stitch blocks together through one summary row per block.  Only the
summaries (a few rows per block) meet in a per-key window, so no task ever
holds more than one block of raw rows.

``block`` must never decrease along the order within a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palestra.workspace import checkpoint_root

_BLK = "_blk"


def _cols(names):
    return [F.col(c) for c in names]


def neighbor(df: DataFrame, keys: list[str], order: list[str], carry: list[str], block: Column,
             name: str, direction: str = "prev") -> DataFrame:
    """Add ``name``: a struct of ``carry`` taken from the previous (or next) row of the same keys.

    Rows are ordered by ``order`` (which should be unique within the keys).
    Keys must be non-null.  The first (or last) row gets NULL.
    """
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    ordering = F.struct(*_cols(order))
    d = df.withColumn(_BLK, block)
    w = Window.partitionBy(*keys, _BLK).orderBy(*_cols(order))
    fn = F.lag if direction == "prev" else F.lead
    d = d.withColumn(name, fn(payload).over(w))
    pick = F.max_by if direction == "prev" else F.min_by
    edges = d.groupBy(*keys, _BLK).agg(pick(payload, ordering).alias("_edge"))
    wb = Window.partitionBy(*keys).orderBy(_BLK)
    edges = edges.select(*keys, _BLK, fn("_edge").over(wb).alias("_from_block"))
    d = d.join(edges, [*keys, _BLK], "left")
    return d.withColumn(name, F.coalesce(F.col(name), F.col("_from_block"))).drop(_BLK, "_from_block")


def running(df: DataFrame, keys: list[str], order: list[str], value: Column, block: Column,
            name: str, how: str = "sum") -> DataFrame:
    """Add ``name``: the running ``sum``, ``max`` or ``last`` non-null ``value`` up to each row.

    The running value includes the row itself.  ``how='last'`` carries the
    most recent non-null value forward.
    """
    d = df.withColumn("_v", value).withColumn(_BLK, block)
    upto = Window.partitionBy(*keys, _BLK).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    if how == "sum":
        d = d.withColumn(name, F.sum("_v").over(upto))
        summary = d.groupBy(*keys, _BLK).agg(F.sum("_v").alias("_b"))
        summary = summary.select(*keys, _BLK, F.sum("_b").over(before).alias("_in"))
        combine = F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    elif how == "max":
        d = d.withColumn(name, F.max("_v").over(upto))
        summary = d.groupBy(*keys, _BLK).agg(F.max("_v").alias("_b"))
        summary = summary.select(*keys, _BLK, F.max("_b").over(before).alias("_in"))
        combine = F.greatest(F.col(name), F.col("_in"))
    elif how == "last":
        d = d.withColumn(name, F.last("_v", ignorenulls=True).over(upto))
        ordering = F.when(F.col("_v").isNotNull(), F.struct(*_cols(order)))
        summary = d.groupBy(*keys, _BLK).agg(F.max_by("_v", ordering).alias("_b"))
        summary = summary.select(*keys, _BLK, F.last("_b", ignorenulls=True).over(before).alias("_in"))
        combine = F.coalesce(F.col(name), F.col("_in"))
    else:
        raise ValueError(f"unknown running aggregate {how!r}")
    d = d.join(summary, [*keys, _BLK], "left")
    return d.withColumn(name, combine).drop("_v", _BLK, "_in")


def count_below(df: DataFrame, value: str, weight: str, name: str) -> DataFrame:
    """Add ``name``: the total ``weight`` of rows whose ``value`` is strictly smaller.

    ``df`` must hold distinct values (for instance a ``groupBy(value).count()``).
    The global order comes from a range-partitioned sort; each partition's
    rows are numbered in order, partition totals are summed in partition
    order (one row per partition), and a window per sorted partition adds
    the rest.  No single task ever sees more than one range partition.
    """
    checkpoint_root(df.sparkSession)
    # Both uses below must see the same cuts, which a second sort might place elsewhere.
    s = df.orderBy(value).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    s = s.withColumn("_part", F.shiftright("_mid", 33))
    totals = s.groupBy("_part").agg(F.sum(weight).alias("_tot"))
    totals = totals.select("_part", F.coalesce(
        F.sum("_tot").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_in", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    s = s.join(F.broadcast(totals), "_part")
    return s.withColumn(name, (F.col("_offset") + F.col("_in")).cast("bigint")).drop(
        "_mid", "_part", "_in", "_offset")
