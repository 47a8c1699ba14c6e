"""Gapless row numbers for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str, pieces: int = 256, piece: Column | None = None) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps for the rows that share ``keys`` (which are never null).

    A group is dealt by a hash of the first column of ``order`` into ``pieces``, and its rows are numbered piece after piece, so that
    a group with most of the rows is still numbered by many tasks.  Rows that are equal in ``order`` may change places.
    With ``piece``, a number that never falls along ``order``, the numbers follow ``order`` over the whole group.
    """
    dealt = df.withColumn("_piece", F.pmod(F.xxhash64(order[0]), F.lit(pieces)).cast("int") if piece is None else piece)
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys, "_piece").agg(F.count(F.lit(1)).alias("_rows"))
    starts = starts.select(*keys, "_piece", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*keys, "_piece").orderBy(*order))
    counted = dealt.withColumn("_in_piece", within - 1).join(starts, [*keys, "_piece"])
    return counted.withColumn(name, F.col("_start") + F.col("_in_piece")).drop("_piece", "_start", "_in_piece")
