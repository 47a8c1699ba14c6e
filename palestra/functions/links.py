"""Classes of rows that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palestra.workspace import checkpoint_root


def _least(links: DataFrame) -> DataFrame:
    """``a`` and ``least``: the smallest number among each row and its partners."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def linked_classes(links: DataFrame) -> DataFrame:
    """``id`` and ``class_id``, the smallest id of the class, for every id in ``links`` (columns ``a`` and ``b``, of one integer type).

    Links move towards the smallest ids step by step: each row first hands its larger partners to its smallest one, then its
    smaller partners.  Chains shrink by more than half each time, and the number of links never grows.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("class_id")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        larger = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = _least(larger)
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
