"""Counts of smaller values hold however the sorted rows are cut into partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from palestra.functions.ordered import count_below


def test_counts_do_not_depend_on_how_adaptive_execution_merges_partitions(spark):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(0, 200_000, 1, 16).select((F.col("id") * 7919 % 200_000).alias("v"), F.lit(1).alias("w"), F.sha2(F.col("id").cast("string"), 512).alias("wide"))
        counted = count_below(rows, "v", "w", "below")
        n, right, _ = counted.agg(F.count(F.lit(1)), F.count_if(F.col("below") == F.col("v")), F.max("wide")).first()
        assert n == right == 200_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
