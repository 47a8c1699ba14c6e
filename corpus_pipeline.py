"""The corpus pipeline: from raw documents to shards for training.

Poor texts go, one document of each class of near copies stays, documents that hold benchmark items go, the sources are put in a mixed
order, and the rows are cut into shards.  Each stage is a function ``(spark, docs, root) -> DataFrame`` that works on all rows which the
stage before it kept; ``root`` holds the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palestra.llm import contamination, mixing, near_copies, quality, sharding
from palestra.llm.ranks import numbered
from palestra.workspace import new_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.without_poor_texts(docs, spark.read.parquet(f"{root}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_copies.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return contamination.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The rows with their ``position`` in the mix, in its order."""
    return mixing.mix_sources(docs, "source", "doc_id").orderBy("position")


def cut_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mixed rows in shards by language, source and length, whose slots follow the mix; ``position`` puts all shards back into its order."""
    columns = ["lang", "source", "n_chars"]
    placed = sharding.hilbert_shards(docs.select(*columns, "position"), columns, ["position"]).drop("slot")
    slots = numbered(placed, ["shard"], ["position"], "slot", piece=F.expr("position div 10000"))
    return docs.drop("curve", "shard", "slot").join(slots.select("position", "curve", "shard", "slot"), "position")


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_each),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_by_source),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``root``, each written as Parquet and read again by the next."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
