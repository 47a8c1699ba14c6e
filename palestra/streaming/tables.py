"""Tables that streaming sinks merge micro-batches into.

Parquet files cannot be updated in place, so every commit writes a new folder named after the micro-batch id.
Re-running a micro-batch after a failure rewrites the same folder, so a restart neither loses nor repeats updates.

* :class:`SnapshotTable` keeps the whole (small) table in each version: ``<path>/v=<batch>``.
* :class:`MergedTable` takes in only the rows of each micro-batch, and readers merge them.  Now and then
  the merged table is written out whole (``<path>/whole=<batch>``), and readers start from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from palestra.sources.storage import is_complete, list_children


def _version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in list_children(spark, folder) if n.startswith("v="))


class SnapshotTable:
    """A small table rewritten whole at each commit."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _latest(self, before: int | None) -> int | None:
        done = [v for v in _version_numbers(self.spark, self.path)
                if (before is None or v < before) and is_complete(self.spark, f"{self.path}/v={v}")]
        return max(done) if done else None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (older than ``before`` when given); empty if none."""
        v = self._latest(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={v}")

    def commit(self, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/v={version}")


class MergedTable:
    """A large table to which each micro-batch adds rows; ``merge`` turns all rows added into those that count.

    ``merge`` must give the same result when rows that it has merged before are merged again with later ones.  Folders older than the last
    whole table are no longer read; the storage's retention rules may remove them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], whole_every: int = 64):
        self.spark, self.path, self.schema, self.merge, self.whole_every = spark, path.rstrip("/"), schema, merge, whole_every

    def _folders(self, before: int) -> list[str]:
        found = [n.split("=", 1) for n in list_children(self.spark, self.path) if is_complete(self.spark, f"{self.path}/{n}")]
        whole = max((int(v) for kind, v in found if kind == "whole" and int(v) < before), default=None)
        added = sorted(int(v) for kind, v in found if kind == "v" and int(v) < before and (whole is None or int(v) > whole))
        return [f"{self.path}/v={v}" for v in added] + ([f"{self.path}/whole={whole}"] if whole is not None else [])

    def rows(self, before: int = 1 << 62) -> DataFrame:
        """The rows added by micro-batches older than ``before``, not merged yet."""
        folders = self._folders(before)
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self, before: int = 1 << 62) -> DataFrame:
        return self.merge(self.rows(before)).select(*self.schema.fieldNames())

    def add(self, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/v={version}")
        if version % self.whole_every == self.whole_every - 1:
            self.read(version + 1).write.mode("overwrite").parquet(f"{self.path}/whole={version}")
