"""Backups and point-in-time restore: restore equals direct replay, and re-runs rewrite nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from palestra.operators import recovery as rec
from palestra.plans import changes
from palestra.sources.tables import  Tables
from tests.oracle import assert_same

# Sunday midnight (a full backup), a Monday midnight (a differential), just before and at the
# first export of a day, an export hour, and after the last export of a day
TIMES = ["2024-01-14 00:00:00", "2024-01-15 00:00:00", "2024-01-17 06:59:59", "2024-01-17 07:00:00",
         "2024-01-17 15:30:00", "2024-01-19 22:00:01", "2024-06-30 23:59:59"]


def test_log_read_opens_only_cuts_after_the_base(spark, odd, tmp_path):
    t = Tables(spark, odd)
    root = str(tmp_path / "backups")
    rec.write_log_batches(t.change_log, root)
    log = rec.read_log(spark, root, "2024-01-15 00:00:00", "2024-01-17 15:30:00")
    opened = {os.path.basename(os.path.dirname(f)).split("=", 1)[1] for f in log.inputFiles()}
    cuts = sorted(n.split("=", 1)[1] for n in os.listdir(f"{root}/log") if n.startswith("cut_at="))
    # cuts after the base, up to the first existing cut at or after the restore time
    tail = [c for c in cuts if c >= "2024-01-17T15-30-00"][:1]
    assert opened == {c for c in cuts if "2024-01-15T00-00-00" < c < "2024-01-17T15-30-00"} | set(tail)
    want = (t.change_log.dropDuplicates(["seq"])
            .where((F.col("ts") > F.lit("2024-01-15 00:00:00").cast("timestamp_ntz"))
                   & (F.col("ts") <= F.lit("2024-01-17 15:30:00").cast("timestamp_ntz"))))
    assert_same(log.select(*want.columns), want.toPandas(), ["seq"])


def test_rerun_rewrites_no_finished_batch(spark, odd, tmp_path):
    t = Tables(spark, odd)
    root = str(tmp_path / "backups")
    first = rec.write_log_batches(t.change_log, root, through="2024-03-01 00:00:00")
    assert first
    before = {p: sorted((f, os.path.getmtime(os.path.join(p, f))) for f in os.listdir(p)) for p in first}
    again = rec.write_log_batches(t.change_log, root, through="2024-03-01 00:00:00")
    assert again == []
    assert before == {p: sorted((f, os.path.getmtime(os.path.join(p, f))) for f in os.listdir(p)) for p in first}
    # a later run adds only the newer cuts, and every distinct change is saved exactly once
    rec.write_log_batches(t.change_log, root)
    saved = spark.read.parquet(f"{root}/log")
    assert saved.count() == saved.select("seq").distinct().count() == t.change_log.select("seq").distinct().count()


def _log(spark, *rows):
    """Made-up member changes: (seq, ts) and, for others than updates of member 1, member_id and op."""
    full = [(r[0], *(r[2:] or (1, "U")), f"name {r[0]}", None, "monthly", "active", None, r[1]) for r in rows]
    df = spark.createDataFrame(full, "seq long, member_id long, op string, full_name string, email string, plan string, status string, balance decimal(18,2), t string")
    return df.select("seq", F.col("t").cast("timestamp_ntz").alias("ts"), "member_id", "op", "full_name", "email", "plan", "status", "balance")


def test_many_tasks_write_the_cuts(spark, odd, tmp_path):
    rec.write_log_batches(Tables(spark, odd).change_log, str(tmp_path))
    files = [(f.parent.name, f.name.split("-")[1]) for f in tmp_path.glob("log/cut_at=*/part-*.parquet")]
    assert len({cut for cut, _ in files}) == len(files)
    assert len({task for _, task in files}) > 1


def test_two_exports_within_an_hour_and_a_late_change_lose_nothing(spark, tmp_path):
    root, all_of_it = str(tmp_path), ("2024-03-04 00:00:00", "2024-03-05 00:00:00")
    first = [(1, "2024-03-04 09:10:00"), (2, "2024-03-04 10:20:00")]
    assert len(rec.write_log_batches(_log(spark, *first), root, through="2024-03-04 10:30:00")) == 1
    second = [*first, (3, "2024-03-04 10:40:00")]
    assert len(rec.write_log_batches(_log(spark, *second), root, through="2024-03-04 11:00:00")) == 1
    late = [*second, (4, "2024-03-04 09:30:00")]
    for _ in range(2):
        assert rec.write_log_batches(_log(spark, *late), root, through="2024-03-04 11:05:00") == []
    assert spark.read.parquet(f"{root}/late").count() == 1
    assert sorted(r.seq for r in rec.read_log(spark, root, *all_of_it).collect()) == [1, 2, 3, 4]
    assert [r.seq for r in rec.read_log(spark, root, "2024-03-04 09:15:00", "2024-03-04 10:30:00").orderBy("seq").collect()] == [2, 4]
