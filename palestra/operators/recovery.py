"""Backups of the members table: weekly full snapshots, daily differentials, hourly log exports,
point-in-time restore and the recovery-point check.

Backups are ordinary Parquet folders:

* ``<root>/full/taken_at=<T>``              the whole table at T (plus ``snapshot_at``), with
  deleted members kept as ``removed`` rows so their never-logged columns survive
* ``<root>/diff/full_at=<F>/diff_at=<T>``  rows inserted, updated or deleted between F and T, and
  those for which only the deciding change is another one
* ``<root>/log/cut_at=<T>``                 the change-log rows saved by the export at T
* ``<root>/late``                           rows that reached the log after the export of their cut

A folder that finished writing is never rewritten, so re-running a backup
job leaves earlier backups untouched.  Restore reads only the snapshot,
differential and log folders it needs, picking log cuts by folder name.
Backups keep the sequence number that decided each row, so a restore equals a replay
of the log even where its times run backwards.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palestra.functions.columns import wall_clock
from palestra.functions.dedup import distinct_changes
from palestra.operators.changes import DECIDED_BY, LOG_EXPORT_HOURS, REMOVED, apply_latest, latest_changes, log_cut
from palestra.sources.storage import is_complete, list_children, read_texts, write_text
from palestra.sources.tables import MEMBER_COLUMNS, SCHEMAS

_FMT = "%Y-%m-%dT%H-%M-%S"


def stamp(t: dt.datetime) -> str:
    """Folder-name form of a backup time."""
    return t.strftime(_FMT)


def parse_stamp(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, _FMT)


def as_datetime(t) -> dt.datetime:
    return t if isinstance(t, dt.datetime) else dt.datetime.fromisoformat(str(t))


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a finished write is already there; True if written."""
    if is_complete(df.sparkSession, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def snapshot_full(state: DataFrame, root: str, taken_at) -> str:
    """Export the whole table as it stood at ``taken_at`` into its own folder; returns the folder."""
    t = as_datetime(taken_at)
    path = f"{root.rstrip('/')}/full/taken_at={stamp(t)}"
    write_once(state.withColumn("snapshot_at", wall_clock(t)), path)
    return path


def snapshot_diff(earlier: DataFrame, later: DataFrame, keys: list[str]) -> DataFrame:
    """Rows inserted (``I``), deleted (``D``) or changed (``U``) from ``earlier`` to ``later``.

    Value columns are the later state's (NULL for deletions).  NULL equals
    NULL when comparing values.
    """
    values = [c for c in later.columns if c not in keys]
    a_present = F.col("_a_present")
    b_present = F.col("_b_present")
    j = earlier.withColumn("_a_present", F.lit(True)).alias("a").join(
        later.withColumn("_b_present", F.lit(True)).alias("b"), keys, "full")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    op = (F.when(a_present.isNull(), "I").when(b_present.isNull(), "D")
          .when(~same, "U"))
    out = j.withColumn("op", op).where(F.col("op").isNotNull())
    return out.select(*keys, "op", *[F.col(f"b.{c}").alias(c) for c in values])


def members_diff(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The differential that backups store, between two states that keep removed members.

    To the rows of :func:`snapshot_diff` it adds, with op ``-``, those that look the same but were decided by another change, and every row has the
    sequence number that ``decided_by`` tells in the later state.
    """
    shown = [s.where(~F.col(REMOVED)).select(*MEMBER_COLUMNS) for s in (earlier, later)]
    before, after = [s.select("member_id", DECIDED_BY).where(F.col(DECIDED_BY).isNotNull()) for s in (earlier, later)]
    decided = after.join(before, ["member_id", DECIDED_BY], "left_anti")
    rows = snapshot_diff(*shown, ["member_id"]).join(decided, "member_id", "full")
    return rows.withColumn("op", F.coalesce("op", F.lit("-")))


def write_diff(diff: DataFrame, root: str, full_at, diff_at) -> str:
    """Store a differential in its own folder per (full_at, diff_at)."""
    path = (f"{root.rstrip('/')}/diff/full_at={stamp(as_datetime(full_at))}"
            f"/diff_at={stamp(as_datetime(diff_at))}")
    write_once(diff, path)
    return path


FINISHED = "_finished"
#: Changes of one cut that a task writes; a larger cut is written by several.
CUT_ROWS = 5_000_000


def finished_cuts(spark: SparkSession, root: str) -> dict[str, int]:
    """The cuts recorded as finished and how many changes of each are saved.

    Each export lists what it wrote once its write has committed; of several numbers for one cut the largest counts.
    """
    done: dict[str, int] = {}
    for line in "\n".join(read_texts(spark, f"{root.rstrip('/')}/log/{FINISHED}")).splitlines():
        cut, _, saved = line.partition(" ")
        done[cut] = max(int(saved), done.get(cut, 0))
    return done


def write_log_batches(changes: DataFrame, root: str, after=None, through=None) -> list[str]:
    """Export change-log rows to one folder per hourly cut; finished batches are not rewritten.

    The export closes the cuts in ``(after, through]``.  ``through`` is the time of the export, by default now, so a cut
    whose hour is not over stays open for the next export.  Changes that reach the log after their cut was
    closed are noticed by its number of rows and saved beside the cuts, in ``late``.

    A run records what it saved in a manifest under ``log/_finished`` after its write has committed.  A cut folder on disk
    that no manifest lists was left by an export that did not finish, and is replaced whole (dynamic partition overwrite).
    Returns the cut folders written by this run.
    """
    spark = changes.sparkSession
    log_root = f"{root.rstrip('/')}/log"
    done = finished_cuts(spark, root)
    on_disk = {n.split("=", 1)[1] for n in list_children(spark, log_root) if n.startswith("cut_at=")}
    rows = distinct_changes(changes).withColumn("_cut", log_cut("ts"))
    rows = rows.where(F.col("_cut") <= wall_clock(through if through is not None else dt.datetime.now()))
    if after is not None:
        rows = rows.where(F.col("_cut") > wall_clock(after))
    rows = rows.withColumn("cut_at", F.date_format("_cut", "yyyy-MM-dd'T'HH-mm-ss")).drop("_cut")
    sizes = {r["cut_at"]: r["count"] for r in rows.groupBy("cut_at").count().collect()}  # 16 cuts a day

    def of(cuts: set[str]) -> DataFrame:
        """The rows of ``cuts``, spread over as many tasks as the session shuffles to; a cut of usual size is written by one of them."""
        listed = spark.createDataFrame([(c, -(-sizes[c] // CUT_ROWS)) for c in sorted(cuts)], "cut_at string, _parts long")
        tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(-(-sizes[c] // CUT_ROWS) for c in cuts))
        spread = rows.join(F.broadcast(listed), "cut_at").repartition(tasks, "cut_at", F.pmod("seq", "_parts"))
        return spread.select(*rows.columns).sortWithinPartitions("cut_at", "seq")

    fresh, stale = sizes.keys() - done.keys() - on_disk, (sizes.keys() & on_disk) - done.keys()
    late = {c for c in sizes.keys() & done.keys() if sizes[c] > done[c]}
    if fresh:
        # The manifest hides unfinished cuts, so tasks may move their files into place themselves.
        (of(fresh).write.mode("append").partitionBy("cut_at")
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(log_root))
    if stale:
        (of(stale).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("cut_at").parquet(log_root))
    if late:
        saved = _saved(spark, root, late)
        of(late).drop("cut_at").join(saved.select("seq"), "seq", "left_anti").write.mode("append").parquet(f"{root.rstrip('/')}/late")
    written = sorted(fresh | stale)
    if written or late:
        write_text(spark, f"{log_root}/{FINISHED}/{uuid.uuid4().hex}.txt", "\n".join(f"{c} {sizes[c]}" for c in [*written, *sorted(late)]))
    return [f"{log_root}/cut_at={c}" for c in written]


def _saved(spark: SparkSession, root: str, cuts) -> DataFrame:
    """The changes saved in the folders of ``cuts``, and all late ones."""
    paths = [f"{root.rstrip('/')}/log/cut_at={c}" for c in sorted(cuts)]
    if is_complete(spark, f"{root.rstrip('/')}/late"):
        paths.append(f"{root.rstrip('/')}/late")
    schema = SCHEMAS["change_log"]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_log(spark: SparkSession, root: str, after, until) -> DataFrame:
    """Logged changes with ``after < ts <= until``, reading only the cut folders that can hold them and the late changes.

    The folders are the finished cuts later than ``after`` up to the first one at or after ``until`` (every change lands in the
    first cut at or after it).  They are picked by name, so no other cut is listed or opened.
    """
    lo, hi = stamp(as_datetime(after)), stamp(as_datetime(until))
    later = sorted(c for c in finished_cuts(spark, root) if c > lo)
    log = _saved(spark, root, [c for c in later if c < hi] + [c for c in later if c >= hi][:1])
    return distinct_changes(log.where((F.col("ts") > wall_clock(after)) & (F.col("ts") <= wall_clock(until))))


def latest_full_before(spark: SparkSession, root: str, at) -> dt.datetime | None:
    at = as_datetime(at)
    fulls = [parse_stamp(n.split("=", 1)[1]) for n in list_children(spark, f"{root.rstrip('/')}/full")
             if n.startswith("taken_at=") and is_complete(spark, f"{root.rstrip('/')}/full/{n}")]
    fulls = [t for t in fulls if t <= at]
    return max(fulls) if fulls else None


def latest_diff_before(spark: SparkSession, root: str, full_at: dt.datetime, at) -> dt.datetime | None:
    at = as_datetime(at)
    base = f"{root.rstrip('/')}/diff/full_at={stamp(full_at)}"
    diffs = [parse_stamp(n.split("=", 1)[1]) for n in list_children(spark, base)
             if n.startswith("diff_at=") and is_complete(spark, f"{base}/{n}")]
    diffs = [t for t in diffs if full_at < t <= at]
    return max(diffs) if diffs else None


def apply_diff(state: DataFrame, diff: DataFrame) -> DataFrame:
    """Apply a stored differential to a snapshot state that keeps removed members.

    ``I`` and ``U`` rows replace the member's row; ``D`` flags it removed and
    keeps its columns.  One full outer join on member_id (one row per
    member on each side).
    """
    j = state.alias("s").join(diff.alias("d"), "member_id", "full")
    upsert = F.coalesce(F.col("d.op").isin("I", "U"), F.lit(False))
    cols = [F.col("member_id")] + [F.when(upsert, F.col(f"d.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                                   for c in MEMBER_COLUMNS[1:]]
    # A member without a row in the snapshot who isn't inserted either was only ever deleted.
    removed = F.when(upsert, F.lit(False)).when(F.col("d.op") == "D", F.lit(True)).otherwise(F.coalesce(F.col(f"s.{REMOVED}"), F.lit(True)))
    return j.select(*cols, removed.alias(REMOVED), F.coalesce(f"d.{DECIDED_BY}", f"s.{DECIDED_BY}").alias(DECIDED_BY))


def restore_as_of(spark: SparkSession, root: str, at) -> DataFrame:
    """Rebuild the members table at ``at``: latest full snapshot, its latest differential, then the log changes with higher sequence numbers."""
    full_at = latest_full_before(spark, root, at)
    if full_at is None:
        raise ValueError(f"no full snapshot at or before {at}")
    snap = spark.read.parquet(f"{root.rstrip('/')}/full/taken_at={stamp(full_at)}")
    state = snap.select(*MEMBER_COLUMNS, REMOVED, DECIDED_BY)
    diff_at = latest_diff_before(spark, root, full_at, at)
    base_time = full_at
    if diff_at is not None:
        diff = spark.read.parquet(f"{root.rstrip('/')}/diff/full_at={stamp(full_at)}/diff_at={stamp(diff_at)}")
        state = apply_diff(state, diff)
        base_time = diff_at
    log = read_log(spark, root, base_time, at)
    restored = apply_latest(state, latest_changes(log), keep_removed=True)
    return restored.where(~F.col(REMOVED)).select(*MEMBER_COLUMNS)


def last_sunday_midnight(at) -> dt.datetime:
    """The latest Sunday 00:00 at or before ``at`` (when the weekly full backup runs)."""
    t = as_datetime(at)
    day = t.date() - dt.timedelta(days=(t.weekday() + 1) % 7)
    return dt.datetime.combine(day, dt.time())


def next_log_cut(at) -> dt.datetime:
    """The first hourly log export at or after ``at`` (the export that saves a change made then)."""
    t = as_datetime(at)
    day = dt.datetime.combine(t.date(), dt.time())
    for d in (day, day + dt.timedelta(days=1)):
        for h in LOG_EXPORT_HOURS:
            if d + dt.timedelta(hours=h) >= t:
                return d + dt.timedelta(hours=h)
    raise ValueError("no log export hours configured")


def last_midnight(at) -> dt.datetime:
    t = as_datetime(at)
    return dt.datetime.combine(t.date(), dt.time())

