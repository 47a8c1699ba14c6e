"""Change-log jobs: applying the log, backups and restore, history, transitions and log checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palestra.operators import changes as ch
from palestra.operators import recovery as rec
from palestra.sources.tables import MEMBER_COLUMNS, Tables
from palestra.workspace import lasting_folder, new_folder

_CHANGES = """
  c AS (SELECT DISTINCT ON (seq) * FROM change_log)"""


def _state_sql(at: str | None) -> str:
    """SQL for the members table after the changes with ts <= at (all if None)."""
    cond = f"WHERE ts <= TIMESTAMP '{at}'" if at else ""
    return f"""
  w AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY seq DESC) AS rn
        FROM (SELECT DISTINCT ON (seq) * FROM change_log) {cond}) WHERE rn = 1),
  st AS (
    SELECT coalesce(m.member_id, w.member_id) AS member_id, m.member_code,
           CASE WHEN w.op IN ('I', 'U') THEN w.full_name ELSE m.full_name END AS full_name,
           CASE WHEN w.op IN ('I', 'U') THEN w.email ELSE m.email END AS email,
           m.phone, m.doc_number, m.birth_date,
           CASE WHEN w.op IN ('I', 'U') THEN w.plan ELSE m.plan END AS plan,
           CASE WHEN w.op IN ('I', 'U') THEN w.status ELSE m.status END AS status,
           m.joined_on,
           CASE WHEN w.op IN ('I', 'U') THEN w.balance ELSE m.balance END AS balance,
           CASE WHEN w.op IN ('I', 'U') THEN w.ts ELSE m.updated_at END AS updated_at,
           m.notes
    FROM members m FULL JOIN w ON m.member_id = w.member_id
    WHERE (w.member_id IS NULL OR w.op IN ('I', 'U')))"""


def merge_member_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole log and write the new members version to a fresh folder; return it."""
    t = Tables(spark, root)
    merged = ch.merge_member_changes(t.members, t.change_log)
    path = new_folder(spark, "members_version")
    rec.write_once(merged, path)
    return spark.read.parquet(path).select(*MEMBER_COLUMNS)


MERGED_MEMBERS_SQL = f"WITH {_state_sql(None)} SELECT * FROM st"


def weekly_full_snapshot(spark: SparkSession, root: str, taken_at: str = "2024-01-14 00:00:00") -> DataFrame:
    """Take the full snapshot at ``taken_at`` into its own backup folder and return it."""
    t = Tables(spark, root)
    backups = new_folder(spark, "backups")
    path = rec.snapshot_full(ch.members_as_of(t.members, t.change_log, taken_at, keep_removed=True), backups, taken_at)
    return spark.read.parquet(path).where(~F.col(ch.REMOVED)).select(*MEMBER_COLUMNS, "snapshot_at")


FULL_SNAPSHOT_SQL = (f"WITH {_state_sql('2024-01-14 00:00:00')} "
                     "SELECT *, TIMESTAMP '2024-01-14 00:00:00' AS snapshot_at FROM st")


def daily_differential(spark: SparkSession, root: str, full_at: str = "2024-01-14 00:00:00",
                       diff_at: str = "2024-01-17 00:00:00") -> DataFrame:
    """Take the differential from the full snapshot at ``full_at`` to ``diff_at`` and store it."""
    t = Tables(spark, root)
    earlier, later = [ch.members_as_of(t.members, t.change_log, at, keep_removed=True) for at in (full_at, diff_at)]
    path = rec.write_diff(rec.members_diff(earlier, later), new_folder(spark, "backups"), full_at, diff_at)
    return spark.read.parquet(path).where("op <> '-'").select("member_id", "op", *MEMBER_COLUMNS[1:])


def _diff_sql(full_at: str, diff_at: str) -> str:
    a = _state_sql(full_at).replace(" w AS", " wa AS").replace("JOIN w ON m.member_id = w.member_id", "JOIN wa w ON m.member_id = w.member_id").replace(" st AS", " sa AS")
    b = _state_sql(diff_at).replace(" w AS", " wb AS").replace("JOIN w ON m.member_id = w.member_id", "JOIN wb w ON m.member_id = w.member_id").replace(" st AS", " sb AS")
    cols = [c for c in MEMBER_COLUMNS if c != "member_id"]
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in cols)
    return f"""WITH {a}, {b}
SELECT coalesce(a.member_id, b.member_id) AS member_id,
       CASE WHEN a.member_id IS NULL THEN 'I' WHEN b.member_id IS NULL THEN 'D' ELSE 'U' END AS op,
       {", ".join(f"b.{c}" for c in cols)}
FROM sa a FULL JOIN sb b ON a.member_id = b.member_id
WHERE a.member_id IS NULL OR b.member_id IS NULL OR NOT ({same})"""


DIFFERENTIAL_SQL = _diff_sql("2024-01-14 00:00:00", "2024-01-17 00:00:00")


def hourly_log_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the change log into its hourly export folders below ``out`` and return each change with its cut.

    Running it again saves only what the log has gained.
    """
    t = Tables(spark, root)
    rec.write_log_batches(t.change_log, out or lasting_folder(spark, "backups", root))
    return ch.hourly_log_batches(t.change_log)


_CUT_SQL = """CASE WHEN minute(ts) = 0 AND second(ts) = 0 AND microsecond(ts) = 0 AND hour(ts) BETWEEN 7 AND 22 THEN ts
            WHEN hour(ts) + 1 <= 7 THEN CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR
            WHEN hour(ts) + 1 <= 22 THEN CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_hours(hour(ts) + 1)
            ELSE CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 31 HOUR END"""

LOG_CUTS_SQL = f"WITH {_CHANGES} SELECT seq, ts, member_id, op, {_CUT_SQL} AS cut_at FROM c"


def restore_members_as_of(spark: SparkSession, root: str, at: str = "2024-01-17 15:30:00") -> DataFrame:
    """Back up the members table as the weekly schedule would, then restore it at ``at`` from the backups.

    The backups are the full snapshot of the latest Sunday 00:00, the
    differential of the latest midnight after it (if any) and the hourly
    log exports taken since the snapshot; the restore reads only those.
    """
    t = Tables(spark, root)
    backups = new_folder(spark, "backups")
    full_at = rec.last_sunday_midnight(at)
    rec.snapshot_full(ch.members_as_of(t.members, t.change_log, full_at, keep_removed=True), backups, full_at)
    diff_at = rec.last_midnight(at)
    if diff_at > full_at:
        earlier, later = [ch.members_as_of(t.members, t.change_log, taken, keep_removed=True) for taken in (full_at, diff_at)]
        rec.write_diff(rec.members_diff(earlier, later), backups, full_at, diff_at)
    # the exports since the full snapshot, through the first one at or after ``at`` (the tail of the log)
    rec.write_log_batches(t.change_log, backups, after=full_at, through=rec.next_log_cut(at))
    return rec.restore_as_of(spark, backups, at).select(*MEMBER_COLUMNS)


RESTORED_MEMBERS_SQL = f"WITH {_state_sql('2024-01-17 15:30:00')} SELECT * FROM st"


def rpo_exposure_report(spark: SparkSession, root: str) -> DataFrame:
    return ch.rpo_exposure_report(Tables(spark, root).change_log)


RPO_SQL = f"""
WITH {_CHANGES},
  p AS (SELECT CAST(ts AS DATE) AS day, ts,
          CASE WHEN minute(ts) = 0 AND second(ts) = 0 AND microsecond(ts) = 0 AND (hour(ts) = 0 OR hour(ts) BETWEEN 7 AND 22) THEN ts
               WHEN hour(ts) + 1 <= 7 THEN CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR
               WHEN hour(ts) + 1 <= 22 THEN CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_hours(hour(ts) + 1)
               ELSE CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 24 HOUR END AS point FROM c),
  e AS (SELECT day, date_diff('microsecond', ts, point) / 1000000.0 AS exposure FROM p)
SELECT day, count(*) AS changes, count(*) FILTER (WHERE exposure >= 3600) AS breaches, max(exposure) AS max_exposure_s
FROM e GROUP BY day
"""


def member_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ch.member_history_scd2(t.members, t.change_log)


MEMBER_HISTORY_SQL = f"""
WITH {_CHANGES},
  n AS (SELECT *, lead(ts) OVER (PARTITION BY member_id ORDER BY seq) AS next_ts,
               sum(CASE WHEN op IN ('I', 'U') THEN 1 ELSE 0 END) OVER (PARTITION BY member_id ORDER BY seq) AS k FROM c),
  b AS (SELECT member_id, 1 AS x FROM members),
  f AS (SELECT member_id, arg_min(ts, seq) AS first_ts FROM c GROUP BY 1)
SELECT m.member_id, 1 AS version, NULL::TIMESTAMP AS valid_from, f.first_ts AS valid_to, m.full_name, m.email, m.plan,
       m.status, m.balance, f.first_ts IS NULL AS is_current
FROM members m LEFT JOIN f USING (member_id)
UNION ALL
SELECT n.member_id, CAST(coalesce(b.x, 0) + k AS INTEGER), n.ts, n.next_ts, n.full_name, n.email, n.plan, n.status, n.balance,
       n.next_ts IS NULL
FROM n LEFT JOIN b USING (member_id) WHERE n.op IN ('I', 'U')
"""


def plan_transitions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ch.plan_transitions(t.members, t.change_log)


PLAN_TRANSITIONS_SQL = f"""
WITH {_CHANGES},
  l AS (SELECT *, lag(op) OVER (PARTITION BY member_id ORDER BY seq) AS pop, lag(plan) OVER (PARTITION BY member_id ORDER BY seq) AS pplan,
               row_number() OVER (PARTITION BY member_id ORDER BY seq) AS rn FROM c),
  t AS (SELECT l.*, CASE WHEN rn = 1 THEN m.plan WHEN pop = 'D' THEN NULL ELSE pplan END AS from_plan
        FROM l LEFT JOIN members m USING (member_id) WHERE l.op IN ('I', 'U'))
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, from_plan, plan AS to_plan, count(*) AS members
FROM t WHERE from_plan IS DISTINCT FROM plan GROUP BY ALL
"""


def daily_member_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ch.daily_member_counts(t.members, t.change_log)


DAILY_MEMBERS_SQL = f"""
WITH {_CHANGES},
  days AS (SELECT CAST(unnest(generate_series(CAST(min(ts) AS DATE), CAST(max(ts) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
  v AS (SELECT d.day, x.member_id, arg_max(struct_pack(op := x.op, status := x.status, balance := x.balance), x.seq) AS r
        FROM days d JOIN c x ON x.ts <= CAST(d.day AS TIMESTAMP) GROUP BY 1, 2),
  w AS (SELECT day, member_id, r.op AS op, r.status AS status, r.balance AS balance FROM v),
  s AS (SELECT d.day, m.member_id, m.status, m.balance FROM days d CROSS JOIN members m
        WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.day = d.day AND w.member_id = m.member_id)
        UNION ALL SELECT day, member_id, status, balance FROM w WHERE op IN ('I', 'U'))
SELECT days.day, count(s.member_id) AS members, count(*) FILTER (WHERE s.status = 'active') AS active,
       coalesce(sum(s.balance), 0) AS total_balance
FROM days LEFT JOIN s USING (day) GROUP BY days.day
"""


def change_log_sequence_check(spark: SparkSession, root: str) -> DataFrame:
    return ch.change_log_sequence_check(Tables(spark, root).change_log)


SEQUENCE_CHECK_SQL = """
WITH r AS (SELECT seq, count(*) AS n, min(ts) AS ts FROM change_log GROUP BY seq),
  l AS (SELECT seq, ts, lag(seq) OVER (ORDER BY seq) AS pseq, lag(ts) OVER (ORDER BY seq) AS pts FROM r)
SELECT 'repeat' AS kind, seq AS seq_from, seq AS seq_to, n AS count FROM r WHERE n > 1
UNION ALL SELECT 'gap', pseq + 1, seq - 1, seq - pseq - 1 FROM l WHERE seq - pseq > 1
UNION ALL SELECT 'ts_regression', pseq, seq, 1 FROM l WHERE ts < pts
"""
