"""Booking jobs: trends, rankings, sessions, occupancy, workload and attendance patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palestra.operators import bookings as bk
from palestra.operators import shifts
from palestra.operators.tables import publish
from palestra.sources.tables import Tables, read_table
from palestra.workspace import lasting_folder

# Shared SQL fragment: the current version of every booking.
_CURRENT = """
  cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY enrollment_id ORDER BY updated_at DESC) AS rn
          FROM enrollments) WHERE rn = 1)"""


def current_enrollments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the table of current bookings as a new version below ``out`` and return it."""
    return publish(bk.current_enrollments(Tables(spark, root).enrollments), out or lasting_folder(spark, "current_enrollments", root))


CURRENT_BOOKINGS_SQL = f"""
WITH {_CURRENT},
  h AS (SELECT enrollment_id, CAST(count(DISTINCT updated_at) AS INTEGER) AS versions, min(booked_at) AS first_booked_at
        FROM enrollments GROUP BY enrollment_id)
SELECT cur.*, h.versions, h.first_booked_at FROM cur JOIN h USING (enrollment_id)
"""


def enrollment_trend(spark: SparkSession, root: str) -> DataFrame:
    return bk.enrollment_trend(Tables(spark, root).enrollments)


MONTHLY_NEW_ENROLLMENTS_SQL = """
WITH f AS (SELECT enrollment_id, CAST(date_trunc('month', min(booked_at)) AS DATE) AS month FROM enrollments GROUP BY 1),
  m AS (SELECT month, count(*) AS enrollments FROM f GROUP BY month),
  cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
  c AS (SELECT cal.month, coalesce(m.enrollments, 0) AS enrollments FROM cal LEFT JOIN m USING (month)),
  l AS (SELECT *, lag(enrollments) OVER (ORDER BY month) AS previous FROM c)
SELECT month, enrollments, previous, enrollments - previous AS change,
       CASE WHEN previous <> 0 THEN 100.0 * (enrollments - previous) / previous END AS growth_pct FROM l
"""


def class_popularity(spark: SparkSession, root: str, top: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    return bk.class_popularity(t.enrollments, t.schedules, t.class_catalog, top)


CLASS_RANKING_SQL = f"""
WITH {_CURRENT},
  n AS (SELECT s.catalog_id, count(*) AS n FROM cur JOIN schedules s USING (schedule_id)
        WHERE cur.status <> 'cancelled' GROUP BY 1),
  c AS (SELECT catalog_id, class_name, coalesce(n.n, 0) AS enrollments FROM class_catalog LEFT JOIN n USING (catalog_id))
SELECT *, CAST(dense_rank() OVER (ORDER BY enrollments DESC) AS BIGINT) AS rank FROM c
"""


def enrollments_between(spark: SparkSession, root: str, start: str = "2024-03-15",
                        end: str = "2024-06-15") -> DataFrame:
    return bk.enrollments_between(read_table(spark, root, "enrollments", layout=True), start, end)


BOOKINGS_IN_RANGE_SQL = f"""
WITH {_CURRENT},
  f AS (SELECT enrollment_id, CAST(min(booked_at) AS DATE) AS d FROM enrollments GROUP BY 1)
SELECT enrollment_id, member_id, schedule_id, class_date, status, channel, f.d AS enrolled_on, updated_at
FROM cur JOIN f USING (enrollment_id) WHERE f.d >= DATE '2024-03-15' AND f.d < DATE '2024-06-15'
"""


def enrollment_detail(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.enrollment_detail(t.enrollments, t.members, t.schedules, t.class_catalog, t.trainers, t.spaces)


BOOKING_DETAIL_SQL = f"""
WITH {_CURRENT}
SELECT cur.enrollment_id, cur.member_id, m.full_name, cur.schedule_id, c.class_name, t.trainer_name, sp.space_name,
       cur.class_date, CAST(cur.class_date AS TIMESTAMP) + to_minutes(CAST(split_part(s.start_time, ':', 1) AS INTEGER) * 60
                                                      + CAST(split_part(s.start_time, ':', 2) AS INTEGER)) AS starts_at,
       cur.status
FROM cur JOIN members m USING (member_id) JOIN schedules s USING (schedule_id)
JOIN class_catalog c ON c.catalog_id = s.catalog_id JOIN trainers t ON t.trainer_id = s.trainer_id
JOIN spaces sp ON sp.space_id = s.space_id
"""


def peak_hours_heatmap(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.peak_hours_heatmap(t.enrollments, t.schedules)


PEAK_HOURS_SQL = f"""
WITH {_CURRENT}
SELECT s.weekday, CAST(split_part(s.start_time, ':', 1) AS INTEGER) AS hour,
       count(*) FILTER (WHERE status <> 'cancelled') AS bookings, count(*) FILTER (WHERE status = 'attended') AS attended
FROM cur JOIN schedules s USING (schedule_id) GROUP BY ALL
"""

_SESSIONS = """
  ses AS (SELECT schedule_id, class_date,
      count(*) FILTER (WHERE status IN ('booked', 'attended', 'no_show')) AS booked,
      count(*) FILTER (WHERE status = 'attended') AS attended,
      count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
      count(*) FILTER (WHERE status = 'no_show') AS no_show,
      count(*) FILTER (WHERE status <> 'cancelled') > 0 AS held
    FROM cur WHERE schedule_id IN (SELECT schedule_id FROM schedules) GROUP BY ALL)"""


def session_occupancy(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.session_occupancy(t.enrollments, t.schedules, t.spaces)


SESSION_OCCUPANCY_SQL = f"""
WITH {_CURRENT}, {_SESSIONS},
  cap AS (SELECT s.schedule_id, coalesce(s.capacity, sp.capacity) AS capacity FROM schedules s LEFT JOIN spaces sp USING (space_id))
SELECT schedule_id, class_date, capacity, booked, attended, cancelled, no_show,
       CASE WHEN capacity <> 0 THEN 100.0 * booked / capacity END AS fill_pct
FROM ses JOIN cap USING (schedule_id)
"""


def overbooked_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.overbooked_sessions(t.enrollments, t.schedules, t.spaces)


OVERBOOKED_SQL = f"""
WITH {_CURRENT}, {_SESSIONS},
  cap AS (SELECT s.schedule_id, coalesce(s.capacity, sp.capacity) AS capacity FROM schedules s LEFT JOIN spaces sp USING (space_id))
SELECT schedule_id, class_date, capacity, booked, booked - capacity AS excess
FROM ses JOIN cap USING (schedule_id) WHERE capacity IS NOT NULL AND booked > capacity
"""


def no_show_rates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.no_show_rates(t.enrollments, t.schedules, t.class_catalog)


NO_SHOW_SQL = f"""
WITH {_CURRENT},
  g AS (SELECT s.catalog_id, count(*) FILTER (WHERE status = 'attended') AS attended,
               count(*) FILTER (WHERE status = 'no_show') AS no_show FROM cur JOIN schedules s USING (schedule_id) GROUP BY 1)
SELECT c.catalog_id, c.class_name, coalesce(attended, 0) AS attended, coalesce(no_show, 0) AS no_show,
       CASE WHEN coalesce(attended, 0) + coalesce(no_show, 0) > 0 THEN no_show / (attended + no_show) END AS no_show_rate
FROM class_catalog c LEFT JOIN g USING (catalog_id)
"""


def cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.cancellation_rates(t.enrollments, t.schedules)


CANCELLATIONS_SQL = f"""
WITH {_CURRENT}
SELECT s.catalog_id, CAST(date_trunc('month', class_date) AS DATE) AS month, count(*) AS bookings,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       100.0 * count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancel_pct
FROM cur JOIN schedules s USING (schedule_id) GROUP BY ALL
"""


def trainer_workload(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.trainer_workload(t.enrollments, t.schedules)


TRAINER_LOAD_SQL = f"""
WITH {_CURRENT}, {_SESSIONS}
SELECT s.trainer_id, CAST(date_trunc('month', class_date) AS DATE) AS month, count(*) AS sessions,
       sum(s.duration_min) / 60.0 AS hours, sum(attended) AS attendees
FROM ses JOIN schedules s USING (schedule_id) WHERE held GROUP BY ALL
"""


def space_utilization(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.space_utilization(t.enrollments, t.schedules)


ROOM_USE_SQL = f"""
WITH {_CURRENT}, {_SESSIONS}
SELECT s.space_id, CAST(date_trunc('month', class_date) AS DATE) AS month, count(*) AS sessions,
       sum(s.duration_min) AS minutes, sum(attended) AS attendees
FROM ses JOIN schedules s USING (schedule_id) WHERE held GROUP BY ALL
"""


def trainer_payroll(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.trainer_payroll(t.enrollments, t.schedules, t.trainers)


TRAINER_PAY_SQL = f"""
WITH {_CURRENT}, {_SESSIONS},
  g AS (SELECT s.trainer_id, CAST(date_trunc('month', class_date) AS DATE) AS month, count(*) AS sessions,
               sum(s.duration_min) AS minutes FROM ses JOIN schedules s USING (schedule_id) WHERE held GROUP BY ALL)
SELECT g.*, t.hourly_rate,
       CAST((minutes * CAST(t.hourly_rate * 100 AS BIGINT) + 30) // 60 AS DECIMAL(18,2)) * 0.01 AS pay
FROM g JOIN trainers t USING (trainer_id)
"""

_ATTENDED = """
  att AS (SELECT * FROM cur WHERE status = 'attended' AND member_id IS NOT NULL)"""


def class_affinity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.class_affinity(t.enrollments, t.schedules)


CLASS_AFFINITY_SQL = f"""
WITH {_CURRENT}, {_ATTENDED},
  mc AS (SELECT DISTINCT member_id, s.catalog_id FROM att JOIN schedules s USING (schedule_id)),
  per AS (SELECT catalog_id, count(*) AS members FROM mc GROUP BY 1),
  sh AS (SELECT a.catalog_id AS catalog_a, b.catalog_id AS catalog_b, count(*) AS shared_members
         FROM mc a JOIN mc b ON a.member_id = b.member_id AND a.catalog_id < b.catalog_id GROUP BY 1, 2)
SELECT sh.*, pa.members AS members_a, pb.members AS members_b,
       shared_members / (pa.members + pb.members - shared_members) AS jaccard
FROM sh JOIN per pa ON pa.catalog_id = catalog_a JOIN per pb ON pb.catalog_id = catalog_b
"""


def member_visit_frequency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.member_visit_frequency(t.enrollments, t.schedules)


VISIT_FREQUENCY_SQL = f"""
WITH {_CURRENT}, {_ATTENDED}
SELECT member_id, CAST(date_trunc('month', class_date) AS DATE) AS month, count(*) AS visits,
       count(DISTINCT s.catalog_id) AS distinct_classes
FROM att LEFT JOIN schedules s USING (schedule_id) GROUP BY ALL
"""


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return bk.retention_cohorts(Tables(spark, root).enrollments)


RETENTION_SQL = f"""
WITH {_CURRENT}, {_ATTENDED},
  a AS (SELECT DISTINCT member_id, CAST(date_trunc('month', class_date) AS DATE) AS month FROM att),
  c AS (SELECT member_id, min(month) AS cohort_month FROM a GROUP BY 1),
  sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
  lm AS (SELECT max(month) AS last_month FROM a),
  grid AS (SELECT cohort_month, cohort_size,
             unnest(range(0, CAST(date_diff('month', cohort_month, last_month) AS INTEGER) + 1)) AS months_since
           FROM sz, lm),
  r AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS retained
        FROM a JOIN c USING (member_id) GROUP BY ALL)
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, cohort_size, coalesce(retained, 0) AS retained,
       100.0 * coalesce(retained, 0) / cohort_size AS retention_pct
FROM grid g LEFT JOIN r ON r.cohort_month = g.cohort_month AND r.months_since = g.months_since
"""


def booking_lead_times(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.booking_lead_times(t.enrollments, t.schedules)


LEAD_TIMES_SQL = f"""
WITH {_CURRENT},
  f AS (SELECT enrollment_id, min(booked_at) AS fb FROM enrollments GROUP BY 1),
  j AS (SELECT s.catalog_id, date_diff('microsecond', f.fb, CAST(cur.class_date AS TIMESTAMP)
          + to_minutes(CAST(split_part(s.start_time, ':', 1) AS INTEGER) * 60 + CAST(split_part(s.start_time, ':', 2) AS INTEGER)))
          / 3600000000.0 AS lead
        FROM cur JOIN f USING (enrollment_id) JOIN schedules s USING (schedule_id))
SELECT catalog_id, count(*) AS bookings, avg(lead) AS avg_lead_hours,
       100.0 * avg(CASE WHEN lead < 24 THEN 1.0 ELSE 0.0 END) AS short_notice_pct FROM j GROUP BY 1
"""


def enrollment_late_versions(spark: SparkSession, root: str) -> DataFrame:
    return bk.enrollment_late_versions(Tables(spark, root).enrollments)


LATE_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (enrollment_id, updated_at) * FROM enrollments),
  d AS (SELECT class_date, date_diff('microsecond', updated_at, ingested_at) / 1000000.0 AS delay FROM v)
SELECT CAST(date_trunc('month', class_date) AS DATE) AS month, count(*) AS versions,
       count(*) FILTER (WHERE delay > 86400) AS late, max(delay) AS max_delay_s FROM d GROUP BY 1
"""


def approx_active_members(spark: SparkSession, root: str) -> DataFrame:
    return bk.approx_active_members(Tables(spark, root).enrollments)


def member_attendance_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive attended weeks per member, for loyalty rewards."""
    return bk.member_attendance_streaks(Tables(spark, root).enrollments)


ATTENDANCE_STREAKS_SQL = f"""
WITH {_CURRENT}, {_ATTENDED},
  w AS (SELECT DISTINCT member_id, CAST(date_trunc('week', class_date) AS DATE) AS week FROM att),
  i AS (SELECT *, date_diff('day', DATE '1970-01-05', week) // 7
                  - row_number() OVER (PARTITION BY member_id ORDER BY week) AS island FROM w),
  s AS (SELECT member_id, island, min(week) AS start, max(week) AS "end", count(*) AS weeks FROM i GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY weeks DESC, start DESC) AS rn,
               sum(weeks) OVER (PARTITION BY member_id) AS attended_weeks,
               count(*) OVER (PARTITION BY member_id) AS streaks FROM s)
SELECT member_id, CAST(attended_weeks AS BIGINT) AS attended_weeks, streaks, weeks AS longest_streak_weeks,
       start AS longest_streak_start, "end" AS longest_streak_end
FROM r WHERE rn = 1
"""


def member_booking_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.member_booking_conflicts(t.enrollments, t.schedules)


BOOKING_CONFLICTS_SQL = f"""
WITH {_CURRENT},
  b AS (SELECT enrollment_id, member_id, schedule_id, class_date + CAST(start_time AS TIME) AS starts_at,
               class_date + CAST(start_time AS TIME) + to_minutes(duration_min) AS ends_at
        FROM cur JOIN schedules USING (schedule_id) WHERE status <> 'cancelled' AND member_id IS NOT NULL)
SELECT a.*, count(*) AS conflicts
FROM b a JOIN b o ON a.member_id = o.member_id AND a.enrollment_id <> o.enrollment_id AND a.starts_at < o.ends_at AND o.starts_at < a.ends_at
GROUP BY ALL
"""


def trainer_substitutions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.trainer_substitutions(t.taught_sessions, t.schedules)


SUBSTITUTIONS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY schedule_id, class_date ORDER BY recorded_at DESC, record_id DESC) AS n FROM taught_sessions)
SELECT schedule_id, class_date, s.trainer_id AS scheduled_trainer_id, r.trainer_id AS taught_by, duration_min
FROM r JOIN schedules s USING (schedule_id) WHERE n = 1 AND r.trainer_id IS NOT NULL AND r.trainer_id IS DISTINCT FROM s.trainer_id
"""


def class_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bk.class_recommendations(t.enrollments, t.schedules)


RECOMMENDATIONS_SQL = f"""
WITH {_CURRENT}, {_ATTENDED},
  mc AS (SELECT DISTINCT member_id, s.catalog_id FROM att JOIN schedules s USING (schedule_id)),
  per AS (SELECT catalog_id, count(*) AS n FROM mc GROUP BY 1),
  sh AS (SELECT a.catalog_id AS a, b.catalog_id AS b, count(*) AS n FROM mc a JOIN mc b ON a.member_id = b.member_id AND a.catalog_id <> b.catalog_id GROUP BY 1, 2),
  sim AS (SELECT a, b, sh.n / (pa.n + pb.n - sh.n) AS s FROM sh JOIN per pa ON pa.catalog_id = a JOIN per pb ON pb.catalog_id = b),
  sc AS (SELECT member_id, b AS catalog_id, floor(sum(s) * 1e6 + 0.5) / 1e6 AS score FROM mc JOIN sim ON a = mc.catalog_id
         WHERE NOT EXISTS (FROM mc x WHERE x.member_id = mc.member_id AND x.catalog_id = b) GROUP BY 1, 2),
  rk AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY score DESC, catalog_id) AS rank FROM sc WHERE score > 0)
SELECT member_id, rank, catalog_id, score FROM rk WHERE rank <= 5
"""


def attendance_shifts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shifts.attendance_shifts(t.enrollments, t.schedules)
