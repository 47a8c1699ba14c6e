"""Timetable jobs: lookup by class, the published timetable and double-booking checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palestra.operators import schedules as sch
from palestra.sources.tables import Tables, read_table


def schedules_for_class(spark: SparkSession, root: str, catalog_id: int = 503) -> DataFrame:
    return sch.schedules_for_class(read_table(spark, root, "schedules", layout=True), catalog_id)


CLASS_SCHEDULES_SQL = """
SELECT schedule_id, catalog_id, trainer_id, space_id, weekday, start_time, duration_min, capacity, valid_from, valid_to
FROM schedules WHERE catalog_id = 503
"""


def weekly_timetable(spark: SparkSession, root: str, on: str = "2024-06-03") -> DataFrame:
    t = Tables(spark, root)
    return sch.weekly_timetable(t.schedules, t.class_catalog, t.trainers, t.spaces, on)


TIMETABLE_SQL = """
WITH s AS (SELECT *, CAST(split_part(start_time, ':', 1) AS INTEGER) * 60 + CAST(split_part(start_time, ':', 2) AS INTEGER)
                     + duration_min AS e FROM schedules
           WHERE valid_from <= DATE '2024-06-03' AND (valid_to IS NULL OR DATE '2024-06-03' <= valid_to))
SELECT s.schedule_id, s.weekday, s.start_time,
       lpad(CAST((e % 1440) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(e % 60 AS VARCHAR), 2, '0') AS ends_at,
       c.class_name, t.trainer_name, sp.space_name, coalesce(s.capacity, sp.capacity) AS capacity
FROM s LEFT JOIN class_catalog c USING (catalog_id) LEFT JOIN trainers t USING (trainer_id) LEFT JOIN spaces sp USING (space_id)
"""


def schedule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return sch.schedule_conflicts(Tables(spark, root).schedules)


DOUBLE_BOOKINGS_SQL = """
WITH s AS (SELECT *, CAST(split_part(start_time, ':', 1) AS INTEGER) * 60 + CAST(split_part(start_time, ':', 2) AS INTEGER) AS s0
           FROM schedules),
  k AS (SELECT 'space' AS kind, space_id AS r, * FROM s UNION ALL SELECT 'trainer', trainer_id, * FROM s)
SELECT a.kind, a.schedule_id AS schedule_a, b.schedule_id AS schedule_b, a.weekday,
       CAST(least(a.s0 + a.duration_min, b.s0 + b.duration_min) - greatest(a.s0, b.s0) AS INTEGER) AS overlap_minutes
FROM k a JOIN k b ON a.kind = b.kind AND a.r = b.r AND a.weekday = b.weekday AND a.schedule_id < b.schedule_id
WHERE a.valid_from <= coalesce(b.valid_to, DATE '9999-12-31') AND b.valid_from <= coalesce(a.valid_to, DATE '9999-12-31')
  AND least(a.s0 + a.duration_min, b.s0 + b.duration_min) - greatest(a.s0, b.s0) > 0
"""
