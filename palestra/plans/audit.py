"""Audit jobs: the three monitoring rules in batch form and security analyses of the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palestra.operators import audit as au
from palestra.sources.tables import Tables

_EVENTS = """
  e AS (SELECT DISTINCT ON (event_id) event_id, event_time, logged_at, principal_id, login_name, role, action, object_name,
               succeeded, client_host, lower(trim(role)) AS r, lower(trim(action)) AS a, lower(trim(object_name)) AS o
        FROM audit_events)"""
_OUT = "event_id, event_time, principal_id, login_name, role, action, object_name, succeeded, client_host"


def audit_payment_changes(spark: SparkSession, root: str) -> DataFrame:
    return au.audit_payment_changes(Tables(spark, root).audit_events)


RECEPTION_PAYMENT_CHANGES_SQL = f"""
WITH {_EVENTS}
SELECT {_OUT} FROM e WHERE r = 'reception' AND o = 'finance.payments' AND a IN ('insert', 'update', 'delete')
"""


def audit_enrollment_deletes(spark: SparkSession, root: str) -> DataFrame:
    return au.audit_enrollment_deletes(Tables(spark, root).audit_events)


ENROLLMENT_DELETES_SQL = f"""
WITH {_EVENTS}
SELECT {_OUT} FROM e WHERE o = 'operations.enrollments' AND a = 'delete'
"""


def audit_failed_logins(spark: SparkSession, root: str) -> DataFrame:
    return au.audit_failed_logins(Tables(spark, root).audit_events)


FAILED_LOGINS_SQL = f"""
WITH {_EVENTS}
SELECT {_OUT} FROM e WHERE a = 'login' AND succeeded = false
"""


def audit_role_violations(spark: SparkSession, root: str) -> DataFrame:
    return au.audit_role_violations(Tables(spark, root).audit_events)


ROLE_VIOLATIONS_SQL = f"""
WITH {_EVENTS}
SELECT {_OUT} FROM e
WHERE a <> 'login' AND role IS NOT NULL AND object_name IS NOT NULL
  AND NOT coalesce(r = 'manager'
    OR (r = 'reception' AND (o IN ('finance.payments', 'finance.invoices', 'people.members') OR starts_with(o, 'operations.')))
    OR (r = 'trainer' AND ((a = 'select' AND o IN ('operations.class_catalog', 'operations.schedules', 'operations.enrollments'))
                           OR (a = 'update' AND o = 'operations.enrollments'))), false)
"""


def audit_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return au.audit_activity_sessions(Tables(spark, root).audit_events)


ACTIVITY_SESSIONS_SQL = f"""
WITH {_EVENTS},
  p AS (SELECT *, lag(event_time) OVER (PARTITION BY principal_id ORDER BY event_time, event_id) AS prev
        FROM e WHERE principal_id IS NOT NULL),
  s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, event_time) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY principal_id ORDER BY event_time, event_id) AS sid FROM p)
SELECT principal_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE a IN ('insert', 'update', 'delete')) AS writes
FROM s GROUP BY principal_id, sid
"""


def audit_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return au.audit_daily_summary(Tables(spark, root).audit_events)


DAILY_AUDIT_SUMMARY_SQL = f"""
WITH {_EVENTS}
SELECT CAST(event_time AS DATE) AS day, r AS role, a AS action, count(*) AS events,
       count(*) FILTER (WHERE succeeded = false) AS failures FROM e GROUP BY ALL
"""


def login_spray_hosts(spark: SparkSession, root: str) -> DataFrame:
    return au.login_spray_hosts(Tables(spark, root).audit_events)


SPRAY_HOSTS_SQL = f"""
WITH {_EVENTS}
SELECT client_host, CAST(event_time AS DATE) AS day, count(DISTINCT lower(trim(login_name))) AS logins, count(*) AS failures
FROM e WHERE a = 'login' AND succeeded = false GROUP BY ALL HAVING count(DISTINCT lower(trim(login_name))) >= 3
"""


def audit_late_events(spark: SparkSession, root: str) -> DataFrame:
    return au.audit_late_events(Tables(spark, root).audit_events)


LATE_EVENTS_SQL = f"""
WITH {_EVENTS}
SELECT event_id, event_time, logged_at, CAST(floor(date_diff('microsecond', event_time, logged_at) / 1000000) AS BIGINT) AS delay_seconds
FROM e WHERE date_diff('microsecond', event_time, logged_at) > 3600000000
"""

LOGIN_BURSTS_SQL = f"""
WITH {_EVENTS},
  f AS (SELECT lower(trim(login_name)) AS login, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, client_host
        FROM e WHERE a = 'login' AND succeeded = false)
SELECT login, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS failures,
       count(DISTINCT client_host) AS hosts
FROM f GROUP BY login, window_start HAVING count(*) >= 5
"""


def statement_patterns(spark: SparkSession, root: str) -> DataFrame:
    return au.statement_patterns(Tables(spark, root).audit_events)
