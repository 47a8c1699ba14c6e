"""Audit-trail rules and security analyses.

The three monitoring rules -- changes to payments by reception, deletions
of enrollments, failed logins -- are plain predicates, shared by the batch
jobs and the streaming monitor (:mod:`palestra.streaming.audit`).  Text
fields are compared trimmed and case-insensitively; output keeps the
values as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palestra.functions.columns import clean_lower, day_of, pct, whole_seconds_between
from palestra.functions.dedup import distinct_events
from palestra.functions.ordered import neighbor, running

EVENT_COLUMNS = ["event_id", "event_time", "principal_id", "login_name", "role", "action", "object_name",
                 "succeeded", "client_host"]
WRITE_ACTIONS = ("insert", "update", "delete")


def _role() -> Column:
    return clean_lower("role")


def _action() -> Column:
    return clean_lower("action")


def _object() -> Column:
    return clean_lower("object_name")


def payment_change_by_reception() -> Column:
    """Reception inserted, updated or deleted a payment (attempts that failed included)."""
    return ((_role() == "reception") & (_object() == "finance.payments")
            & _action().isin(*WRITE_ACTIONS))


def enrollment_delete() -> Column:
    """Any role deleted an enrollment."""
    return (_object() == "operations.enrollments") & (_action() == "delete")


def failed_login() -> Column:
    """A login attempt that failed, by known or unknown logins."""
    return (_action() == "login") & (F.col("succeeded") == F.lit(False))


def rules() -> dict[str, Column]:
    """Rule name -> predicate, as used by the audit monitor."""
    return {"payment_change_by_reception": payment_change_by_reception(),
            "enrollment_delete": enrollment_delete(),
            "failed_login": failed_login()}


def _hits(events: DataFrame, predicate: Column) -> DataFrame:
    return distinct_events(events.where(predicate).select(*EVENT_COLUMNS))


def audit_payment_changes(events: DataFrame) -> DataFrame:
    return _hits(events, payment_change_by_reception())


def audit_enrollment_deletes(events: DataFrame) -> DataFrame:
    return _hits(events, enrollment_delete())


def audit_failed_logins(events: DataFrame) -> DataFrame:
    return _hits(events, failed_login())


def allowed_by_role() -> Column:
    """What each role may do: manager anything; reception finance, members and operations;
    trainers read classes, schedules and enrollments and update enrollments."""
    role, action, obj = _role(), _action(), _object()
    reception = obj.isin("finance.payments", "finance.invoices", "people.members") | obj.startswith("operations.")
    trainer = (((action == "select") & obj.isin("operations.class_catalog", "operations.schedules",
                                                "operations.enrollments"))
               | ((action == "update") & (obj == "operations.enrollments")))
    return ((role == "manager") | ((role == "reception") & reception) | ((role == "trainer") & trainer))


def audit_role_violations(events: DataFrame) -> DataFrame:
    """Audited actions outside what the acting role may do (LOGIN and NULL role/object never count)."""
    considered = ((_action() != "login") & F.col("role").isNotNull() & F.col("object_name").isNotNull())
    return _hits(events, considered & ~allowed_by_role())


def audit_activity_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of activity per staff account, split by more than ``gap_minutes`` of inactivity.

    The previous event and the running session start are computed per
    account and day block (:mod:`palestra.functions.ordered`), so a very
    busy account is spread over many tasks.
    """
    e = distinct_events(events.where(F.col("principal_id").isNotNull())).select(
        "principal_id", "event_id", "event_time", "action")
    block = F.to_date("event_time")
    order = ["event_time", "event_id"]
    e = neighbor(e, ["principal_id"], order, ["event_time"], block, "_prev")
    starts = (F.col("_prev").isNull()
              | (F.timestamp_diff("MICROSECOND", F.col("_prev.event_time"), F.col("event_time"))
                 > gap_minutes * 60 * 1_000_000))
    e = e.withColumn("_start", F.when(starts, F.col("event_time")))
    e = running(e, ["principal_id"], order, F.col("_start"), block, "session_start", how="last")
    return e.groupBy("principal_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.count(F.when(_action().isin(*WRITE_ACTIONS), 1)).alias("writes"))


def audit_daily_summary(events: DataFrame) -> DataFrame:
    """Events and failures per day, role and action (trimmed, lower-cased)."""
    e = distinct_events(events)
    return e.groupBy(day_of("event_time").alias("day"), _role().alias("role"), _action().alias("action")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("succeeded") == F.lit(False), 1)).alias("failures"))


def login_spray_hosts(events: DataFrame, min_logins: int = 3) -> DataFrame:
    """Hosts that failed logins with at least ``min_logins`` distinct login names on one day."""
    e = distinct_events(events.where(failed_login()))
    per_login = e.groupBy("client_host", day_of("event_time").alias("day"),
                          clean_lower("login_name").alias("login")).agg(F.count(F.lit(1)).alias("n"))
    g = per_login.groupBy("client_host", "day").agg(F.count(F.col("login")).alias("logins"),
                                                   F.sum("n").cast("bigint").alias("failures"))
    return g.where(F.col("logins") >= min_logins)


def audit_late_events(events: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Events logged more than ``threshold_seconds`` after they happened."""
    e = distinct_events(events.select("event_id", "event_time", "logged_at"))
    late = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("logged_at")) > threshold_seconds * 1_000_000
    return e.where(late).select("event_id", "event_time", "logged_at",
                                whole_seconds_between("event_time", "logged_at").alias("delay_seconds"))


def failed_login_windows(events: DataFrame, minutes: int = 10, threshold: int = 5) -> DataFrame:
    """Logins with at least ``threshold`` failed attempts in a fixed ``minutes`` window of event time.

    Windows start at whole multiples of ``minutes``.  This is the batch form
    of the streaming burst detector in :mod:`palestra.streaming.audit`.
    """
    e = distinct_events(events.where(failed_login()))
    return burst_counts(e, minutes, threshold)


def window_start(ts: Column, minutes: int) -> Column:
    """Start of the fixed ``minutes`` window holding a wall-clock timestamp."""
    day_start = F.to_date(ts).cast("timestamp_ntz")
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return F.timestamp_add("MINUTE", minute_of_day - F.pmod(minute_of_day, F.lit(minutes)), day_start)


def burst_counts(failed: DataFrame, minutes: int, threshold: int) -> DataFrame:
    ws = window_start(F.col("event_time"), minutes)
    g = failed.groupBy(clean_lower("login_name").alias("login"), ws.alias("window_start")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("client_host").alias("hosts"))
    return (g.where(F.col("failures") >= threshold)
            .select("login", "window_start", F.timestamp_add("MINUTE", F.lit(minutes), F.col("window_start"))
                    .alias("window_end"), "failures", "hosts"))


def statement_pattern(statement: Column) -> Column:
    """A statement without its values: texts, numbers and lists of them are ``?``, white space is single and letters are lower case."""
    for found, put in (
        (r"'[^']*+(?:''[^']*+)*+'", "?"),
        (r"(?<![\p{L}_0-9])[0-9]+(?![\p{L}_0-9])", "?"),
        (r"(?<=\?)\s*,\s*\?", ""),  # the further values of a list
        (r"\s+", " "),
    ):
        statement = F.regexp_replace(statement, found, put)
    return F.lower(F.trim(statement))


def statement_patterns(events: DataFrame) -> DataFrame:
    """Statement patterns by how often they ran, failed runs included, to decide which lookups deserve an index.

    Events without a statement are left out.  Ranks are dense: they are given to the different numbers of executions, of which there are few.
    """
    e = distinct_events(events.select("event_id", "statement", "principal_id")).where(F.trim(F.regexp_replace("statement", r"\s+", " ")) != "")
    patterns = e.groupBy(statement_pattern(F.col("statement")).alias("pattern")).agg(
        F.count(F.lit(1)).alias("executions"), F.count_distinct("principal_id").alias("accounts"))
    numbers = patterns.groupBy("executions").agg(F.count(F.lit(1)).alias("patterns"))
    everything = F.sum(F.col("executions") * F.col("patterns")).over(Window.partitionBy())
    ranks = numbers.select("executions", F.dense_rank().over(Window.orderBy(F.desc("executions"))).cast("bigint").alias("rank"), pct(F.col("executions"), everything).alias("share_pct"))
    return patterns.join(ranks, "executions").select("pattern", "executions", "accounts", "share_pct", "rank")
