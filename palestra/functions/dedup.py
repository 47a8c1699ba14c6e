"""The de-duplication rules every job shares.

The feeds re-deliver rows: a payment, audit event or change-log record may
arrive more than once, and a booking arrives as several versions.  These
helpers turn each feed into one row per entity.  Each is a single
aggregation keyed by the entity id, so Spark combines copies map-side
before the shuffle and the shuffle is spread by a high-cardinality key
(never by member or schedule, which are skewed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOOKING_COLUMNS = ["member_id", "schedule_id", "class_date", "status", "channel",
                   "booked_at", "updated_at", "ingested_at"]


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per ``payment_id`` (rows sharing a payment_id are copies)."""
    return payments.dropDuplicates(["payment_id"])


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per audit ``event_id`` (rows sharing an event_id are copies)."""
    return events.dropDuplicates(["event_id"])


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change-log ``seq`` (rows sharing a seq are copies)."""
    return changes.dropDuplicates(["seq"])


def current_bookings(enrollments: DataFrame, columns: list[str] | None = None,
                     with_history: bool = False) -> DataFrame:
    """The current version of every booking.

    A booking's current row is the version with the greatest ``updated_at``;
    versions sharing enrollment_id and updated_at are copies, so the pick is
    well defined.  A late version (older updated_at, later ingested_at) can
    therefore never replace a newer one.

    ``columns`` limits the carried columns (fewer bytes through the shuffle).
    ``with_history`` adds ``first_booked_at`` (smallest booked_at of all
    versions) and ``versions`` (number of distinct updated_at values).
    """
    cols = [c for c in (columns or BOOKING_COLUMNS) if c not in ("enrollment_id", "updated_at")]
    aggs = [F.max_by(F.struct(*cols), "updated_at").alias("_cur"),
            F.max("updated_at").alias("updated_at")] if cols else [F.max("updated_at").alias("updated_at")]
    if with_history:
        aggs += [F.min("booked_at").alias("first_booked_at"),
                 F.count_distinct("updated_at").cast("int").alias("versions")]
    grouped = enrollments.groupBy("enrollment_id").agg(*aggs)
    out = ["enrollment_id"] + [F.col(f"_cur.{c}").alias(c) for c in cols] + ["updated_at"]
    if with_history:
        out += ["versions", "first_booked_at"]
    return grouped.select(*out)
