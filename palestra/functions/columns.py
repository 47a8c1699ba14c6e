"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time arithmetic is done on ``timestamp_ntz`` values
without any time-zone conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(t) -> Column:
    """A wall-clock time (text or datetime) as a ``timestamp_ntz``; no time zone takes part."""
    return F.lit(str(t)).cast("timestamp_ntz")


def day_of(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(col(ts))


def month_of(d: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(d)), "month")


def trim_space(c: str | Column) -> Column:
    """Text without outer white space of any kind, such as the tabs and carriage returns of CSV files."""
    return F.btrim(col(c), F.lit(" \t\n\x0b\x0c\r"))


def clean_lower(c: str | Column) -> Column:
    """Trimmed, lower-cased text (NULL stays NULL)."""
    return F.lower(F.trim(col(c)))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds, for wall-clock timestamps."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double (microsecond precision)."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")


def at_time_of_day(d: str | Column, hhmm: str | Column) -> Column:
    """Timestamp of date ``d`` at the ``HH:MM`` wall-clock time ``hhmm``."""
    minutes = hhmm_minutes(hhmm)
    return F.timestamp_add("MINUTE", minutes, col(d).cast("timestamp_ntz"))


def hhmm_minutes(hhmm: str | Column) -> Column:
    """Minutes after midnight of an ``HH:MM`` text."""
    parts = F.split(col(hhmm), ":")
    return (parts.getItem(0).cast("int") * 60 + parts.getItem(1).cast("int")).cast("int")


def minutes_to_hhmm(minutes: str | Column) -> Column:
    """``HH:MM`` text of a minute count, modulo 24 hours."""
    m = F.pmod(col(minutes), F.lit(24 * 60))
    return F.format_string("%02d:%02d", (m / 60).cast("int"), (m % 60).cast("int"))


def parse_flexible_date(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd``, else ``d/M/yyyy``; impossible dates give NULL.

    Both patterns must match the whole text, so ``2024-02-31`` or
    ``31/02/2024`` stay NULL instead of rolling over.
    """
    t = col(text)
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    dmy = F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "d/M/yyyy"))
    return F.coalesce(iso, dmy)


def pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))
