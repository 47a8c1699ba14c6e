"""Attendance streaks against a week-by-week walk in plain Python."""

from __future__ import annotations

import datetime as dt

from palestra.operators import bookings as bk


def _walk(days):
    weeks = sorted({d - dt.timedelta(days=d.weekday()) for d in days})
    runs, start = [], weeks[0]
    for prev, cur in zip(weeks, weeks[1:] + [None]):
        if cur is None or cur - prev != dt.timedelta(days=7):
            runs.append((start, prev, (prev - start).days // 7 + 1))
            start = cur
    best = max(runs, key=lambda r: (r[2], r[0]))
    return len(weeks), len(runs), best[2], best[0], best[1]


def test_streaks_match_a_week_walk(spark):
    d = dt.date
    plan = {
        # Sunday then Monday: two consecutive weeks; then a gap; then three weeks across the new year
        1: [d(2024, 6, 2), d(2024, 6, 3), d(2024, 7, 1), d(2024, 12, 23), d(2024, 12, 30), d(2025, 1, 5), d(2025, 1, 6)],
        # two equally long streaks: the later one is reported
        2: [d(2024, 1, 1), d(2024, 1, 8), d(2024, 3, 4), d(2024, 3, 11)],
        # several classes in one week
        3: [d(2024, 5, 6), d(2024, 5, 7), d(2024, 5, 12)],
    }
    rows, eid = [], 0
    for member, days in plan.items():
        for day in days:
            eid += 1
            t = dt.datetime.combine(day, dt.time(9))
            rows.append((eid, member, 1, day, "booked", "app", t, t - dt.timedelta(days=1), t))
            rows.append((eid, member, 1, day, "attended", "app", t, t, t))
    t = dt.datetime(2024, 2, 5, 9)
    rows += [(900, 3, 1, dt.date(2024, 2, 5), "attended", "app", t, t, t),
             (900, 3, 1, dt.date(2024, 2, 5), "cancelled", "app", t, t + dt.timedelta(hours=1), t),
             (901, None, 1, dt.date(2024, 2, 5), "attended", "app", t, t, t),
             (902, 4, 1, dt.date(2024, 2, 5), "no_show", "app", t, t, t)]
    schema = ("enrollment_id long, member_id long, schedule_id long, class_date date, status string, "
              "channel string, booked_at timestamp, updated_at timestamp, ingested_at timestamp")
    got = {r.member_id: tuple(r)[1:] for r in bk.member_attendance_streaks(spark.createDataFrame(rows, schema)).collect()}
    assert got == {m: _walk(days) for m, days in plan.items()}
    assert got[1][2:] == (3, d(2024, 12, 23), d(2025, 1, 6)) and got[2][3] == d(2024, 3, 4)
