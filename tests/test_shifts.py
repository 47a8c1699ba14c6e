"""Runs of equal level have the smallest cost of all ways to cut a series."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, datetime

import pytest

from palestra.operators.shifts import attendance_shifts, level_runs
from palestra.sources.tables import SCHEMAS


def cost(series, cuts):
    n = len(series)
    noise = sum((a - b) ** 2 for a, b in zip(series, series[1:])) / (n - 1) / 2 if n > 1 else 0
    total = 0
    for a, b in zip((0, *cuts), (*cuts, n)):
        mean = sum(series[a:b]) / (b - a)
        total += sum((x - mean) ** 2 for x in series[a:b]) + 3 * math.log(n) * noise
    return total


@pytest.mark.parametrize("seed", range(30))
def test_runs_cost_least(seed):
    draw = random.Random(seed)
    n = draw.randint(1, 10)
    series = [draw.choice((2, 30)) + draw.randint(0, 3) if seed % 2 else draw.randint(0, 9) for _ in range(n)]
    series = sorted(series) if seed % 3 == 0 else series
    least = min(cost(series, cuts) for k in range(n) for cuts in itertools.combinations(range(1, n), k))
    runs = level_runs(series)
    assert [r[0] for r in runs] == [0, *[r[1] + 1 for r in runs[:-1]]] and runs[-1][1] == n - 1
    assert cost(series, tuple(r[0] for r in runs[1:])) == pytest.approx(least)


def test_a_class_that_doubles_its_attendance(spark):
    at = datetime(2024, 1, 1)
    weeks = [3, 2, 3, 3, 2, 3, 3, 2, 9, 8, 9, 9, 8, 9, 9, 8]
    days = [date.fromordinal(date(2024, 1, 3).toordinal() + 7 * w) for w, n in enumerate(weeks) for _ in range(n)]
    rows = [(i, i, 1, day, "attended", "app", at, at, at) for i, day in enumerate(days)]
    rows += [(900, 1, 2, date(2024, 1, 7), "attended", "app", at, at, at), (901, 1, 2, date(2024, 1, 8), "no_show", "app", at, at, at), (902, 1, 99, date(2023, 1, 8), "attended", "app", at, at, at)]
    schedules = spark.createDataFrame([(1, 10, 1, 1, 3, "10:00", 60, 20, None, None), (2, 20, 1, 1, 7, "10:00", 60, 20, None, None)], SCHEMAS["schedules"])
    found = attendance_shifts(spark.createDataFrame(rows, SCHEMAS["enrollments"]), schedules).collect()
    steady = sorted((r.week_from, r.week_to, r.avg_attended, r.previous_avg) for r in found if r.catalog_id == 10)
    assert steady == [(date(2024, 1, 1), date(2024, 2, 19), 2.625, None), (date(2024, 2, 26), date(2024, 4, 15), 8.625, 2.625)]
    other = [r for r in found if r.catalog_id == 20]
    assert min(r.week_from for r in other) == date(2024, 1, 1) and max(r.week_to for r in other) == date(2024, 4, 15)


def test_nothing_attended(spark):
    assert attendance_shifts(spark.createDataFrame([], SCHEMAS["enrollments"]), spark.createDataFrame([], SCHEMAS["schedules"])).count() == 0
