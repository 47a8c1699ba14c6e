"""Lasting changes in the attendance of class types, told from weekly noise."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palestra.functions.dedup import current_bookings

RUNS = "array<struct<first:int,last:int,mean:double>>"


def level_runs(counts: np.ndarray) -> list[tuple[int, int, float]]:
    """The runs of equal level in a series: first and last place and mean of each.

    Of all ways to cut the series, this one has the smallest sum of squared distances from the runs' means plus a price for each run.  The price is
    3 ln(n) times the noise, which is half the mean square of the steps between neighbours.
    """
    n = len(counts)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (counts, np.square(counts)))
    noise = float(np.mean(np.square(np.diff(counts)))) / 2 if n > 1 else 0.0
    if noise == 0:
        return [(0, n - 1, float(counts[0]))]
    price = 3 * math.log(n) * noise
    best, start = np.zeros(n + 1), np.zeros(n + 1, dtype=int)
    for end in range(1, n + 1):
        spread = squares[end] - squares[:end] - np.square(sums[end] - sums[:end]) / np.arange(end, 0, -1)
        costs = best[:end] + spread + price
        start[end] = int(np.argmin(costs))
        best[end] = costs[start[end]]
    runs, end = [], n
    while end:
        first = int(start[end])
        runs.append((first, end - 1, float((sums[end] - sums[first]) / (end - first))))
        end = first
    return runs[::-1]


def _level_runs(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in series:
        yield batch.map(lambda counts: [dict(zip(("first", "last", "mean"), run)) for run in level_runs(np.asarray(counts, dtype=float))])


def attendance_shifts(enrollments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per class type the runs of weeks with a steady attendance, and the level before each.

    All series last from the first to the last week with any attendance, with 0 where a class type has none.  Bookings are counted by week before
    series are built, so a series holds one number for each week, however many bookings there are.
    """
    cur = current_bookings(enrollments, ["schedule_id", "class_date", "status"]).where("status = 'attended' and class_date is not null")
    per_day = cur.groupBy("schedule_id", "class_date").agg(F.count(F.lit(1)).alias("n"))
    weekly = per_day.join(schedules.select("schedule_id", "catalog_id"), "schedule_id").groupBy("catalog_id", F.trunc("class_date", "week").alias("week")).agg(F.sum("n").alias("n"))
    classes = weekly.groupBy("catalog_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("attended"), F.min("week").alias("first"), F.max("week").alias("last"))
    every = Window.partitionBy()  # one row for each class type
    spans = classes.withColumns({"first": F.min("first").over(every), "last": F.max("last").over(every)}).repartition("catalog_id")
    series = F.transform(F.sequence("first", "last", F.expr("interval 7 days")), lambda week: F.coalesce(F.try_element_at("attended", week), F.lit(0)))
    runs = spans.select("catalog_id", "first", F.pandas_udf(_level_runs, RUNS)(series).alias("runs")).select("catalog_id", F.col("first").alias("start"), "runs", F.posexplode("runs").alias("place", "run"))
    return runs.select(
        "catalog_id", F.expr("date_add(start, 7 * run.first)").alias("week_from"), F.expr("date_add(start, 7 * run.last)").alias("week_to"),
        F.col("run.mean").alias("avg_attended"), F.expr("if(place > 0, get(runs, place - 1).mean, null)").alias("previous_avg"))
