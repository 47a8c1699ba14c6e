"""The weekly timetable: lookups, the published timetable and double-booking checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palestra.functions.columns import hhmm_minutes, minutes_to_hhmm
from palestra.operators.tables import of_class

SCHEDULE_COLUMNS = ["schedule_id", "catalog_id", "trainer_id", "space_id", "weekday", "start_time",
                    "duration_min", "capacity", "valid_from", "valid_to"]


def schedules_for_class(schedules: DataFrame, catalog_id: int) -> DataFrame:
    """The weekly schedules of one class type.

    In the stored layout, read with the column that its folders are named by, only the folder of that class is opened.
    """
    return of_class(schedules, catalog_id).where(F.col("catalog_id") == F.lit(catalog_id)).select(*SCHEDULE_COLUMNS)


def weekly_timetable(schedules: DataFrame, class_catalog: DataFrame, trainers: DataFrame, spaces: DataFrame,
                     on) -> DataFrame:
    """The timetable in force on date ``on`` with class, trainer and room names."""
    on = F.lit(on).cast("date")
    s = schedules.where((F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (on <= F.col("valid_to"))))
    out = (s.join(class_catalog.select("catalog_id", "class_name"), "catalog_id", "left")
           .join(trainers.select("trainer_id", "trainer_name"), "trainer_id", "left")
           .join(spaces.select("space_id", "space_name", F.col("capacity").alias("_room")), "space_id", "left"))
    ends = minutes_to_hhmm(hhmm_minutes("start_time") + F.col("duration_min"))
    return out.select("schedule_id", "weekday", "start_time", ends.alias("ends_at"), "class_name", "trainer_name",
                      "space_name", F.coalesce("capacity", "_room").cast("int").alias("capacity"))


def schedule_conflicts(schedules: DataFrame, slot_minutes: int = 60) -> DataFrame:
    """Pairs of schedules that double-book a room (kind 'space') or a trainer (kind 'trainer').

    Each schedule is expanded to the ``slot_minutes`` slots its class
    touches, and pairs are found by an equi-join on (resource, weekday,
    slot): only schedules that share a slot ever meet, instead of every pair
    of a room's or trainer's schedules.
    """
    start = hhmm_minutes("start_time")
    s = schedules.select("schedule_id", "space_id", "trainer_id", "weekday", "valid_from", "valid_to",
                         start.alias("s0"), (start + F.col("duration_min")).alias("s1"))
    s = s.where(F.col("s1") > F.col("s0"))
    s = s.withColumn("slot", F.explode(F.sequence(
        F.floor(F.col("s0") / slot_minutes), F.floor((F.col("s1") - 1) / slot_minutes))))
    out = None
    for kind, res in (("space", "space_id"), ("trainer", "trainer_id")):
        a = s.select(F.col(res).alias("r"), "weekday", "slot", *[F.col(c).alias(f"a_{c}") for c in
                     ("schedule_id", "valid_from", "valid_to", "s0", "s1")])
        b = s.select(F.col(res).alias("r"), "weekday", "slot", *[F.col(c).alias(f"b_{c}") for c in
                     ("schedule_id", "valid_from", "valid_to", "s0", "s1")])
        far = F.lit("9999-12-31").cast("date")
        j = (a.join(b, ["r", "weekday", "slot"])
             .where(F.col("a_schedule_id") < F.col("b_schedule_id"))
             .where(F.col("a_valid_from") <= F.coalesce("b_valid_to", far))
             .where(F.col("b_valid_from") <= F.coalesce("a_valid_to", far)))
        overlap = F.least("a_s1", "b_s1") - F.greatest("a_s0", "b_s0")
        j = (j.where(overlap > 0)
             .select(F.lit(kind).alias("kind"), F.col("a_schedule_id").alias("schedule_a"),
                     F.col("b_schedule_id").alias("schedule_b"), "weekday", overlap.cast("int").alias("overlap_minutes"))
             .dropDuplicates(["kind", "schedule_a", "schedule_b"]))
        out = j if out is None else out.unionByName(j)
    return out
