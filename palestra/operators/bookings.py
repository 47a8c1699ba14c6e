"""Class bookings: trends, rankings, sessions, occupancy and attendance.

Bookings arrive as versions; every analysis first reduces them to the
current version per enrollment_id (:func:`current_bookings`).  Schedules,
class types, trainers and rooms are small fixed dimensions: Spark's
size-checked broadcast (``spark.sql.autoBroadcastJoinThreshold`` and AQE's
runtime statistics) keeps them off the shuffle, so a very popular schedule
does not concentrate bookings in one task.  Results keyed by member are
always pre-aggregated to (member, day) or (member, month) before any
member-level join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palestra.functions.columns import at_time_of_day, hhmm_minutes, month_of, pct, seconds_between, wall_clock
from palestra.functions.dedup import current_bookings
from palestra.functions.ordered import running
from palestra.operators.finance import month_over_month
from palestra.operators.tables import in_months

SESSION_STATUSES = ("booked", "attended", "no_show")


def current_enrollments(enrollments: DataFrame) -> DataFrame:
    """One current row per booking with ``versions`` and ``first_booked_at``."""
    return current_bookings(enrollments, with_history=True).select(
        "enrollment_id", "member_id", "schedule_id", "class_date", "status", "channel", "booked_at",
        "updated_at", "ingested_at", "versions", "first_booked_at")


def _with_schedule(cur: DataFrame, schedules: DataFrame, cols: list[str]) -> DataFrame:
    """Current bookings whose schedule exists, with the schedule columns ``cols``."""
    return cur.join(schedules.select("schedule_id", *cols), "schedule_id", "inner")


def enrollment_trend(enrollments: DataFrame) -> DataFrame:
    """New enrollments per month (month of the first booked_at) and growth over the previous month."""
    first = enrollments.groupBy("enrollment_id").agg(F.min("booked_at").alias("first_booked_at"))
    monthly = first.groupBy(month_of("first_booked_at").alias("month")).agg(
        F.count(F.lit(1)).alias("enrollments")).where(F.col("month").isNotNull())
    return month_over_month(monthly, "enrollments", 0).orderBy("month")


def class_popularity(enrollments: DataFrame, schedules: DataFrame, class_catalog: DataFrame,
                     top: int | None = None) -> DataFrame:
    """Class types ranked by non-cancelled current bookings (DENSE_RANK, ties share a rank).

    Bookings are counted per schedule before meeting the catalog, so the
    join and the ranking window only see one row per class type.
    """
    cur = current_bookings(enrollments, ["schedule_id", "status"]).where(F.col("status") != "cancelled")
    per_schedule = cur.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("n"))
    per_class = (per_schedule.join(schedules.select("schedule_id", "catalog_id"), "schedule_id")
                 .groupBy("catalog_id").agg(F.sum("n").alias("enrollments")))
    ranked = (class_catalog.select("catalog_id", "class_name").join(per_class, "catalog_id", "left")
              .withColumn("enrollments", F.coalesce(F.col("enrollments"), F.lit(0)).cast("bigint"))
              .withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("enrollments"))).cast("bigint")))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("catalog_id", "class_name", "enrollments", "rank")


def enrollments_between(enrollments: DataFrame, start, end) -> DataFrame:
    """Bookings first made (smallest booked_at) on a day in ``[start, end)``, with their current row.

    A booking first made in the range has a row with ``booked_at`` in it, so candidates are sought there alone; in the stored layout
    only the months in the range are opened for that.  Then all versions of the candidates are read.
    """
    lo, hi = wall_clock(start), wall_clock(end)
    inside = in_months(enrollments, start, end).where((F.col("booked_at") >= lo) & (F.col("booked_at") < hi))
    versions = enrollments.join(inside.select("enrollment_id").distinct(), "enrollment_id", "left_semi")
    cur = current_bookings(versions, with_history=True)
    cur = cur.where((F.col("first_booked_at") >= lo) & (F.col("first_booked_at") < hi))
    return cur.select("enrollment_id", "member_id", "schedule_id", "class_date", "status", "channel",
                      F.to_date("first_booked_at").alias("enrolled_on"), "updated_at")


def enrollment_detail(enrollments: DataFrame, members: DataFrame, schedules: DataFrame,
                      class_catalog: DataFrame, trainers: DataFrame, spaces: DataFrame) -> DataFrame:
    """Each current booking with member, class, trainer and room names (inner joins)."""
    cur = current_bookings(enrollments, ["member_id", "schedule_id", "class_date", "status"])
    sched = (schedules.select("schedule_id", "catalog_id", "trainer_id", "space_id", "start_time")
             .join(class_catalog.select("catalog_id", "class_name"), "catalog_id")
             .join(trainers.select("trainer_id", "trainer_name"), "trainer_id")
             .join(spaces.select("space_id", "space_name"), "space_id"))
    out = (cur.join(sched, "schedule_id")
           .join(members.select("member_id", "full_name"), "member_id"))
    return out.select("enrollment_id", "member_id", "full_name", "schedule_id", "class_name", "trainer_name",
                      "space_name", "class_date", at_time_of_day("class_date", "start_time").alias("starts_at"),
                      "status")


def peak_hours_heatmap(enrollments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Bookings (not cancelled) and attendance by weekday and hour of class start."""
    cur = current_bookings(enrollments, ["schedule_id", "status"])
    per_schedule = cur.groupBy("schedule_id").agg(
        F.count(F.when(F.col("status") != "cancelled", 1)).alias("b"),
        F.count(F.when(F.col("status") == "attended", 1)).alias("a"))
    s = schedules.select("schedule_id", "weekday", (hhmm_minutes("start_time") / 60).cast("int").alias("hour"))
    return (per_schedule.join(s, "schedule_id").groupBy("weekday", "hour")
            .agg(F.sum("b").cast("bigint").alias("bookings"), F.sum("a").cast("bigint").alias("attended")))


def sessions(enrollments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per class session (schedule_id, class_date) with an existing schedule: status counts.

    Columns: schedule_id, class_date, booked (booked/attended/no_show),
    attended, cancelled, no_show, held (some booking not cancelled).
    """
    cur = current_bookings(enrollments, ["schedule_id", "class_date", "status"])
    st = F.col("status")
    per = cur.groupBy("schedule_id", "class_date").agg(
        F.count(F.when(st.isin(*SESSION_STATUSES), 1)).alias("booked"),
        F.count(F.when(st == "attended", 1)).alias("attended"),
        F.count(F.when(st == "cancelled", 1)).alias("cancelled"),
        F.count(F.when(st == "no_show", 1)).alias("no_show"),
        F.count(F.when(st.isNull() | (st != "cancelled"), 1)).alias("_not_cancelled"))
    per = per.withColumn("held", F.col("_not_cancelled") > 0).drop("_not_cancelled")
    return per.join(schedules.select("schedule_id"), "schedule_id", "left_semi")


def session_occupancy(enrollments: DataFrame, schedules: DataFrame, spaces: DataFrame) -> DataFrame:
    """Per session: bookings, attendance, cancellations, no-shows and fill against capacity."""
    s = sessions(enrollments, schedules)
    cap = (schedules.select("schedule_id", "space_id", F.col("capacity").alias("_sc"))
           .join(spaces.select("space_id", F.col("capacity").alias("_rc")), "space_id", "left")
           .select("schedule_id", F.coalesce("_sc", "_rc").cast("int").alias("capacity")))
    out = s.join(cap, "schedule_id")
    fill = F.when(F.col("capacity") != 0, F.col("booked") * F.lit(100.0) / F.col("capacity"))
    return out.select("schedule_id", "class_date", "capacity", "booked", "attended", "cancelled", "no_show",
                      fill.alias("fill_pct"))


def overbooked_sessions(enrollments: DataFrame, schedules: DataFrame, spaces: DataFrame) -> DataFrame:
    """Sessions booked beyond their capacity."""
    occ = session_occupancy(enrollments, schedules, spaces)
    return (occ.where(F.col("capacity").isNotNull() & (F.col("booked") > F.col("capacity")))
            .select("schedule_id", "class_date", "capacity", "booked",
                    (F.col("booked") - F.col("capacity")).alias("excess")))


def _per_schedule_status(enrollments: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cur = current_bookings(enrollments, ["schedule_id", "status", *(extra or [])])
    return cur


def no_show_rates(enrollments: DataFrame, schedules: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """No-show rate per class type among bookings that reached the class."""
    cur = _per_schedule_status(enrollments)
    st = F.col("status")
    per_schedule = cur.groupBy("schedule_id").agg(
        F.count(F.when(st == "attended", 1)).alias("a"), F.count(F.when(st == "no_show", 1)).alias("n"))
    per_class = (per_schedule.join(schedules.select("schedule_id", "catalog_id"), "schedule_id")
                 .groupBy("catalog_id").agg(F.sum("a").alias("attended"), F.sum("n").alias("no_show")))
    out = class_catalog.select("catalog_id", "class_name").join(per_class, "catalog_id", "left")
    out = (out.withColumn("attended", F.coalesce("attended", F.lit(0)).cast("bigint"))
           .withColumn("no_show", F.coalesce("no_show", F.lit(0)).cast("bigint")))
    rate = F.try_divide(F.col("no_show").cast("double"), (F.col("attended") + F.col("no_show")).cast("double"))
    return out.withColumn("no_show_rate", rate)


def cancellation_rates(enrollments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Cancellations per class type and class month, with the cancellation share."""
    cur = _per_schedule_status(enrollments, ["class_date"])
    per = cur.groupBy("schedule_id", month_of("class_date").alias("month")).agg(
        F.count(F.lit(1)).alias("b"), F.count(F.when(F.col("status") == "cancelled", 1)).alias("c"))
    g = (per.join(schedules.select("schedule_id", "catalog_id"), "schedule_id")
         .groupBy("catalog_id", "month").agg(F.sum("b").cast("bigint").alias("bookings"),
                                             F.sum("c").cast("bigint").alias("cancelled")))
    return g.withColumn("cancel_pct", pct(F.col("cancelled"), F.col("bookings")))


def _held_sessions(enrollments: DataFrame, schedules: DataFrame, cols: list[str]) -> DataFrame:
    s = sessions(enrollments, schedules).where("held")
    return (s.join(schedules.select("schedule_id", *cols), "schedule_id")
            .withColumn("month", month_of("class_date")))


def trainer_workload(enrollments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per trainer and month: sessions held, hours taught and attendees."""
    h = _held_sessions(enrollments, schedules, ["trainer_id", "duration_min"])
    return h.groupBy("trainer_id", "month").agg(
        F.count(F.lit(1)).alias("sessions"), (F.sum("duration_min") / F.lit(60.0)).alias("hours"),
        F.sum("attended").cast("bigint").alias("attendees"))


def space_utilization(enrollments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per room and month: sessions held, minutes booked and attendees."""
    h = _held_sessions(enrollments, schedules, ["space_id", "duration_min"])
    return h.groupBy("space_id", "month").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration_min").cast("bigint").alias("minutes"),
        F.sum("attended").cast("bigint").alias("attendees"))


def trainer_payroll(enrollments: DataFrame, schedules: DataFrame, trainers: DataFrame) -> DataFrame:
    """Monthly teaching pay per trainer: held minutes / 60 * hourly rate, rounded half up to cents."""
    h = _held_sessions(enrollments, schedules, ["trainer_id", "duration_min"])
    g = h.groupBy("trainer_id", "month").agg(F.count(F.lit(1)).alias("sessions"),
                                            F.sum("duration_min").cast("bigint").alias("minutes"))
    g = g.join(trainers.select("trainer_id", "hourly_rate"), "trainer_id")
    pay = F.round(F.col("minutes").cast("decimal(20,0)") * F.col("hourly_rate") / F.lit(60), 2)
    return g.select("trainer_id", "month", "sessions", "minutes", "hourly_rate",
                    pay.cast("decimal(18,2)").alias("pay"))


def _attended(enrollments: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cur = current_bookings(enrollments, ["member_id", "schedule_id", "class_date", "status", *(extra or [])])
    return cur.where((F.col("status") == "attended") & F.col("member_id").isNotNull())


def class_affinity(enrollments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Pairs of class types sharing attending members, with the Jaccard index.

    Members are first reduced to the set of class types they attended
    (bounded by the size of the class catalog), then identical sets are
    counted once, so pairs are generated per distinct attendance pattern
    rather than per member.
    """
    att = _attended(enrollments).select("member_id", "schedule_id").distinct()
    mc = att.join(schedules.select("schedule_id", "catalog_id"), "schedule_id").select(
        "member_id", "catalog_id").distinct()
    sets = mc.groupBy("member_id").agg(F.array_sort(F.collect_set("catalog_id")).alias("s"))
    patterns = sets.groupBy("s").agg(F.count(F.lit(1)).alias("w"))
    pairs = patterns.select("w", F.explode(F.expr(
        "flatten(transform(sequence(0, size(s) - 1), i -> "
        "transform(slice(s, i + 2, size(s)), b -> named_struct('a', s[i], 'b', b))))")).alias("p"))
    shared = pairs.groupBy(F.col("p.a").alias("catalog_a"), F.col("p.b").alias("catalog_b")).agg(
        F.sum("w").cast("bigint").alias("shared_members"))
    per_class = patterns.select("w", F.explode("s").alias("catalog_id")).groupBy("catalog_id").agg(
        F.sum("w").cast("bigint").alias("members"))
    a = per_class.select(F.col("catalog_id").alias("catalog_a"), F.col("members").alias("members_a"))
    b = per_class.select(F.col("catalog_id").alias("catalog_b"), F.col("members").alias("members_b"))
    out = shared.join(a, "catalog_a").join(b, "catalog_b")
    jac = F.col("shared_members") / (F.col("members_a") + F.col("members_b") - F.col("shared_members"))
    return out.select("catalog_a", "catalog_b", "shared_members", "members_a", "members_b",
                      jac.cast("double").alias("jaccard"))


def member_visit_frequency(enrollments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per member and month: visits (attended bookings) and distinct class types attended."""
    att = _attended(enrollments).withColumn("month", month_of("class_date"))
    per_schedule = att.groupBy("member_id", "month", "schedule_id").agg(F.count(F.lit(1)).alias("n"))
    with_class = per_schedule.join(schedules.select("schedule_id", "catalog_id"), "schedule_id", "left")
    return with_class.groupBy("member_id", "month").agg(
        F.sum("n").cast("bigint").alias("visits"), F.count_distinct("catalog_id").alias("distinct_classes"))


def retention_cohorts(enrollments: DataFrame) -> DataFrame:
    """Monthly attendance retention of cohorts by first month of attendance."""
    active = _attended(enrollments).select("member_id", month_of("class_date").alias("month")).distinct()
    cohorts = active.groupBy("member_id").agg(F.min("month").alias("cohort_month"))
    # the last month with attendance, one value computed by a global aggregate
    last = active.agg(F.max("month")).first()[0]
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(F.lit(last), "cohort_month").cast("int")))
        .alias("months_since"))
    retained = (active.join(cohorts, "member_id")
                .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
                .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("retained")))
    out = grid.join(retained, ["cohort_month", "months_since"], "left").withColumn(
        "retained", F.coalesce("retained", F.lit(0)).cast("bigint"))
    return out.select("cohort_month", F.col("months_since").cast("int"), "cohort_size", "retained",
                      (F.col("retained") * F.lit(100.0) / F.col("cohort_size")).alias("retention_pct"))


def booking_lead_times(enrollments: DataFrame, schedules: DataFrame) -> DataFrame:
    """How far ahead bookings are made, per class type: mean lead hours and share under 24 hours."""
    cur = current_bookings(enrollments, ["schedule_id", "class_date", "booked_at"], with_history=True)
    j = cur.join(schedules.select("schedule_id", "catalog_id", "start_time"), "schedule_id")
    lead = seconds_between("first_booked_at", at_time_of_day("class_date", "start_time")) / F.lit(3600.0)
    j = j.withColumn("lead", lead)
    return j.groupBy("catalog_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.avg("lead").alias("avg_lead_hours"),
        (F.avg(F.when(F.col("lead") < 24, 1.0).otherwise(0.0)) * 100).alias("short_notice_pct"))


def enrollment_late_versions(enrollments: DataFrame) -> DataFrame:
    """Per class month: versions, versions that arrived over 24 h late, and the largest delay."""
    v = enrollments.select("enrollment_id", "updated_at", "ingested_at", "class_date").dropDuplicates(
        ["enrollment_id", "updated_at"])
    delay = seconds_between("updated_at", "ingested_at")
    return v.groupBy(month_of("class_date").alias("month")).agg(
        F.count(F.lit(1)).alias("versions"), F.count(F.when(delay > 24 * 3600, 1)).alias("late"),
        F.max(delay).alias("max_delay_s"))


def approx_active_members(enrollments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct attending members per month (HyperLogLog++, relative std. error ``rsd``).

    The sketch has a fixed size per month and merges map-side, so no
    distinct-member shuffle is needed.
    """
    att = _attended(enrollments, [])
    return att.groupBy(month_of("class_date").alias("month")).agg(
        F.approx_count_distinct("member_id", rsd).alias("active_members"))


def member_attendance_streaks(enrollments: DataFrame) -> DataFrame:
    """Per member: weeks attended, number of streaks and the longest run of consecutive attended weeks.

    A week (Monday to Sunday) counts when the member attended at least one
    class in it.  Bookings are first reduced to one row per (member, week),
    so a member has at most one row per calendar week and the per-member
    window that numbers them stays small even for the walk-in account.
    Consecutive weeks share ``week_index - row_number`` (gaps and islands).
    Ties between equally long streaks go to the most recent one.
    """
    weeks = _attended(enrollments).select(
        "member_id", F.date_sub("class_date", F.pmod(F.dayofweek("class_date") + 5, 7)).alias("week")
    ).distinct()
    index = F.floor(F.date_diff("week", F.lit("1970-01-05").cast("date")) / 7)
    w = Window.partitionBy("member_id").orderBy("week")
    islands = weeks.withColumn("_island", index - F.row_number().over(w))
    streaks = islands.groupBy("member_id", "_island").agg(
        F.min("week").alias("start"), F.max("week").alias("end"), F.count(F.lit(1)).alias("weeks"))
    best = F.max_by(F.struct("start", "end", "weeks"), F.struct("weeks", "start"))
    per_member = streaks.groupBy("member_id").agg(
        F.sum("weeks").cast("bigint").alias("attended_weeks"), F.count(F.lit(1)).alias("streaks"), best.alias("_b"))
    return per_member.select(
        "member_id", "attended_weeks", "streaks", F.col("_b.weeks").cast("bigint").alias("longest_streak_weeks"),
        F.col("_b.start").alias("longest_streak_start"), F.col("_b.end").alias("longest_streak_end"))


def member_booking_conflicts(enrollments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Bookings whose time overlaps that of other bookings of the same member, with the number of those.

    Overlaps are counted, not listed: a booking overlaps all that start before it ends, less those that ended before it
    starts.  Both numbers are running counts along each member's starts and ends, taken day by day, so an account that
    shares very many bookings is split over many tasks.
    """
    cur = current_bookings(enrollments, ["member_id", "schedule_id", "class_date", "status"])
    cur = cur.where("status <> 'cancelled' and member_id is not null").join(schedules.select("schedule_id", "start_time", "duration_min"), "schedule_id")
    timed = cur.withColumn("starts_at", at_time_of_day("class_date", "start_time"))
    timed = timed.withColumn("ends_at", F.timestamp_add("MINUTE", F.col("duration_min"), F.col("starts_at"))).where("ends_at > starts_at")
    # At equal times ends come before starts, so bookings that only touch do not count.
    edges = timed.select("member_id", "enrollment_id", "starts_at", "ends_at", F.explode(F.array(
        F.struct(F.col("ends_at").alias("at"), F.lit(0).alias("start")), F.struct(F.col("starts_at").alias("at"), F.lit(1).alias("start")))).alias("edge"))
    edges = edges.select("*", "edge.*").drop("edge")
    order, day = ["at", "start", "enrollment_id"], F.to_date("at")
    edges = running(edges, ["member_id"], order, F.col("start"), day, "started")
    edges = running(edges, ["member_id"], order, 1 - F.col("start"), day, "ended")
    others = F.sum(F.when(F.col("start") == 0, F.col("started")).otherwise(-F.col("ended"))) - 1
    counted = edges.groupBy("enrollment_id").agg(others.cast("bigint").alias("conflicts")).where("conflicts > 0")
    return timed.join(counted, "enrollment_id").select("enrollment_id", "member_id", "schedule_id", "starts_at", "ends_at", "conflicts")


def trainer_substitutions(taught_sessions: DataFrame, schedules: DataFrame) -> DataFrame:
    """Sessions taught by another trainer than the scheduled one, by the last record of each session."""
    last = F.max_by("trainer_id", F.struct("recorded_at", "record_id"))
    taught = taught_sessions.groupBy("schedule_id", "class_date").agg(last.alias("taught_by"))
    planned = schedules.select("schedule_id", F.col("trainer_id").alias("scheduled_trainer_id"), "duration_min")
    changed = taught.join(planned, "schedule_id").where(F.col("taught_by").isNotNull() & ~F.col("taught_by").eqNullSafe(F.col("scheduled_trainer_id")))
    return changed.select("schedule_id", "class_date", "scheduled_trainer_id", "taught_by", "duration_min")


def class_recommendations(enrollments: DataFrame, schedules: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` class types that a member has not attended, by how alike they are to those attended.

    Two types are alike by the share of their attendees who attended both.  Scores are worked out once for each
    distinct set of attended types, of which there are far fewer than members.
    """
    attended = _attended(enrollments).select("member_id", "schedule_id").distinct().join(schedules.select("schedule_id", "catalog_id"), "schedule_id")
    sets = attended.groupBy("member_id").agg(F.array_sort(F.collect_set("catalog_id")).alias("types"))
    pairs = class_affinity(enrollments, schedules)
    alike = pairs.select("catalog_a", "catalog_b", "jaccard").union(pairs.select("catalog_b", "catalog_a", "jaccard")).toDF("attended", "catalog_id", "alike")
    scores = sets.select("types").distinct().select("types", F.explode("types").alias("attended")).join(alike, "attended")
    scores = scores.where(~F.array_contains("types", F.col("catalog_id"))).groupBy("types", "catalog_id").agg(F.round(F.sum("alike"), 6).alias("score")).where("score > 0")
    best = scores.withColumn("rank", F.row_number().over(Window.partitionBy("types").orderBy(F.desc("score"), "catalog_id"))).where(F.col("rank") <= most)
    return sets.join(best, "types").select("member_id", "rank", "catalog_id", "score")
