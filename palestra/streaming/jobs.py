"""The streaming jobs.

Each job reads a folder of arriving Parquet files with the table's declared
schema and writes through a checkpoint, so that a stopped job restarted on
the same checkpoint resumes where it stopped.  ``available_now=True``
processes everything that has arrived and then stops (the usual way to run
a stream on a schedule); otherwise the job keeps running.

Jobs that keep state per event or payment id hold it in Spark's state store.  For long streams let it live on disk:
``spark.sql.streaming.stateStore.providerClass`` =
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from palestra.functions.columns import clean_lower
from palestra.functions.dedup import BOOKING_COLUMNS, current_bookings
from palestra.operators.audit import EVENT_COLUMNS, failed_login, rules
from palestra.sources.storage import exists
from palestra.sources.tables import MONEY, SCHEMAS
from palestra.streaming.tables import MergedTable, SnapshotTable


def read_arrivals(spark: SparkSession, table: str, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of gym table ``table`` as files arrive under ``source``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _epoch_instant(ts_ntz):
    """A wall-clock timestamp as the instant with the same reading in UTC (for watermarks)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz)
    return F.timestamp_micros(micros)


def _wall_clock(instant):
    """Inverse of :func:`_epoch_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


# --- audit monitor ---------------------------------------------------------------------------

HIT_COLUMNS = EVENT_COLUMNS + ["rule"]


def audit_hits(events: DataFrame) -> DataFrame:
    """Events matching any monitoring rule, one row per (event, rule)."""
    parts = [events.where(pred).select(*EVENT_COLUMNS, F.lit(name).alias("rule")) for name, pred in rules().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_monitor(spark: SparkSession, source: str, output: str, checkpoint: str,
                  available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Run the three audit rules on arriving events; append each new hit with its rule name.

    The hits table is partitioned by event day.  Each micro-batch removes
    hits already stored for the days it touches (events can be repeated and
    days late), so re-delivered events and re-run micro-batches add nothing.
    """
    events = read_arrivals(spark, "audit_events", source, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        hits = audit_hits(batch).dropDuplicates(["event_id", "rule"]).withColumn("event_day", F.to_date("event_time"))
        found = hits = hits.persist()
        days = [r["event_day"] for r in hits.select("event_day").distinct().collect()]
        if days:
            if exists(spark, output):
                stored = (spark.read.parquet(output).where(F.col("event_day").isin(*days))
                          .select("event_id", "rule", "event_day"))
                hits = hits.join(stored, ["event_id", "rule", "event_day"], "left_anti")
            hits.hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(output)
        found.unpersist()

    return _start(events, sink, checkpoint, available_now)


def read_audit_hits(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*HIT_COLUMNS)


# --- brute-force login alerts ----------------------------------------------------------------

ALERT_SCHEMA = T.StructType([
    T.StructField("login", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()), T.StructField("failures", T.LongType()),
    T.StructField("hosts", T.LongType())])


def failed_login_bursts(spark: SparkSession, source: str, output: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None,
                        threshold: int = 5, window_minutes: int = 10, lateness: str = "72 hours") -> StreamingQuery:
    """Alert on ``threshold`` or more failed logins for one login name in a fixed window of event time.

    Windowed counts live in the streaming state store; events later than
    ``lateness`` behind the newest event are dropped by the watermark and
    the state of closed windows is released.  Repeated events are dropped by
    their id first, so a window holds counts only.  Every micro-batch upserts the
    windows that reached the threshold into the alerts table.
    """
    events = read_arrivals(spark, "audit_events", source, files_per_batch).where(failed_login())
    events = events.withColumn("_t", _epoch_instant(F.col("event_time"))).withWatermark("_t", lateness).dropDuplicates(["event_id", "_t"])
    counts = events.groupBy(clean_lower("login_name").alias("login"),
                            F.window("_t", f"{window_minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.size(F.collect_set("client_host")).cast("bigint").alias("hosts"))
    table = SnapshotTable(spark, output, ALERT_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        alerts = batch.where(F.col("failures") >= threshold).select(
            "login", _wall_clock(F.col("w.start")).alias("window_start"),
            _wall_clock(F.col("w.end")).alias("window_end"), "failures", "hosts")
        old = table.read(before=batch_id)
        kept = old.join(alerts.select("login", "window_start"), ["login", "window_start"], "left_anti")
        table.commit(kept.unionByName(alerts), batch_id)
        batch.unpersist()

    return _start(counts, sink, checkpoint, available_now, mode="update")


# --- current bookings and live occupancy -----------------------------------------------------

def _booking_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, SCHEMAS["enrollments"], lambda rows: current_bookings(rows, BOOKING_COLUMNS))


def enrollment_upsert(spark: SparkSession, source: str, output: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the current-bookings table up to date from arriving booking versions.

    Each micro-batch adds its newest version per booking, and readers take the newest of all; a late version with an older
    ``updated_at`` never replaces a newer one and repeats change nothing.
    """
    table = _booking_table(spark, output)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.add(current_bookings(batch, BOOKING_COLUMNS), batch_id)

    return _start(read_arrivals(spark, "enrollments", source, files_per_batch), sink, checkpoint, available_now)


def read_current_bookings(spark: SparkSession, output: str) -> DataFrame:
    return _booking_table(spark, output).read().select("enrollment_id", *BOOKING_COLUMNS)


OCCUPANCY_SCHEMA = T.StructType([T.StructField("schedule_id", T.LongType()), T.StructField("class_date", T.DateType())]
                                + [T.StructField(c, T.LongType()) for c in
                                   ("booked", "attended", "cancelled", "no_show", "bookings")])
_STATUS_COUNTS = {"booked": ("booked", "attended", "no_show"), "attended": ("attended",),
                  "cancelled": ("cancelled",), "no_show": ("no_show",)}


def _occupancy_table(spark: SparkSession, path: str) -> MergedTable:
    counts = [*_STATUS_COUNTS, "bookings"]

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("schedule_id", "class_date").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]).where("bookings > 0")

    return MergedTable(spark, path, OCCUPANCY_SCHEMA, merge)


def session_occupancy_stream(spark: SparkSession, source: str, output: str, checkpoint: str, schedules: DataFrame,
                             available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain per-session occupancy (schedule_id, class_date) from arriving booking versions.

    The job keeps its own current-bookings table (``<output>/bookings``).  Each micro-batch looks up the bookings it touches, and the
    difference between their rows before and after becomes +1/-1 status counts per session, which are added to the
    occupancy table (``<output>/occupancy``).
    """
    bookings = _booking_table(spark, f"{output}/bookings")
    occupancy = _occupancy_table(spark, f"{output}/occupancy")
    known = schedules.select("schedule_id").distinct()

    def counts(rows: DataFrame, sign: int) -> DataFrame:
        st = F.col("status")
        return rows.select("schedule_id", "class_date", *[
            (F.when(st.isin(*values), sign).otherwise(0)).cast("bigint").alias(name)
            for name, values in _STATUS_COUNTS.items()], F.lit(sign).cast("bigint").alias("bookings"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = current_bookings(batch, BOOKING_COLUMNS).persist()
        touched = bookings.rows(before=batch_id).join(new.select("enrollment_id"), "enrollment_id", "left_semi")
        before = current_bookings(touched, BOOKING_COLUMNS).persist()
        after = current_bookings(before.unionByName(new), BOOKING_COLUMNS)
        changes = counts(before, -1).unionByName(counts(after, 1)).join(known, "schedule_id", "left_semi")
        sums = [F.sum(c).alias(c) for c in (*_STATUS_COUNTS, "bookings")]
        occupancy.add(changes.groupBy("schedule_id", "class_date").agg(*sums), batch_id)
        bookings.add(new, batch_id)
        before.unpersist()
        new.unpersist()

    return _start(read_arrivals(spark, "enrollments", source, files_per_batch), sink, checkpoint, available_now)


def read_session_occupancy(spark: SparkSession, output: str) -> DataFrame:
    return (_occupancy_table(spark, f"{output}/occupancy").read()
            .select("schedule_id", "class_date", "booked", "attended", "cancelled", "no_show"))


# --- daily revenue -------------------------------------------------------------------------------

DAILY_REVENUE_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("revenue", MONEY),
                                     T.StructField("payments", T.LongType())])


def daily_revenue(spark: SparkSession, source: str, output: str, checkpoint: str,
                  available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain revenue and payment counts per day from arriving payments, counting re-sent payments once.

    Seen payment ids are kept in the streaming state store (checkpointed
    with the query), so a copy arriving in any later micro-batch, or after
    a restart, is dropped.  Updated days are upserted into the daily table.
    """
    payments = read_arrivals(spark, "payments", source, files_per_batch).dropDuplicates(["payment_id"])
    per_day = payments.groupBy(F.to_date("paid_at").alias("day")).agg(
        F.sum("amount").cast("decimal(18,2)").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    table = SnapshotTable(spark, output, DAILY_REVENUE_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        old = table.read(before=batch_id)
        table.commit(old.join(batch.select("day"), "day", "left_anti").unionByName(batch), batch_id)
        batch.unpersist()

    return _start(per_day, sink, checkpoint, available_now, mode="update")


def read_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    return SnapshotTable(spark, output, DAILY_REVENUE_SCHEMA).read()
