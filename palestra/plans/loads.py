"""Bulk-load jobs: landing CSV files and cash-register workbooks into staged and quarantine tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palestra.sources import landing, workbooks
from palestra.sources.tables import Tables
from palestra.workspace import lasting_folder


def _load(loaded: DataFrame, out: str, month_of: str | None) -> DataFrame:
    """Write the load and read it back, so that lines are parsed once."""
    return loaded.sparkSession.read.parquet(landing.write_load(loaded, out, month_of)).select(*loaded.columns)


def load_member_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage member files below ``out``: accepted rows to the staged table, bad lines to quarantine."""
    t = Tables(spark, root)
    return _load(landing.load_member_files(t.import_lines), out or lasting_folder(spark, "load_member_files", root), None)


def load_payment_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load payment files; accepted rows are written partitioned by payment month."""
    t = Tables(spark, root)
    return _load(landing.load_payment_files(t.import_lines, t.members), out or lasting_folder(spark, "load_payment_files", root), "paid_on")


def load_enrollment_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load enrollment files; accepted rows are written partitioned by class month."""
    t = Tables(spark, root)
    loaded = landing.load_enrollment_files(t.import_lines, t.members, t.schedules)
    return _load(loaded, out or lasting_folder(spark, "load_enrollment_files", root), "class_date")


def import_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected lines per landing file and reason, over all three kinds of file."""
    t = Tables(spark, root)
    return landing.import_reject_summary(
        landing.load_member_files(t.import_lines), landing.load_payment_files(t.import_lines, t.members),
        landing.load_enrollment_files(t.import_lines, t.members, t.schedules))


def load_cash_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode the workbooks on the executors; stage accepted rows and quarantine the rest."""
    loaded = workbooks.load_cash_workbooks(Tables(spark, root).workbooks)
    return _load(loaded, out or lasting_folder(spark, "load_cash_workbooks", root), "paid_on")


def load_landing_folder(spark: SparkSession, folder: str, members: DataFrame, schedules: DataFrame, out: str) -> DataFrame:
    """Load all CSV files and workbooks below ``folder`` into the staged and quarantine tables below ``out``, and list the rows.

    CSV files are told apart by their folder: ``landing/members``, ``landing/payments`` or ``landing/enrollments``.  A row has its file, its line or
    worksheet row, the table it is for, its member code, date and amount, and the reason if it was rejected.
    """
    lines, none = landing.read_lines(spark, folder), F.lit(None).cast("decimal(18,2)")
    parts = [
        ("members", "members", landing.load_member_files(lines), "line_no", "joined_on", none, None),
        ("payments", "payments", landing.load_payment_files(lines, members), "line_no", "paid_on", F.col("amount"), "paid_on"),
        ("enrollments", "enrollments", landing.load_enrollment_files(lines, members, schedules), "line_no", "class_date", none, "class_date"),
        ("workbooks", "payments", workbooks.load_cash_workbooks(workbooks.read_workbooks(spark, folder)).withColumnRenamed("path", "file_name"), "row_num", "paid_on", F.col("amount"), "paid_on"),
    ]
    found = []
    for name, target, loaded, number, day, amount, month in parts:
        rows = _load(loaded, f"{out}/{name}", month)
        found.append(rows.select("file_name", F.col(number).alias("row_num"), F.lit(target).alias("target"), "member_code", F.col(day).alias("row_date"), amount.alias("amount"), "reject_reason"))
    return reduce(DataFrame.union, found)
