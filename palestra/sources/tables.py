"""Typed access to the gym tables.

Every table has one explicit schema; nothing is inferred.  Timestamps are
wall-clock times without zone (``timestamp_ntz``) and money is
``decimal(18,2)``, so that sums are exact and independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from palestra.sources.storage import latest_version

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(
        ("member_id", _L), ("member_code", _S), ("full_name", _S), ("email", _S), ("phone", _S),
        ("doc_number", _S), ("birth_date", _D), ("plan", _S), ("status", _S), ("joined_on", _D),
        ("balance", MONEY), ("updated_at", _TS), ("notes", _S)),
    "enrollments": _schema(
        ("enrollment_id", _L), ("member_id", _L), ("schedule_id", _L), ("class_date", _D),
        ("status", _S), ("channel", _S), ("booked_at", _TS), ("updated_at", _TS), ("ingested_at", _TS)),
    "payments": _schema(
        ("payment_id", _L), ("member_id", _L), ("paid_on", _D), ("paid_at", _TS), ("amount", MONEY),
        ("method", _S), ("concept", _S), ("cashier", _S)),
    "invoices": _schema(
        ("invoice_id", _L), ("payment_id", _L), ("series", _S), ("invoice_number", _L), ("issued_on", _D),
        ("subtotal", MONEY), ("tax", MONEY), ("total", MONEY), ("customer_name", _S),
        ("customer_tax_id", _S), ("voided", _B)),
    "audit_events": _schema(
        ("event_id", _L), ("event_time", _TS), ("logged_at", _TS), ("principal_id", _L), ("login_name", _S),
        ("role", _S), ("action", _S), ("object_name", _S), ("succeeded", _B), ("client_host", _S),
        ("statement", _S)),
    "change_log": _schema(
        ("seq", _L), ("ts", _TS), ("member_id", _L), ("op", _S), ("full_name", _S), ("email", _S),
        ("plan", _S), ("status", _S), ("balance", MONEY)),
    "import_lines": _schema(("file_name", _S), ("line_no", _I), ("line", _S)),
    "workbooks": _schema(
        ("path", _S), ("modification_time", _TS), ("length", _L), ("content", T.BinaryType())),
    "schedules": _schema(
        ("schedule_id", _L), ("catalog_id", _L), ("trainer_id", _L), ("space_id", _L), ("weekday", _I),
        ("start_time", _S), ("duration_min", _I), ("capacity", _I), ("valid_from", _D), ("valid_to", _D)),
    "class_catalog": _schema(
        ("catalog_id", _L), ("class_name", _S), ("category", _S), ("level", _S), ("duration_min", _I),
        ("default_capacity", _I), ("description", _S)),
    "trainers": _schema(
        ("trainer_id", _L), ("trainer_name", _S), ("specialty", _S), ("email", _S), ("hired_on", _D),
        ("hourly_rate", T.DecimalType(10, 2)), ("active", _B)),
    "spaces": _schema(
        ("space_id", _L), ("space_name", _S), ("kind", _S), ("capacity", _I), ("floor", _I)),
}

#: Tables beside the gym's own records: who taught each session.
SIGN_INS = _schema(("record_id", _L), ("schedule_id", _L), ("class_date", _D), ("trainer_id", _L), ("recorded_at", _TS))

#: The four schemas of the stored layout and their tables.
DOMAINS = {
    "people": ["members"],
    "finance": ["payments", "invoices"],
    "staff": ["trainers"],
    "operations": ["class_catalog", "spaces", "schedules", "enrollments"],
}

#: Columns of the members table, in order; used by change handling and backups.
MEMBER_COLUMNS = [f.name for f in SCHEMAS["members"].fields]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data root (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_path(root: str, name: str) -> str | None:
    """Location of a gym table in the stored layout, below its schema; None for other tables."""
    return next((f"{root.rstrip('/')}/{domain}/{name}" for domain, names in DOMAINS.items() if name in names), None)


def read_table(spark: SparkSession, root: str, name: str, layout: bool = False) -> DataFrame:
    """Read gym table ``name`` from ``root`` with its declared schema.

    ``root`` holds either plain files or the stored layout, whose latest version is read.  With ``layout`` a stored table also
    shows the column that its folders are named by, so that lookups can skip folders.
    """
    schema = SIGN_INS if name == "taught_sessions" else SCHEMAS[name]
    stored = stored_path(root, name)
    version = latest_version(spark, stored) if stored else None
    if version is None:
        return spark.read.schema(schema).parquet(table_path(root, name))
    rows = spark.read.schema(schema).parquet(version)
    return rows if layout else rows.select(*schema.names)


class Tables:
    """Lazy accessor for the gym tables under one root: ``Tables(spark, root).payments``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS and name != "taught_sessions":
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
