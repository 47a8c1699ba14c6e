"""Key and reference integrity, and the per-column data-quality profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of key values held by more than one row (NULL keys ignored)."""
    g = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).groupBy(*keys).count()
    return g.agg(F.count(F.when(F.col("count") > 1, 1)).alias("violations"))


def _orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, counted per key before the join so that no key is hot."""
    keys = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k")).count()
    lost = keys.join(parent.select(F.col(pk).alias("_k")), "_k", "left_anti")
    return lost.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))


def integrity_report(db: dict[str, DataFrame]) -> DataFrame:
    """One row per constraint (13 in all) with its number of violations, zero when clean."""
    m, e, p, i = db["members"], db["enrollments"], db["payments"], db["invoices"]
    s = db["schedules"]
    checks = [
        ("members_member_id_unique", _duplicates(m, ["member_id"])),
        ("members_member_code_unique", _duplicates(m, ["member_code"])),
        ("payments_payment_id_unique", _duplicates(p, ["payment_id"])),
        ("invoices_invoice_id_unique", _duplicates(i, ["invoice_id"])),
        ("invoices_series_number_unique", _duplicates(i, ["series", "invoice_number"])),
        ("enrollments_member_fk", _orphans(e, "member_id", m, "member_id")),
        ("enrollments_schedule_fk", _orphans(e, "schedule_id", s, "schedule_id")),
        ("payments_member_fk", _orphans(p, "member_id", m, "member_id")),
        ("invoices_payment_fk", _orphans(i, "payment_id", p, "payment_id")),
        ("schedules_catalog_fk", _orphans(s, "catalog_id", db["class_catalog"], "catalog_id")),
        ("schedules_trainer_fk", _orphans(s, "trainer_id", db["trainers"], "trainer_id")),
        ("schedules_space_fk", _orphans(s, "space_id", db["spaces"], "space_id")),
        ("enrollments_member_not_null",
         e.agg(F.count(F.when(F.col("member_id").isNull(), 1)).alias("violations"))),
    ]
    parts = [df.select(F.lit(name).alias("constraint_name"), F.col("violations").cast("bigint"))
             for name, df in checks]
    return reduce(DataFrame.unionByName, parts)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct values and blank strings (empty or only white space) per column of one table.

    All columns are profiled in one pass: the table is unpivoted into
    (column, value-as-text) pairs, distinct values are found by a
    (column, value) aggregation, and counts are summed per column.
    Long values stand for themselves by their SHA-256, so the shuffle stays small.
    """
    fields = df.schema.fields

    def as_text(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, T.BinaryType):
            return F.sha2(c, 256)
        text = c.cast("string")
        return F.when(F.length(text) > 64, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)

    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), as_text(f).alias("v"),
                 F.col(f.name).rlike(r"^[ \t\n\x0B\f\r]*$").alias("blank") if isinstance(f.dataType, T.StringType)
                 else F.lit(None).cast("boolean").alias("blank"))
        for i, f in enumerate(fields)])).alias("c")).select("c.*")
    per_value = cells.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"),
                                           F.count(F.when(F.col("blank"), 1)).alias("b"))
    per_col = per_value.groupBy("i").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("v").alias("distinct_values"), F.sum("b").alias("blank"))
    names = df.sparkSession.createDataFrame(
        [(i, f.name, isinstance(f.dataType, T.StringType)) for i, f in enumerate(fields)],
        "i int, column_name string, is_text boolean")
    out = names.join(F.broadcast(per_col), "i", "left")
    return out.select(
        F.lit(name).alias("table_name"), "column_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.when(F.col("is_text"), F.coalesce("blank", F.lit(0))).cast("bigint").alias("blank_text"))


def data_quality_profile(db: dict[str, DataFrame]) -> DataFrame:
    """Profile of every column of every table in ``db``."""
    return reduce(DataFrame.unionByName, [profile_table(n, df) for n, df in db.items()])
