"""The job that stores the gym's tables under their schemas, laid out for the frequent lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palestra.operators.tables import write_table
from palestra.sources.tables import DOMAINS, read_table
from palestra.workspace import lasting_folder


def store_gym_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the eight tables below ``out`` and list what is stored, by month or class type where tables are laid out so.

    ``out`` is then a root for every other job.  Storing again makes new versions, which take the place of the old ones.
    """
    out, found = out or lasting_folder(spark, "gym_tables", root), []
    for domain, names in DOMAINS.items():
        for name in names:
            write_table(read_table(spark, root, name), out, name)
            stored = read_table(spark, out, name, layout=True)
            keys = {"payments": ["month"], "enrollments": ["month"], "schedules": ["catalog_id"]}.get(name, [])
            rows = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            found.append(rows.select(
                F.lit(domain).alias("schema_name"), F.lit(name).alias("table_name"),
                (F.col("month") if "month" in keys else F.lit(None).cast("date")).alias("month"),
                (F.col("catalog_id") if "catalog_id" in keys else F.lit(None).cast("bigint")).alias("catalog_id"), "rows"))
    return reduce(DataFrame.union, found)


STORED_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{domain}' AS schema_name, '{name}' AS table_name, "
    + {
        "payments": "CAST(date_trunc('month', paid_at) AS DATE) AS month, CAST(NULL AS BIGINT) AS catalog_id, count(*) AS rows FROM payments GROUP BY ALL",
        "enrollments": "CAST(date_trunc('month', booked_at) AS DATE), NULL, count(*) FROM enrollments GROUP BY ALL",
        "schedules": "NULL, catalog_id, count(*) FROM schedules GROUP BY ALL",
    }.get(name, f"CAST(NULL AS DATE) AS month, CAST(NULL AS BIGINT) AS catalog_id, count(*) AS rows FROM {name}")
    for domain, names in DOMAINS.items() for name in names
)
