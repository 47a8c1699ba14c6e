"""Data-quality jobs: the integrity report and the nightly column profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palestra.operators import quality as q
from palestra.sources.tables import SCHEMAS, read_table

INTEGRITY_TABLES = ["members", "enrollments", "payments", "invoices", "schedules", "class_catalog", "trainers",
                    "spaces"]


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return q.integrity_report({n: read_table(spark, root, n) for n in INTEGRITY_TABLES})


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return q.data_quality_profile({n: read_table(spark, root, n) for n in SCHEMAS})


INTEGRITY_SQL = """
SELECT 'members_member_id_unique' AS constraint_name, (SELECT count(*) FROM (SELECT member_id FROM members WHERE member_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'members_member_code_unique', (SELECT count(*) FROM (SELECT member_code FROM members WHERE member_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'payments_payment_id_unique', (SELECT count(*) FROM (SELECT payment_id FROM payments WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'invoices_invoice_id_unique', (SELECT count(*) FROM (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'invoices_series_number_unique', (SELECT count(*) FROM (SELECT series, invoice_number FROM invoices WHERE series IS NOT NULL AND invoice_number IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'enrollments_member_fk', (SELECT count(*) FROM enrollments WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members))
UNION ALL SELECT 'enrollments_schedule_fk', (SELECT count(*) FROM enrollments WHERE schedule_id IS NOT NULL AND schedule_id NOT IN (SELECT schedule_id FROM schedules))
UNION ALL SELECT 'payments_member_fk', (SELECT count(*) FROM payments WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members))
UNION ALL SELECT 'invoices_payment_fk', (SELECT count(*) FROM invoices WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT payment_id FROM payments))
UNION ALL SELECT 'schedules_catalog_fk', (SELECT count(*) FROM schedules WHERE catalog_id IS NOT NULL AND catalog_id NOT IN (SELECT catalog_id FROM class_catalog))
UNION ALL SELECT 'schedules_trainer_fk', (SELECT count(*) FROM schedules WHERE trainer_id IS NOT NULL AND trainer_id NOT IN (SELECT trainer_id FROM trainers))
UNION ALL SELECT 'schedules_space_fk', (SELECT count(*) FROM schedules WHERE space_id IS NOT NULL AND space_id NOT IN (SELECT space_id FROM spaces))
UNION ALL SELECT 'enrollments_member_not_null', (SELECT count(*) FROM enrollments WHERE member_id IS NULL)
"""
