"""Finance jobs: revenue, till closing, spenders, refunds, invoices and double charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palestra.operators import finance as fin
from palestra.operators.tables import write_table
from palestra.sources.tables import Tables, read_table
from palestra.workspace import new_folder

# Shared SQL fragments: one row per payment with its day and month.
_PAYMENTS = """
  p AS (SELECT DISTINCT ON (payment_id) *, CAST(paid_at AS DATE) AS day,
               CAST(date_trunc('month', paid_at) AS DATE) AS month FROM payments)"""


def revenue_mom(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fin.revenue_mom(t.payments)


MONTHLY_REVENUE_SQL = f"""
WITH {_PAYMENTS},
  m AS (SELECT month, sum(amount) AS revenue FROM p GROUP BY month),
  cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
  f AS (SELECT cal.month, coalesce(m.revenue, 0) AS revenue FROM cal LEFT JOIN m USING (month)),
  l AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS previous FROM f)
SELECT month, revenue, previous, revenue - previous AS change,
       CASE WHEN previous <> 0 THEN 100.0 * CAST(revenue - previous AS DOUBLE) / CAST(previous AS DOUBLE) END AS growth_pct
FROM l
"""


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return fin.revenue_rollup(Tables(spark, root).payments)


REVENUE_ROLLUP_SQL = f"""
WITH {_PAYMENTS}
SELECT CASE grouping(month, concept) WHEN 0 THEN 'month_concept' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       month, concept, sum(amount) AS revenue, count(*) AS payments
FROM p GROUP BY ROLLUP (month, concept)
"""


def daily_cash_close(spark: SparkSession, root: str) -> DataFrame:
    return fin.daily_cash_close(Tables(spark, root).payments)


DAILY_CASH_CLOSE_SQL = f"""
WITH {_PAYMENTS}
SELECT day, cashier, lower(trim(method)) AS method, count(*) AS payments,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS gross,
       coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS refunds,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0) + coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS net
FROM p GROUP BY ALL
"""


def top_members_by_spend(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    return fin.top_members_by_spend(Tables(spark, root).payments, top)


TOP_SPENDERS_SQL = f"""
WITH {_PAYMENTS},
  s AS (SELECT month, member_id, sum(amount) AS spend FROM p GROUP BY ALL),
  r AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY spend DESC) AS rank FROM s)
SELECT month, member_id, spend, rank FROM r WHERE rank <= 10
"""


def member_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return fin.member_lifetime_value(Tables(spark, root).payments)


LIFETIME_VALUE_SQL = f"""
WITH {_PAYMENTS}
SELECT member_id, min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at, count(*) AS payments,
       sum(amount) AS net_total, count(DISTINCT month) AS months_active
FROM p GROUP BY member_id
"""


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return fin.payment_method_mix(Tables(spark, root).payments)


METHOD_MIX_SQL = f"""
WITH {_PAYMENTS},
  g AS (SELECT month, lower(trim(method)) AS method, count(*) AS payments, sum(amount) AS amount FROM p GROUP BY ALL)
SELECT *, 100.0 * payments / sum(payments) OVER (PARTITION BY month) AS share_pct FROM g
"""


def refunds_report(spark: SparkSession, root: str) -> DataFrame:
    return fin.refunds_report(Tables(spark, root).payments)


REFUNDS_SQL = f"""
WITH {_PAYMENTS},
  g AS (SELECT month, concept, count(*) FILTER (WHERE amount < 0) AS refunds,
               coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS refunded,
               coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS gross FROM p GROUP BY ALL)
SELECT *, CASE WHEN gross <> 0 THEN 100.0 * CAST(refunded AS DOUBLE) / CAST(gross AS DOUBLE) END AS refund_pct FROM g
"""


def payments_between(spark: SparkSession, root: str, start: str = "2024-03-15",
                     end: str = "2024-06-15") -> DataFrame:
    return fin.payments_between(read_table(spark, root, "payments", layout=True), start, end)


PAYMENTS_IN_RANGE_SQL = """
SELECT DISTINCT ON (payment_id) payment_id, member_id, paid_on, paid_at, amount, method, concept, cashier
FROM payments WHERE CAST(paid_at AS DATE) >= DATE '2024-03-15' AND CAST(paid_at AS DATE) < DATE '2024-06-15'
"""


def payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fin.payment_ledger(t.payments, t.invoices)


PAYMENT_LEDGER_SQL = f"""
WITH {_PAYMENTS}
SELECT p.payment_id, p.member_id, p.paid_at, p.amount, i.invoice_id, i.series, i.invoice_number, i.total, i.voided,
       i.invoice_id IS NOT NULL AS has_invoice
FROM p LEFT JOIN invoices i USING (payment_id)
"""


def invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fin.invoice_reconciliation(t.payments, t.invoices)


INVOICE_DISCREPANCIES_SQL = f"""
WITH {_PAYMENTS},
  i AS (SELECT * FROM invoices WHERE NOT voided),
  s AS (SELECT payment_id, sum(total) AS invoice_total FROM i GROUP BY payment_id),
  pj AS (SELECT p.payment_id, p.amount AS payment_amount, s.invoice_total FROM p LEFT JOIN s USING (payment_id)),
  u AS (
    SELECT 'missing_invoice' AS issue, payment_id, NULL::BIGINT AS invoice_id, payment_amount, NULL::DECIMAL(18,2) AS invoice_total
    FROM pj WHERE payment_amount > 0 AND invoice_total IS NULL
    UNION ALL
    SELECT 'amount_mismatch', payment_id, NULL, payment_amount, invoice_total FROM pj
    WHERE invoice_total IS NOT NULL AND invoice_total <> payment_amount
    UNION ALL
    SELECT 'orphan_invoice', NULL, invoice_id, NULL, total FROM i WHERE payment_id NOT IN (SELECT payment_id FROM p)
    UNION ALL
    SELECT 'tax_mismatch', i.payment_id, i.invoice_id, p.amount, i.total FROM i LEFT JOIN p USING (payment_id)
    WHERE i.subtotal + i.tax <> i.total)
SELECT *, invoice_total - payment_amount AS difference FROM u
"""


def invoice_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    return fin.invoice_number_gaps(Tables(spark, root).invoices)


INVOICE_GAPS_SQL = """
WITH n AS (SELECT DISTINCT series, invoice_number FROM invoices),
  l AS (SELECT series, invoice_number, lag(invoice_number) OVER (PARTITION BY series ORDER BY invoice_number) AS prev FROM n)
SELECT series, prev + 1 AS gap_start, invoice_number - 1 AS gap_end, invoice_number - prev - 1 AS missing
FROM l WHERE invoice_number - prev > 1
"""


def duplicate_charges(spark: SparkSession, root: str) -> DataFrame:
    return fin.duplicate_charges(Tables(spark, root).payments)


DOUBLE_CHARGES_SQL = f"""
WITH {_PAYMENTS},
  q AS (SELECT payment_id, member_id, amount, lower(trim(method)) AS method, paid_at FROM p)
SELECT a.member_id, a.payment_id AS first_payment_id, b.payment_id AS second_payment_id, a.amount, a.method,
       CAST(floor(date_diff('microsecond', a.paid_at, b.paid_at) / 1000000) AS BIGINT) AS seconds_apart
FROM q a JOIN q b ON a.member_id = b.member_id AND a.amount = b.amount AND a.method = b.method
 AND a.payment_id <> b.payment_id
 AND (a.paid_at < b.paid_at OR (a.paid_at = b.paid_at AND a.payment_id < b.payment_id))
 AND date_diff('microsecond', a.paid_at, b.paid_at) <= 300000000
"""


def rfm_segments(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    return fin.rfm_segments(Tables(spark, root).payments, as_of)


RFM_SQL = f"""
WITH {_PAYMENTS},
  m AS (SELECT member_id, CAST(DATE '2025-01-01' - max(day) AS INTEGER) AS recency_days, count(*) AS frequency,
               sum(amount) AS monetary FROM p GROUP BY member_id),
  n AS (SELECT count(*) AS n FROM m),
  s AS (SELECT m.*,
    (SELECT count(*) FROM m x WHERE x.recency_days > m.recency_days) AS wr,
    (SELECT count(*) FROM m x WHERE x.frequency < m.frequency) AS wf,
    (SELECT count(*) FROM m x WHERE x.monetary < m.monetary) AS wm FROM m),
  sc AS (SELECT s.*, CAST(least(5, 1 + (5 * wr) // n) AS INTEGER) AS r_score,
    CAST(least(5, 1 + (5 * wf) // n) AS INTEGER) AS f_score,
    CAST(least(5, 1 + (5 * wm) // n) AS INTEGER) AS m_score FROM s, n)
SELECT member_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM sc
"""


def payment_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return fin.payment_amount_quantiles(Tables(spark, root).payments)


def deferred_revenue(spark: SparkSession, root: str) -> DataFrame:
    return fin.deferred_revenue(Tables(spark, root).payments)


DEFERRED_REVENUE_SQL = f"""
WITH {_PAYMENTS},
  n AS (SELECT month, amount, CAST(amount * 100 AS BIGINT) AS cents,
               CASE concept WHEN 'annual_fee' THEN 12 WHEN 'quarterly_fee' THEN 3 ELSE 1 END AS n FROM p WHERE month IS NOT NULL),
  i AS (SELECT *, unnest(range(n)) AS i FROM n),
  e AS (SELECT CAST(month + to_months(i) AS DATE) AS month, sum(CASE WHEN i = n - 1 THEN cents - (n - 1) * trunc(cents / n) ELSE trunc(cents / n) END) / 100 AS earned
        FROM (SELECT month, cents, n, CAST(i AS INTEGER) AS i FROM i) GROUP BY 1),
  r AS (SELECT month, sum(amount) AS received FROM n GROUP BY 1),
  cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM e),
  b AS (SELECT month, coalesce(received, 0) AS received, coalesce(earned, 0) AS earned FROM cal LEFT JOIN r USING (month) LEFT JOIN e USING (month))
SELECT *, round(sum(received - earned) OVER (ORDER BY month), 2) AS deferred FROM b
"""


def revenue_by_plan_held(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fin.revenue_by_plan_held(t.payments, t.members, t.change_log)


REVENUE_BY_PLAN_SQL = f"""
WITH {_PAYMENTS},
  c AS (SELECT DISTINCT ON (seq) * FROM change_log),
  h AS (SELECT p.payment_id, arg_max(struct_pack(op := c.op, plan := c.plan), c.seq) AS r
        FROM p JOIN c ON c.member_id = p.member_id AND c.ts <= p.paid_at GROUP BY 1)
SELECT p.month, CASE WHEN h.payment_id IS NULL THEN m.plan WHEN h.r.op <> 'D' THEN h.r.plan END AS plan,
       sum(p.amount) AS revenue, count(*) AS payments, count(DISTINCT p.member_id) AS payers
FROM p LEFT JOIN h USING (payment_id) LEFT JOIN members m ON m.member_id = p.member_id GROUP BY ALL
"""


def issue_missing_invoices(spark: SparkSession, root: str, series: str = "FA00", issued_on: str = "2025-01-02", out: str | None = None) -> DataFrame:
    """Add the invoices that payments still lack to a new version of the invoices table below ``out``, and return the new ones.

    With the stored layout, let ``out`` be ``root``: later jobs then read the new version, and the old one stays beside it.
    """
    t, out = Tables(spark, root), out or new_folder(spark, "issue_missing_invoices")
    issued = fin.missing_invoices(t.payments, t.invoices, series, issued_on)
    before = t.invoices
    write_table(before.unionByName(issued), out, "invoices")
    new = read_table(spark, out, "invoices").join(before.select("invoice_id"), "invoice_id", "left_anti")
    return new.select("invoice_id", "payment_id", "series", "invoice_number", "issued_on", "subtotal", "tax", "total")


ISSUED_INVOICES_SQL = f"""
WITH {_PAYMENTS},
  l AS (SELECT *, row_number() OVER (ORDER BY paid_at, payment_id) AS place FROM p
        WHERE amount > 0 AND payment_id NOT IN (SELECT payment_id FROM invoices WHERE NOT voided AND payment_id IS NOT NULL))
SELECT place + (SELECT coalesce(max(invoice_id), 0) FROM invoices) AS invoice_id, payment_id, 'FA00' AS series,
       place + (SELECT coalesce(max(invoice_number), 0) FROM invoices WHERE series = 'FA00') AS invoice_number, DATE '2025-01-02' AS issued_on,
       round(amount / 1.13, 2) AS subtotal, amount - round(amount / 1.13, 2) AS tax, amount AS total
FROM l
"""
