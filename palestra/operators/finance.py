"""Payments, invoices and revenue analyses.

Every function takes DataFrames with the gym schemas and returns a
DataFrame.  Payments are first reduced to one row per payment_id; money is
summed as ``decimal(18,2)`` so totals are exact.  Wide facts are always
aggregated before they meet another table, so the walk-in account (a large
share of all payments) is collapsed map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palestra.functions.calendar import fill_months
from palestra.functions.columns import clean_lower, day_of, month_of, pct, wall_clock, whole_seconds_between
from palestra.functions.dedup import distinct_changes, distinct_payments
from palestra.functions.ordered import count_below, neighbor, running
from palestra.operators.tables import in_months
from palestra.workspace import checkpoint_root

MONEY = "decimal(18,2)"


def _money(c) -> F.Column:
    return c.cast(MONEY)


def paid_payments(payments: DataFrame) -> DataFrame:
    """Distinct payments with ``day`` (date of paid_at) and ``month`` (its first day)."""
    p = distinct_payments(payments)
    return p.withColumn("day", day_of("paid_at")).withColumn("month", month_of(day_of("paid_at")))


def month_over_month(monthly: DataFrame, value: str, zero) -> DataFrame:
    """Fill calendar months between the first and last with ``zero`` and add previous/change/growth.

    ``monthly`` has one row per month that has data (a handful of rows per
    year), so the unpartitioned ``lag`` window runs on a tiny input.
    """
    filled = fill_months(monthly.select("month", value), {value: F.lit(zero)})
    w = Window.orderBy("month")
    out = (filled.withColumn("previous", F.lag(value).over(w))
           .withColumn("change", F.col(value) - F.col("previous")))
    out = out.withColumn("change", out["change"].cast(monthly.schema[value].dataType))
    growth = F.when(F.col("previous") != 0,
                    F.col("change").cast("double") * F.lit(100.0) / F.col("previous").cast("double"))
    return out.withColumn("growth_pct", growth).select("month", value, "previous", "change", "growth_pct")


def revenue_mom(payments: DataFrame) -> DataFrame:
    """Monthly revenue (refunds included) against the previous calendar month."""
    monthly = (paid_payments(payments).groupBy("month")
               .agg(_money(F.sum("amount")).alias("revenue")))
    return month_over_month(monthly, "revenue", 0).orderBy("month")


def revenue_rollup(payments: DataFrame) -> DataFrame:
    """Revenue by month and concept, with month subtotals and a grand total (ROLLUP)."""
    p = paid_payments(payments)
    r = p.rollup("month", "concept").agg(
        _money(F.sum("amount")).alias("revenue"), F.count(F.lit(1)).alias("payments"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "month_concept").when(F.col("_g") == 1, "month")
             .otherwise("total"))
    return r.select(level.alias("level"), "month", "concept", "revenue", "payments")


def daily_cash_close(payments: DataFrame) -> DataFrame:
    """Per day, cashier and method: payments, gross takings, refunds and net."""
    p = paid_payments(payments).withColumn("method", clean_lower("method"))
    amt = F.col("amount")
    return (p.groupBy("day", "cashier", "method").agg(
        F.count(F.lit(1)).alias("payments"),
        _money(F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0))).alias("gross"),
        _money(F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0))).alias("refunds"))
        .withColumn("net", _money(F.col("gross") + F.col("refunds"))))


def top_members_by_spend(payments: DataFrame, top: int = 10) -> DataFrame:
    """Each month's ``top`` biggest net spenders; ties at the cut are all kept.

    The ``rank <= top`` filter lets Spark insert a partial window-group limit
    before the shuffle, so each month ships at most ``top`` candidates per task.
    """
    spend = (paid_payments(payments).groupBy("month", "member_id")
             .agg(_money(F.sum("amount")).alias("spend")))
    w = Window.partitionBy("month").orderBy(F.desc("spend"))
    return (spend.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
            .select("month", "member_id", "spend", F.col("rank").cast("int").alias("rank")))


def member_lifetime_value(payments: DataFrame) -> DataFrame:
    """Per paying member: first and last payment, count, net total and active months."""
    per_month = paid_payments(payments).groupBy("member_id", "month").agg(
        F.min("paid_at").alias("first"), F.max("paid_at").alias("last"),
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    return per_month.groupBy("member_id").agg(
        F.min("first").alias("first_paid_at"), F.max("last").alias("last_paid_at"),
        F.sum("n").alias("payments"), _money(F.sum("total")).alias("net_total"),
        F.count(F.lit(1)).alias("months_active"))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Monthly split of payments by method: count, amount and share of the month's payments."""
    p = paid_payments(payments).withColumn("method", clean_lower("method"))
    g = p.groupBy("month", "method").agg(F.count(F.lit(1)).alias("payments"),
                                         _money(F.sum("amount")).alias("amount"))
    month_total = F.sum("payments").over(Window.partitionBy("month"))
    return g.withColumn("share_pct", pct(F.col("payments"), month_total))


def refunds_report(payments: DataFrame) -> DataFrame:
    """Refunds per month and concept against gross takings."""
    p = paid_payments(payments)
    amt = F.col("amount")
    g = p.groupBy("month", "concept").agg(
        F.count(F.when(amt < 0, 1)).alias("refunds"),
        _money(F.coalesce(-F.sum(F.when(amt < 0, amt)), F.lit(0))).alias("refunded"),
        _money(F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0))).alias("gross"))
    return g.withColumn("refund_pct", pct(F.col("refunded"), F.col("gross")))


def payments_between(payments: DataFrame, start, end) -> DataFrame:
    """Payments whose day (date of paid_at) lies in ``[start, end)``, one row per payment_id.

    The range on ``paid_at`` is pushed into the Parquet scan, and a table in the stored layout opens only the months in it.
    """
    rows = in_months(payments, start, end).where((F.col("paid_at") >= wall_clock(start)) & (F.col("paid_at") < wall_clock(end)))
    cols = ["payment_id", "member_id", "paid_on", "paid_at", "amount", "method", "concept", "cashier"]
    return distinct_payments(rows.select(*cols))


#: Months that a fee covers; any other payment covers one.
MONTHS_COVERED = {"annual_fee": 12, "quarterly_fee": 3}


def deferred_revenue(payments: DataFrame) -> DataFrame:
    """Per month: fees received, the part earned by serving that month, and what is still owed in service at its end.

    A fee is earned in equal shares of whole cents over the months it covers; the last month takes the rest.
    """
    covered = F.lit(1)
    for concept, n in MONTHS_COVERED.items():
        covered = F.when(F.col("concept") == concept, n).otherwise(covered)
    paid = paid_payments(payments).select("month", "amount", covered.alias("n"), F.expr("bigint(amount * 100)").alias("cents"))
    months = F.posexplode(F.expr("sequence(month, add_months(month, n - 1), interval 1 month)")).alias("i", "served")
    shares = paid.where("month is not null").select("cents", "n", months).select("served", F.expr("if(i = n - 1, cents - (n - 1) * (cents div n), cents div n)").alias("cents"))
    earned = shares.groupBy(F.col("served").alias("month")).agg(_money(F.sum("cents").cast("decimal(20,0)") / 100).alias("earned"))
    received = paid.groupBy("month").agg(_money(F.sum("amount")).alias("received"))
    zero = F.lit(0).cast(MONEY)
    monthly = fill_months(received.join(earned, "month", "full").where("month is not null"), {"received": zero, "earned": zero})
    monthly = monthly.withColumns({c: F.coalesce(c, zero) for c in ("received", "earned")})
    upto = Window.orderBy("month")  # one row a month
    return monthly.select("month", "received", "earned", _money(F.sum(F.col("received") - F.col("earned")).over(upto)).alias("deferred"))


def payment_ledger(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each payment with each of its invoices (voided ones too); payments without one get NULLs."""
    p = distinct_payments(payments).select("payment_id", "member_id", "paid_at", "amount")
    inv = invoices.select("payment_id", "invoice_id", "series", "invoice_number", "total", "voided")
    return (p.join(inv, "payment_id", "left")
            .withColumn("has_invoice", F.col("invoice_id").isNotNull())
            .select("payment_id", "member_id", "paid_at", "amount", "invoice_id", "series",
                    "invoice_number", "total", "voided", "has_invoice"))


def invoice_reconciliation(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every discrepancy between payments and (non-voided) invoices.

    Issues: ``missing_invoice`` (positive payment without invoice),
    ``amount_mismatch`` (invoice totals differ from the amount),
    ``orphan_invoice`` (invoice for an unknown payment) and ``tax_mismatch``
    (subtotal + tax differs from total).
    """
    p = distinct_payments(payments).select("payment_id", F.col("amount").alias("payment_amount"))
    inv = invoices.where(~F.col("voided"))
    per_payment = inv.groupBy("payment_id").agg(_money(F.sum("total")).alias("invoice_total"))
    pj = p.join(per_payment, "payment_id", "left")
    missing = pj.where((F.col("payment_amount") > 0) & F.col("invoice_total").isNull()).select(
        F.lit("missing_invoice").alias("issue"), "payment_id", F.lit(None).cast("bigint").alias("invoice_id"),
        "payment_amount", F.lit(None).cast(MONEY).alias("invoice_total"))
    mismatch = pj.where(F.col("invoice_total").isNotNull()
                        & (F.col("invoice_total") != F.col("payment_amount"))).select(
        F.lit("amount_mismatch").alias("issue"), "payment_id", F.lit(None).cast("bigint").alias("invoice_id"),
        "payment_amount", "invoice_total")
    orphan = inv.join(p, "payment_id", "left_anti").select(
        F.lit("orphan_invoice").alias("issue"), F.lit(None).cast("bigint").alias("payment_id"), "invoice_id",
        F.lit(None).cast(MONEY).alias("payment_amount"), F.col("total").alias("invoice_total"))
    tax = (inv.where(F.col("subtotal") + F.col("tax") != F.col("total")).join(p, "payment_id", "left")
           .select(F.lit("tax_mismatch").alias("issue"), "payment_id", "invoice_id", "payment_amount",
                   F.col("total").alias("invoice_total")))
    out = missing.unionByName(mismatch).unionByName(orphan).unionByName(tax)
    return out.withColumn("difference", _money(F.col("invoice_total") - F.col("payment_amount")))


INVOICE_BLOCK = 1 << 16


def invoice_number_gaps(invoices: DataFrame) -> DataFrame:
    """Runs of missing invoice numbers per series (voided numbers count as used).

    A series is one hot key, so numbers are compared with their predecessor
    block by block (see :mod:`palestra.functions.ordered`) instead of in one
    window per series.
    """
    used = invoices.select("series", "invoice_number").where(
        F.col("series").isNotNull() & F.col("invoice_number").isNotNull()).distinct()
    with_prev = neighbor(used, ["series"], ["invoice_number"], ["invoice_number"],
                         F.floor(F.col("invoice_number") / INVOICE_BLOCK), "_prev")
    gaps = with_prev.where(F.col("_prev").isNotNull()
                           & (F.col("invoice_number") - F.col("_prev.invoice_number") > 1))
    return gaps.select("series", (F.col("_prev.invoice_number") + 1).alias("gap_start"),
                       (F.col("invoice_number") - 1).alias("gap_end"),
                       (F.col("invoice_number") - F.col("_prev.invoice_number") - 1).alias("missing"))


#: The tax that prices include.
TAX_RATE = "0.13"


def missing_invoices(payments: DataFrame, invoices: DataFrame, series: str, issued_on) -> DataFrame:
    """The invoices that payments above 0 still lack, with the columns of ``invoices``; a voided invoice doesn't count as one.

    In order of payment, numbers run on without gaps from the greatest of ``series``, voided ones included, and ids from the greatest of all.
    The order is counted day by day, so that no task holds all payments.
    """
    paid = distinct_payments(payments.select("payment_id", "paid_at", "amount")).where("amount > 0")
    lacking = paid.join(invoices.where("not voided").select("payment_id"), "payment_id", "left_anti")
    last = invoices.agg(F.coalesce(F.max("invoice_id"), F.lit(0)).alias("id"),
                        F.coalesce(F.max(F.when(F.col("series") == series, F.col("invoice_number"))), F.lit(0)).alias("number")).first()
    placed = running(lacking, [], ["paid_at", "payment_id"], F.lit(1), day_of("paid_at"), "place")
    subtotal = _money(F.round(F.col("amount") / (1 + F.lit(TAX_RATE).cast("decimal(3,2)")), 2))
    new = {
        "invoice_id": F.col("place") + last["id"], "series": F.lit(series), "invoice_number": F.col("place") + last["number"],
        "issued_on": F.lit(issued_on).cast("date"), "subtotal": subtotal, "tax": _money(F.col("amount") - subtotal), "total": F.col("amount"),
        "payment_id": F.col("payment_id"), "voided": F.lit(False),
    }
    return placed.select(*[new.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in invoices.schema])


def duplicate_charges(payments: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Pairs of payments with equal member, amount and method at most ``window_seconds`` apart.

    A range join done as an equi-join: each payment is keyed by its
    ``window_seconds`` time bucket and matched against the same and the two
    adjacent buckets of the other side, so only near-simultaneous payments
    with the same member, amount and method ever meet.
    """
    p = distinct_payments(payments).select(
        "payment_id", "member_id", "amount", clean_lower("method").alias("method"), "paid_at")
    p = p.withColumn("_sec", F.floor(F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("paid_at")) / 1_000_000))
    p = p.withColumn("_bucket", F.floor(F.col("_sec") / window_seconds))
    a = p.alias("a")
    near = F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)
    b = p.withColumn("_bucket", F.explode(near)).alias("b")
    keys = ["member_id", "amount", "method", "_bucket"]
    pairs = a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys], "inner")
    a_first = ((F.col("a.paid_at") < F.col("b.paid_at"))
               | ((F.col("a.paid_at") == F.col("b.paid_at")) & (F.col("a.payment_id") < F.col("b.payment_id"))))
    close = F.abs(F.timestamp_diff("MICROSECOND", F.col("a.paid_at"), F.col("b.paid_at"))) <= window_seconds * 1_000_000
    pairs = pairs.where(a_first & close & (F.col("a.payment_id") != F.col("b.payment_id")))
    return pairs.select(
        F.col("a.member_id").alias("member_id"), F.col("a.payment_id").alias("first_payment_id"),
        F.col("b.payment_id").alias("second_payment_id"), F.col("a.amount").alias("amount"),
        F.col("a.method").alias("method"),
        whole_seconds_between(F.col("a.paid_at"), F.col("b.paid_at")).alias("seconds_apart"))


def rfm_segments(payments: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) for every paying member.

    A score is ``min(5, 1 + floor(5 * w / n))`` with ``w`` the number of
    members strictly worse.  ``w`` comes from a count per distinct value and
    a distributed prefix sum (:func:`count_below`), never from a global
    window over all members.
    """
    checkpoint_root(payments.sparkSession)
    p = paid_payments(payments)
    m = p.groupBy("member_id").agg(
        F.date_diff(F.lit(as_of).cast("date"), F.max("day")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"), _money(F.sum("amount")).alias("monetary"))
    m = m.checkpoint()
    n = F.col("_n")

    def worse(col: str, larger_is_worse: bool) -> DataFrame:
        counts = m.groupBy(col).agg(F.count(F.lit(1)).alias("_w"))
        if larger_is_worse:
            counts = counts.withColumn("_key", -F.col(col))
        else:
            counts = counts.withColumn("_key", F.col(col))
        return count_below(counts, "_key", "_w", f"_worse_{col}").select(col, f"_worse_{col}")

    # the number of scored members, one value computed by a global aggregate
    total = m.agg(F.count(F.lit(1))).first()[0]
    scored = (m.join(worse("recency_days", True), "recency_days")
              .join(worse("frequency", False), "frequency")
              .join(worse("monetary", False), "monetary")
              .withColumn("_n", F.lit(total)))

    def score(col: str) -> F.Column:
        five_w = F.lit(5) * F.col(f"_worse_{col}")
        quotient = ((five_w - F.pmod(five_w, n)) / n).cast("long")
        return F.least(F.lit(5), F.lit(1) + quotient).cast("int")

    out = scored.select("member_id", "recency_days", "frequency", "monetary",
                        score("recency_days").alias("r_score"), score("frequency").alias("f_score"),
                        score("monetary").alias("m_score"))
    return out.withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                              F.col("m_score").cast("string")))


def payment_amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 amount per concept (rank error well under 1%).

    ``percentile_approx`` keeps a fixed-size quantile sketch per group and
    merges sketches map-side, so the cost does not grow with group size.
    ``accuracy`` bounds the relative rank error by ``1 / accuracy``.
    """
    p = distinct_payments(payments)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    g = p.groupBy("concept").agg(F.count(F.lit(1)).alias("payments"), q.alias("_q"))
    return g.select("concept", "payments", *[_money(F.col("_q")[i]).alias(n)
                                             for i, n in enumerate(["p50", "p90", "p99"])])


def revenue_by_plan_held(payments: DataFrame, members: DataFrame, changes: DataFrame) -> DataFrame:
    """Monthly revenue by the plan that each payer held when paying, so that later changes of plan don't move past revenue.

    The plan is that of the member's change with the highest sequence number up to the payment, none after a deletion, and without such a change the one in ``members``.
    """
    paid = distinct_payments(payments.select("payment_id", "member_id", "paid_at", "amount"))
    changed = distinct_changes(changes.select("seq", "member_id", "ts", "op", "plan"))
    decided = F.struct("seq", F.when(F.col("op") != "D", F.col("plan")).alias("plan"))
    # One line of events for each member: a change takes effect for payments of the same moment.
    events = changed.select("member_id", F.col("ts").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("payment_id"), F.lit(None).cast(MONEY).alias("amount"), decided.alias("decided"))
    events = events.unionByName(paid.select("member_id", F.col("paid_at").alias("at"), F.lit(1).alias("kind"), "payment_id", "amount"), allowMissingColumns=True)
    held = running(events, ["member_id"], ["at", "kind", "payment_id"], F.col("decided"), month_of("at"), "held", "max").where("kind = 1")
    first = members.select("member_id", F.col("plan").alias("first_plan"))
    plan = F.when(F.col("held").isNull(), F.col("first_plan")).otherwise(F.col("held.plan"))
    return held.join(first, "member_id", "left").groupBy(month_of("at").alias("month"), plan.alias("plan")).agg(
        F.sum("amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("payments"), F.count_distinct("member_id").alias("payers"))
