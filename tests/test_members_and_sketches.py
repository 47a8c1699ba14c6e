"""Member matching and the sketch-based reports, against plain-Python versions of the same rules."""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from palestra.functions.dedup import current_bookings
from palestra.plans import bookings, finance, quality
from palestra.sources.tables import SCHEMAS, Tables


def _norm(s):
    if s is None:
        return None
    s = "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.category(ch).startswith("M"))
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", s.lower()).strip(" ")


def _components(rows):
    """Union-find over (member_id, email, doc_number): members sharing a trimmed email or document."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for mid, email, doc in rows:
        keys = []
        if email is not None and email.strip(" "):
            keys.append("e:" + email.strip(" ").lower())
        if doc is not None and doc.strip(" "):
            keys.append("d:" + doc.strip(" "))
        if keys:
            parent.setdefault(mid, mid)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(mid)
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = mid
    groups = {}
    for m in parent:
        groups.setdefault(find(m), []).append(m)
    return {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}


def test_amount_quantiles_within_rank_error(spark, sf001):
    pay = Tables(spark, sf001).payments.dropDuplicates(["payment_id"]).select("concept", "amount").toPandas()
    out = {r.concept: r for r in finance.payment_amount_quantiles(spark, sf001).collect()}
    assert set(out) == set(pay.concept.dropna().unique()) | ({None} if pay.concept.isna().any() else set())
    for concept, g in pay.groupby("concept"):
        values = np.sort(g.amount.astype(float).to_numpy())
        assert out[concept].payments == len(values)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = np.searchsorted(values, float(out[concept][col]), side="right") / len(values)
            lower = np.searchsorted(values, float(out[concept][col]), side="left") / len(values)
            # the returned value sits at the wanted rank, give or take 1% of the group
            assert lower - 0.01 <= p <= rank + 0.01, (concept, col)


def test_active_members_close_to_exact(spark, sf001):
    cur = current_bookings(Tables(spark, sf001).enrollments, ["member_id", "class_date", "status"])
    exact = {r.month: r.n for r in cur.where(F.col("status") == "attended").groupBy(
        F.trunc("class_date", "month").alias("month")).agg(F.count_distinct("member_id").alias("n")).collect()}
    got = {r.month: r.active_members for r in bookings.approx_active_members(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month


def test_quality_profile_matches_pandas(spark, data_dir):
    root = f"{data_dir}/odd"
    prof = {(r.table_name, r.column_name): r for r in quality.data_quality_profile(spark, root).collect()}
    assert len(prof) == sum(len(s.fields) for s in SCHEMAS.values())
    for table in ("members", "payments", "enrollments"):
        df = Tables(spark, root)[table].toPandas()
        for name in df.columns:
            r = prof[(table, name)]
            col = df[name]
            assert r.rows == len(df)
            assert r.nulls == int(col.isna().sum()), (table, name)
            assert r.distinct_values == int(col.dropna().nunique()), (table, name)
            if SCHEMAS[table][name].dataType.simpleString() == "string":
                blank = col.dropna().map(lambda s: re.fullmatch(r"[ \t\n\x0b\f\r]*", s) is not None)
                assert r.blank_text == int(blank.sum()), (table, name)


def test_profile_counts_blank_and_distinct_on_built_rows(spark):
    from palestra.operators.quality import profile_table

    rows = [("", 1), (" ", 1), ("\t\n", 2), (" a ", None), ("a", 3), ("a", 3), (None, None)]
    df = spark.createDataFrame(rows, "t string, n int")
    got = {r.column_name: r for r in profile_table("x", df).collect()}
    assert (got["t"].rows, got["t"].nulls, got["t"].distinct_values, got["t"].blank_text) == (7, 1, 5, 3)
    assert (got["n"].rows, got["n"].nulls, got["n"].distinct_values, got["n"].blank_text) == (7, 2, 3, None)
