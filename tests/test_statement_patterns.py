"""Statement patterns equal a plain reading of the audit trail."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from palestra.operators.audit import statement_patterns
from palestra.plans import audit


def _pattern(s: str) -> str:
    s = re.sub(r"'(?:[^']|'')*'", "?", s)
    s = re.sub(r"(?<![^\W]|_)\d+(?![^\W]|_)", "?", s)
    return re.sub(r"\s+", " ", re.sub(r"\?(?:\s*,\s*\?)+", "?", s)).strip().lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patterns_of_the_trail(spark, data_dir, folder):
    events = {r.event_id: r for r in spark.read.parquet(f"{data_dir}/{folder}/audit_events.parquet").collect()}
    runs, accounts = defaultdict(int), defaultdict(set)
    for r in events.values():
        if (r.statement or "").strip():
            runs[_pattern(r.statement)] += 1
            accounts[_pattern(r.statement)] |= {r.principal_id} - {None}
    order = sorted(set(runs.values()), reverse=True)
    found = {r.pattern: r for r in audit.statement_patterns(spark, f"{data_dir}/{folder}").collect()}
    assert {p: (r.executions, r.accounts, r["rank"]) for p, r in found.items()} == {p: (n, len(accounts[p]), order.index(n) + 1) for p, n in runs.items()}
    assert sum(r.share_pct for r in found.values()) == pytest.approx(100)


def test_values_case_and_spacing_do_not_matter(spark):
    """The statements are made up."""
    values = ", ".join(map(str, range(20_000)))
    statements = ["SELECT *  FROM t1 WHERE a IN (1,2 , 'it''s')", " select * from T1\nwhere A in (" + values + ")", "select * from t1 where a in ('x')", None, " \t\n"]
    rows = spark.createDataFrame([(i, s, i) for i, s in enumerate(statements)], "event_id long, statement string, principal_id long")
    assert [tuple(r) for r in statement_patterns(rows).collect()] == [("select * from t1 where a in (?)", 3, 3, 100.0, 1)]
