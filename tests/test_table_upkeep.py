"""Jobs that bring the gym's tables up to date have nothing left to do when they run again on their own result."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from palestra.plans import finance, storage


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory, odd):
    root = str(tmp_path_factory.mktemp("gym"))
    storage.store_gym_tables(spark, odd, root).count()
    return root


def test_every_payment_has_an_invoice_afterwards(spark, stored):
    assert finance.issue_missing_invoices(spark, stored, out=stored).count() > 0
    assert finance.invoice_reconciliation(spark, stored).where("issue = 'missing_invoice'").count() == 0
    assert finance.issue_missing_invoices(spark, stored, out=stored).count() == 0
