"""Reports over the till log against DuckDB queries of the same results."""

from __future__ import annotations

import pytest

from quarry.plans import tills
from tests.compare import assert_matches_sql

CASES = [
    (tills.sales_till_reconciliation, tills.TILL_FINDINGS_SQL),
    (tills.sales_restore_from_till, tills.RESTORED_SALES_SQL),
    (tills.sales_hourly_revenue, tills.HOURLY_REVENUE_SQL),
    (tills.sales_items_together, tills.ITEMS_TOGETHER_SQL),
    (tills.sales_receipts, tills.RECEIPTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)
