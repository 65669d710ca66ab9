"""Sales audits and reports against DuckDB, and the approximate summaries against exact counts."""

from __future__ import annotations

import pytest

from quarry.plans import sales_reports as sr
from tests.compare import assert_matches_sql, duck_rows

CASES = [
    (sr.sales_category_distribution, sr.CATEGORY_DISTRIBUTION_SQL, None),
    (sr.sales_fill_quotas, sr.FILL_QUOTAS_SQL, None),
    (sr.sales_fill_distribution_audit, sr.FILL_DISTRIBUTION_AUDIT_SQL, None),
    (sr.sales_missing_value_audit, sr.MISSING_VALUE_AUDIT_SQL, None),
    (sr.sales_dropped_rows, sr.DROPPED_ROWS_SQL, None),
    (sr.sales_price_item_map, sr.PRICE_ITEM_MAP_SQL, None),
    (sr.sales_total_mismatch_audit, sr.TOTAL_MISMATCH_AUDIT_SQL, None),
    (sr.sales_dedup, sr.DEDUP_SQL, None),
    (sr.sales_ingest, sr.INGEST_SQL, None),
    (sr.sales_item_revenue, sr.ITEM_REVENUE_SQL, None),
    (sr.sales_daily_revenue, sr.DAILY_REVENUE_SQL, None),
    (sr.sales_top_items, sr.TOP_ITEMS_SQL, ["rank", "item_name"]),
    (sr.sales_running_revenue, sr.RUNNING_REVENUE_SQL, None),
    (sr.sales_payment_by_location, sr.PAYMENT_BY_LOCATION_SQL, None),
    (sr.sales_weekday_item_mix, sr.WEEKDAY_ITEM_MIX_SQL, None),
    (sr.sales_residual_nulls, sr.RESIDUAL_NULLS_SQL, ["quantity", "price_per_unit", "total_spent"]),
]


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql, order):
    assert_matches_sql(job(spark, sf001), sf001, sql, ordered_by=order)


def test_distinct_ids_within_five_percent(spark, sf001):
    got = {(r["scope"], r["item"]): r["distinct_ids"] for r in sr.sales_distinct_ids_approx(spark, sf001).collect()}
    _, exact = duck_rows(
        sf001,
        "SELECT 'item', CASE WHEN item IN ('UNKNOWN','ERROR') THEN NULL ELSE item END AS i, COUNT(DISTINCT transaction_id) "
        "FROM cafe_transactions GROUP BY i UNION ALL SELECT 'all', NULL, COUNT(DISTINCT transaction_id) FROM cafe_transactions",
    )
    assert set(got) == {(s, i) for s, i, _ in exact}
    for s, i, n in exact:
        assert abs(got[(s, i)] - n) <= 0.05 * n


def test_heavy_items_bounds(spark, sf001):
    got = {r["item"]: r["approx_count"] for r in sr.sales_heavy_items_approx(spark, sf001).collect()}
    _, exact = duck_rows(sf001, "SELECT item, COUNT(*) FROM cafe_transactions GROUP BY item")
    n = sum(c for _, c in exact)
    for item, c in exact:
        if c >= 0.05 * n:
            assert item in got
        if c < 0.04 * n:
            assert item not in got
        if item in got:
            assert abs(got[item] - c) <= 0.005 * n


def test_spend_quantiles_within_rank_tolerance(spark, sf001):
    out = {r["item"]: r for r in sr.sales_spend_quantiles_approx(spark, sf001).collect()}
    _, rows = duck_rows(
        sf001, "SELECT CASE WHEN item IN ('UNKNOWN','ERROR') THEN NULL ELSE item END, total_spent FROM cafe_transactions"
    )
    groups: dict = {}
    for item, v in rows:
        groups.setdefault(item, [])
        if v is not None:
            groups[item].append(v)
    assert set(out) == set(groups)
    for item, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert out[item]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            got = out[item][name]
            if n == 0:
                assert got is None
                continue
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_reports_leave_no_steps_behind(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(sr, "new_output_dir", lambda spark, label: str(tmp_path / label))
    rows = sr.sales_daily_revenue(spark, sf0001)
    assert not list(tmp_path.iterdir()) and rows.count() > 0


def test_copies_are_brought_together_before_they_are_dropped(spark):
    rows = [("TXN_1", "Tea", 1.0, "2023-01-02"), ("TXN_1", "Tea", 1.0, "2023-01-02"), (None, "Tea", 0.0, None), (None, "Tea", -0.0, None), (None, "Tea", 2.0, None)]
    raw = spark.createDataFrame(rows, "transaction_id string, item string, quantity double, transaction_date string")
    once = sr.dedup(raw)
    below_shuffle = once._jdf.queryExecution().executedPlan().toString().partition("Exchange")[2]
    assert below_shuffle and "Aggregate" not in below_shuffle, "a task would hold the rows of a whole split"
    assert sorted((r["transaction_id"] or "", r["quantity"]) for r in once.collect()) == [("", 0.0), ("", 2.0), ("TXN_1", 1.0)]
