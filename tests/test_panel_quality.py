"""Panel audits, revisions and completion against DuckDB and brute-force checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import panel_quality as pq
from quarry.sources.tables import CASE_REPORTS
from tests.compare import assert_matches_sql, duck_rows

CASES = [
    (pq.panel_schema_profile, pq.SCHEMA_PROFILE_SQL),
    (pq.panel_ingest_reports, pq.INGEST_REPORTS_SQL),
    (pq.panel_key_audit, pq.KEY_AUDIT_SQL),
    (pq.panel_latest_revision, pq.LATEST_REVISION_SQL),
    (pq.panel_unmatched_vaccination_days, pq.UNMATCHED_VACCINATION_DAYS_SQL),
    (pq.panel_cumulative_consistency, pq.CUMULATIVE_CONSISTENCY_SQL),
    (pq.panel_negative_corrections, pq.NEGATIVE_CORRECTIONS_SQL),
    (pq.panel_report_lag_profile, pq.REPORT_LAG_PROFILE_SQL),
    (pq.panel_fill_missing_days, pq.FILL_MISSING_DAYS_SQL),
    (pq.panel_continent_daily_totals, pq.CONTINENT_DAILY_TOTALS_SQL),
    (pq.panel_weekly_rates, pq.WEEKLY_RATES_SQL),
    (pq.panel_region_reconciliation, pq.REGION_RECONCILIATION_SQL),
    (pq.panel_peak_day, pq.PEAK_DAY_SQL),
    (pq.panel_latest_vaccination_status, pq.LATEST_VACCINATION_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_new_cases_quantiles_within_rank_tolerance(spark, sf001):
    out = {r["location"]: r for r in pq.panel_new_cases_quantiles_approx(spark, sf001).collect()}
    _, rows = duck_rows(sf001, "SELECT location, new_cases FROM case_reports")
    values: dict[str, list[float]] = {}
    for loc, v in rows:
        values.setdefault(loc, [])
        if v is not None:
            values[loc].append(v)
    assert set(out) == set(values)
    for loc, vals in values.items():
        vals.sort()
        n = len(vals)
        assert out[loc]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            got = out[loc][name]
            if n == 0:
                assert got is None
                continue
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, f"{loc} {name}={got} is not a value of the location"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_upsert_latest_is_split_invariant(spark):
    # Made-up reports for the test: one key revised twice, delivered out of order.
    t = dt.datetime
    rows = [
        ("X1", "C", "Alba", dt.date(2021, 1, 1), 10.0, 1.0, 1.0, "1", "1", t(2021, 1, 2)),
        ("X1", "C", "Alba", dt.date(2021, 1, 1), 10.0, 2.0, 2.0, "2", "2", t(2021, 1, 9)),
        ("X1", "C", "Alba", dt.date(2021, 1, 1), 10.0, 3.0, 3.0, "3", "3", t(2021, 1, 5)),
        ("X1", "C", "Alba", dt.date(2021, 1, 2), 10.0, 4.0, 1.0, None, "", t(2021, 1, 3)),
    ]
    df = spark.createDataFrame(rows, CASE_REPORTS)
    whole = pq.upsert_latest(None, df, ["location", "date"], ["reported_at"])
    first = pq.upsert_latest(None, df.where(F.col("total_cases") >= 2), ["location", "date"], ["reported_at"])
    merged = pq.upsert_latest(first, df.where(F.col("total_cases") < 2), ["location", "date"], ["reported_at"])
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, merged.collect()))
    assert {r["total_cases"] for r in whole.collect()} == {2.0, 4.0}
