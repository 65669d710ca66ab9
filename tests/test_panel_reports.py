"""Panel reports against independent DuckDB queries over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import panel
from quarry.sources.tables import CASE_REPORTS, VACCINATION_REPORTS
from tests.compare import assert_matches_sql

CASES = [
    (panel.panel_base, panel.BASE_SQL, ["location", "date"]),
    (panel.panel_fatality_rate, panel.FATALITY_RATE_SQL, ["location", "date"]),
    (panel.panel_infection_rate, panel.INFECTION_RATE_SQL, ["location", "date"]),
    (panel.panel_peak_infection, panel.PEAK_INFECTION_SQL, ["infection_pct"]),
    (panel.panel_region_mortality, panel.REGION_MORTALITY_SQL, ["mortality_pct"]),
    (panel.panel_region_peak_cases, panel.REGION_PEAK_CASES_SQL, ["highest_cases"]),
    (panel.panel_global_totals, panel.GLOBAL_TOTALS_SQL, None),
    (panel.panel_top_locations, panel.TOP_LOCATIONS_SQL, ["rank", "location"]),
    (panel.panel_running_vaccinations, panel.RUNNING_VACCINATIONS_SQL, ["location", "date"]),
    (panel.panel_vaccination_coverage, panel.VACCINATION_COVERAGE_SQL, None),
    (panel.panel_coverage_staged, panel.COVERAGE_STAGED_SQL, None),
]


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql, order):
    assert_matches_sql(job(spark, sf001), sf001, sql, ordered_by=order)


def test_copies_on_both_sides_multiply_in_running_vaccinations(spark):
    # Made-up reports for the test: day 1 has two case rows and 5000 copies of a vaccination row.
    def case(day):
        return ("X1", "C", "Alba", dt.date(2021, 1, day), 10.0, 1.0, 1.0, "1", "1", dt.datetime(2021, 2, 1))

    def doses(day, n):
        return ("X1", "C", "Alba", dt.date(2021, 1, day), None, None, None, n)

    cases = spark.createDataFrame([case(1), case(1), case(2)], CASE_REPORTS)
    given = spark.createDataFrame([doses(1, "3")] * 5000 + [doses(2, "4"), doses(2, None), doses(3, "9")], VACCINATION_REPORTS)
    got = panel.matched_days(cases, given).groupBy("date", "new_vaccinations", "running_vaccinations").count().collect()
    assert {(r.date.day, r.new_vaccinations, r.running_vaccinations, r["count"]) for r in got} == {
        (1, 3, 30000, 10000), (2, 4, 30004, 1), (2, None, 30004, 1),
    }
