"""Daily curves, the delay of deaths and vaccination milestones, against SQL and on made-up reports."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import panel_curves as curves
from quarry.sources.tables import CASE_REPORTS
from tests.compare import assert_matches_sql, assert_same_rows

DAY = dt.timedelta(days=1)
START = dt.date(2021, 3, 1)


@pytest.mark.parametrize(
    "job, sql",
    [
        (curves.panel_daily_curve, curves.DAILY_CURVE_SQL),
        (curves.panel_case_death_delay, curves.CASE_DEATH_DELAY_SQL),
        (curves.panel_vaccination_milestones, curves.VACCINATION_MILESTONES_SQL),
    ],
)
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def reports(spark, place: str, cases: dict[int, float | None], deaths: dict[int, str] | None = None, people: float | None = 1000.0):
    """Made-up reports of one place: new cases and deaths by number of day."""
    rows = [("X", "C", place, START + DAY * d, people, None, n, None, (deaths or {}).get(d), dt.datetime(2021, 9, 1)) for d, n in cases.items()]
    return spark.createDataFrame(rows, CASE_REPORTS)


def test_curve_spreads_lumps_and_takes_corrections_back(spark):
    series = {
        "lump": ({0: 3.0, 7: 14.0}, [3.0] + [2.0] * 7),
        "long gap": ({0: 3.0, 9: 14.0}, [3.0, 0.0, 0.0] + [2.0] * 7),
        "correction": ({0: 5.0, 1: 5.0, 2: -4.0, 3: None, 4: 2.0}, [5.0, 1.0, 2 / 3, 2 / 3, 2 / 3]),
        "all taken back": ({0: 5.0, 1: -9.0}, [0.0, 0.0]),
    }
    for place, (cases, want) in series.items():
        got = curves.daily_curve(reports(spark, place, cases)).orderBy("date").collect()
        assert [r.date for r in got] == [START + DAY * d for d in range(len(want))]
        assert [r.reported_cases for r in got] == [cases.get(d) for d in range(len(want))]
        assert [r.cases for r in got] == pytest.approx(want), place


def test_delay_of_deaths_is_found(spark):
    cases = {d: float(d * d % 37 * 100) for d in range(90)}
    deaths = {d: str(int(cases[d - 12] / 50)) for d in range(12, 90)}
    got = {r.delay_days: r for r in curves.case_death_delay(reports(spark, "a", cases, deaths)).collect()}
    assert sorted(got) == list(range(43)) and got[5].pairs == 84 - 5
    assert [d for d, r in got.items() if r.best] == [12]
    assert (got[12].correlation, got[12].fatality_pct) == pytest.approx((1.0, 2.0))
    flat = curves.case_death_delay(reports(spark, "flat", {0: 0.0, 8: 0.0})).collect()
    assert [(r.delay_days, r.pairs, r.correlation, r.fatality_pct, r.best) for r in sorted(flat)] == [(0, 3, None, None, False), (1, 2, None, None, False)]


def test_milestones_bridge_days_without_a_report(spark):
    cases = reports(spark, "a", {0: 1.0}).unionByName(reports(spark, "nobody", {0: 1.0}, people=None))
    shots = [("a", 0, "100"), ("a", 10, "300"), ("a", 10, "300"), ("a", 12, "150"), ("a", 13, None), ("a", 14, "401"), ("nobody", 0, "5")]
    rows = [(place, START + DAY * d, n) for place, d, n in shots]
    got = curves.vaccination_milestones(cases, spark.createDataFrame(rows, "location string, date date, people_fully_vaccinated string"))
    want = [("a", 10, START, False), ("a", 20, START + DAY * 5, True), ("a", 30, START + DAY * 10, False), ("a", 40, START + DAY * 14, False)]
    assert_same_rows([tuple(r) for r in got.collect()], want)
