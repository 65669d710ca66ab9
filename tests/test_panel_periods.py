"""Waves, coverage bands and revision periods, against SQL and against plain versions on made-up reports."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from quarry.operators.asof import as_of_join
from quarry.plans import panel_periods as periods
from quarry.sources.tables import CASE_REPORTS
from tests.compare import assert_matches_sql, assert_same_rows

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize(
    "job, sql",
    [
        (periods.panel_fatality_by_coverage, periods.FATALITY_BY_COVERAGE_SQL),
        (periods.panel_outbreak_waves, periods.OUTBREAK_WAVES_SQL),
        (periods.panel_revision_history, periods.REVISION_HISTORY_SQL),
    ],
)
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_each_row_takes_the_latest_earlier_value(spark):
    rng, start = random.Random(3), dt.date(2021, 1, 1)
    moment = lambda: rng.choice([None, start + DAY * rng.randrange(200)])
    asks = [(rng.choice(["a", "b", "c", None]), moment(), i) for i in range(300)]
    facts = [(rng.choice(["a", "b", None]), moment(), rng.choice([None, 1, 2, 3])) for _ in range(40)]
    got = as_of_join(spark.createDataFrame(asks, "k string, t date, i int"), spark.createDataFrame(facts, "k string, t date, v int"), ["k"], "t", ["v"])
    want = []
    for k, t, i in asks:
        earlier = [(at, v is not None, v) for key, at, v in facts if None not in (k, t, at) and key == k and at <= t]
        want.append((k, t, i, max(earlier)[2] if earlier else None))
    assert_same_rows(list(map(tuple, got.collect())), want)


def report(place: str, day: dt.date, cases: float | None, published: int = 1, people: float | None = 1000.0) -> tuple:
    return ("X", "C", place, day, people, cases, cases, "1", "1", dt.datetime(2021, 6, 1) + DAY * published)


def test_days_without_coverage_form_a_band_of_their_own(spark):
    # Made-up reports: before the first vaccination report, at 95 percent, above 100, and without a population.
    days = [dt.date(2021, 1, d) for d in (1, 5, 9)]
    cases = spark.createDataFrame([report("a", d, 10.0) for d in days] + [report("b", days[2], 5.0, people=None)], CASE_REPORTS)
    shots = [("a", days[1], "950"), ("a", days[2], "1100"), ("b", days[0], "7"), ("a", days[1], None)]
    got = periods.fatality_by_coverage(cases, spark.createDataFrame(shots, "location string, date date, people_fully_vaccinated string"))
    assert sorted((r.coverage_band or -1, r.country_days, r.cases, r.deaths) for r in got.collect()) == [(-1, 2, 15.0, 2), (90, 1, 10.0, 1), (100, 1, 10.0, 1)]


def test_waves_match_a_walk_over_all_days(spark):
    # Made-up series with gaps, negative days, waves at both ends of a series and one report from a mistyped year.
    rng, rows, want = random.Random(4), [report("odd", dt.date(1021, 1, 1), 5.0)], [("odd", dt.date(1021, 1, 1), dt.date(1021, 1, 1), 1, 5.0, dt.date(1021, 1, 1), 5.0)]
    rows.append(report("odd", dt.date(2021, 1, 1), 0.0))
    want[0] = ("odd", dt.date(1021, 1, 1), dt.date(1021, 1, 7), 7, 5.0, dt.date(1021, 1, 1), 5.0)
    for place in "abcdefgh":
        days = sorted(rng.sample(range(90), 40))
        cases = {d: rng.choice([None, -1.0, 0.0, 0.0, 0.0, 1.0, 2.0]) for d in days}
        rows += [report(place, dt.date(2021, 1, 1) + DAY * d, n) for d, n in cases.items()]
        run: list[tuple] = []
        for d in range(days[0], days[-1] + 2):
            week = sum(cases.get(x) or 0.0 for x in range(d - 6, d + 1))
            if d <= days[-1] and week * 100_000 >= 50 * 1000:
                run.append((d, cases.get(d) or 0.0, week))
            elif run:
                peak = max(run, key=lambda r: (r[2], -r[0]))
                date = lambda x: dt.date(2021, 1, 1) + DAY * x
                want.append((place, date(run[0][0]), date(run[-1][0]), len(run), sum(r[1] for r in run), date(peak[0]), peak[2]))
                run = []
    rows += [report("nobody", dt.date(2021, 1, 1), 5.0, people=None), report("empty", dt.date(2021, 1, 1), 5.0, people=0.0)]
    got = periods.outbreak_waves(spark.createDataFrame(rows, CASE_REPORTS))
    assert_same_rows(list(map(tuple, got.collect())), want)


def test_any_order_of_batches_gives_one_history(spark, tmp_path):
    rng = random.Random(6)
    versions = [report(place, dt.date(2021, 1, day), float(v), v) for place in "ab" for day in (1, 2) for v in rng.sample(range(20), 4)]
    rows = [*versions, *rng.sample(versions, 5)]
    whole = periods.revision_history(spark.createDataFrame(rows, CASE_REPORTS), str(tmp_path / "whole")).collect()
    by_day = defaultdict(list)
    for r in whole:
        by_day[r.location, r.date].append(r)
    for found in by_day.values():
        found.sort(key=lambda r: r.version)
        assert [r.version for r in found] == [1, 2, 3, 4]
        assert [r.valid_to for r in found] == [*(r.valid_from for r in found[1:]), None]
    for attempt in range(2):
        rng.shuffle(rows)
        for lo, hi in ((0, 3), (3, 10), (10, len(rows))):
            split = periods.revision_history(spark.createDataFrame(rows[lo:hi], CASE_REPORTS), str(tmp_path / f"split{attempt}"))
        assert_same_rows(list(map(tuple, split.collect())), list(map(tuple, whole)))
    past = periods.as_published(split, dt.datetime(2021, 6, 1) + DAY * 8)
    assert_same_rows([(r.location, r.date, r.new_cases) for r in past.collect()],
                     [(k[0], k[1], max(r.new_cases for r in v if r.new_cases <= 8)) for k, v in by_day.items() if any(r.new_cases <= 8 for r in v)])
