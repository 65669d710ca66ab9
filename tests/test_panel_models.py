"""Forecast and curve clusters: shape of the output, and a backtest against a zero forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans import panel_models as pm
from quarry.plans.panel import latest_reports, load_cases


def test_forecast_covers_four_weeks_after_the_panel(spark, sf001):
    cases = load_cases(spark, sf001)
    fc = pm.case_forecast(cases).collect()
    last = cases.agg(F.max("date")).first()[0]
    assert {r["location"] for r in fc} == {r[0] for r in cases.where("new_cases IS NOT NULL").select("location").distinct().collect()}
    for r in fc:
        assert r["forecast_new_cases"] >= 0
        assert r["date"] == last + dt.timedelta(days=r["horizon"])
    assert len(fc) == 28 * len({r["location"] for r in fc})


def test_forecast_beats_repeating_last_week(spark, sf001):
    cases = load_cases(spark, sf001)
    forecast_error = repeat_error = 0.0
    for cut in (dt.date(2021, 6, 30), dt.date(2021, 12, 31), dt.date(2022, 6, 30)):
        seen = cases.where(F.col("date") <= F.lit(cut))
        daily = latest_reports(cases).select("location", "date", F.greatest("new_cases", F.lit(0.0)).alias("y"))
        week = daily.where((F.col("date") > F.date_sub(F.lit(cut), 7)) & (F.col("date") <= F.lit(cut)))
        week = week.select("location", F.weekday("date").alias("day"), F.col("y").alias("repeated"))
        actual = daily.where((F.col("date") > F.lit(cut)) & F.col("y").isNotNull()).withColumn("day", F.weekday("date"))
        scored = pm.case_forecast(seen).join(actual, ["location", "date"]).join(week, ["location", "day"])
        forecast, repeated = (F.sum(F.abs(F.col(c) - F.col("y"))) for c in ("forecast_new_cases", "repeated"))
        errors = scored.where("repeated IS NOT NULL").agg(forecast, repeated).first()
        forecast_error, repeat_error = forecast_error + errors[0], repeat_error + errors[1]
    assert forecast_error < repeat_error


def test_clusters_label_every_location_and_group_equal_shapes(spark, sf001):
    cases = load_cases(spark, sf001)
    # A made-up copy of one location with every figure doubled has the same shape.
    some = cases.select("location").first()["location"]
    twin = cases.where(F.col("location") == some).withColumn("location", F.lit(some + " twin")).withColumn(
        "new_cases", F.col("new_cases") * 2
    )
    got = {r["location"]: r["cluster"] for r in pm.curve_clusters(cases.unionByName(twin), k=3).collect()}
    assert set(got) >= {r["location"] for r in cases.select("location").distinct().collect()}
    assert got[some] == got[some + " twin"]
    assert set(got.values()) <= {1, 2, 3}


def test_a_report_from_a_mistyped_year_does_not_stop_the_forecast(spark):
    # Made-up reports: one weekday was last reported in 1950, and one place has no other report.
    days = [dt.date(1950, 1, 2), *(dt.date(2021, 3, d) for d in (2, 3, 4, 9, 10, 11))]
    rows = [("Alba", d, 7.0, dt.datetime(2022, 1, 1)) for d in days] + [("Old", days[0], 7.0, dt.datetime(2022, 1, 1))]
    cases = spark.createDataFrame(rows, "location string, date date, new_cases double, reported_at timestamp_ntz")
    assert [round(r.forecast_new_cases, 6) for r in pm.case_forecast(cases).collect()] == [7.0] * 56
