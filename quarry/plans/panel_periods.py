"""Periods in the case panel: outbreak waves, steady levels, levels of vaccination, and the time each published version was current."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import percentage, to_count
from quarry.operators.asof import as_of_join
from quarry.operators.levels import steady_runs
from quarry.plans.panel import KEY, countries, latest_reports, load_cases, load_vaccinations
from quarry.session import new_output_dir, ship_by_value
from quarry.sources.current import CurrentTable


def fatality_by_coverage(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cases, deaths and their ratio per ten percent of the population that was fully vaccinated on the day.

    A country's coverage stays what it last reported until it reports again. Days before its first
    report, and countries without a population, form the band NULL.
    """
    days = countries(latest_reports(cases)).select(*KEY, "population", "new_cases", to_count("new_deaths").alias("deaths"))
    people = vaccinations.select(*KEY, to_count("people_fully_vaccinated").alias("people")).where("people IS NOT NULL")
    tenths = F.when(F.col("population") > 0, F.floor(10.0 * F.col("people") / F.col("population")))
    band = F.when(tenths < 10, tenths * 10).when(tenths >= 10, 100).cast("int").alias("coverage_band")
    bands = as_of_join(days, people, ["location"], "date", ["people"]).groupBy(band).agg(
        F.count(F.lit(1)).alias("country_days"), F.sum("new_cases").alias("cases"), F.sum("deaths").alias("deaths")
    )
    return bands.withColumn("fatality_pct", percentage("deaths", "cases"))


def panel_fatality_by_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fatality_by_coverage(load_cases(spark, tables_dir), load_vaccinations(spark, tables_dir))


FATALITY_BY_COVERAGE_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn FROM case_reports)
  WHERE rn = 1 AND continent IS NOT NULL),
people AS (
  SELECT DISTINCT location, date, TRY_CAST(people_fully_vaccinated AS BIGINT) AS people FROM vaccination_reports
  WHERE regexp_full_match(people_fully_vaccinated, '-?[0-9]+')),
days AS (
  SELECT l.*, p.people,
         CASE WHEN regexp_full_match(new_deaths, '-?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END AS deaths
  FROM latest l ASOF LEFT JOIN people p ON l.location = p.location AND l.date >= p.date)
SELECT CASE WHEN population > 0 AND people IS NOT NULL THEN CAST(least(10 * floor(10 * people / population), 100) AS INTEGER) END AS coverage_band,
       COUNT(*) AS country_days, SUM(new_cases) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths,
       SUM(deaths) / nullif(SUM(new_cases), 0) * 100 AS fatality_pct
FROM days GROUP BY 1
"""


def outbreak_waves(cases: DataFrame, per_100k: float = 50.0) -> DataFrame:
    """Each country's unbroken runs of days on which the last seven brought at least ``per_100k`` cases per 100,000 people.

    A day without a report has no cases. Only the six days after a report can still count its
    cases, so only those are added between reports: a gap of years costs no more than one of a week.
    """
    latest = countries(latest_reports(cases)).select(*KEY, "population", F.coalesce("new_cases", F.lit(0.0)).alias("n"))
    people = latest.groupBy("location").agg(F.max_by("population", F.when(F.col("population").isNotNull(), F.col("date"))).alias("people"))

    reported = latest.withColumn("next", F.lead("date").over(Window.partitionBy("location").orderBy("date")))
    until = F.when(F.col("next").isNull(), F.col("date")).otherwise(F.least(F.date_add("date", 6), F.date_sub("next", 1)))
    days = reported.select("location", "n", F.col("date").alias("reported"), F.explode(F.sequence("date", until)).alias("date"))
    cases_on_day = F.when(F.col("date") == F.col("reported"), F.col("n")).otherwise(0.0)
    days = days.select("location", "date", F.unix_date("date").alias("day"), cases_on_day.alias("n"))

    week = Window.partitionBy("location").orderBy("day").rangeBetween(-6, 0)
    high = days.withColumn("week", F.sum("n").over(week)).join(people.where("people > 0"), "location")
    high = high.where(F.col("week") * 100000 >= per_100k * F.col("people"))
    # Within a run, days and row numbers grow together.
    run = F.col("day") - F.row_number().over(Window.partitionBy("location").orderBy("day"))
    peak = F.max(F.struct(F.col("week"), (-F.col("day")).alias("before")))
    return (
        high.withColumn("run", run)
        .groupBy("location", "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days"),
             F.sum("n").alias("cases"), peak.alias("peak"))
        .select("location", "start_date", "end_date", "days", "cases", F.date_from_unix_date(-F.col("peak.before")).alias("peak_date"),
                F.col("peak.week").alias("peak_week_cases"))
    )


def panel_outbreak_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outbreak_waves(load_cases(spark, tables_dir))


OUTBREAK_WAVES_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn FROM case_reports)
  WHERE rn = 1 AND continent IS NOT NULL),
people AS (SELECT location, arg_max(population, date) AS people FROM latest WHERE population IS NOT NULL GROUP BY location),
spans AS (SELECT location, unnest(range(MIN(date), MAX(date) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date FROM latest GROUP BY location),
days AS (SELECT s.location, s.date, coalesce(l.new_cases, 0) AS n FROM spans s LEFT JOIN latest l USING (location, date)),
weeks AS (
  SELECT *, SUM(n) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS week FROM days),
high AS (
  SELECT w.*, date - CAST(row_number() OVER (PARTITION BY w.location ORDER BY date) AS INTEGER) AS run
  FROM weeks w JOIN people p ON w.location = p.location AND people > 0 WHERE week * 100000 >= 50 * people)
SELECT location, MIN(date) AS start_date, MAX(date) AS end_date, CAST(COUNT(*) AS INTEGER) AS days, SUM(n) AS cases,
       arg_max(date, (week, -epoch(date))) AS peak_date, MAX(week) AS peak_week_cases
FROM high GROUP BY location, run
"""


def weekly_levels(cases: DataFrame) -> DataFrame:
    """Per location, ``ln(1 + cases)`` of each whole week (Monday to Sunday) from its first to its last report."""
    latest = countries(latest_reports(cases)).select(*KEY, "new_cases")
    monday = F.date_trunc("week", "date").cast("date")
    weekly = latest.groupBy("location", monday.alias("monday")).agg(
        F.greatest(F.coalesce(F.sum("new_cases"), F.lit(0.0)), F.lit(0.0)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    series = weekly.groupBy("location").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.map_from_entries(F.collect_list(F.struct("monday", F.log1p("n")))).alias("levels")
    )
    first, last = F.date_trunc("week", F.date_add("lo", 6)).cast("date"), F.date_sub(F.next_day("hi", "mon"), 7)
    last = F.when(F.weekday("hi") == 6, last).otherwise(F.date_sub(last, 7))
    whole = series.select("location", "levels", first.alias("first"), last.alias("last")).where("first <= last")
    mondays = F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))
    return whole.select("location", "first", F.transform(mondays, lambda day: F.coalesce(F.element_at("levels", day), F.lit(0.0))).alias("levels"))


def level_breaks(cases: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Runs of weeks in which a country's cases stayed around one level, on a logarithmic scale.

    A change counts when it explains more than ``penalty`` of the squared distances from the
    level. Each location is one row with its weeks, so locations are searched apart from each other.
    """
    ship_by_value("quarry.operators.levels")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for location, first, levels in zip(*(column.to_pylist() for column in batch.columns)):
                start = 0
                for run, weeks in enumerate(steady_runs(np.array(levels), penalty), 1):
                    rows.append((location, run, first + timedelta(weeks=start), weeks, float(np.mean(levels[start : start + weeks]))))
                    start += weeks
            kinds = [pa.string(), pa.int32(), pa.date32(), pa.int32(), pa.float64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["location", "run", "start_date", "weeks", "mean_level"])

    runs = weekly_levels(cases).mapInArrow(search, "location string, run int, start_date date, weeks int, mean_level double")
    end = F.date_add("start_date", F.col("weeks") * 7 - 1)
    return runs.select("location", "run", "start_date", end.alias("end_date"), "weeks", "mean_level")


def panel_level_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_breaks(load_cases(spark, tables_dir))


HISTORY_FIGURES = ["continent", "population", "total_cases", "new_cases", "total_deaths", "new_deaths"]


def merge_versions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add published versions to the history; a late one shortens the period before it and renumbers those after it.

    Copies of a version are reduced before they are shuffled. The result depends on the set of
    versions only, so batches may come in any order and be merged again.
    """
    columns = [*KEY, "valid_from", *HISTORY_FIGURES]
    rows = batch.withColumnRenamed("reported_at", "valid_from").select(columns)
    rows = rows if current is None else rows.unionByName(current.select(columns))
    rows = rows.groupBy(*KEY, "valid_from").agg(F.max(F.struct(*HISTORY_FIGURES)).alias("figures"))
    versions = Window.partitionBy(*KEY).orderBy("valid_from")
    return rows.select(
        *KEY, "valid_from", F.lead("valid_from").over(versions).alias("valid_to"), F.row_number().over(versions).alias("version"), "figures.*"
    )


def revision_history(cases: DataFrame, out_dir: str) -> DataFrame:
    """Merge ``cases`` into the history stored under ``out_dir`` and return every version with the period it was current."""
    return CurrentTable(cases.sparkSession, f"{out_dir}/case_panel_history", KEY).merge(cases, merge_versions)


def as_published(history: DataFrame, moment) -> DataFrame:
    """The panel as it had been published by ``moment``: at most one row per location and day."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def panel_revision_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return revision_history(load_cases(spark, tables_dir), out_dir or new_output_dir(spark, "panel_history"))


REVISION_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT location, date, reported_at AS valid_from, continent, population, total_cases, new_cases,
                         total_deaths, new_deaths FROM case_reports)
SELECT location, date, valid_from, lead(valid_from) OVER w AS valid_to, CAST(row_number() OVER w AS INTEGER) AS version,
       continent, population, total_cases, new_cases, total_deaths, new_deaths
FROM versions WINDOW w AS (PARTITION BY location, date ORDER BY valid_from)
"""
