"""Streams of panel reports: the current case panel, global daily totals, vaccination totals.

Reports may arrive in any order and batching; late rows and revisions never get
dropped for lateness. Each batch is merged into a stored table with one row per
panel key, and totals are stored beside it. The tables are the only state, so a
restarted stream goes on from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import to_count
from quarry.plans.panel import KEY
from quarry.plans.panel_quality import merge_reports
from quarry.session import new_output_dir
from quarry.sources.current import CurrentTable
from quarry.sources.tables import CASE_REPORTS, VACCINATION_REPORTS, table_path
from quarry.streaming.common import read_stream, run

DAILY_DDL = "date date, new_cases double, new_deaths bigint, locations bigint"
TOTALS_DDL = "location string, doses bigint, days_reported bigint, last_date date"


def _stored(table: CurrentTable, schema) -> DataFrame:
    """The table's rows, or none if no batch has arrived yet."""
    rows = table.read()
    return table.spark.createDataFrame([], schema) if rows is None else rows


def revisions_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the current case panel up to date from a stream of reports; returns the current panel."""
    panel = CurrentTable(spark, f"{out_dir}/case_panel_current", KEY)

    def update(batch: DataFrame, number: int) -> None:
        panel.merge(batch, merge_reports, number)

    stream = read_stream(spark, source, CASE_REPORTS, files_per_batch)
    run(stream.writeStream.foreachBatch(update), f"{out_dir}/_checkpoints/revisions")
    return _stored(panel, CASE_REPORTS)


def panel_revisions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "panel_revisions_stream")
    return revisions_stream(spark, table_path(tables_dir, "case_reports"), out)


def day_totals(_: DataFrame | None, reports: DataFrame) -> DataFrame:
    """New cases and deaths per day over the countries among current reports."""
    return reports.where("country").groupBy("date").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("locations"),
    )


def daily_global_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Global daily new cases and deaths over countries, revisions replacing earlier figures.

    A revision that clears the continent takes its location's day out of the totals, and
    one that sets it brings the day in: rows of regions are left out only after the latest
    report of each day is known. Both that report per day and the day totals are stored.
    """
    latest = CurrentTable(spark, f"{out_dir}/daily_global_rows", KEY)
    totals = CurrentTable(spark, f"{out_dir}/daily_global")
    country = F.col("continent").isNotNull().alias("country")

    def update(batch: DataFrame, number: int) -> None:
        rows = batch.select(*KEY, "reported_at", "new_cases", to_count("new_deaths").alias("new_deaths"), country)
        totals.merge(latest.merge(rows, merge_reports, number), day_totals, number)

    stream = read_stream(spark, source, CASE_REPORTS, files_per_batch)
    run(stream.writeStream.foreachBatch(update), f"{out_dir}/_checkpoints/daily_global")
    return _stored(totals, DAILY_DDL)


def panel_daily_global_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "panel_daily_global_stream")
    return daily_global_stream(spark, table_path(tables_dir, "case_reports"), out)


def merge_doses(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """One row per (location, date); copies of a report are reduced before they are shuffled."""
    rows = batch if current is None else current.unionByName(batch)
    return rows.groupBy(*KEY).agg(F.max("doses").alias("doses"))


def location_totals(_: DataFrame | None, days: DataFrame) -> DataFrame:
    """Doses, days reported and last day per location."""
    return days.groupBy("location").agg(
        F.sum("doses").alias("doses"), F.count(F.lit(1)).alias("days_reported"), F.max("date").alias("last_date")
    )


def vaccination_totals_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-location doses, days reported and last day, counting each (location, date) once across batches."""
    days = CurrentTable(spark, f"{out_dir}/vaccination_days", KEY)
    totals = CurrentTable(spark, f"{out_dir}/vaccination_totals")

    def update(batch: DataFrame, number: int) -> None:
        rows = batch.select(*KEY, to_count("new_vaccinations").alias("doses"))
        totals.merge(days.merge(rows, merge_doses, number), location_totals, number)

    stream = read_stream(spark, source, VACCINATION_REPORTS, files_per_batch)
    run(stream.writeStream.foreachBatch(update), f"{out_dir}/_checkpoints/vaccination_totals")
    return _stored(totals, TOTALS_DDL)


def panel_vaccination_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "panel_vaccination_totals_stream")
    return vaccination_totals_stream(spark, table_path(tables_dir, "vaccination_reports"), out)


# Final results of the streams, as DuckDB queries over the whole table.
DAILY_GLOBAL_SQL = """
WITH latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn FROM case_reports)
  WHERE rn = 1)
SELECT date, SUM(new_cases) AS new_cases,
       CAST(SUM(CASE WHEN regexp_full_match(new_deaths, '-?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END) AS BIGINT)
         AS new_deaths,
       COUNT(*) AS locations
FROM latest WHERE continent IS NOT NULL GROUP BY date
"""

VACCINATION_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT ON (location, date) location, date, new_vaccinations FROM vaccination_reports)
SELECT location,
       CAST(SUM(CASE WHEN regexp_full_match(new_vaccinations, '-?[0-9]+') THEN TRY_CAST(new_vaccinations AS BIGINT) END)
         AS BIGINT) AS doses,
       COUNT(*) AS days_reported, MAX(date) AS last_date
FROM d GROUP BY location
"""
