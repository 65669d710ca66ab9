"""Daily curves read from the raw panel: cases without corrections and lumps, the delay of deaths, vaccination milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import percentage, to_count
from quarry.plans.panel import KEY, countries, latest_reports, load_cases, load_vaccinations

#: Days that one figure may stand for, its own included.
LUMP_DAYS = 7


def every_day(reports: DataFrame, figures: list[str]) -> DataFrame:
    """One row per location and calendar day from its first to its last report; ``figures`` are NULL on days without one.

    ``reports`` has one row per location and day. Each fills the days up to the next, so no
    calendar is joined.
    """
    following = F.lead("date").over(Window.partitionBy("location").orderBy("date"))
    reported = reports.select(*KEY, *figures, following.alias("_next")).withColumnRenamed("date", "_reported")
    until = F.coalesce(F.date_sub("_next", 1), "_reported")
    days = reported.withColumn("date", F.explode(F.sequence("_reported", until)))
    return days.select(*KEY, *[F.when(F.col("date") == F.col("_reported"), F.col(name)).alias(name) for name in figures])


# --------------------------------------------------------------------------- daily curve


def daily_curve(cases: DataFrame) -> DataFrame:
    """Each country's new cases per day without negative corrections and weekly lumps; their total stays as reported.

    A correction takes cases from the days before it. A figure that follows days without cases is
    shared equally with them, over a week at most. A country whose corrections exceed its cases
    has none at all.
    """
    days = every_day(countries(latest_reports(cases)), ["new_cases"])
    forward = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = Window.partitionBy("location").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_date = Window.partitionBy("location").orderBy("date")

    days = days.withColumn("running", F.sum(F.coalesce("new_cases", F.lit(0.0))).over(forward))
    # What no later correction takes back again.
    days = days.withColumn("settled", F.greatest(F.min("running").over(backward), F.lit(0.0)))
    days = days.withColumn("rise", F.col("settled") - F.lag("settled", 1, 0.0).over(by_date))
    rose = F.when(F.col("rise") > 0, F.struct("date", "rise"))
    before = F.last(rose["date"], ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(
        *KEY,
        "new_cases",
        F.last(rose, ignorenulls=True).over(backward).alias("coming"),
        F.coalesce(before, F.date_sub(F.first("date").over(forward), 1)).alias("before"),
    )
    shared = F.least(F.date_diff("coming.date", "before"), F.lit(LUMP_DAYS))
    share = F.when(F.date_diff("coming.date", "date") < shared, F.col("coming.rise") / shared).otherwise(0.0)
    return days.select(*KEY, F.col("new_cases").alias("reported_cases"), share.alias("cases"))


def panel_daily_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_curve(load_cases(spark, tables_dir))


_DAYS_CTE = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn FROM case_reports)
  WHERE rn = 1 AND continent IS NOT NULL),
spans AS (SELECT location, unnest(range(MIN(date), MAX(date) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date FROM latest GROUP BY location),
days AS (
  SELECT s.location, s.date, l.new_cases, MIN(s.date) OVER (PARTITION BY s.location) AS first_day,
         CASE WHEN regexp_full_match(new_deaths, '-?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END AS new_deaths
  FROM spans s LEFT JOIN latest l USING (location, date))
"""

DAILY_CURVE_SQL = _DAYS_CTE + """,
sums AS (SELECT *, SUM(coalesce(new_cases, 0)) OVER (PARTITION BY location ORDER BY date) AS running FROM days),
settled AS (
  SELECT *, greatest(0, MIN(running) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS settled
  FROM sums),
rises AS (SELECT *, settled - lag(settled, 1, 0) OVER (PARTITION BY location ORDER BY date) AS rise FROM settled),
lumps AS (
  SELECT location, date, rise, least(7, date - coalesce(lag(date) OVER (PARTITION BY location ORDER BY date), first_day - 1)) AS shared
  FROM rises WHERE rise > 0)
SELECT d.location, d.date, d.new_cases AS reported_cases, coalesce(rise / shared, 0) AS cases
FROM days d LEFT JOIN lumps l ON l.location = d.location AND d.date <= l.date AND d.date > l.date - CAST(shared AS INTEGER)
"""


# --------------------------------------------------------------------------- delay of deaths


def case_death_delay(cases: DataFrame, longest: int = 42) -> DataFrame:
    """How well weekly deaths follow weekly cases after 0 to ``longest`` days, per country, and the fatality at that delay.

    ``best`` marks the delay at which they agree most, the shortest if several do. A day's cases
    meet the deaths of the following days through one window, so the panel is not joined with itself.
    """
    latest = countries(latest_reports(cases)).withColumn("deaths", to_count("new_deaths"))
    days = every_day(latest, ["new_cases", "deaths"])
    by_date = Window.partitionBy("location").orderBy("date")
    week = by_date.rowsBetween(-6, Window.currentRow)
    weeks = days.select(
        *KEY,
        F.sum(F.coalesce("new_cases", F.lit(0.0))).over(week).alias("week_cases"),
        F.sum(F.coalesce("deaths", F.lit(0))).over(week).cast("double").alias("week_deaths"),
        F.count(F.lit(1)).over(week).alias("length"),
    ).where("length = 7")
    later = F.collect_list("week_deaths").over(by_date.rowsBetween(Window.currentRow, longest))
    pairs = weeks.select("location", "week_cases", later.alias("later")).select(
        "location", "week_cases", F.posexplode("later").alias("delay_days", "week_deaths")
    )
    varies = (F.min("week_cases") < F.max("week_cases")) & (F.min("week_deaths") < F.max("week_deaths"))
    spread = F.stddev_pop("week_cases") * F.stddev_pop("week_deaths")
    delays = pairs.groupBy("location", "delay_days").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.when(varies, F.try_divide(F.covar_pop("week_cases", "week_deaths"), spread)).alias("correlation"),
        percentage(F.sum("week_deaths"), F.sum("week_cases")).alias("fatality_pct"),
    ).where("pairs >= 2")
    # Correlations this close differ by rounding only.
    close = F.col("correlation") >= F.max("correlation").over(Window.partitionBy("location")) - 1e-9
    delays = delays.withColumn("close", F.when(close, F.col("delay_days")))
    best = F.col("delay_days") == F.min("close").over(Window.partitionBy("location"))
    return delays.withColumn("best", F.coalesce(best, F.lit(False))).drop("close")


def panel_case_death_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_death_delay(load_cases(spark, tables_dir))


CASE_DEATH_DELAY_SQL = _DAYS_CTE + """,
weeks AS (
  SELECT location, date, SUM(coalesce(new_cases, 0)) OVER w AS c, CAST(SUM(coalesce(new_deaths, 0)) OVER w AS DOUBLE) AS d
  FROM days WINDOW w AS (PARTITION BY location ORDER BY date ROWS 6 PRECEDING)
  QUALIFY date >= first_day + 6),
delays AS (
  SELECT a.location, CAST(b.date - a.date AS INTEGER) AS delay_days, COUNT(*) AS pairs,
         CASE WHEN MIN(a.c) < MAX(a.c) AND MIN(b.d) < MAX(b.d) THEN corr(a.c, b.d) END AS correlation,
         SUM(b.d) / nullif(SUM(a.c), 0) * 100 AS fatality_pct
  FROM weeks a JOIN weeks b ON a.location = b.location AND b.date BETWEEN a.date AND a.date + 42
  GROUP BY ALL HAVING COUNT(*) >= 2),
best AS (
  SELECT location, MIN(delay_days) AS delay_days
  FROM (SELECT *, MAX(correlation) OVER (PARTITION BY location) AS top FROM delays) WHERE correlation >= top - 1e-9 GROUP BY location)
SELECT d.*, b.location IS NOT NULL AS best FROM delays d LEFT JOIN best b USING (location, delay_days)
"""


# --------------------------------------------------------------------------- vaccination milestones


def vaccination_milestones(cases: DataFrame, vaccinations: DataFrame, step: int = 10) -> DataFrame:
    """The first day on which each location had fully vaccinated ``step``, 2 x ``step``, ... 100 percent of its people.

    Between two reports the number is taken to grow evenly; ``interpolated`` marks days found that
    way. The population is the last one reported. Locations without one are left out.
    """
    known_on = F.when(F.col("population").isNotNull(), F.col("date"))
    people = latest_reports(cases).groupBy("location").agg(F.max_by("population", known_on).alias("population")).where("population > 0")
    known = vaccinations.select(*KEY, to_count("people_fully_vaccinated").cast("double").alias("n")).where("n IS NOT NULL")
    known = known.groupBy(*KEY).agg(F.max("n").alias("n"))
    earlier = F.lag(F.struct("date", "n")).over(Window.partitionBy("location").orderBy("date"))
    spans = known.withColumn("earlier", earlier).join(people, "location")

    shares = F.explode(F.sequence(F.lit(step), F.lit(100), F.lit(step))).alias("share_pct")
    spans = spans.select("location", "date", "n", "earlier", "population", shares)
    # Compared in hundredths of a person, so that whole numbers stay exact.
    wanted, before = F.col("share_pct") * F.col("population"), F.col("earlier.n") * 100
    spans = spans.where((F.col("n") * 100 >= wanted) & (F.col("earlier").isNull() | (before < wanted)))
    length = F.date_diff("date", "earlier.date")
    day = F.ceil(length * (wanted - before) / (F.col("n") * 100 - before)).cast("int")
    reached = F.coalesce(F.date_add("earlier.date", day), "date").alias("reached_on")
    first = spans.select("location", "share_pct", "date", reached).groupBy("location", "share_pct").agg(
        F.min(F.struct("reached_on", "date")).alias("first")
    )
    return first.select("location", "share_pct", "first.reached_on", (F.col("first.reached_on") < F.col("first.date")).alias("interpolated"))


def panel_vaccination_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_milestones(load_cases(spark, tables_dir), load_vaccinations(spark, tables_dir))


VACCINATION_MILESTONES_SQL = """
WITH people AS (
  SELECT location, arg_max(population, date) AS population FROM (
    SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn FROM case_reports)
  WHERE rn = 1 AND population IS NOT NULL GROUP BY location),
known AS (
  SELECT DISTINCT location, date, TRY_CAST(people_fully_vaccinated AS BIGINT) AS n FROM vaccination_reports
  WHERE regexp_full_match(people_fully_vaccinated, '-?[0-9]+')),
spans AS (SELECT *, lead(date) OVER w AS next_date, lead(n) OVER w AS next_n FROM known WINDOW w AS (PARTITION BY location ORDER BY date)),
days AS (
  SELECT location, date, n, coalesce(next_date - date, 1) AS length, coalesce(next_n, n) AS next_n,
         unnest(range(coalesce(next_date - date, 1))) AS day
  FROM spans),
reached AS (
  SELECT location, share_pct, date + CAST(day AS INTEGER) AS reached_on, day > 0 AS interpolated
  FROM days JOIN people USING (location), range(10, 101, 10) AS s(share_pct)
  WHERE population > 0 AND (n * (length - day) + next_n * day) * 100.0 >= share_pct * population * length)
SELECT location, CAST(share_pct AS INTEGER) AS share_pct, MIN(reached_on) AS reached_on, arg_min(interpolated, reached_on) AS interpolated
FROM reached GROUP BY ALL
"""
