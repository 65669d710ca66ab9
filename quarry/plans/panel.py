"""Reports over the daily outbreak panel (``case_reports``) and vaccination panel.

The case panel holds two grains in one table: country rows (``continent`` set)
and pre-aggregated region rows (``continent`` NULL), so every report picks one
grain. Count columns arrive as text and are typed with :func:`to_count`.

Each report is a ``DataFrame -> DataFrame`` function over loaded tables plus a
``(spark, tables_dir)`` job that loads them. Where a report's result can be stated
in SQL, a DuckDB query of the same result sits beside it as a constant, used by
the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType, TimestampNTZType, VarcharType

from quarry.functions import percentage, to_count
from quarry.operators.joins import repeat_rows
from quarry.operators.ranking import top_k_ranked
from quarry.operators.windows import latest_per_key
from quarry.session import new_output_dir
from quarry.sources.sinks import save_table, stage
from quarry.sources.tables import load

KEY = ["location", "date"]


def load_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "case_reports")


def load_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "vaccination_reports")


def countries(cases: DataFrame) -> DataFrame:
    """Country rows: ``continent`` is set."""
    return cases.where(F.col("continent").isNotNull())


def regions(cases: DataFrame) -> DataFrame:
    """Pre-aggregated region rows: ``continent`` is NULL."""
    return cases.where(F.col("continent").isNull())


def latest_reports(cases: DataFrame) -> DataFrame:
    """One row per (location, date): the latest published revision (greatest ``reported_at``)."""
    return latest_per_key(cases, KEY, ["reported_at"])


# --------------------------------------------------------------------------- base reports


def base(cases: DataFrame) -> DataFrame:
    """Country series with cases, deaths and population, by location and date."""
    return countries(cases).select("location", "date", "total_cases", "new_cases", "total_deaths", "population").orderBy(
        "location", "date"
    )


def panel_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base(load_cases(spark, tables_dir))


BASE_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM case_reports WHERE continent IS NOT NULL
ORDER BY location NULLS FIRST, date NULLS FIRST
"""


def fatality_rate(cases: DataFrame) -> DataFrame:
    """Deaths as a percentage of cases per country-day, rounded half away from zero to 2 places."""
    deaths = to_count("total_deaths")
    return (
        countries(cases)
        .select("location", "date", "total_cases", deaths.alias("total_deaths"))
        .withColumn("fatality_pct", F.round(percentage("total_deaths", "total_cases"), 2))
        .orderBy("location", "date")
    )


def panel_fatality_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fatality_rate(load_cases(spark, tables_dir))


# Rounding goes through the shortest decimal text of the double, as Spark's round does.
FATALITY_RATE_SQL = """
WITH t AS (
  SELECT location, date, total_cases,
         CASE WHEN regexp_full_match(total_deaths, '-?[0-9]+') THEN TRY_CAST(total_deaths AS BIGINT) END AS total_deaths
  FROM case_reports WHERE continent IS NOT NULL)
SELECT location, date, total_cases, total_deaths,
       CAST(ROUND(CAST(CAST(total_deaths / NULLIF(total_cases, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
         AS fatality_pct
FROM t ORDER BY location NULLS FIRST, date NULLS FIRST
"""


def infection_rate(cases: DataFrame) -> DataFrame:
    """Cases as a percentage of population per country-day, rounded half away from zero to 7 places."""
    return (
        countries(cases)
        .select("location", "date", "population", "total_cases")
        .withColumn("infection_pct", F.round(percentage("total_cases", "population"), 7))
        .orderBy("location", "date")
    )


def panel_infection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return infection_rate(load_cases(spark, tables_dir))


INFECTION_RATE_SQL = """
SELECT location, date, population, total_cases,
       CAST(ROUND(CAST(CAST(total_cases / NULLIF(population, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 7) AS DOUBLE)
         AS infection_pct
FROM case_reports WHERE continent IS NOT NULL
ORDER BY location NULLS FIRST, date NULLS FIRST
"""


def peak_infection(cases: DataFrame) -> DataFrame:
    """Per (country, population): highest case count and highest share of population infected."""
    ratio = F.try_divide(F.col("total_cases"), F.col("population"))
    return (
        countries(cases)
        .groupBy("location", "population")
        .agg(F.max("total_cases").alias("total_cases"), (F.max(ratio) * 100).alias("infection_pct"))
        .orderBy(F.col("infection_pct").desc_nulls_last())
    )


def panel_peak_infection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_infection(load_cases(spark, tables_dir))


PEAK_INFECTION_SQL = """
SELECT location, population, MAX(total_cases) AS total_cases,
       MAX(total_cases / NULLIF(population, 0)) * 100 AS infection_pct
FROM case_reports WHERE continent IS NOT NULL
GROUP BY location, population
ORDER BY infection_pct DESC NULLS LAST
"""


def region_mortality(cases: DataFrame, grain: str = "regions") -> DataFrame:
    """Per (location, population) of the chosen grain: highest deaths and highest deaths share of population.

    The default grain is regions, as the reports were written, although such a report
    is usually read as one of countries; pass ``grain="countries"`` for that.
    """
    rows = regions(cases) if grain == "regions" else countries(cases)
    deaths = to_count("total_deaths")
    return (
        rows.groupBy("location", "population")
        .agg(
            F.max(deaths).alias("total_deaths"),
            (F.max(F.try_divide(deaths.cast("double"), F.col("population"))) * 100).alias("mortality_pct"),
        )
        .orderBy(F.col("mortality_pct").desc_nulls_last())
    )


def panel_region_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_mortality(load_cases(spark, tables_dir))


REGION_MORTALITY_SQL = """
WITH t AS (
  SELECT location, population,
         CASE WHEN regexp_full_match(total_deaths, '-?[0-9]+') THEN TRY_CAST(total_deaths AS BIGINT) END AS d
  FROM case_reports WHERE continent IS NULL)
SELECT location, population, MAX(d) AS total_deaths, MAX(d / NULLIF(population, 0)) * 100 AS mortality_pct
FROM t GROUP BY location, population
ORDER BY mortality_pct DESC NULLS LAST
"""


def region_peak_cases(cases: DataFrame) -> DataFrame:
    """Per region: the highest cumulative case count, truncated to a whole number."""
    return (
        regions(cases)
        .groupBy("location")
        .agg(F.max(F.col("total_cases").try_cast("bigint")).alias("highest_cases"))
        .orderBy(F.col("highest_cases").desc_nulls_last())
    )


def panel_region_peak_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_peak_cases(load_cases(spark, tables_dir))


REGION_PEAK_CASES_SQL = """
SELECT location, MAX(TRY_CAST(trunc(total_cases) AS BIGINT)) AS highest_cases
FROM case_reports WHERE continent IS NULL
GROUP BY location ORDER BY highest_cases DESC NULLS LAST
"""


def global_totals(cases: DataFrame) -> DataFrame:
    """Sums of daily new cases and deaths over country rows, and deaths as a percentage of cases."""
    sums = countries(cases).agg(
        F.sum("new_cases").alias("total_cases"), F.sum(to_count("new_deaths")).alias("total_deaths")
    )
    return sums.withColumn("fatality_pct", percentage("total_deaths", "total_cases"))


def panel_global_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_totals(load_cases(spark, tables_dir))


GLOBAL_TOTALS_SQL = """
WITH t AS (
  SELECT SUM(new_cases) AS total_cases,
         CAST(SUM(CASE WHEN regexp_full_match(new_deaths, '-?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END) AS BIGINT)
           AS total_deaths
  FROM case_reports WHERE continent IS NOT NULL)
SELECT total_cases, total_deaths, total_deaths / NULLIF(total_cases, 0) * 100 AS fatality_pct FROM t
"""


def top_locations(cases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the largest sum of daily new cases, with shared ranks on ties."""
    sums = countries(cases).groupBy("location").agg(F.sum("new_cases").alias("total_cases"))
    return top_k_ranked(sums, "total_cases", "location", k)


def panel_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_locations(load_cases(spark, tables_dir))


TOP_LOCATIONS_SQL = """
WITH s AS (SELECT location, SUM(new_cases) AS total_cases FROM case_reports
           WHERE continent IS NOT NULL GROUP BY location),
r AS (SELECT location, total_cases,
             CAST(RANK() OVER (ORDER BY total_cases DESC NULLS LAST) AS INTEGER) AS rank FROM s)
SELECT * FROM r ORDER BY rank, location LIMIT 10
"""


# --------------------------------------------------------------------------- vaccination reports


def matched_days(cases: DataFrame, vaccinations: DataFrame, positive: bool = False) -> DataFrame:
    """Country case rows paired with vaccination rows of the same location and date, with the running total.

    Every matching pair is a row, so copies on either side multiply; unmatched days vanish.
    With ``positive``, only positive vaccinations are paired and counted.

    The running total is taken over one row per day and figure, each weighted by the pairs it
    stands for. Raw case rows therefore enter a single join, whose skewed keys Spark can split,
    and copies of vaccination rows are counted before the shuffle and repeated at the end.
    """
    c = countries(cases).select("continent", "location", "date", "population")
    v = vaccinations.select(*KEY, to_count("new_vaccinations").alias("new_vaccinations"))
    if positive:
        v = v.where(F.col("new_vaccinations") > 0)
    figures = v.groupBy(*KEY, "new_vaccinations").agg(F.count(F.lit(1)).alias("_copies"))
    case_rows = c.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_case_rows"))
    so_far = Window.partitionBy("location").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(F.col("new_vaccinations") * F.col("_copies") * F.col("_case_rows")).over(so_far)
    days = figures.join(case_rows, KEY).withColumn("running_vaccinations", total).drop("_case_rows")
    return repeat_rows(c.join(days, KEY), "_copies").select(
        "continent", "location", "date", "population", "new_vaccinations", "running_vaccinations"
    )


def running_vaccinations(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running total of vaccinations per country by date over matched days."""
    return matched_days(cases, vaccinations).orderBy("location", "date")


def panel_running_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_vaccinations(load_cases(spark, tables_dir), load_vaccinations(spark, tables_dir))


_PAIRS_SQL = """
WITH pairs AS (
  SELECT c.continent, c.location, c.date, c.population,
         CASE WHEN regexp_full_match(v.new_vaccinations, '-?[0-9]+') THEN TRY_CAST(v.new_vaccinations AS BIGINT) END
           AS new_vaccinations
  FROM case_reports c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date
  WHERE c.continent IS NOT NULL)
"""

RUNNING_VACCINATIONS_SQL = (
    _PAIRS_SQL
    + """
SELECT continent, location, date, population, new_vaccinations,
       CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_vaccinations
FROM pairs ORDER BY location NULLS FIRST, date NULLS FIRST
"""
)


def vaccination_coverage(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running vaccinations and share of population over matched days with positive vaccinations only.

    The filter runs before the total, so NULL, zero and negative days neither show nor count.
    """
    days = matched_days(cases, vaccinations, positive=True)
    return days.withColumn("vaccination_pct", percentage("running_vaccinations", "population"))


def panel_vaccination_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_coverage(load_cases(spark, tables_dir), load_vaccinations(spark, tables_dir))


VACCINATION_COVERAGE_SQL = (
    _PAIRS_SQL
    + """
, kept AS (SELECT * FROM pairs WHERE new_vaccinations > 0),
r AS (SELECT *, CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_vaccinations FROM kept)
SELECT *, CAST(running_vaccinations AS DOUBLE) / NULLIF(population, 0) * 100 AS vaccination_pct FROM r
"""
)

# Declared types of the staging table the coverage is stored in before it is read back.
STAGING_SCHEMA = StructType(
    [
        StructField("continent", VarcharType(255)),
        StructField("location", VarcharType(255)),
        StructField("date", TimestampNTZType()),
        StructField("population", DecimalType(18, 0)),
        StructField("new_vaccinations", DecimalType(18, 0)),
        StructField("running_vaccinations", DecimalType(18, 0)),
    ]
)


def coverage_staged(cases: DataFrame, vaccinations: DataFrame, path: str, name: str = "percent_population_vaccinated") -> DataFrame:
    """Running vaccinations on all matched days, stored with declared types and read back with the share."""
    staged = stage(matched_days(cases, vaccinations), name, STAGING_SCHEMA, path)
    return staged.withColumn("vaccination_pct", percentage("running_vaccinations", "population"))


def panel_coverage_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_output_dir(spark, "coverage_staged")
    return coverage_staged(load_cases(spark, tables_dir), load_vaccinations(spark, tables_dir), path)


COVERAGE_STAGED_SQL = (
    _PAIRS_SQL
    + """
, r AS (SELECT *, SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM pairs)
SELECT continent, location, CAST(date AS TIMESTAMP) AS date,
       CAST(population AS DECIMAL(18, 0)) AS population,
       CAST(new_vaccinations AS DECIMAL(18, 0)) AS new_vaccinations,
       CAST(running AS DECIMAL(18, 0)) AS running_vaccinations,
       CAST(CAST(running AS DECIMAL(18, 0)) AS DOUBLE) / NULLIF(CAST(CAST(population AS DECIMAL(18, 0)) AS DOUBLE), 0) * 100
         AS vaccination_pct
FROM r
"""
)
