"""Data-quality, revision and completion jobs over the raw outbreak panels.

The raw case panel carries late rows, exact copies and revision rows (a later
``reported_at`` for the same location and day). These jobs type and quarantine the
raw rows, pick the current revision, audit keys and cumulative figures, and fill
gaps in each location's daily series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions import INTEGER_TEXT, percentage, to_count
from quarry.plans.panel import KEY, countries, latest_reports, load_cases, load_vaccinations, regions
from quarry.operators.windows import latest_per_key
from quarry.session import new_output_dir
from quarry.sources.current import CurrentTable
from quarry.sources.sinks import save_table

CASE_COUNT_COLUMNS = ("total_deaths", "new_deaths")
VACCINATION_COUNT_COLUMNS = ("total_vaccinations", "people_vaccinated", "people_fully_vaccinated", "new_vaccinations")
COMPARED_FIGURES = ("population", "total_cases", "new_cases", "total_deaths", "new_deaths")


# --------------------------------------------------------------------------- profile


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, Spark SQL type, longest text and NULL count, from one scan.

    The statistics come from a single aggregate over the table; the names and types
    are literals from the schema, so no catalogue lookup is needed.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"_n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.max(F.char_length(F.col(f"`{f.name}`"))).alias(f"_l{i}"))
    stats = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        longest = F.col(f"_l{i}") if isinstance(f.dataType, StringType) else F.lit(None).cast("int")
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                longest.cast("int").alias("max_length"),
                (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
                F.col("_rows").alias("row_count"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))


def schema_profile(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    return profile_columns(cases, "case_reports").unionByName(profile_columns(vaccinations, "vaccination_reports"))


def panel_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_profile(load_cases(spark, tables_dir), load_vaccinations(spark, tables_dir))


def _profile_sql(table: str, cols: list[tuple[str, str]]) -> str:
    parts = []
    for i, (name, dtype) in enumerate(cols, start=1):
        longest = f"CAST(MAX(length({name})) AS INTEGER)" if dtype == "string" else "CAST(NULL AS INTEGER)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, {i} AS ordinal, '{dtype}' AS data_type, "
            f"{longest} AS max_length, COUNT(*) - COUNT({name}) AS null_count, COUNT(*) AS row_count FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


SCHEMA_PROFILE_SQL = (
    _profile_sql(
        "case_reports",
        [("iso_code", "string"), ("continent", "string"), ("location", "string"), ("date", "date"),
         ("population", "double"), ("total_cases", "double"), ("new_cases", "double"),
         ("total_deaths", "string"), ("new_deaths", "string"), ("reported_at", "timestamp_ntz")],
    )
    + "\nUNION ALL\n"
    + _profile_sql(
        "vaccination_reports",
        [("iso_code", "string"), ("continent", "string"), ("location", "string"), ("date", "date"),
         ("total_vaccinations", "string"), ("people_vaccinated", "string"),
         ("people_fully_vaccinated", "string"), ("new_vaccinations", "string")],
    )
)


# --------------------------------------------------------------------------- ingest


def _readable(c: Column) -> Column:
    return c.isNull() | (c == "") | c.rlike(INTEGER_TEXT)


def type_counts(df: DataFrame, count_columns: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (typed, quarantined).

    A row is typed when each count column is NULL, ``''`` or integer text; its count
    columns become 64-bit integers and every other value passes unchanged. Other rows
    are quarantined as they are, with the unreadable columns named in ``reason``.
    """
    bad = [F.when(~_readable(F.col(c)), F.lit(c)) for c in count_columns]
    reason = F.concat_ws(",", *bad)
    marked = df.withColumn("_reason", reason)
    typed = marked.where(F.col("_reason") == "").select(
        *[to_count(c).alias(c) if c in count_columns else F.col(c) for c in df.columns]
    )
    quarantined = marked.where(F.col("_reason") != "").select(
        *df.columns, F.concat(F.lit("unreadable count text: "), F.col("_reason")).alias("reason")
    )
    return typed, quarantined


def ingest_reports(cases: DataFrame, vaccinations: DataFrame, out_dir: str) -> DataFrame:
    """Type both raw panels, write typed and quarantine tables, and return the typed case rows."""
    typed_cases, bad_cases = type_counts(cases, CASE_COUNT_COLUMNS)
    typed_vacc, bad_vacc = type_counts(vaccinations, VACCINATION_COUNT_COLUMNS)
    save_table(bad_cases, f"{out_dir}/case_reports_quarantine")
    save_table(typed_vacc, f"{out_dir}/vaccination_reports_typed")
    save_table(bad_vacc, f"{out_dir}/vaccination_reports_quarantine")
    return save_table(typed_cases, f"{out_dir}/case_reports_typed")


def panel_ingest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "panel_ingest")
    return ingest_reports(load_cases(spark, tables_dir), load_vaccinations(spark, tables_dir), out)


INGEST_REPORTS_SQL = """
SELECT iso_code, continent, location, date, population, total_cases, new_cases,
       CASE WHEN total_deaths <> '' THEN CAST(total_deaths AS BIGINT) END AS total_deaths,
       CASE WHEN new_deaths <> '' THEN CAST(new_deaths AS BIGINT) END AS new_deaths,
       reported_at
FROM case_reports
WHERE (total_deaths IS NULL OR total_deaths = '' OR regexp_full_match(total_deaths, '-?[0-9]+'))
  AND (new_deaths IS NULL OR new_deaths = '' OR regexp_full_match(new_deaths, '-?[0-9]+'))
"""


# --------------------------------------------------------------------------- keys and revisions


def key_audit(cases: DataFrame) -> DataFrame:
    """Every (location, date) reported more than once, and whether its reports disagree.

    Disagreement is read off the least and greatest tuple of figures in the group
    (NULL equal to NULL), which a hash-free aggregate with a map-side step computes.
    """
    figures = F.struct(*[F.col(c) for c in COMPARED_FIGURES])
    grouped = cases.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("reported_at").alias("versions"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
        F.min(figures).alias("_lo"),
        F.max(figures).alias("_hi"),
    )
    return grouped.where(F.col("row_count") >= 2).select(
        *KEY, "row_count", "versions", "first_reported_at", "last_reported_at",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def panel_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_audit(load_cases(spark, tables_dir))


KEY_AUDIT_SQL = """
SELECT location, date, COUNT(*) AS row_count, COUNT(DISTINCT reported_at) AS versions,
       MIN(reported_at) AS first_reported_at, MAX(reported_at) AS last_reported_at,
       COUNT(DISTINCT concat_ws('|', coalesce(CAST(population AS VARCHAR), '~'), coalesce(CAST(total_cases AS VARCHAR), '~'),
             coalesce(CAST(new_cases AS VARCHAR), '~'), coalesce('"' || total_deaths, '~'), coalesce('"' || new_deaths, '~'))) > 1
         AS conflicting
FROM case_reports GROUP BY location, date HAVING COUNT(*) >= 2
"""


def upsert_latest(current: DataFrame | None, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Merge ``batch`` into ``current``: per key, a row replaces the stored one only when its ``order`` is greater.

    Taking the greatest ``order`` per key is associative and commutative, so merging
    any split of the rows, in any order, gives the table one merge of all rows gives.
    """
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_key(rows, keys, order)


def merge_reports(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge case reports into the current panel; the latest published revision of a day wins."""
    return upsert_latest(current, batch, KEY, ["reported_at"])


def latest_revision(cases: DataFrame, out_dir: str) -> DataFrame:
    """Merge ``cases`` into the case panel stored under ``out_dir``, one row per (location, date), and return the panel."""
    return CurrentTable(cases.sparkSession, f"{out_dir}/case_panel_current", KEY).merge(cases, merge_reports)


def panel_latest_revision(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return latest_revision(load_cases(spark, tables_dir), out_dir or new_output_dir(spark, "panel_latest"))


LATEST_REVISION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn FROM case_reports)
WHERE rn = 1
"""

_LATEST_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn FROM case_reports)
  WHERE rn = 1)
"""


def unmatched_vaccination_days(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Vaccination (location, date) keys with no case report of exactly that key, with their row counts."""
    per_key = vaccinations.groupBy(*KEY).agg(F.count(F.lit(1)).alias("vaccination_rows"))
    return per_key.join(cases.select(*KEY).distinct(), on=KEY, how="left_anti")


def panel_unmatched_vaccination_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_vaccination_days(load_cases(spark, tables_dir), load_vaccinations(spark, tables_dir))


UNMATCHED_VACCINATION_DAYS_SQL = """
SELECT v.location, v.date, COUNT(*) AS vaccination_rows FROM vaccination_reports v
WHERE NOT EXISTS (SELECT 1 FROM case_reports c WHERE c.location = v.location AND c.date = v.date)
GROUP BY v.location, v.date
"""


def cumulative_consistency(cases: DataFrame) -> DataFrame:
    """Per location: do reported cumulative cases agree with the running sum of daily new cases?

    After picking the current revision each location holds one row per day, so the
    window over a location is bounded by the length of the series.
    """
    kept = latest_reports(cases).select("location", "date", "total_cases", "new_cases")
    w = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = kept.withColumn("_running", F.sum(F.coalesce(F.col("new_cases"), F.lit(0.0))).over(w))
    gap = F.abs(F.col("total_cases") - F.col("_running"))
    mismatch = F.col("total_cases").isNotNull() & (F.col("total_cases") != F.col("_running"))
    return run.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(mismatch, 1)).alias("mismatched_rows"),
        F.min(F.when(mismatch, F.col("date"))).alias("first_mismatch_date"),
        F.max(gap).alias("max_abs_gap"),
    )


def panel_cumulative_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_consistency(load_cases(spark, tables_dir))


CUMULATIVE_CONSISTENCY_SQL = (
    _LATEST_SQL
    + """
, r AS (SELECT location, date, total_cases,
          SUM(coalesce(new_cases, 0)) OVER (PARTITION BY location ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM latest),
m AS (SELECT *, (total_cases IS NOT NULL AND total_cases <> running) AS mis FROM r)
SELECT location, COUNT(*) AS rows, COUNT(*) FILTER (WHERE mis) AS mismatched_rows,
       MIN(date) FILTER (WHERE mis) AS first_mismatch_date, MAX(abs(total_cases - running)) AS max_abs_gap
FROM m GROUP BY location
"""
)


def negative_corrections(cases: DataFrame) -> DataFrame:
    """Reports carrying negative daily cases or deaths, one per (location, date, reported_at)."""
    deaths = to_count("new_deaths")
    rows = cases.select("location", "date", "reported_at", "new_cases", deaths.alias("new_deaths"))
    neg = rows.where((F.col("new_cases") < 0) | (F.col("new_deaths") < 0))
    return neg.dropDuplicates(["location", "date", "reported_at"])


def panel_negative_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_corrections(load_cases(spark, tables_dir))


NEGATIVE_CORRECTIONS_SQL = """
SELECT DISTINCT location, date, reported_at, new_cases,
       CASE WHEN regexp_full_match(new_deaths, '-?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END AS new_deaths
FROM case_reports
WHERE new_cases < 0 OR (CASE WHEN regexp_full_match(new_deaths, '-?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END) < 0
"""


def report_lag_profile(cases: DataFrame) -> DataFrame:
    """How many reports arrive a given number of days after the day they describe."""
    lag = F.datediff(F.to_date("reported_at"), F.col("date")).cast("int")
    per_lag = cases.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))
    total = per_lag.agg(F.sum("rows").alias("_all"))
    return per_lag.crossJoin(F.broadcast(total)).select(
        "lag_days", "rows", (F.col("rows") * 100.0 / F.col("_all")).alias("share_pct")
    )


def panel_report_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_lag_profile(load_cases(spark, tables_dir))


REPORT_LAG_PROFILE_SQL = """
SELECT CAST(CAST(reported_at AS DATE) - date AS INTEGER) AS lag_days, COUNT(*) AS rows,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS share_pct
FROM case_reports GROUP BY 1
"""


def fill_missing_days(cases: DataFrame) -> DataFrame:
    """Complete each location's daily series from its first to its last current report.

    A generated day copies cumulative figures from the nearest earlier reported day
    and leaves daily figures NULL. The day grid is generated per location with
    ``sequence`` and joined to the current rows on (location, date).
    """
    kept = latest_reports(cases).select(
        "location",
        "date",
        "total_cases",
        "new_cases",
        to_count("total_deaths").alias("total_deaths"),
        to_count("new_deaths").alias("new_deaths"),
        F.lit(True).alias("_kept"),
    )
    grid = kept.groupBy("location").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi")).select(
        "location", F.explode(F.sequence("_lo", "_hi")).alias("date")
    )
    days = grid.join(kept, on=KEY, how="left")
    w = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.last(F.when(F.col("_kept"), F.struct("total_cases", "total_deaths")), ignorenulls=True).over(w)
    return days.select(
        "location",
        "date",
        carried["total_cases"].alias("total_cases"),
        "new_cases",
        carried["total_deaths"].alias("total_deaths"),
        "new_deaths",
        F.col("_kept").isNull().alias("filled"),
    )


def panel_fill_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_missing_days(load_cases(spark, tables_dir))


FILL_MISSING_DAYS_SQL = (
    _LATEST_SQL
    + """
, k AS (SELECT location, date, total_cases, new_cases,
          CASE WHEN regexp_full_match(total_deaths, '-?[0-9]+') THEN TRY_CAST(total_deaths AS BIGINT) END AS total_deaths,
          CASE WHEN regexp_full_match(new_deaths, '-?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END AS new_deaths
        FROM latest),
g AS (SELECT location, CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date
      FROM k GROUP BY location),
j AS (SELECT g.location, g.date, k.total_cases, k.new_cases, k.total_deaths, k.new_deaths, k.location IS NULL AS filled
      FROM g LEFT JOIN k ON g.location = k.location AND g.date = k.date),
f AS (SELECT *, COUNT(*) FILTER (WHERE NOT filled) OVER (PARTITION BY location ORDER BY date) AS grp FROM j)
SELECT location, date,
       FIRST_VALUE(total_cases) OVER (PARTITION BY location, grp ORDER BY date) AS total_cases,
       new_cases,
       FIRST_VALUE(total_deaths) OVER (PARTITION BY location, grp ORDER BY date) AS total_deaths,
       new_deaths, filled
FROM f
"""
)


# --------------------------------------------------------------------------- totals and peaks


def continent_daily_totals(cases: DataFrame) -> DataFrame:
    """Daily new cases and deaths per continent, summed over its country rows."""
    return countries(cases).groupBy("continent", "date").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum(to_count("new_deaths")).alias("new_deaths"),
        F.count_distinct("location").alias("locations"),
    )


def panel_continent_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return continent_daily_totals(load_cases(spark, tables_dir))


CONTINENT_DAILY_TOTALS_SQL = """
SELECT continent, date, SUM(new_cases) AS new_cases,
       CAST(SUM(CASE WHEN regexp_full_match(new_deaths, '-?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END) AS BIGINT) AS new_deaths,
       COUNT(DISTINCT location) AS locations
FROM case_reports WHERE continent IS NOT NULL GROUP BY continent, date
"""


def weekly_rates(cases: DataFrame) -> DataFrame:
    """Weekly new cases and deaths per 100,000 people per country, with the week-on-week change.

    Weeks start on Monday. Each week sums the current revision of its country days;
    the population is the week's largest reported one, and a missing or zero
    population leaves the rates NULL. The change is this week's case rate minus the
    previous calendar week's, NULL when that week has no report. The window runs per
    location over one row per week, after the partial aggregates have reduced the rows.
    """
    current = countries(latest_reports(cases)).where(F.col("date").isNotNull())
    weeks = current.groupBy("location", F.date_trunc("week", "date").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days_reported"),
        F.sum("new_cases").alias("new_cases"),
        F.sum(to_count("new_deaths")).alias("new_deaths"),
        F.max("population").alias("population"),
    )
    per_100k = F.lit(100_000.0)
    rates = weeks.withColumns(
        {
            "cases_per_100k": F.try_divide(F.col("new_cases"), F.col("population")) * per_100k,
            "deaths_per_100k": F.try_divide(F.col("new_deaths").cast("double"), F.col("population")) * per_100k,
        }
    )
    by_week = Window.partitionBy("location").orderBy("week_start")
    follows = F.col("location").isNotNull() & (F.lag("week_start").over(by_week) == F.date_sub("week_start", 7))
    change = F.when(follows, F.col("cases_per_100k") - F.lag("cases_per_100k").over(by_week))
    return rates.withColumn("cases_per_100k_change", change).orderBy("location", "week_start")


def panel_weekly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_rates(load_cases(spark, tables_dir))


WEEKLY_RATES_SQL = (
    _LATEST_SQL
    + """,
c AS (SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, population, new_cases,
             CASE WHEN regexp_full_match(new_deaths, '-?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END AS new_deaths
      FROM latest WHERE continent IS NOT NULL AND date IS NOT NULL),
w AS (SELECT location, week_start, COUNT(*) AS days_reported, SUM(new_cases) AS new_cases,
             CAST(SUM(new_deaths) AS BIGINT) AS new_deaths, MAX(population) AS population
      FROM c GROUP BY location, week_start),
r AS (SELECT *, new_cases / NULLIF(population, 0) * 100000 AS cases_per_100k,
             new_deaths / NULLIF(population, 0) * 100000 AS deaths_per_100k FROM w)
SELECT r.*, r.cases_per_100k - p.cases_per_100k AS cases_per_100k_change
FROM r LEFT JOIN r AS p ON p.location = r.location AND p.week_start = r.week_start - 7
ORDER BY r.location NULLS FIRST, r.week_start
"""
)


def region_reconciliation(cases: DataFrame) -> DataFrame:
    """Each continent region's daily new cases beside the sum over its countries' current rows."""
    kept = latest_reports(cases)
    country = countries(kept)
    sums = country.groupBy(F.col("continent").alias("location"), "date").agg(
        F.sum("new_cases").alias("country_new_cases")
    )
    names = country.select(F.col("continent").alias("location")).distinct()
    region = regions(kept).join(names, on="location", how="left_semi").select(
        "location", "date", F.col("new_cases").alias("region_new_cases")
    )
    return region.join(sums, on=KEY, how="left").select(
        "location",
        "date",
        "region_new_cases",
        "country_new_cases",
        (F.col("region_new_cases") - F.col("country_new_cases")).alias("difference"),
    )


def panel_region_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_reconciliation(load_cases(spark, tables_dir))


REGION_RECONCILIATION_SQL = (
    _LATEST_SQL
    + """
, s AS (SELECT continent, date, SUM(new_cases) AS c FROM latest WHERE continent IS NOT NULL GROUP BY continent, date)
SELECT r.location, r.date, r.new_cases AS region_new_cases, s.c AS country_new_cases, r.new_cases - s.c AS difference
FROM latest r LEFT JOIN s ON s.continent = r.location AND s.date = r.date
WHERE r.continent IS NULL AND r.location IN (SELECT continent FROM latest WHERE continent IS NOT NULL)
"""
)


def peak_day(cases: DataFrame) -> DataFrame:
    """Per location: the greatest daily new cases over current rows and the earliest day holding it."""
    kept = latest_reports(cases)
    order = F.when(F.col("new_cases").isNotNull(), F.struct(F.col("new_cases"), F.negative(F.unix_date("date"))))
    return kept.groupBy("location").agg(
        F.max_by("date", order).alias("peak_date"), F.max("new_cases").alias("peak_new_cases")
    )


def panel_peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_day(load_cases(spark, tables_dir))


PEAK_DAY_SQL = (
    _LATEST_SQL
    + """
, p AS (SELECT location, MAX(new_cases) AS peak FROM latest GROUP BY location)
SELECT p.location, (SELECT MIN(date) FROM latest l WHERE l.location = p.location AND l.new_cases = p.peak) AS peak_date,
       p.peak AS peak_new_cases
FROM p
"""
)


def latest_vaccination_status(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Latest reported fully vaccinated count per location and its share of population.

    The population lookup joins only the one (location, day) per location it needs,
    then takes the current revision of that day.
    """
    full = to_count("people_fully_vaccinated")
    status = (
        vaccinations.where(full.isNotNull())
        .groupBy("location")
        .agg(F.max("date").alias("as_of"), F.max_by(full, F.col("date")).alias("people_fully_vaccinated"))
    )
    pop = (
        cases.select("location", F.col("date").alias("as_of"), "population", "reported_at")
        .join(status.select("location", "as_of"), on=["location", "as_of"], how="left_semi")
        .groupBy("location", "as_of")
        .agg(F.max_by("population", "reported_at").alias("population"))
    )
    return status.join(pop, on=["location", "as_of"], how="left").select(
        "location",
        "as_of",
        "people_fully_vaccinated",
        "population",
        percentage("people_fully_vaccinated", "population").alias("fully_vaccinated_pct"),
    )


def panel_latest_vaccination_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_vaccination_status(load_cases(spark, tables_dir), load_vaccinations(spark, tables_dir))


LATEST_VACCINATION_STATUS_SQL = (
    _LATEST_SQL
    + """
, v AS (SELECT location, date,
          CASE WHEN regexp_full_match(people_fully_vaccinated, '-?[0-9]+') THEN TRY_CAST(people_fully_vaccinated AS BIGINT) END AS f
        FROM vaccination_reports),
s AS (SELECT location, MAX(date) AS as_of FROM v WHERE f IS NOT NULL GROUP BY location),
sv AS (SELECT s.location, s.as_of, MAX(v.f) AS people_fully_vaccinated FROM s JOIN v ON v.location = s.location
       AND v.date = s.as_of AND v.f IS NOT NULL GROUP BY s.location, s.as_of)
SELECT sv.location, sv.as_of, sv.people_fully_vaccinated, l.population,
       sv.people_fully_vaccinated / NULLIF(l.population, 0) * 100 AS fully_vaccinated_pct
FROM sv LEFT JOIN latest l ON l.location = sv.location AND l.date = sv.as_of
"""
)


def new_cases_quantiles(cases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily new cases per location.

    ``percentile_approx`` keeps a mergeable sketch per group with relative rank error
    ``1/accuracy``, so a location holding a large share of rows is still merged from
    partial sketches rather than sorted in one task.
    """
    q = F.percentile_approx("new_cases", [0.5, 0.9, 0.99], accuracy)
    return cases.groupBy("location").agg(F.count("new_cases").alias("n"), q.alias("_q")).select(
        "location", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def panel_new_cases_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_cases_quantiles(load_cases(spark, tables_dir))
