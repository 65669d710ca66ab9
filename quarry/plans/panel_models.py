"""Models over the case panel: short-term forecasts and groups of similar epidemic curves.

Both start from the current revision of each (location, date), so a location holds
at most one row per day however many reports it has, and the per-location work
is bounded by the length of the series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.panel import latest_reports, load_cases

# Days after which a report counts 1/e as much: for the level, and for the profile of the week.
LEVEL_DAYS, WEEK_DAYS = 2.0, 30.0


def case_forecast(cases: DataFrame, horizon: int = 28) -> DataFrame:
    """Daily new-case forecasts per location for ``horizon`` days after the last day of the whole panel.

    A location's level comes from all its known daily figures, weighted by age and freed from
    the pattern of the week; each forecast is that level times its weekday's usual share. Days without a figure have no part in
    either mean; negative corrections count as 0. A location without any figure has no forecast.
    """
    known = latest_reports(cases).select("location", "date", F.greatest("new_cases", F.lit(0.0)).alias("n"))
    known = known.where("date IS NOT NULL AND n IS NOT NULL")
    end = cases.agg(F.max("date")).first()[0]
    # Ages count from a location's own last report, so that the weights of a series that ended long ago don't vanish.
    last = Window.partitionBy("location")
    known = known.withColumn("age", F.date_diff(F.max("date").over(last), F.col("date")))
    age = F.col("age")
    recent, usual = F.exp(-age / LEVEL_DAYS), F.exp(-age / WEEK_DAYS)
    days = known.groupBy("location", F.weekday("date").alias("day")).agg(
        F.sum(recent * F.col("n")).alias("level"),
        F.sum(recent).alias("level_weight"),
        F.sum(usual * F.col("n")).alias("cases"),
        F.sum(usual).alias("weight"),
    )
    mean = F.try_divide(F.sum("cases"), F.sum("weight"))
    usual_cases = F.try_divide("cases", "weight")  # NULL for a weekday last reported so long ago that its weight is 0
    profile = F.map_from_entries(F.collect_list(F.struct("day", usual_cases)))
    places = days.groupBy("location").agg(
        F.try_divide(F.sum("level") * mean, F.sum(F.col("level_weight") * usual_cases)).alias("level"),
        mean.alias("mean"),
        profile.alias("profile"),
    )
    ahead = places.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ahead = ahead.withColumn("date", F.date_add(F.lit(end), F.col("horizon")))
    share = F.coalesce(F.try_divide(F.try_element_at("profile", F.weekday("date")), F.col("mean")), F.lit(1.0))
    forecast = F.coalesce(F.col("level"), F.col("mean")) * share
    return ahead.select("location", "date", "horizon", forecast.alias("forecast_new_cases"))


def panel_case_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_forecast(load_cases(spark, tables_dir))


def weekly_shapes(cases: DataFrame) -> DataFrame:
    """Per location, weekly new cases over the panel's whole span, scaled to the location's peak week.

    Weeks are counted from the panel's first day; missing weeks are 0 and negative
    corrections are clipped, so every location gets a vector of the same length.
    """
    kept = latest_reports(cases).where(F.col("date").isNotNull())
    span = kept.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if span["lo"] is None:
        return kept.sparkSession.createDataFrame([], "location string, shape array<double>, peak_week date, total double")
    first: dt.date = span["lo"]
    weeks = (span["hi"] - first).days // 7 + 1
    week = F.floor(F.datediff("date", F.lit(first)) / 7).cast("int")
    weekly = kept.groupBy("location", week.alias("week")).agg(
        F.sum(F.greatest(F.coalesce("new_cases", F.lit(0.0)), F.lit(0.0))).alias("cases")
    )
    per_loc = weekly.groupBy("location").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "cases"))).alias("_m"),
        F.max("cases").alias("_peak"),
        F.max_by("week", F.struct("cases", F.negative("week"))).alias("_peak_week"),
        F.sum("cases").alias("total"),
    )
    dense = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda i: F.coalesce(F.element_at("_m", i), F.lit(0.0)))
    scaled = F.transform(dense, lambda v: F.when(F.col("_peak") > 0, v / F.col("_peak")).otherwise(F.lit(0.0)))
    return per_loc.select(
        "location",
        scaled.alias("shape"),
        F.date_add(F.lit(first), (F.col("_peak_week") * 7).cast("int")).alias("peak_week"),
        "total",
    )


def curve_clusters(cases: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Group locations whose peak-scaled weekly curves are close, with k-means (Spark ML).

    Returns location, cluster, the start of the peak week and total cases; clusters
    are numbered by the mean peak week of their members, earliest first.
    """
    shapes = weekly_shapes(cases).withColumn("features", array_to_vector("shape"))
    n = shapes.count()
    if n == 0:
        return shapes.select("location", F.lit(0).alias("cluster"), "peak_week", "total")
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="_c").fit(shapes)
    labelled = model.transform(shapes)
    order = labelled.groupBy("_c").agg(F.avg(F.unix_date("peak_week")).alias("_mean_peak"))
    ranked = order.select("_c", F.row_number().over(_by_mean_peak()).alias("cluster"))
    return labelled.join(F.broadcast(ranked), "_c").select(
        "location", F.col("cluster").cast("int").alias("cluster"), "peak_week", "total"
    )


def _by_mean_peak():
    from pyspark.sql import Window

    return Window.orderBy("_mean_peak", "_c")


def panel_curve_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curve_clusters(load_cases(spark, tables_dir))
