"""As-of join: each row takes the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(df: DataFrame, other: DataFrame, keys: list[str], time: str, carry: list[str], period: str = "month") -> DataFrame:
    """Add the columns ``carry`` of the latest row of ``other`` with the same ``keys`` and a ``time`` no later; NULLs if none.

    Of several rows of ``other`` at one time, the greatest in ``carry`` order counts. NULL keys
    and times match nothing.

    No pair of rows is formed. Both tables are put in one order, in which every row takes the
    last value before it. The order is kept within one ``period`` of one key, so a key with
    most of the rows is spread over as many tasks as it has periods; what was valid when a
    period began comes from a window over one row per key and period.
    """
    wanted = other.where(F.col(time).isNotNull() & ~F.exists(F.array(*[F.col(k).isNull() for k in keys]), lambda missing: missing))
    values = wanted.select(*keys, time, F.struct(*carry).alias("_value"))
    rows = df.withColumn("_asks", F.lit(True)).unionByName(values.withColumn("_asks", F.lit(False)), allowMissingColumns=True)
    rows = rows.withColumn("_period", F.date_trunc(period, time))

    known = F.struct(time, "_value")
    by_period = rows.groupBy(*keys, "_period").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), known)).alias("_value"))
    earlier = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    opening = by_period.select(*keys, "_period", F.last("_value", ignorenulls=True).over(earlier).alias("_opening"))
    opening = opening.where(F.col("_opening").isNotNull())

    so_far = Window.partitionBy(*keys, "_period").orderBy(F.col(time), F.col("_asks"), F.col("_value"))
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn("_latest", F.last("_value", ignorenulls=True).over(so_far)).where("_asks")
    found = within.join(opening, [*keys, "_period"], "left")
    latest = F.coalesce("_latest", "_opening")
    return found.select(*df.columns, *[latest[name].alias(name) for name in carry])
