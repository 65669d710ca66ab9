"""Latest-row selection and previous-row lookup, planned to survive hot keys."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple; other columns unchanged.

    Planned as an aggregate with a map-side partial step, so a key repeated in a
    third of all rows is reduced before the shuffle instead of landing in one task.
    """
    cols = df.columns
    order_key = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


# Sampled order keys per bucket of a hot key, and the cap on buckets over all hot keys.
SAMPLE_PER_BUCKET = 64
MAX_HOT_BUCKETS = 4096


def with_previous(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    rows_per_bucket: int = 2_000_000,
    max_hot_keys: int = 1024,
    seed: int = 23,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column (its value on the previous row of the same ``key``
    in ``order`` order, NULL on a key's first row) and ``has_prev``.

    Ties in ``order`` are broken arbitrarily. A key with more than ``rows_per_bucket``
    rows (counted with a map-side combine; at most ``max_hot_keys`` of them) is cut into
    order ranges whose boundaries come from a bounded sample, and the window runs per
    (key, range). The first row of a range takes the last row of the range before it
    through a broadcast of one row per range, whose count is capped by ``MAX_HOT_BUCKETS``.
    """
    names = {c: f"prev_{c}" for c in carry}
    k = F.col(key)
    heavy = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") > rows_per_bucket)
        .orderBy(F.col("_c").desc())
        .limit(max_hot_keys)
        .collect()
    )
    if not heavy:
        w = Window.partitionBy(key).orderBy(*order)
        cols = {names[c]: F.lag(c).over(w) for c in carry}
        cols["has_prev"] = F.row_number().over(w) > 1
        return df.withColumns(cols)

    counts = [(r[key], r["_c"]) for r in heavy]
    per_bucket = max(rows_per_bucket, math.ceil(sum(c for _, c in counts) / MAX_HOT_BUCKETS))
    buckets = {v: math.ceil(c / per_bucket) for v, c in counts}
    is_hot = reduce(lambda a, b: a | b, [k.eqNullSafe(F.lit(v)) for v, _ in counts])

    def per_key(values: dict, default) -> Column:
        expr = F.lit(default)
        for v, x in values.items():
            expr = F.when(k.eqNullSafe(F.lit(v)), x).otherwise(expr)
        return expr

    fraction = per_key({v: F.lit(min(1.0, SAMPLE_PER_BUCKET * buckets[v] / c)) for v, c in counts}, 0.0)
    picked = df.where(is_hot & (F.rand(seed) < fraction)).select(key, *order).collect()
    samples: dict = {}
    for r in picked:
        samples.setdefault(r[0], []).append(tuple(r[1:]))
    types = {f.name: f.dataType for f in df.schema.fields}
    order_row = F.struct(*[F.col(c) for c in order])

    def bound(t: tuple) -> Column:
        return F.struct(*[F.lit(v).cast(types[c]).alias(c) for v, c in zip(t, order)])

    ranges = {}
    for v, ts in samples.items():
        ts.sort(key=lambda t: tuple((x is not None, x) for x in t))
        n = buckets[v]
        cuts = sorted({ts[(i * len(ts)) // n] for i in range(1, n)}, key=lambda t: tuple((x is not None, x) for x in t))
        if cuts:
            # Rows at or past a boundary go to the range it opens; equal order keys never split.
            ranges[v] = F.size(F.filter(F.array(*[bound(t) for t in cuts]), lambda b: b <= order_row))
    tagged = df.withColumn("_b", per_key(ranges, 0) if ranges else F.lit(0))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    lagged = {f"_lag_{c}": F.lag(c).over(w) for c in carry}
    lagged["_i"] = F.row_number().over(w)
    within = tagged.withColumns(lagged)
    lasts = (
        tagged.where(is_hot)
        .groupBy(key, "_b")
        .agg(F.max_by(F.struct(*[F.col(c) for c in carry]), order_row).alias("_last"))
        .select(k.alias("_lk"), F.col("_b").alias("_lb"), "_last")
    )
    seek = within.withColumn("_pb", F.when((F.col("_i") == 1) & (F.col("_b") > 0), F.col("_b") - 1))
    joined = seek.join(F.broadcast(lasts), k.eqNullSafe(F.col("_lk")) & (F.col("_pb") == F.col("_lb")), "left")
    first = F.col("_i") == 1
    cols = {names[c]: F.when(first, F.col(f"_last.{c}")).otherwise(F.col(f"_lag_{c}")) for c in carry}
    cols["has_prev"] = ~first | F.col("_last").isNotNull()
    return joined.withColumns(cols).select(*df.columns, *names.values(), "has_prev")
