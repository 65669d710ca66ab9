"""Ranked top-k without funnelling every group through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_ranked(df: DataFrame, measure: str, key: str, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by (``measure`` descending, NULLs last; ``key`` ascending), with RANK.

    rank = 1 + number of rows with a strictly greater measure; NULL measures share
    the rank after every non-NULL one. Every row with a greater measure precedes a row
    in that order, so the ranks computed over the ``k``-row prefix equal the ranks over
    all rows: the limit runs first as a distributed top-k (TakeOrderedAndProject) and
    only ``k`` rows reach the single-partition window.
    """
    head = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(measure).desc_nulls_last())
    return head.withColumn(rank_name, F.rank().over(w)).orderBy(F.col(rank_name), F.col(key))
