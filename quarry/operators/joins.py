"""Joins against lookups derived from the data, and rows repeated by a count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def join_lookup(df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join ``df`` to ``lookup``, usually an aggregate of the same table.

    The lookup is checkpointed once, which cuts its lineage. Adaptive execution broadcasts it
    if its measured size in bytes allows, and otherwise splits skewed keys of a shuffle join.
    Equality join: NULL keys match nothing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.join(lookup.checkpoint(eager=True), on=on, how=how)


def repeat_rows(df: DataFrame, count: str, chunk: int = 4096) -> DataFrame:
    """Give each row as many times as its column ``count`` says, and drop that column.

    Rows are repeated in chunks of chunks, so a row with a billion copies builds no long array.
    """
    copies = F.col(count)
    chunks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((copies - 1) / chunk)))
    rows = df.where(copies > 0).withColumn("_chunk", chunks)
    within = F.least(F.lit(chunk).cast("bigint"), copies - F.col("_chunk") * chunk)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), within))).drop("_chunk", "_copy", count)
