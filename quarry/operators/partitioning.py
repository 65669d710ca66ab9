"""Spreading inputs over tasks: small ones over all cores, large ones in portions that fit a task's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give the work after a scan at least one task per core.

    A large table already arrives in many splits and is left as it is, so it is never
    reshuffled; only a small input, read as a handful of splits, is redistributed:
    hashed on ``keys`` when given (a later aggregate or join on them then needs no
    shuffle of its own), otherwise round-robin. Streaming plans pass unchanged; inside
    ``foreachBatch`` each micro-batch is a static DataFrame and is spread as one.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def in_portions(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in partitions much smaller than the splits of the scan.

    A split may hold many millions of rows, too many for one task to compare in memory. Up to
    200 partitions, Spark writes each row straight to the file of its partition; with more, a
    task keeps its rows in memory to sort them first. So there are more only where the input is
    so large that 200 partitions would no longer be small.
    """
    splits = df.rdd.getNumPartitions()
    return df.repartition(max(min(16 * splits, 200), 4 * splits, 1), *keys)
