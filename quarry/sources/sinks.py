"""Sinks: write a table and read it back, so later steps start from stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, VarcharType


def save_table(df: DataFrame, path: str, mode: str = "error", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored rows.

    ``mode="error"`` refuses to replace an existing table, as ``SELECT ... INTO`` does.
    Reading the written table back cuts the lineage: later steps do not recompute it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own(spark, path: str) -> None:
    """Delete ``path``, a scratch folder this run created itself (never call it on input or output paths)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Insert ``df`` by position into ``schema``: rename, cast, and check declared text lengths.

    ``varchar(n)`` columns are stored as strings; a value longer than ``n`` characters
    raises an error instead of being cut, as a database insert would.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns given, {len(schema.fields)} declared")
    cols = []
    for src, field in zip(df.columns, schema.fields):
        c = F.col(f"`{src}`")
        if isinstance(field.dataType, VarcharType):
            n = field.dataType.length
            c = c.cast("string")
            c = F.when(F.char_length(c) > n, F.raise_error(F.lit(f"value longer than {n} characters in {field.name}"))).otherwise(c)
            cols.append(c.cast(StringType()).alias(field.name))
        else:
            cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stage(df: DataFrame, name: str, schema: StructType, path: str) -> DataFrame:
    """Store ``df`` under a session table ``name`` with declared types, and read it back.

    A staging table of the same name from earlier in the session is replaced; the rows
    themselves go to the fresh folder ``path``.
    """
    spark = df.sparkSession
    conform(df, schema).write.mode("error").parquet(path)
    spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.table(name)
