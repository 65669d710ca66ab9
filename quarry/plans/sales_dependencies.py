"""Which fields of a sale follow from others, so that lost values are filled on evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions import nullify_sentinels
from quarry.operators.dependencies import near_dependencies
from quarry.sources.tables import load


def dependencies(sales: DataFrame) -> DataFrame:
    """Sets of up to three fields that determine another in at least 99 of 100 sales; lost values don't count."""
    once = sales.dropDuplicates(["transaction_id"]).drop("transaction_id")
    texts = [name for name, kind in once.dtypes if kind == "string"]
    return near_dependencies(once.withColumns({name: nullify_sentinels(name) for name in texts}), once.columns)


def sales_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dependencies(load(spark, tables_dir, "cafe_transactions"))
