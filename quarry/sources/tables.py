"""Declared schemas of the raw tables and readers that apply them.

Every job reads its input with the schema declared here instead of inferring it,
so a file with a drifted column type fails at the scan rather than deep in a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CASE_REPORTS = _schema(
    ("iso_code", StringType()),
    ("continent", StringType()),
    ("location", StringType()),
    ("date", DateType()),
    ("population", DoubleType()),
    ("total_cases", DoubleType()),
    ("new_cases", DoubleType()),
    ("total_deaths", StringType()),
    ("new_deaths", StringType()),
    ("reported_at", TimestampNTZType()),
)

VACCINATION_REPORTS = _schema(
    ("iso_code", StringType()),
    ("continent", StringType()),
    ("location", StringType()),
    ("date", DateType()),
    ("total_vaccinations", StringType()),
    ("people_vaccinated", StringType()),
    ("people_fully_vaccinated", StringType()),
    ("new_vaccinations", StringType()),
)

CAFE_TRANSACTIONS = _schema(
    ("transaction_id", StringType()),
    ("item", StringType()),
    ("quantity", DoubleType()),
    ("price_per_unit", DoubleType()),
    ("total_spent", DoubleType()),
    ("payment_method", StringType()),
    ("location", StringType()),
    ("transaction_date", StringType()),
)

LISTING_PAGES = _schema(
    ("page_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("html", StringType()),
)

TILL_LINES = _schema(
    ("line_id", LongType()),
    ("receipt_id", LongType()),
    ("transaction_id", StringType()),
    ("scanned_at", TimestampNTZType()),
    ("amount", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "case_reports": CASE_REPORTS,
    "vaccination_reports": VACCINATION_REPORTS,
    "cafe_transactions": CAFE_TRANSACTIONS,
    "listing_pages": LISTING_PAGES,
    "listing_recrawls": LISTING_PAGES,
    "till_lines": TILL_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one Parquet file or folder per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name_or_path: str, schema: StructType | None = None) -> DataFrame:
    """Read a catalogue table by (optionally database-qualified) name, or Parquet at a path."""
    if "/" not in name_or_path and not name_or_path.endswith(".parquet"):
        return spark.table(name_or_path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(name_or_path)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir`` with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), SCHEMAS.get(name))
