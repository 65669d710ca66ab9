"""The cleaning pipelines against their SQL twins, and the numbering operator on its own."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.numbering import global_row_number
from quarry.plans import sales
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("job,sql", [(sales.sales_clean, sales.CLEAN_SQL), (sales.sales_clean_fixed, sales.CLEAN_FIXED_SQL)])
def test_clean_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_global_row_number_across_many_partitions(spark, tmp_path):
    ids = [f"K{i:05d}" for i in range(0, 3000, 3)] + [f"K{i:05d}" for i in range(1, 3000, 7)]
    df = spark.createDataFrame([(k,) for k in ids], "k string").repartition(7)
    out = global_row_number(df, "k", str(tmp_path / "ordered"), "rn", partitions=30).collect()
    assert sorted(r["rn"] for r in out) == list(range(1, len(ids) + 1))
    by_rn = [r["k"] for r in sorted(out, key=lambda r: r["rn"])]
    assert by_rn == sorted(ids)


def test_clean_refuses_to_overwrite(spark, sf0001):
    out = tempfile.mkdtemp(prefix="quarry-clean-")
    raw = sales.load_sales(spark, sf0001)
    sales.clean_sales(raw, os.path.join(out, "run"))
    with pytest.raises(Exception):
        sales.clean_sales(raw, os.path.join(out, "run"))


def test_clean_keeps_known_values(spark, sf0001):
    out = tempfile.mkdtemp(prefix="quarry-clean-")
    raw = sales.load_sales(spark, sf0001)
    cleaned = sales.clean_sales(raw, os.path.join(out, "run"))
    known = sales.sentinel_rows(raw).where(F.col("payment_method").isNotNull() & F.col("location").isNotNull())
    joined = known.alias("a").join(cleaned.alias("b"), "transaction_id")
    changed = joined.where(
        (F.col("a.payment_method") != F.col("b.payment_method")) | (F.col("a.location") != F.col("b.location"))
    )
    assert changed.count() == 0
    assert cleaned.where(F.col("payment_method").isNull() | F.col("location").isNull()).count() == 0
    assert cleaned.where(F.col("transaction_date") < F.lit("2023-01-01").cast("date")).count() == 0
    assert cleaned.where(F.col("transaction_date") > F.lit("2023-12-31").cast("date")).count() == 0


def test_global_row_number_with_hot_keys_and_copies(spark, tmp_path):
    # One key holds 40% of the rows (half of them whole-row copies), NULL keys another 20%.
    rows = [(f"K{i:05d}", i % 3) for i in range(400)]
    rows += [("K00100", i % 5) for i in range(200)] + [("K00100", 9)] * 200
    rows += [(None, i % 4) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    out = global_row_number(df, "k", str(tmp_path / "ordered"), "rn", partitions=20).collect()
    assert sorted(r["rn"] for r in out) == list(range(1, len(rows) + 1))
    assert sorted((r["k"] or "", r["v"]) for r in out) == sorted((k or "", v) for k, v in rows)
    by_rn = [r["k"] for r in sorted(out, key=lambda r: r["rn"])]
    assert by_rn == [None] * 200 + sorted(k for k, _ in rows if k is not None)
