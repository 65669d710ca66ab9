"""Operators on their own, against brute-force versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.types import StructField, StructType, VarcharType

from quarry.operators.windows import with_previous
from quarry.sources.sinks import conform


def _previous_by_brute_force(rows):
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    expected = {}
    for g in groups.values():
        g.sort(key=lambda r: ((r[1] is not None, r[1]), r[2]))
        for j, r in enumerate(g):
            expected[r[2]] = (g[j - 1][2], g[j - 1][3], True) if j else (None, None, False)
    return expected


def test_previous_row_with_hot_and_null_keys(spark):
    # Half the rows share one key; some keys and order values are NULL.
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        k = "hot" if i % 2 == 0 else (None if i % 7 == 1 else f"k{i % 13}")
        t = None if i % 97 == 0 else rnd.randint(0, 10_000)
        rows.append((k, t, i, rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "k string, t int, id int, v string").repartition(5)
    expected = _previous_by_brute_force(rows)
    for per_bucket in (40, 10_000):
        out = with_previous(df, "k", ["t", "id"], ["id", "v"], rows_per_bucket=per_bucket).collect()
        assert len(out) == len(rows)
        assert {r["id"]: (r["prev_id"], r["prev_v"], r["has_prev"]) for r in out} == expected


def test_staged_text_keeps_its_declared_length(spark):
    declared = StructType([StructField("name", VarcharType(255))])
    fits = spark.createDataFrame([("x" * 255,), ("é" * 255,), (None,)], "any string")
    assert [r.name for r in conform(fits, declared).collect()] == ["x" * 255, "é" * 255, None]
    with pytest.raises(Exception, match="longer than 255 characters"):
        conform(spark.createDataFrame([("x" * 256,)], "any string"), declared).collect()
