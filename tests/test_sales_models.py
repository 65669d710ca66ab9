"""Iterative repair against a plain-Python version, and the item model's law and held-out accuracy."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans import sales_models as sm
from quarry.plans.sales import load_sales
from tests.compare import assert_same_rows

SENTINELS = {"UNKNOWN", "ERROR"}


def _brute_repair(rows):
    rows = [
        {"id": r[0], "item": None if r[1] in SENTINELS else r[1], "q": r[2], "p": r[3], "t": r[4], "last": 0} for r in rows
    ]
    rnd = 0
    while True:
        rnd += 1
        by_price, by_item = {}, {}
        for r in rows:
            if r["item"] is not None and r["p"] is not None:
                by_price[r["p"]] = max(by_price.get(r["p"], r["item"]), r["item"])
            if r["item"] is not None and r["p"] is not None:
                by_item[r["item"]] = max(by_item.get(r["item"], r["p"]), r["p"])
        changed = False
        new_rows = []
        for r in rows:
            n = dict(r)
            if r["item"] is None and r["p"] is not None and r["p"] in by_price:
                n["item"] = by_price[r["p"]]
            if r["p"] is None:
                if r["item"] is not None and r["item"] in by_item:
                    n["p"] = by_item[r["item"]]
                elif r["q"] is not None and r["t"] is not None and r["q"] != 0:
                    n["p"] = r["t"] / r["q"]
            if r["q"] is None and r["t"] is not None and r["p"] not in (None, 0):
                n["q"] = r["t"] / r["p"]
            if r["t"] is None and r["q"] is not None and r["p"] is not None:
                n["t"] = r["q"] * r["p"]
            if any(n[k] != r[k] for k in ("item", "q", "p", "t")):
                n["last"] = rnd
                changed = True
            new_rows.append(n)
        if not changed:
            return rows
        rows = new_rows


def test_iterative_repair_matches_plain_python(spark, sf0001):
    raw = load_sales(spark, sf0001)
    got = sm.iterative_repair(raw, os.path.join(tempfile.mkdtemp(prefix="quarry-repair-"), "work"))
    source = [tuple(r) for r in raw.select("transaction_id", "item", "quantity", "price_per_unit", "total_spent").collect()]
    expected = [(r["id"], r["item"], r["q"], r["p"], r["t"], r["last"]) for r in _brute_repair(source)]
    assert_same_rows([tuple(r) for r in got.collect()], expected)
    assert max(r[5] for r in expected) >= 2


def test_item_model_law(spark, sf001):
    raw = load_sales(spark, sf001)
    pred = {r["transaction_id"]: r["predicted_item"] for r in sm.item_imputation(raw).collect()}
    rows = raw.collect()
    seen: dict = {}
    for r in rows:
        if r["item"] is not None and r["item"] not in SENTINELS and r["price_per_unit"] is not None:
            seen.setdefault(r["price_per_unit"], set()).add(r["item"])
    missing = {r["transaction_id"]: r for r in rows if r["item"] is None or r["item"] in SENTINELS}
    assert set(pred) == set(missing)
    for tid, r in missing.items():
        assert pred[tid] is not None
        if r["price_per_unit"] is not None and r["price_per_unit"] in seen:
            assert pred[tid] in seen[r["price_per_unit"]]
        elif r["price_per_unit"] is None and r["quantity"] and r["total_spent"] is not None:
            p = r["total_spent"] / r["quantity"]
            if p in seen:
                assert pred[tid] in seen[p]


def test_item_model_held_out_accuracy(spark, sf001):
    raw = load_sales(spark, sf001)
    labelled = raw.where(F.col("item").isNotNull() & ~F.col("item").isin(*SENTINELS))
    train, test = labelled.randomSplit([0.8, 0.2], seed=3)
    hidden = test.withColumn("truth", F.col("item")).withColumn("item", F.lit(None).cast("string"))
    model = sm.fit_item_model(train)
    fallback = sm._most_common_item(train)
    pred = sm.predict_items(hidden.drop("truth"), model, fallback)
    scored = pred.join(hidden.select("transaction_id", "truth").dropDuplicates(["transaction_id"]), "transaction_id")
    accuracy = scored.where(F.col("predicted_item") == F.col("truth")).count() / scored.count()
    top = train.groupBy("item").count().orderBy(F.desc("count")).first()["count"] / train.count()
    assert accuracy > top


def test_repair_runs_until_nothing_is_left_to_fill(spark, tmp_path):
    # Made-up menu in which each item's price is first known from the item before: one round per link.
    links = 6
    rows = []
    for i in range(links):
        rows.append((f"T{i}a", f"item{i}", None if i else 1.0, None if i else 10.0, None if i else 10.0))
        # The price of the next item follows from a row that first needs its own item.
        rows.append((f"T{i}b", f"item{i + 1}", 1.0, None, 10.0 + i + 1))
    raw = spark.createDataFrame(rows, "transaction_id string, item string, quantity double, price_per_unit double, total_spent double")
    got = sm.iterative_repair(raw, str(tmp_path / "work")).collect()
    assert_same_rows([tuple(r) for r in got], [(r["id"], r["item"], r["q"], r["p"], r["t"], r["last"]) for r in _brute_repair(rows)])
