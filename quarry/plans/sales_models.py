"""Sales repairs that go beyond the one-pass cleaning: repeated repair rounds and a learned item model."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import nullify_sentinels
from quarry.operators.joins import join_lookup
from quarry.plans.sales import item_by_price, load_sales, price_by_item
from quarry.session import new_output_dir
from quarry.sources.sinks import remove_own

REPAIRED = ["item_name", "quantity", "price_per_unit", "total_spent"]


def _repair_round(work: DataFrame, pairs: DataFrame, round_no: int) -> DataFrame:
    """One round: every fill reads the start-of-round values; filled values never change."""
    joined = join_lookup(work, item_by_price(pairs), "price_per_unit")
    joined = join_lookup(joined, price_by_item(pairs), "item_name")
    q, p, t, item = F.col("quantity"), F.col("price_per_unit"), F.col("total_spent"), F.col("item_name")
    derived_price = F.when(q.isNotNull() & t.isNotNull() & (q != 0), F.try_divide(t, q))
    new = {
        "item_name": F.coalesce(item, F.col("_item_at_price")),
        "price_per_unit": F.coalesce(p, F.col("_price_of_item"), derived_price),
        "quantity": F.coalesce(q, F.try_divide(t, p)),
        "total_spent": F.coalesce(t, q * p),
    }
    changed = F.lit(False)
    for c in REPAIRED:
        changed = changed | (F.col(c).isNull() & new[c].isNotNull())
    return joined.select(
        "transaction_id",
        *[new[c].alias(c) for c in REPAIRED],
        F.when(changed, F.lit(round_no)).otherwise(F.col("last_round")).alias("last_round"),
        changed.alias("_changed"),
    )


def iterative_repair(raw: DataFrame, scratch: str) -> DataFrame:
    """Repair item, price, quantity and total in rounds until a round fills nothing.

    Rows with nothing missing never change, so they are set aside once; their
    (price, item) pairs are kept as a small stored table that seeds every round's
    lookups. Each round reads and writes only the incomplete rows, stored in
    ``scratch``, and the loop ends on the first round that fills no value.
    """
    rows = raw.select(
        "transaction_id",
        nullify_sentinels("item").alias("item_name"),
        "quantity",
        "price_per_unit",
        "total_spent",
        F.lit(0).alias("last_round"),
    )
    gap = F.lit(False)
    for c in REPAIRED:
        gap = gap | F.col(c).isNull()
    spark = raw.sparkSession
    complete = rows.where(~gap)
    base_pairs = complete.select("price_per_unit", "item_name").distinct()
    base_pairs.write.mode("error").parquet(f"{scratch}/base_pairs")
    base_pairs = spark.read.parquet(f"{scratch}/base_pairs")
    rows.where(gap).write.mode("error").parquet(f"{scratch}/round-0")
    work = spark.read.parquet(f"{scratch}/round-0")
    for round_no in count(1):
        own_pairs = work.where(F.col("item_name").isNotNull()).select("price_per_unit", "item_name").distinct()
        pairs = base_pairs.unionByName(own_pairs).distinct()
        path = f"{scratch}/round-{round_no}"
        _repair_round(work, pairs, round_no).write.mode("error").parquet(path)
        stored = spark.read.parquet(path)
        if stored.where(F.col("_changed")).isEmpty():
            break
        work = stored.drop("_changed")
    return complete.unionByName(work.select(*complete.columns))


def sales_iterative_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "sales_iterative_repair")
    repaired = iterative_repair(load_sales(spark, tables_dir), f"{out}/_work")
    stored_path = f"{out}/sales_repaired"
    repaired.write.mode("error").parquet(stored_path)
    remove_own(spark, f"{out}/_work")
    return spark.read.parquet(stored_path)


# --------------------------------------------------------------------------- item model


def fit_item_model(raw: DataFrame) -> DataFrame:
    """Learn P(item | price) by counting labelled rows; keep the most frequent item per price.

    The model is the table (price_per_unit, predicted_item, support); ties in count go
    to the greater item name. Counting is a map-side combined aggregate, so a hot item
    costs no more than any other.
    """
    item = nullify_sentinels("item")
    labelled = raw.where(item.isNotNull() & F.col("price_per_unit").isNotNull())
    counts = labelled.groupBy("price_per_unit", item.alias("item")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("price_per_unit").agg(
        F.max_by("item", F.struct("n", "item")).alias("predicted_item"), F.sum("n").alias("support")
    )


def _most_common_item(raw: DataFrame) -> DataFrame:
    item = nullify_sentinels("item")
    counts = raw.where(item.isNotNull()).groupBy(item.alias("item")).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.max_by("item", F.struct("n", "item")).alias("_fallback"))


def predict_items(raw: DataFrame, model: DataFrame, fallback: DataFrame) -> DataFrame:
    """Predict the item of every distinct transaction whose item was lost.

    The price is the row's own, else total / quantity (also tried rounded to cents);
    a price the model has never seen falls back to the most common item overall.
    """
    item = nullify_sentinels("item")
    targets = raw.where(item.isNull()).dropDuplicates(["transaction_id"])
    q, t = F.col("quantity"), F.col("total_spent")
    derived = F.when(q.isNotNull() & t.isNotNull() & (q != 0), F.try_divide(t, q))
    keyed = targets.select(
        "transaction_id",
        F.coalesce(F.col("price_per_unit"), derived).alias("_p1"),
        F.when(F.col("price_per_unit").isNull(), F.round(derived, 2)).alias("_p2"),
    )
    m1 = model.select(F.col("price_per_unit").alias("_p1"), F.col("predicted_item").alias("_i1"))
    m2 = model.select(F.col("price_per_unit").alias("_p2"), F.col("predicted_item").alias("_i2"))
    joined = join_lookup(join_lookup(keyed, m1, "_p1"), m2, "_p2")
    return joined.crossJoin(F.broadcast(fallback)).select(
        "transaction_id", F.coalesce("_i1", "_i2", "_fallback").alias("predicted_item")
    )


def item_imputation(raw: DataFrame) -> DataFrame:
    return predict_items(raw, fit_item_model(raw), _most_common_item(raw))


def sales_item_imputation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_imputation(load_sales(spark, tables_dir))
