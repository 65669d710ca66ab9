"""Reports that put the tills' own log beside the exported sales.

The log knows when a line was scanned and which sales share a receipt. It shows what the
export lost or changed, and restores lost values that the cleaning would have to guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import nullify_sentinels, parse_day
from quarry.plans.sales import load_sales, sentinel_rows
from quarry.session import ensure_checkpoint_dir, new_output_dir
from quarry.sources.sinks import save_table
from quarry.sources.tables import load

AMOUNT_TOLERANCE = 1e-9


def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "till_lines")


def till_findings(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Till lines that the export lacks, or whose amount or day it states differently, with the first such finding."""
    sales = raw.select("transaction_id", "total_spent", "transaction_date").dropDuplicates(["transaction_id"])
    both = lines.join(sales.withColumn("_exported", F.lit(True)), "transaction_id", "left")
    finding = (
        F.when(F.col("transaction_id").isNull(), "no_transaction")
        .when(F.col("_exported").isNull(), "not_exported")
        .when(F.abs(F.col("amount") - F.col("total_spent")) > AMOUNT_TOLERANCE, "amount_differs")
        .when(parse_day("transaction_date") != F.to_date("scanned_at"), "day_differs")
    )
    return both.select(
        "line_id", "receipt_id", "transaction_id", "scanned_at", "amount", "total_spent", "transaction_date",
        finding.alias("finding"),
    ).where(F.col("finding").isNotNull())


def sales_till_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return till_findings(load_sales(spark, tables_dir), load_lines(spark, tables_dir))


TILL_FINDINGS_SQL = """
WITH s AS (SELECT DISTINCT ON (transaction_id) transaction_id, total_spent, transaction_date FROM cafe_transactions),
j AS (SELECT t.line_id, t.receipt_id, t.transaction_id, t.scanned_at, t.amount, s.total_spent, s.transaction_date,
             CASE WHEN t.transaction_id IS NULL THEN 'no_transaction'
                  WHEN s.transaction_id IS NULL THEN 'not_exported'
                  WHEN abs(t.amount - s.total_spent) > 1e-9 THEN 'amount_differs'
                  WHEN regexp_full_match(s.transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND TRY_CAST(s.transaction_date AS DATE) <> CAST(t.scanned_at AS DATE) THEN 'day_differs' END AS finding
      FROM till_lines t LEFT JOIN s ON s.transaction_id = t.transaction_id)
SELECT * FROM j WHERE finding IS NOT NULL
"""


def restored_sales(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per sale with lost values taken from its till line; ``scanned_at`` is NULL without such a line.

    Dates and totals come from the line itself. A payment method or location comes from the
    other sales on the receipt if they agree on one. ``restored`` counts the values filled.
    """
    sales = sentinel_rows(raw.dropDuplicates(["transaction_id"]))
    line = F.min(F.struct("scanned_at", "line_id", "receipt_id", "amount")).alias("line")
    first_lines = lines.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(line)
    scanned = sales.select("transaction_id", "payment_method", "location").join(first_lines, "transaction_id")
    scanned = scanned.select("transaction_id", "line.scanned_at", "line.receipt_id", "line.amount", "payment_method", "location")

    def agreed(c: str) -> Column:
        return F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_{c}")

    receipts = scanned.groupBy("receipt_id").agg(agreed("payment_method"), agreed("location"))
    known = scanned.drop("payment_method", "location").join(receipts, "receipt_id", "left")
    fills = {
        "transaction_date": F.to_date("scanned_at"),
        "total_spent": F.col("amount"),
        "payment_method": F.col("_payment_method"),
        "location": F.col("_location"),
    }
    restored = sum((F.col(c).isNull() & fill.isNotNull()).cast("int") for c, fill in fills.items())
    values = [F.coalesce(c, fills[c]).alias(c) if c in fills else F.col(c) for c in sales.columns]
    return sales.join(known, "transaction_id", "left").select(*values, restored.alias("restored"), "scanned_at")


def sales_restore_from_till(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = restored_sales(load_sales(spark, tables_dir), load_lines(spark, tables_dir)).drop("scanned_at")
    return save_table(rows, f"{new_output_dir(spark, 'sales_restored')}/restored_sales")


_RESTORED_CTE = """
WITH s AS (
  SELECT DISTINCT ON (transaction_id) transaction_id,
         CASE WHEN item NOT IN ('UNKNOWN', 'ERROR') THEN item END AS item_name, quantity, price_per_unit, total_spent,
         CASE WHEN payment_method NOT IN ('UNKNOWN', 'ERROR') THEN payment_method END AS payment_method,
         CASE WHEN location NOT IN ('UNKNOWN', 'ERROR') THEN location END AS location,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date
  FROM cafe_transactions),
l AS (SELECT * FROM till_lines WHERE transaction_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY scanned_at, line_id) = 1),
r AS (SELECT l.receipt_id,
             CASE WHEN COUNT(DISTINCT payment_method) = 1 THEN MAX(payment_method) END AS pay,
             CASE WHEN COUNT(DISTINCT location) = 1 THEN MAX(location) END AS place
      FROM s JOIN l USING (transaction_id) GROUP BY l.receipt_id),
f AS (SELECT s.*, l.scanned_at, l.amount, r.pay, r.place
      FROM s LEFT JOIN l USING (transaction_id) LEFT JOIN r ON r.receipt_id = l.receipt_id),
restored AS (
  SELECT transaction_id, item_name, quantity, price_per_unit, coalesce(total_spent, amount) AS total_spent,
         coalesce(payment_method, pay) AS payment_method, coalesce(location, place) AS location,
         coalesce(transaction_date, CAST(scanned_at AS DATE)) AS transaction_date,
         CAST(total_spent IS NULL AND amount IS NOT NULL AS INT) + CAST(payment_method IS NULL AND pay IS NOT NULL AS INT)
         + CAST(location IS NULL AND place IS NOT NULL AS INT)
         + CAST(transaction_date IS NULL AND scanned_at IS NOT NULL AS INT) AS restored,
         scanned_at
  FROM f)
"""

RESTORED_SALES_SQL = _RESTORED_CTE + "SELECT * EXCLUDE (scanned_at) FROM restored"


def hourly_revenue(restored: DataFrame) -> DataFrame:
    """Transactions and revenue per location, weekday (Monday = 1) and hour, over sales with a till line."""
    scanned = restored.where(F.col("scanned_at").isNotNull())
    return scanned.groupBy(
        "location", (F.weekday("scanned_at") + 1).alias("weekday"), F.hour("scanned_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("transactions"), F.sum("total_spent").alias("revenue"))


def sales_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_revenue(restored_sales(load_sales(spark, tables_dir), load_lines(spark, tables_dir)))


HOURLY_REVENUE_SQL = _RESTORED_CTE + """
SELECT location, CAST(isodow(scanned_at) AS INT) AS weekday, CAST(hour(scanned_at) AS INT) AS hour,
       COUNT(*) AS transactions, SUM(total_spent) AS revenue
FROM restored WHERE scanned_at IS NOT NULL GROUP BY ALL
"""


def items_together(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of items on one receipt: how many receipts hold both, and how that compares with chance.

    Receipts with the same items are counted as one basket before pairs are formed, so the
    pairs grow with the variety of baskets and not with the number of receipts.
    """
    items = raw.select("transaction_id", nullify_sentinels("item").alias("item")).where(F.col("item").isNotNull()).distinct()
    receipts = lines.select("receipt_id", "transaction_id").join(items, "transaction_id")
    baskets = receipts.groupBy("receipt_id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    baskets = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    # An item paired with itself counts the receipts that hold it.
    later = baskets.select("n", "items", F.posexplode("items").alias("i", "item_a"))
    pairs = later.select("n", "item_a", F.explode(F.slice("items", F.col("i") + 1, F.size("items"))).alias("item_b"))
    ensure_checkpoint_dir(raw.sparkSession)
    counts = pairs.groupBy("item_a", "item_b").agg(F.sum("n").alias("receipts")).checkpoint()
    single = counts.where("item_a = item_b")
    with_a = single.select("item_a", F.col("receipts").alias("n_a"))
    with_b = single.select("item_b", F.col("receipts").alias("n_b"))
    both = counts.where("item_a < item_b").join(with_a, "item_a").join(with_b, "item_b")
    total = baskets.agg(F.sum("n").alias("n_all"))
    receipts = F.col("receipts")
    return both.crossJoin(F.broadcast(total)).select(
        "item_a",
        "item_b",
        "receipts",
        (receipts / F.col("n_a")).alias("confidence_ab"),
        (receipts / F.col("n_b")).alias("confidence_ba"),
        (receipts.cast("double") * F.col("n_all") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def sales_items_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_together(load_sales(spark, tables_dir), load_lines(spark, tables_dir))


ITEMS_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT t.receipt_id, s.item FROM till_lines t JOIN cafe_transactions s USING (transaction_id)
           WHERE s.item NOT IN ('UNKNOWN', 'ERROR')),
n AS (SELECT item, COUNT(*) AS n FROM b GROUP BY item),
p AS (SELECT x.item AS item_a, y.item AS item_b, COUNT(*) AS receipts
      FROM b x JOIN b y ON x.receipt_id = y.receipt_id AND x.item < y.item GROUP BY ALL)
SELECT item_a, item_b, receipts, receipts / a.n AS confidence_ab, receipts / c.n AS confidence_ba,
       CAST(receipts AS DOUBLE) * (SELECT COUNT(DISTINCT receipt_id) FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN n a ON a.item = item_a JOIN n c ON c.item = item_b
"""


def receipts(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Whole receipts: what was bought in the order of scanning, for how much, where and how it was paid.

    A line without an amount counts with the total of its sale; ``unpriced`` counts those without
    either. Payment method and location are NULL unless the sales of the receipt agree on one.
    """
    named = [nullify_sentinels(name).alias(name) for name in ("item", "payment_method", "location")]
    sales = raw.dropDuplicates(["transaction_id"]).select("transaction_id", "total_spent", *named)
    both = lines.join(sales, "transaction_id", "left").withColumn("charged", F.coalesce("amount", "total_spent"))
    in_order = F.array_sort(F.collect_list(F.struct("scanned_at", "line_id", "item")))

    def agreed(name: str) -> Column:
        return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)

    return both.groupBy("receipt_id").agg(
        F.min("scanned_at").alias("started_at"),
        in_order["item"].alias("items"),
        F.sum("charged").alias("total"),
        F.count_if(F.col("charged").isNull()).cast("int").alias("unpriced"),
        agreed("payment_method"),
        agreed("location"),
    )


def sales_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts(load_sales(spark, tables_dir), load_lines(spark, tables_dir))


RECEIPTS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (transaction_id) transaction_id, total_spent, CASE WHEN item NOT IN ('UNKNOWN', 'ERROR') THEN item END AS item,
         CASE WHEN payment_method NOT IN ('UNKNOWN', 'ERROR') THEN payment_method END AS payment_method,
         CASE WHEN location NOT IN ('UNKNOWN', 'ERROR') THEN location END AS location
  FROM cafe_transactions)
SELECT receipt_id, MIN(scanned_at) AS started_at, list(item ORDER BY scanned_at, line_id) AS items,
       SUM(coalesce(amount, total_spent)) AS total, CAST(COUNT(*) - COUNT(coalesce(amount, total_spent)) AS INTEGER) AS unpriced,
       CASE WHEN COUNT(DISTINCT payment_method) = 1 THEN MAX(payment_method) END AS payment_method,
       CASE WHEN COUNT(DISTINCT location) = 1 THEN MAX(location) END AS location
FROM till_lines LEFT JOIN s USING (transaction_id) GROUP BY receipt_id
"""
