"""Cleaning the raw point-of-sale export of a cafe chain.

Steps, in order (each a ``DataFrame -> DataFrame`` function):

1. :func:`sentinel_rows` -- ``UNKNOWN``/``ERROR`` become NULL, dates are parsed.
2. :func:`fill_item_and_price` -- a missing item takes the greatest item seen at its
   price; a missing price the greatest price seen for its item. Both lookups are
   learned from every step-1 row, before anything is dropped.
3. :func:`fill_quantity_and_total` -- rows missing both quantity and total are
   dropped; quantity = total / price and total = quantity * price fill the rest.
4. Missing payment methods and locations are filled: in proportion to the observed
   shares (:func:`clean_sales`), or by the literal cut-offs the job was first written
   with (:func:`clean_sales_fixed`).
5. Rows still without an item are dropped; a missing date gets a hashed day of 2023.

The table after step 4 and the final table are written and read back; neither
replaces an existing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import day_in_year, nullify_sentinels, parse_day
from quarry.operators.joins import join_lookup
from quarry.operators.quotas import fill_by_cutoffs, fill_by_quotas, quota_tables
from quarry.session import ensure_checkpoint_dir, new_output_dir
from quarry.sources.sinks import remove_own, save_table
from quarry.sources.tables import load

OUTPUT_COLUMNS = [
    "transaction_id",
    "item_name",
    "quantity",
    "price_per_unit",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
]

# The cut-offs the job was first written with, fitted by hand to one export:
# missing locations numbered up to 1979 are Takeaway, the rest In-store; missing
# payments up to 1063 are Digital Wallet, up to 2119 Credit Card, the rest Cash.
FIXED_LOCATION_CUTOFFS = ([1979], ["Takeaway"], "In-store")
FIXED_PAYMENT_CUTOFFS = ([1063, 2119], ["Digital Wallet", "Credit Card"], "Cash")

# Columns filled in proportion to the observed shares.
FILLED = ["payment_method", "location"]

DATE_YEAR = 2023
DATE_SEED = 42


def load_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "cafe_transactions")


def sentinel_rows(raw: DataFrame) -> DataFrame:
    """Step 1: sentinels to NULL in item, payment method and location; dates parsed; item renamed."""
    return raw.select(
        "transaction_id",
        nullify_sentinels("item").alias("item_name"),
        "quantity",
        "price_per_unit",
        "total_spent",
        nullify_sentinels("payment_method").alias("payment_method"),
        nullify_sentinels("location").alias("location"),
        parse_day("transaction_date").alias("transaction_date"),
    )


def item_price_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (price, item) pairs with a known item: the whole basis of both lookups.

    A hash aggregate with no buffers reduces any number of rows (a hot item included)
    map-side to the few pairs a menu has, before anything is shuffled.
    """
    return rows.where(F.col("item_name").isNotNull()).select("price_per_unit", "item_name").distinct()


def item_by_price(pairs: DataFrame) -> DataFrame:
    """Greatest known item (code-point order) per known price: the lookup for lost items."""
    known = pairs.where(F.col("price_per_unit").isNotNull())
    return known.groupBy("price_per_unit").agg(F.max("item_name").alias("_item_at_price"))


def price_by_item(pairs: DataFrame) -> DataFrame:
    """Greatest known price per known item: the lookup for lost prices."""
    return pairs.groupBy("item_name").agg(F.max("price_per_unit").alias("_price_of_item"))


def fill_item_and_price(rows: DataFrame) -> DataFrame:
    """Step 2: fill item from price and price from item, both keyed on the step-1 values."""
    pairs = _checkpoint(item_price_pairs(rows))
    joined = join_lookup(rows, item_by_price(pairs), "price_per_unit")
    joined = join_lookup(joined, price_by_item(pairs), "item_name")
    return joined.select(
        "transaction_id",
        F.coalesce("item_name", "_item_at_price").alias("item_name"),
        "quantity",
        F.coalesce("price_per_unit", "_price_of_item").alias("price_per_unit"),
        "total_spent",
        "payment_method",
        "location",
        "transaction_date",
    )


def drop_unrecoverable(rows: DataFrame) -> DataFrame:
    """Drop rows that miss both quantity and total: neither can be derived."""
    return rows.where(F.col("quantity").isNotNull() | F.col("total_spent").isNotNull())


def fill_quantity_and_total(rows: DataFrame) -> DataFrame:
    """Step 3: drop unrecoverable rows; quantity = total / price, total = quantity * price where missing."""
    kept = drop_unrecoverable(rows)
    return kept.withColumns(
        {
            "quantity": F.coalesce("quantity", F.try_divide("total_spent", "price_per_unit")),
            "total_spent": F.coalesce("total_spent", F.col("quantity") * F.col("price_per_unit")),
        }
    )


def fill_dates(rows: DataFrame, year: int = DATE_YEAR, seed: int = DATE_SEED) -> DataFrame:
    """Step 5: drop rows without an item; a missing date becomes a hashed day of ``year``.

    ``date_imputed`` marks the rows whose date was made up, so reports by day can leave them out.
    """
    kept = rows.where(F.col("item_name").isNotNull())
    return kept.withColumns(
        {
            "date_imputed": F.col("transaction_date").isNull(),
            "transaction_date": F.coalesce("transaction_date", day_in_year("transaction_id", year, seed)),
        }
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a scratch folder of this run and read it back: later jobs start from stored rows."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def _filled_proportionally(raw: DataFrame, scratch: str, filled: list[str] = FILLED) -> DataFrame:
    step2 = fill_item_and_price(sentinel_rows(raw)).drop(*[c for c in FILLED if c not in filled])
    step3 = _store(fill_quantity_and_total(step2), f"{scratch}/step3")
    quotas = _store(quota_tables(step3, filled), f"{scratch}/quotas")
    return fill_by_quotas(step3, filled, "transaction_id", quotas, f"{scratch}/gaps")


def _finish(filled: DataFrame, out_dir: str, seed: int) -> DataFrame:
    stage = save_table(filled.select(*OUTPUT_COLUMNS), f"{out_dir}/cleaned_dirty_cafe_sales")
    final = fill_dates(stage, seed=seed)
    return save_table(final.select(*OUTPUT_COLUMNS), f"{out_dir}/cleaned_cafe_sales")


def cleaned_rows(raw: DataFrame, scratch: str, seed: int = DATE_SEED, filled: list[str] = FILLED) -> DataFrame:
    """The proportional pipeline's final rows, ``date_imputed`` included, without writing its output tables.

    For reports that only read the cleaned rows; intermediate rows go to ``scratch``. Of the
    columns filled by shares, only those in ``filled`` are filled and returned.
    """
    columns = [c for c in OUTPUT_COLUMNS if c in filled or c not in FILLED]
    return fill_dates(_filled_proportionally(raw, scratch, filled), seed=seed).select(*columns, "date_imputed")


def clean_sales(raw: DataFrame, out_dir: str, seed: int = DATE_SEED) -> DataFrame:
    """Clean the export as intended: proportional fills of payment method and location.

    Writes ``cleaned_dirty_cafe_sales`` (after the fills) and ``cleaned_cafe_sales``
    (final) under ``out_dir`` and returns the final rows.
    """
    scratch = f"{out_dir}/_work"
    stored = _finish(_filled_proportionally(raw, scratch), out_dir, seed)
    remove_own(raw.sparkSession, scratch)
    return stored


def clean_sales_fixed(raw: DataFrame, out_dir: str, seed: int = DATE_SEED) -> DataFrame:
    """Clean the export exactly as first written: literal cut-offs, location numbered before the drop."""
    scratch = f"{out_dir}/_work"
    # The stored row number tells copies of one transaction apart.
    step2 = fill_item_and_price(sentinel_rows(raw)).withColumn("_row", F.monotonically_increasing_id())
    step2 = _store(step2, f"{scratch}/step2")
    located = fill_by_cutoffs(step2, "location", "transaction_id", "_row", *FIXED_LOCATION_CUTOFFS)
    step3 = fill_quantity_and_total(located)
    filled = fill_by_cutoffs(step3, "payment_method", "transaction_id", "_row", *FIXED_PAYMENT_CUTOFFS)
    stored = _finish(filled, out_dir, seed)
    remove_own(raw.sparkSession, scratch)
    return stored


def sales_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sales(load_sales(spark, tables_dir), new_output_dir(spark, "sales_clean"))


def sales_clean_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sales_fixed(load_sales(spark, tables_dir), new_output_dir(spark, "sales_clean_fixed"))


# --------------------------------------------------------------------------- SQL twins

STEP1_SQL = """
s1 AS (
  SELECT transaction_id,
         CASE WHEN item IN ('UNKNOWN', 'ERROR') THEN NULL ELSE item END AS item_name,
         quantity, price_per_unit, total_spent,
         CASE WHEN payment_method IN ('UNKNOWN', 'ERROR') THEN NULL ELSE payment_method END AS payment_method,
         CASE WHEN location IN ('UNKNOWN', 'ERROR') THEN NULL ELSE location END AS location,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date
  FROM cafe_transactions)"""

STEP2_SQL = """
ip AS (SELECT price_per_unit, MAX(item_name) AS ip_item FROM s1
       WHERE item_name IS NOT NULL AND price_per_unit IS NOT NULL GROUP BY price_per_unit),
pi AS (SELECT item_name, MAX(price_per_unit) AS pi_price FROM s1 WHERE item_name IS NOT NULL GROUP BY item_name),
s2 AS (
  SELECT s1.transaction_id, coalesce(s1.item_name, ip.ip_item) AS item_name, s1.quantity,
         coalesce(s1.price_per_unit, pi.pi_price) AS price_per_unit, s1.total_spent,
         s1.payment_method, s1.location, s1.transaction_date
  FROM s1 LEFT JOIN ip ON s1.price_per_unit = ip.price_per_unit LEFT JOIN pi ON s1.item_name = pi.item_name)"""


def _step3_sql(source: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT transaction_id, item_name,
         coalesce(quantity, total_spent / NULLIF(price_per_unit, 0)) AS quantity, price_per_unit,
         coalesce(total_spent, quantity * price_per_unit) AS total_spent,
         payment_method, location, transaction_date
  FROM {source} WHERE quantity IS NOT NULL OR total_spent IS NOT NULL)"""


_COLS = "transaction_id, item_name, quantity, price_per_unit, total_spent, payment_method, location, transaction_date"


def _numbered_sql(source: str, column: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT *, CASE WHEN {column} IS NULL THEN
              row_number() OVER (PARTITION BY {column} IS NULL ORDER BY transaction_id) END AS rn
  FROM {source})"""


def _replace(column: str, expr: str) -> str:
    return ", ".join(expr if c == column else c for c in _COLS.split(", "))


def _proportional_sql(source: str, column: str, name: str) -> str:
    q = f"q_{name}"
    return (
        f"""
{q} AS (
  SELECT value, c,
         (m * (cum - c)) // k AS lo, (m * cum) // k AS hi
  FROM (SELECT {column} AS value, COUNT(*) AS c,
               SUM(COUNT(*)) OVER (ORDER BY COUNT(*) DESC, {column} ROWS UNBOUNDED PRECEDING) AS cum
        FROM {source} WHERE {column} IS NOT NULL GROUP BY {column}) x,
       (SELECT CAST(COUNT(*) FILTER (WHERE {column} IS NULL) AS HUGEINT) AS m,
               CAST(COUNT(*) FILTER (WHERE {column} IS NOT NULL) AS HUGEINT) AS k FROM {source}) t),"""
        + _numbered_sql(source, column, f"n_{name}")
        + f""",
{name} AS (
  SELECT {_replace(column, f"coalesce({column}, (SELECT value FROM {q} WHERE rn > lo AND rn <= hi)) AS {column}")}
  FROM n_{name})"""
    )


def _cutoff_sql(source: str, column: str, cutoffs: tuple[list[int], list[str], str], name: str) -> str:
    uppers, values, default = cutoffs
    branches = " ".join(f"WHEN rn <= {u} THEN '{v}'" for u, v in zip(uppers, values))
    return (
        _numbered_sql(source, column, f"n_{name}")
        + f""",
{name} AS (
  SELECT {_replace(column, f"coalesce({column}, CASE {branches} ELSE '{default}' END) AS {column}")}
  FROM n_{name})"""
    )


def _final_sql(source: str, seed: int = DATE_SEED, flag: bool = False) -> str:
    day = (
        f"DATE '{DATE_YEAR}-01-01' + CAST(CAST(('0x' || substr(md5('{seed}:' || transaction_id), 1, 8)) AS BIGINT) % 365"
        " AS INTEGER)"
    )
    return f"""
SELECT {_replace("transaction_date", f"coalesce(transaction_date, {day}) AS transaction_date")}
       {", transaction_date IS NULL AS date_imputed" if flag else ""}
FROM {source} WHERE item_name IS NOT NULL"""


def clean_sql(flag: bool = False) -> str:
    """The proportional pipeline as one DuckDB query; ``flag`` adds the ``date_imputed`` column."""
    return (
        "WITH"
        + STEP1_SQL
        + ","
        + STEP2_SQL
        + ","
        + _step3_sql("s2", "s3")
        + ","
        + _proportional_sql("s3", "payment_method", "s4p")
        + ","
        + _proportional_sql("s4p", "location", "s4")
        + _final_sql("s4", flag=flag)
    )


CLEAN_SQL = clean_sql()

CLEAN_FIXED_SQL = (
    "WITH"
    + STEP1_SQL
    + ","
    + STEP2_SQL
    + ","
    + _cutoff_sql("s2", "location", FIXED_LOCATION_CUTOFFS, "s2l")
    + ","
    + _step3_sql("s2l", "s3")
    + ","
    + _cutoff_sql("s3", "payment_method", FIXED_PAYMENT_CUTOFFS, "s4")
    + _final_sql("s4")
)
