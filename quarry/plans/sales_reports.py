"""Audits, staging and reports around the sales cleaning.

Audits read the raw export (what the cleaning has to deal with, what it drops, which
lookups it learns); reports read the cleaned table. Each has a ``DataFrame`` function
and a ``(spark, tables_dir)`` job; SQL twins for DuckDB sit beside the exact ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import SENTINELS, nullify_sentinels, parse_day
from quarry.operators.joins import join_lookup
from quarry.operators.partitioning import in_portions
from quarry.operators.quotas import quota_tables, unpivot
from quarry.operators.ranking import top_k_ranked
from quarry.plans.sales import (
    clean_sales,
    STEP1_SQL,
    clean_sql,
    cleaned_rows,
    drop_unrecoverable,
    fill_item_and_price,
    fill_quantity_and_total,
    load_sales,
    sentinel_rows,
)
from quarry.session import ensure_checkpoint_dir, new_output_dir
from quarry.sources.sinks import remove_own, save_table

FILLED_COLUMNS = ["payment_method", "location"]
TRANSACTION_ID_TEXT = r"^TXN_[0-9]+\z"

_SENTINEL_LIST = ", ".join(f"'{s}'" for s in SENTINELS)


def fill_basis(raw: DataFrame) -> DataFrame:
    """The rows the proportional fill is based on: sentinels nulled, unrecoverable rows dropped."""
    return drop_unrecoverable(sentinel_rows(raw))


_BASIS_SQL = (
    "WITH"
    + STEP1_SQL
    + """,
basis AS (SELECT * FROM s1 WHERE quantity IS NOT NULL OR total_spent IS NOT NULL),
u AS (SELECT 'payment_method' AS column_name, payment_method AS value FROM basis
      UNION ALL SELECT 'location', location FROM basis)
"""
)


# --------------------------------------------------------------------------- shares and quotas


def category_distribution(raw: DataFrame) -> DataFrame:
    """Count and percentage of each known payment method and location."""
    counts = unpivot(fill_basis(raw), FILLED_COLUMNS).where(F.col("value").isNotNull())
    per = counts.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("column_name"))
    return per.withColumn("percentage", F.col("count") * 100.0 / total)


def sales_category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_distribution(load_sales(spark, tables_dir))


CATEGORY_DISTRIBUTION_SQL = (
    _BASIS_SQL
    + """
SELECT column_name, value, COUNT(*) AS count,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY column_name) AS percentage
FROM u WHERE value IS NOT NULL GROUP BY column_name, value
"""
)


def fill_quotas(raw: DataFrame) -> DataFrame:
    """The number ranges each known payment method and location receives in the proportional fill."""
    q = quota_tables(fill_basis(raw), FILLED_COLUMNS)
    return q.select("column_name", "value", "known_count", "lo", "hi", "filled")


def sales_fill_quotas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_quotas(load_sales(spark, tables_dir))


_QUOTAS_SQL = (
    _BASIS_SQL
    + """,
c AS (SELECT column_name, value, COUNT(*) AS known_count FROM u GROUP BY column_name, value),
t AS (SELECT column_name, CAST(SUM(known_count) FILTER (WHERE value IS NULL) AS HUGEINT) AS m0,
             CAST(SUM(known_count) FILTER (WHERE value IS NOT NULL) AS HUGEINT) AS k FROM c GROUP BY column_name),
r AS (SELECT c.column_name, c.value, c.known_count, coalesce(t.m0, 0) AS m, t.k,
             SUM(c.known_count) OVER (PARTITION BY c.column_name ORDER BY c.known_count DESC, c.value
                                      ROWS UNBOUNDED PRECEDING) AS cum
      FROM c JOIN t USING (column_name) WHERE c.value IS NOT NULL),
q AS (SELECT column_name, value, known_count, CAST((m * (cum - known_count)) // k AS BIGINT) AS lo,
             CAST((m * cum) // k AS BIGINT) AS hi, m, k FROM r)
"""
)

FILL_QUOTAS_SQL = _QUOTAS_SQL + "SELECT column_name, value, known_count, lo, hi, hi - lo AS filled FROM q"


def fill_distribution_audit(raw: DataFrame) -> DataFrame:
    """Each payment method's and location's share before and after the proportional fill."""
    q = quota_tables(fill_basis(raw), FILLED_COLUMNS)
    after = F.col("known_count") + F.col("filled")
    return q.select(
        "column_name",
        "value",
        F.col("known_count").alias("before_count"),
        (F.col("known_count") * 100.0 / F.col("k")).alias("before_pct"),
        after.alias("after_count"),
        (after * 100.0 / (F.col("k") + F.col("m"))).alias("after_pct"),
    )


def sales_fill_distribution_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_distribution_audit(load_sales(spark, tables_dir))


FILL_DISTRIBUTION_AUDIT_SQL = (
    _QUOTAS_SQL
    + """
SELECT column_name, value, known_count AS before_count, known_count * 100.0 / k AS before_pct,
       known_count + hi - lo AS after_count, (known_count + hi - lo) * 100.0 / (k + m) AS after_pct FROM q
"""
)


# --------------------------------------------------------------------------- raw audits


def missing_value_audit(raw: DataFrame) -> DataFrame:
    """Per raw column: NULLs, sentinels and unreadable dates, and their share of all rows, in one scan."""
    string_cols = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(raw.columns):
        col = F.col(c)
        aggs.append(F.count(F.when(col.isNull(), 1)).alias(f"_n{i}"))
        sentinel = F.count(F.when(col.isin(*SENTINELS), 1)) if c in string_cols else F.lit(0).cast("bigint")
        aggs.append(sentinel.alias(f"_s{i}"))
        if c == "transaction_date":
            bad = col.isNotNull() & ~col.isin(*SENTINELS) & parse_day(col).isNull()
            aggs.append(F.count(F.when(bad, 1)).alias(f"_u{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_u{i}"))
    stats = raw.agg(*aggs)
    rows = []
    for i, c in enumerate(raw.columns):
        missing = F.col(f"_n{i}") + F.col(f"_s{i}") + F.col(f"_u{i}")
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("null_count"),
                F.col(f"_s{i}").alias("sentinel_count"),
                F.col(f"_u{i}").alias("unreadable_count"),
                missing.alias("missing"),
                F.try_divide(missing * 100.0, F.col("_rows")).alias("missing_pct"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))


def sales_missing_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_value_audit(load_sales(spark, tables_dir))


def _missing_sql() -> str:
    cols = [
        ("transaction_id", True), ("item", True), ("quantity", False), ("price_per_unit", False),
        ("total_spent", False), ("payment_method", True), ("location", True), ("transaction_date", True),
    ]
    parts = []
    for c, is_text in cols:
        sent = f"COUNT(*) FILTER (WHERE {c} IN ({_SENTINEL_LIST}))" if is_text else "0"
        bad = (
            f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({_SENTINEL_LIST}) AND NOT "
            f"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({c} AS DATE) IS NOT NULL))"
            if c == "transaction_date"
            else "0"
        )
        parts.append(
            f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS null_count, CAST({sent} AS BIGINT) AS sentinel_count, "
            f"CAST({bad} AS BIGINT) AS unreadable_count, COUNT(*) - COUNT({c}) + {sent} + {bad} AS missing, "
            f"(COUNT(*) - COUNT({c}) + {sent} + {bad}) * 100.0 / COUNT(*) AS missing_pct FROM cafe_transactions"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_AUDIT_SQL = _missing_sql()


def dropped_rows(raw: DataFrame) -> DataFrame:
    """Rows the cleaning cannot recover, each with its reason.

    ``no_quantity_or_total``: quantity and total both missing. ``no_item``: item missing
    and no row with a known item has its price (so a missing price is always ``no_item``).
    """
    item = nullify_sentinels("item")
    priced = (
        raw.where(item.isNotNull() & F.col("price_per_unit").isNotNull())
        .select("price_per_unit")
        .distinct()
        .withColumn("_priced", F.lit(True))
    )
    both_missing = F.col("quantity").isNull() & F.col("total_spent").isNull()
    candidates = raw.where(both_missing | item.isNull())
    flagged = join_lookup(candidates, priced, "price_per_unit")
    reason = F.when(both_missing, F.lit("no_quantity_or_total")).when(
        nullify_sentinels("item").isNull() & F.col("_priced").isNull(), F.lit("no_item")
    )
    return flagged.select(
        "transaction_id", "item", "quantity", "price_per_unit", "total_spent", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def sales_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the export and store the rows that are lost on the way beside the cleaned table; return those."""
    raw, out = load_sales(spark, tables_dir), new_output_dir(spark, "sales_clean")
    clean_sales(raw, out)
    return save_table(dropped_rows(raw), f"{out}/dropped_rows")


DROPPED_ROWS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN item IN ({_SENTINEL_LIST}) THEN NULL ELSE item END AS item_name FROM cafe_transactions),
p AS (SELECT DISTINCT price_per_unit FROM r WHERE item_name IS NOT NULL AND price_per_unit IS NOT NULL)
SELECT transaction_id, item, quantity, price_per_unit, total_spent,
       CASE WHEN quantity IS NULL AND total_spent IS NULL THEN 'no_quantity_or_total' ELSE 'no_item' END AS reason
FROM r WHERE (quantity IS NULL AND total_spent IS NULL)
   OR (item_name IS NULL AND (price_per_unit IS NULL OR price_per_unit NOT IN (SELECT price_per_unit FROM p)))
"""


def price_item_map(raw: DataFrame) -> DataFrame:
    """The price-to-item lookup the cleaning learns, with every item seen at each price."""
    item = nullify_sentinels("item")
    return (
        raw.where(F.col("price_per_unit").isNotNull())
        .groupBy("price_per_unit")
        .agg(
            F.max(item).alias("item_name"),
            F.array_sort(F.collect_set(item)).alias("items"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select("price_per_unit", "item_name", "items", F.size("items").alias("item_count"), "rows")
    )


def sales_price_item_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_item_map(load_sales(spark, tables_dir))


PRICE_ITEM_MAP_SQL = f"""
WITH r AS (SELECT price_per_unit, CASE WHEN item IN ({_SENTINEL_LIST}) THEN NULL ELSE item END AS item_name
           FROM cafe_transactions WHERE price_per_unit IS NOT NULL)
SELECT price_per_unit, MAX(item_name) AS item_name,
       coalesce(list_sort(list_distinct(list(item_name) FILTER (WHERE item_name IS NOT NULL))), []) AS items,
       CAST(COUNT(DISTINCT item_name) AS INTEGER) AS item_count, COUNT(*) AS rows
FROM r GROUP BY price_per_unit
"""


def total_mismatch_audit(raw: DataFrame) -> DataFrame:
    """Raw rows whose total differs from quantity times unit price (kept as they are by the cleaning)."""
    expected = F.col("quantity") * F.col("price_per_unit")
    known = F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull() & F.col("total_spent").isNotNull()
    return raw.where(known & (F.abs(F.col("total_spent") - expected) > 1e-9)).select(
        "transaction_id",
        "quantity",
        "price_per_unit",
        "total_spent",
        expected.alias("expected_total"),
        (F.col("total_spent") - expected).alias("difference"),
    )


def sales_total_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_mismatch_audit(load_sales(spark, tables_dir))


TOTAL_MISMATCH_AUDIT_SQL = """
SELECT transaction_id, quantity, price_per_unit, total_spent, quantity * price_per_unit AS expected_total,
       total_spent - quantity * price_per_unit AS difference
FROM cafe_transactions
WHERE quantity IS NOT NULL AND price_per_unit IS NOT NULL AND total_spent IS NOT NULL
  AND abs(total_spent - quantity * price_per_unit) > 1e-9
"""


# --------------------------------------------------------------------------- staging


def dedup(raw: DataFrame) -> DataFrame:
    """One row per transaction id; re-delivered copies are identical, so any one serves.

    Because copies agree in every column, a distinct over all columns keeps exactly one
    row per id. It plans as a hash aggregate with no buffers (a key subset would need a
    sort-based ``first`` per column instead). Nearly all rows differ, so dropping copies
    before the shuffle would only fill a task's memory with the rows of a whole split:
    copies are brought together first, in small portions. Item and date spread rows without an id.
    """
    return in_portions(raw, "transaction_id", "item", "transaction_date").distinct()


def sales_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "sales_dedup")
    return save_table(dedup(load_sales(spark, tables_dir)), f"{out}/cafe_transactions_dedup")


DEDUP_SQL = "SELECT DISTINCT * FROM cafe_transactions"


def ingest(raw: DataFrame, out_dir: str) -> DataFrame:
    """Stage the raw export: sentinels to NULL, dates parsed, malformed ids quarantined.

    Writes ``sales_quarantine`` (rows whose id is not ``TXN_`` and digits, untouched)
    and ``sales_staged``, and returns the staged rows.
    """
    good = F.coalesce(F.col("transaction_id").rlike(TRANSACTION_ID_TEXT), F.lit(False))
    save_table(raw.where(~good).withColumn("reason", F.lit("malformed transaction_id")), f"{out_dir}/sales_quarantine")
    return save_table(sentinel_rows(raw.where(good)), f"{out_dir}/sales_staged")


def sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest(load_sales(spark, tables_dir), new_output_dir(spark, "sales_ingest"))


INGEST_SQL = (
    "WITH"
    + STEP1_SQL.replace("FROM cafe_transactions)", "FROM cafe_transactions WHERE regexp_full_match(transaction_id, 'TXN_[0-9]+'))")
    + " SELECT * FROM s1"
)


# --------------------------------------------------------------------------- approximate summaries


def distinct_ids(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct transaction ids per item and overall, from one scan.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) merge map-side, and
    a rollup adds the whole-table scope to the per-item groups in the same pass.
    """
    rows = raw.select(nullify_sentinels("item").alias("item"), "transaction_id")
    rolled = rows.rollup("item").agg(
        F.approx_count_distinct("transaction_id", rsd).alias("distinct_ids"), F.grouping_id().alias("_g")
    )
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("item")).alias("scope"),
        F.when(F.col("_g") == 1, F.lit(None).cast("string")).otherwise(F.col("item")).alias("item"),
        "distinct_ids",
    )


def sales_distinct_ids_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_ids(load_sales(spark, tables_dir))


def spend_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount spent, per item (sentinels as NULL)."""
    q = F.percentile_approx("total_spent", [0.5, 0.9, 0.99], accuracy)
    rows = raw.select(nullify_sentinels("item").alias("item"), "total_spent")
    return rows.groupBy("item").agg(F.count("total_spent").alias("n"), q.alias("_q")).select(
        "item", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def sales_spend_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_quantiles(load_sales(spark, tables_dir))


def heavy_items(raw: DataFrame, share: float = 0.05) -> DataFrame:
    """Items (as stored, sentinels and NULL included) holding at least ``share`` of all rows.

    One scan: counts per item combine map-side, and the row total is the sum of those
    counts, read from the same shuffle.
    """
    per = raw.groupBy("item").agg(F.count(F.lit(1)).alias("approx_count"))
    total = per.agg(F.sum("approx_count").alias("_n"))
    return (
        per.crossJoin(F.broadcast(total))
        .where(F.col("approx_count") >= F.lit(share) * F.col("_n"))
        .select("item", "approx_count")
    )


def sales_heavy_items_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_items(load_sales(spark, tables_dir))


# --------------------------------------------------------------------------- reports on the cleaned table


def _on_cleaned(spark: SparkSession, tables_dir: str, report: Callable[[DataFrame], DataFrame], filled: list[str]) -> DataFrame:
    """Run ``report`` over cleaned sales in which the columns ``filled`` are filled, and remove the steps in between."""
    scratch = new_output_dir(spark, "sales_clean_work")
    ensure_checkpoint_dir(spark)
    result = report(cleaned_rows(load_sales(spark, tables_dir), scratch, filled=filled)).checkpoint()
    remove_own(spark, scratch)
    return result


def _item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, quantities and totals of the cleaned rows; payments, locations and dates stay unfilled."""
    rows = fill_quantity_and_total(fill_item_and_price(sentinel_rows(load_sales(spark, tables_dir))))
    return rows.where(F.col("item_name").isNotNull()).select("item_name", "quantity", "total_spent")


def item_revenue(cleaned: DataFrame) -> DataFrame:
    """Transactions, units and revenue per item."""
    return cleaned.groupBy("item_name").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("units"),
        F.sum("total_spent").alias("revenue"),
    )


def sales_item_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_revenue(_item_sales(spark, tables_dir))


_CLEAN_CTE = "WITH clean AS (" + clean_sql(flag=True) + ")\n"

ITEM_REVENUE_SQL = _CLEAN_CTE + """
SELECT item_name, COUNT(*) AS transactions, SUM(quantity) AS units, SUM(total_spent) AS revenue
FROM clean GROUP BY item_name
"""


def daily_revenue(cleaned: DataFrame) -> DataFrame:
    """Transactions and revenue per day and location, over rows whose date was read, not made up."""
    dated = cleaned.where(~F.col("date_imputed"))
    return dated.groupBy("transaction_date", "location").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_spent").alias("revenue")
    )


def sales_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_cleaned(spark, tables_dir, daily_revenue, ["location"])


DAILY_REVENUE_SQL = _CLEAN_CTE + """
SELECT transaction_date, location, COUNT(*) AS transactions, SUM(total_spent) AS revenue
FROM clean WHERE NOT date_imputed GROUP BY transaction_date, location
"""


def top_items(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest revenue, with shared ranks on ties."""
    per = cleaned.groupBy("item_name").agg(F.sum("total_spent").alias("revenue"))
    return top_k_ranked(per, "revenue", "item_name", k)


def sales_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_items(_item_sales(spark, tables_dir))


TOP_ITEMS_SQL = _CLEAN_CTE + """
, s AS (SELECT item_name, SUM(total_spent) AS revenue FROM clean GROUP BY item_name),
r AS (SELECT item_name, revenue, CAST(RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank FROM s)
SELECT * FROM r ORDER BY rank, item_name LIMIT 10
"""


def running_revenue(cleaned: DataFrame) -> DataFrame:
    """Daily and cumulative revenue through the year per location, over rows with a read date.

    Rows are reduced to one per (location, day) before the window, so a location's
    window holds at most one row per calendar day however many sales it has.
    """
    daily = (
        cleaned.where(~F.col("date_imputed"))
        .groupBy("location", "transaction_date")
        .agg(F.sum("total_spent").alias("daily_revenue"))
    )
    w = Window.partitionBy("location").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("daily_revenue").over(w))


def sales_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_cleaned(spark, tables_dir, running_revenue, ["location"])


RUNNING_REVENUE_SQL = _CLEAN_CTE + """
, d AS (SELECT location, transaction_date, SUM(total_spent) AS daily_revenue FROM clean WHERE NOT date_imputed
        GROUP BY location, transaction_date)
SELECT location, transaction_date, daily_revenue,
       SUM(daily_revenue) OVER (PARTITION BY location ORDER BY transaction_date ROWS UNBOUNDED PRECEDING) AS running_revenue
FROM d
"""


def payment_by_location(cleaned: DataFrame) -> DataFrame:
    """How payment methods split within each location."""
    per = cleaned.groupBy("location", "payment_method").agg(F.count(F.lit(1)).alias("transactions"))
    share = F.col("transactions") * 100.0 / F.sum("transactions").over(Window.partitionBy("location"))
    return per.withColumn("share_pct", share)


def sales_payment_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_cleaned(spark, tables_dir, payment_by_location, FILLED_COLUMNS)


PAYMENT_BY_LOCATION_SQL = _CLEAN_CTE + """
SELECT location, payment_method, COUNT(*) AS transactions,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY location) AS share_pct
FROM clean GROUP BY location, payment_method
"""


def residual_nulls(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows still missing quantity, price or total after every fill."""
    gaps = F.col("quantity").isNull() | F.col("price_per_unit").isNull() | F.col("total_spent").isNull()
    return cleaned.where(gaps).orderBy(
        F.col("quantity").asc_nulls_first(),
        F.col("price_per_unit").asc_nulls_first(),
        F.col("total_spent").asc_nulls_first(),
        F.col("transaction_date").asc_nulls_first(),
    )


def sales_residual_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = [
        "transaction_id", "item_name", "quantity", "price_per_unit", "total_spent",
        "payment_method", "location", "transaction_date",
    ]
    return _on_cleaned(spark, tables_dir, lambda cleaned: residual_nulls(cleaned.select(*cols)), FILLED_COLUMNS)


RESIDUAL_NULLS_SQL = "WITH clean AS (" + clean_sql() + """)
SELECT * FROM clean WHERE quantity IS NULL OR price_per_unit IS NULL OR total_spent IS NULL
ORDER BY quantity NULLS FIRST, price_per_unit NULLS FIRST, total_spent NULLS FIRST, transaction_date NULLS FIRST
"""


def weekday_item_mix(cleaned: DataFrame) -> DataFrame:
    """Each item's share of the sales at a location on each weekday, over rows with a read date.

    ``weekday`` runs 1 (Monday) to 7 (Sunday). The share is taken over the
    (location, weekday, item) counts, a table of at most locations x 7 x items rows,
    so the window never sees the sales rows themselves.
    """
    dated = cleaned.where(~F.col("date_imputed"))
    per = (
        dated.withColumn("weekday", F.weekday("transaction_date") + 1)
        .groupBy("location", "weekday", "item_name")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("units"))
    )
    total = F.sum("transactions").over(Window.partitionBy("location", "weekday"))
    return per.withColumn("share_pct", F.col("transactions") * 100.0 / total)


def sales_weekday_item_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_cleaned(spark, tables_dir, weekday_item_mix, ["location"])


WEEKDAY_ITEM_MIX_SQL = _CLEAN_CTE + """
SELECT location, CAST(isodow(transaction_date) AS INTEGER) AS weekday, item_name,
       COUNT(*) AS transactions, SUM(quantity) AS units,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY location, isodow(transaction_date)) AS share_pct
FROM clean WHERE NOT date_imputed GROUP BY location, isodow(transaction_date), item_name
"""
