"""Extracting product records from stored catalogue listing pages.

Pages are parsed inside ``mapInArrow`` tasks (see :mod:`quarry.operators.html`),
once per page for all fields, with only the id and HTML columns sent to Python.
Link rewriting, rating clean-up and trimming run afterwards as Spark column
expressions. The remaining jobs -- latest pages and products, price changes,
category sizes, pagination reach -- are ordinary DataFrame jobs over those records.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import strip_prefix, trim_ws
from quarry.operators import html as H
from quarry.operators.partitioning import spread
from quarry.operators.windows import with_previous
from quarry.session import ensure_checkpoint_dir, new_output_dir
from quarry.sources.current import CurrentTable
from quarry.sources.sinks import save_table
from quarry.sources.tables import load

# The six product fields of a listing card: (name, selector, text or @attribute).
LISTING_FIELDS = (
    ("title", "h3 a", "text"),
    ("url", ".image_container a", "@href"),
    ("source_image", ".image_container img", "@src"),
    ("rating", "p.star-rating", "@class"),
    ("price", ".product_price .price_color", "text"),
    ("availability", ".product_price .instock", "text"),
)
CARD = "article.product_pod"
NEXT_LINK = "li.next a"
FIELD_NAMES = [f[0] for f in LISTING_FIELDS]
# Relative link prefixes of product pages and images, rewritten to site-root paths.
PRODUCT_PREFIX = "../../../"
IMAGE_PREFIX = "../../../../"
CATEGORY_PATH = r"/category/books/([^/]+)"


def load_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "listing_pages")


def _ddl(names: list[str], aligned: bool = False, extra: list[tuple[str, str]] = ()) -> str:
    cols = ["page_id bigint", *[f"{n} {t}" for n, t in extra], "pos int", *[f"{n} string" for n in names]]
    if aligned:
        cols.append("aligned boolean")
    return ", ".join(cols)


def records_ddl() -> str:
    """Schema (DDL) of the card records written by :func:`extract_cards` with the standard fields."""
    return _ddl([f[0] for f in LISTING_FIELDS])


def tidy(records: DataFrame) -> DataFrame:
    """Field clean-up, JVM-side: root-relative links, rating word only, trimmed availability."""
    return records.withColumns(
        {
            "url": strip_prefix("url", PRODUCT_PREFIX, "/"),
            "source_image": strip_prefix("source_image", IMAGE_PREFIX, "/"),
            "rating": F.replace(F.col("rating"), F.lit("star-rating "), F.lit("")),
            "availability": trim_ws("availability"),
        }
    )


def extract_records(pages: DataFrame, fields=LISTING_FIELDS) -> DataFrame:
    """Per page, each field's matches paired by position (a page whose lists differ in length gives one unaligned row)."""
    H.ship_by_value()
    names = [f[0] for f in fields]
    body = functools.partial(H.positional_batches, fields=fields)
    src = spread(pages.where(F.col("html").isNotNull()).select("page_id", "html"))
    out = src.mapInArrow(body, _ddl(names, aligned=True))
    return tidy(out) if fields == LISTING_FIELDS else out


def extract_cards(pages: DataFrame, extra: list[str] = (), fields=LISTING_FIELDS, container: str = CARD) -> DataFrame:
    """One row per card element, each field its first match inside the card; ``extra`` page columns carried along."""
    H.ship_by_value()
    names = [f[0] for f in fields]
    types = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    body = functools.partial(H.card_batches, container=container, fields=fields, extra=tuple(extra))
    src = spread(pages.where(F.col("html").isNotNull()).select("page_id", "html", *extra))
    out = src.mapInArrow(body, _ddl(names, extra=[(x, types[x]) for x in extra]))
    return tidy(out) if fields == LISTING_FIELDS else out


def select_nodes(pages: DataFrame, selector: str, what: str = "text") -> DataFrame:
    """One row (page_id, pos, tag, class_attr, value) per element matching ``selector``, in document order.

    ``what`` is ``"text"`` (descendant text, entities decoded, untrimmed) or
    ``"@name"`` (the attribute, NULL if absent).
    """
    H.ship_by_value()
    body = functools.partial(H.nodes_batches, selector=selector, what=what)
    schema = "page_id bigint, pos int, tag string, class_attr string, value string"
    return spread(pages.where(F.col("html").isNotNull()).select("page_id", "html")).mapInArrow(body, schema)


def category(url: Column | str) -> Column:
    """The path segment after ``/category/books/`` in a page url, NULL if there is none."""
    c = F.col(url) if isinstance(url, str) else url
    seg = F.regexp_extract(c, CATEGORY_PATH, 1)
    return F.when(seg != "", seg)


def usable(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and non-empty HTML."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != ""))


# --------------------------------------------------------------------------- record jobs


def listing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "listing_records")
    return save_table(extract_records(load_pages(spark, tables_dir)), f"{out}/listing_records")


def listing_records_per_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_cards(load_pages(spark, tables_dir))


def html_select_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_nodes(load_pages(spark, tables_dir), "div.product_price p").select("page_id", "pos", "tag", "class_attr")


def html_node_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = select_nodes(load_pages(spark, tables_dir), "ul.breadcrumb li", "text")
    return nodes.select("page_id", "pos", F.col("value").alias("text"))


def html_node_attr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_nodes(load_pages(spark, tables_dir), "a", "@href").select("page_id", "pos", "value")


# --------------------------------------------------------------------------- page audit and ingest

AUDITED = (
    ("cards", CARD),
    ("titles", "h3 a"),
    ("urls", ".image_container a"),
    ("images", ".image_container img"),
    ("ratings", "p.star-rating"),
    ("prices", ".product_price .price_color"),
    ("availabilities", ".product_price .instock"),
)


def page_audit(pages: DataFrame) -> DataFrame:
    """Per fetched page: usable, complete, and the number of matches of the card and each field selector.

    The flags are computed JVM-side and carried through the single parsing pass.
    """
    H.ship_by_value()
    flags = pages.select(
        "page_id",
        "status",
        (F.col("html").isNotNull() & (F.col("html") != "")).alias("has_html"),
        F.coalesce(F.lower(F.col("html")).contains("</html>"), F.lit(False)).alias("complete"),
        "html",
    )
    extra = ("status", "has_html", "complete")
    body = functools.partial(H.count_batches, counted=AUDITED, extra=extra)
    schema = "page_id bigint, status int, has_html boolean, complete boolean, " + ", ".join(f"{n} int" for n, _ in AUDITED)
    counts = spread(flags).mapInArrow(body, schema)
    fields = [n for n, _ in AUDITED[1:]]
    aligned = F.lit(True)
    for n in fields[1:]:
        aligned = aligned & (F.col(n) == F.col(fields[0]))
    return counts.withColumn("aligned", aligned)


def listing_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_audit(load_pages(spark, tables_dir))


def ingest_pages(pages: DataFrame, out_dir: str) -> DataFrame:
    """Keep usable fetches (status 200, HTML not blank); quarantine the rest whole, with a reason; write both."""
    blank = F.col("html").isNull() | ~F.col("html").rlike(r"(?U)\S")
    reason = (
        F.when(F.col("status").isNull(), F.lit("failed"))
        .when(F.col("status") != 200, F.lit("status"))
        .when(blank, F.lit("empty"))
    )
    marked = pages.withColumn("reason", reason)
    save_table(marked.where(F.col("reason").isNotNull()), f"{out_dir}/listing_pages_quarantine")
    kept = marked.where(F.col("reason").isNull()).select("page_id", "url", "fetched_at", "html")
    return save_table(kept, f"{out_dir}/listing_pages")


def listing_pages_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_pages(load_pages(spark, tables_dir), new_output_dir(spark, "listing_ingest"))


# --------------------------------------------------------------------------- current pages and products


def latest_pages(pages: DataFrame) -> DataFrame:
    """One current copy per url: the latest usable fetch (ties to the greater page id), with the fetch count."""
    order = F.struct("fetched_at", "page_id")
    row = F.struct("page_id", "url", "fetched_at", "html")
    return (
        usable(pages)
        .groupBy("url")
        .agg(F.max_by(row, order).alias("_r"), F.count(F.lit(1)).alias("fetches"))
        .select("_r.page_id", "_r.url", "_r.fetched_at", "_r.html", "fetches")
    )


def upsert_pages(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of fetches into a current page table: later fetches replace, counts add up."""
    if current is None:
        return latest_pages(batch)
    order = F.struct("fetched_at", "page_id")
    row = F.struct("page_id", "url", "fetched_at", "html")
    both = current.unionByName(latest_pages(batch))
    return both.groupBy("url").agg(F.max_by(row, order).alias("_r"), F.sum("fetches").alias("fetches")).select(
        "_r.page_id", "_r.url", "_r.fetched_at", "_r.html", "fetches"
    )


def listing_latest_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the fetches into the page table stored under ``out_dir`` (a new one by default) and return it."""
    table = CurrentTable(spark, f"{out_dir or new_output_dir(spark, 'listing_latest_pages')}/listing_pages_current", ["url"])
    return table.merge(load_pages(spark, tables_dir), upsert_pages)


def ok_cards(pages: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Cards from status-200 fetches that carry a product url, with the fetch time and the page columns in ``extra``."""
    ok = pages.where(F.col("status") == 200)
    return extract_cards(ok, extra=["fetched_at", *extra]).where(F.col("url").isNotNull())


def latest_products(pages: DataFrame) -> DataFrame:
    """One current record per product url: the card from its latest fetch (then greater page id, then first position)."""
    cards = ok_cards(pages)
    order = F.struct("fetched_at", "page_id", F.negative("pos"))
    row = F.struct("url", "title", "price", "rating", "availability", "page_id", "fetched_at")
    return cards.groupBy("url").agg(F.max_by(row, order).alias("_r")).select("_r.*")


def listing_latest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "listing_latest_products")
    return save_table(latest_products(load_pages(spark, tables_dir)), f"{out}/products_current")


def price_amount(price: Column | str) -> Column:
    """Price text such as ``£15.24`` as decimal(12,2); other text is NULL."""
    digits = F.regexp_replace(price, r"^[^0-9]+", "")
    return F.when(digits.rlike(r"^[0-9]+\.[0-9]{2}\z"), digits.try_cast("decimal(12,2)"))


def price_summary(products: DataFrame) -> DataFrame:
    """Count and price range of products per star rating."""
    return (
        products.withColumn("_amount", price_amount("price"))
        .groupBy("rating")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count("_amount").alias("priced"),
            F.min("_amount").alias("min_amount"),
            F.max("_amount").alias("max_amount"),
            F.avg(F.col("_amount").cast("double")).alias("avg_amount"),
        )
    )


def listing_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_summary(latest_products(load_pages(spark, tables_dir)))


def field_changes(pages: DataFrame, field: str, old: str, new: str) -> DataFrame:
    """Consecutive fetches of a product whose ``field`` text differs (NULL equal to NULL).

    Fetches of a product are ordered by fetch time, then page and position; a product
    fetched very often is split into order ranges (see ``with_previous``), so no task
    holds all its cards.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    # The lookup reads its input more than once (key counts, then the window): parse the pages once.
    cards = ok_cards(pages).select("url", "page_id", "pos", "fetched_at", field).checkpoint()
    prev = with_previous(cards, "url", ["fetched_at", "page_id", "pos"], ["page_id", field])
    return prev.where(F.col("has_prev") & ~F.col(f"prev_{field}").eqNullSafe(F.col(field))).select(
        "url",
        F.col("prev_page_id").alias("earlier_page_id"),
        F.col("page_id").alias("later_page_id"),
        F.col(f"prev_{field}").alias(old),
        F.col(field).alias(new),
        F.col("fetched_at").alias("changed_at"),
    )


def price_changes(pages: DataFrame) -> DataFrame:
    """Consecutive fetches of a product whose price text differs (NULL equal to NULL)."""
    return field_changes(pages, "price", "old_price", "new_price")


def stock_changes(pages: DataFrame) -> DataFrame:
    """Consecutive fetches of a product whose availability text differs (NULL equal to NULL)."""
    return field_changes(pages, "availability", "old_availability", "new_availability")


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_changes(load_pages(spark, tables_dir))


def listing_stock_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_changes(load_pages(spark, tables_dir))


# --------------------------------------------------------------------------- categories


def category_sizes(pages: DataFrame) -> DataFrame:
    """Pages, fetches and distinct products seen per catalogue category (NULL category one group)."""
    per_page = pages.select(category("url").alias("category"), "url").groupBy("category").agg(
        F.count_distinct("url").alias("pages"), F.count(F.lit(1)).alias("fetches")
    )
    cards = extract_cards(pages.where(F.col("status") == 200).withColumn("category", category("url")), extra=["category"])
    products = cards.where(F.col("url").isNotNull()).groupBy("category").agg(F.count_distinct("url").alias("products"))
    joined = per_page.join(products, per_page["category"].eqNullSafe(products["category"]), "left")
    return joined.select(per_page["category"], "pages", "fetches", F.coalesce("products", F.lit(0)).alias("products"))


def listing_category_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_sizes(load_pages(spark, tables_dir))


def distinct_titles(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct product titles per category, from mergeable HyperLogLog++ sketches."""
    cards = extract_cards(pages.withColumn("category", category("url")), extra=["category"])
    return cards.groupBy("category").agg(F.approx_count_distinct("title", rsd).alias("distinct_titles"))


def listing_distinct_titles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_titles(load_pages(spark, tables_dir))


# --------------------------------------------------------------------------- pagination


def next_links(pages: DataFrame) -> DataFrame:
    """Distinct (url, target) edges: each ``li.next a`` href of a status-200 page, resolved against its url."""
    H.ship_by_value()
    body = functools.partial(H.link_batches, selector=NEXT_LINK, attr="href")
    ok = spread(pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("url", "html"))
    return ok.mapInArrow(body, "url string, target string").distinct()


def pagination_reach(pages: DataFrame) -> DataFrame:
    """Every fetched page reachable from each category's first page along next-page links, with the least hops.

    Round by round, the jumps double: after round k all pages within 2^k - 1 hops are
    known, and one join with the jumps of exactly 2^k hops finds those up to 2^(k+1) - 1.
    A chain of thousands of pages takes a dozen rounds. The search ends with the first round
    that reaches nothing new. Each round is checkpointed, which cuts the lineage.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    fetched = pages.select("url").distinct()
    jumps = next_links(pages).join(fetched.withColumnRenamed("url", "target"), "target", "left_semi")
    jumps = jumps.select("url", "target").checkpoint()
    starts = fetched.where(F.col("url").endswith("/index.html") & F.col("url").contains("/catalogue/category/"))
    reached = starts.select(F.col("url").alias("start_url"), "url", F.lit(0).alias("hops")).checkpoint()
    known, length = reached.count(), 1
    while True:
        ahead = reached.join(jumps, "url").select("start_url", F.col("target").alias("url"), (F.col("hops") + length).alias("hops"))
        reached = reached.unionByName(ahead).groupBy("start_url", "url").agg(F.min("hops").alias("hops")).checkpoint()
        before, known = known, reached.count()
        if known == before:
            return reached.select("start_url", "url", F.col("hops").cast("int").alias("hops"))
        onward = jumps.select(F.col("url").alias("target"), F.col("target").alias("next"))
        jumps = jumps.join(onward, "target").select("url", F.col("next").alias("target")).distinct().checkpoint()
        length *= 2


def listing_pagination_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pagination_reach(load_pages(spark, tables_dir))
