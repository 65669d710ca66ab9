"""Listing extraction on made-up pages covering the dirty variants real fetches show.

All pages here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.operators import html as H
from quarry.plans import listing as L
from quarry.sources.tables import LISTING_PAGES

CARD = """<article class="product_pod">
  <div class="image_container">
    <a href="../../../salt-sea_7/index.html"><img src="../../../../media/7.jpg"></a>
  </div>
  <p class="star-rating Three"></p>
  <h3><a title="Salt &amp; Sea: A Voyage">Salt &amp; <b>Sea</b></a></h3>
  <div class="product_price">
    <p class="price_color">£12.50</p>
    <p class="instock availability"><i></i>
      In stock
    </p>
  </div>
</article>"""

# Unclosed rating paragraph, link without href, script holding "</p>", no .instock on the second card.
DIRTY = """<!DOCTYPE html><html><head><script>var t = "</p>"; if (a < b) {}</script></head><body>
<ul class="breadcrumb"><li><a href="../index.html">Home</a><li class="active">Travel &amp; more</ul>
<ol class="row">
<li><article class="product_pod">
  <div class="image_container"><a><img src="../../../../media/1.jpg"></a></div>
  <p class="star-rating One"><i></i>
  <h3><a href="x">First</a></h3>
  <div class="product_price"><p class="price_color">£1.00</p><p class="instock availability">
     In stock
  </p></div>
</article>
<li><article class="product_pod">
  <div class="image_container"><a href="ab/cd/ef/x"><img src="../../../../media/2.jpg"></a></div>
  <p class="star-rating Two"></p>
  <h3><a href="y">Second</a></h3>
  <div class="product_price"><p class="price_color">£2.00</p></div>
</article>
</ol>
<ul class="pager"><li class="next"><a href="page-2.html">next</a></li></ul>
</body></html>"""


def _pages(spark, rows):
    t = dt.datetime(2026, 1, 1)
    full = [(pid, url, t + dt.timedelta(hours=pid), status, html) for pid, url, status, html in rows]
    return spark.createDataFrame(full, LISTING_PAGES)


def test_fixture_card(spark):
    pages = _pages(spark, [(1, "https://shop.example/catalogue/category/books/travel_2/index.html", 200, CARD)])
    rows = [r.asDict() for r in L.extract_records(pages).collect()]
    assert rows == [
        {
            "page_id": 1,
            "pos": 0,
            "title": "Salt & Sea",
            "url": "/salt-sea_7/index.html",
            "source_image": "/media/7.jpg",
            "rating": "Three",
            "price": "£12.50",
            "availability": "In stock",
            "aligned": True,
        }
    ]


def test_unaligned_page_and_per_card(spark):
    pages = _pages(
        spark,
        [
            (1, "https://shop.example/catalogue/category/books/travel_2/index.html", 200, DIRTY),
            (2, "https://shop.example/catalogue/category/books/travel_2/page-2.html", 200, ""),
            (3, "https://shop.example/catalogue/category/books/travel_2/page-3.html", None, None),
            (4, "https://shop.example/catalogue/category/books/travel_2/page-4.html", 200, "<p>no products</p>"),
        ],
    )
    recs = [r.asDict() for r in L.extract_records(pages).collect()]
    assert recs == [
        {"page_id": 1, "pos": 0, "title": None, "url": None, "source_image": None, "rating": None, "price": None,
         "availability": None, "aligned": False}
    ]
    cards = sorted((r.asDict() for r in L.extract_cards(pages).collect()), key=lambda r: r["pos"])
    assert [c["title"] for c in cards] == ["First", "Second"]
    assert cards[0]["url"] is None
    assert cards[1]["url"] == "ab/cd/ef/x"
    assert cards[0]["rating"] == "One" and cards[1]["rating"] == "Two"
    assert cards[0]["availability"] == "In stock" and cards[1]["availability"] is None
    assert cards[1]["source_image"] == "/media/2.jpg"


def test_selectors_text_and_attributes(spark):
    pages = _pages(spark, [(1, "https://shop.example/catalogue/category/books/travel_2/index.html", 200, DIRTY)])
    text = [r["value"] for r in sorted(L.select_nodes(pages, "ul.breadcrumb li").collect(), key=lambda r: r["pos"])]
    assert text == ["Home", "Travel & more"]
    hrefs = [r["value"] for r in sorted(L.select_nodes(pages, "a", "@href").collect(), key=lambda r: r["pos"])]
    assert hrefs == ["../index.html", None, "x", "ab/cd/ef/x", "y", "page-2.html"]
    ps = sorted(L.select_nodes(pages, "div.product_price p").collect(), key=lambda r: r["pos"])
    assert [(r["tag"], r["class_attr"]) for r in ps] == [
        ("p", "price_color"), ("p", "instock availability"), ("p", "price_color")
    ]


def test_tree_rules():
    # Stray end tag makes an empty paragraph; a page cut inside a tag drops that tag.
    doc = H.parse("<p>a</p></p><div><h3><a href='u'>T</a></h3><p>x<div>y</div></div><a href='z'>cut</a")
    assert [e.tag for e in doc.elements] == ["html", "body", "p", "p", "div", "h3", "a", "p", "div", "a"]
    assert [doc.text(e) for e in doc.elements if e.tag == "p"] == ["a", "", "x"]
    assert doc.text(doc.elements[-1]) == "cut"


def test_page_audit_counts(spark):
    pages = _pages(
        spark,
        [
            (1, "https://shop.example/catalogue/category/books/travel_2/index.html", 200, DIRTY),
            (2, "https://shop.example/catalogue/category/books/travel_2/page-2.html", None, None),
        ],
    )
    got = {r["page_id"]: r.asDict() for r in L.page_audit(pages).collect()}
    assert got[1]["cards"] == 2 and got[1]["availabilities"] == 1 and got[1]["titles"] == 2
    assert got[1]["complete"] and got[1]["has_html"] and not got[1]["aligned"]
    assert got[2]["cards"] == 0 and not got[2]["has_html"] and not got[2]["complete"]


def test_pagination_reach(spark):
    base = "https://shop.example/catalogue/category/books/travel_2/"
    page = '<ul class="pager"><li class="next"><a href="{}">next</a></li></ul>'
    pages = _pages(
        spark,
        [
            (1, base + "index.html", 200, page.format("page-2.html")),
            (2, base + "page-2.html", 200, page.format("page-3.html")),
            (3, base + "page-3.html", 200, page.format("page-4.html")),
            (4, base + "page-2.html", 200, page.format("index.html")),
        ],
    )
    got = {(r["url"], r["hops"]) for r in L.pagination_reach(pages).collect()}
    assert got == {(base + "index.html", 0), (base + "page-2.html", 1), (base + "page-3.html", 2)}


def test_latest_products_and_price_changes(spark):
    one = CARD.replace("£12.50", "{}")
    url = "https://shop.example/catalogue/category/books/travel_2/index.html"
    pages = _pages(spark, [(1, url, 200, one.format("£1.00")), (2, url, 200, one.format("£2.00")), (3, url, 404, one.format("£9.00"))])
    latest = [r.asDict() for r in L.latest_products(pages).collect()]
    assert len(latest) == 1 and latest[0]["price"] == "£2.00" and latest[0]["page_id"] == 2
    changes = [r.asDict() for r in L.price_changes(pages).collect()]
    assert [(c["earlier_page_id"], c["later_page_id"], c["old_price"], c["new_price"]) for c in changes] == [
        (1, 2, "£1.00", "£2.00")
    ]


def test_stock_changes(spark):
    url = "https://shop.example/catalogue/category/books/travel_2/index.html"
    gone = CARD.replace("In stock", "Out of stock")
    fetches = [(1, url, 200, CARD), (2, url, 200, CARD), (3, url, 200, gone), (4, url, 404, CARD), (5, url, 200, CARD)]
    changes = [r.asDict() for r in L.stock_changes(_pages(spark, fetches)).collect()]
    got = sorted((c["earlier_page_id"], c["later_page_id"], c["old_availability"], c["new_availability"]) for c in changes)
    assert got == [(2, 3, "In stock", "Out of stock"), (3, 5, "Out of stock", "In stock")]


def test_long_page_chain_is_followed_to_its_end(spark):
    # A made-up category whose pages link to one another 150 times.
    base = "http://shop.example/catalogue/category/books/long_1/"
    name = lambda i: "index.html" if i == 0 else f"page-{i + 1}.html"
    page = lambda i: f'<ul><li class="next"><a href="{name(i + 1)}">next</a></li></ul>' if i < 150 else "<p>end</p>"
    rows = [(i, base + name(i), 200, page(i)) for i in range(151)]
    pages = spark.createDataFrame(rows, "page_id long, url string, status int, html string")
    assert {r.url: r.hops for r in L.pagination_reach(pages).collect()} == {base + name(i): i for i in range(151)}


def test_quarantined_pages_keep_their_html(spark, tmp_path):
    schema = "page_id long, url string, fetched_at timestamp_ntz, status int, html string"
    rows = [(1, "a", None, 200, "<p>x</p>"), (2, "b", None, 404, "<p>gone</p>"), (3, "c", None, None, None), (4, "d", None, 200, " ")]
    kept = L.ingest_pages(spark.createDataFrame(rows, schema), str(tmp_path))
    assert [r.page_id for r in kept.collect()] == [1]
    aside = spark.read.parquet(str(tmp_path / "listing_pages_quarantine"))
    assert {(r.page_id, r.reason, r.html) for r in aside.collect()} == {(2, "status", "<p>gone</p>"), (3, "failed", None), (4, "empty", " ")}


def test_selectors_may_start_at_the_document():
    from quarry.operators.html import parse, parse_selector, select

    texts = lambda html, selector: [parse(html).text(e) for e in select(parse(html), parse_selector(selector))]
    for html in ("<html><head><title>t</title></head><body><p>a</p></body></html>", "<title>t</title><p>a"):
        assert texts(html, "html body p") == ["a"]
        assert texts(html, "head title") == ["t"]
        assert texts(html, "body title") == texts(html, "head p") == []


@pytest.mark.parametrize(
    "page, selector, texts",
    [
        ("<title>a<p>b &amp; c</title><p>d", "title", ["a<p>b & c"]),
        ("<textarea>a<p>b</textarea><p>d", "p", ["d"]),
        ("<p>x<!-- <a href=q>z </a>", "p", ["x"]),
        ('<p>y <a title="x > y', "p", ["y "]),
        ('<p>y <a title="x > y', "a", []),
        ('<div><a href="u">x</div><p>text</p>', "a", ["x", "text"]),
        ("<div><a>x</div></a><p>text</p>", "a", ["x"]),
        ("<p><b>one<p>two</b>three", "p b", ["one", "two"]),
        ("<a>1<a>2</a>3", "a", ["1", "2"]),
        ("<table><tr><td><b>x</td></tr></table>y", "b", ["x"]),
        ("<script>if (a < b) {", "script", ["if (a < b) {"]),
    ],
)
def test_unfinished_markup_follows_the_standard(page, selector, texts):
    from quarry.operators.html import parse, parse_selector, select

    doc = parse(page)
    assert [doc.text(el) for el in select(doc, parse_selector(selector))] == texts


def made_up_pages(n: int):
    """An Arrow batch of small made-up pages with one card each."""
    import pyarrow as pa

    html = [f'<article class="product_pod"><h3><a title="t">Title {i}</a></h3></article>' for i in range(n)]
    return pa.RecordBatch.from_pydict({"page_id": list(range(n)), "html": html, "seen": [i * 2 for i in range(n)]})


def test_cards_are_handed_on_a_few_pages_at_a_time():
    from quarry.operators import html as H

    out = list(H.card_batches([made_up_pages(300)], "article.product_pod", [("title", "h3 a", "text")]))
    assert max(b.num_rows for b in out) <= H.SLICE
    assert [t for b in out for t in b.column("title").to_pylist()] == [f"Title {i}" for i in range(300)]


def test_page_columns_stay_with_their_cards():
    from quarry.operators import html as H

    out = list(H.card_batches([made_up_pages(300)], "article.product_pod", [("title", "h3 a", "text")], extra=("seen",)))
    assert len(out) > 1
    assert all(seen == 2 * page for b in out for page, seen in zip(b.column("page_id").to_pylist(), b.column("seen").to_pylist()))


def test_records_are_handed_on_a_few_pages_at_a_time():
    from quarry.operators import html as H

    out = list(H.positional_batches([made_up_pages(300)], [("title", "h3 a", "text")]))
    assert max(b.num_rows for b in out) <= H.SLICE
    assert [p for b in out for p in b.column("page_id").to_pylist()] == list(range(300))


def test_plain_tags_take_the_short_way(monkeypatch):
    from html.parser import HTMLParser

    from quarry.operators import html as H

    def shape(page):
        doc = H.parse(page)
        return [(el.tag, el.attrs, el.index, el.end_index) for el in doc.elements], doc.texts

    general = shape("<DIV CLASS='a b' ID=x><P>one<A HREF='/y'>two</A ></P ></DIV >")
    monkeypatch.setattr(HTMLParser, "parse_starttag", None)
    monkeypatch.setattr(HTMLParser, "parse_endtag", None)
    assert shape('<div class="a b" id="x"><p>one<a href="/y">two</a></p></div>') == general
