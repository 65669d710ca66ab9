"""Parsing stored pages and selecting elements, inside Spark tasks.

Pages are parsed where they are stored, inside ``mapInArrow`` tasks. The
standard library's tokenizer (``html.parser``) supplies tags, text and decoded
entities; :class:`_TreeBuilder` applies the tree rules of the HTML standard that
real pages lean on: void elements, ``<p>`` closed by a following block, ``<li>``
closed by the next ``<li>``, headings closing headings, end tags ignored when
their element is not in scope, a stray ``</p>`` making an empty paragraph, links
and other formatting left open by the end of a block opened again in the text
after it, and a document cut short inside a tag or comment dropping it. The content of
scripts, styles, titles and text areas is text. Elements are kept in document order with the range of text they contain,
so an element's text is a slice join.

Selectors are descendant chains of compounds ``tag``, ``.class`` and
``tag.class``; a class matches one whole token of the ``class`` attribute.

The functions that run on executors live in this module, which is shipped by value
with each task, so executors need nothing installed beyond Python, pandas and pyarrow.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.parser import HTMLParser

VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer "
        "header hgroup main menu nav ol p search section summary ul pre listing form table hr xmp plaintext "
        "li dd dt"
    ).split()
) | HEADINGS
BLOCK_END = frozenset(
    (
        "address article aside blockquote button center details dialog dir div dl fieldset figcaption figure "
        "footer form header hgroup listing main menu nav ol pre search section summary ul"
    ).split()
)
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
SPECIAL = frozenset(
    (
        "address applet area article aside base basefont bgsound blockquote body br button caption center col "
        "colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame frameset h1 h2 h3 "
        "h4 h5 h6 head header hgroup hr html iframe img input keygen li link listing main marquee menu meta nav "
        "noembed noframes noscript object ol p param plaintext pre script search section select source style "
        "summary table tbody td template textarea tfoot th thead title tr track ul wbr xmp"
    ).split()
)
DOCUMENT_TAGS = frozenset(("html", "head", "body"))
HEAD_CONTENT = frozenset("base link meta noscript script style template title".split())
# Elements whose content is text up to their end tag; in the first two, entities are decoded.
TEXT_CONTENT = ("title", "textarea", "script", "style", "xmp", "iframe", "noembed", "noframes")
# Formatting left open goes on within one of these only, and is opened again before any element but the special ones,
# of which those in the second list stand in a line of text all the same.
CELLS = frozenset("applet caption marquee object td template th".split())
INLINE = frozenset("applet area br button embed img input marquee object select wbr xmp".split())
TABLE_PARTS = frozenset("table tbody tfoot thead tr colgroup".split())
_WS = re.compile(r"[ \t\n\f\r]+")
# Tags as pages mostly write them, whose reading needs no further rules.
_PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z][a-z-]*="[^"&]*")*)>')
_PLAIN_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')
_PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")
_OWN_RULES = frozenset((*TEXT_CONTENT, "noscript", "plaintext"))


class Element:
    __slots__ = ("tag", "attrs", "parent", "index", "end_index", "text_start", "text_end", "classes")

    def __init__(self, tag: str, attrs: dict, parent: Element | None, index: int, text_start: int):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.index = index
        self.end_index = index + 1
        self.text_start = text_start
        self.text_end = text_start
        cls = attrs.get("class")
        self.classes = frozenset(_WS.split(cls.strip())) if cls else frozenset()


class Document:
    """Elements in document order, with the text chunks they cover."""

    __slots__ = ("elements", "texts")

    def __init__(self, elements: list[Element], texts: list[str]):
        self.elements = elements
        self.texts = texts

    def text(self, el: Element) -> str:
        return "".join(self.texts[el.text_start : el.text_end])

    def shown(self) -> list[str]:
        """The text nodes, with those of scripts and styles empty."""
        texts = list(self.texts)
        for el in self.elements:
            if el.tag in ("script", "style"):
                texts[el.text_start : el.text_end] = [""] * (el.text_end - el.text_start)
        return texts

    def outermost(self) -> dict[tuple[str, str | None], list[Element]]:
        """Elements by kind (tag and exact class attribute), without those inside another of their kind."""
        kinds: dict[tuple[str, str | None], list[Element]] = {}
        for el in self.elements:
            found = kinds.setdefault((el.tag, el.attrs.get("class")), [])
            if not found or found[-1].end_index <= el.index:
                found.append(el)
        return kinds


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = TEXT_CONTENT

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.formatting: list[tuple[Element, Element | None]] = []  # not ended yet, each with the cell it began in
        self.stack: list[Element] = []
        self.elements: list[Element] = []
        self.texts: list[str] = []
        self.document: dict[str, Element] = {}
        self.in_text = False  # whether the last node is a text, which further text then belongs to

    def updatepos(self, i, j):
        return j  # nobody asks for line numbers

    # -- markup without an end: the page was cut short inside it, and it counts for nothing
    def parse_starttag(self, i):
        plain = _PLAIN_START.match(self.rawdata, i)
        if plain is None or plain[1] in _OWN_RULES:
            return self._or_all(super().parse_starttag(i))
        self.handle_starttag(plain[1], _PLAIN_ATTRIBUTE.findall(plain[2]) if plain[2] else ())
        return plain.end()

    def parse_endtag(self, i):
        plain = _PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if plain is None:
            return self._or_all(super().parse_endtag(i))
        self.handle_endtag(plain[1])
        return plain.end()

    def parse_comment(self, i, report=True):
        return self._or_all(super().parse_comment(i, report))

    def parse_html_declaration(self, i):
        return self._or_all(super().parse_html_declaration(i))

    def parse_pi(self, i):
        return self._or_all(super().parse_pi(i))

    def _or_all(self, end: int) -> int:
        return end if end >= 0 else len(self.rawdata)

    # -- formatting that a block's end left open
    def _cell(self) -> Element | None:
        for el in reversed(self.stack):
            if el.tag in CELLS:
                return el
        return None

    def _begin_formatting(self, el: Element) -> None:
        cell = self._cell()
        alike = [x for x in self.formatting if x[1] is cell and x[0].tag == el.tag and x[0].attrs == el.attrs]
        if len(alike) > 2:
            self.formatting.remove(alike[0])
        self.formatting.append((el, cell))

    def _end_formatting(self, tag: str) -> None:
        for i in range(len(self.formatting) - 1, -1, -1):
            if self.formatting[i][0].tag == tag:
                del self.formatting[i]
                return

    def _reopen_formatting(self) -> None:
        if not self.formatting or self.formatting[-1][0] in self.stack:
            return
        while self.formatting and self.formatting[-1][1] and self.formatting[-1][1] not in self.stack:
            self.formatting.pop()  # what began in a cell ends with it
        if not self.formatting:
            return
        cell, first = self._cell(), len(self.formatting)
        while first and self.formatting[first - 1][1] is cell and self.formatting[first - 1][0] not in self.stack:
            first -= 1
        for i in range(first, len(self.formatting)):
            el = self._new(self.formatting[i][0].tag, self.formatting[i][0].attrs.items())
            self.stack.append(el)
            self.formatting[i] = (el, cell)

    # -- the elements every page has, written or not
    def _open_document(self, tag: str, attrs=()) -> None:
        """Open ``html``, ``head`` or ``body`` where it starts; a repeated tag only adds attributes."""
        if tag in self.document:
            for k, v in attrs:
                self.document[tag].attrs.setdefault(k, "" if v is None else v)
            return
        if tag != "html":
            self._open_document("html")
            if "body" in self.document:
                return
            while len(self.stack) > 1:
                self._pop()
        self.document[tag] = self._new(tag, attrs)
        self.stack.append(self.document[tag])

    def _make_room(self, tag: str) -> None:
        """Content of a page starts its head or its body, whichever it belongs to."""
        if "body" not in self.document:
            if tag not in HEAD_CONTENT:
                self._open_document("body")
            elif "head" not in self.document:
                self._open_document("head")

    # -- stack helpers
    def _pop(self) -> Element:
        self.in_text = False
        el = self.stack.pop()
        el.text_end = len(self.texts)
        el.end_index = len(self.elements)
        return el

    def _pop_until(self, tags) -> None:
        while self.stack:
            if self._pop().tag in tags:
                return

    def _in_scope(self, tags, extra=frozenset()) -> bool:
        for el in reversed(self.stack):
            if el.tag in tags:
                return True
            if el.tag in SCOPE_BOUNDARY or el.tag in extra:
                return False
        return False

    def _implied_end(self, exclude: str | None = None) -> None:
        while self.stack and self.stack[-1].tag in IMPLIED_END and self.stack[-1].tag != exclude:
            self._pop()

    def _close_p(self) -> None:
        if self._in_scope(("p",), frozenset(("button",))):
            self._implied_end("p")
            self._pop_until(("p",))

    def _new(self, tag: str, attrs) -> Element:
        seen: dict = {}
        for k, v in attrs:
            if k not in seen:
                seen[k] = "" if v is None else v
        parent = self.stack[-1] if self.stack else None
        el = Element(tag, seen, parent, len(self.elements), len(self.texts))
        self.elements.append(el)
        self.in_text = False
        return el

    # -- tokens
    def handle_starttag(self, tag, attrs):
        if tag in DOCUMENT_TAGS:
            self._open_document(tag, attrs)
            return
        self._make_room(tag)
        if tag == "image":
            tag = "img"
        if tag == "li" or tag in ("dd", "dt"):
            names = ("li",) if tag == "li" else ("dd", "dt")
            for el in reversed(self.stack):
                if el.tag in names:
                    self._implied_end(el.tag)
                    self._pop_until((el.tag,))
                    break
                if el.tag in SPECIAL and el.tag not in ("address", "div", "p"):
                    break
        if tag in CLOSES_P:
            self._close_p()
        if tag in HEADINGS and self.stack and self.stack[-1].tag in HEADINGS:
            self._pop()
        if tag == "a" and any(el.tag == "a" for el, _ in self.formatting):
            if any(el.tag == "a" for el in self.stack):
                self._pop_until(("a",))
            self._end_formatting("a")
        if tag == "button" and self._in_scope(("button",)):
            self._implied_end()
            self._pop_until(("button",))
        if tag == "option" and self.stack and self.stack[-1].tag == "option":
            self._pop()
        if tag not in SPECIAL or tag in INLINE:
            self._reopen_formatting()
        el = self._new(tag, attrs)
        if tag in FORMATTING:
            self._begin_formatting(el)
        if tag not in VOID:
            self.stack.append(el)
        else:
            el.end_index = len(self.elements)

    def handle_startendtag(self, tag, attrs):
        # The self-closing flag is ignored on non-void elements, which stay open.
        self.handle_starttag(tag, attrs)
        if tag in TEXT_CONTENT:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        if tag in DOCUMENT_TAGS:
            return
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag == "p":
            if self._in_scope(("p",), frozenset(("button",))):
                self._implied_end("p")
                self._pop_until(("p",))
            else:
                self._make_room("p")
                self._new("p", [])
        elif tag == "li":
            if self._in_scope(("li",), frozenset(("ol", "ul"))):
                self._implied_end("li")
                self._pop_until(("li",))
        elif tag in ("dd", "dt"):
            if self._in_scope((tag,)):
                self._implied_end(tag)
                self._pop_until((tag,))
        elif tag in HEADINGS:
            if self._in_scope(HEADINGS):
                self._implied_end()
                self._pop_until(HEADINGS)
        elif tag in BLOCK_END:
            if self._in_scope((tag,)):
                self._implied_end()
                self._pop_until((tag,))
        elif tag in FORMATTING:
            if any(el.tag == tag for el in self.stack):
                self._pop_until((tag,))
            self._end_formatting(tag)
        else:
            for el in reversed(self.stack):
                if el.tag == tag:
                    self._implied_end(tag)
                    self._pop_until((tag,))
                    break
                if el.tag in SPECIAL:
                    break

    def handle_data(self, data):
        if data.strip() and (not self.stack or self.stack[-1].tag in ("html", "head")):
            self._make_room("text")
        top = self.stack[-1].tag if self.stack else None
        if self.cdata_elem in ("title", "textarea"):
            data = unescape(data)
        elif not self.cdata_elem and top not in TABLE_PARTS and "body" in self.document:
            self._reopen_formatting()
        if self.in_text:
            self.texts[-1] += data
        else:
            self.texts.append(data)
        self.in_text = True

    def handle_comment(self, data):
        self.in_text = False

    def finish(self) -> Document:
        self.close()
        if self.cdata_elem and self.rawdata:  # a text element without an end tag reaches to the end of the page
            self.handle_data(self.rawdata)
        while self.stack:
            self._pop()
        return Document(self.elements, self.texts)


def parse(html: str | None) -> Document:
    """Parse one page into a :class:`Document`; NULL or empty text gives an empty document."""
    if not html:
        return Document([], [])
    text = html.replace("\r\n", "\n").replace("\r", "\n").replace("\x00", "")
    builder = _TreeBuilder()
    builder.feed(text)
    return builder.finish()


_COMPOUND = re.compile(r"^([A-Za-z][A-Za-z0-9-]*)?((?:\.[A-Za-z0-9_-]+)*)$")


def parse_selector(selector: str) -> tuple[tuple[str | None, frozenset], ...]:
    """``"div.product_price p"`` -> ((``"div"``, {``"product_price"``}), (``"p"``, {})) ."""
    chain = []
    for part in selector.split():
        m = _COMPOUND.match(part)
        if not m or part == "":
            raise ValueError(f"unsupported selector part {part!r} in {selector!r}")
        tag = m.group(1).lower() if m.group(1) else None
        classes = frozenset(c for c in m.group(2).split(".") if c)
        chain.append((tag, classes))
    if not chain:
        raise ValueError("empty selector")
    return tuple(chain)


def _matches(el: Element, compound) -> bool:
    tag, classes = compound
    return (tag is None or el.tag == tag) and classes <= el.classes


def select(doc: Document, chain, within: Element | None = None) -> list[Element]:
    """Elements matching ``chain`` in document order; with ``within``, only its descendants."""
    lo, hi = (within.index + 1, within.end_index) if within is not None else (0, len(doc.elements))
    out = []
    last = chain[-1]
    for el in doc.elements[lo:hi]:
        if not _matches(el, last):
            continue
        j = len(chain) - 2
        node = el.parent
        while j >= 0 and node is not None:
            if _matches(node, chain[j]):
                j -= 1
            node = node.parent
        if j < 0:
            out.append(el)
    return out


# --------------------------------------------------------------------------- field extraction

# A field: (name, selector, what) where what is "text" or "@attribute".
Field = tuple[str, str, str]


def field_values(doc: Document, chain, what: str, within: Element | None = None) -> list:
    els = select(doc, chain, within)
    if what == "text":
        return [doc.text(e) for e in els]
    name = what[1:]
    return [e.attrs.get(name) for e in els]


def _compile(fields) -> list:
    return [(name, parse_selector(sel), what) for name, sel, what in fields]


#: Pages parsed before their rows are handed on: Spark sends thousands at once, whose rows would fill a task's memory.
SLICE = 64


def in_slices(batches):
    """The rows of ``batches``, a few pages at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def nodes_batches(batches, selector: str, what: str):
    """``mapInArrow`` body: one row (page_id, pos, tag, class_attr, value) per matching element."""
    import pyarrow as pa

    chain = parse_selector(selector)
    attr = what[1:] if what.startswith("@") else None
    for batch in in_slices(batches):
        cols = {"page_id": [], "pos": [], "tag": [], "class_attr": [], "value": []}
        ids = batch.column("page_id").to_pylist()
        pages = batch.column("html").to_pylist()
        for pid, html in zip(ids, pages):
            if html is None:
                continue
            doc = parse(html)
            for pos, el in enumerate(select(doc, chain)):
                cols["page_id"].append(pid)
                cols["pos"].append(pos)
                cols["tag"].append(el.tag)
                cols["class_attr"].append(el.attrs.get("class"))
                cols["value"].append(doc.text(el) if attr is None else el.attrs.get(attr))
        yield pa.RecordBatch.from_pydict(cols, schema=NODES_SCHEMA)


def positional_batches(batches, fields):
    """``mapInArrow`` body: per page, every field's matches in document order, paired by position.

    Equal non-zero counts give one row per position with ``aligned`` true; unequal
    counts give one row at pos 0 with NULL fields and ``aligned`` false; a page with
    no matches gives no row.
    """
    import pyarrow as pa

    compiled = _compile(fields)
    names = [f[0] for f in fields]
    schema = records_schema(names, aligned=True)
    for batch in in_slices(batches):
        cols: dict = {n: [] for n in ["page_id", "pos", *names, "aligned"]}
        ids = batch.column("page_id").to_pylist()
        pages = batch.column("html").to_pylist()
        for pid, html in zip(ids, pages):
            if html is None:
                continue
            doc = parse(html)
            lists = [field_values(doc, chain, what) for _, chain, what in compiled]
            sizes = {len(v) for v in lists}
            if sizes == {0}:
                continue
            if len(sizes) == 1:
                for pos in range(len(lists[0])):
                    cols["page_id"].append(pid)
                    cols["pos"].append(pos)
                    for n, values in zip(names, lists):
                        cols[n].append(values[pos])
                    cols["aligned"].append(True)
            else:
                cols["page_id"].append(pid)
                cols["pos"].append(0)
                for n in names:
                    cols[n].append(None)
                cols["aligned"].append(False)
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def card_batches(batches, container: str, fields, extra: tuple[str, ...] = ()):
    """``mapInArrow`` body: one row per ``container`` element, each field its first match inside it.

    Columns named in ``extra`` are carried from the page row to each of its cards.
    """
    import pyarrow as pa

    box = parse_selector(container)
    compiled = _compile(fields)
    names = [f[0] for f in fields]
    for batch in in_slices(batches):
        schema = records_schema(names, aligned=False, extra=[batch.schema.field(x) for x in extra])
        cols: dict = {n: [] for n in ["page_id", *extra, "pos", *names]}
        ids = batch.column("page_id").to_pylist()
        pages = batch.column("html").to_pylist()
        carried = [batch.column(x).to_pylist() for x in extra]
        for i, (pid, html) in enumerate(zip(ids, pages)):
            if html is None:
                continue
            doc = parse(html)
            for pos, card in enumerate(select(doc, box)):
                cols["page_id"].append(pid)
                for x, values in zip(extra, carried):
                    cols[x].append(values[i])
                cols["pos"].append(pos)
                for n, (_, chain, what) in zip(names, compiled):
                    found = field_values(doc, chain, what, within=card)
                    cols[n].append(found[0] if found else None)
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def kind_batches(batches):
    """``mapInArrow`` body: per page and kind of element, how many there are and what they hold; nested ones count once."""
    import pyarrow as pa

    names = ("tag", "class_attr", "elements", "characters", "others")
    kinds = [pa.string()] * 2 + [pa.int64()] * 3
    for batch in in_slices(batches):
        rows = []
        for html in batch.column("html").to_pylist():
            doc = parse(html)
            before = [0]
            for text in doc.shown():
                before.append(before[-1] + sum(map(len, text.split())))
            for (tag, class_attr), found in doc.outermost().items():
                characters = sum(before[el.text_end] - before[el.text_start] for el in found)
                rows.append((tag, class_attr, len(found), characters, sum(el.end_index - el.index - 1 for el in found)))
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def record_batches(batches, tag: str, class_attr: str | None):
    """``mapInArrow`` body: one row per outermost element of a kind, with its texts and links in document order."""
    import pyarrow as pa

    texts = pa.list_(pa.string())
    schema = pa.schema([("page_id", pa.int64()), ("pos", pa.int32()), ("texts", texts), ("links", texts)])
    for batch in in_slices(batches):
        rows = []
        for pid, html in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist()):
            doc = parse(html)
            shown = doc.shown()
            for pos, el in enumerate(doc.outermost().get((tag, class_attr), ())):
                inside = doc.elements[el.index : el.end_index]
                links = [value for x in inside for name, value in x.attrs.items() if name in ("href", "src")]
                found = [text.strip() for text in shown[el.text_start : el.text_end]]
                rows.append({"page_id": pid, "pos": pos, "texts": [text for text in found if text], "links": links})
        yield pa.RecordBatch.from_pylist(rows, schema)


def page_batches(batches, fields):
    """``mapInArrow`` body: one row per page with the first match of each field in it, NULL if there is none."""
    import pyarrow as pa

    compiled = _compile(fields)
    schema = pa.schema([("page_id", pa.int64()), *((name, pa.string()) for name, _, _ in compiled)])
    for batch in in_slices(batches):
        cols: dict = {name: [] for name in schema.names}
        for pid, html in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist()):
            doc = parse(html)
            cols["page_id"].append(pid)
            for name, chain, what in compiled:
                cols[name].append(next(iter(field_values(doc, chain, what)), None))
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def link_batches(batches, selector: str, attr: str):
    """``mapInArrow`` body: (url, target) for each match's ``attr``, resolved against the page url.

    ``selector`` may list several selectors between commas. An address that can't be read leads nowhere.
    """
    import pyarrow as pa
    from urllib.parse import urljoin

    chains = [parse_selector(one) for one in selector.split(",")]
    schema = pa.schema([("url", pa.string()), ("target", pa.string())])
    for batch in in_slices(batches):
        cols: dict = {"url": [], "target": []}
        for url, html in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist()):
            if html is None:
                continue
            doc = parse(html)
            for el in (el for chain in chains for el in select(doc, chain)):
                href = el.attrs.get(attr)
                if href is None:
                    continue
                try:
                    target = urljoin(url, href.strip()) if url is not None else href
                except ValueError:
                    continue
                cols["url"].append(url)
                cols["target"].append(target)
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def count_batches(batches, counted, extra: tuple[str, ...] = ()):
    """``mapInArrow`` body: per page, the number of matches of each selector (0 for NULL html).

    Columns named in ``extra`` pass through unchanged.
    """
    import pyarrow as pa

    compiled = [(name, parse_selector(sel)) for name, sel in counted]
    for batch in in_slices(batches):
        fields = [pa.field("page_id", pa.int64())] + [batch.schema.field(x) for x in extra]
        schema = pa.schema(fields + [pa.field(name, pa.int32()) for name, _ in counted])
        cols: dict = {"page_id": batch.column("page_id").to_pylist()}
        for x in extra:
            cols[x] = batch.column(x).to_pylist()
        for name, _ in compiled:
            cols[name] = []
        for html in batch.column("html").to_pylist():
            doc = parse(html)
            for name, chain in compiled:
                cols[name].append(len(select(doc, chain)))
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def _arrow():
    import pyarrow as pa

    return pa


def records_schema(names, aligned: bool, extra=()):
    """Arrow schema of extracted records; ``extra`` holds Arrow fields carried from the page rows."""
    pa = _arrow()
    fields = [pa.field("page_id", pa.int64())] + list(extra) + [pa.field("pos", pa.int32())]
    fields += [pa.field(n, pa.string()) for n in names]
    if aligned:
        fields.append(pa.field("aligned", pa.bool_()))
    return pa.schema(fields)


def _nodes_schema():
    pa = _arrow()
    return pa.schema(
        [("page_id", pa.int64()), ("pos", pa.int32()), ("tag", pa.string()), ("class_attr", pa.string()), ("value", pa.string())]
    )


NODES_SCHEMA = _nodes_schema()


def ship_by_value() -> None:
    """Pickle this module by value into tasks, so executors need not import the package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
