"""Locate product elements in fetched HTML pages.

Pages are not well-formed XML, so Spark's xpath functions cannot read them.
`product_elements` and `field_elements` make Python UDFs that run the
standard library's HTML tokenizer over each page and return the raw source
of the few elements the product rules or the configured fields need; everything
after that (regular expressions, number parsing, splitting) is native Spark.

Element source is the page text from the element's start tag to the end of
its matching end tag.  An element left open ends where an enclosing element
closes, or at the end of the page.
"""

from __future__ import annotations

import html as _html
import re
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

ELEMENT_FIELDS = (
    "title",
    "maker",
    "list_price_src",
    "actual_price_src",
    "stars_src",
    "stars_name_src",
    "sims_src",
)

ELEMENTS_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in ELEMENT_FIELDS])

_LOCATED = ("title_src", "maker_src") + ELEMENT_FIELDS[2:]

_TAG = re.compile("<.*?>", re.DOTALL)


@dataclass(frozen=True)
class Selectors:
    """The ids and classes by which the product elements of a page are found."""

    title_id: str = "btAsinTitle"
    #: The maker is the first span beside a heading of this class in a block of that class.
    heading_class: str = "parseasinTitle"
    maker_block_class: str = "buying"
    #: Prices count only inside a table of this class.
    product_table_class: str = "product"
    list_price_id: str = "listPriceValue"
    actual_price_id: str = "actualPriceValue"
    stars_class: str = "crAvgStars"
    links_id: str = "purchaseSimsData"


@dataclass(frozen=True)
class PageField:
    """A named field: the text of a page's first element with this tag and, if given, this attribute value.

    With a `pattern`, the field is the first group of its first match in the element's HTML.
    """

    name: str
    tag: str
    attribute: str | None = None
    value: str | None = None
    pattern: str | None = None


class _Done(Exception):
    pass


class _Node:
    __slots__ = ("tag", "attrs", "start", "end", "parent", "prev_h1_title")

    def __init__(self, tag, attrs, start, parent):
        self.tag = tag
        self.attrs = attrs
        self.start = start
        self.end = None
        self.parent = parent
        self.prev_h1_title = False


class _Locator(HTMLParser):
    def __init__(self, page: str, asin: str, selectors: Selectors):
        super().__init__(convert_charrefs=False)
        self.page = page
        self.asin = asin
        self.select = selectors
        self.line_starts = [0]
        for m in re.finditer("\n", page):
            self.line_starts.append(m.end())
        self.stack: list[_Node] = []
        self.found: dict[str, _Node] = {}
        #: Elements to find before the rest of the page can be skipped.
        self.wanted = len(_LOCATED)

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _roles(self, node: _Node) -> list[str]:
        """The roles that the element is the first to fill; one element may fill several."""
        a, parent, stars, select = node.attrs, node.parent, self.found.get("stars_src"), self.select
        if node.tag == "div":
            roles = {"sims_src": a.get("id") == select.links_id}
        elif node.tag == "span":
            in_product = any(
                n.tag == "table" and n.attrs.get("class") == select.product_table_class for n in self.stack
            )
            after_title = (
                parent is not None
                and parent.tag == "div"
                and parent.attrs.get("class") == select.maker_block_class
                and parent.prev_h1_title
            )
            in_stars = stars is not None and stars.end is None and parent is stars
            roles = {
                "title_src": a.get("id") == select.title_id,
                "stars_src": a.get("class") == select.stars_class,
                "maker_src": after_title,
                "list_price_src": in_product and a.get("id") == select.list_price_id,
                "actual_price_src": in_product and a.get("id") == select.actual_price_id,
                "stars_name_src": in_stars and '"' not in self.asin and a.get("name") == self.asin,
            }
        else:
            return []
        return [role for role, fits in roles.items() if fits and role not in self.found]

    def handle_starttag(self, tag, attrs):
        parent = self.stack[-1] if self.stack else None
        node = _Node(tag, {k: (v if v is not None else "") for k, v in reversed(attrs)}, self._offset(), parent)
        for role in self._roles(node):
            self.found[role] = node
        if tag in VOID_TAGS:
            node.end = self._offset() + len(self.get_starttag_text() or "")
            return
        self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1].tag == tag:
            node = self.stack.pop()
            node.end = self._offset() + len(self.get_starttag_text() or "")

    def handle_endtag(self, tag):
        if not any(n.tag == tag for n in self.stack):
            return
        here = self._offset()
        close_end = self.page.find(">", here)
        close_end = len(self.page) if close_end < 0 else close_end + 1
        while self.stack:
            node = self.stack.pop()
            node.end = close_end if node.tag == tag else here
            headed = node.tag == "h1" and self.select.heading_class in node.attrs.get("class", "")
            if headed and node.parent is not None:
                node.parent.prev_h1_title = True
            if node.tag == tag:
                break
        if len(self.found) == self.wanted and all(n.end is not None for n in self.found.values()):
            raise _Done

    def source(self, key: str) -> str | None:
        node = self.found.get(key)
        if node is None:
            return None
        end = node.end if node.end is not None else len(self.page)
        return self.page[node.start:end]


class _FieldLocator(_Locator):
    def __init__(self, page: str, fields: tuple[PageField, ...]):
        super().__init__(page, "", Selectors())
        self.fields = fields
        self.wanted = len(fields)

    def _roles(self, node: _Node) -> list[str]:
        return [
            f.name
            for f in self.fields
            if f.name not in self.found
            and f.tag.lower() == node.tag
            and (f.attribute is None or node.attrs.get(f.attribute.lower()) == f.value)
        ]


def locate_fields(page: str | None, fields: tuple[PageField, ...]) -> list[str | None]:
    """For each field its element's HTML if it has a pattern, else the element's text; None without an element."""
    parser = _FieldLocator(page or "", fields)
    try:
        parser.feed(parser.page)
        parser.close()
    except _Done:
        pass
    sources = [(f, parser.source(f.name)) for f in fields]
    return [source if f.pattern else element_text(source) for f, source in sources]


def field_elements(html: Column, fields: tuple[PageField, ...]) -> Column:
    """An array with what `locate_fields` finds for each field.

    A plain Python function, as it holds few pages at once; an Arrow batch has thousands, however long.
    """
    return F.udf(lambda page: locate_fields(page, fields), "array<string>", useArrow=False)(html)


def locate(page: str | None, asin: str | None, selectors: Selectors = Selectors()) -> dict:
    """Title and maker text and the raw sources of the other product elements of one page.

    A field whose element is absent is None; a tokenizer error keeps what was
    located before it.
    """
    if page is None:
        return dict.fromkeys(ELEMENT_FIELDS)
    parser = _Locator(page, asin or "", selectors)
    try:
        parser.feed(page)
        parser.close()
    except _Done:
        pass
    except Exception:
        pass
    out = {key: parser.source(key) for key in ELEMENT_FIELDS[2:]}
    out["title"] = element_text(parser.source("title_src"))
    out["maker"] = element_text(parser.source("maker_src"), maker=True)
    return out


def product_elements(html: Column, asin: Column, selectors: Selectors = Selectors()) -> Column:
    """The struct of element sources for each (html, asin) pair, read few pages at a time as in `field_elements`."""
    return F.udf(lambda page, asin: locate(page, asin, selectors), ELEMENTS_SCHEMA, useArrow=False)(html, asin)


def element_text(source: str | None, *, maker: bool = False) -> str | None:
    """Text of an element: tags removed, trimmed, (maker: every 'by' + no-break space deleted), entities decoded."""
    if source is None:
        return None
    text = _TAG.sub("", source).strip()
    if maker:
        text = text.replace("by\xa0", "")
    return _html.unescape(text)


