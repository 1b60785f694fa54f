"""Main text of web pages by boosted trees over DOM nodes.

Every block element of a page is described by its subtree's text density and
links, its attribute words, its depth and its siblings.  The trees judge how
likely it holds main text.  A decoding from the leaves upwards then picks the
likeliest consistent choice for the whole page: either a subtree is dropped as a
whole, or its top stays and each child is decided in turn, so nothing is kept
below a dropped ancestor.

The trees are trained on generated pages (`training_pages`), whose main text is
known, so no stored page serves as its own judge.
"""

from __future__ import annotations

import functools
import math
import random
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.boosting import BoostedTrees, train

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = HEADINGS | set(
    "html body main article section div nav aside header footer form fieldset p ul ol li dl dt dd table thead tbody "
    "tfoot tr td th caption blockquote pre figure figcaption address details summary dialog center menu".split()
)
#: Elements whose content is never text of the page.  Formulas are text, but for their annotations.
SILENT = set(
    "script style noscript template head title iframe object svg canvas select textarea button audio video "
    "annotation annotation-xml".split()
)
#: Any other element ends a head that is still open, and so does text.
HEAD_PARTS = set("html head title base basefont bgsound link meta style script noscript template".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag ends an open element of these kinds, up to the given ancestor.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
ASIDE_TAGS = {"nav", "aside", "footer", "header", "form", "fieldset", "dialog", "menu", "address"}
ASIDE_WORDS = set(
    "ad ads adv advert advertisement sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar side aside rail widget footer foot header masthead topbar comment comments reply replies discussion "
    "disqus respond cookie cookies consent notice notification alert gdpr popup modal overlay share sharing social related "
    "recommended more newsletter subscribe signup login search form toolbar pagination pager copyright legal disclaimer "
    "tags meta byline skip hidden".split()
)
MAIN_WORDS = set("article content main post entry story body text maincontent page blog prose read".split())
_WORD = re.compile(r"[a-z]+")
_PARTS = re.compile(r"(?<=[a-z])(?=[A-Z])")
_STOPS = re.compile(r"[.!?;:,。！？]")


class Node:
    __slots__ = ("tag", "up", "children", "depth", "own", "linked", "stops", "aside", "main", "above", "inside", "wanted")

    def __init__(self, tag: str, up: Node | None, attributes: list[tuple[str, str | None]]):
        self.tag, self.up, self.children = tag, up, []
        self.own = self.linked = self.stops = 0
        words: set[str] = set()
        self.wanted = False
        for name, value in attributes:
            if name in ("class", "id", "role", "aria-label"):
                words.update(_WORD.findall(_PARTS.sub(" ", value or "").lower()))
            elif name == "data-wanted":
                self.wanted = True
        self.aside = len(words & ASIDE_WORDS) + (tag in ASIDE_TAGS)
        self.main = len(words & MAIN_WORDS) + (tag in ("article", "main"))
        self.depth = up.depth + 1 if up else 0
        self.above = up.above + bool(up.aside) if up else 0
        self.inside = up.inside + bool(up.main) if up else 0
        if up:
            up.children.append(self)


class PageParser(HTMLParser):
    """Block elements of a page, and its text in order as (node, block number, text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", None, [])
        self.nodes = [self.root]
        self.stack: list[tuple[str, Node]] = [("html", self.root)]
        self.runs: list[tuple[int, int, str]] = []
        self.block = self.silent = self.links = 0
        self.index = {id(self.root): 0}

    def _close(self, to: int) -> None:
        """End the open elements from position `to` on."""
        for tag, _ in self.stack[to:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            if tag in BLOCKS:
                self.block += 1
        del self.stack[to:]

    def handle_starttag(self, tag, attrs):
        if self.stack[-1][0] == "head" and tag not in HEAD_PARTS:
            self._close(len(self.stack) - 1)
        if tag in VOID:
            if tag == "hr":
                self.block += 1
            elif tag == "br":
                self.handle_data(" ")
            return
        if tag == "html":
            return
        if tag in BLOCKS:
            open_, stop = ENDS.get(tag, ({"p"} | (HEADINGS if tag in HEADINGS or tag == "p" else set()), BLOCKS - {"p"} - HEADINGS))
            for k in range(len(self.stack) - 1, 0, -1):
                name = self.stack[k][0]
                if name in open_:
                    self._close(k)
                    if tag not in ("tr",):
                        break
                elif name in stop:
                    break
            self.block += 1
            node = Node(tag, self.stack[-1][1], attrs)
            self.index[id(node)] = len(self.nodes)
            self.nodes.append(node)
        else:
            node = self.stack[-1][1]
            self.silent += tag in SILENT
            self.links += tag == "a"
        self.stack.append((tag, node))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS and tag != "html":
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in ("html", "body"):
            return
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k][0] == tag:
                self._close(k)
                break
            if tag not in BLOCKS and self.stack[k][0] in BLOCKS:
                break

    def handle_data(self, data):
        if self.stack[-1][0] == "head" and data.strip():
            self._close(len(self.stack) - 1)
        if self.silent or not data:
            return
        node = self.stack[-1][1]
        self.runs.append((self.index[id(node)], self.block, data))
        size = len(data) - data.count(" ")
        node.own += size
        node.linked += size if self.links else 0
        node.stops += len(_STOPS.findall(data))


def parse(html: str) -> PageParser:
    page = PageParser()
    page.feed(html)
    page.close()
    return page


def features(nodes: list[Node]) -> np.ndarray:
    """One row per node, in page order; a parent stands before its children."""
    n = len(nodes)
    at = {id(node): k for k, node in enumerate(nodes)}
    up = [at[id(node.up)] if node.up else -1 for node in nodes]
    text, links, stops = [x.own for x in nodes], [x.linked for x in nodes], [x.stops for x in nodes]
    below, long = [1] * n, [int(x.own >= 80) for x in nodes]
    for k in range(n - 1, 0, -1):
        p = up[k]
        text[p] += text[k]
        links[p] += links[k]
        stops[p] += stops[k]
        below[p] += below[k]
        long[p] += long[k]
    whole = text[0] or 1
    rows = []
    place = [0] * n
    for node in nodes:
        for k, child in enumerate(node.children):
            place[at[id(child)]] = k
    for k, x in enumerate(nodes):
        p = up[k] if k else 0
        siblings = len(nodes[p].children) if k else 1
        size = text[k]
        rows.append(
            (
                min(x.aside, 2), min(x.main, 2), min(x.above, 3), min(x.inside, 3),
                x.tag in HEADINGS, x.tag == "p", x.tag in ("li", "dt", "dd"), x.tag in ("ul", "ol", "dl"),
                math.log1p(size), math.log1p(x.own), links[k] / (size + 1), stops[k] / (size + 20),
                size / below[k], math.log1p(below[k]), math.log1p(long[k]),
                size / whole, size / (text[p] + 1), x.depth, math.log1p(siblings), place[k] / siblings,
                text[p] / (siblings * 100), links[p] / (text[p] + 1), x.own == size,
            )
        )
    return np.array(rows, np.float64)


def decode(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice of kept nodes in which no node is kept below a dropped one."""
    yes = -np.logaddexp(0, -log_odds)
    keep, drop = yes.tolist(), (yes - log_odds).tolist()
    at = {id(node): k for k, node in enumerate(nodes)}
    for k in range(len(nodes) - 1, 0, -1):
        p = at[id(nodes[k].up)]
        keep[p] += max(keep[k], drop[k])
        drop[p] += drop[k]
    kept = [True] * len(nodes)
    for k in range(1, len(nodes)):
        kept[k] = kept[at[id(nodes[k].up)]] and keep[k] >= drop[k]
    return kept


def join_blocks(page: PageParser, kept: list[bool]) -> str:
    blocks, current, parts = [], None, []
    for node, block, text in page.runs:
        if kept[node]:
            if block != current:
                blocks.append(" ".join("".join(parts).split()))
                current, parts = block, []
            parts.append(text)
    blocks.append(" ".join("".join(parts).split()))
    return "\n".join(b for b in blocks if b)


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    parsed = [parse(p) for p in pages]
    if not parsed:
        return []
    odds = model.log_odds(np.concatenate([features(p.nodes) for p in parsed]))
    ends = np.cumsum([len(p.nodes) for p in parsed])[:-1]
    return [join_blocks(p, decode(p.nodes, o)) for p, o in zip(parsed, np.split(odds, ends), strict=True)]


def training_pages(count: int, seed: int = 0) -> list[str]:
    """Generated pages of many layouts; blocks of main text carry the attribute data-wanted."""
    r = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu ter ing lich ment".split()

    def words(low, high):
        return " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(r.randint(low, high)))

    def sentences(low, high):
        return " ".join(words(2, 18).capitalize() + r.choice(".....!?") for _ in range(r.randint(low, high)))

    def link(text):
        return f'<a href="/{r.randint(1, 999)}">{text}</a>'

    def named(tags, names):
        tag = r.choice(tags)
        name = r.choice(names)
        where = r.choice(("class", "class", "id"))
        extra = r.choice(("", "", f" {words(1, 1)}", f"-{r.choice(('box', 'wrap', 'area', 'block'))}"))
        return tag, f"<{tag}>" if not name else f'<{tag} {where}="{name}{extra}">'

    def box(tags, names, inner):
        tag, start = named(tags, names)
        return f"{start}{inner}</{tag}>"

    def link_list():
        return "<ul>" + "".join(f"<li>{link(words(1, 4))}</li>" for _ in range(r.randint(2, 12))) + "</ul>"

    def paragraphs(low, high):
        return "".join(f"<p>{sentences(1, 4)}</p>" for _ in range(r.randint(low, high)))

    def menu():
        return box(("nav", "nav", "div", "ul"), ("", "menu", "navbar", "breadcrumbs"), link_list()) if r.random() < 0.8 else box(
            ("div",), ("menu", "nav"), " | ".join(link(words(1, 2)) for _ in range(5)))

    def header():
        return box(("header", "div"), ("header", "masthead", "topbar"), r.choice((f"<h1>{words(1, 3)}</h1>", f"<p>{words(1, 8)}</p>", words(1, 6))) + r.choice(("", link_list())))

    def footer():
        return box(("footer", "div"), ("footer", "copyright", "footer-legal"), r.choice(("&copy; ", "")) + r.choice((sentences(1, 3), paragraphs(1, 3), link_list() + words(2, 9))))

    def advert():
        return box(("div", "div", "aside", "section", "p"), ("ad", "ads", "advert", "sponsored", "promo", "banner"), r.choice((sentences(1, 3), link(words(2, 9)))))

    def notice():
        return box(("div", "section", "dialog", "p"), ("cookie-notice", "notice", "consent", "alert", "popup", "newsletter"), sentences(1, 4) + r.choice(("", "<button>OK</button>", link(words(1, 3)))))

    def sidebar():
        return box(("aside", "div"), ("sidebar", "side", "widget", "related", "recommended"), f"<h3>{words(1, 4)}</h3>" + r.choice((link_list(), paragraphs(1, 4))))

    def form():
        return f"<form class=\"{r.choice(('search', 'login', 'subscribe', 'contact'))}\"><label>{words(1, 4)}</label><p>{words(2, 12)}</p><input><button>{words(1, 2)}</button></form>"

    def comments():
        one = lambda: box(("div", "li", "article"), ("comment", "reply", "comment-body"), f"<b>{words(1, 2)}</b>" + r.choice((paragraphs(1, 3), sentences(1, 5))))
        return box(("section", "div", "ol"), ("comments", "discussion", "respond", "comment-list"), r.choice(("", f"<h3>{words(1, 3)}</h3>")) + "".join(one() for _ in range(r.randint(1, 8))))

    def wanted(tag, inner):
        return f"<{tag} data-wanted>{inner}</{tag}>"

    def main_block():
        kind = r.random()
        if kind < 0.62:
            text = sentences(1, 9)
            if r.random() < 0.2:
                text += " " + link(words(1, 5)) + " " + sentences(1, 2)
            return f"<p data-wanted><b>{text}<br>" if r.random() < 0.15 else wanted("p", text)
        if kind < 0.72:
            return wanted("p", words(1, 6).capitalize() + ".")
        if kind < 0.82:
            return wanted(r.choice(("h2", "h3")), words(1, 8))
        if kind < 0.9:
            return "<ul>" + "".join(wanted("li", r.choice((words(1, 8), sentences(1, 2)))) for _ in range(r.randint(2, 7))) + "</ul>"
        if kind < 0.94:
            return "<table>" + "".join("<tr>" + "".join(wanted("td", words(1, 4)) for _ in range(3)) + "</tr>" for _ in range(3)) + "</table>"
        return wanted(r.choice(("blockquote", "pre", "div")), sentences(1, 4))

    pages = []
    for _ in range(count):
        blocks = [wanted("h1", words(1, 12))] if r.random() < 0.8 else []
        if blocks and r.random() < 0.15:
            blocks = [f"<header>{blocks[0]}</header>"]
        blocks += [main_block() for _ in range(r.choice((0, 1, 1, 2, 4, 8, 20)) if blocks else r.randint(1, 12))]
        for extra in (advert, notice, form, lambda: box(("div",), ("share", "social", "tags"), link_list())):
            if r.random() < 0.12:
                blocks.insert(r.randint(1, len(blocks)), extra())
        if r.random() < 0.1:
            blocks.append(comments())
        main = box(*r.choice(((("article",), ("", "", "post", "entry")), (("main",), ("", "content")), (("div", "section"), ("content", "article", "post-body", "story", "entry-content", "main-text", "")))), "".join(blocks))
        before = [f() for f in (header, menu, notice, advert, form, sidebar) if r.random() < 0.45]
        after = [f() for f in (comments, sidebar, advert, notice, menu, form, footer) if r.random() < 0.45]
        r.shuffle(before)
        inner = "".join(before) + main + "".join(after)
        if r.random() < 0.3:
            inner = box(("div",), ("", "wrapper", "page", "container"), inner)
        pages.append(f"<html><head><title>{words(2, 6)}</title></head><body>{inner}</body></html>")
    return pages


def _labels(nodes: list[Node]) -> np.ndarray:
    """1 for nodes that hold wanted text in or below them."""
    for node in reversed(nodes):
        if node.wanted and node.up:
            node.up.wanted = True
    return np.array([float(n.wanted) for n in nodes])


@functools.cache
def trained_model(pages: int = 600) -> BoostedTrees:
    parsed = [parse(p) for p in training_pages(pages)]
    return train(
        np.concatenate([features(p.nodes) for p in parsed]), np.concatenate([_labels(p.nodes) for p in parsed])
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """The main text of every row of `pages` (page_id, url, html), from the whole html.

    Returns page_id, url and text: one line per block in page order, white space
    inside a block as one space.  Null and empty html, and pages without main
    text, give an empty text.  Other columns are ignored.
    """
    model = model or trained_model()

    def extract(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 128):
                part = batch.slice(k, 128)
                texts = main_texts([h or "" for h in part.column("html").to_pylist()], model)
                yield pa.record_batch(
                    {"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())}
                )

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string")
