"""Crawl tables: product pages to crawl records, first-priced dedup, the crawl frontier.

The live crawler of a single machine is re-aimed at tables of pages already
fetched: extraction is a column expression over the pages, the pipeline's
"first priced record per product" filter is a grouped aggregate (or a
streaming stateful operator, see `graphloom.streaming`), and the crawl's
next-request list is a set difference.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.html import PageField, Selectors, field_elements, product_elements
from graphloom.functions.text import strip_ws

MAX_LINKS = 25
BASE_URL = "http://www.shopfront.example/dp/"
ALLOWED_DOMAINS = ("shopfront.example",)


@dataclass(frozen=True)
class Profile:
    """How a shop's pages are read: where the elements are, and one pattern per field.

    `thousands` allows separators in prices.  `links_pattern` takes the links
    from its first group; without one, every non-blank part of the element's
    text between commas is a link.
    """

    selectors: Selectors = Selectors()
    price_pattern: str = r"\$([\d\.]*)"
    rating_pattern: str = r"(\d\.?\d?) out of \d\.?\d? stars"
    raters_pattern: str = r"(\d[\d,]*) customer reviews"
    links_pattern: str | None = r"(?d)<div.*>(.*)</div>"
    thousands: bool = False


PROFILES = {
    "default": Profile(),
    # repairs thousands separators, multi-digit ratings, the singular "review" and links split over lines
    "lenient": Profile(
        price_pattern=r"\$([\d,\.]*)",
        rating_pattern=r"(\d+(\.\d+)?) out of \d+(\.\d+)? stars",
        raters_pattern=r"(\d[\d,]*) customer reviews?",
        links_pattern=None,
        thousands=True,
    ),
}


def asin_from_url(url: F.Column) -> F.Column:
    """The text after the URL's last '/', query string kept."""
    return F.substring_index(url, "/", -1)


def _price(src: F.Column, profile: Profile) -> F.Column:
    digits = F.regexp_extract(src, profile.price_pattern, 1)
    return (F.regexp_replace(digits, ",", "") if profile.thousands else digits).try_cast("double")


def _links(src: F.Column, pattern: str | None, max_links: int) -> F.Column:
    if pattern is None:
        text = F.regexp_replace(src, r"(?s)<.*?>", "")
        parts = F.filter(F.transform(F.split(text, ",", -1), strip_ws), lambda x: x != "")
        found = src.isNotNull()
    else:
        parts = F.split(F.regexp_extract(src, pattern, 1), ",", -1)
        found = F.coalesce(src.rlike(pattern), F.lit(False))
    return F.when(found, F.slice(parts, 1, max_links)).otherwise(F.array().cast("array<string>"))


def extract_products(pages: DataFrame, profile: str | Profile = "default", max_links: int = MAX_LINKS) -> DataFrame:
    """One crawl record per page: page_id, asin, title, maker, price, rating, raters, links.

    A field whose element is missing or does not parse is null (links: []),
    and never fails the row.  The default profile keeps the original quirks
    ('$1,299.00' reads 1.0, '4.25 out of 5 stars' reads 25.0, '1 customer
    review' gives null, links split over lines give []); `profile="lenient"`
    repairs them, and a `Profile` of your own reads other pages.  Element location is one Python UDF; the
    field rules are native expressions.
    """
    if isinstance(profile, str):
        if profile not in PROFILES:
            raise ValueError(f"profile must be a Profile or one of {sorted(PROFILES)}")
        profile = PROFILES[profile]
    located = pages.select(
        "page_id",
        asin_from_url(F.col("url")).alias("asin"),
        "html",
    ).select("page_id", "asin", product_elements(F.col("html"), F.col("asin"), profile.selectors).alias("el"))
    el = F.col("el")
    return located.select(
        "page_id",
        "asin",
        el["title"].alias("title"),
        el["maker"].alias("maker"),
        F.coalesce(_price(el["list_price_src"], profile), _price(el["actual_price_src"], profile)).alias("price"),
        F.regexp_extract(el["stars_name_src"], profile.rating_pattern, 1).try_cast("double").alias("rating"),
        F.regexp_replace(F.regexp_extract(el["stars_src"], profile.raters_pattern, 1), ",", "")
        .try_cast("int")
        .alias("raters"),
        _links(el["sims_src"], profile.links_pattern, max_links).alias("links"),
    )


def extract_fields(pages: DataFrame, fields: Iterable[PageField]) -> DataFrame:
    """One row per page and configured field: page_id, field, value.

    A field without its element, or whose pattern does not match, is null; an
    empty element gives ''.  Several fields may read the same element.  Field
    names must differ.
    """
    fields = tuple(fields)
    if len({f.name for f in fields}) < len(fields):
        raise ValueError("two fields have the same name")
    located = pages.select("page_id", field_elements(F.col("html"), fields).alias("found"))
    values = []
    for k, f in enumerate(fields):
        value = F.col("found")[k]
        if f.pattern:
            value = F.when(value.rlike(f.pattern), F.regexp_extract(value, f.pattern, 1))
        values.append(F.struct(F.lit(f.name).alias("field"), value.alias("value")))
    return located.select("page_id", F.inline(F.array(*values)))


def dedup_products(records: DataFrame, seq: str = "item_seq", key: str = "asin") -> DataFrame:
    """Drop unpriced records, then keep each key's record with the smallest `seq`.

    An unpriced earlier record never blocks a later priced one.  `min_by` is a
    partially aggregated aggregate, so a product that arrives very often costs
    one partial row per map task, not one task holding all its records.
    """
    cols = records.columns
    priced = records.where(F.col("price").isNotNull())
    first = priced.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("_r"))
    return first.select(*[F.col("_r")[c].alias(c) for c in cols])


def url_host(url: F.Column) -> F.Column:
    """Lower-cased host of an absolute URL (netloc without user info and port)."""
    netloc = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    host = F.substring_index(netloc, "@", -1)
    host = F.when(host.startswith("["), F.regexp_extract(host, r"^\[([^\]]*)\]", 1)).otherwise(
        F.substring_index(host, ":", 1)
    )
    return F.lower(host)


def crawl_frontier(
    records: DataFrame,
    fetched: DataFrame,
    base_url: str = BASE_URL,
    allowed_domains=ALLOWED_DOMAINS,
) -> DataFrame:
    """Next URLs to fetch: base URL + each link (priced or not), within the allowed
    domains, minus URLs already fetched (exact text).

    Both sides are made distinct before the anti-join, so a link to a hot
    product or a page fetched many times is one row by the time it shuffles.
    """
    links = records.select(F.explode("links").alias("_e"))
    candidates = links.select(F.concat(F.lit(base_url), F.col("_e")).alias("url")).distinct()
    host = url_host(F.col("url"))
    allowed = None
    for d in allowed_domains:
        test = (host == d.lower()) | host.endswith("." + d.lower())
        allowed = test if allowed is None else allowed | test
    kept = candidates.where(allowed)
    done = fetched.select(F.col("url").alias("_done")).distinct()
    return kept.join(done, kept["url"] == done["_done"], "left_anti")
