"""Page extraction, first-priced dedup, frontier and reach on small hand-made inputs.

The pages below are made up for the test; they imitate a shop's product page.
"""

from pyspark.sql import functions as F

from graphloom.functions.html import Selectors
from graphloom.operators import crawl as cr

PAGE = """<html><head><title>x</title></head><body>
<div class="buying"><h1 class="parseasinTitle "><span id="btAsinTitle"> Tea &amp; Cakes <span style="x">[Book]</span> </span></h1>
<span >by\xa0<a href="/a">Ann Author</a> and by\xa0<a href="/b">Bo</a></span></div>
<table class="product"><tr><td><span id="listPriceValue">$1,299.00</span></td></tr>
<tr><td><b><span id="actualPriceValue">$35.65</span></b></td></tr></table>
<span class="crAvgStars"><span name="{asin}"><a><span>4.25 out of 5 stars</span></a></span>&nbsp;(<a>1 customer review</a>)</span>
<span class="crAvgStars"><span name="{asin}">3.0 out of 5 stars</span> (7 customer reviews)</span>
<div id="purchaseSimsData" class="sims">{links}</div>
<div id="productDescription"><p>words</p></div>
</body></html>"""


def page(asin, links="B1,B2,,B3", **swap):
    html = PAGE.format(asin=asin, links=links)
    for old, new in swap.items():
        html = html.replace(old.replace("_", " "), new)
    return html


def extract(spark, rows, profile="default"):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r for r in cr.extract_products(pages, profile).collect()}


def test_default_profile_keeps_quirks(spark):
    many = ",".join(f"L{i}" for i in range(30))
    rows = [
        (1, "http://www.shopfront.example/dp/0000000001", page("0000000001")),
        (2, "http://www.shopfront.example/dp/0000000002?ref=x", page("0000000002")),
        (3, "http://other.example/post", "<html><body><p>No shop here</p></body></html>"),
        (4, "http://www.shopfront.example/dp/B4", page("B4", links="B1,\nB2")),
        (5, "http://www.shopfront.example/dp/B5", page("B5", links="")),
        (6, "http://www.shopfront.example/dp/B6", page("B6", links=many).replace("$1,299.00", "$")),
    ]
    got = extract(spark, rows)
    r = got[1]
    assert r.asin == "0000000001" and r.title == "Tea & Cakes [Book]"
    assert r.maker == "Ann Author and Bo"
    assert r.price == 1.0 and r.rating == 25.0 and r.raters is None
    assert r.links == ["B1", "B2", "", "B3"]
    assert got[2].asin == "0000000002?ref=x" and got[2].rating is None
    foreign = got[3]
    assert (foreign.title, foreign.maker, foreign.price, foreign.rating, foreign.raters) == (None,) * 5
    assert foreign.links == []
    assert got[4].links == []
    assert got[5].links == [""]
    assert got[6].price == 35.65 and got[6].links == [f"L{i}" for i in range(25)]


def test_lenient_profile_repairs_numbers_and_lists(spark):
    rows = [
        (1, "http://www.shopfront.example/dp/0000000001", page("0000000001", links=" B1, B2,,\nB3 ")),
        (2, "http://www.shopfront.example/dp/B2", page("B2", links="")),
    ]
    got = extract(spark, rows, "lenient")
    r = got[1]
    assert r.price == 1299.0 and r.rating == 4.25 and r.raters == 1
    assert r.links == ["B1", "B2", "B3"]
    assert got[2].links == []


def test_dedup_keeps_first_priced(spark):
    items = spark.createDataFrame(
        [(1, "a", None), (2, "a", 5.0), (3, "a", 7.0), (4, "", 1.0), (5, "b", None), (6, "A", 2.0)],
        "item_seq long, asin string, price double",
    )
    got = {r.asin: (r.item_seq, r.price) for r in cr.dedup_products(items).collect()}
    assert got == {"a": (2, 5.0), "": (4, 1.0), "A": (6, 2.0)}


def test_frontier_filters_domain_and_fetched(spark):
    items = spark.createDataFrame([(["B1", "B2", "", "B1"],), ([],), (["B3 "],)], "links array<string>")
    fetched = spark.createDataFrame([("http://www.shopfront.example/dp/B2",)], "url string")
    got = sorted(r.url for r in cr.crawl_frontier(items, fetched).collect())
    base = "http://www.shopfront.example/dp/"
    assert got == [base, base + "B1", base + "B3 "]
    other = cr.crawl_frontier(items, fetched, base_url="http://elsewhere.example/dp/")
    assert other.count() == 0


def test_url_host(spark):
    df = spark.createDataFrame([("HTTP://User@Shop.Example:8080/x",), ("https://a.b/c?d",), ("nope",)], "u string")
    got = [r.h for r in df.select(cr.url_host(F.col("u")).alias("h")).collect()]
    assert got == ["shop.example", "a.b", ""]


def test_profile_of_another_shop(spark):
    page = """<h2><span id="name">Lamp</span></h2><table class="offer"><span id="cost">EUR 12.5</span></table>"""
    pages = spark.createDataFrame([(1, "http://other.example/p/L1", page)], "page_id long, url string, html string")
    shop = cr.Profile(
        selectors=Selectors(title_id="name", product_table_class="offer", actual_price_id="cost"),
        price_pattern=r"EUR ([\d.]+)",
    )
    row = cr.extract_products(pages, shop).first()
    assert (row.asin, row.title, row.price, row.links) == ("L1", "Lamp", 12.5, [])
