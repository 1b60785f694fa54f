"""Configured page fields, and clusters as flat rows that are numbered without lists."""

import random

import pytest

from graphloom.functions.html import PageField
from graphloom.operators import clusters
from graphloom.operators.crawl import extract_fields, extract_products


def test_fields_come_from_the_first_fitting_element(spark):
    page = (
        "<TITLE> A &amp; B </TITLE><p class=x>no</p><div ID='Main'>wrong case</div>"
        "<div id='main' id='other'> one<br>two <b\n a='>'>three</b> ref=12 ref=34</div><div id='main'>later</div>"
        "<h2></h2><section data-a='1'><h3>open"
    )
    pages = spark.createDataFrame([(1, page, 0), (2, None, 0), (3, "", 0)], "page_id long, html string, field int")
    fields = [
        PageField("title", "title"),
        PageField("main", "DIV", "ID", "main"),
        PageField("number", "div", "id", "main", r"ref=(\d+)"),
        PageField("nothing", "div", "id", "main", r"ref=(x+)"),
        PageField("empty", "h2"),
        PageField("open", "section", "data-a", "1"),
        PageField("absent", "table"),
    ]
    got = {(r.page_id, r.field): r.value for r in extract_fields(pages, fields).collect()}
    first = {name: got[1, name] for name in (f.name for f in fields)}
    assert first.pop("main").startswith("onetwo ")
    assert first == {"title": "A & B", "number": "12", "nothing": None, "empty": "", "open": "open", "absent": None}
    assert len(got) == 21 and {v for (page_id, _), v in got.items() if page_id > 1} == {None}
    with pytest.raises(ValueError):
        extract_fields(pages, fields[:1] * 2)


def test_members_are_numbered_as_lists_would_be(spark):
    rng = random.Random(6)
    ids = [f"m{n:02d}" for n in range(40)]
    rows = {f"r{k}": sorted(rng.sample(ids, rng.randint(1, 40))) for k in range(30)}
    rows |= {f"p{k}": ids[:k] for k in range(1, 40)}  # every prefix of one long cluster
    rows |= {"twin": ids[:20], "again": ids[:7] + ids[6:7]}  # a whole copy, and a repeated cell
    m = spark.createDataFrame([(r, c, 1.0) for r, cs in rows.items() for c in cs], "row string, col string, val double")
    want = {tuple(r) for r in clusters.members(clusters.number(clusters.extract(m))).collect()}
    for piece in (2, 3, 64):
        got = clusters.numbered_members(m, piece=piece).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert clusters.numbered_members(m.limit(0)).count() == 0


def test_pages_are_not_held_by_the_thousand(spark, capsys):
    """Arrow batches hold thousands of pages at once, however long; both extractions read small batches."""
    pages = spark.createDataFrame([(1, "u/1", "<h1>a</h1>")], "page_id long, url string, html string")
    for rows in (extract_fields(pages, [PageField("heading", "h1")]), extract_products(pages)):
        rows.explain()
        plan = capsys.readouterr().out
        assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
