"""Reruns in a used folder, odd field ends, and records that do not fit on a line."""

from graphloom.functions.html import locate
from graphloom.functions import text as tx
from graphloom.sources import textio
from pyspark.sql import functions as F


def edges_df(spark, pairs):
    return spark.createDataFrame([tuple(map(str, p)) for p in pairs], "src string, dst string")


def test_fields_that_end_in_a_carriage_return_are_not_numbers_or_bags(spark):
    df = spark.createDataFrame([("3", "{(b)}"), ("3\r", "{(b)}\r"), ("3\n", "{(b)}\n")], "n string, bag string")
    got = df.select(tx.parse_int(F.col("n")), tx.parse_double(F.col("n")), tx.parse_links_bag(F.col("bag"))).collect()
    assert [tuple(r) for r in got] == [(3, 3.0, ["b"]), (None, None, None), (None, None, None)]


def test_rows_that_do_not_fit_on_a_line_are_kept_apart(spark, tmp_path):
    df = spark.createDataFrame([("a", "b"), ("c\r", "d"), (None, "e")], "src string, dst string")
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    assert textio.write_sound_lines(df, ("src", "dst"), out, bad) == {"written": 2, "quarantined": 1}
    assert sorted(r[0] for r in spark.read.text(out).collect()) == ["\te", "a\tb"]
    assert [tuple(r) for r in spark.read.parquet(bad).collect()] == [("c\r", "d")]


def test_one_element_can_be_maker_and_rating_and_tags_may_span_lines():
    page = (
        '<div class="buying"><h1 class="parseasinTitle"><span id="btAsinTitle">Red <b\nclass="x">Shoe</b></span></h1>'
        '<span class="crAvgStars">Acme</span></div>'
    )
    found = locate(page, "B1")
    assert (found["title"], found["maker"]) == ("Red Shoe", "Acme")
    assert found["stars_src"].startswith("<span")
