"""Tab-separated readers and writers: round trips, malformed lines, refused values.

Lines below are made up for the test, including the deliberately broken ones.
"""

import pytest

from graphloom.sources import textio

NODE_SCHEMA = "asin string, title string, maker string, price double, rating double, raters int"


def lines(spark, rows, prefix):
    return spark.createDataFrame(
        [(f"{prefix}/part-0", i + 1, line) for i, line in enumerate(rows)], "path string, line_no long, line string"
    )


def test_node_file_round_trip(spark, tmp_path):
    nodes = spark.createDataFrame(
        [("0012345678", " Ödön & Co (2nd): \"x\"", "M", 12.49, 4.0, 3), ("B000A1B2C3", None, "", None, 1e7, None),
         ("00123456X", "t", "m", 0.0001, 25.0, 2147483647)],
        NODE_SCHEMA,
    )
    out = str(tmp_path / "nodes")
    written = sorted(r.line for r in textio.write_nodes(nodes, out).collect())
    assert "0012345678\t Ödön & Co (2nd): \"x\"\tM\t12.49\t4.0\t3" in written
    assert "B000A1B2C3\t\t\t\t10000000.0\t" in written
    assert "00123456X\tt\tm\t0.0001\t25.0\t2147483647" in written
    back = textio.read_files(spark, out, "nodes")
    got = sorted(tuple(r)[2:] for r in back.collect())
    want = sorted((a, t, m or None, p, r, k) for a, t, m, p, r, k in nodes.collect())
    assert got == want


def test_writer_refuses_line_breaking_values(spark, tmp_path):
    nodes = spark.createDataFrame([("a", "bad\ttitle", "m", 1.0, 1.0, 1)], NODE_SCHEMA)
    out = tmp_path / "refused"
    with pytest.raises(textio.LineBreakingValue):
        textio.write_nodes(nodes, str(out))
    assert not out.exists()


def test_crawl_reader_parses_bags_and_bad_lines(spark):
    rows = [
        "a\tT\tM\t1.5\t4\t10\t{(b),(c),()}\r",
        "",
        "d\tT\tM\t$1\t4.0\tx\t{}",
        "e\tT\tM\t\t\t\t{(b)",
        "f\tT",
        "g\tT\tM\t2\t3\t4\t{()}\textra",
    ]
    got = {r.asin: r for r in textio.read_crawl(lines(spark, rows, "crawl")).collect()}
    assert set(got) == {"a", "d", "e", "f", "g"}
    assert got["a"].links == ["b", "c", ""] and got["a"].rating == 4.0 and got["a"].raters == 10
    assert got["d"].price is None and got["d"].raters is None and got["d"].links == []
    assert got["e"].links is None and got["e"].price is None
    assert got["f"].maker is None and got["f"].links is None
    assert got["g"].links == [""]


def test_validation_reasons(spark):
    rows = ["", "a\tb", "\tT\tM\t1\t1\t1\t{}", "a\tT\tM\t1,5\t1\t1\t{}", "a\tT\tM\t1\t1\t1\t{(x,y)}",
            "a\tT\tM\t1\t1\t1\t{(x),(y)}\r"]
    got = {r.line_no: r.reason for r in textio.validate_crawl(lines(spark, rows, "crawl")).collect()}
    assert got == {1: "blank", 2: "fields", 3: "asin", 4: "number", 5: "links"}


def test_cluster_file_round_trip(spark, tmp_path):
    clusters = spark.createDataFrame(
        [(1, 2, [("a", "T, with (brackets)"), ("b", None)]), (5, 0, [])],
        "cluster_id long, size long, items array<struct<asin:string,title:string>>",
    )
    out = str(tmp_path / "clusters")
    lined = {r.cluster_id: r.line for r in textio.write_clusters(clusters, out).collect()}
    assert lined == {1: "1\t2\t{(a,T, with (brackets)),(b,)}", 5: "5\t0\t{}"}
    back = {r.cluster: r for r in textio.read_clusters(textio.lines_of_files(spark, out)).collect()}
    assert [tuple(i) for i in back["1"].items] == [("a", "T, with (brackets)"), ("b", "")]
    assert back["5"].items == [] and back["1"].size == 2


def test_feed_line_format(spark):
    items = spark.createDataFrame(
        [(1, "a", "T", None, 12.5, 1.0, 3, ["x", ""]), (2, "b", None, "M", None, None, None, [])],
        "item_seq long, asin string, title string, maker string, price double, rating double, raters int, links array<string>",
    )
    got = {r.item_seq: r.line for r in textio.crawl_lines(items, "item_seq").collect()}
    assert got == {1: "a\tT\t\t12.5\t1.0\t3\t{(x),()}", 2: "b\t\tM\t\t\t\t{}"}


ITEM_SCHEMA = ("item_seq long, asin string, title string, maker string, price double, rating double, "
               "raters int, links array<string>, crawled_at timestamp")


def _write_batch(spark, folder, k, rows):
    spark.createDataFrame(rows, ITEM_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch{k}")


def test_line_numbers_of_split_files(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    texts = {"a.txt": [f"line {i}" for i in range(1, 2001)], "b.txt": ["x", "", "y"]}
    for name, rows in texts.items():
        (folder / name).write_text("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = textio.lines_of_files(spark, str(folder), folder=str(tmp_path / "work")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r.path.rsplit("/", 1)[-1], {})[r.line_no] = r.line
    for name, rows in texts.items():
        assert by_file[name] == {i + 1: line for i, line in enumerate(rows)}


def test_serializer_covers_tuples_maps_and_nested_bags(spark, tmp_path):
    from pyspark.sql import functions as F

    from graphloom.functions import text as tx

    df = spark.createDataFrame(
        [(1, {"k": 2.5}, ("a", 3), [("x", [1, 2])], None)],
        "id long, m map<string,double>, t struct<s:string,n:int>, "
        "b array<struct<s:string,l:array<int>>>, z string",
    )
    line = df.select(tx.delimited_line(df, ["id", "m", "t", "b", "z"]).alias("line")).first().line
    assert line == "1\t[k#2.5]\t(a,3)\t{(x,{(1),(2)})}\t"
    bad = df.withColumn("m", F.create_map(F.lit("k\tey"), F.lit(1.0)))
    with pytest.raises(textio.LineBreakingValue):
        textio.write_delimited(bad, str(tmp_path / "never"), ["id", "m"])


def test_only_one_trailing_cr_is_removed(spark):
    rows = ["a\tT\tM\t1\t1\t1\t{}\r\r", "b\tT\tM\t1\t1\t1\t{}\r"]
    got = {r.asin: r.links for r in textio.read_crawl(lines(spark, rows, "crawl")).collect()}
    assert got == {"a": None, "b": []}
