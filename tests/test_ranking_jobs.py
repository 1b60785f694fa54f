"""Rank reports per maker, and ranking from stored files."""

from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark
from graphloom.queries import clustering, ranking


def test_top_products_per_maker(spark, sf01, duck):
    assert_same_rows(rows_of_spark(ranking.pagerank_top_k(spark, sf01)), rows_of_duck(duck, ranking.PAGERANK_TOP_K_SQL))


def test_clusters_from_files(spark, tmp_path):
    groups = ("abc", "def")
    lines = [f"{x}\t{y}" for g in groups for x in g for y in g if x != y]
    rows = [("edges/1", n, line) for n, line in enumerate(lines, 1)]
    rows += [("nodes/1", n, f"{x}\tTitle {x}\t\t\t\t") for n, x in enumerate("abcdef", 1)]
    spark.createDataFrame(rows, "path string, line_no long, line string").write.parquet(str(tmp_path / "graph_files.parquet"))
    out = str(tmp_path / "out")
    got = clustering.edge_files_to_clusters(spark, str(tmp_path), out=out).collect()
    assert sorted("".join(i.asin for i in r["items"]) for r in got) == ["abc", "def"]
    assert spark.read.parquet(f"{out}/clusters").count() == 2
