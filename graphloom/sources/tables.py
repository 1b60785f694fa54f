"""Loaders for the stored crawl, graph, matrix and vector tables.

Each table lives as `<root>/<name>.parquet`.  The loaders select only the
columns an operator needs, so Parquet column pruning and filter pushdown reach
the scan (`matrix_cells` and `rank_vectors` are filtered by name at the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def matrix(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Cells `(row, col, val)` of one stored matrix."""
    return (
        table(spark, root, "matrix_cells")
        .where(F.col("matrix") == name)
        .select("row", "col", F.col("val").cast("double").alias("val"))
    )


def vector(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Entries `(i, val)` of one stored rank vector."""
    return (
        table(spark, root, "rank_vectors")
        .where(F.col("vector") == name)
        .select("i", F.col("val").cast("double").alias("val"))
    )


def link_edges(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "link_edges").select("src", "dst")


def product_nodes(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "product_nodes")


def crawl_items(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "crawl_items")


def product_pages(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "product_pages")


def text_lines(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Lines of the stored text files whose path starts with `prefix`."""
    return table(spark, root, "text_lines").where(F.col("path").startswith(prefix))


def start_urls(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "start_urls")
