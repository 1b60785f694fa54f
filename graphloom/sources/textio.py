"""Typed reads and checked writes of the headerless tab-separated text files.

Readers take a DataFrame of lines `(path, line_no, line)` -- what
`spark.read.text` gives plus a line number, or the stored `text_lines`
table -- so they work the same on files and on tables.  One trailing CR is
not part of a line, empty lines give no row, missing fields are null, extra
fields are ignored, and a number field is a number only if the whole field
reads as one.

Writers replace the output folder and refuse a value that would break a line
(a tab, CR or LF inside it): the check is one aggregate over the rows before
anything is written, so a refused write leaves no output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions import text as tx


class LineBreakingValue(ValueError):
    """A value holds a tab, CR or LF and cannot be written to a tab-separated line."""


def lines_of_files(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """`(path, line_no, line)` rows of text files, line numbers 1-based within each file.

    Numbering is distributed: each line is tagged with its file, the start
    offset of its input split and a monotonically increasing id, and that
    tagged table is written once (under `folder`, a new run folder by
    default) so the tags are fixed.  Per-split line counts -- one row per
    split -- give each split's offset within its file through a windowed
    running sum over that small table; a line's number is its split's offset
    plus its position in the split.  No file is gathered into one task.
    """
    from pyspark.sql import Window

    from graphloom.plans.rounds import RoundStore
    from graphloom.session import run_folder

    store = RoundStore(spark, folder or run_folder(spark, "lines"))
    tagged = spark.read.text(path).select(
        F.input_file_name().alias("path"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    store.write("tagged", tagged)
    tagged = store.read("tagged")
    splits = tagged.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        F.col("path").alias("_path"),
        F.col("_block").alias("_b"),
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    joined = tagged.join(offsets, (tagged["path"] == offsets["_path"]) & (tagged["_block"] == offsets["_b"]))
    return joined.select(
        "path", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"), "line"
    )


def _split(lines: DataFrame) -> DataFrame:
    clean = lines.select("path", "line_no", tx.strip_cr(F.col("line")).alias("_line"))
    return clean.where(F.col("_line") != "").withColumn("_f", F.split(F.col("_line"), "\t", -1))


def read_nodes(lines: DataFrame) -> DataFrame:
    """Node-file lines as `(path, line_no, asin, title, maker, price, rating, raters)`."""
    f = F.col("_f")
    return _split(lines).select(
        "path",
        "line_no",
        tx.nth_field(f, 1).alias("asin"),
        tx.nth_field(f, 2).alias("title"),
        tx.nth_field(f, 3).alias("maker"),
        tx.parse_double(tx.nth_field(f, 4)).alias("price"),
        tx.parse_double(tx.nth_field(f, 5)).alias("rating"),
        tx.parse_int(tx.nth_field(f, 6)).alias("raters"),
    )


def read_crawl(lines: DataFrame) -> DataFrame:
    """Crawl feed lines as the node fields plus `links array<string>` (null when malformed)."""
    f = F.col("_f")
    return _split(lines).select(
        "path",
        "line_no",
        tx.nth_field(f, 1).alias("asin"),
        tx.nth_field(f, 2).alias("title"),
        tx.nth_field(f, 3).alias("maker"),
        tx.parse_double(tx.nth_field(f, 4)).alias("price"),
        tx.parse_double(tx.nth_field(f, 5)).alias("rating"),
        tx.parse_int(tx.nth_field(f, 6)).alias("raters"),
        tx.parse_links_bag(tx.nth_field(f, 7)).alias("links"),
    )


def read_edges(lines: DataFrame) -> DataFrame:
    """Edge-file lines as `(path, line_no, src, dst)`; further fields are ignored, an empty or missing id is null."""
    f = F.col("_f")
    return _split(lines).select("path", "line_no", tx.nth_field(f, 1).alias("src"), tx.nth_field(f, 2).alias("dst"))


def read_graph(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes, and edges with both ends, of the lines under `nodes/` and `edges/`."""
    edges = read_edges(lines.where(F.col("path").startswith("edges/")))
    nodes = read_nodes(lines.where(F.col("path").startswith("nodes/")))
    return nodes, edges.where("src is not null and dst is not null").select("src", "dst")


def read_clusters(lines: DataFrame) -> DataFrame:
    """Cluster-file lines as `(path, line_no, cluster, size, items)`; size is as written."""
    f = F.col("_f")
    return _split(lines).select(
        "path",
        "line_no",
        tx.nth_field(f, 1).alias("cluster"),
        tx.parse_int(tx.nth_field(f, 2)).alias("size"),
        tx.parse_items_bag(tx.nth_field(f, 3)).alias("items"),
    )


_LINKS_SHAPE = r"^\{(\([^(),{}]*\)(,\([^(),{}]*\))*)?\}\z"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER = r"^[+-]?\d+\z"


def validate_crawl(lines: DataFrame) -> DataFrame:
    """Malformed crawl feed lines with the first rule each breaks.

    Rules in order: 'blank' (empty line), 'fields' (not 7 tab-separated
    fields), 'asin' (empty first field), 'number' (price or rating not a
    decimal number, raters not an integer), 'links' (neither `{}` nor
    `{(x),...}` with no brackets, braces or commas inside an x).  Lines are
    checked with one trailing CR removed and returned as stored.
    """
    line = tx.strip_cr(F.col("line"))
    f = F.split(line, "\t", -1)

    def bad_number(c: Column, pattern: str) -> Column:
        return (c != "") & ~c.rlike(pattern)

    reason = (
        F.when(line == "", "blank")
        .when(F.size(f) != 7, "fields")
        .when(F.get(f, 0) == "", "asin")
        .when(
            bad_number(F.get(f, 3), _DECIMAL) | bad_number(F.get(f, 4), _DECIMAL) | bad_number(F.get(f, 5), _INTEGER),
            "number",
        )
        .when(~F.get(f, 6).rlike(_LINKS_SHAPE), "links")
    )
    return lines.select("path", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def validation_report(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Valid and rejected line counts per path."""
    total = lines.groupBy("path").agg(F.count(F.lit(1)).alias("_lines"))
    bad = rejected.groupBy(F.col("path").alias("_p")).agg(F.count(F.lit(1)).alias("rejected"))
    return total.join(bad, total["path"] == bad["_p"], "left").select(
        "path",
        (F.col("_lines") - F.coalesce("rejected", F.lit(0))).alias("valid"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
    )


def check_writable(df: DataFrame, bad: Column) -> None:
    """Raise `LineBreakingValue` if any row has a value that would break a line."""
    n = df.where(bad).limit(1).count()
    if n:
        raise LineBreakingValue("a value holds a tab, CR or LF; nothing was written")


def write_lines(lines: DataFrame, out: str, line_col: str = "line") -> None:
    """Write one text line per row, replacing `out`."""
    lines.select(F.col(line_col).alias("value")).write.mode("overwrite").text(out)


def write_delimited(df: DataFrame, out: str, fields, keep=(), sep: str = "\t") -> DataFrame:
    """Write the chosen fields of every row as one delimited line, replacing `out`.

    Values are serialized from their types (see `serialize`); a value that
    would break a line fails the write before anything is written.  Returns
    `(*keep, line)` rows.
    """
    check_writable(df, tx.row_breaks_line(df, fields))
    lined = df.select(*keep, tx.delimited_line(df, fields, sep).alias("line"))
    write_lines(lined, out)
    return lined


def write_sound_lines(df: DataFrame, fields, out: str, quarantine: str) -> dict[str, int]:
    """Write the rows that fit on a line to `out` and the others, whole, to the Parquet folder `quarantine`.

    Returns the number of `written` and `quarantined` rows.
    """
    bad = F.coalesce(tx.row_breaks_line(df, fields), F.lit(False))
    write_lines(df.where(~bad).select(tx.delimited_line(df, fields).alias("line")), out)
    df.where(bad).write.mode("overwrite").parquet(quarantine)
    n = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("bad")).first()
    return {"written": n["n"] - n["bad"], "quarantined": n["bad"]}


def node_lines(nodes: DataFrame) -> DataFrame:
    return nodes.select(tx.node_line(nodes).alias("line"))


def write_nodes(nodes: DataFrame, out: str) -> DataFrame:
    """Write the node file (asin, title, maker, price, rating, raters); returns its lines read back."""
    write_delimited(nodes, out, tx.NODE_FIELDS)
    return nodes.sparkSession.read.text(out).select(F.col("value").alias("line"))


def crawl_lines(records: DataFrame, *keep: str) -> DataFrame:
    return records.select(*keep, tx.crawl_line(records).alias("line"))


def crawl_breaks(records: DataFrame) -> Column:
    return tx.row_breaks_line(records, tx.CRAWL_FIELDS)


def write_crawl(records: DataFrame, out: str, *keep: str) -> DataFrame:
    """Write crawl feed lines for every record; returns `(*keep, line)`."""
    return write_delimited(records, out, tx.CRAWL_FIELDS, keep)


def edge_lines(edges: DataFrame) -> DataFrame:
    return edges.select(tx.delimited_line(edges, ("src", "dst")).alias("line"))


def write_edges(edges: DataFrame, out: str) -> None:
    write_delimited(edges, out, ("src", "dst"))


def cluster_lines(clusters: DataFrame) -> DataFrame:
    """`(cluster_id, line)`: id, size and the items bag `{(asin,title),...}` joined by tabs."""
    return clusters.select("cluster_id", tx.delimited_line(clusters, ("cluster_id", "size", "items")).alias("line"))


def write_clusters(clusters: DataFrame, out: str) -> DataFrame:
    """Write the cluster file; fails without output on a line-breaking asin or title."""
    return write_delimited(clusters, out, ("cluster_id", "size", "items"), ("cluster_id",))


def read_files(spark: SparkSession, path: str, kind: str, folder: str | None = None) -> DataFrame:
    """Typed rows of stored text files at `path`: kind is 'nodes', 'crawl', 'edges' or 'clusters'."""
    readers = {"nodes": read_nodes, "crawl": read_crawl, "edges": read_edges, "clusters": read_clusters}
    if kind not in readers:
        raise ValueError(f"kind must be one of {sorted(readers)}")
    return readers[kind](lines_of_files(spark, path, folder=folder))
