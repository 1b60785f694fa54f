"""Graph construction: crawl records to node and edge tables, degrees and transition matrices.

An edge table is `(src, dst)`: directed, unweighted, repeats allowed.  A
transition matrix has col = from (src) and row = to (dst).  Ids are compared
exactly and never cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators import matrix as mx
from graphloom.operators.joins import hot_keys, skew_join

NODE_FIELDS = ("asin", "title", "maker", "price", "rating", "raters")


def nodes_from_records(records: DataFrame) -> DataFrame:
    """The six node attributes of every crawl record, without deduplication."""
    return records.select(*NODE_FIELDS)


def edges_from_records(records: DataFrame, id_col: str = "asin", links_col: str = "links") -> DataFrame:
    """One edge per element of each record's links; an empty or null list gives none.

    Self-links and repeats stay; values are not trimmed.
    """
    return records.select(F.col(id_col).alias("src"), F.explode(links_col).alias("dst"))


def explored_edges(edges: DataFrame, nodes: DataFrame, id_col: str = "asin") -> DataFrame:
    """Edges whose destination is the id of at least one node row.

    A semi-join, so a repeated node id does not repeat edges; a hot
    destination is salted (see `skew_join`).
    """
    ids = nodes.select(F.col(id_col).alias("_id")).distinct()
    return skew_join(edges, ids, "dst", "_id", "left_semi")


def vertex_count(nodes: DataFrame) -> DataFrame:
    """The number of node rows (not distinct ids), as one row `n`."""
    return nodes.groupBy().agg(F.count(F.lit(1)).alias("n"))


def internal_edges(edges: DataFrame) -> DataFrame:
    """Edges with a non-null destination (the node table is not consulted)."""
    return edges.where(F.col("dst").isNotNull())


def in_degree(edges: DataFrame) -> DataFrame:
    """Inbound edge count per destination, repeats and self-loops included.

    `num_inbound_edges` is one more, leaving room for the self-loop that
    `add_self_loops` adds.  The count is partially aggregated, so a hub
    destination costs one partial row per map task.
    """
    return (
        edges.where(F.col("dst").isNotNull())
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
        .withColumn("num_inbound_edges", F.col("in_degree") + 1)
    )


def add_self_loops(edges: DataFrame) -> DataFrame:
    """All edges plus one `(v, v)` per distinct destination v.

    An existing self-loop is not merged (v then has two).  The input is
    expected to have no self-loops; nothing here removes them.
    """
    e = edges.where(F.col("dst").isNotNull()).select("src", "dst")
    loops = e.select("dst").distinct().select(F.col("dst").alias("src"), F.col("dst").alias("dst"))
    return e.unionByName(loops)


def transition_matrix(edges: DataFrame) -> DataFrame:
    """Cell (dst, src) = 1 / outdeg(src) per edge; repeated edges give repeated cells."""
    e = edges.where(F.col("dst").isNotNull())
    return mx.normalize(e.select(F.col("dst").alias("row"), F.col("src").alias("col"), F.lit(1.0).alias("val")), "col")


def transition_matrix_self_loops(edges: DataFrame, degree: str = "in") -> DataFrame:
    """The Markov clustering start matrix: edges plus self-loops, normalized per source.

    V is the set of destinations.  With `degree="in"` (the default) each cell
    (dst, src) of the looped edges with src in V is 1 / (indeg(src) + 1), so a
    column sums to 1 only where in-degree equals out-degree; edges from
    vertices without inbound edges drop out.  `degree="out"` divides by the
    looped out-degree instead, giving a truly column-stochastic matrix.
    """
    looped = add_self_loops(edges)
    indeg = in_degree(edges).select(F.col("id").alias("_v"), F.col("num_inbound_edges").alias("_k"))
    # hot sources of the looped edges are those of the edges (a loop adds one row per key)
    hot = hot_keys(edges.where(F.col("dst").isNotNull()), "src")
    if degree == "in":
        joined = skew_join(looped, indeg, "src", "_v", "inner", hot=hot)
        return joined.select(
            F.col("dst").alias("row"), F.col("src").alias("col"), (F.lit(1.0) / F.col("_k")).alias("val")
        )
    if degree == "out":
        kept = skew_join(looped, indeg.select("_v"), "src", "_v", "left_semi", hot=hot)
        return transition_matrix(kept)
    raise ValueError("degree must be 'in' or 'out'")


def dense_adjacency(vertices: DataFrame, edges: DataFrame, count: int, self_loops: bool = True) -> DataFrame:
    """Full 0/1 rows over columns 1..count for each vertex, row = source.

    Each vertex v gets one cell per c in 1..count: 1.0 where c = v (with
    `self_loops`) or an edge v -> c exists, else 0.0.  Repeated edges collapse
    to 1.0; edges outside 1..count are kept with 1.0.  The output is
    quadratic by definition, so this is for small id ranges.
    """
    v = vertices.select(F.col("id").cast("int").alias("row")).distinct()
    zeros = v.select("row", F.explode(F.sequence(F.lit(1), F.lit(int(count)))).alias("col"), F.lit(0.0).alias("val"))
    ones = edges.select(F.col("src").cast("int").alias("row"), F.col("dst").cast("int").alias("col"), F.lit(1.0).alias("val"))
    ones = ones.join(v, "row", "left_semi")
    parts = zeros.unionByName(ones)
    if self_loops:
        parts = parts.unionByName(v.select("row", F.col("row").alias("col"), F.lit(1.0).alias("val")))
    return parts.groupBy("row", "col").agg(F.max("val").alias("val"))


def edge_faults(edges: DataFrame, nodes: DataFrame, id_col: str = "asin") -> DataFrame:
    """Every edge with `reason`, the first rule that it breaks, or null for a sound one.

    `missing`: no destination; `loop`: both ends are the same id; `unknown`: an end
    has no row in `nodes`.  Repeated edges and node rows are no fault.
    """
    known = nodes.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_src")).distinct()
    rows = skew_join(edges.select("src", "dst"), known, "src", "_src", "left")
    rows = skew_join(rows, known.withColumnRenamed("_src", "_dst"), "dst", "_dst", "left")
    reason = (
        F.when(F.col("dst").isNull(), "missing")
        .when(F.col("src") == F.col("dst"), "loop")
        .when(F.col("_src").isNull() | F.col("_dst").isNull(), "unknown")
    )
    return rows.select("src", "dst", reason.alias("reason"))
