"""Clusters read off a clustering matrix, numbered, filtered, labelled and summarized.

Each matrix row's sorted column ids form a cluster and identical member lists
merge; clusters may overlap or nest.  Numbering follows the member lists'
order (element by element, a proper prefix first), so results repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.joins import skew_join
from graphloom.plans.rounds import RoundStore
from graphloom.session import run_folder


def extract(m: DataFrame) -> DataFrame:
    """Distinct sorted member lists, one per matrix row (values are ignored).

    A repeated coordinate repeats the member.
    """
    return (
        m.groupBy("row")
        .agg(F.sort_array(F.collect_list("col")).alias("members"))
        .select("members")
        .distinct()
    )


def _in_order(df: DataFrame, by: list[str], store: RoundStore, name: str) -> DataFrame:
    """`df` with `_n`, each row's place from 0 in the order of the columns `by`.

    A range-partitioned sort tags each row with `monotonically_increasing_id`
    (partition index in the high bits, position in the low bits); that tagged
    table is written once so the places are fixed, then per-partition counts (one
    row per partition, a bounded table) give each partition's offset.  No step
    puts all rows in one task.
    """
    store.write(name, df.orderBy(*by).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = store.read(name).withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["_rows"]
    off = df.sparkSession.createDataFrame(offsets, "_part long, _offset long")
    placed = tagged.join(F.broadcast(off), "_part").withColumn("_n", F.col("_offset") + F.col("_pos"))
    return placed.select(*df.columns, "_n")


def number(clusters: DataFrame, folder: str | None = None) -> DataFrame:
    """Number clusters 1..K in ascending order of their member lists, by a distributed sort."""
    store = RoundStore(clusters.sparkSession, folder or run_folder(clusters.sparkSession, "numbering"))
    placed = _in_order(clusters.select("members"), ["members"], store, "tagged")
    return placed.select((F.col("_n") + 1).alias("cluster_id"), "members")


def numbered_members(m: DataFrame, folder: str | None = None, piece: int = 64) -> DataFrame:
    """Flat `(cluster_id, asin)` rows of a matrix's clusters, numbered as `number(extract(m))` does.

    No list grows with a cluster.  The sorted members of a matrix row are cut into
    pieces of at most `piece`; each piece is replaced by its place among all
    pieces, which keeps their order, and the places are cut into pieces again
    until every row has one left.  Rows with equal last pieces are the same cluster.
    """
    store = RoundStore(m.sparkSession, folder or run_folder(m.sparkSession, "members"))
    cells = _in_order(m.select("row", "col"), ["row", "col"], store, "cells")
    first = cells.groupBy(F.col("row").alias("_row")).agg(F.min("_n").alias("_first"))
    rest = skew_join(cells, first, "row", "_row").select("row", (F.col("_n") - F.col("_first")).alias("at"), F.col("col").alias("of"))
    level = 0
    while True:
        pieces = rest.groupBy("row", F.floor(F.col("at") / piece).alias("at")).agg(
            F.sort_array(F.collect_list(F.struct("at", "of"))).getField("of").alias("members")
        )
        store.write(f"pieces-{level}", pieces)
        pieces = store.read(f"pieces-{level}")
        if not (pieces.agg(F.max("at")).first()[0] or 0):
            break
        places = _in_order(pieces.select("members").distinct(), ["members"], store, f"places-{level}")
        rest = pieces.join(places, "members").select("row", "at", F.col("_n").alias("of"))
        level += 1
    distinct = pieces.groupBy("members").agg(F.min("row").alias("_row"))
    numbers = _in_order(distinct, ["members"], store, "clusters").select("_row", (F.col("_n") + 1).alias("cluster_id"))
    return skew_join(cells.select("row", "col"), numbers, "row", "_row").select("cluster_id", F.col("col").alias("asin")).distinct()


def with_size(numbered: DataFrame, min_size: int = 3) -> DataFrame:
    """Add the size (members, repeats counted) and keep clusters with size >= min_size.

    Numbers keep their gaps.
    """
    return numbered.select("cluster_id", F.size("members").cast("long").alias("size"), "members").where(
        F.col("size") >= min_size
    )


def members(numbered: DataFrame) -> DataFrame:
    """Flat `(cluster_id, asin)` rows, one per distinct member of each cluster."""
    return numbered.select("cluster_id", F.explode("members").alias("asin")).distinct()


def label(clusters: DataFrame, nodes: DataFrame, id_col: str = "asin", title_col: str = "title") -> DataFrame:
    """Attach titles and recount sizes after the join.

    Every member meets every node row with that id (a repeated node row gives
    two items, a member without one gives none).  Items are sorted by id,
    then title with nulls first; size is the item count, so it can fall below
    the filter's minimum.  Clusters without items drop out.
    """
    flat = clusters.select("cluster_id", F.explode("members").alias("_m"))
    titles = nodes.select(F.col(id_col).alias("_id"), F.col(title_col).alias("_t"))
    items = flat.join(titles, flat["_m"] == titles["_id"], "inner")
    return items.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.sort_array(F.collect_list(F.struct(F.col("_m").alias("asin"), F.col("_t").alias("title")))).alias("items"),
    )


def labelled_members(clusters: DataFrame, nodes: DataFrame, id_col: str = "asin") -> DataFrame:
    """Distinct `(cluster_id, asin)` rows of the members that have a node row, as `label` keeps them."""
    known = nodes.select(F.col(id_col).alias("_id")).distinct()
    return skew_join(members(clusters), known, "asin", "_id", "left_semi")


def overlaps(member_rows: DataFrame) -> DataFrame:
    """Pairs of clusters with common members: cluster_a < cluster_b, and how many members they share.

    `member_rows` holds distinct `(cluster_id, asin)` rows.  They are joined
    on the member, an index from members to clusters, so clusters without a
    common member never meet.  A member of very many clusters is salted.
    """
    left = member_rows.select(F.col("cluster_id").alias("cluster_a"), F.col("asin").alias("_a"))
    right = member_rows.select(F.col("cluster_id").alias("cluster_b"), F.col("asin").alias("_b"))
    pairs = skew_join(left, right, "_a", "_b").where("cluster_a < cluster_b")
    return pairs.groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("shared"))


def leaders(member_rows: DataFrame, ranks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each cluster's total rank and its highest-ranked member, whose title names the cluster.

    `member_rows` holds distinct `(cluster_id, asin)` rows and `ranks` one
    `(i, val)` row per ranked id.  Returns cluster_id, members, ranked (members
    with a rank), total_rank (the sum of their shares of all ranks), leader (the
    smallest id on a tie) and title (the smallest of the leader's titles).
    Without a ranked member the last three are null.
    """
    known = ranks.where("val is not null").select(F.col("i").alias("_i"), "val")
    total = known.agg(F.sum("val")).first()[0]
    share = F.try_divide(F.col("val"), F.lit(total).cast("double"))
    best_first = F.struct(-F.col("val"), F.col("asin"))
    summed = (
        skew_join(member_rows, known, "asin", "_i", "left")
        .groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count("val").alias("ranked"),
            F.sum(share).alias("total_rank"),
            F.min_by("asin", F.when(F.col("val").isNotNull(), best_first)).alias("leader"),
        )
    )
    titles = nodes.groupBy(F.col("asin").alias("_t")).agg(F.min("title").alias("title"))
    return skew_join(summed, titles, "leader", "_t", "left").drop("_t")


def size_quantiles(sizes: DataFrame, size_col: str = "size") -> DataFrame:
    """Cluster count, minimum, exact quartiles and maximum of the sizes.

    A quartile q is the smallest size s with at least q of the clusters at or
    below s (a discrete percentile).  With no cluster: count 0, others null.
    """
    s = sizes.select(F.col(size_col).cast("long").alias("s"))
    q = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY s)").cast("long") for p in (0.25, 0.5, 0.75)]
    return s.agg(
        F.count("s").alias("clusters"),
        F.min("s").alias("min_size"),
        q[0].alias("q25"),
        q[1].alias("median"),
        q[2].alias("q75"),
        F.max("s").alias("max_size"),
    )


def size_quantiles_approx(sizes: DataFrame, size_col: str = "size", accuracy: int = 10_000) -> DataFrame:
    """Count, exact min and max, and sketch-based quartiles (rank error about 1/accuracy)."""
    s = sizes.select(F.col(size_col).cast("long").alias("s"))
    qs = F.percentile_approx("s", [0.25, 0.5, 0.75], accuracy)
    return s.agg(
        F.count("s").alias("clusters"),
        F.min("s").alias("min_size"),
        qs.alias("_q"),
        F.max("s").alias("max_size"),
    ).select(
        "clusters",
        "min_size",
        F.col("_q")[0].cast("long").alias("q25"),
        F.col("_q")[1].cast("long").alias("median"),
        F.col("_q")[2].cast("long").alias("q75"),
        "max_size",
    )


def size_mean(sizes: DataFrame, size_col: str = "size") -> DataFrame:
    """Cluster count and mean size (null with no cluster)."""
    return sizes.agg(F.count(size_col).alias("clusters"), F.avg(size_col).cast("double").alias("mean_size"))


def inner_links(member_rows: DataFrame, links: DataFrame) -> DataFrame:
    """`(cluster_id, src, dst, n)`: the links with both ends in a cluster.

    `member_rows` holds distinct `(cluster_id, asin)` rows and `links` distinct
    `(src, dst, n)` ones, n being how often the link is stored.
    """
    starts = member_rows.select("cluster_id", F.col("asin").alias("_s"))
    left = skew_join(links, starts, "src", "_s").select("src", "dst", "n", F.struct("cluster_id", "dst").alias("_end"))
    ends = member_rows.select(F.struct("cluster_id", F.col("asin").alias("dst")).alias("_member"))
    return skew_join(left, ends, "_end", "_member", "left_semi").select("_end.cluster_id", "src", "dst", "n")


def quality(member_rows: DataFrame, links: DataFrame, inner: DataFrame) -> DataFrame:
    """How many links stay inside each cluster and how many cross its border.

    Takes the rows of `inner_links` with its arguments.  What leaves a cluster is
    what its members link to in all, less what stays inside, so the links are
    summed per id before they meet the clusters.  Cohesion is the inner links'
    share of all links that touch the cluster, null without any.
    """
    given = links.groupBy(F.col("src").alias("_id")).agg(F.sum("n").alias("given"), F.lit(0).cast("long").alias("taken"))
    taken = links.groupBy(F.col("dst").alias("_id")).agg(F.lit(0).cast("long").alias("given"), F.sum("n").alias("taken"))
    degrees = given.union(taken).groupBy("_id").agg(F.sum("given").alias("given"), F.sum("taken").alias("taken"))
    sums = (
        skew_join(member_rows, degrees, "asin", "_id", "left")
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("members"), F.sum("given").alias("given"), F.sum("taken").alias("taken"))
    )
    inside = inner.groupBy(F.col("cluster_id").alias("_c")).agg(F.sum("n").alias("inner"))
    stay = F.coalesce("inner", F.lit(0))
    leaving, entering = F.coalesce("given", F.lit(0)) - stay, F.coalesce("taken", F.lit(0)) - stay
    return sums.join(inside, F.col("cluster_id") == F.col("_c"), "left").select(
        "cluster_id",
        "members",
        stay.alias("inner_links"),
        leaving.alias("leaving"),
        entering.alias("entering"),
        F.try_divide(stay.cast("double"), (stay + leaving + entering).cast("double")).alias("cohesion"),
    )


def track(member_rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """The earlier cluster that each cluster continues: the one most similar by common members.

    Both sides hold distinct member rows: `(cluster_id, asin)` and
    `(previous, asin)`.  Similarity is the number of shared members over that of
    both clusters together; the smallest `previous` wins a tie.  A cluster
    that shares no member with an earlier one has previous null, shared and similarity 0.
    """
    new = member_rows.select("cluster_id", F.col("asin").alias("_a"))
    old = earlier.select("previous", F.col("asin").alias("_b"))
    shared = skew_join(new, old, "_a", "_b").groupBy("cluster_id", "previous").agg(F.count(F.lit(1)).alias("shared"))
    sizes = member_rows.groupBy(F.col("cluster_id").alias("_new")).agg(F.count(F.lit(1)).alias("members"))
    old_sizes = earlier.groupBy(F.col("previous").alias("_old")).agg(F.count(F.lit(1)).alias("_old_members"))
    pairs = skew_join(shared, old_sizes, "previous", "_old").join(sizes, F.col("cluster_id") == F.col("_new"))
    similarity = F.col("shared") / (F.col("members") + F.col("_old_members") - F.col("shared"))
    best = (
        pairs.withColumn("similarity", similarity)
        .groupBy("cluster_id")
        .agg(F.min_by(F.struct("previous", "shared", "similarity"), F.struct(-F.col("similarity"), "previous")).alias("best"))
    )
    return sizes.join(best, F.col("_new") == F.col("cluster_id"), "left").select(
        F.col("_new").alias("cluster_id"),
        "members",
        F.col("best.previous").alias("previous"),
        F.coalesce("best.shared", F.lit(0)).alias("shared"),
        F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
    )
