"""Markov clustering jobs and cluster read-outs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import clusters as cl
from graphloom.plans import mcl as mc
from graphloom.plans.rounds import RoundStore
from graphloom.session import run_folder
from graphloom.sources import tables as tb
from graphloom.sources import textio


def _numbered(spark: SparkSession, root: str) -> DataFrame:
    return cl.number(cl.extract(tb.matrix(spark, root, "mcl_result")))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return cl.label(cl.with_size(_numbered(spark, root), 3), tb.product_nodes(spark, root))


def clusters_job(
    edges: DataFrame, nodes: DataFrame, out: str, *, min_size: int = 3, stats: str = "quantiles", **options
) -> tuple[DataFrame, mc.MclRun]:
    """MCL, then numbered, filtered, labelled clusters written to `out/clusters`.

    Size statistics go to `out/stats` and the round history (cells per
    round, why the run stopped) to `out/history`.
    """
    run = mc.mcl(edges, **{"folder": f"{out}/rounds", **options})
    numbered = cl.number(cl.extract(run.rows_of_members), folder=f"{out}/numbering")
    labelled = cl.label(cl.with_size(numbered, min_size), nodes)
    labelled.write.mode("overwrite").parquet(f"{out}/clusters")
    table = edges.sparkSession.read.parquet(f"{out}/clusters")
    summary = cl.size_quantiles(table) if stats == "quantiles" else cl.size_mean(table)
    summary.write.mode("overwrite").parquet(f"{out}/stats")
    run.history_frame().write.mode("overwrite").parquet(f"{out}/history")
    return table, run


def mcl(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    inflation: float = 1.5,
    epsilon: float = 0.01,
    min_size: int = 3,
) -> DataFrame:
    """Flagship Markov clustering: cell-count stop rule, clusters of size >= 3, titled.

    The table goes to `<out>/clusters`; a run stopped early resumes when it is given the same `out`.
    """
    table, _ = clusters_job(
        tb.link_edges(spark, root),
        tb.product_nodes(spark, root),
        out or run_folder(spark, "mcl"),
        min_size=min_size,
        inflation=inflation,
        epsilon=epsilon,
    )
    return table


def edge_files_to_clusters(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    inflation: float = 1.5,
    epsilon: float = 0.01,
    min_size: int = 3,
) -> DataFrame:
    """The clustering job from stored node and edge files: titled clusters, also written to `<out>/clusters`."""
    nodes, edges = textio.read_graph(tb.table(spark, root, "graph_files"))
    out = out or run_folder(spark, "edge-files-clusters")
    table, _ = clusters_job(edges, nodes, out, min_size=min_size, inflation=inflation, epsilon=epsilon)
    return table


def mcl_inflation_sweep(
    spark: SparkSession, root: str, inflations: tuple[float, ...] = (1.5, 1.75, 2.0), out: str | None = None
) -> DataFrame:
    """The clustering job at several inflations: rounds run, and the number and sizes of the clusters.

    All runs start from one stored expansion; each run's clusters are in `<out>/<inflation>/clusters`.
    """
    edges, nodes = tb.link_edges(spark, root), tb.product_nodes(spark, root)
    out = out or run_folder(spark, "mcl-sweep")
    start = mc.prepare(edges, folder=f"{out}/rounds")
    rows = []
    for inflation in inflations:
        folder = f"{out}/{float(inflation)!r}"
        _, run = clusters_job(edges, nodes, folder, inflation=inflation, start=start)
        rows.append((float(inflation), run.iterations, *spark.read.parquet(f"{folder}/stats").first()))
    sizes = "clusters long, min_size long, q25 long, median long, q75 long, max_size long"
    return spark.createDataFrame(rows, f"inflation double, rounds int, {sizes}")


def mcl_convergence_residual(spark: SparkSession, root: str) -> DataFrame:
    """How much each round of the flagship run still changed the matrix."""
    return mc.residuals(mc.mcl(tb.link_edges(spark, root)))


def mcl_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Exactly ten MCL rounds, no size filter, titled clusters and their mean size."""
    table, _ = clusters_job(
        tb.link_edges(spark, root),
        tb.product_nodes(spark, root),
        run_folder(spark, "mcl-fixed"),
        min_size=0,
        stats="mean",
        max_iter=10,
        cell_ratio=None,
    )
    return table


def mcl_regularized(spark: SparkSession, root: str) -> DataFrame:
    """Seven regularized MCL rounds, then every distinct cluster, numbered."""
    run = mc.mcl(tb.link_edges(spark, root), regularized=True, max_iter=7, cell_ratio=None)
    return cl.with_size(cl.number(cl.extract(run.rows_of_members)), 0)


def mcl_regularized_step(spark: SparkSession, root: str) -> DataFrame:
    """The second regularized MCL round (the first equals a plain round)."""
    run = mc.mcl(tb.link_edges(spark, root), regularized=True, max_iter=2, cell_ratio=None)
    return run.matrix


def mcl_round_history(spark: SparkSession, root: str) -> DataFrame:
    """Cell counts of M0 and every round of the flagship run, with the stop reason."""
    return mc.mcl(tb.link_edges(spark, root)).history_frame()


def mcl_lost_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Vertices whose column the flagship run wiped out."""
    return mc.lost_vertices(mc.mcl(tb.link_edges(spark, root)))


def mcl_step(spark: SparkSession, root: str) -> DataFrame:
    """One MCL round on the stored mid-run matrix; the new matrix and its cell count are stored."""
    store = RoundStore(spark, run_folder(spark, "mcl-step"))
    cells = store.save_round(1, mc.step(tb.matrix(spark, root, "mcl_round_3"), normalize_method="join"))["rows"]
    store.write("report", spark.createDataFrame([(cells,)], "cells long"))
    return store.load_round(1)


def extract_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sorted member lists of the stored final clustering matrix."""
    return cl.extract(tb.matrix(spark, root, "mcl_result"))


def number_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters numbered 1..K in member-list order."""
    return _numbered(spark, root)


def filter_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Numbered clusters with at least three members."""
    return cl.with_size(_numbered(spark, root), 3)


def cluster_members(spark: SparkSession, root: str) -> DataFrame:
    """Numbered clusters as flat (cluster_id, asin) rows, whatever their size."""
    return cl.numbered_members(tb.matrix(spark, root, "mcl_result"))


def label_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Kept clusters with titles, sizes recounted; table and statistics written."""
    out = run_folder(spark, "label-clusters")
    _labelled(spark, root).write.mode("overwrite").parquet(f"{out}/clusters")
    table = spark.read.parquet(f"{out}/clusters")
    cl.size_quantiles(table).write.mode("overwrite").parquet(f"{out}/stats")
    return table


def _labelled_members(spark: SparkSession, root: str) -> DataFrame:
    return cl.labelled_members(cl.with_size(_numbered(spark, root), 3), tb.product_nodes(spark, root))


def cluster_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of labelled clusters that share members, to see which ones nest or overlap."""
    return cl.overlaps(_labelled_members(spark, root))


def cluster_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled cluster with its total PageRank and the product that can serve as its name."""
    ranks = tb.vector(spark, root, "iteration_3")
    return cl.leaders(_labelled_members(spark, root), ranks, tb.product_nodes(spark, root))


def cluster_quality(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How well the clusters fit their graph: links inside each one and across its border.

    `<out>/report` holds the number of links, of those inside at least one cluster, and their share.
    """
    store = RoundStore(spark, out or run_folder(spark, "cluster-quality"))
    edges = tb.link_edges(spark, root).where("dst is not null and dst != src")
    store.write("links", edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    store.write("members", cl.members(cl.with_size(_numbered(spark, root), 3)))
    links, members = store.read("links"), store.read("members")
    store.write("inner", cl.inner_links(members, links))
    inner = store.read("inner")
    covered = inner.select("src", "dst", "n").distinct().agg(F.coalesce(F.sum("n"), F.lit(0)).alias("inside"))
    total = links.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("links")).first()[0]
    report = covered.select(F.lit(total).alias("links"), "inside", F.try_divide("inside", F.lit(total)).alias("share"))
    store.write("report", report)
    return cl.quality(members, links, inner)


def cluster_tracking(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of the stored cluster files that each labelled cluster continues, since numbers shift between runs."""
    earlier = textio.read_clusters(tb.text_lines(spark, root, "clusters/")).where(F.col("cluster").isNotNull())
    members = earlier.select(F.col("cluster").alias("previous"), F.explode("items.asin").alias("asin")).distinct()
    return cl.track(_labelled_members(spark, root), members)


def cluster_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Count, minimum, quartiles and maximum of the labelled cluster sizes."""
    return cl.size_quantiles(_labelled(spark, root))


def cluster_size_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Count and sketch-based quartiles of the labelled cluster sizes."""
    return cl.size_quantiles_approx(_labelled(spark, root))


def cluster_size_mean(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean of the labelled cluster sizes."""
    return cl.size_mean(_labelled(spark, root))


def cluster_stats(spark: SparkSession, root: str) -> DataFrame:
    """Approximate size quartiles of the stored cluster files (sizes as written)."""
    sizes = textio.read_clusters(tb.text_lines(spark, root, "clusters/")).where(F.col("size").isNotNull())
    return cl.size_quantiles_approx(sizes).drop("clusters")


def write_cluster_file(spark: SparkSession, root: str) -> DataFrame:
    """Labelled clusters written as cluster-file lines; returns (cluster_id, line)."""
    out = run_folder(spark, "cluster-file")
    return textio.write_clusters(_labelled(spark, root), out)



# Oracle SQL (DuckDB, tables registered as views under their names) stating what each query returns; the tests compare with it.

_CLUSTERS = """(SELECT DISTINCT list(col ORDER BY col) AS members
  FROM matrix_cells WHERE matrix = 'mcl_result' GROUP BY "row")"""

_NUMBERED = f"""(SELECT row_number() OVER (ORDER BY members) AS cluster_id, members FROM {_CLUSTERS})"""

_FILTERED = f"""(SELECT cluster_id, len(members) AS size, members FROM {_NUMBERED} WHERE len(members) >= 3)"""


def labelled_sql(filtered: str) -> str:
    """SQL of the labelled clusters of a (cluster_id, size, members) relation."""
    return f"""(SELECT x.cluster_id, count(*) AS size,
       list({{'asin': x.asin, 'title': n.title}} ORDER BY x.asin, n.title NULLS FIRST) AS items
  FROM (SELECT cluster_id, unnest(members) AS asin FROM {filtered}) x
  JOIN product_nodes n ON n.asin = x.asin GROUP BY x.cluster_id)"""


def quantiles_sql(sizes: str, with_count: bool = True) -> str:
    """Count, min, discrete quartiles (rank ceil(q n)) and max of a relation with a `size` column."""
    count = "count(*) AS clusters, " if with_count else ""
    return f"""
WITH s AS (SELECT size, row_number() OVER (ORDER BY size) AS rk, count(*) OVER () AS n FROM {sizes})
SELECT {count}min(size) AS min_size,
       min(size) FILTER (WHERE rk >= ceil(0.25 * n)) AS q25,
       min(size) FILTER (WHERE rk >= ceil(0.5 * n)) AS median,
       min(size) FILTER (WHERE rk >= ceil(0.75 * n)) AS q75,
       max(size) AS max_size
FROM s
"""


EXTRACT_CLUSTERS_SQL = f"SELECT members FROM {_CLUSTERS}"

NUMBER_CLUSTERS_SQL = f"SELECT cluster_id, members FROM {_NUMBERED}"

FILTER_CLUSTERS_SQL = f"SELECT cluster_id, size, members FROM {_FILTERED}"

CLUSTER_MEMBERS_SQL = f"SELECT DISTINCT cluster_id, unnest(members) AS asin FROM {_NUMBERED}"

LABEL_CLUSTERS_SQL = f"SELECT cluster_id, size, items FROM {labelled_sql(_FILTERED)}"

_LABELLED_MEMBERS = f"""(SELECT DISTINCT cluster_id, asin FROM
  (SELECT cluster_id, unnest(members) AS asin FROM {_FILTERED}) WHERE asin IN (SELECT asin FROM product_nodes))"""

CLUSTER_OVERLAP_SQL = f"""
WITH m AS {_LABELLED_MEMBERS}
SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*) AS shared
FROM m a JOIN m b ON a.asin = b.asin AND a.cluster_id < b.cluster_id GROUP BY ALL
"""

CLUSTER_LEADERS_SQL = f"""
WITH m AS {_LABELLED_MEMBERS},
r AS (SELECT i, val, val / sum(val) OVER () AS share FROM rank_vectors WHERE vector = 'iteration_3' AND val IS NOT NULL),
c AS (SELECT cluster_id, count(*) AS members, count(val) AS ranked, sum(share) AS total_rank,
        first(asin ORDER BY val DESC NULLS LAST, asin) FILTER (WHERE val IS NOT NULL) AS leader
      FROM m LEFT JOIN r ON r.i = m.asin GROUP BY cluster_id)
SELECT c.*, (SELECT min(title) FROM product_nodes n WHERE n.asin = c.leader) AS title FROM c
"""

CLUSTER_QUALITY_SQL = f"""
WITH m AS (SELECT DISTINCT cluster_id, unnest(members) AS asin FROM {_FILTERED}),
touching AS (
  SELECT cluster_id, true AS starts, (SELECT count(*) FROM m b WHERE b.cluster_id = m.cluster_id AND b.asin = e.dst) AS held
  FROM m JOIN link_edges e ON e.src = m.asin WHERE e.dst <> e.src
  UNION ALL
  SELECT cluster_id, false, (SELECT count(*) FROM m b WHERE b.cluster_id = m.cluster_id AND b.asin = e.src)
  FROM m JOIN link_edges e ON e.dst = m.asin WHERE e.dst <> e.src),
c AS (SELECT cluster_id, count(*) FILTER (WHERE starts AND held = 1) AS inner_links,
        count(*) FILTER (WHERE starts AND held = 0) AS leaving, count(*) FILTER (WHERE NOT starts AND held = 0) AS entering
      FROM touching GROUP BY cluster_id)
SELECT s.cluster_id, s.members, coalesce(inner_links, 0) AS inner_links, coalesce(leaving, 0) AS leaving,
  coalesce(entering, 0) AS entering, inner_links / nullif(inner_links + leaving + entering, 0) AS cohesion
FROM (SELECT cluster_id, count(*) AS members FROM m GROUP BY cluster_id) s LEFT JOIN c USING (cluster_id)
"""

CLUSTER_TRACKING_SQL = rf"""
WITH m AS {_LABELLED_MEMBERS},
f AS (SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM text_lines WHERE starts_with(path, 'clusters/')),
p AS (SELECT DISTINCT f[1] AS previous, split_part(unnest(string_split(f[3][3:-3], '),(')), ',', 1) AS asin
      FROM f WHERE f[1] <> '' AND f[3] LIKE '{{(%)}}'),
sizes AS (SELECT cluster_id, count(*) AS members FROM m GROUP BY ALL),
old AS (SELECT previous, count(*) AS members FROM p GROUP BY ALL),
pairs AS (SELECT cluster_id, previous, count(*) AS shared FROM m JOIN p USING (asin) GROUP BY ALL),
scored AS (SELECT cluster_id, previous, shared, shared / (s.members + o.members - shared) AS similarity
           FROM pairs JOIN sizes s USING (cluster_id) JOIN old o USING (previous)
           QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY similarity DESC, previous) = 1)
SELECT cluster_id, members, previous, coalesce(shared, 0) AS shared, coalesce(similarity, 0) AS similarity
FROM sizes LEFT JOIN scored USING (cluster_id)
"""

CLUSTER_SIZE_QUANTILES_SQL = quantiles_sql(labelled_sql(_FILTERED))

CLUSTER_SIZE_QUANTILES_APPROX_SQL = CLUSTER_SIZE_QUANTILES_SQL

CLUSTER_SIZE_MEAN_SQL = f"SELECT count(*) AS clusters, avg(size) AS mean_size FROM {labelled_sql(_FILTERED)}"

WRITE_CLUSTER_FILE_SQL = f"""
SELECT cluster_id,
       CAST(cluster_id AS VARCHAR) || chr(9) || CAST(size AS VARCHAR) || chr(9) || '{{' ||
       array_to_string(list_transform(items, lambda x: '(' || x.asin || ',' || coalesce(x.title, '') || ')'), ',') || '}}'
       AS line
FROM {labelled_sql(_FILTERED)}
"""

_CLUSTER_FILE_SIZES = r"""(SELECT TRY_CAST(f[2] AS INTEGER) AS size FROM (
  SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM text_lines
  WHERE starts_with(path, 'clusters/') AND regexp_replace(line, '\r$', '') <> '')
  WHERE regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)"""

CLUSTER_STATS_SQL = quantiles_sql(_CLUSTER_FILE_SIZES, with_count=False)


def mcl_sql(
    rounds: int = 7,
    stop: bool = True,
    regularized: bool = False,
    report: str = "clusters",
    min_size: int = 3,
    inflation: float = 1.5,
) -> str:
    """Markov clustering as unrolled SQL rounds, with the cell-count stop rule applied in SQL."""
    ctes = [
        "e AS (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL)",
        "indeg AS (SELECT dst AS v, count(*) AS k FROM e GROUP BY dst)",
        "m0 AS (SELECT l.dst AS r, l.src AS c, 1.0 / (indeg.k + 1) AS val FROM "
        "(SELECT src, dst FROM e UNION ALL SELECT DISTINCT dst, dst FROM e) l JOIN indeg ON l.src = indeg.v)",
        "c0 AS (SELECT 0 AS t, count(*) AS cells FROM m0)",
    ]
    for t in range(1, rounds + 1):
        right = "m0" if regularized else f"m{t - 1}"
        ctes.append(
            f"x{t} AS (SELECT a.r, b.c, sum(a.val * b.val) AS val FROM m{t - 1} a JOIN {right} b ON a.c = b.r "
            f"GROUP BY a.r, b.c HAVING sum(a.val * b.val) > CAST(0.01 AS DOUBLE) + CAST(1e-12 AS DOUBLE))"
        )
        ctes.append(
            f"m{t} AS (SELECT r, c, pow(val, {inflation}) / sum(pow(val, {inflation})) OVER (PARTITION BY c) AS val FROM x{t})"
        )
        ctes.append(f"c{t} AS (SELECT {t} AS t, count(*) AS cells FROM m{t})")
    hist = " UNION ALL ".join(f"SELECT * FROM c{t}" for t in range(0, rounds + 1))
    ctes.append(f"h AS ({hist})")
    if stop:
        ctes.append(
            f"st AS (SELECT coalesce(min(t), {rounds}) AS t FROM h WHERE t >= 3 AND cells < 1.05 * (SELECT cells FROM c0))"
        )
    else:
        ctes.append(f"st AS (SELECT {rounds} AS t)")
    fin = " UNION ALL ".join(f"SELECT r, c, val FROM m{t} WHERE (SELECT t FROM st) = {t}" for t in range(1, rounds + 1))
    ctes.append(f"fin AS ({fin})")
    ctes.append('cl AS (SELECT DISTINCT list(c ORDER BY c) AS members FROM fin GROUP BY r)')
    ctes.append("nb AS (SELECT row_number() OVER (ORDER BY members) AS cluster_id, len(members) AS size, members FROM cl)")
    head = "WITH " + ",\n".join(ctes)
    if report == "history":
        return head + """
SELECT t AS "round", cells,
  CASE WHEN t = (SELECT t FROM st) THEN
    CASE WHEN t >= 3 AND cells < 1.05 * (SELECT cells FROM c0) THEN 'cells' ELSE 'cap' END END AS stop
FROM h WHERE t <= (SELECT t FROM st)"""
    if report == "residual":
        signed = " UNION ALL ".join(
            f"SELECT {t} AS t, r, c, val FROM m{t} UNION ALL SELECT {t}, r, c, -val FROM m{t - 1}" for t in range(1, rounds + 1)
        )
        return head + f"""
SELECT t AS "round", CASE WHEN max(d) < 1e-9 THEN 0 ELSE max(d) END AS max_residual,
  CASE WHEN avg(d) < 1e-9 THEN 0 ELSE avg(d) END AS mean_residual
FROM (SELECT t, c, max(abs(d)) AS d FROM (SELECT t, r, c, sum(val) AS d FROM ({signed}) GROUP BY t, r, c) GROUP BY t, c)
WHERE t <= (SELECT t FROM st) GROUP BY t"""
    if report == "lost":
        return head + "\nSELECT DISTINCT c AS asin FROM m0 EXCEPT SELECT DISTINCT c FROM fin"
    if report == "matrix":
        return head + '\nSELECT r AS "row", c AS col, val FROM fin'
    if report == "members":
        return head + "\nSELECT cluster_id, size, members FROM nb"
    return head + f"\nSELECT cluster_id, size, items FROM {labelled_sql(f'(SELECT * FROM nb WHERE size >= {min_size})')}"


MCL_SQL = mcl_sql()

MCL_CONVERGENCE_RESIDUAL_SQL = mcl_sql(report="residual")

MCL_INFLATION_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS DOUBLE) AS inflation, (SELECT count(*) - 1 FROM ({mcl_sql(report='history', inflation=i)})) AS rounds, * "
    f"FROM ({quantiles_sql('(' + mcl_sql(inflation=i) + ')')})"
    for i in (1.5, 1.75, 2.0)
)

MCL_FIXED_SQL = mcl_sql(rounds=10, stop=False, min_size=0)

MCL_ROUND_HISTORY_SQL = mcl_sql(report="history")

MCL_LOST_VERTICES_SQL = mcl_sql(report="lost")

MCL_REGULARIZED_SQL = mcl_sql(rounds=7, stop=False, regularized=True, report="members")

MCL_REGULARIZED_STEP_SQL = mcl_sql(rounds=2, stop=False, regularized=True, report="matrix")

MCL_STEP_SQL = """
WITH m AS (SELECT "row" AS r, col AS c, val FROM matrix_cells WHERE matrix = 'mcl_round_3'),
x AS (SELECT a.r, b.c, sum(a.val * b.val) AS val FROM m a JOIN m b ON a.c = b.r GROUP BY a.r, b.c
      HAVING sum(a.val * b.val) > CAST(0.01 AS DOUBLE) + CAST(1e-12 AS DOUBLE))
SELECT r AS "row", c AS col, pow(val, 1.5) / sum(pow(val, 1.5)) OVER (PARTITION BY c) AS val FROM x
"""
