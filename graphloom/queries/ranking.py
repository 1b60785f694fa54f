"""PageRank jobs over the stored link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.plans import pagerank as pr
from graphloom.session import run_folder
from graphloom.sources import tables as tb
from graphloom.sources import textio


def _ranked(spark: SparkSession, root: str, name: str, out: str | None = None, **options) -> DataFrame:
    out = out or run_folder(spark, name)
    table, _ = pr.ranks_job(
        tb.link_edges(spark, root), tb.product_nodes(spark, root), f"{out}/ranks", folder=f"{out}/rounds", **options
    )
    return table


def pagerank(
    spark: SparkSession, root: str, out: str | None = None, damping: float = 0.85, max_iter: int = 7
) -> DataFrame:
    """Flagship PageRank: distinct-destination N, leaking rank, stop at 0.15/N or 7 rounds.

    The table goes to `<out>/ranks`; a run stopped early resumes when it is given the same `out`.
    """
    return _ranked(spark, root, "pagerank", out, damping=damping, max_iter=max_iter)


def pagerank_fixed(spark: SparkSession, root: str) -> DataFrame:
    """PageRank with exactly three rounds and no stop test."""
    return _ranked(spark, root, "pagerank-fixed", tol=None, max_iter=3)


def pagerank_all_vertices(spark: SparkSession, root: str) -> DataFrame:
    """PageRank over every endpoint: vertices without ranked predecessors keep the teleport share."""
    return _ranked(spark, root, "pagerank-all", vertices="all")


def pagerank_dangling_redistributed(spark: SparkSession, root: str) -> DataFrame:
    """Textbook PageRank: every endpoint, dangling rank spread evenly, vectors sum to 1."""
    return _ranked(spark, root, "pagerank-textbook", vertices="all", dangling="redistribute")


def edge_files_to_pagerank(
    spark: SparkSession, root: str, out: str | None = None, damping: float = 0.85
) -> DataFrame:
    """The ranking job from stored node and edge files: the sorted, titled rank table.

    The table is written to `<out>/ranks` (replaced), its run summary and round
    history beside it; `out` is a new run folder by default.
    """
    out = out or run_folder(spark, "edge-files-pagerank")
    nodes, edges = textio.read_graph(tb.table(spark, root, "graph_files"))
    table, _ = pr.ranks_job(edges, nodes, f"{out}/ranks", folder=f"{out}/rounds", damping=damping)
    return table


def pagerank_top_k(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k highest-ranked products of every maker, from the stored final rank vector."""
    ranks = tb.vector(spark, root, "iteration_3").where("val is not null")
    total = ranks.agg(F.sum("val")).first()[0]
    products = (
        tb.product_nodes(spark, root).where("maker is not null").groupBy("maker", "asin").agg(F.min("title").alias("title"))
    )
    best = Window.partitionBy("maker").orderBy(F.desc("val"), F.asc("asin"))
    ranked = products.join(ranks, products["asin"] == ranks["i"]).withColumn("position", F.row_number().over(best))
    return ranked.where(F.col("position") <= k).select(
        "maker", "position", "asin", "title", (F.col("val") / F.lit(total)).alias("pagerank")
    )


PAGERANK_TOP_K_SQL = """
WITH ranks AS (SELECT i, val, sum(val) OVER () AS total FROM rank_vectors WHERE vector = 'iteration_3' AND val IS NOT NULL),
products AS (SELECT maker, asin, min(title) AS title FROM product_nodes WHERE maker IS NOT NULL GROUP BY maker, asin)
SELECT maker, row_number() OVER (PARTITION BY maker ORDER BY val DESC, asin) AS position, asin, title, val / total AS pagerank
FROM products JOIN ranks ON asin = i QUALIFY position <= 3
"""


def pagerank_round_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-round trace of the flagship run: largest change, vector size, stop test."""
    run = pr.pagerank(tb.link_edges(spark, root), folder=run_folder(spark, "pagerank-history"))
    return run.history_frame()


def pagerank_init(spark: SparkSession, root: str) -> DataFrame:
    """PageRank set-up: start vector (returned), damped matrix and N (stored)."""
    out = run_folder(spark, "pagerank-init")
    start, matrix, n = pr.init(tb.link_edges(spark, root))
    start.write.mode("overwrite").parquet(f"{out}/start")
    matrix.write.mode("overwrite").parquet(f"{out}/matrix")
    spark.createDataFrame([(n,)], "n long").write.mode("overwrite").parquet(f"{out}/num_vertices")
    return spark.read.parquet(f"{out}/start").select("i", F.col("val").cast("double"))


# Oracle SQL (DuckDB, tables registered as views under their names) stating what each query returns; the tests compare with it.
# The rounds are unrolled into one CTE per round; the stop rule picks the final one.


def pagerank_sql(rounds: int = 7, stop: bool = True, vertices: str = "dst", dangling: bool = False, report: str = "ranks") -> str:
    """PageRank as unrolled SQL rounds with the stop test applied in SQL."""
    ctes = [
        "e AS (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL)",
        "m AS (SELECT dst AS r, src AS c, 0.85 / count(*) OVER (PARTITION BY src) AS val FROM e)",
    ]
    if vertices == "dst":
        ctes.append("vs AS (SELECT DISTINCT dst AS i FROM e)")
    else:
        ctes.append(
            "vs AS (SELECT i, i NOT IN (SELECT src FROM e) AS dangling FROM (SELECT src AS i FROM e UNION SELECT dst FROM e))"
        )
    ctes.append("nn AS (SELECT count(*)::DOUBLE AS n FROM vs)")
    ctes.append("v0 AS (SELECT i, 1.0 / (SELECT n FROM nn) AS val FROM vs)")
    for t in range(1, rounds + 1):
        p = f"v{t - 1}"
        if vertices == "dst":
            ctes.append(
                f"v{t} AS (SELECT m.r AS i, sum(m.val * v.val) + 0.15 / (SELECT n FROM nn) AS val "
                f"FROM m JOIN {p} v ON m.c = v.i GROUP BY m.r)"
            )
        else:
            extra = "0.15 / (SELECT n FROM nn)"
            if dangling:
                extra += (
                    f" + 0.85 * (SELECT coalesce(sum(v.val), 0) FROM {p} v JOIN vs ON vs.i = v.i WHERE vs.dangling)"
                    " / (SELECT n FROM nn)"
                )
            ctes.append(
                f"v{t} AS (SELECT vs.i, coalesce(s.val, 0.0) + {extra} AS val FROM vs LEFT JOIN "
                f"(SELECT m.r AS i, sum(m.val * v.val) AS val FROM m JOIN {p} v ON m.c = v.i GROUP BY m.r) s ON s.i = vs.i)"
            )
        ctes.append(
            f"d{t} AS (SELECT {t} AS t, max(abs(a.val - b.val)) AS d, (SELECT count(*) FROM v{t}) AS k "
            f"FROM v{t} a JOIN {p} b ON a.i = b.i)"
        )
    hist = " UNION ALL ".join(f"SELECT * FROM d{t}" for t in range(1, rounds + 1))
    ctes.append(f"h AS ({hist})")
    if stop:
        ctes.append(f"st AS (SELECT coalesce(min(t), {rounds}) AS t FROM h WHERE d < 0.15 / (SELECT n FROM nn))")
    else:
        ctes.append(f"st AS (SELECT {rounds} AS t)")
    fin = " UNION ALL ".join(
        f"SELECT i, val FROM v{t} WHERE (SELECT t FROM st) = {t}" for t in range(1, rounds + 1)
    )
    ctes.append(f"fin AS ({fin})")
    head = "WITH " + ",\n".join(ctes)
    if report == "history":
        return head + """
SELECT h.t AS "round", h.d AS max_diff, h.k AS vertices, coalesce(h.d < 0.15 / (SELECT n FROM nn), false) AS converged
FROM h WHERE h.t <= (SELECT t FROM st)"""
    return head + """
SELECT f.i AS asin, f.val / (SELECT sum(val) FROM fin) AS pagerank, p.title
FROM fin f JOIN product_nodes p ON p.asin = f.i ORDER BY pagerank DESC, asin"""


PAGERANK_SQL = pagerank_sql()

PAGERANK_FIXED_SQL = pagerank_sql(rounds=3, stop=False)

PAGERANK_ALL_VERTICES_SQL = pagerank_sql(vertices="all")

PAGERANK_DANGLING_REDISTRIBUTED_SQL = pagerank_sql(vertices="all", dangling=True)

PAGERANK_ROUND_HISTORY_SQL = pagerank_sql(report="history")

PAGERANK_INIT_SQL = """
SELECT DISTINCT dst AS i, 1.0 / (SELECT count(DISTINCT dst) FROM link_edges) AS val FROM link_edges WHERE dst IS NOT NULL
"""
