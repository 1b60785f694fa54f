"""Sparse matrix jobs over the stored `matrix_cells` and `rank_vectors` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.operators import matrix as mx
from graphloom.plans import pagerank as pr
from graphloom.plans.rounds import RoundStore
from graphloom.session import run_folder
from graphloom.sources import tables as tb


def matrix_scale(spark: SparkSession, root: str) -> DataFrame:
    """Co-purchase counts scaled by the damping factor 0.85."""
    return mx.scale(tb.matrix(spark, root, "cooccur_a"), 0.85)


def matrix_divide(spark: SparkSession, root: str) -> DataFrame:
    """Co-purchase counts divided by 4."""
    return mx.divide(tb.matrix(spark, root, "cooccur_a"), 4.0)


def matrix_elementwise_power(spark: SparkSession, root: str) -> DataFrame:
    """A mid-run clustering matrix raised elementwise to the inflation power 1.5."""
    return mx.elementwise_power(tb.matrix(spark, root, "mcl_round_3"), 1.5)


def matrix_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the two co-purchase matrices over the union of their coordinates."""
    return mx.add(tb.matrix(spark, root, "cooccur_a"), tb.matrix(spark, root, "cooccur_b"))


def matrix_difference(spark: SparkSession, root: str) -> DataFrame:
    """Difference of the two co-purchase matrices over the union of their coordinates."""
    return mx.subtract(tb.matrix(spark, root, "cooccur_a"), tb.matrix(spark, root, "cooccur_b"))


def matrix_product(spark: SparkSession, root: str) -> DataFrame:
    """Sparse product of the two co-purchase matrices."""
    return mx.product(tb.matrix(spark, root, "cooccur_a"), tb.matrix(spark, root, "cooccur_b"))


def matrix_vector_product(spark: SparkSession, root: str) -> DataFrame:
    """Damped transition matrix times the first stored rank vector."""
    return mx.matvec(tb.matrix(spark, root, "damped_transition"), tb.vector(spark, root, "iteration_1"))


def matrix_squared(spark: SparkSession, root: str) -> DataFrame:
    """Square of a mid-run clustering matrix (one expansion)."""
    return mx.squared(tb.matrix(spark, root, "mcl_round_3"))


def matrix_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Co-purchase counts divided by their column sums."""
    return mx.normalize(tb.matrix(spark, root, "cooccur_a"), "col")


def matrix_normalize_rows(spark: SparkSession, root: str) -> DataFrame:
    """Co-purchase counts divided by their row sums."""
    return mx.normalize(tb.matrix(spark, root, "cooccur_a"), "row")


def matrix_pack(spark: SparkSession, root: str) -> DataFrame:
    """The final clustering matrix packed by column."""
    return mx.pack(tb.matrix(spark, root, "mcl_result"), "col")


def matrix_pack_rows(spark: SparkSession, root: str) -> DataFrame:
    """The final clustering matrix packed by row."""
    return mx.pack(tb.matrix(spark, root, "mcl_result"), "row")


def matrix_prune(spark: SparkSession, root: str) -> DataFrame:
    """Cells of a mid-run clustering matrix strictly above 0.1."""
    return mx.prune(tb.matrix(spark, root, "mcl_round_3"), 0.1)


def matrix_normalize_sumsq(spark: SparkSession, root: str) -> DataFrame:
    """Product feature rows divided by their sum of squares."""
    return mx.normalize_sumsq(tb.matrix(spark, root, "dense_u"), "row")


def matrix_normalize_l2(spark: SparkSession, root: str) -> DataFrame:
    """Product feature rows scaled to unit Euclidean length."""
    return mx.normalize_l2(tb.matrix(spark, root, "dense_u"), "row")


def cell_dot_product(spark: SparkSession, root: str) -> DataFrame:
    """Product features times the fixed projection, pairing packed cells by position."""
    return mx.cell_dot_product(tb.matrix(spark, root, "dense_u"), tb.matrix(spark, root, "dense_v"))


def vector_max_diff(spark: SparkSession, root: str) -> DataFrame:
    """Largest change between the first two stored rank vectors (the stop test)."""
    return mx.vector_max_diff(tb.vector(spark, root, "iteration_1"), tb.vector(spark, root, "iteration_2"))


def vector_renormalize(spark: SparkSession, root: str) -> DataFrame:
    """The third stored rank vector scaled to sum 1."""
    return mx.vector_renormalize(tb.vector(spark, root, "iteration_3"))


def pagerank_step(spark: SparkSession, root: str) -> DataFrame:
    """One PageRank round from the stored damped matrix and second vector.

    N is the size of the first vector.  The new vector is stored (replaced)
    together with its largest change against the input vector.
    """
    n = tb.vector(spark, root, "iteration_1").select("i").distinct().count()
    v = tb.vector(spark, root, "iteration_2")
    new = pr.step(tb.matrix(spark, root, "damped_transition"), v, n)
    store = RoundStore(spark, run_folder(spark, "pagerank-step"))
    store.write("vector", new)
    store.write("max_diff", mx.vector_max_diff(v, store.read("vector")))
    return store.read("vector")


def pagerank_report(spark: SparkSession, root: str) -> DataFrame:
    """Rank table from the stored third vector: renormalized, titled, sorted; written to a folder."""
    out = run_folder(spark, "pagerank-report")
    pr.report(tb.vector(spark, root, "iteration_3"), tb.product_nodes(spark, root)).write.mode("overwrite").parquet(out)
    from pyspark.sql import functions as F

    return spark.read.parquet(out).orderBy(F.desc("pagerank"), F.asc("asin"))


# Oracle SQL (DuckDB, tables registered as views under their names) stating what each query returns; the tests compare with it.

MATRIX_SCALE_SQL = """
SELECT "row", col, val * 0.85 AS val FROM matrix_cells WHERE matrix = 'cooccur_a'
"""

MATRIX_DIVIDE_SQL = """
SELECT "row", col, val / 4.0 AS val FROM matrix_cells WHERE matrix = 'cooccur_a'
"""

MATRIX_ELEMENTWISE_POWER_SQL = """
SELECT "row", col, pow(val, 1.5) AS val FROM matrix_cells WHERE matrix = 'mcl_round_3'
"""

_A = "(SELECT \"row\", col, val FROM matrix_cells WHERE matrix = 'cooccur_a')"
_B = "(SELECT \"row\", col, val FROM matrix_cells WHERE matrix = 'cooccur_b')"

MATRIX_SUM_SQL = f"""
SELECT coalesce(a."row", b."row") AS "row", coalesce(a.col, b.col) AS col,
       coalesce(a.val, 0.0) + coalesce(b.val, 0.0) AS val
FROM {_A} a FULL OUTER JOIN {_B} b ON a."row" = b."row" AND a.col = b.col
"""

MATRIX_DIFFERENCE_SQL = f"""
SELECT coalesce(a."row", b."row") AS "row", coalesce(a.col, b.col) AS col,
       coalesce(a.val, 0.0) - coalesce(b.val, 0.0) AS val
FROM {_A} a FULL OUTER JOIN {_B} b ON a."row" = b."row" AND a.col = b.col
"""

MATRIX_PRODUCT_SQL = f"""
SELECT a."row" AS "row", b.col AS col, sum(a.val * b.val) AS val
FROM {_A} a JOIN {_B} b ON a.col = b."row" GROUP BY 1, 2
"""

MATRIX_VECTOR_PRODUCT_SQL = """
SELECT m."row" AS i, sum(m.val * v.val) AS val
FROM (SELECT * FROM matrix_cells WHERE matrix = 'damped_transition') m
JOIN (SELECT * FROM rank_vectors WHERE vector = 'iteration_1') v ON m.col = v.i
GROUP BY 1
"""

MATRIX_SQUARED_SQL = """
WITH m AS (SELECT "row", col, val FROM matrix_cells WHERE matrix = 'mcl_round_3')
SELECT a."row" AS "row", b.col AS col, sum(a.val * b.val) AS val FROM m a JOIN m b ON a.col = b."row" GROUP BY 1, 2
"""

MATRIX_NORMALIZE_SQL = f"""
SELECT "row", col, val / nullif(sum(val) OVER (PARTITION BY col), 0.0) AS val FROM {_A}
"""

MATRIX_NORMALIZE_ROWS_SQL = f"""
SELECT "row", col, val / nullif(sum(val) OVER (PARTITION BY "row"), 0.0) AS val FROM {_A}
"""

MATRIX_PRUNE_SQL = """
SELECT "row", col, val FROM matrix_cells WHERE matrix = 'mcl_round_3' AND val > 0.1
"""

_U = "(SELECT \"row\", col, val FROM matrix_cells WHERE matrix = 'dense_u')"

MATRIX_NORMALIZE_SUMSQ_SQL = f"""
SELECT "row", col, val / nullif(sum(val * val) OVER (PARTITION BY "row"), 0.0) AS val FROM {_U}
"""

MATRIX_NORMALIZE_L2_SQL = f"""
SELECT "row", col, val / nullif(sqrt(sum(val * val) OVER (PARTITION BY "row")), 0.0) AS val FROM {_U}
"""

MATRIX_PACK_SQL = """
SELECT col, list({'row': "row", 'val': val} ORDER BY "row", val NULLS FIRST) AS cells
FROM matrix_cells WHERE matrix = 'mcl_result' GROUP BY col
"""

MATRIX_PACK_ROWS_SQL = """
SELECT "row", list({'col': col, 'val': val} ORDER BY col, val NULLS FIRST) AS cells
FROM matrix_cells WHERE matrix = 'mcl_result' GROUP BY "row"
"""

CELL_DOT_PRODUCT_SQL = """
WITH u AS (
  SELECT "row" AS r, val AS x, row_number() OVER (PARTITION BY "row" ORDER BY col, val NULLS FIRST) AS p,
         count(*) OVER (PARTITION BY "row") AS n
  FROM matrix_cells WHERE matrix = 'dense_u'),
w AS (
  SELECT col AS c, val AS y, row_number() OVER (PARTITION BY col ORDER BY "row", val NULLS FIRST) AS p,
         count(*) OVER (PARTITION BY col) AS m
  FROM matrix_cells WHERE matrix = 'dense_v')
SELECT r AS "row", c AS col,
       CASE WHEN max(m) < max(n) OR bool_or(x IS NULL OR y IS NULL) THEN NULL ELSE sum(x * y) END AS val
FROM u JOIN w ON u.p = w.p GROUP BY r, c
"""

VECTOR_MAX_DIFF_SQL = """
SELECT max(abs(n.val - o.val)) AS max_diff
FROM (SELECT * FROM rank_vectors WHERE vector = 'iteration_1') o
JOIN (SELECT * FROM rank_vectors WHERE vector = 'iteration_2') n ON o.i = n.i
WHERE o.val IS NOT NULL AND n.val IS NOT NULL
HAVING count(*) > 0
"""

VECTOR_RENORMALIZE_SQL = """
WITH v AS (SELECT i, val FROM rank_vectors WHERE vector = 'iteration_3')
SELECT i, val / nullif((SELECT sum(val) FROM v), 0.0) AS val FROM v
"""

PAGERANK_STEP_SQL = """
SELECT m."row" AS i,
       sum(m.val * v.val) + 0.15 / (SELECT count(DISTINCT i) FROM rank_vectors WHERE vector = 'iteration_1') AS val
FROM (SELECT * FROM matrix_cells WHERE matrix = 'damped_transition') m
JOIN (SELECT * FROM rank_vectors WHERE vector = 'iteration_2') v ON m.col = v.i
GROUP BY 1
"""

PAGERANK_REPORT_SQL = """
WITH v AS (SELECT i, val FROM rank_vectors WHERE vector = 'iteration_3'),
s AS (SELECT i, val / nullif((SELECT sum(val) FROM v), 0.0) AS pagerank FROM v)
SELECT s.i AS asin, s.pagerank, n.title FROM s JOIN product_nodes n ON n.asin = s.i
ORDER BY pagerank DESC, asin
"""
